import datetime as dt

from salestats.sources.tables import TICKET_LINES_SCHEMA
from salestats.streaming.daily_totals import daily_totals_batch, read_daily_totals, start_daily_totals


def _line(line_id, sold, store, amount, loaded, birth=dt.date(1980, 5, 1)):
    # Made-up sale line for the stream test.
    return (line_id, sold, "POS", "001", "A", 1, 0.1, amount, line_id, store, "c1", "r1", "Ana", "Soto",
            birth, 1, loaded)


def test_stream_resumes_from_checkpoint_without_double_counting(spark, tmp_path):
    t = dt.datetime
    loads = [
        [_line(1, t(2024, 1, 1, 9), 10, 100.0, t(2024, 1, 2, 2)),
         _line(1, t(2024, 1, 1, 9), 10, 100.0, t(2024, 1, 2, 2)),   # the same line twice in one load
         _line(2, t(2024, 1, 1, 10), 20, 50.0, t(2024, 1, 2, 2))],
        [_line(3, t(2024, 1, 2, 9), 10, 70.0, t(2024, 1, 3, 2)),
         _line(4, t(2024, 1, 2, 9), 10, -5.0, t(2024, 1, 3, 2))],   # not a valid line
        [_line(5, t(2023, 12, 1, 9), 10, 30.0, t(2024, 1, 30, 2)),  # arrives 60 days late
         _line(1, t(2024, 1, 1, 9), 10, 100.0, t(2024, 1, 30, 2)),  # re-exported in a later load
         _line(6, t(2024, 1, 1, 11), 10, 10.0, t(2024, 1, 30, 2), birth=None)],
    ]
    src, sink, ckpt = tmp_path / "src", tmp_path / "sink", tmp_path / "ckpt"
    for i, rows in enumerate(loads[:2]):
        spark.createDataFrame(rows, TICKET_LINES_SCHEMA).coalesce(1).write.parquet(str(src / f"load_{i}"))
    start_daily_totals(spark, f"{src}/*", str(sink), str(ckpt), files_per_batch=1).awaitTermination()
    first = {(r["store_id"], r["day"]): r["n_lines"] for r in read_daily_totals(spark, str(sink)).collect()}
    assert first == {(10, dt.date(2024, 1, 1)): 1, (20, dt.date(2024, 1, 1)): 1, (10, dt.date(2024, 1, 2)): 1}
    # A new load arrives after the stop; the stream resumes from its checkpoint.
    spark.createDataFrame(loads[2], TICKET_LINES_SCHEMA).coalesce(1).write.parquet(str(src / "load_2"))
    start_daily_totals(spark, f"{src}/*", str(sink), str(ckpt), files_per_batch=1).awaitTermination()
    streamed = sorted(tuple(r) for r in read_daily_totals(spark, str(sink)).collect())
    everything = spark.createDataFrame([r for rows in loads for r in rows], TICKET_LINES_SCHEMA)
    batch = sorted(tuple(r) for r in daily_totals_batch(everything).collect())
    assert streamed == batch
    totals = {(s, d): (n, a) for s, d, n, a in streamed}
    # The re-exported line differs in its load time, so it counts as another line.
    assert totals[(10, dt.date(2024, 1, 1))] == (2, 200.0)
    assert totals[(10, dt.date(2023, 12, 1))] == (1, 30.0)
