"""Spark session helpers.

The library never decides where a cluster keeps its shared scratch data: it
reads ``spark.checkpoint.dir`` from the running session.  Only when that
setting is absent (a laptop or a unit test) does :func:`checkpoint_dir` make a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the plans in this package: adaptive execution
# re-plans joins and partition counts at run time and splits skewed join
# partitions (a single store or customer may hold a large share of the rows).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "salestats", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the operators here."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_CHECKPOINT_ROOT: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir``.  When it is unset, a new
    temporary folder is created once per process and registered with the
    SparkContext, which is only suitable for a single machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if existing:
        return existing.rstrip("/")
    if "root" not in _LOCAL_CHECKPOINT_ROOT:
        _LOCAL_CHECKPOINT_ROOT["root"] = tempfile.mkdtemp(prefix="salestats-ckpt-")
        sc.setCheckpointDir(_LOCAL_CHECKPOINT_ROOT["root"])
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique path under the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on any executor's disk,
    and read only the columns they need.
    """
    return stored_parts([df], purpose)


def stored_parts(parts: Sequence[DataFrame], purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """:func:`stored` for one or more tables of equal columns, written one after another into one."""
    spark = parts[0].sparkSession
    path = scratch_path(spark, purpose)
    for df in parts:
        df.write.parquet(path, mode="append", compression="zstd", partitionBy=partition_by)
    return spark.read.schema(parts[0].schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with a short lineage.

    Uses ``checkpoint()`` into the shared checkpoint folder, so that the data
    survives the loss of an executor (unlike a local checkpoint or a cache).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
