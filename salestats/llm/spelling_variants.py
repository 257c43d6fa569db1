"""Groups words with the more frequent words that they misspell.

Words one letter apart are found through grams of varying length.  Gram starts
are the same for every word, but a gram that many words hold is made longer
until it is rare or reaches a limit, so no gram's list of words gets long.  One
wrong letter changes only the grams that hold it; the most that any letter of
a word can change bounds how many of its grams a neighbour may lack.  So it is
enough to look up that many of the word's rarest grams and one more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salestats.session import stored

WORDS = "[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM = 2
#: A gram that makes up more than one part in so many, of all grams as long, is made longer.
#: This also bounds how many such grams there are.
GRAM_SHARE = 20_000
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"


def word_counts(docs: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Columns word and n: how often each word stands in the texts of ``docs``, with A-Z in lower case.

    A word is a run of basic or accented Latin letters.  Shorter and rarer words
    than the limits are left out.  A null text has no words.
    """
    lowered = F.translate("text", _CAPITALS, _CAPITALS.lower())
    words = docs.select(F.explode(F.regexp_extract_all(lowered, F.lit(WORDS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count)


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> tuple[list[str], int]:
    """The gram at each place of a word between its end marks, and how many of them one edit can change at most."""
    marked = _START + word + _END
    grams, changes = [], [0] * (len(marked) + 1)
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end - start < longest and end < len(marked) and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
        changes[start] += 1
        changes[end] -= 1
    most = held = 0
    for place, change in enumerate(changes[:-2]):  # an edit before the end mark changes no more than one at the last letter
        held += change
        most = max(most, held if place else 0)
    return grams, most


def _rarest_grams(frequent: Broadcast, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each word, its rarest grams with their places: one more than an edit can change."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = frequent.value
        for batch in batches:
            words, chosen, places = [], [], []
            for word in batch["word"].to_pylist():
                grams, most = variable_grams(word, counts, longest)
                order = sorted(range(len(grams)), key=lambda k: (counts.get(grams[k], 0), -len(grams[k]), grams[k], k))
                for k in order[:most + 1]:
                    words.append(word)
                    chosen.append(grams[k])
                    places.append(k)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(chosen, pa.string()),
                                              pa.array(places, pa.int32())], names=["word", "gram", "place"])
    return run


def one_edit_apart(words: DataFrame, least_letters: int = 6, longest_gram: int = 6) -> DataFrame:
    """Pairs (word, near), both ways round, that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct words (column word) of at least ``least_letters``
    letters, which must be 2 or more; others and nulls take no part.
    """
    longest = max(SHORTEST_GRAM, min(longest_gram, least_letters))
    usable = words.select("word").where(F.length("word") >= max(least_letters, SHORTEST_GRAM))
    sizes = range(SHORTEST_GRAM, longest + 1)
    totals = usable.agg(*(F.sum(F.length("word") + 3 - size) for size in sizes)).first()
    rare = dict(zip(sizes, ((total or 0) / GRAM_SHARE for total in totals)))
    marked = usable.select(F.concat(F.lit(_START), "word", F.lit(_END)).alias("marked"))
    grams = marked.select(F.explode(F.expr(
        f"flatten(transform(sequence({SHORTEST_GRAM}, {longest}), q -> "
        "transform(sequence(1, length(marked) - q + 1), p -> substring(marked, p, q))))")).alias("gram"))
    is_frequent = F.expr("case length(gram) " + " ".join(f"when {q} then places > {n}D" for q, n in rare.items()) + " end")
    frequent = dict(map(tuple, grams.groupBy("gram").agg(F.count("*").alias("places")).where(is_frequent).collect()))
    chosen = usable.mapInArrow(_rarest_grams(words.sparkSession.sparkContext.broadcast(frequent), longest),
                               "word string, gram string, place int")
    index = stored(chosen.withColumn("letters", F.length("word")), "gram-index")
    # A gram behind the edit stands one place further on in the longer word, one before it in the same place.
    shifts = F.expr("array(struct(letters, place), struct(letters - 1 as letters, place), "
                    "struct(letters - 1 as letters, place - 1 as place))")
    probes = index.select(F.col("word").alias("near"), "gram", F.length("word").alias("near_letters"),
                          F.inline(shifts)).where("place >= 0")
    found = index.join(probes, ["gram", "letters", "place"]).where(
        "(letters < near_letters or word < near) and levenshtein(word, near, 1) = 1").select("word", "near").distinct()
    found = stored(found, "near-words")
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("word").alias("near")))


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root: the last word reached from each one by following form.

    A form is always more frequent than its word, so there are no circles, and
    each round doubles the steps taken.
    """
    current = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(current.join(further, "root", "left"), "roots")
        if moved.where("next is not null").isEmpty():
            return current
        current = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, least_letters: int = 6, times: int = 5) -> DataFrame:
    """Columns word, n, form, root, n_near and form_n for distinct words with their counts (word, n).

    form is the most frequent word one letter apart (ties: first in code-point
    order) if it is at least ``times`` as frequent, else null; root is where
    following the forms ends, the word itself without a form.  Words of fewer
    than ``least_letters`` letters have no near words.
    """
    words = stored(words.select("word", "n"), "words")
    pairs = one_edit_apart(words, least_letters).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"),
                                     F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    judged = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "word-forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
