"""Toxicity of documents by a learned lexicon that tolerates misspelling.

Words and word stems that mark toxic documents are learned from labels and kept
in a trie.  A Levenshtein automaton runs over the trie, so one walk through a
word finds any term within the allowed distance.  Every hit is judged in its
context window: quoted or reported words count apart from plain abuse.  Boosted
trees turn the counts into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestats.llm.tables import documents
from salestats.llm.trees import boosted_probability
from salestats.llm.words import ALPHANUMERIC, located_words
from salestats.session import stored
from salestats.sources.tables import read_table

#: Labelled documents that the model is fitted on at most.
MOST_LABELLED = 6000
#: A term must occur in this share of toxic documents, and in three of them.
LEAST_SHARE, LEAST_DOCUMENTS, LEAST_LOG_ODDS = 0.02, 3, 3.0
MOST_TERMS = 5000
#: A stem is dropped if one longer term has this share of its toxic documents.
EXPLAINED = 0.8
STEM_LETTERS = (4, 5, 6, 7, 8)
#: Terms shorter than this must be spelled right; longer ones may differ by one letter.
FUZZY_LETTERS = 5
CONTEXT_WORDS = 5
#: Straight, curly and angle quotation marks in UTF-8.
QUOTES = re.compile(b'"|\xe2\x80[\x9c\x9d\x9e\xb9\xba]|\xc2[\xab\xbb]')
REPORTING = re.compile(rb"(?i)\b(said|says|called|wrote|quote[ds]?|the word|the term|insult|dit|sagte|dijo)\b")
BATCH_BYTES = 2 << 20
FEATURES = ["plain", "misspelled", "reported", "terms", "densest", "share", "words"]


class FuzzyLexicon:
    """Levenshtein automaton over the trie of a lexicon; a term ending in * matches as a stem."""

    def __init__(self, terms: list[str]):
        self.children, self.ends, self.depth = [{}], {}, [0]
        for number, term in enumerate(terms):
            node, letters = 0, term.rstrip("*")
            for letter in letters:
                if letter not in self.children[node]:
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            self.ends.setdefault(node, []).append((number, term.endswith("*"), int(len(letters) >= FUZZY_LETTERS)))
        self.moves: dict = {}
        self.start = self._closed({0: 0})

    def _closed(self, state: dict[int, int]) -> frozenset:
        """Add nodes reached by leaving out a letter of a term."""
        for node, errors in list(state.items()):
            if errors == 0:
                for child in self.children[node].values():
                    state.setdefault(child, 1)
        return frozenset(state.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        reached: dict[int, int] = {}
        for node, errors in state:
            for label, child in self.children[node].items():
                cost = errors + (label != letter)
                if cost <= 1 and cost < reached.get(child, 2):
                    reached[child] = cost
            if errors == 0:
                reached.setdefault(node, 1)
        return self._closed(reached)

    def _accepted(self, state: frozenset, stems: bool) -> tuple[int, int] | None:
        found = [(errors, number) for node, errors in state for number, stem, most in self.ends.get(node, ())
                 if errors <= (0 if stem else most) and (stem or not stems)]
        return min(found) if found else None

    def find(self, word: str) -> tuple[int, int] | None:
        """Distance and number of the nearest term, or None."""
        state = self.start
        for letter in word:
            move = (state, letter)
            if move not in self.moves:
                following = self._step(state, letter)
                self.moves[move] = (following, self._accepted(following, stems=True))
            state, stem = self.moves[move]
            if stem:
                return stem
            if not state:
                return None
        return self._accepted(state, stems=False)


def _document_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct words and stems, with its label."""
    for batch in batches:
        for text, toxic in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["toxic"].to_pylist()):
            words = set((text or b"").translate(ALPHANUMERIC).decode().split(" ")) - {""}
            terms = [w for w in words if len(w) > 2] + list({w[:k] + "*" for w in words for k in STEM_LETTERS if len(w) > k})
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([toxic] * len(terms), pa.int32())],
                                             names=["term", "toxic"])


def learned_terms(labelled: DataFrame) -> list[str]:
    """Words and stems (with *) that are far more frequent in toxic documents.

    Full words stay beside their stems, as only they match misspelled.  A stem
    stays if no single word or longer stem explains its hits, so that it stands
    for several forms and not for one word and whatever else begins like it.
    """
    totals = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(_document_terms, "term string, toxic int")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    odds = F.log((F.col("hits") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("hits") + 0.5) / (clean + 1))
    chosen = (counts.where(F.col("hits") >= max(LEAST_DOCUMENTS, math.ceil(LEAST_SHARE * toxic)))
              .where(odds >= LEAST_LOG_ODDS).orderBy(F.desc("hits"), "term").limit(MOST_TERMS))
    hits = {r.term: r.hits for r in chosen.collect()}
    explained = {term[:k] + "*" for term, n in hits.items() for k in STEM_LETTERS
                 if k < len(term.rstrip("*")) and n >= EXPLAINED * hits.get(term[:k] + "*", math.inf)}
    return sorted(hits.keys() - explained, key=lambda t: (len(t.rstrip("*")), t))


def _signals(lexicon) -> Callable:
    """Features of each text from its hits and their context windows."""
    def judge(texts: list[bytes | None], fuzzy: FuzzyLexicon, known: dict) -> np.ndarray:
        (hashes, bounds), (data, starts, ends) = located_words(texts, ALPHANUMERIC)
        out = np.zeros((len(texts), len(FEATURES)))
        out[:, -1] = np.log1p(np.diff(bounds))
        values, index, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        found = np.zeros(len(values), np.int64)  # 0: none, else 2 * term + distance + 1
        for k, (value, i) in enumerate(zip(values.tolist(), index.tolist())):
            if value not in known:
                hit = fuzzy.find(data[starts[i]:ends[i]].translate(ALPHANUMERIC).decode())
                known[value] = 2 * hit[1] + hit[0] + 1 if hit else 0
            found[k] = known[value]
        codes = found[inverse]
        at = np.flatnonzero(codes)
        owner = np.searchsorted(bounds, at, side="right") - 1
        for text in np.unique(owner):
            own = at[owner == text]
            plain = misspelled = reported = 0
            for word in own:
                first, last = max(bounds[text], word - CONTEXT_WORDS), min(bounds[text + 1], word + CONTEXT_WORDS + 1) - 1
                before, after = data[starts[first]:starts[word]], data[ends[word]:ends[last]]
                if QUOTES.search(before) and QUOTES.search(after) or REPORTING.search(before):
                    reported += 1
                elif codes[word] % 2:
                    plain += 1
                else:
                    misspelled += 1
            densest = max(np.searchsorted(own, own + 2 * CONTEXT_WORDS) - np.arange(len(own)))
            out[text, :-1] = (plain, misspelled, reported, len(set(codes[own] // 2)), densest,
                              len(own) / (bounds[text + 1] - bounds[text]))
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fuzzy, known = FuzzyLexicon(lexicon.value), {}
        for batch in batches:
            texts, parts, at = batch["text"].cast(pa.binary()).to_pylist(), [], 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < BATCH_BYTES:
                    size += len(texts[end] or b"")
                    end += 1
                if len(known) > 1_000_000:
                    known.clear()
                parts.append(judge(texts[at:end], fuzzy, known))
                at = end
            signals = np.concatenate(parts) if parts else np.zeros((0, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c) for c in signals.T)],
                                             names=["doc_id", *FEATURES])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> DataFrame:
    """Probability (column score) that each document is toxic.

    ``labels`` (doc_id, toxic 0/1) are the rows to learn from; at most ``most``
    of them are used, chosen by a hash of doc_id.  The score depends on the
    text alone.  A null text counts as empty; repeated rows stay.  Without
    labels of both kinds every score is the share of toxic labels, or 0.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(
        F.xxhash64(F.col("doc_id"), F.lit(1)), "doc_id").limit(most)
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    lexicon = docs.sparkSession.sparkContext.broadcast(learned_terms(labelled))
    schema = f"doc_id {id_type}, " + ", ".join(f"{name} double" for name in FEATURES)
    rows = stored(labelled.select("doc_id", "text").mapInArrow(_signals(lexicon), schema).join(
        F.broadcast(chosen), "doc_id"), "signals")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        rows.withColumn("label", F.col("toxic").cast("double")))
    model = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=3).fit(vectors)
    signals = docs.select("doc_id", "text").mapInArrow(_signals(lexicon), schema)
    return signals.withColumn("score", F.expr(boosted_probability(model, FEATURES)))


def _remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document; a third of the ids is never learned from."""
    labels = read_table(spark, base_dir, "labels").where(_remainder(F.col("doc_id")) != 1)
    found = toxicity_scores(documents(spark, base_dir), labels)
    return found.select("doc_id", (_remainder(F.col("doc_id")) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"))
