"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and the beginnings of longer words, so inflected insults share a term. Besides a weight per term the
model learns a short vector per term; the product of two vectors is the weight of both terms occurring together.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, row_function, stored

BUCKETS = 1 << 20
PREFIX_LENGTHS = (4, 5)
# Bounds of the classifier: labelled documents that it learns from, and terms that it keeps.
TRAINING_DOCUMENTS = 20_000
KEPT_TERMS = 4_096
MIN_DOCUMENTS = 3            # a term needs so many training documents
MIN_EVIDENCE = 15.0          # and this log-likelihood ratio between its share in toxic and in other documents
FACTORS = 8
STEPS = 300
DECAY = 1e-4
KEPT_WORDS = 500_000

_LETTERS = re.compile(r"[^\W\d_]+")


def term_buckets(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and of its beginnings."""
    terms = [word, *(word[:n] + "*" for n in PREFIX_LENGTHS if len(word) > n)]
    return tuple(zlib.crc32(t.encode()) % BUCKETS for t in terms)


def buckets_of(text: str | None) -> set[int]:
    found: set[int] = set()
    for word in set(_LETTERS.findall((text or "").lower())):
        found.update(term_buckets(word))
    return found


class FactorizationMachine:
    """Logistic factorization machine over binary features."""

    def __init__(self, terms: list[int], bias: float = 0.0):
        self.index = {term: i for i, term in enumerate(terms)}
        self.seen: dict[str, tuple[int, ...]] = {}      # features of words already met
        self.bias = bias
        self.weights = np.zeros(len(terms))
        self.factors = np.random.default_rng(5).normal(0, 0.05, (len(terms), FACTORS))

    def fit(self, rows: list[list[int]], labels: np.ndarray) -> None:
        """Full-batch Adam on the logistic loss. ``rows`` holds the feature numbers of each document."""
        sizes = np.array([len(r) for r in rows])
        features = np.array([f for r in rows for f in r], dtype=int)
        owner = np.repeat(np.arange(len(rows)), sizes)
        values = [np.array([self.bias]), self.weights, self.factors]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

        def total(by: np.ndarray, n: int, parts: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(by, p, n) for p in parts.T], axis=1)

        for step in range(1, STEPS + 1):
            bias, weights, factors = values
            own = factors[features]
            sums = total(owner, len(rows), own)
            margin = bias + np.bincount(owner, weights[features], len(rows)) \
                + 0.5 * ((sums ** 2).sum(1) - np.bincount(owner, (own ** 2).sum(1), len(rows)))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(rows)
            slopes = [np.array([error.sum()]),
                      np.bincount(features, error[owner], len(weights)) + DECAY * weights,
                      total(features, len(weights), error[owner, None] * (sums[owner] - own)) + DECAY * factors]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        self.bias, self.weights, self.factors = float(values[0][0]), values[1], values[2]

    def features_of(self, word: str) -> tuple[int, ...]:
        return tuple(self.index[b] for b in term_buckets(word) if b in self.index)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; a text without known terms gets the bias alone."""
        found: set[int] = set()
        for word in set(_LETTERS.findall((text or "").lower())):
            features = self.seen.get(word)
            if features is None:
                if len(self.seen) >= KEPT_WORDS:
                    self.seen.clear()
                features = self.seen[word] = self.features_of(word)
            if features:
                found.update(features)
        margin = self.bias
        if found:
            features = sorted(found)
            own = self.factors[features]
            margin += self.weights[features].sum() + 0.5 * float((own.sum(0) ** 2).sum() - (own ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _evidence(toxic: str, total: str, all_toxic: int, everything: int) -> Column:
    """Log-likelihood ratio of a term's occurrence against independence from the label."""
    a, n = F.col(toxic), F.col(total)
    b, c, d = n - a, all_toxic - a, everything - n - all_toxic + a

    def part(seen: Column, rows: Column, columns: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen * everything / (rows * columns))).otherwise(0.0)
    return 2 * (part(a, n, float(all_toxic)) + part(b, n, float(everything - all_toxic))
                + part(c, everything - n, float(all_toxic)) + part(d, everything - n, float(everything - all_toxic)))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on at most about ``TRAINING_DOCUMENTS`` labelled documents.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic``. Rows without id or label are left out. Without
    both kinds of labels every text gets the same score.
    """
    usable = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, usable.count()))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    features = row_function(lambda text: (list(buckets_of(text)),), "buckets array<int>")
    # The labels chosen are bounded by the sample size, so they are small enough to send to all tasks.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                    .select(F.col("toxic").cast("int").alias("toxic"), features("text")["buckets"].alias("buckets")),
                    "toxicity-sample")
    everything, toxic = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < everything:
        return FactorizationMachine([], bias=4.0 if everything and toxic else -4.0)
    counts = sample.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket") \
        .agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_DOCUMENTS)
    terms = [r["bucket"] for r in counts.withColumn("evidence", _evidence("t", "n", toxic, everything))
             .filter(F.col("evidence") >= MIN_EVIDENCE).orderBy(F.desc("evidence"), "bucket").limit(KEPT_TERMS)
             .select("bucket").collect()]
    model = FactorizationMachine(terms, bias=float(np.log(toxic / (everything - toxic))))
    known = docs.sparkSession.sparkContext.broadcast(model.index)
    numbers = row_function(lambda found: ([known.value[b] for b in found if b in known.value],), "features array<int>")
    rows = sample.select("toxic", numbers("buckets")["features"].alias("features")).toArrow().to_pydict()
    if terms:
        model.fit(rows["features"], np.array(rows["toxic"], dtype=float))
    return model


def toxicity_score(model: FactorizationMachine, docs: DataFrame) -> Column:
    """The score of the ``text`` column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return row_function(lambda text: (shared.value.score(text),), "score double")("text")["score"]


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id; rows without an id are not held out."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(5)) == 0


def filter_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below one half, with their columns unchanged.

    Needs ``doc_id`` and ``text``. A null text counts as empty, repeated rows are judged alike, other columns may have
    any names, and an empty table stays empty.
    """
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    row = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return row.filter(toxicity_score(model, docs) < 0.5).select("document.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_columns(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_columns(spark, tables_dir, "labels", ["doc_id", "toxic"])
    model = learn_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model, docs).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
