"""Language identification by known words, with character n-grams for unknown ones.

Each known word votes with its log frequency in every language. An unknown word votes through its longest known
character n-grams: four characters, else three, two or one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, row_function

UNDETERMINED = "und"
NGRAM_LENGTHS = (4, 3, 2, 1)
# Bounds of the classifier: labelled documents that it learns from, and entries that it keeps, per language.
TRAINING_DOCUMENTS = 3_000
WORDS_PER_LANGUAGE = 50_000
NGRAMS_PER_LANGUAGE = 20_000
SMOOTHING = 0.5
KEPT_VOTES = 2_000_000       # cells of the table that remembers the votes of words already seen

_LETTERS = re.compile(r"[^\W\d_]+")      # also takes signs such as ½ and ², which are no letters


def letters_of(text: str | None) -> Counter:
    """Runs of letters in lower case with their frequencies."""
    found = Counter(_LETTERS.findall((text or "").lower()))
    for word in [word for word in found if not word.isalpha()]:
        if not any(map(str.isalpha, word)):
            del found[word]
    return found


def ngrams(word: str, n: int) -> list[str]:
    """Character n-grams of a word between two boundary marks; single characters without the marks."""
    marked = word if n == 1 else f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and n-grams by language; words start with a space so the two never mix."""
    for batch in batches:
        words: defaultdict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            words[lang].update(letters_of(text.as_py()))
        counts: Counter = Counter()
        for lang, found in words.items():
            for word, n in found.items():
                counts[lang, 0, " " + word] = n
                for size in NGRAM_LENGTHS:
                    for gram in ngrams(word, size):
                        counts[lang, size, gram] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.int32()),
             pa.array([k[2] for k in counts], pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["lang", "size", "term", "n"])


class LanguageModel:
    """Log frequencies of terms by language: ``terms`` gives a term's row in ``scores``."""

    def __init__(self, counts: list[tuple[str, int, str, int]]):
        self.languages = sorted({lang for lang, *_ in counts})
        column = {lang: i for i, lang in enumerate(self.languages)}
        self.terms = {term: i for i, term in enumerate(sorted({c[2] for c in counts}))}
        self.scores = np.full((len(self.terms), len(column)), SMOOTHING)
        sizes = np.zeros(len(self.terms), dtype=int)
        for lang, size, term, n in counts:
            self.scores[self.terms[term], column[lang]] += n
            sizes[self.terms[term]] = size
        for size in set(sizes.tolist()):                   # frequencies are relative to terms of the same kind
            rows = sizes == size
            self.scores[rows] = np.log(self.scores[rows] / self.scores[rows].sum(axis=0))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "terms": self.terms, "scores": self.scores}

    def word_vote(self, word: str) -> np.ndarray:
        """A word's log frequency by language, or the mean over its longest known n-grams."""
        known = self.terms.get(" " + word)
        if known is not None:
            return self.scores[known]
        for size in NGRAM_LENGTHS:
            found = [self.terms[g] for g in ngrams(word, size) if g in self.terms]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))

    def _places(self, words: list[str]) -> list[int]:
        """Rows of ``votes`` for these words; votes are kept for later texts until the table is full."""
        if not hasattr(self, "votes") or len(self.seen) + len(words) > len(self.votes):
            self.seen: dict[str, int] = {}
            self.votes = np.zeros((max(len(words), KEPT_VOTES // len(self.languages)), len(self.languages)))
        for word in words:
            if word not in self.seen:
                self.votes[len(self.seen)] = self.word_vote(word)
                self.seen[word] = len(self.seen)
        return [self.seen[word] for word in words]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its posterior probability; ``und`` without letters or languages."""
        words = letters_of(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        places = self._places(list(words))
        votes = np.fromiter(words.values(), float, len(words)) @ self.votes[places]
        odds = np.exp(votes - votes.max())
        best = int(votes.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit on at most about ``TRAINING_DOCUMENTS`` rows of each language, chosen by a hash of the text."""
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}    # one row per language
    if not sizes:
        return LanguageModel([])
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(min(1.0, TRAINING_DOCUMENTS / n))) for k, n in sizes.items()))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    counts = labelled.filter(draw < share).mapInArrow(_term_counts, "lang string, size int, term string, n long") \
        .groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "term"))
    limit = F.when(F.col("size") == 0, WORDS_PER_LANGUAGE).otherwise(NGRAMS_PER_LANGUAGE)
    kept = counts.withColumn("place", place).filter(F.col("place") <= limit).drop("place")
    return LanguageModel(list(zip(*kept.toArrow().to_pydict().values(), strict=True)))


def language_of(model: LanguageModel, docs: DataFrame) -> Callable[..., Column]:
    """A column function giving ``lang_pred`` and ``score`` for a text column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return row_function(lambda text: shared.value.predict(text), "lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    A null text or one without letters is ``und`` with score 0. Rows without an id count as not held out. Repeated
    rows are judged alike.
    """
    docs = read_columns(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2
    predict = language_of(learn_languages(docs.filter(~held_out)), docs)
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select("doc_id", "held_out", "p.*")
