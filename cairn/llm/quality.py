"""Quality rules whose limits follow each language and source.

Every document is measured (symbols per word, repeated lines and phrases, word length). Each language and source
then gets one mergeable quantile sketch per measure, and the limits come from that group's own quantiles. The fewer
documents a group has, the more the limits of its language weigh in, and those of the whole corpus in turn.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, row_function, stored, words_of
from cairn.operators.joins import join_checked

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50          # percent of words inside repeated three-word phrases
BORROWED_DOCUMENTS = 200         # the wider group's limits weigh as much as so many documents
SPREADS = 5.0                    # a limit lies so many spreads beyond the median
SYMBOLS = "#*$%&|<>"
# Each measure with the least distance between its median and its limit. A share that is zero in three quarters of the
# documents has no spread of its own, so the margin alone decides how much of it is normal.
MARGINS = {"symbols_per_word": 0.2, "duplicate_line_share": 0.5, "repeated_share": 0.4, "word_length": 2.5}


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines, words in repeated three-word phrases, and lines with a word."""
    text = text or ""
    words = words_of(text)
    phrases = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(phrases)) < len(phrases):
        counts, covered = Counter(phrases), 0
        for start, phrase in enumerate(phrases):
            if counts[phrase] > 1:
                repeated += start + 3 - max(covered, start)
                covered = start + 3
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines))


_measured = row_function(
    measure_text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long")


def _shares(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {"symbols_per_word": m["n_symbols"] / words,
            "duplicate_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
            "repeated_share": m["n_repeat_words"] / words,
            "word_length": m["word_chars"] / words}


def base_failed(m: Column) -> Column:
    """Too few words, or more than half of them inside repeated phrases."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_SHARE * m["n_words"])


def group_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source with an upper limit for each measure.

    ``measured`` has ``lang``, ``source`` and the struct ``measured``. Sketches are built per task and merged, so a
    source with a third of all rows is never gathered. The limit is the median plus ``SPREADS`` times its distance from
    the tenth percentile or the upper quartile, whichever is larger. What a quarter of a source has is normal there, also
    when the median has none of it; junk in less than a quarter does not raise the limit.
    """
    shares = _shares(F.col("measured"))
    usable = measured.filter(F.col("measured.n_words") >= MIN_WORDS)
    groups = usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(c).alias(k) for k, c in shares.items()))
    groups = stored(groups, "quality-sketches")
    merged = [F.kll_merge_agg_double(k).alias(k) for k in shares]
    by_language = groups.groupBy(F.col("lang").alias("l_lang")).agg(F.sum("n").alias("n"), *merged)
    corpus = groups.agg(F.sum("n").alias("n"), *merged)

    def limit(sketch: str, k: str) -> Column:
        def at(q: float) -> Column:
            return F.kll_sketch_get_quantile_double(f"{sketch}.{k}", F.lit(q))
        return at(0.5) + F.greatest(F.lit(MARGINS[k]), SPREADS * (at(0.5) - at(0.1)), SPREADS * (at(0.75) - at(0.5)))

    def blended(own: Column, documents: str, wider: Column) -> Column:
        return (F.col(documents) * own + BORROWED_DOCUMENTS * wider) / (F.col(documents) + BORROWED_DOCUMENTS)

    chosen = F.struct(*(blended(limit("g", k), "g.n", blended(limit("l", k), "l.n", limit("c", k))).alias(k) for k in MARGINS))
    return groups.alias("g").join(by_language.alias("l"), F.col("g.lang").eqNullSafe(F.col("l_lang"))) \
        .crossJoin(F.broadcast(corpus.alias("c"))) \
        .select(F.col("g.lang").alias("limit_lang"), F.col("g.source").alias("limit_source"), chosen.alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``: within the group's limits and not failed by the base rules."""
    on = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    joined = join_checked(measured, limits, on, "left")
    m = F.col("measured")
    within = F.lit(True)
    for k, share in _shares(m).items():
        within = within & F.coalesce(share <= F.col("limits")[k], F.lit(True))
    return joined.withColumns({"base_failed": base_failed(m), "kept": ~base_failed(m) & within}) \
        .drop("limit_lang", "limit_source", "limits")


def filter_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Needs ``text``, ``lang`` and ``source``. A null text counts as empty and fails; null languages and sources form
    groups of their own; repeated rows are judged alike; other columns may have any names.
    """
    row = docs.select(F.struct(*docs.columns).alias("document"))
    # Stored with the measures, so that each text is measured once for the limits and the verdict.
    measured = stored(row.select("document", F.col("document.lang").alias("lang"), F.col("document.source").alias("source"),
                                 _measured(F.col("document.text")).alias("measured")), "measured-documents")
    limits = group_limits(measured.drop("document"))
    return judge(measured, limits).filter("kept").select("document.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_columns(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"])
    measured = stored(docs.select("doc_id", "lang", "source", _measured("text").alias("measured")), "quality-measures")
    return judge(measured, group_limits(measured)).select(
        "doc_id", *(F.col(f"measured.{c}").alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept", "lang", "source")
