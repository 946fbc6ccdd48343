"""URL filtering by rules and, where no rule fits, by trust that flows over links between hosts.

Trust starts at hosts whose pages the rules allow and follows the links. Distrust starts at hosts whose pages are
blocked and follows the links backwards, to hosts that refer to them. Both are counted in pages, so they compare on one
scale and pages elsewhere do not change a host's verdict. A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.common import read_columns, stored
from cairn.operators.joins import join_checked

# Rules as (verdict, host and path). A rule fits its host and all subdomains, and paths that start with its own.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
DAMPING = 0.85               # part of a host's rank that flows on over its links
TOLERANCE = 1e-3             # the flow has settled when no host's rank changes by a larger part of itself
MAX_DISTRUST = 1.0           # a host is blocked when its distrust exceeds so many times its trust

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without one or for a null url."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def match_rules(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else nulls.

    Rules are joined to the distinct hosts by every domain that a host belongs to, so long rule lists cost one lookup
    per domain. Only the few rules of a host are then compared with the paths.
    """
    split = [(verdict, rule, rule.partition("/")[0], "/" + rule.partition("/")[2]) for verdict, rule in rules]
    table = pages.sparkSession.createDataFrame(split, "verdict string, rule string, domain string, start string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    hosts = pages.select("host").distinct().select("host", F.explode(domains).alias("domain")).join(table, "domain") \
        .groupBy(F.col("host").alias("ruled_host")).agg(F.collect_list(
            F.struct(F.length("rule").alias("length"), "rule", "verdict", "start")).alias("rules"))
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    return join_checked(pages, hosts, F.col("host") == F.col("ruled_host"), "left") \
        .withColumn("best", best).withColumns({"rule": F.col("best.rule"), "rule_verdict": F.col("best.verdict")}) \
        .drop("ruled_host", "rules", "best")


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, links`` between different hosts, from the absolute links in each page's ``html``."""
    target = F.translate(F.col("target"), _UPPER, _LOWER)
    return pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target")) \
        .withColumn("target", target).filter("source <> target AND source <> ''") \
        .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread_rank(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank: ``host, rank`` from ``seeds`` (``host, mass``) along ``links``, in the unit of ``mass``.

    Each host passes ``DAMPING`` of its rank on, divided by its number of links; what remains comes from the seeds.
    The flow ends when every single host has settled, however small its part of the mass and however long its way.
    """
    seeds = seeds.select("host", F.col("mass").alias("seed"))
    if links.isEmpty():
        return seeds.withColumnRenamed("seed", "rank")
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    flows = stored(links.join(out, "source").select("source", "target", (DAMPING * F.col("links") / F.col("all")).alias("part")),
                   "host-flows")
    ranks = seeds.withColumnRenamed("seed", "rank")
    while True:
        arrived = flows.join(ranks.withColumnRenamed("host", "source"), "source") \
            .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("rank") * F.col("part")).alias("arrived"))
        after = seeds.join(arrived, "host", "full").select(
            "host", (F.coalesce(F.col("seed") * (1 - DAMPING), F.lit(0.0)) + F.coalesce("arrived", F.lit(0.0))).alias("rank"))
        after = stored(after, "host-ranks")
        now, before = F.coalesce("rank", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
        change = after.join(ranks.withColumnRenamed("rank", "before"), "host", "full") \
            .agg(F.max(F.abs(now - before) / F.greatest(now, before))).first()[0]
        ranks = after
        if (change or 0.0) < TOLERANCE:
            return ranks


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` with the trust and distrust of hosts, for every row of ``pages``.

    Needs ``page_id, url, html``. A null url, or one without ``://``, has an empty host and path, fits no rule and is
    allowed, as are hosts that no link connects to a seed. Repeated rows are judged alike. An empty table gives no rows.
    """
    located = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    links = stored(host_links(located), "host-links")
    ruled = stored(match_rules(located.drop("html"), rules), "ruled-pages")
    counts = ruled.filter("rule IS NOT NULL").groupBy("host", "rule_verdict").agg(F.count(F.lit(1)).cast("double").alias("mass"))
    trust = spread_rank(links, counts.filter("rule_verdict = 'allow'").select("host", "mass"))
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    distrust = spread_rank(back, counts.filter("rule_verdict = 'block'").select("host", "mass"))
    ranks = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full") \
        .select(F.col("host").alias("ranked_host"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")))
    blocked = F.col("distrust") > MAX_DISTRUST * F.col("trust")
    return join_checked(ruled, ranks, F.col("host") == F.col("ranked_host"), "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(blocked, "block"), F.lit("allow")).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored page may be used, by its url and by the hosts around it."""
    return judge_urls(read_columns(spark, tables_dir, "pages", ["page_id", "url", "html"]))
