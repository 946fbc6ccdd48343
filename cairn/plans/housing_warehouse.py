"""Housing warehouse: dimensions, the sale fact, marts, checks and reconciliation.

Built on the staged rows of :mod:`cairn.plans.housing`. Accepted survivors
become sale facts keyed by an event hash; agents are a type-2 dimension
joined point-in-time; marts aggregate the fact by month, state and segment.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import codes
from cairn.functions.dates import calendar_columns
from cairn.operators.joins import join_checked
from cairn.operators.ranking import global_row_number
from cairn.operators.stats import exact_median
from cairn.operators.warehouse import insert_missing, point_in_time, scd2_history
from cairn.plans import housing
from cairn.session import materialise
from cairn.sources.tables import read_table

ACCEPTED = ("accepted", "accepted_with_warning")
LOW_SCORE = 40


def geography_key() -> Column:
    return F.md5(F.concat_ws("|", F.coalesce(F.lower("suburb"), F.lit("")), F.coalesce("postcode_clean", F.lit("")),
                             F.coalesce("state_code", F.lit("")), F.coalesce(F.lower("council_area"), F.lit(""))))


def geography_dimension(std: DataFrame) -> DataFrame:
    """One member per natural key of suburb, postcode, state and council.

    Each attribute is the maximum non-NULL value over the key's rows; rows
    without a state are ignored.
    """
    rows = std.where(F.col("state_code").isNotNull()).withColumn("geography_natural_key", geography_key())
    dim = rows.groupBy("geography_natural_key").agg(
        F.max("suburb").alias("suburb"), F.max("postcode_clean").alias("postcode"),
        F.max("state_code").alias("state_code"), F.max("council_area").alias("council_area"),
        F.max("region").alias("region"))
    return dim.select("geography_natural_key", "suburb", "postcode", "state_code",
                      codes.state_name("state_code").alias("state_name"), "council_area", "region")


def date_dimension(std: DataFrame, load_date: dt.date = housing.LOAD_DATE) -> DataFrame:
    """One row per day between the earliest and latest valid sale date."""
    valid = std.where(F.col("sale_date").isNotNull() & (F.col("sale_date") <= F.lit(load_date)))
    bounds = valid.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    cal = calendar_columns(F.col("date"))
    return days.select("date", cal["date_key"].alias("date_key"), cal["day_name"].alias("day_name"),
                       cal["month_name"].alias("month_name"), cal["iso_week"].alias("iso_week"),
                       cal["quarter"].alias("quarter"), cal["month_start"].alias("month_start_date"),
                       cal["month_end"].alias("month_end_date"), cal["is_weekend"].alias("is_weekend"),
                       cal["fiscal_year"].alias("fiscal_year"))


def agent_dimension(staged: DataFrame) -> DataFrame:
    """Type-2 agent versions from dated, non-rejected rows.

    On one date the best-scored, latest row stands for the agent; a version
    changes when name, agency or any digit of the phone changes. The phone
    itself is stored only as its mask.
    """
    rows = staged.where((F.col("record_disposition") != "rejected") & F.col("agent_name").isNotNull())
    return scd2_history(rows, "agent_natural_key", ["agent_name", "agency_name", "agent_phone_masked"],
                        "sale_date", [F.desc("quality_score"), F.desc("batch_id"), F.desc("source_line")],
                        details=F.col("agent_details_hash"))


def event_hash() -> Column:
    """MD5 of id, date, lower-case address and price; NULL id or date are skipped."""
    return F.md5(F.concat_ws("|", F.col("listing_id"), F.col("sale_date").cast("string"),
                             F.coalesce(F.lower("address"), F.lit("")),
                             F.coalesce(F.col("sale_price_aud").cast("decimal(14,2)").cast("string"), F.lit(""))))


def fact_candidates(staged: DataFrame) -> DataFrame:
    """Accepted survivors with measures, dimension keys and the event hash (one projection)."""
    acc = staged.where(F.col("record_disposition").isin(*ACCEPTED))
    return acc.select(
        "batch_id", "source_file", "source_line", "listing_id", "source", "sale_date", "sale_date_precision", "address",
        "suburb", "state_code", "postcode_clean", "council_area", "property_type_code", "sale_method", "sale_price_aud",
        "price_source", "land_size_sqm", "has_pool", "has_garage", "weekly_rent_aud", "suburb_median_price",
        "rba_cash_rate_pct", "market_sentiment", "auction_clearance_rate_pct", "property_count_suburb",
        F.when(F.col("toilets").between(0, 20), F.col("toilets")).alias("toilets"),
        "agent_natural_key", "agency_name", "duplicate_class", "quality_score", "warning_count",
        event_hash().alias("event_hash"), geography_key().alias("geography_natural_key"),
        F.date_format("sale_date", "yyyyMMdd").cast("int").alias("date_key"),
        *housing.measure_columns())


def merge_facts(candidates: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One fact per event hash: greatest score, least warnings, newest lineage, the rest kept.

    A fact that is already in ``existing`` keeps its attributes, also when an
    earlier batch arrives late; among new rows the earliest batch supplies
    them. All choices are aggregates, so the merge is one shuffle on the event
    hash and a replay of the same batch changes nothing.
    """
    rows = candidates.withColumn("__new", F.lit(True))
    if existing is not None:
        rows = existing.withColumn("__new", F.lit(False)).unionByName(rows.select(*existing.columns, "__new"))
    keep = [c for c in rows.columns if c not in ("event_hash", "quality_score", "warning_count", "batch_id",
                                                 "source_file", "source_line", "__new")]
    agg = rows.groupBy("event_hash").agg(
        F.max("quality_score").alias("quality_score"), F.min("warning_count").alias("warning_count"),
        F.max(F.struct("batch_id", "source_line", "source_file")).alias("__latest"),
        F.min_by(F.struct(*keep), F.struct("__new", "batch_id", "source_line")).alias("__first"))
    return agg.select("event_hash", *[F.col(f"__first.{c}").alias(c) for c in keep], "quality_score",
                      "warning_count", F.col("__latest.batch_id").alias("batch_id"),
                      F.col("__latest.source_file").alias("source_file"), F.col("__latest.source_line").alias("source_line"))


def sale_facts(staged: DataFrame, agents: DataFrame) -> DataFrame:
    """Merged sale facts with the agent version valid on the sale date."""
    facts = merge_facts(fact_candidates(staged))
    return point_in_time(facts, agents.withColumn("agent_version_key", F.concat_ws(
        "#", "agent_natural_key", F.col("valid_from").cast("string"))),
        "agent_natural_key", "sale_date", ["agent_version_key"])


def rejects(staged: DataFrame) -> DataFrame:
    """Rejected rows with lineage, score and a four-slot reason array."""
    reasons = F.array(*[F.when(F.col(f), F.lit(f)) for f in housing.CRITICAL_FLAGS])
    return staged.where(F.col("record_disposition") == "rejected").select(
        "batch_id", "source_file", "source_line", "listing_id", "duplicate_class", "quality_score",
        reasons.alias("rejection_reasons"))


# --------------------------------------------------------------------- marts

def sales_frame(facts: DataFrame) -> DataFrame:
    return facts.withColumn("sale_month", F.trunc("sale_date", "month"))


def monthly_market(sales: DataFrame) -> DataFrame:
    """By month, state and type: count, exact medians, means and three-month trends."""
    keys = ["sale_month", "state_code", "property_type_code"]
    agg = sales.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.round(F.avg("sale_price_aud"), 2).cast("decimal(14,2)").alias("avg_price"),
        F.round(F.avg("gross_rental_yield_pct"), 3).cast("decimal(10,3)").alias("avg_rental_yield_pct"),
        F.round(F.avg("quality_score"), 2).cast("double").alias("avg_quality_score"))
    med_price = exact_median(sales, keys, "sale_price_aud", "median_price")
    med_days = exact_median(sales, keys, "days_on_market", "median_days_on_market")
    m = agg.join(med_price, keys, "left").join(med_days, keys, "left")
    w = Window.partitionBy("state_code", "property_type_code").orderBy("sale_month")
    prev = F.lag("median_price").over(w)
    return m.select(
        *keys, "sales_count", "median_price", "avg_price", "median_days_on_market", "avg_rental_yield_pct",
        "avg_quality_score", prev.alias("prev_median_price"),
        F.when(prev > 0, F.round((F.col("median_price") - prev) / prev * 100, 2)).alias("median_price_change_pct"),
        F.avg("median_price").over(w.rowsBetween(-2, 0)).alias("rolling_3_month_mean_median"),
        F.sum("sales_count").over(w.rowsBetween(-2, 0)).alias("rolling_3_month_sales"))


def segment_performance(sales: DataFrame) -> DataFrame:
    """By month, state, bedroom band and price band: count, means, quick-sale and above-median shares."""
    b = F.col("bedrooms")
    bed = (F.when(b.isNull(), "unknown").when(b <= 2, "0-2").when(b == 3, "3").when(b == 4, "4").otherwise("5+"))
    p = F.col("sale_price_aud")
    band = F.when(p < 500000, "<500k").when(p < 1000000, "500k-1m").when(p < 2000000, "1m-2m").otherwise("2m+")
    quick = F.when(F.col("days_on_market").isNotNull(), (F.col("days_on_market") <= 30).cast("int"))
    above = F.when(F.col("price_to_suburb_median").isNotNull(), (F.col("price_to_suburb_median") > 1).cast("int"))
    return sales.groupBy("sale_month", "state_code", bed.alias("bedroom_band"), band.alias("price_band")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.round(F.avg(p), 2).cast("decimal(14,2)").alias("avg_price"),
        F.avg("days_on_market").alias("avg_days_on_market"),
        F.avg(quick).alias("quick_sale_share"), F.avg(above).alias("above_suburb_median_share"))


def executive_kpis(monthly: DataFrame) -> DataFrame:
    """Month and state headline figures rolled up from the monthly mart."""
    n = F.col("sales_count")
    return monthly.groupBy("sale_month", "state_code").agg(
        F.sum(n).alias("total_sales"),
        F.round(F.try_divide(F.sum(F.col("median_price") * n), F.sum(n)), 2).alias("weighted_median_price"),
        F.round(F.avg("median_days_on_market"), 2).alias("avg_median_days_on_market"),
        F.round(F.avg("median_price_change_pct"), 2).alias("avg_median_price_change_pct"),
        F.round(F.avg("avg_quality_score"), 2).alias("avg_quality_score"))


def cohort_speed(sales: DataFrame) -> DataFrame:
    """By sale month and type, known durations only: median days and shares sold within 30/60/90 days."""
    known = sales.where(F.col("days_on_market").isNotNull())
    keys = ["sale_month", "property_type_code"]
    d = F.col("days_on_market")
    agg = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sales_count"),
        *[F.round(F.avg((d <= k).cast("int")) * 100, 2).alias(f"pct_within_{k}_days") for k in (30, 60, 90)])
    return agg.join(exact_median(known, keys, "days_on_market", "median_days_on_market"), keys)


def price_bands(sales: DataFrame) -> DataFrame:
    """Sales per state under 500k, 500k to under 1m, and 1m or more, with mean yield."""
    p = F.col("sale_price_aud")
    return sales.groupBy("state_code").agg(
        F.count_if(p < 500000).alias("under_500k"),
        F.count_if((p >= 500000) & (p < 1000000)).alias("from_500k_to_1m"),
        F.count_if(p >= 1000000).alias("one_million_plus"),
        F.round(F.avg("gross_rental_yield_pct"), 3).alias("avg_rental_yield_pct"))


def relative_price(sales: DataFrame, min_ratios: int = 5) -> DataFrame:
    """By state, suburb and type with enough known ratios: median ratio and share above 1.10."""
    keys = ["state_code", "suburb", "property_type_code"]
    known = sales.where(F.col("price_to_suburb_median").isNotNull())
    agg = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ratio_count"),
        F.avg((F.col("price_to_suburb_median") > 1.10).cast("int")).alias("share_above_1_10"))
    agg = agg.where(F.col("ratio_count") >= min_ratios)
    medians = exact_median(known, keys, "price_to_suburb_median", "median_price_ratio") \
        .withColumnsRenamed({k: f"m_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"m_{k}")) for k in keys]      # a suburb may be unknown
    return agg.join(medians, same).drop(*(f"m_{k}" for k in keys))


def prior_year_change(sales: DataFrame) -> DataFrame:
    """Each month and state's median price against the same month a year earlier."""
    keys = ["sale_month", "state_code"]
    med = exact_median(sales, keys, "sale_price_aud", "median_price")
    prior = med.select(F.add_months("sale_month", 12).alias("sale_month"), "state_code",
                       F.col("median_price").alias("prior_year_median_price"))
    j = med.join(prior, keys, "left")
    return j.select(*keys, "median_price", "prior_year_median_price",
                    F.round(F.try_divide((F.col("median_price") - F.col("prior_year_median_price")) * 100,
                                         F.col("prior_year_median_price")), 2).alias("change_pct"))


def share_of_month(sales: DataFrame) -> DataFrame:
    """Sales count and value by month and state, with the state's share of the month's count."""
    agg = sales.groupBy("sale_month", "state_code").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("sale_price_aud").alias("sales_value"))
    month_total = F.sum("sales_count").over(Window.partitionBy("sale_month"))
    return agg.withColumn("pct_of_month_sales", F.round(F.col("sales_count") * 100.0 / month_total, 2))


def volume_anomalies(sales: DataFrame, z: float = 2.0) -> DataFrame:
    """Monthly state counts at least ``z`` sample deviations from the state's mean monthly count."""
    monthly = sales.groupBy("state_code", "sale_month").agg(F.count(F.lit(1)).alias("sales_count"))
    w = Window.partitionBy("state_code")
    m = monthly.withColumns({"mean_count": F.avg("sales_count").over(w),
                             "sd_count": F.stddev_samp("sales_count").over(w)})
    m = m.withColumn("z_score", F.try_divide(F.col("sales_count") - F.col("mean_count"), F.col("sd_count")))
    return m.where((F.col("sd_count") > 0) & (F.abs(F.col("sales_count") - F.col("mean_count")) >= z * F.col("sd_count")))


def agency_quality_rank(sales: DataFrame, min_sales: int = 10) -> DataFrame:
    """Agencies with enough sales dense-ranked by warning rate, then mean score descending."""
    agency = F.coalesce(F.col("agency_name"), F.lit("Unknown"))
    agg = sales.groupBy(agency.alias("agency_name")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.avg((F.col("warning_count") > 0).cast("int")).alias("warning_rate"),
        F.avg("quality_score").alias("avg_quality_score"))
    agg = agg.where(F.col("sales_count") >= min_sales)
    # One row per agency: a frame bounded by the number of agencies.
    w = Window.orderBy(F.asc("warning_rate"), F.desc("avg_quality_score"))
    return agg.withColumn("quality_rank", F.dense_rank().over(w))


def price_quartiles(sales: DataFrame, n: int = 4) -> DataFrame:
    """Price quartiles within state and type: count, minimum and maximum of each.

    Positions come from a distributed global row number over (state, type,
    price, event hash), so a state holding a third of all sales is never
    sorted inside one task; ``ntile`` buckets follow from each row's position
    and its group's size.
    """
    keys = ["state_code", "property_type_code"]
    s = sales.where(F.col("sale_price_aud").isNotNull()).select(*keys, "sale_price_aud", "event_hash")
    ranked = global_row_number(s, [F.asc_nulls_first(k) for k in keys] + [F.asc("sale_price_aud"), F.asc("event_hash")])
    groups = ranked.groupBy(*keys).agg(F.min("row_number").alias("__start"), F.count(F.lit(1)).alias("__n"))
    groups = groups.select(*[F.col(k).alias("__g_" + k) for k in keys], "__start", "__n")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col("__g_" + k)) for k in keys])
    j = join_checked(ranked, groups, same).select(
        *keys, "sale_price_aud", (F.col("row_number") - F.col("__start") + 1).alias("p"), "__n")
    base, rem = F.floor(F.col("__n") / n), F.col("__n") % n
    big = rem * (base + 1)
    bucket = F.when(F.col("p") <= big, F.floor((F.col("p") - 1) / (base + 1)) + 1) \
        .otherwise(rem + F.floor((F.col("p") - 1 - big) / base) + 1)
    return j.groupBy(*keys, bucket.cast("int").alias("price_quartile")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.min("sale_price_aud").alias("min_price"),
        F.max("sale_price_aud").alias("max_price"))


# --------------------------------------------------------- checks and audits

def quality_summary(staged: DataFrame) -> DataFrame:
    """By batch, disposition and duplicate class: rows, mean score, critical flags and issue rates."""
    crit = sum(F.col(f).cast("int") for f in housing.CRITICAL_FLAGS)
    return staged.groupBy("batch_id", "record_disposition", "duplicate_class").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("quality_score").cast("double").alias("average_quality_score"),
        F.sum(crit).cast("long").alias("critical_issue_count"),
        F.avg(F.col("postcode_state_mismatch").cast("int")).alias("postcode_state_issue_rate"),
        F.avg(F.col("invalid_year_built").cast("int")).alias("invalid_year_issue_rate"))


def issue_prevalence(scored: DataFrame) -> DataFrame:
    """Row total and the rate of each critical flag and the postcode flag."""
    flags = list(housing.CRITICAL_FLAGS) + ["postcode_state_mismatch"]
    return scored.agg(F.count(F.lit(1)).alias("total_rows"),
                      *[F.avg(F.col(f).cast("int")).cast("double").alias(f + "_rate") for f in flags])


def run_checks(raw: DataFrame, staged: DataFrame, facts: DataFrame, geography: DataFrame,
               raise_on_failure: bool = False) -> DataFrame:
    """Critical and warning checks: name, severity, failure count and pass state.

    Each table is read by one aggregate; the single-row results are turned
    into check rows. With ``raise_on_failure`` a failed critical check raises
    after the results are computed.
    """
    required = (F.col("listing_id").isNull() | F.col("sale_date").isNull() | F.col("sale_price_aud").isNull()
                | F.col("state_code").isNull())
    f = facts.agg(F.count_if(required).alias("required"), F.count(F.lit(1)).alias("n"),
                  F.count_distinct("event_hash").alias("distinct_hash"),
                  F.count_if(F.col("quality_score") < LOW_SCORE).alias("low_score"))
    orphans = facts.join(geography.select("geography_natural_key"), "geography_natural_key", "left_anti") \
        .agg(F.count(F.lit(1)).alias("orphans"))
    counts = housing.line_fields(raw).agg(F.count(F.lit(1)).alias("raw_lines")) \
        .select(F.lit(1).alias("__k"), "*") \
        .join(staged.agg(F.count(F.lit(1)).alias("staged_rows")).select(F.lit(1).alias("__k"), "*"), "__k")
    # All sides are single aggregate rows, joined one-to-one on a constant key.
    one = (f.select(F.lit(1).alias("__k"), "*").join(orphans.select(F.lit(1).alias("__k"), "*"), "__k")
           .join(counts, "__k"))
    checks = [
        ("fact_required_values", "critical", F.col("required")),
        ("fact_unique_event_hash", "critical", F.col("n") - F.col("distinct_hash")),
        ("fact_geography_key_exists", "critical", F.col("orphans")),
        ("raw_count_equals_staged", "critical", F.abs(F.col("raw_lines") - F.col("staged_rows"))),
        ("fact_low_quality_score", "warning", F.col("low_score"))]
    checks = F.array(*[F.struct(F.lit(n).alias("check_name"), F.lit(sev).alias("severity"),
                                v.cast("long").alias("failed_rows")) for n, sev, v in checks])
    out = one.select(F.inline(checks)).withColumn(
        "passed", (F.col("severity") == "warning") | (F.col("failed_rows") == 0))
    if raise_on_failure:
        failed = out.where(~F.col("passed")).select("check_name").collect()  # at most five rows
        if failed:
            raise RuntimeError("critical checks failed: " + ", ".join(r.check_name for r in failed))
    return out


def reconcile_batches(raw: DataFrame, staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Per batch: file, staged, candidate, rejected, duplicate and fact rows; raw = clean + removed."""
    d = F.col("record_disposition")
    per = staged.groupBy("batch_id", "source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(d.isin(*ACCEPTED)).alias("candidate_rows"),
        F.count_if(d == "rejected").alias("rejected_rows"),
        F.count_if(d == "duplicate_exact").alias("exact_duplicate_rows"),
        F.count_if(d == "duplicate_variant").alias("variant_duplicate_rows"))
    files = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_rows"))
    fact_rows = facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    j = per.join(files, "source_file", "left").join(fact_rows, "batch_id", "left")
    removed = F.col("rejected_rows") + F.col("exact_duplicate_rows") + F.col("variant_duplicate_rows")
    return j.select("batch_id", "source_file", "file_rows", "staged_rows", "candidate_rows", "rejected_rows",
                    "exact_duplicate_rows", "variant_duplicate_rows",
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
                    (F.col("file_rows") - F.col("staged_rows")).alias("repeated_file_rows"),
                    (F.col("staged_rows") == F.col("candidate_rows") + removed).alias("balanced"))


def build_warehouse(raw: DataFrame, target: str | None = None) -> dict[str, DataFrame]:
    """Raw load, scored staging, survivorship, dimensions, fact merge, rejects, marts and checks.

    Staging is materialised once under the session's checkpoint folder (it
    feeds every later table). With ``target`` each table is written under it.
    """
    staged = materialise(housing.staged(raw), "housing-staged")
    geography = geography_dimension(staged)
    agents = agent_dimension(staged)
    facts = sale_facts(staged, agents)
    sales = sales_frame(facts)
    monthly = monthly_market(sales)
    tables = {
        "raw_listings": housing.raw_layer(raw), "stg_listings": staged, "dim_geography": geography,
        "dim_date": date_dimension(staged), "dim_agent": agents, "fact_sale": facts, "rejects": rejects(staged),
        "mart_monthly_market": monthly, "mart_segment_performance": segment_performance(sales),
        "mart_quality_summary": quality_summary(staged),
        "checks": run_checks(raw, staged, facts, geography),
    }
    if target:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{target}/{name}")
    return tables


# ---------------------------------------------------------------- entry points

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_rows")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return housing.staged(_raw(spark, root))


def _sales(spark: SparkSession, root: str) -> DataFrame:
    # The marts need no agent version, so they read the merged facts without that join.
    # Each mart reads the sales in several differently pruned branches (aggregates,
    # exact medians, prior periods), which would each re-run staging; the sales are
    # stored once under the checkpoint folder and every branch reads that copy.
    return materialise(sales_frame(merge_facts(fact_candidates(_staged(spark, root)))), "housing-sales")


def geography_dimension_query(spark: SparkSession, root: str) -> DataFrame:
    return geography_dimension(housing.standardise(_raw(spark, root)))


def housing_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return date_dimension(housing.standardise(_raw(spark, root)))


def agent_scd2_merge(spark: SparkSession, root: str) -> DataFrame:
    return agent_dimension(_staged(spark, root))


def _stored_staging(raw: DataFrame) -> DataFrame:
    # Facts, the agent dimension and the checks each read staging; it is stored
    # once under the checkpoint folder so those branches do not each re-run it.
    return materialise(housing.staged(raw), "housing-staged")


def listing_fact_load(spark: SparkSession, root: str) -> DataFrame:
    staged = _stored_staging(_raw(spark, root))
    return sale_facts(staged, agent_dimension(staged))


def listing_reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return rejects(_staged(spark, root))


def housing_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality_summary(_staged(spark, root))


def housing_issue_prevalence(spark: SparkSession, root: str) -> DataFrame:
    return issue_prevalence(housing.score(housing.standardise(housing.scored_lines(_raw(spark, root)))))


def housing_monthly_market(spark: SparkSession, root: str) -> DataFrame:
    return monthly_market(_sales(spark, root))


def housing_segment_performance(spark: SparkSession, root: str) -> DataFrame:
    return segment_performance(_sales(spark, root))


def housing_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return executive_kpis(monthly_market(_sales(spark, root)))


def housing_cohort_speed(spark: SparkSession, root: str) -> DataFrame:
    return cohort_speed(_sales(spark, root))


def housing_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return price_bands(_sales(spark, root))


def housing_relative_price(spark: SparkSession, root: str) -> DataFrame:
    return relative_price(_sales(spark, root))


def housing_prior_year_change(spark: SparkSession, root: str) -> DataFrame:
    return prior_year_change(_sales(spark, root))


def housing_share_of_month(spark: SparkSession, root: str) -> DataFrame:
    return share_of_month(_sales(spark, root))


def housing_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return volume_anomalies(_sales(spark, root))


def agency_quality_rank_query(spark: SparkSession, root: str) -> DataFrame:
    return agency_quality_rank(_sales(spark, root))


def housing_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return price_quartiles(_sales(spark, root))


def housing_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    staged = _stored_staging(raw)
    facts = sale_facts(staged, agent_dimension(staged))
    return run_checks(raw, staged, facts, geography_dimension(staged))


def housing_batch_reconcile(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    staged = _stored_staging(raw)
    return reconcile_batches(raw, staged, sale_facts(staged, agent_dimension(staged)))


def housing_warehouse_build(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end build; returns the check results of the built warehouse."""
    return build_warehouse(_raw(spark, root))["checks"]


def geography_upsert(dim: DataFrame, std: DataFrame) -> DataFrame:
    """Insert geography members whose key is new; existing members stay untouched."""
    return insert_missing(dim, geography_dimension(std), ["geography_natural_key"])
