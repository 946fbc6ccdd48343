"""Emergency department encounters: cleaning, classification and KPIs.

The facility list is a small reference table with a fixed size, so it is
broadcast; encounter volumes only ever sit on the probe side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.joins import join_checked
from cairn.operators.ranking import first_per_key
from cairn.sources.tables import read_table

VALID_AGE = (0, 120)
# Triage category 1..5 and its target wait in minutes.
TRIAGE_TARGET_MINUTES = {1: 0, 2: 10, 3: 30, 4: 60, 5: 120}
LONG_STAY_MINUTES = 240
BREAKDOWN_DIMENSIONS = ("month", "state", "region_type", "triage_category", "presentation_group")


def clean_encounters(raw: DataFrame, facilities: DataFrame) -> DataFrame:
    """One row per encounter id with trimmed labels, standard sex codes and quality flags.

    Among rows sharing an id the earliest arrival, then latest departure, wins.
    Waits, admission and outliers are kept; a bad age is flagged and nulled.
    """
    one = first_per_key(raw, ["encounter_id"], [F.asc("arrival_ts"), F.desc("departure_ts")])
    sex = F.lower(F.trim("sex"))
    known = facilities.select(F.col("facility_code").alias("__known")).distinct()
    age_ok = F.col("age").between(*VALID_AGE)
    cleaned = one.select(
        "encounter_id", "arrival_ts", "departure_ts",
        F.trim("facility_code").alias("facility_code"), F.trim("state").alias("state"),
        F.trim("region_type").alias("region_type"),
        F.when(age_ok, F.col("age")).alias("age"),
        F.when(sex.isin("f", "female"), "F").when(sex.isin("m", "male"), "M").alias("sex"),
        "triage_category", F.trim("presentation_group").alias("presentation_group"),
        "wait_minutes", "admitted",
        (F.col("age").isNotNull() & ~age_ok).alias("bad_age"),
        (F.col("departure_ts") < F.col("arrival_ts")).alias("bad_date_order"))
    # The facility list is a small dimension: broadcast once its size is checked.
    flagged = join_checked(cleaned, known, F.col("facility_code") == F.col("__known"), "left")
    return flagged.select(
        "encounter_id", "arrival_ts", "departure_ts", "facility_code", "state", "region_type", "age", "sex",
        "triage_category", "presentation_group", "wait_minutes", "admitted", "bad_age",
        F.col("__known").isNull().alias("unknown_facility"),
        F.coalesce("bad_date_order", F.lit(False)).alias("bad_date_order"))


def classify_encounters(clean: DataFrame) -> DataFrame:
    """Age group, calendar parts, shift, triage-target attainment and long stays."""
    age = F.col("age")
    minutes = F.hour("arrival_ts") * 60 + F.minute("arrival_ts")
    target_map = F.create_map(*[x for k, v in TRIAGE_TARGET_MINUTES.items() for x in (F.lit(k), F.lit(v))])
    target = F.try_element_at(target_map, F.col("triage_category"))
    stay = F.when(~F.col("bad_date_order"),
                  F.expr("timestampdiff(MINUTE, arrival_ts, departure_ts)"))
    return clean.select(
        "*",
        F.when(age < 18, "0-17").when(age < 45, "18-44").when(age < 65, "45-64").when(age.isNotNull(), "65+")
        .alias("age_group"),
        F.trunc(F.to_date("arrival_ts"), "month").alias("month_start"),
        F.year("arrival_ts").alias("arrival_year"),
        F.date_format("arrival_ts", "EEEE").alias("weekday"),
        F.when((minutes >= 7 * 60) & (minutes < 15 * 60), "day")
        .when((minutes >= 15 * 60) & (minutes < 23 * 60), "evening").otherwise("night").alias("shift"),
        target.cast("int").alias("target_minutes"),
        (F.col("wait_minutes") <= target).alias("within_target"),
        stay.cast("long").alias("stay_minutes"),
        (stay > LONG_STAY_MINUTES).alias("long_stay"))


def _rate(flag: str):
    """Share of true values among the non-NULL values of a flag."""
    return F.try_divide(F.count_if(F.col(flag)), F.count(flag)).cast("double")


def _kpi_aggregates():
    rate = _rate
    return [
        F.count(F.lit(1)).alias("encounters"),
        F.avg("wait_minutes").cast("double").alias("mean_wait"),
        F.median("wait_minutes").cast("double").alias("median_wait"),
        rate("within_target").alias("within_target_rate"),
        F.try_divide(F.count_if(F.col("admitted")), F.count(F.lit(1))).cast("double").alias("admission_rate"),
        rate("long_stay").alias("long_stay_rate"),
    ]


def encounter_kpis(classified: DataFrame, raw: DataFrame) -> DataFrame:
    """Headline KPIs in one row.

    Medians of waits use Spark's exact percentile, whose buffer holds one
    entry per distinct wait (a bounded domain of minutes), merged map-side.
    """
    main = classified.agg(*_kpi_aggregates(), F.avg("stay_minutes").cast("double").alias("mean_stay_minutes"))
    years = classified.groupBy("arrival_year").agg(F.count(F.lit(1)).alias("n"))
    change = years.agg(F.map_from_entries(F.collect_list(F.struct("arrival_year", "n"))).alias("m"),
                       F.max("arrival_year").alias("y"))
    latest = F.try_element_at("m", F.col("y"))
    before = F.try_element_at("m", F.col("y") - 1)
    change = change.select(F.lit(1).alias("__k"),
                           F.try_divide((latest - before) * 100.0, before).cast("double").alias("volume_change_pct"))
    raw_stats = raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                        F.count_if(F.col("wait_minutes").isNull()).alias("__missing"))
    raw_stats = raw_stats.select(F.lit(1).alias("__k"), "raw_rows",
                                 F.try_divide(F.col("__missing"), F.col("raw_rows")).cast("double")
                                 .alias("missing_wait_rate"))
    # Each side is a single aggregate row; the constant key joins them one-to-one.
    out = main.select(F.lit(1).alias("__k"), "*").join(change, "__k", "left").join(raw_stats, "__k", "left")
    return out.select("encounters", "mean_wait", "median_wait", "within_target_rate", "admission_rate",
                      "long_stay_rate", "mean_stay_minutes", "volume_change_pct", "raw_rows", "missing_wait_rate")


def encounter_breakdowns(classified: DataFrame, dimensions=BREAKDOWN_DIMENSIONS) -> DataFrame:
    """The clean-row KPIs by each dimension's members (NULL is its own member).

    Each row is expanded once per dimension, the same plan a GROUPING SETS
    query produces, and all dimensions aggregate in one shuffle.
    """
    members = {
        "month": F.date_format("month_start", "yyyy-MM"),
        "state": F.col("state"),
        "region_type": F.col("region_type"),
        "triage_category": F.col("triage_category").cast("string"),
        "presentation_group": F.col("presentation_group"),
    }
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), members[d].alias("member")) for d in dimensions])
    expanded = classified.select(F.inline(pairs), "wait_minutes", "within_target", "admitted", "long_stay")
    return expanded.groupBy("dimension", "member").agg(*_kpi_aggregates())


def orphan_facilities(clean: DataFrame) -> DataFrame:
    """Facility codes on encounters that match no known facility, each once."""
    return (clean.where("unknown_facility").groupBy("facility_code")
            .agg(F.count(F.lit(1)).alias("encounters"), F.min("arrival_ts").alias("first_arrival"),
                 F.max("arrival_ts").alias("last_arrival")))


def bed_occupancy(clean: DataFrame, facilities: DataFrame) -> DataFrame:
    """Per facility and day: arrivals, patient hours, and the most patients present at once against the beds.

    Stays are split at midnight, so a day is complete in itself. Arrivals and departures of one moment are netted
    before they are summed up, so a patient who leaves as another arrives does not count beside them. The running sum is
    over one facility's moments of one day.
    """
    stays = clean.where(~F.col("unknown_facility") & (F.col("departure_ts") > F.col("arrival_ts")))
    first, last = F.to_date("arrival_ts"), F.to_date(F.col("departure_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    days = stays.select("facility_code", "arrival_ts", "departure_ts", F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    parts = days.select("facility_code", "day", (F.col("arrival_ts") >= midnight).alias("arrived"),
                        F.greatest("arrival_ts", midnight).alias("start"), F.least("departure_ts", next_midnight).alias("end"))
    totals = parts.groupBy("facility_code", "day").agg(
        F.count_if("arrived").alias("arrivals"),
        (F.sum(F.expr("timestampdiff(MICROSECOND, start, end)")) / 3.6e9).alias("patient_hours"))
    moves = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                    F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))
    net = parts.select("facility_code", "day", F.inline(moves)).groupBy("facility_code", "day", "moment").agg(F.sum("change").alias("change"))
    present = F.sum("change").over(Window.partitionBy("facility_code", "day").orderBy("moment"))
    peaks = net.withColumn("present", present).groupBy("facility_code", "day").agg(
        F.max("present").alias("peak_patients"), F.min_by("moment", F.struct(-F.col("present"), F.col("moment"))).alias("peak_at"))
    beds = facilities.select("facility_code", "bed_count")
    return join_checked(totals.join(peaks, ["facility_code", "day"]), beds, "facility_code", "left").select(
        "facility_code", "day", "arrivals", "patient_hours", "peak_patients", "peak_at", "bed_count",
        F.try_divide(100.0 * F.col("peak_patients"), F.col("bed_count")).alias("peak_occupancy_pct"))


def publish_workbook(raw: DataFrame, facilities: DataFrame, target: str) -> None:
    """Write the classified encounters, headline KPIs and breakdowns."""
    classified = classify_encounters(clean_encounters(raw, facilities))
    classified.write.mode("overwrite").parquet(f"{target}/encounters")
    encounter_kpis(classified, raw).write.mode("overwrite").parquet(f"{target}/kpis")
    encounter_breakdowns(classified).write.mode("overwrite").parquet(f"{target}/breakdowns")


# ---------------------------------------------------------------- entry points

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_encounters(read_table(spark, root, "encounters"), read_table(spark, root, "facilities"))


def ed_clean_encounters(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root)


def ed_classify_encounters(spark: SparkSession, root: str) -> DataFrame:
    return classify_encounters(_clean(spark, root)).select(
        "encounter_id", "age_group", "month_start", "arrival_year", "weekday", "shift", "target_minutes",
        "within_target", "stay_minutes", "long_stay")


def ed_kpis(spark: SparkSession, root: str) -> DataFrame:
    return encounter_kpis(classify_encounters(_clean(spark, root)), read_table(spark, root, "encounters"))


def ed_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return encounter_breakdowns(classify_encounters(_clean(spark, root)))


def ed_bed_occupancy(spark: SparkSession, root: str) -> DataFrame:
    return bed_occupancy(_clean(spark, root), read_table(spark, root, "facilities"))


def ed_orphan_facilities(spark: SparkSession, root: str) -> DataFrame:
    return orphan_facilities(_clean(spark, root))


def ed_kpi_workbook(spark: SparkSession, root: str) -> DataFrame:
    """Breakdowns plus an ``all`` dimension row holding the headline KPIs."""
    classified = classify_encounters(_clean(spark, root))
    overall = classified.agg(*_kpi_aggregates()).select(F.lit("all").alias("dimension"),
                                                        F.lit("all").alias("member"), "*")
    return overall.unionByName(encounter_breakdowns(classified))


# ------------------------------------------------------- reference SQL (DuckDB)

CLEAN_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY arrival_ts, departure_ts DESC) rn
                 FROM encounters) WHERE rn = 1
)
SELECT encounter_id, arrival_ts, departure_ts, trim(o.facility_code) AS facility_code, trim(o.state) AS state,
       trim(o.region_type) AS region_type, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age,
       CASE WHEN lower(trim(sex)) IN ('f','female') THEN 'F' WHEN lower(trim(sex)) IN ('m','male') THEN 'M' END AS sex,
       triage_category, trim(presentation_group) AS presentation_group, wait_minutes, admitted,
       (age IS NOT NULL AND age NOT BETWEEN 0 AND 120) AS bad_age,
       (f.facility_code IS NULL) AS unknown_facility,
       coalesce(departure_ts < arrival_ts, false) AS bad_date_order
FROM one o LEFT JOIN facilities f ON trim(o.facility_code) = f.facility_code
"""

ORPHAN_FACILITIES_SQL = f"""
WITH c AS ({CLEAN_SQL})
SELECT facility_code, count(*) AS encounters, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM c WHERE unknown_facility GROUP BY facility_code
"""

CLASSIFY_SQL = f"""
WITH c AS ({CLEAN_SQL})
SELECT encounter_id,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64'
            WHEN age IS NOT NULL THEN '65+' END AS age_group,
       CAST(date_trunc('month', arrival_ts) AS DATE) AS month_start,
       CAST(year(arrival_ts) AS INTEGER) AS arrival_year,
       dayname(arrival_ts) AS weekday,
       CASE WHEN hour(arrival_ts) * 60 + minute(arrival_ts) BETWEEN 420 AND 899 THEN 'day'
            WHEN hour(arrival_ts) * 60 + minute(arrival_ts) BETWEEN 900 AND 1379 THEN 'evening'
            ELSE 'night' END AS shift,
       CAST([0, 10, 30, 60, 120][triage_category] AS INTEGER) AS target_minutes,
       wait_minutes <= [0, 10, 30, 60, 120][triage_category] AS within_target,
       CASE WHEN NOT bad_date_order THEN date_diff('minute', arrival_ts, departure_ts) END AS stay_minutes,
       CASE WHEN NOT bad_date_order THEN date_diff('minute', arrival_ts, departure_ts) > 240 END AS long_stay
FROM c
"""

# Clean rows with the flags the KPIs need.
KPI_ROWS_SQL = f"""
WITH c AS ({CLEAN_SQL})
SELECT *, CAST(year(arrival_ts) AS INTEGER) AS arrival_year,
       strftime(date_trunc('month', arrival_ts), '%Y-%m') AS month,
       wait_minutes <= [0, 10, 30, 60, 120][triage_category] AS within_target,
       CASE WHEN NOT bad_date_order THEN date_diff('minute', arrival_ts, departure_ts) END AS stay_minutes,
       CASE WHEN NOT bad_date_order THEN date_diff('minute', arrival_ts, departure_ts) > 240 END AS long_stay
FROM c
"""

KPI_MEASURES_SQL = """
       count(*) AS encounters, CAST(avg(wait_minutes) AS DOUBLE) AS mean_wait,
       CAST(median(wait_minutes) AS DOUBLE) AS median_wait,
       count(*) FILTER (WHERE within_target) / NULLIF(count(within_target), 0) AS within_target_rate,
       count(*) FILTER (WHERE admitted) / NULLIF(count(*), 0) AS admission_rate,
       count(*) FILTER (WHERE long_stay) / NULLIF(count(long_stay), 0) AS long_stay_rate"""

KPIS_SQL = f"""
WITH k AS ({KPI_ROWS_SQL}),
years AS (SELECT arrival_year, count(*) AS n FROM k GROUP BY arrival_year),
change AS (
  SELECT CAST((l.n - b.n) * 100.0 / b.n AS DOUBLE) AS volume_change_pct
  FROM (SELECT max(arrival_year) AS y FROM k) m
  LEFT JOIN years l ON l.arrival_year = m.y LEFT JOIN years b ON b.arrival_year = m.y - 1
),
main AS (SELECT {KPI_MEASURES_SQL}, CAST(avg(stay_minutes) AS DOUBLE) AS mean_stay_minutes FROM k),
raw AS (SELECT count(*) AS raw_rows,
               count(*) FILTER (WHERE wait_minutes IS NULL) / NULLIF(count(*), 0) AS missing_wait_rate
        FROM encounters)
SELECT encounters, mean_wait, median_wait, within_target_rate, admission_rate, long_stay_rate,
       mean_stay_minutes, volume_change_pct, raw_rows, missing_wait_rate
FROM main, change, raw
"""

# One grouped select per breakdown dimension: (dimension, member expression).
BREAKDOWN_MEMBERS_SQL = (("month", "month"), ("state", "state"), ("region_type", "region_type"),
                         ("triage_category", "CAST(triage_category AS VARCHAR)"),
                         ("presentation_group", "presentation_group"))

BREAKDOWNS_SQL = f"WITH k AS ({KPI_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{dim}' AS dimension, {member} AS member, {KPI_MEASURES_SQL}\nFROM k GROUP BY {member}"
    for dim, member in BREAKDOWN_MEMBERS_SQL)
