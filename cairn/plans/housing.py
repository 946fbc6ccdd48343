"""Housing listings: raw layer, standardisation, quality scores and survivorship.

The raw extract holds 37 text columns per line of each CSV file. ``distinct_lines``
keeps one row per (file, line); ``standardise`` parses every field with
built-in expressions; ``score`` adds the ten weighted quality flags; and
``dispositions`` ranks exact copies and same-listing variants within a batch.

Jobs that need only some fields parse first and then keep one row per line
(``line_fields``), so the scan and the shuffle carry just the fields they use.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions import codes, dates, numbers, text
from cairn.operators.joins import join_checked
from cairn.operators.stats import pct
from cairn.sources.files import load_batch_once
from cairn.sources.tables import read_table

# The 37 source columns of a listing extract, in file order.
SOURCE_COLUMNS = (
    "listing_id", "source", "address", "suburb", "state", "postcode", "council_area", "region",
    "distance_to_cbd_km", "lat", "lon", "property_type", "bedrooms", "bathrooms", "car_spaces", "toilets",
    "land_size", "building_area", "year_built", "has_pool", "has_garage", "sale_price", "price_raw_aud",
    "sale_date", "sale_method", "days_on_market", "inspection_note", "agent_name", "agency_name", "agent_phone",
    "rba_cash_rate_pct", "market_sentiment", "market_context", "suburb_median_price",
    "auction_clearance_rate_pct", "weekly_rent_aud", "property_count_suburb",
)
DECIMAL_FIELDS = ("distance_to_cbd_km", "lat", "lon", "building_area", "price_raw_aud", "rba_cash_rate_pct",
                  "suburb_median_price", "auction_clearance_rate_pct", "weekly_rent_aud")
WHOLE_FIELDS = ("bedrooms", "bathrooms", "car_spaces", "toilets", "year_built", "days_on_market",
                "property_count_suburb")
PLAIN_TEXT_FIELDS = ("listing_id", "sale_method", "agent_name", "agency_name", "market_sentiment", "inspection_note")
COLLAPSED_TEXT_FIELDS = ("address", "suburb", "council_area", "region")
LOAD_DATE = dt.date(2026, 1, 1)
PRICE_RANGE = (50_000, 50_000_000)

# Quality rules: (flag, weight, critical).
QUALITY_RULES = (
    ("missing_listing_id", 30, True),
    ("invalid_sale_date", 25, True),
    ("invalid_sale_price", 20, True),
    ("invalid_state", 15, True),
    ("postcode_state_mismatch", 10, False),
    ("invalid_year_built", 10, False),
    ("imputed_sale_day", 3, False),
    ("unknown_property_type", 5, False),
    ("invalid_boolean", 5, False),
    ("invalid_numeric", 5, False),
)
SCORED_COLUMNS = ("listing_id", "state", "postcode", "property_type", "bedrooms", "bathrooms", "year_built", "has_pool",
                  "has_garage", "sale_price", "price_raw_aud", "sale_date", "days_on_market")
CRITICAL_FLAGS = tuple(f for f, _, c in QUALITY_RULES if c)
WARNING_FLAGS = tuple(f for f, _, c in QUALITY_RULES if not c)


def line_fields(rows: DataFrame, *fields: Column | str) -> DataFrame:
    """``fields`` with one row per (source_file, source_line): a file delivered twice counts once.

    Rows that share file and line are exact copies, so a hash-aggregated
    ``distinct`` (combined map-side, no sort) yields one row per line. Only
    the chosen fields become grouping keys, and only their inputs are read.
    """
    return rows.select("source_file", "source_line", *fields).distinct()


def distinct_lines(raw: DataFrame) -> DataFrame:
    """All columns of ``raw`` with one row per line, for jobs that need the whole line."""
    return raw.distinct()


def scored_lines(raw: DataFrame) -> DataFrame:
    """One row per line with the fields that the quality rules read; the other source columns are NULL.

    The rules parse many fields, so the rows are spread over the tasks by the ``distinct`` first.
    """
    unread = [F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS if c not in SCORED_COLUMNS]
    return line_fields(raw, *SCORED_COLUMNS).select("*", *unread)


def row_hash(columns=SOURCE_COLUMNS) -> Column:
    """Lower-case hex MD5 of the source values joined by '|' with NULL as ''."""
    return text.md5_of_parts(*columns)


def batch_ids(raw: DataFrame) -> DataFrame:
    """``batch_id``: 1-based rank of each source file in ascending text order.

    Reads only the file-name column and ranks the distinct names (one row
    per file, so the ranking window is bounded by the number of files).
    """
    files = raw.select("source_file").distinct()
    return files.withColumn("batch_id", F.row_number().over(Window.orderBy("source_file")).cast("long"))


def raw_layer(raw: DataFrame) -> DataFrame:
    """The raw layer: batch and row lineage plus the 37 source columns unchanged."""
    lines = distinct_lines(raw)
    return (join_checked(lines, batch_ids(raw), "source_file")      # one row per file: large files are not gathered
            .select("batch_id", "source_file", F.col("source_line").alias("source_row_number"),
                    row_hash().alias("source_row_hash"), *SOURCE_COLUMNS))


def load_files(spark: SparkSession, paths: Sequence[str], store: str, source_system: str = "listing extracts") -> DataFrame:
    """Load extract files into the raw table under ``store`` and return the table with its row hashes.

    A file with other columns fails the load, one with content that the ledger knows adds nothing.
    """
    load_batch_once(spark, paths, SOURCE_COLUMNS, f"{store}/ledger", f"{store}/raw", source_system)
    return spark.read.parquet(f"{store}/raw").withColumn("source_row_hash", row_hash())


# ----------------------------------------------------------- standardisation

def text_columns() -> list[Column]:
    out = [text.clean_text(c).alias(c) for c in PLAIN_TEXT_FIELDS]
    out += [text.clean_collapsed(c).alias(c) for c in COLLAPSED_TEXT_FIELDS]
    out.append(text.lower_or_default("source", "unknown").alias("source"))
    return out


def number_columns() -> list[Column]:
    out = [numbers.plain_decimal(c).alias(c) for c in DECIMAL_FIELDS]
    for c in WHOLE_FIELDS:
        words = numbers.NUMBER_WORDS if c == "bedrooms" else None
        out.append(numbers.whole_number(c, words).alias(c))
    return out


def boolean_columns() -> list[Column]:
    out = []
    for c in ("has_pool", "has_garage"):
        parsed = codes.yes_no(c)
        out.append(parsed.alias(c))
        out.append((F.col(c).isNotNull() & parsed.isNull()).alias("invalid_" + c.split("_")[1]))
    return out


def standardise(lines: DataFrame) -> DataFrame:
    """Every field of each row of ``lines`` parsed, with lineage and the row hash.

    Two projection layers of built-in expressions: the first parses each raw
    field once, the second derives values that combine parsed fields (the
    preferred price, the postcode check, the agent key). Keeping the layers
    apart means a parsed value is computed once however often it is used.
    """
    parsed = lines.select(
        "source_file", "source_line", row_hash().alias("source_row_hash"),
        *text_columns(), *number_columns(), *boolean_columns(),
        codes.state_code("state").alias("state_code"), codes.postcode("postcode").alias("postcode_clean"),
        codes.categorise("property_type").alias("property_type_code"),
        dates.flexible_date("sale_date").alias("sale_date"),
        dates.date_precision("sale_date").alias("sale_date_precision"),
        numbers.display_price("sale_price").alias("display_price"),
        numbers.display_price("price_raw_aud", multipliers=False).alias("raw_price"),
        numbers.area_sqm("land_size").alias("land_size_sqm"),
        codes.phone_digits("agent_phone").alias("__phone"),
        F.lower(F.coalesce(text.clean_text("agent_name"), F.lit(""))).alias("__agent"),
        F.lower(F.coalesce(text.clean_text("agency_name"), F.lit(""))).alias("__agency"),
        # raw values still needed by the quality rules
        F.col("bedrooms").alias("raw_bedrooms"), F.col("bathrooms").alias("raw_bathrooms"),
        F.col("days_on_market").alias("raw_days_on_market"),
    )
    lo, hi = PRICE_RANGE
    raw_ok = F.col("raw_price").between(lo, hi)
    disp_ok = F.col("display_price").between(lo, hi)
    derived = parsed.select(
        "*",
        codes.postcode_state_mismatch("state_code", "postcode_clean").alias("postcode_state_mismatch"),
        (F.col("property_type_code") == "unknown").alias("is_unknown_type"),
        F.when(raw_ok, F.col("raw_price")).when(disp_ok, F.col("display_price")).alias("sale_price_aud"),
        F.when(raw_ok, "price_raw_aud").when(disp_ok, "sale_price_display").otherwise("unresolved")
        .alias("price_source"),
        codes.mask_phone("__phone").alias("agent_phone_masked"),
        codes.phone_plausible("__phone").alias("is_phone_plausible"),
        F.md5(F.concat_ws("|", "__agent", "__agency")).alias("agent_natural_key"),
        # All digits count as the agent's details, though only the masked number is kept.
        text.md5_of_parts("agent_name", "agency_name", "__phone").alias("agent_details_hash"),
        F.upper(F.col("listing_id")).alias("listing_key"))
    return derived.drop("__phone", "__agent", "__agency")


def score(std: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """The ten weighted quality flags, criticality, score and warning count."""
    load = F.lit(load_date)
    year_cap = F.coalesce(F.year("sale_date"), F.lit(load_date.year))
    numeric_bad = F.lit(False)
    for c in ("bedrooms", "bathrooms", "days_on_market"):
        numeric_bad = numeric_bad | (F.col("raw_" + c).isNotNull() & F.col(c).isNull())
    flags = {
        "missing_listing_id": F.col("listing_id").isNull(),
        "invalid_sale_date": F.col("sale_date").isNull() | (F.col("sale_date") > load),
        "invalid_sale_price": F.col("price_source") == "unresolved",
        "invalid_state": F.col("state_code").isNull(),
        "postcode_state_mismatch": F.col("postcode_state_mismatch"),
        "invalid_year_built": F.col("year_built").isNotNull() & ~F.col("year_built").between(F.lit(1800), year_cap),
        "imputed_sale_day": F.col("sale_date_precision") == "month",
        "unknown_property_type": F.col("is_unknown_type"),
        "invalid_boolean": F.col("invalid_pool") | F.col("invalid_garage"),
        "invalid_numeric": numeric_bad,
    }
    out = std.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    penalty = sum(F.col(f).cast("int") * w for f, w, _ in QUALITY_RULES)
    critical = F.lit(False)
    for f in CRITICAL_FLAGS:
        critical = critical | F.col(f)
    return out.withColumns({
        "is_critical": critical,
        "quality_score": F.greatest(F.lit(0), F.lit(100) - penalty).cast("int"),
        "warning_count": sum(F.col(f).cast("int") for f in WARNING_FLAGS).cast("int"),
    })


def dispositions(scored: DataFrame) -> DataFrame:
    """Exact-copy and survivor ranks within each batch, duplicate class and disposition.

    Both windows are partitioned by batch and a narrow key (the row hash, the
    listing key), so each window partition holds one listing's copies.
    """
    w_exact = Window.partitionBy("source_file", "source_row_hash").orderBy("source_line")
    w_key = Window.partitionBy("source_file", "listing_key")
    w_surv = w_key.orderBy(F.desc("quality_score"), F.desc_nulls_last("sale_date"), F.asc("source_line"))
    r = scored.withColumns({
        "exact_rank": F.row_number().over(w_exact).cast("int"),
        "survivor_rank": F.row_number().over(w_surv).cast("int"),
        "__group": F.count(F.lit(1)).over(w_key),
    })
    variant = F.col("listing_key").isNotNull() & (F.col("__group") >= 2) & (F.col("survivor_rank") > 1)
    dup = (F.when(F.col("exact_rank") > 1, "duplicate_exact").when(variant, "duplicate_variant")
           .otherwise("unique"))
    disp = (F.when(F.col("is_critical"), "rejected").when(dup == "duplicate_exact", "duplicate_exact")
            .when(dup == "duplicate_variant", "duplicate_variant")
            .when(F.col("quality_score") < 100, "accepted_with_warning").otherwise("accepted"))
    return r.withColumns({"duplicate_class": dup, "record_disposition": disp}).drop("__group")


def staged(raw: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """Standardised, scored and ranked rows with their batch id."""
    d = dispositions(score(standardise(distinct_lines(raw)), load_date))
    return join_checked(d, batch_ids(raw), "source_file")


def measure_columns(load_date: dt.date = LOAD_DATE) -> list[Column]:
    """Measures with implausible values nulled, rental yield and price relative to the suburb median."""
    year_cap = F.coalesce(F.year("sale_date"), F.lit(load_date.year))
    lat_ok = F.col("lat").between(-44, -10) & F.col("lon").between(112, 154)

    def within(c, lo, hi):
        return F.when(F.col(c).between(lo, hi), F.col(c)).alias(c)
    price = F.col("sale_price_aud")
    yield_pct = F.when((F.col("weekly_rent_aud") > 0) & (price > 0),
                       F.round(F.col("weekly_rent_aud") * 52 / price * 100, 3))
    rel = F.when(F.col("suburb_median_price") > 0, F.round(price / F.col("suburb_median_price"), 4))
    return [
        F.when(F.col("year_built").between(F.lit(1800), year_cap), F.col("year_built")).alias("year_built"),
        within("distance_to_cbd_km", 0, 500), within("bedrooms", 0, 20), within("bathrooms", 0, 20),
        within("car_spaces", 0, 20), within("building_area", 0, 5000), within("days_on_market", 0, 730),
        F.when(lat_ok, F.col("lat")).alias("latitude"), F.when(lat_ok, F.col("lon")).alias("longitude"),
        yield_pct.cast("decimal(10,3)").alias("gross_rental_yield_pct"),
        rel.cast("decimal(12,4)").alias("price_to_suburb_median")]


def fact_measures(std: DataFrame, load_date: dt.date = LOAD_DATE) -> DataFrame:
    """``measure_columns`` for each standardised line."""
    return line_fields(std, *measure_columns(load_date))


# ---------------------------------------------------------------- profiles

def column_profile(raw: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Per source column: distinct raw values and missing-or-marker rows.

    Columns are unpivoted once, then counted per (column, value) so each task
    pre-aggregates before the shuffle, then rolled up per column.
    """
    lines = distinct_lines(raw)
    long = lines.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"), F.col(c).alias("value"))
        for i, c in enumerate(columns)])))
    per_value = long.groupBy("column_name", "column_position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("column_name", "column_position").agg(
        F.count("value").alias("distinct_raw_values"),
        F.sum(F.when(text.is_marker("value"), F.col("n")).otherwise(0)).alias("missing_or_marker_rows"),
        F.sum("n").alias("rows"))
    return per_col.select("column_name", F.col("column_position").cast("int"), "distinct_raw_values",
                          F.col("missing_or_marker_rows").cast("long"),
                          pct(F.col("missing_or_marker_rows"), F.col("rows"), 2).alias("missing_or_marker_pct"))


def duplicate_profile(raw: DataFrame, columns=SOURCE_COLUMNS) -> DataFrame:
    """Exact duplicate rows and repeated listing ids, one row per metric."""
    lines = distinct_lines(raw)
    tuples = lines.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    t = tuples.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct"),
                   F.count_if(F.col("n") > 1).alias("groups"))
    key = F.col("listing_id")
    ids = (line_fields(raw, key).where(key.isNotNull() & (F.trim(key) != "")).groupBy("listing_id")
           .agg(F.count(F.lit(1)).alias("n")))
    k = ids.agg(F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("rep_rows"),
                F.count_if(F.col("n") > 1).alias("rep_ids"), F.count(F.lit(1)).alias("uniq"))
    # Two single-row aggregates joined on a constant key, then turned into metric rows.
    both = t.select(F.lit(1).alias("__k"), "*").join(k.select(F.lit(1).alias("__k"), "*"), "__k")
    metrics = [
        ("source_rows", F.col("rows")), ("source_columns", F.lit(len(columns))),
        ("exact_duplicate_extra_rows", F.col("rows") - F.col("distinct")),
        ("exact_duplicate_groups", F.col("groups")), ("rows_with_repeated_listing_id", F.col("rep_rows")),
        ("repeated_listing_ids", F.col("rep_ids")), ("unique_listing_ids", F.col("uniq"))]
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(v, F.lit(0)).cast("long").alias("observed_value"))
                        for m, v in metrics])
    return both.select(F.inline(metrics))


DUPLICATE_PROFILE_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM listing_rows),
tuples AS (SELECT count(*) AS n FROM lines GROUP BY {", ".join(SOURCE_COLUMNS)}),
ids AS (SELECT count(*) AS n FROM lines WHERE listing_id IS NOT NULL AND trim(listing_id) <> '' GROUP BY listing_id),
t AS (SELECT coalesce(sum(n), 0) AS source_rows, count(*) AS tuples, count(*) FILTER (WHERE n > 1) AS groups
      FROM tuples),
k AS (SELECT coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rep_rows, count(*) FILTER (WHERE n > 1) AS rep_ids,
             count(*) AS uniq FROM ids)
SELECT 'source_rows' AS metric, CAST(source_rows AS BIGINT) AS observed_value FROM t
UNION ALL SELECT 'source_columns', {len(SOURCE_COLUMNS)}
UNION ALL SELECT 'exact_duplicate_extra_rows', CAST(source_rows - tuples AS BIGINT) FROM t
UNION ALL SELECT 'exact_duplicate_groups', groups FROM t
UNION ALL SELECT 'rows_with_repeated_listing_id', CAST(rep_rows AS BIGINT) FROM k
UNION ALL SELECT 'repeated_listing_ids', rep_ids FROM k
UNION ALL SELECT 'unique_listing_ids', uniq FROM k
"""

# Sale-date shapes, first match wins.
DATE_SHAPES = (
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("DD/MM/YYYY or MM/DD/YYYY", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("DD-MM-YYYY", r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"),
    ("D Mon YYYY", r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$"),
    ("Mon D, YYYY", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
    ("Mon-YY (month precision)", r"^[A-Za-z]{3}-[0-9]{2}$"),
)


def date_format_profile(raw: DataFrame, shapes=DATE_SHAPES) -> DataFrame:
    """Count raw sale dates by the textual shape they are written in."""
    t = F.trim("sale_date")
    label = F.when(text.is_marker("sale_date"), F.lit("Missing or marker"))
    for name, pattern in shapes:
        label = label.when(t.rlike(pattern), F.lit(name))
    label = label.otherwise(F.lit("Other"))
    counts = line_fields(raw, "sale_date").groupBy(label.alias("observed_format")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())  # one row per label: a tiny frame
    return counts.select("observed_format", "row_count", pct(F.col("row_count"), total, 2).alias("row_pct"))


# ---------------------------------------------------------------- entry points

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_rows")


def housing_raw_load(spark: SparkSession, root: str) -> DataFrame:
    return raw_layer(_raw(spark, root))


def _std(spark: SparkSession, root: str) -> DataFrame:
    return standardise(_raw(spark, root))


def listing_text_clean(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(
        _std(spark, root), "listing_id", "source", "address", "suburb", "council_area", "region",
        "sale_method", "agent_name", "agency_name", "market_sentiment", "inspection_note")


def listing_number_parse(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), *DECIMAL_FIELDS, *WHOLE_FIELDS)


def listing_boolean_parse(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "has_pool", "has_garage", "invalid_pool", "invalid_garage")


def listing_location_codes(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "state_code", "postcode_clean", "postcode_state_mismatch")


def listing_property_types(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "property_type_code", "is_unknown_type")


def listing_sale_dates(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "sale_date", "sale_date_precision")


def listing_prices(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "display_price", "raw_price", "sale_price_aud", "price_source")


def listing_land_area(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "land_size_sqm")


def listing_agent_contacts(spark: SparkSession, root: str) -> DataFrame:
    return line_fields(_std(spark, root), "agent_phone_masked", "is_phone_plausible", "agent_natural_key")


def listing_fact_measures(spark: SparkSession, root: str) -> DataFrame:
    return fact_measures(_std(spark, root))


def listing_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return score(standardise(scored_lines(_raw(spark, root)))).select(
        "source_file", "source_line", *[f for f, _, _ in QUALITY_RULES], "is_critical", "quality_score", "warning_count")


def listing_dispositions(spark: SparkSession, root: str) -> DataFrame:
    return dispositions(score(standardise(distinct_lines(_raw(spark, root))))).select(
        "source_file", "source_line", "exact_rank", "survivor_rank", "duplicate_class", "record_disposition",
        "quality_score")


def listing_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile(_raw(spark, root))


def listing_duplicate_profile(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_profile(_raw(spark, root))


def listing_date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return date_format_profile(_raw(spark, root))
