"""Dispatch reports and weather: interval table, weather alignment, features and a price forecaster.

Flow: report lines -> (file, region, interval) price and demand -> keyed
interval table where the latest-landed file wins -> as-of join of regional
temperature -> bounded forward fill -> calendar, lag and rolling features ->
chronological split -> pooled gradient-boosted trees -> hold-out errors and
what-if scenario scores. Regions are independent series; every window is
partitioned by region.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import cyclical
from cairn.operators.timeseries import trailing
from cairn.operators.warehouse import merge_columns, upsert_latest
from cairn.session import checkpoint_root, materialise
from cairn.sources import dispatch_reports as reports
from cairn.sources.archives import unpack_archives
from cairn.sources.tables import path_exists, read_table
from cairn.sources.versioned import current_table, write_version

PRICE_RANGE = (-1000, 20000)
ASOF_TOLERANCE_HOURS = 24
FILL_LIMIT_ROWS = 48
# Monthly climate temperature (deg C, January first) used when no observation is near.
MONTHLY_CLIMATE_C = (25.9, 25.8, 23.2, 19.8, 16.0, 13.1, 12.4, 13.7, 15.8, 18.5, 21.3, 23.8)
HORIZON_ROWS = 6
FEATURES = ("temperature_c", "hour", "day_of_week", "month", "is_weekend", "hour_sin", "hour_cos", "day_sin",
            "day_cos", "demand_lag_6", "demand_lag_48", "price_lag_6", "price_lag_48", "demand_mean_8_lag_6",
            "price_mean_8_lag_6")
TARGET = "target_price_mwh"
SPLIT_CUTS = (0.70, 0.85)
MIN_TRAINING_ROWS = 500
SPIKE_PRICE = 300
GBT_PARAMS = {"maxIter": 700, "stepSize": 0.03, "maxDepth": 6, "subsamplingRate": 0.8,
              "featureSubsetStrategy": "0.8", "seed": 42}
# Training rows per partition of the model input. Each boosting round runs one
# Spark job per tree level, so on a small input the cost is scheduling, not
# work; fewer, fuller partitions keep that overhead down as rounds add up.
ROWS_PER_TRAINING_PARTITION = 200_000
# Setting naming the folder where the forecaster is saved; without it the
# model goes under the session's checkpoint folder.
MODEL_DIR_CONF = "spark.cairn.model.dir"


def _by_region():
    return Window.partitionBy("region_id").orderBy("settlement_date")


# ----------------------------------------------------------------- ingestion

def parse_members(lines: DataFrame) -> DataFrame:
    """Complete (member, region, interval) price and demand rows of each report file."""
    return reports.pair_price_demand(lines)


def merge_intervals(parsed: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Keyed interval table: per (region, interval) the values of the latest-landed file.

    Ties on ``landed_at`` go to the greatest member name. The reduction is a
    ``max`` over a struct, so replaying a file, or merging files in any
    order, gives the same table, and a correction wins however late it lands.
    """
    rows = parsed.select("region_id", "settlement_date", "demand_mw", "dispatch_price_mwh",
                         F.col("member_name").alias("source_member"), "landed_at")
    if current is not None:
        rows = rows.unionByName(current.select(rows.columns))
    best = rows.groupBy("region_id", "settlement_date").agg(
        F.max(F.struct("landed_at", "source_member", "demand_mw", "dispatch_price_mwh")).alias("b"))
    return best.select("region_id", "settlement_date", F.col("b.demand_mw").alias("demand_mw"),
                       F.col("b.dispatch_price_mwh").alias("dispatch_price_mwh"),
                       F.col("b.source_member").alias("source_member"), F.col("b.landed_at").alias("landed_at"))


# --------------------------------------------------------- weather alignment

def regional_observations(observations: DataFrame, station_map: DataFrame) -> DataFrame:
    """Station observations tagged with their market region (stations without one drop out)."""
    return observations.join(station_map, "station_name", "inner").select(
        "region_id", "station_name", "observation_date", "temperature_c")


def asof_weather(intervals: DataFrame, observations: DataFrame, tolerance_hours: int = ASOF_TOLERANCE_HOURS,
                 price_range=PRICE_RANGE) -> DataFrame:
    """Attach the latest regional observation at or before each interval, at most ``tolerance`` old.

    Both sides are unioned and sorted once per region; a running ``last``
    carries the newest observation forward. Observations sort before intervals
    at the same instant (so they qualify), and among observations at one
    instant the first station name sorts last, so it is the one carried.
    """
    lo, hi = price_range
    left = intervals.where(F.col("dispatch_price_mwh").between(lo, hi)).select(
        "region_id", F.col("settlement_date").alias("__t"), F.lit(1).alias("__side"), F.lit(None).cast("string").alias("__st"),
        "settlement_date", "demand_mw", "dispatch_price_mwh", F.lit(None).cast("struct<station_name:string,"
        "observation_date:timestamp_ntz,temperature_c:decimal(5,2)>").alias("__obs"))
    right = observations.select(
        "region_id", F.col("observation_date").alias("__t"), F.lit(0).alias("__side"), F.col("station_name").alias("__st"),
        F.lit(None).cast("timestamp_ntz").alias("settlement_date"), F.lit(None).cast("decimal(12,2)").alias("demand_mw"),
        F.lit(None).cast("decimal(12,2)").alias("dispatch_price_mwh"),
        F.struct("station_name", "observation_date", "temperature_c").alias("__obs"))
    w = (Window.partitionBy("region_id").orderBy("__t", "__side", F.desc("__st"))
         .rowsBetween(Window.unboundedPreceding, 0))
    both = left.unionByName(right).withColumn("__last", F.last("__obs", ignorenulls=True).over(w))
    fresh = F.col("__last.observation_date") >= F.col("settlement_date") - F.expr(f"INTERVAL {tolerance_hours} HOURS")
    m = F.when(fresh, F.col("__last"))
    return both.where(F.col("__side") == 1).select(
        "region_id", "settlement_date", "demand_mw", "dispatch_price_mwh",
        m["station_name"].alias("station_name"), m["observation_date"].alias("observation_date"),
        m["temperature_c"].alias("temperature_c"))


def fill_gaps(aligned: DataFrame, limit: int = FILL_LIMIT_ROWS, climate=MONTHLY_CLIMATE_C) -> DataFrame:
    """Forward-fill missing temperatures for at most ``limit`` rows, then use the month's climate value."""
    temp = F.col("temperature_c").cast("double")
    prior = F.last(temp, ignorenulls=True).over(_by_region().rowsBetween(-limit, -1))
    climate_value = F.element_at(F.array(*[F.lit(v) for v in climate]), F.month("settlement_date"))
    return aligned.select(
        "region_id", "settlement_date", "demand_mw", "dispatch_price_mwh", "station_name",
        F.coalesce(temp, prior, climate_value).alias("temperature_c"),
        F.when(temp.isNotNull(), "observed").when(prior.isNotNull(), "filled").otherwise("climate")
        .alias("temperature_source"))


def store_observations(filled: DataFrame, target: str) -> DataFrame:
    """Upsert cleaned intervals into the table under ``target``; the values of a known interval are replaced."""
    stored = current_table(filled.sparkSession, target)
    keys = ["region_id", "settlement_date"]
    return write_version(filled if stored is None else merge_columns(
        stored, filled, keys, replace=[c for c in filled.columns if c not in keys]), target)


# ------------------------------------------------------------------ features

def feature_rows(filled: DataFrame, horizon: int = HORIZON_ROWS) -> DataFrame:
    """Calendar, lag and rolling features and the price ``horizon`` rows ahead.

    Every feature looks only at the current and earlier rows of its region,
    so changing a row never changes an earlier row's features.
    """
    w = _by_region()
    price = F.col("dispatch_price_mwh").cast("double")
    demand = F.col("demand_mw").cast("double")
    hour, dow = F.hour("settlement_date"), F.weekday("settlement_date")
    hs, hc = cyclical(hour, 24)
    ds, dc = cyclical(dow, 7)
    w8 = trailing(w, 8, offset=6)
    cols = {
        "temperature_c": F.col("temperature_c").cast("double"),
        "hour": hour, "day_of_week": dow, "month": F.month("settlement_date"),
        "is_weekend": dow.isin(5, 6).cast("int"),
        "hour_sin": hs, "hour_cos": hc, "day_sin": ds, "day_cos": dc,
        "demand_lag_6": F.lag(demand, 6).over(w), "demand_lag_48": F.lag(demand, 48).over(w),
        "price_lag_6": F.lag(price, 6).over(w), "price_lag_48": F.lag(price, 48).over(w),
        "demand_mean_8_lag_6": F.when(F.count(demand).over(w8) == 8, F.avg(demand).over(w8)),
        "price_mean_8_lag_6": F.when(F.count(price).over(w8) == 8, F.avg(price).over(w8)),
        TARGET: F.lead(price, horizon).over(w),
    }
    out = filled.select("region_id", "settlement_date", *[v.alias(k) for k, v in cols.items()])
    complete = F.lit(True)
    for c in (*FEATURES, TARGET):
        complete = complete & F.col(c).isNotNull()
    return out.where(complete)


def chronological_split(features: DataFrame, cuts=SPLIT_CUTS) -> DataFrame:
    """Train, validation and test by position in (settlement_date, region_id) order.

    The key is unique (one row per region and interval), so a split is fixed
    by the keys at positions floor(c * n). A running count over the instants
    finds the instant of each cut, and only the regions of those instants are
    ranked, so no row is sorted. The features are stored once and read by the
    counts and the labels alike.
    """
    features = materialise(features, "dispatch-features")
    # One row per instant: bounded by the time span, which does not grow with the regions.
    instants = features.groupBy("settlement_date").agg(F.count(F.lit(1)).alias("__n"))
    counted = instants.select(
        F.col("settlement_date").alias("__t"), (F.sum("__n").over(Window.orderBy("settlement_date")) - F.col("__n")).alias("__before"),
        "__n", F.sum("__n").over(Window.partitionBy()).alias("__total"))
    marks = F.array(*[F.struct(F.lit(i).alias("cut"), F.floor(F.col("__total") * int(round(c * 100)) / 100).alias("position"))
                      for i, c in enumerate(cuts)])
    at_cuts = counted.select("*", F.inline(marks)).where(
        (F.col("position") > F.col("__before")) & (F.col("position") <= F.col("__before") + F.col("__n")))
    ranked = (features.select("settlement_date", "region_id")
              .join(F.broadcast(at_cuts), F.col("settlement_date") == F.col("__t"))   # one row per cut
              .withColumn("__rank", F.row_number().over(Window.partitionBy("cut").orderBy("region_id"))))
    key = F.struct("settlement_date", "region_id")
    bounds = ranked.where(F.col("__rank") == F.col("position") - F.col("__before")).agg(
        *[F.max(F.when(F.col("cut") == i, key)).alias(f"__b{i}") for i in range(len(cuts))])
    j = features.withColumn("__k", F.lit(1)).join(F.broadcast(bounds.withColumn("__k", F.lit(1))), "__k")
    # A missing bound means its cut is at position 0: that split is empty.
    split = (F.when(F.col("__b0").isNotNull() & (key <= F.col("__b0")), "train")
             .when(F.col("__b1").isNotNull() & (key <= F.col("__b1")), "validation").otherwise("test"))
    return j.withColumn("split", split).drop("__k", "__b0", "__b1")


# -------------------------------------------------------------------- model

def train_forecaster(split_rows: DataFrame, params: dict | None = None,
                     min_rows: int = MIN_TRAINING_ROWS) -> PipelineModel:
    """Fit the pooled boosted-tree forecaster on the training rows.

    Row sampling follows the order of rows in each partition, so both are
    fixed by the rows' keys: the model does not depend on the number of cores.
    """
    total = split_rows.count()
    if total < min_rows:
        raise ValueError(f"refusing to train on {total} feature rows; at least {min_rows} are needed")
    parts = -(-total // ROWS_PER_TRAINING_PARTITION)
    train = (split_rows.where(F.col("split") == "train").repartition(parts, "region_id", "settlement_date")
             .sortWithinPartitions("region_id", "settlement_date").cache())
    gbt = GBTRegressor(featuresCol="features", labelCol=TARGET, predictionCol="prediction",
                       **{**GBT_PARAMS, **(params or {})})
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), gbt]).fit(train)
    train.unpersist()
    return model


def regression_metrics(scored: DataFrame, by: str = "split") -> DataFrame:
    """Rows, MAE, RMSE and R-squared of predictions against the target, per group."""
    err = F.col("prediction") - F.col(TARGET)
    agg = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"), F.sum(err * err).alias("__sse"),
        F.var_pop(TARGET).alias("__var"))
    return agg.select(by, "rows", "mae", "rmse",
                      (1 - F.try_divide(F.col("__sse"), F.col("__var") * F.col("rows"))).alias("r2"))


def model_dir(spark: SparkSession) -> str:
    """Folder for saved models: the model setting, else the shared checkpoint folder."""
    named = spark.conf.get(MODEL_DIR_CONF, None)
    return named.rstrip("/") if named else f"{checkpoint_root(spark)}/models"


def save_forecaster(model: PipelineModel, metrics: DataFrame, path: str, meta: dict | None = None) -> None:
    """Save the model with its ordered features, target name, metrics and any extra metadata."""
    model.write().overwrite().save(f"{path}/model")
    spark = metrics.sparkSession
    info = {"features": list(FEATURES), "target": TARGET, **(meta or {})}
    spark.createDataFrame([(json.dumps(info),)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    metrics.write.mode("overwrite").parquet(f"{path}/metrics")


def load_forecaster(spark: SparkSession, path: str, expect: dict) -> PipelineModel | None:
    """The model saved at ``path`` if its metadata matches ``expect`` (and the feature list), else None."""
    if not path_exists(spark, f"{path}/meta/_SUCCESS"):
        return None
    info = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
    wanted = {"features": list(FEATURES), "target": TARGET, **expect}
    if any(info.get(k) != v for k, v in wanted.items()):
        return None
    return PipelineModel.load(f"{path}/model")


# Named what-if overrides: temperature shift, demand and price multipliers on the short lags.
SCENARIOS = (("baseline", 0.0, 1.0, 1.0), ("heatwave", 8.0, 1.15, 1.0), ("cold_snap", -8.0, 1.1, 1.0),
             ("demand_surge", 0.0, 1.3, 1.0), ("price_shock", 0.0, 1.0, 3.0))


def score_scenarios(model: PipelineModel, features: DataFrame, scenarios=SCENARIOS,
                    spike_price: float = SPIKE_PRICE) -> DataFrame:
    """Override temperature and the short lags on each region's latest row and predict.

    The latest row per region is one row per region; crossing it with the
    handful of named scenarios is a join on a constant key bounded by
    regions x scenarios.
    """
    latest = (features.withColumn("__rn", F.row_number().over(
        Window.partitionBy("region_id").orderBy(F.desc("settlement_date")))).where("__rn = 1").drop("__rn"))
    spark = features.sparkSession
    sc = spark.createDataFrame(list(scenarios), "scenario string, temp_shift double, demand_mult double, "
                                                "price_mult double")
    j = latest.withColumn("__k", F.lit(1)).join(F.broadcast(sc.withColumn("__k", F.lit(1))), "__k").drop("__k")
    j = j.withColumns({"temperature_c": F.col("temperature_c") + F.col("temp_shift"),
                       "demand_lag_6": F.col("demand_lag_6") * F.col("demand_mult"),
                       "price_lag_6": F.col("price_lag_6") * F.col("price_mult")})
    scored = model.transform(j)
    return scored.select("region_id", "settlement_date", "scenario", "temperature_c", "demand_lag_6", "price_lag_6",
                         F.col("prediction").alias("predicted_price_mwh"),
                         (F.col("prediction") >= spike_price).alias("is_spike"))


# ------------------------------------------------------- archive discovery

# The href attribute itself (not data-href), quoted or not.
ZIP_HREF = r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*["']?([^"'\s>]*\.zip)(?=["'\s>])"""


def file_links(pages: DataFrame, page_keys=("page_id",)) -> DataFrame:
    """Archive links of each index page: absolute URL, file name and ``YYYYMM`` month.

    ``page_keys`` are the columns that identify a page; they are kept beside the link's position.
    """
    links = pages.select(*page_keys, F.col("url").alias("__url"), F.posexplode(F.regexp_extract_all("html", F.lit(ZIP_HREF), 1))
                         .alias("pos", "href"))
    origin = F.regexp_extract("__url", r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/]+)", 1)
    url_abs = (F.when(F.col("href").startswith("http"), F.col("href"))
               .when(F.col("href").startswith("/"), F.concat(origin, F.col("href")))
               .otherwise(F.concat(F.col("__url"), F.col("href"))))
    out = links.select(*page_keys, (F.col("pos") + 1).cast("int").alias("link_position"), url_abs.alias("url_abs"))
    filename = F.substring_index("url_abs", "/", -1)
    pieces = F.split(F.regexp_replace(F.upper(filename), r"\.ZIP$", ""), "_")
    first = F.get(F.filter(pieces, lambda p: p.rlike(r"^[0-9]{8,}$")), 0)
    return out.select(*page_keys, "link_position", "url_abs", filename.alias("filename"),
                      F.substring(first, 1, 6).alias("archive_month"))


def listed_archives(pages: DataFrame) -> DataFrame:
    """Every archive that the fetched index pages list, once, with the first fetch that listed it."""
    links = file_links(pages, ("url", "fetched_at"))
    return links.groupBy("url_abs", "filename", "archive_month").agg(F.min("fetched_at").alias("first_listed_at"))


def archive_lines(archives: DataFrame) -> DataFrame:
    """Report lines of downloaded archives (``url, retrieved_at, body``), ready for ``parse_members``.

    An archive may be fetched again with re-issued prices, so each fetch's
    members are files of their own: ``<url>@<time of the fetch>/<member's path>``.
    """
    fetched = F.translate(F.col("retrieved_at").cast("string"), " ", "T")
    lines = unpack_archives(archives.select("url", "retrieved_at", F.col("body").alias("content"))).where("damage IS NULL")
    name = F.concat_ws("@", "url", fetched)
    return lines.select(name.alias("archive_name"), F.concat_ws("/", name, "member_path").alias("member_name"), "line_no",
                        F.col("retrieved_at").alias("landed_at"), "line")


def backfill_archives(pages: DataFrame, archives: DataFrame, target: str) -> dict[str, DataFrame]:
    """Load every downloaded archive that the index pages list into the interval table under ``target``.

    ``<target>/intervals`` is keyed by (region, interval): the latest fetch wins, then the greatest URL, then the
    member latest in the archive, so loading anything again changes nothing. ``<target>/skipped`` lists what this load
    could not read: whole archives, inner zips and single members. It is stored before a load without any usable
    interval fails.
    """
    links = listed_archives(pages).select(F.col("url_abs").alias("url")).distinct()
    listed = archives.select("url", "retrieved_at", F.col("body").alias("content")).join(links, "url", "left_semi")
    # Stored, as lines and damage are read apart and no archive should be opened twice.
    unpacked = materialise(unpack_archives(listed), "archive-lines")
    skipped = write_version(unpacked.where("damage IS NOT NULL").select("url", "retrieved_at", "member_path", "damage"),
                            f"{target}/skipped")
    source = F.struct("retrieved_at", "url", "member_no", "member_name").alias("source")
    parsed = reports.pair_price_demand(
        unpacked.where("damage IS NULL").select(source, "line_no", F.col("retrieved_at").alias("landed_at"), "line"), "source")
    rows = materialise(parsed.select("region_id", "settlement_date", "demand_mw", "dispatch_price_mwh", "source"), "archive-intervals")
    if rows.isEmpty():
        raise ValueError(f"none of the listed archives holds a usable interval; {skipped.count()} archives or members are damaged")
    stored = current_table(rows.sparkSession, f"{target}/intervals")
    merged = upsert_latest(stored, rows, ["region_id", "settlement_date"], ["source"])
    return {"intervals": write_version(merged, f"{target}/intervals"), "skipped": skipped}


def sample_archives(links: DataFrame, per_month: int = 30) -> DataFrame:
    """At most ``per_month`` evenly spaced links per month, from the first.

    The window is per month, so it holds one month's links.
    """
    w = Window.partitionBy("archive_month").orderBy("page_id", "link_position")
    ranked = links.where(F.col("archive_month").isNotNull()).select(
        "*", (F.row_number().over(w) - 1).alias("__p"), F.count(F.lit(1)).over(Window.partitionBy("archive_month"))
        .alias("__n"))
    step = F.greatest(F.lit(1), F.floor(F.col("__n") / per_month))
    kept = ranked.where((F.col("__p") % step == 0) & (F.floor(F.col("__p") / step) < per_month))
    return kept.select("archive_month", (F.floor(F.col("__p") / step) + 1).cast("int").alias("sample_position"),
                       "url_abs", "filename")


# ---------------------------------------------------------------- entry points

def _intervals(spark: SparkSession, root: str) -> DataFrame:
    return merge_intervals(parse_members(read_table(spark, root, "dispatch_lines")))


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return reports.weather_observations(read_table(spark, root, "weather_docs"))


def _filled(spark: SparkSession, root: str) -> DataFrame:
    obs = regional_observations(_observations(spark, root), read_table(spark, root, "station_map"))
    return fill_gaps(asof_weather(_intervals(spark, root), obs))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return feature_rows(_filled(spark, root))


def refresh_features(features: DataFrame, target: str, run: int) -> DataFrame:
    """Merge the features of a run into the table stored under ``target`` and return the table.

    A stored interval keeps its features, on which forecasts have been made, and takes only the new price target.
    ``stored_by_run`` tells which run inserted a row.
    """
    rows = features.withColumn("stored_by_run", F.lit(run))
    stored = current_table(features.sparkSession, target)
    return write_version(rows if stored is None else merge_columns(stored, rows, ["region_id", "settlement_date"], replace=[TARGET]),
                         target)


def dispatch_record_parse(spark: SparkSession, root: str) -> DataFrame:
    return parse_members(read_table(spark, root, "dispatch_lines"))


def weather_observations(spark: SparkSession, root: str) -> DataFrame:
    return _observations(spark, root)


def dispatch_weather_asof(spark: SparkSession, root: str) -> DataFrame:
    obs = regional_observations(_observations(spark, root), read_table(spark, root, "station_map"))
    return asof_weather(_intervals(spark, root), obs)


def dispatch_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned observation table after storing every interval."""
    return store_observations(_filled(spark, root), f"{checkpoint_root(spark)}/observations-{uuid.uuid4().hex}")


def dispatch_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root)


def dispatch_feature_refresh(spark: SparkSession, root: str, first_run_at: str = "2025-03-02 12:00:00") -> DataFrame:
    """The stored feature table after two runs: one on what had landed by ``first_run_at``, then one on everything."""
    target = f"{checkpoint_root(spark)}/feature-table-{uuid.uuid4().hex}"
    lines, weather, stations = (read_table(spark, root, name) for name in ("dispatch_lines", "weather_docs", "station_map"))
    before = F.lit(first_run_at).cast("timestamp_ntz")
    for run, (seen_lines, seen_weather) in enumerate([
            (lines.where(F.col("landed_at") < before), weather.where(F.col("fetched_at") < before)), (lines, weather)], 1):
        observations = regional_observations(reports.weather_observations(seen_weather), stations)
        filled = fill_gaps(asof_weather(merge_intervals(parse_members(seen_lines)), observations))
        table = refresh_features(feature_rows(filled), target, run)
    return table


def dispatch_chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return chronological_split(_features(spark, root)).select("region_id", "settlement_date", "split")


def _forecaster_meta(root: str, rows: DataFrame) -> dict:
    # Any changed value changes the content, so corrected prices never meet an older model.
    seen = rows.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("region_id", "settlement_date", *FEATURES, TARGET))
                    .alias("content")).first()
    return {"source": root.rstrip("/"), "feature_rows": seen["n"], "content": seen["content"], "params": GBT_PARAMS}


def _train_and_save(spark: SparkSession, root: str, rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    model = train_forecaster(rows)
    metrics = regression_metrics(model.transform(rows)).cache()
    save_forecaster(model, metrics, f"{model_dir(spark)}/dispatch_forecaster", _forecaster_meta(root, rows))
    return model, metrics


def dispatch_forecast_training(spark: SparkSession, root: str) -> DataFrame:
    """Train on the chronological training rows, save the model, and report errors on every split."""
    rows = chronological_split(_features(spark, root)).cache()
    return _train_and_save(spark, root, rows)[1]


def dispatch_scenario_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score the named what-ifs with the saved forecaster, training it first when none matches."""
    rows = chronological_split(_features(spark, root)).cache()
    model = load_forecaster(spark, f"{model_dir(spark)}/dispatch_forecaster", _forecaster_meta(root, rows))
    if model is None:
        model = _train_and_save(spark, root, rows)[0]
    return score_scenarios(model, rows)


def dispatch_file_links(spark: SparkSession, root: str) -> DataFrame:
    return file_links(read_table(spark, root, "pages"))


def dispatch_listed_archives(spark: SparkSession, root: str) -> DataFrame:
    return listed_archives(read_table(spark, root, "report_pages"))


def dispatch_archive_intervals(spark: SparkSession, root: str) -> DataFrame:
    """The keyed interval table from the archives as downloaded: unpacked, parsed, latest fetch first."""
    # Parsing reads the lines more than once; unpacked lines are stored so that no archive is opened twice.
    lines = materialise(archive_lines(read_table(spark, root, "report_archives")), "archive-lines")
    return merge_intervals(parse_members(lines))


def dispatch_archive_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The interval table after loading every listed archive, with the archive and report file that each row came from."""
    loaded = backfill_archives(read_table(spark, root, "report_pages"), read_table(spark, root, "report_archives"),
                               f"{checkpoint_root(spark)}/archive-backfill-{uuid.uuid4().hex}")
    return loaded["intervals"].select("region_id", "settlement_date", "demand_mw", "dispatch_price_mwh",
                                      F.col("source.url").alias("archive_url"), F.col("source.member_name").alias("member_name"))


def dispatch_archive_sample(spark: SparkSession, root: str) -> DataFrame:
    return sample_archives(file_links(read_table(spark, root, "pages")))


# ------------------------------------------------------- reference SQL (DuckDB)

WEATHER_OBSERVATIONS_SQL = """
WITH obs AS (
  SELECT station_name, fetched_at, unnest(CAST(json_extract(body, '$.observations.data') AS JSON[])) AS o
  FROM weather_docs
), typed AS (
  SELECT station_name, fetched_at, CAST(o->>'air_temp' AS DOUBLE) AS air_temp,
         try_strptime(o->>'local_date_time_full', '%Y%m%d%H%M%S') AS observation_date
  FROM obs
)
SELECT station_name, observation_date,
       round(CAST(arg_max(air_temp, fetched_at) AS DECIMAL(20,6)), 2)::DECIMAL(5,2) AS temperature_c
FROM typed WHERE air_temp IS NOT NULL AND observation_date IS NOT NULL
GROUP BY station_name, observation_date
"""
