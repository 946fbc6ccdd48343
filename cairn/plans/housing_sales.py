"""Housing sales as published, and the stored table of rejected rows.

A sale takes its attributes from the first batch that reported it and its
lineage from the last. Beside them stand the members of its dimensions: the
calendar, the place, the property type and the agent version of its date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.dates import calendar_columns
from cairn.operators.joins import join_checked
from cairn.operators.warehouse import merge_columns
from cairn.plans import housing
from cairn.plans.housing_warehouse import (ACCEPTED, fact_candidates, geography_dimension, merge_facts, rejects)
from cairn.session import materialise
from cairn.sources.tables import read_table
from cairn.sources.versioned import current_table, write_version

# Members of the property type dimension.
PROPERTY_TYPES = (("house", "House"), ("unit_apartment", "Unit / Apartment"), ("townhouse", "Townhouse"), ("villa", "Villa"),
                  ("duplex", "Duplex"), ("land", "Land"), ("unknown", "Unknown"))

DETAIL_COLUMNS = (
    "source_file", "source_line", "listing_id", "sale_date", "sale_date_precision", "financial_year", "address", "suburb",
    "postcode", "region", "state_code", "state_name", "property_type_name", "source", "agent_name", "agency_name",
    "agent_phone_masked", "sale_method", "sale_price_aud", "price_source", "bedrooms", "bathrooms", "toilets", "car_spaces",
    "land_size_sqm", "has_pool", "has_garage", "days_on_market", "rba_cash_rate_pct", "market_sentiment",
    "auction_clearance_rate_pct", "gross_rental_yield_pct", "price_to_suburb_median", "quality_score", "warning_count",
    "duplicate_class")


def property_type_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(PROPERTY_TYPES), "property_type_code string, property_type_name string")


def agent_versions(staged: DataFrame) -> DataFrame:
    """``agent_natural_key, versions``: how each agent's name, agency and phone changed as batches were loaded.

    In each batch the row of the latest sale speaks for the agent (then the best score, then the last line). The first
    version starts at the agent's earliest sale in the first batch. A later batch with other details opens a version
    at its speaker's sale date, unless the current one starts later. Agents have one entry per batch, so the list
    that is folded grows with the batches and not with the sales.
    """
    details = F.struct("agent_name", "agency_name", "agent_phone_masked", "agent_details_hash")
    per_batch = staged.where(~F.col("invalid_sale_date")).groupBy("agent_natural_key", "batch_id").agg(
        F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"),
        F.max_by(details, F.struct("sale_date", "quality_score", "source_line")).alias("agent"))
    batches = per_batch.groupBy("agent_natural_key").agg(
        F.array_sort(F.collect_list(F.struct("batch_id", "first_sale", "last_sale", "agent"))).alias("b"))

    def version(valid_from: Column, agent: Column) -> Column:
        return F.array(F.struct(valid_from.alias("valid_from"), agent.alias("agent")))

    def load(versions: Column, batch: Column) -> Column:
        current = F.element_at(versions, -1)
        changed = current["agent"]["agent_details_hash"] != batch["agent"]["agent_details_hash"]
        return F.when(changed & (batch["last_sale"] > current["valid_from"]),
                      F.concat(versions, version(batch["last_sale"], batch["agent"]))).otherwise(versions)
    first = F.element_at("b", 1)
    return batches.select("agent_natural_key", F.aggregate(
        F.slice("b", 2, F.size("b")), version(first["first_sale"], first["agent"]), load).alias("versions"))


def with_agent(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """``sales`` with the agent's details on the sale date; sales before the first version take that one.

    One row per agent is joined, so no sale is repeated, and one without a known agent stays.
    """
    joined = join_checked(sales, versions, "agent_natural_key", "left")
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("sale_date"))
    agent = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at(F.col("versions"), F.lit(1)))["agent"]
    return joined.withColumns({c: agent[c] for c in ("agent_name", "agency_name", "agent_phone_masked")}).drop("versions")


def sale_detail(staged: DataFrame) -> DataFrame:
    """One row per sale with its measures and the attributes of its dimensions.

    Every join keeps all sales. Places and agents are joined by their checked size, so that the sales of a large
    suburb or agency are not gathered in one task.
    """
    facts = merge_facts(fact_candidates(staged)).drop("suburb", "state_code")
    places = geography_dimension(staged).drop("council_area")
    placed = join_checked(facts, places, "geography_natural_key", "left")
    typed = placed.join(F.broadcast(property_type_dimension(staged.sparkSession)), "property_type_code", "left")   # seven rows
    dated = typed.withColumn("financial_year", calendar_columns(F.col("sale_date"))["fiscal_year"])
    return with_agent(dated, agent_versions(staged)).select(*DETAIL_COLUMNS)


def facts_by_load(candidates: DataFrame) -> DataFrame:
    """The merged sales as they were after each load: one row per sale and load that changed its score.

    ``loaded`` is the load from which on a row holds, ``replaced`` the one that replaced it (NULL for the last row). A
    sale keeps the attributes of the batch that brought it, while its score is the greatest so far.
    """
    sales = merge_facts(candidates).drop("quality_score", "warning_count", "batch_id", "source_file", "source_line")
    by_load = Window.partitionBy("event_hash").orderBy("batch_id")                    # one row per load that reported the sale
    best = F.max("quality_score").over(by_load)
    scores = candidates.groupBy("event_hash", "batch_id").agg(F.max("quality_score").alias("quality_score")) \
        .select("event_hash", "batch_id", best.alias("quality_score"))
    scores = scores.withColumn("__before", F.lag(F.struct("quality_score")).over(by_load)) \
        .where(F.col("__before").isNull() | ~F.col("__before.quality_score").eqNullSafe(F.col("quality_score")))
    return sales.join(scores.select("event_hash", "quality_score", F.col("batch_id").alias("loaded"),
                                    F.lead("batch_id").over(by_load).alias("replaced")), "event_hash")


def store_rejects(staged: DataFrame, target: str, load: int) -> DataFrame:
    """Write the rejected rows of a load into the table under ``target`` and return the table.

    The key is (batch, line). A known row gets the new reasons, class and score and keeps its listing id; a row that
    this load does not reject stays as it is. ``last_load`` is the load that last wrote a row.
    """
    rows = rejects(staged).withColumn("last_load", F.lit(load))
    stored = current_table(staged.sparkSession, target)
    if stored is not None:
        rows = merge_columns(stored, rows, ["batch_id", "source_line"],
                             replace=["rejection_reasons", "duplicate_class", "quality_score", "last_load"])
    return write_version(rows, target)


# ---------------------------------------------------------------- entry points

def _staged(spark: SparkSession, root: str) -> DataFrame:
    return materialise(housing.staged(read_table(spark, root, "listing_rows")), "housing-staged")


def listing_agent_versions_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted listing with the details of its agent on the sale date."""
    staged = _staged(spark, root)
    accepted = staged.where(F.col("record_disposition").isin(*ACCEPTED)) \
        .select("source_file", "source_line", "sale_date", "agent_natural_key")
    return with_agent(accepted, agent_versions(staged)).select(
        "source_file", "source_line", "sale_date", "agent_natural_key", "agent_name", "agency_name", "agent_phone_masked")


def housing_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    return sale_detail(_staged(spark, root))
