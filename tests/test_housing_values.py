"""Hand-worked values of the housing facts, agents and marts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cairn.plans import housing, housing_warehouse as warehouse

FACTS = "event_hash string, address string, quality_score int, warning_count int, batch_id long, source_file string, source_line int"


def sales(spark, *rows):
    """Sales given as (date, state, type, price, days on market), with the other columns of a sale made up from them."""
    df = spark.createDataFrame([(i, dt.date.fromisoformat(d), s, t, p, m) for i, (d, s, t, p, m) in enumerate(rows)],
                               "n int, sale_date date, state_code string, property_type_code string, price long, days_on_market long")
    return warehouse.sales_frame(df.select(
        "sale_date", "state_code", "property_type_code", "days_on_market",
        F.col("price").cast("decimal(14,2)").alias("sale_price_aud"), F.lpad(F.col("n").cast("string"), 4, "0").alias("event_hash"),
        F.lit(4.0).cast("decimal(10,3)").alias("gross_rental_yield_pct"), F.lit(90).alias("quality_score")))


def values(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_a_query_of_two_fields_reads_only_those(spark, tables_dir, capsys):
    housing.listing_boolean_parse(spark, tables_dir).explain("formatted")
    schemas = [line for line in capsys.readouterr().out.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all(s.count(":") == 5 for s in schemas), schemas   # four columns and the label


def test_facts_keep_their_attributes_when_an_earlier_batch_arrives_late(spark):
    def batch(n, address, score, warnings):
        return spark.createDataFrame([("h", address, score, warnings, n, f"f{n}", 7)], FACTS)
    table = warehouse.merge_facts(batch(1, "first", 80, 2))
    table = warehouse.merge_facts(batch(3, "third", 90, 3), table)
    table = warehouse.merge_facts(batch(0, "late", 70, 1), table)
    assert values(table, "event_hash", "address", "quality_score", "warning_count", "batch_id", "source_file") == \
        [("h", "first", 90, 1, 3, "f3")]


def test_any_changed_phone_digit_opens_an_agent_version(spark):
    # Made-up agent and phone numbers; the masks of the first two are equal.
    lines = [("2024-01-05", "0400 111 222"), ("2024-02-05", "0400 999 222"), ("2024-03-05", "0400-999-222")]
    raw = spark.createDataFrame(
        [{**dict.fromkeys(housing.SOURCE_COLUMNS, ""), "sale_date": d, "agent_phone": p, "agent_name": "Ann Example",
          "agency_name": "Example Homes", "source_line": i, "source_file": "a.csv"} for i, (d, p) in enumerate(lines, 2)],
        ", ".join(f"{c} string" for c in housing.SOURCE_COLUMNS) + ", source_file string, source_line int")
    staged = housing.standardise(raw).withColumns({
        "record_disposition": F.lit("accepted"), "quality_score": F.lit(100), "batch_id": F.lit(1)})
    assert values(warehouse.agent_dimension(staged), "valid_from", "valid_to", "agent_phone_masked", "is_current") == [
        (dt.date(2024, 1, 5), dt.date(2024, 2, 4), "******1222", False),
        (dt.date(2024, 2, 5), dt.date(9999, 12, 31), "******9222", True)]


def test_monthly_market_and_headline_figures(spark):
    rows = sales(spark, ("2024-01-03", "VIC", "house", 400000, 10), ("2024-01-20", "VIC", "house", 600000, 30),
                 ("2024-02-01", "VIC", "house", 750000, None), ("2024-01-09", "VIC", "villa", 200000, 50))
    monthly = warehouse.monthly_market(rows)
    assert values(monthly, "sale_month", "property_type_code", "sales_count", "median_price", "median_days_on_market",
                  "median_price_change_pct") == [
        (dt.date(2024, 1, 1), "house", 2, 500000.0, 20.0, None), (dt.date(2024, 1, 1), "villa", 1, 200000.0, 50.0, None),
        (dt.date(2024, 2, 1), "house", 1, 750000.0, None, 50.0)]
    assert values(warehouse.executive_kpis(monthly), "sale_month", "total_sales", "weighted_median_price") == [
        (dt.date(2024, 1, 1), 3, 400000.0), (dt.date(2024, 2, 1), 1, 750000.0)]


def test_speed_bands_shares_and_yearly_change(spark):
    rows = sales(spark, ("2023-01-03", "VIC", "house", 400000, 10), ("2024-01-20", "VIC", "house", 500000, 45),
                 ("2024-01-21", "VIC", "house", 1000000, 90), ("2024-01-22", "NSW", "house", 999999, 91))
    assert values(warehouse.cohort_speed(rows), "sale_month", "sales_count", "pct_within_30_days", "pct_within_60_days",
                  "pct_within_90_days", "median_days_on_market") == [
        (dt.date(2023, 1, 1), 1, 100.0, 100.0, 100.0, 10.0), (dt.date(2024, 1, 1), 3, 0.0, 33.33, 66.67, 90.0)]
    assert values(warehouse.price_bands(rows), "state_code", "under_500k", "from_500k_to_1m", "one_million_plus") == [
        ("NSW", 0, 1, 0), ("VIC", 1, 1, 1)]
    assert values(warehouse.share_of_month(rows).filter("sale_month > '2023-06-01'"), "state_code", "sales_count",
                  "sales_value", "pct_of_month_sales") == [("NSW", 1, Decimal("999999.00"), 33.33),
                                                          ("VIC", 2, Decimal("1500000.00"), 66.67)]
    assert values(warehouse.prior_year_change(rows).filter("prior_year_median_price IS NOT NULL"),
                  "sale_month", "state_code", "median_price", "change_pct") == [(dt.date(2024, 1, 1), "VIC", 750000.0, 87.5)]


def test_price_quartiles_deal_the_rest_to_the_first_ones(spark):
    rows = sales(spark, *[("2024-01-03", "VIC", "house", 100000 * n, 10) for n in range(1, 7)])
    assert values(warehouse.price_quartiles(rows), "price_quartile", "sales_count", "min_price", "max_price") == [
        (1, 2, 100000, 200000), (2, 2, 300000, 400000), (3, 1, 500000, 500000), (4, 1, 600000, 600000)]


def test_each_fault_costs_its_weight_and_copies_lose_to_the_best_row(spark):
    # Made-up listings; each but the first has one more fault or repeats another.
    good = {**dict.fromkeys(housing.SOURCE_COLUMNS), "listing_id": "L0", "source": "feed", "state": "VIC", "postcode": "3000", "sale_date": "2024-05-01",
            "property_type": "House", "price_raw_aud": "500000", "has_pool": "yes", "has_garage": "no", "bedrooms": "3"}
    faults = [{}, {"listing_id": "N/A"}, {"sale_date": "2026-01-02"}, {"price_raw_aud": "POA"}, {"state": "?"}, {"postcode": "2000"}, {"year_built": "2025"},
              {"sale_date": "May-24"}, {"property_type": "igloo"}, {"has_pool": "perhaps"}, {"bedrooms": "many"}]
    lines = [{**good, "listing_id": f"L{i}", **fault} for i, fault in enumerate(faults)]
    lines += [lines[0], {**lines[0], "listing_id": " l0 ", "postcode": "2000"}]
    raw = spark.createDataFrame([{**line, "source_file": "a.csv", "source_line": i} for i, line in enumerate(lines, 2)],
                                ", ".join(f"{c} string" for c in housing.SOURCE_COLUMNS) + ", source_file string, source_line int")
    got = housing.staged(raw).orderBy("source_line").collect()
    # Without a state the postcode cannot fit it either, which costs ten points more.
    assert [r.quality_score for r in got] == [100, 70, 75, 80, 75, 90, 90, 97, 95, 95, 95, 100, 90]
    assert [r.warning_count for r in got] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1, 0, 1]
    assert [r.record_disposition for r in got] == ["accepted", *["rejected"] * 4, *["accepted_with_warning"] * 6, "duplicate_exact", "duplicate_variant"]
