"""Stored tables that are merged by key: column rules, features, archives, agents, sales and rejects."""

import datetime as dt
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cairn.operators.warehouse import merge_columns
from cairn.plans import dispatch, housing, housing_checks, housing_sales
from cairn.sources.versioned import current_table, versions, write_version

DAY = dt.datetime(2025, 3, 2)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_each_column_is_merged_by_its_rule(spark):
    schema = "k string, kept int, replaced int, most int, least int"
    stored = spark.createDataFrame([("a", 1, 1, 5, 5), ("b", 2, 2, 2, 2), (None, 3, 3, 3, None)], schema)
    updates = spark.createDataFrame([("a", 9, None, 7, 7), ("c", 4, 4, 4, 4), (None, 9, 9, 1, 8)], schema)
    once = merge_columns(stored, updates, ["k"], replace=["replaced"], greater=["most"], lesser=["least"])
    assert rows(once) == sorted([("a", 1, None, 7, 5), ("b", 2, 2, 2, 2), ("c", 4, 4, 4, 4), (None, 3, 9, 3, 8)], key=str)
    assert rows(merge_columns(once, updates, ["k"], ["replaced"], ["most"], ["least"])) == rows(once)


def test_a_broken_off_write_does_not_block_the_next(spark, scratch):
    write_version(spark.range(1), scratch + "/t")
    spark.range(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(scratch + "/t/v=0000000002")
    assert write_version(spark.range(3), scratch + "/t").count() == 3 == current_table(spark, scratch + "/t").count()
    assert versions(spark, scratch + "/t") == [1, 3]


def test_known_intervals_keep_their_features_and_take_the_new_target(spark, scratch):
    def features(*values):
        return spark.createDataFrame([("A1", DAY + dt.timedelta(minutes=m), t, p) for m, t, p in values],
                                     "region_id string, settlement_date timestamp_ntz, temperature_c double, target_price_mwh double")
    dispatch.refresh_features(features((0, 20.0, 50.0), (5, 21.0, 51.0)), scratch + "/f", 1)
    second = features((5, 99.0, 61.0), (10, 22.0, 52.0))
    for _ in range(2):
        table = dispatch.refresh_features(second, scratch + "/f", 2)
        assert rows(table, "temperature_c", "target_price_mwh", "stored_by_run") == [(20.0, 50.0, 1), (21.0, 61.0, 1), (22.0, 52.0, 2)]


def report(price, minute=5):
    """A made-up dispatch report of one region and interval."""
    at = f"2025/03/01 00:{minute:02d}:00"
    return ("I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,RRP\nI,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,REGIONID,TOTALDEMAND\n"
            f"D,DISPATCH,PRICE,1,{at},A1,{price}\nD,DISPATCH,REGIONSUM,1,{at},A1,500\n").encode()


def zipped(*members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return data.getvalue()


def test_listed_archives_are_loaded_and_what_is_damaged_is_reported(spark, scratch):
    base = "https://reports.example/a/"
    pages = spark.createDataFrame([(base, DAY, "<a href=X.zip>x</a><A HREF='/a/Y.ZIP'>y</A><a href=GONE.zip>z</a>")],
                                  "url string, fetched_at timestamp_ntz, html string")
    first = zipped(("one/r.csv", report(10)), ("two/r.csv", report(20, 10)), ("in.ZIP", zipped(("s.CSV", b"\xff" + report(30, 15)))),
                   ("bad.zip", b"no zip"), ("readme.txt", b"-"))
    archives = spark.createDataFrame([
        (base + "X.zip", DAY, first), (base + "Y.ZIP", DAY, b"<html>busy</html>"), (base + "unlisted.zip", DAY, zipped(("r.csv", report(99)))),
        (base + "Y.ZIP", DAY + dt.timedelta(days=1), zipped(("late.csv", report(11)), ("later.csv", report(12))))],
        "url string, retrieved_at timestamp_ntz, body binary")
    for _ in range(2):                                           # loading everything again changes nothing
        loaded = dispatch.backfill_archives(pages, archives, scratch + "/b")
        assert rows(loaded["intervals"], F.minute("settlement_date"), "dispatch_price_mwh", "source.member_name") == [
            (10, Decimal("20.00"), "r.csv"), (15, Decimal("30.00"), "s.CSV"), (5, Decimal("12.00"), "later.csv")]
        assert rows(loaded["skipped"], "url", F.dayofmonth("retrieved_at"), "member_path") == [
            (base + "X.zip", 2, "bad.zip"), (base + "Y.ZIP", 2, "")]
    with pytest.raises(ValueError, match="1 archives or members are damaged"):
        dispatch.backfill_archives(pages, archives.where("length(body) < 20"), scratch + "/c")
    assert current_table(spark, scratch + "/c/skipped").count() == 1


def listings(spark, *lines):
    """Staged listings from (file, line, changed fields); names and phones are made up for the test."""
    plain = {**dict.fromkeys(housing.SOURCE_COLUMNS, ""), "source": "feed", "state": "VIC", "postcode": "3000", "suburb": "Oldtown",
             "property_type": "Unit", "price_raw_aud": "500000", "agent_name": "Ann Example", "agency_name": "Example Homes"}
    return housing.staged(spark.createDataFrame(
        [{**plain, "source_file": f, "source_line": n, **changed} for f, n, changed in lines],
        ", ".join(f"{c} string" for c in housing.SOURCE_COLUMNS) + ", source_file string, source_line int"))


def test_agent_details_are_those_of_the_sale_date(spark):
    def sale(name, line, date, phone):
        return name, line, {"listing_id": f"L{name}{line}", "sale_date": date, "agent_phone": phone}
    staged = listings(
        spark, sale("a", 2, "2024-03-01", "0400 000 001"), sale("a", 3, "2024-02-01", "0400 000 009"),    # line 2 speaks for the agent
        sale("b", 2, "2024-01-10", "0400 000 002"), sale("b", 3, "2024-05-01", "0400 000 001"),          # unchanged
        sale("c", 2, "2024-06-01", "0400 000 003"), sale("d", 2, "2024-04-01", "0400 000 004"))          # d starts too early
    assert rows(housing_sales.agent_versions(staged), F.expr("transform(versions, v -> date_format(v.valid_from, 'MM-dd'))")) == [
        (["02-01", "06-01"],)]
    got = housing_sales.with_agent(staged.select("sale_date", "agent_natural_key"), housing_sales.agent_versions(staged))
    assert rows(got, F.month("sale_date"), F.right("agent_phone_masked", F.lit(1))) == [
        (1, "1"), (2, "1"), (3, "1"), (4, "1"), (5, "1"), (6, "3")]


def test_a_sale_keeps_its_first_attributes_and_its_last_lineage(spark):
    event = {"listing_id": "L1", "sale_date": "2024-07-01", "address": "1 High St"}
    staged = listings(spark, ("a", 2, {**event, "toilets": "2", "postcode": "2000"}), ("b", 7, {**event, "toilets": "3", "address": "1 HIGH st"}),
                      ("b", 8, {"listing_id": "L2", "sale_date": "2024-06-30", "agent_name": "", "agency_name": "", "suburb": "", "toilets": "99"}))
    assert rows(housing_sales.sale_detail(staged), "source_file", "source_line", "financial_year", "address", "suburb", "postcode",
                "state_name", "property_type_name", "toilets", "agent_name", "quality_score") == [
        ("b", 7, 2025, "1 High St", "Oldtown", "2000", "Victoria", "Unit / Apartment", 2, "Ann Example", 90),
        ("b", 8, 2024, None, None, "3000", "Victoria", "Unit / Apartment", None, None, 90)]      # blank flags cost ten points


def test_rejects_are_replaced_by_key_and_keep_their_listing(spark, scratch):
    def load(number, *lines):
        table = housing_sales.store_rejects(listings(spark, *lines), scratch + "/r", number)
        return rows(table, "source_line", "listing_id", F.array_compact("rejection_reasons"), "last_load")
    dated = {"sale_date": "2024-01-01"}
    broken = [("a", 2, {"listing_id": "L2", "sale_date": "TBC"}), ("a", 3, {"listing_id": "L3", "state": "?", **dated}),
              ("a", 4, {"listing_id": "L4", **dated})]
    assert load(1, *broken) == [(2, "L2", ["invalid_sale_date"], 1), (3, "L3", ["invalid_state"], 1)]
    assert load(2, *broken) == [(2, "L2", ["invalid_sale_date"], 2), (3, "L3", ["invalid_state"], 2)]
    corrected = [("a", 2, {"listing_id": "X", "sale_date": "TBC", "state": ""}), ("a", 3, {"listing_id": "L3", **dated}),
                 ("a", 4, {"listing_id": "", **dated})]
    assert load(3, *corrected) == [(2, "L2", ["invalid_sale_date", "invalid_state"], 3), (3, "L3", ["invalid_state"], 2),
                                   (4, None, ["missing_listing_id"], 3)]


def test_check_results_are_stored_before_a_failure_and_expire(spark, scratch):
    facts = spark.createDataFrame([("h1", "L1", 5.0, 90, "A", "x"), ("h1", "L2", None, 30, "B", "x"), ("h2", None, 7.0, 90, "A", None)],
                                  "event_hash string, listing_id string, sale_price_aud double, quality_score int, place string, kind string")
    dimensions = {"place": spark.createDataFrame([("A",), ("A",)], "place string"), "kind": spark.createDataFrame([("x",)], "kind string")}
    results = housing_checks.warehouse_checks(spark.range(5), spark.range(3), facts, dimensions)
    assert rows(results, "test_name", "failure_count", "passed") == [
        ("fact_event_hash_unique", 1, False), ("fact_foreign_keys_resolve", 2, False), ("fact_required_values", 2, False),
        ("low_quality_fact_rows", 1, True), ("raw_to_staging_reconciliation", 2, False)]
    good = housing_checks.warehouse_checks(spark.range(3), spark.range(3), facts.limit(1), dimensions)
    day = dt.date(2026, 1, 1)
    assert housing_checks.record_checks(good, scratch + "/h", day).count() == 5
    with pytest.raises(housing_checks.FailedChecks, match="2026-04-01: fact_required_values \\(2\\)"):
        housing_checks.record_checks(results, scratch + "/h", day + dt.timedelta(days=90))
    assert current_table(spark, scratch + "/h").count() == 10
    assert rows(housing_checks.record_checks(good, scratch + "/h", day + dt.timedelta(days=91)).groupBy("tested_on").count()) == [
        (dt.date(2026, 4, 1), 5), (dt.date(2026, 4, 2), 5)]


def test_checks_of_all_loads_come_from_one_pass(spark):
    facts = spark.createDataFrame(
        [("h1", "L1", 5.0, 30, "A", 1, 3), ("h1", "L1", 5.0, 60, "A", 3, None), ("h2", None, 7.0, 90, "B", 2, None), ("h2", "L2", 7.0, 90, "C", 3, None)],
        "event_hash string, listing_id string, sale_price_aud double, quality_score int, place string, loaded long, replaced long")
    places = spark.createDataFrame([("A", 2), ("A", 3), ("B", 1)], "place string, loaded long")
    lines = spark.createDataFrame([(1,), (1,), (3,)], "loaded long")
    results = housing_checks.warehouse_checks(lines, lines.where("loaded = 1"), facts, {"place": places}, loads=3)
    counts = {name: [r.failure_count for r in results.where(F.col("test_name") == name).orderBy("load").collect()]
              for name in ("fact_required_values", "fact_event_hash_unique", "fact_foreign_keys_resolve",
                           "raw_to_staging_reconciliation", "low_quality_fact_rows")}
    assert list(counts.values()) == [[0, 1, 1], [0, 0, 1], [1, 0, 1], [0, 0, 1], [1, 1, 0]]
