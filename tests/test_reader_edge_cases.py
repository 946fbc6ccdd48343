"""Readers and marts on damaged or unusual input; all rows are made up for the tests."""

import csv
import datetime as dt
import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from cairn.plans.catalogue import validate_payloads
from cairn.plans.dispatch import archive_lines, file_links, listed_archives, merge_intervals, parse_members
from cairn.plans.housing_warehouse import relative_price, volume_anomalies
from cairn.sources.archives import extract_members
from cairn.sources.csv_records import csv_records
from cairn.sources.files import check_headers, load_batch_once, scan_keyed_csv


def report(spark, lines):
    return spark.createDataFrame([("m.csv", i, line) for i, line in enumerate(lines, 1)], "member_name string, line_no int, line string") \
        .withColumn("landed_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))


def test_links_without_a_month_and_in_any_quoting(spark):
    html = "<a href='/a/FOO.zip'>x</a><a class=k href=P_20240105.ZIP>y</a><a data-href=\"/no.zip\" href=\"/b/Q_202402060000.zip\">z</a>"
    got = file_links(spark.createDataFrame([(1, "http://h.example/d/", html)], "page_id long, url string, html string"))
    assert [(r["filename"], r["archive_month"]) for r in got.orderBy("link_position").collect()] == [
        ("FOO.zip", None), ("P_20240105.ZIP", "202401"), ("Q_202402060000.zip", "202402")]


def test_bad_bytes_and_damaged_members_do_not_stop_an_archive(spark):
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("bad.csv", b"C," + bytes(range(65, 91)) * 40)
        archive.writestr("good.csv", b"C,a\xff\xfeb\nD,1\n")
    data = bytearray(packed.getvalue())
    data[40:50] = b"\xff" * 10                                   # inside the compressed data of bad.csv
    got = extract_members(spark.createDataFrame([("a.zip", bytes(data)), ("b.zip", b"no zip"), ("c.zip", None)],
                                                "archive_name string, content binary")).collect()
    assert [(r["member_name"], r["line_no"], r["line"]) for r in got] == [("good.csv", 1, "C,ab"), ("good.csv", 2, "D,1")]


def test_constant_monthly_counts_are_no_anomaly(spark):
    sales = spark.sql("""SELECT s AS state_code, add_months(DATE'2024-01-01', m) AS sale_month
                         FROM (SELECT explode(array('A', 'B')) AS s), (SELECT explode(sequence(0, 7)) AS m),
                              (SELECT explode(sequence(1, 9)) AS n) WHERE n = 1 OR (s = 'B' AND m = 7)""")
    assert [(r["state_code"], r["sales_count"]) for r in volume_anomalies(sales).collect()] == [("B", 9)]


def test_relative_price_keeps_unknown_suburbs(spark):
    sales = spark.createDataFrame([("A", None, "house", x) for x in (0.9, 1.0, 1.2, 1.3, 1.4)],
                                  "state_code string, suburb string, property_type_code string, price_to_suburb_median double")
    row = relative_price(sales).first()
    assert (row["suburb"], row["ratio_count"], row["share_above_1_10"], row["median_price_ratio"]) == (None, 5, 0.6, 1.2)


def test_files_may_order_their_columns_differently(spark, tmp_path):
    (tmp_path / "P_R1.csv").write_text("Region,RRP,TotalDemand\nR1,10,7000\n")
    (tmp_path / "P_R2.csv").write_text("TOTALDEMAND, rrp ,REGION\n8000,20,R2\n")
    paths = [str(tmp_path / name) for name in ("P_R1.csv", "P_R2.csv")]
    got = scan_keyed_csv(spark, paths, r"P_(\w+)\.csv", "key", ["region", "rrp", "totaldemand"], {"rrp": "price"})
    assert sorted((r["key"], r["region"], r["price"], r["totaldemand"]) for r in got.collect()) == [
        ("R1", "R1", "10", "7000"), ("R2", "R2", "20", "8000")]


def test_files_of_one_name_are_read_by_their_own_headers(spark, tmp_path):
    for folder, text in (("a", "region,price,demand\nR,10,7000\n"), ("b", "demand,region,price\n8000,R,\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "P_R.csv").write_text(text)
    got = scan_keyed_csv(spark, [str(tmp_path / f / "P_R.csv") for f in "ab"], r"P_(\w+)\.csv", "key", ["region"])
    assert sorted((r["demand"], r["price"], r["key"]) for r in got.collect()) == [("7000", "10", "R"), ("8000", None, "R")]
    with pytest.raises(ValueError, match=r"P_R.csv: missing \['x'\].*; P_R.csv: missing \['x'\]"):
        check_headers(spark, [str(tmp_path / "*" / "P_R.csv")], ["region", "price", "demand", "x"])


@pytest.mark.parametrize("split", [7, 16, 50, 10_000])
def test_records_over_several_lines_survive_any_split(spark, tmp_path, split):
    rng = random.Random(split)
    parts = ["a", ",", '"', "\n", "é", " ", "\n\n", '""', "x,y", "\r\n."]
    for name in ("f.csv", "g.csv"):
        rows = [["id", "note"]] + [[str(i), "".join(rng.choice(parts) for _ in range(rng.randrange(7)))] for i in range(60)]
        data = io.StringIO()
        csv.writer(data, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerows(rows)
        (tmp_path / name).write_bytes(b"\xef\xbb\xbf" + data.getvalue().encode())
        want, line = [], 1
        for number, row in enumerate(rows, 1):
            last = line + sum(field.count("\n") for field in row)
            want.append((number, line, last, row))
            line = last + 1
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", str(split))
        session.conf.set("spark.sql.files.openCostInBytes", "1")
        got = csv_records(session, [str(tmp_path / "*.csv")]).where(F.col("source_file") == name).orderBy("record_number").collect()
        assert [(r["record_number"], r["first_line"], r["last_line"], r["fields"]) for r in got] == want


def test_equal_files_in_one_run_load_once(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("id,name\n1,x\n2,y\n")
    paths = [str(tmp_path / name) for name in ("a.csv", "b.csv")]
    got = load_batch_once(spark, paths, ["id", "name"], str(tmp_path / "ledger"), str(tmp_path / "raw"), "portal")
    assert sorted((r["status"], r["row_count"]) for r in got.collect()) == [("loaded", 2), ("skipped", 0)]
    assert spark.read.parquet(str(tmp_path / "raw")).count() == 2


def test_a_forced_reload_replaces_the_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,x\n2,y\n")
    (tmp_path / "other").mkdir()
    (tmp_path / "other" / "a.csv").write_text("id,name\n3,z\n")
    ledger, raw = str(tmp_path / "ledger"), str(tmp_path / "raw")
    for force in (False, True):
        got = load_batch_once(spark, [str(tmp_path / "a.csv")], ["id", "name"], ledger, raw, "portal", force=force)
        assert [(r["status"], r["row_count"]) for r in got.collect()] == [("loaded", 2)]
    # Another file of the same name is another file.
    got = load_batch_once(spark, [str(tmp_path / "other" / "a.csv")], ["id", "name"], ledger, raw, "portal")
    assert [(r["status"], r["row_count"]) for r in got.collect()] == [("loaded", 1)]
    assert sorted((r["id"], r["source_line"]) for r in spark.read.parquet(raw).collect()) == [("1", 2), ("2", 3), ("3", 2)]


def test_payload_headers_are_records_not_lines(spark):
    # Payloads made up for the test.
    bodies = {"quoted": '"Note\nmore",Facility_Code, Facility_Name ,"Report_Month"\n1,2,3,4\n', "blank": "   \nx\n",
              "mark": "\ufeff", "broken": 'Facility_Code,"Facility_Name\nReport_Month\n'}
    files = spark.createDataFrame([(k, k, None, None, bytearray(v.encode())) for k, v in bodies.items()],
                                  "resource_id string, file_name string, content_type string, retrieved_at timestamp_ntz, body binary")
    assert {r["resource_id"]: (r["status"], len(r["missing_columns"])) for r in validate_payloads(files).collect()} == {
        "quoted": ("valid", 0), "blank": ("missing_identity_columns", 3), "mark": ("no_header", 0),
        "broken": ("missing_identity_columns", 2)}


def test_a_refetched_archive_corrects_its_prices(spark):
    def archive(price):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr("r.csv", "I,DISPATCH,PRICE,1,SETTLEMENTDATE,REGIONID,RRP\nI,DISPATCH,REGIONSUM,1,SETTLEMENTDATE,REGIONID,TOTALDEMAND\n"
                                f"D,DISPATCH,PRICE,1,2025/03/01 00:05:00,A1,{price}\nD,DISPATCH,REGIONSUM,1,2025/03/01 00:05:00,A1,500\n")
        return data.getvalue()
    url, day = "https://reports.example/day.zip", dt.datetime(2025, 3, 2)
    fetched = spark.createDataFrame([(url, day + dt.timedelta(days=3), archive(12)), (url, day, archive(99)), (url, day, b"<html>")],
                                    "url string, retrieved_at timestamp_ntz, body binary")
    rows = merge_intervals(parse_members(archive_lines(fetched))).collect()
    assert [(r["region_id"], float(r["dispatch_price_mwh"]), r["landed_at"], r["source_member"]) for r in rows] == [
        ("A1", 12.0, day + dt.timedelta(days=3), url + "@2025-03-05T00:00:00/r.csv")]


def test_each_listed_archive_appears_once(spark):
    pages = spark.createDataFrame([("https://reports.example/a/", dt.datetime(2025, 3, d), html) for d, html in (
        (9, "<a href='X_20250301.zip'>x</a> <A HREF=/a/LATEST.ZIP>y</A>"), (2, '<a href="/a/X_20250301.zip">x</a>'), (3, None))],
        "url string, fetched_at timestamp_ntz, html string")
    assert sorted((r["filename"], r["archive_month"], r["first_listed_at"].day) for r in listed_archives(pages).collect()) == [
        ("LATEST.ZIP", None, 9), ("X_20250301.zip", "202503", 2)]
