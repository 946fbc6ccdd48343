"""Payload validation, content versioning, CSV scans with header checks, and the load ledger."""

import datetime as dt
import os

import pytest

from cairn.plans import catalogue
from cairn.sources.files import load_batch_once, scan_raw_csv
from cairn.sources.versioned import versions

HEADER = b"Facility_Code,Facility_Name,Report_Month,Specialty_Code\n"
T = dt.datetime(2025, 7, 1)


def payloads(spark, items):
    rows = [(f"r{i}", f"file {i}.csv", ct, T + dt.timedelta(hours=i), bytearray(body))
            for i, (ct, body) in enumerate(items)]
    return spark.createDataFrame(rows, "resource_id string, file_name string, content_type string, "
                                       "retrieved_at timestamp_ntz, body binary")


def test_payload_statuses_in_order(spark):
    # Made-up payloads, including deliberately corrupted bytes.
    items = [
        ("text/csv", b""),
        ("Text/HTML; charset=utf-8", HEADER),
        (None, b"  \n<!DOCTYPE html><html></html>"),
        ("text/csv", b"Facility_Code,\xff\xfe\n"),
        ("text/csv", b"\n\nFacility_Code"),
        ("text/csv", b"Facility_Code, Report_Month ,Other\n1,2,3\n"),
        ("text/csv", b"\xef\xbb\xbf" + HEADER + b"1,a,2024-01,X\n"),
    ]
    got = [(r.status, list(r.missing_columns))
           for r in catalogue.validate_payloads(payloads(spark, items)).orderBy("resource_id").collect()]
    assert got == [("empty", []), ("html_content_type", []), ("html_prefix", []), ("invalid_utf8", []),
                   ("no_header", []), ("missing_identity_columns", ["Facility_Name"]), ("valid", [])]


def test_versioning_counts_each_content_once(spark):
    same = HEADER + b"1,a,2024-01,X\n"
    files = payloads(spark, [("text/csv", same), ("text/csv", same), ("text/csv", HEADER)])
    files = files.withColumn("resource_id", files.resource_id.substr(1, 1))  # one resource landed three times
    resources = spark.createDataFrame([("d", "r", "category")], "dataset_id string, resource_id string, kind string")
    v = catalogue.version_payloads(catalogue.validate_payloads(files), resources).orderBy("times_landed").collect()
    assert [(r.times_landed, r.kind) for r in v] == [(1, "category"), (2, "category")]
    assert all(r.local_path.startswith("category/r/") and r.local_path.endswith("_file_0.csv") or
               r.local_path.endswith("_file_2.csv") for r in v)
    new, counts = catalogue.append_manifest(catalogue.version_payloads(catalogue.validate_payloads(files), resources),
                                            None)
    manifest = new
    again, counts2 = catalogue.append_manifest(
        catalogue.version_payloads(catalogue.validate_payloads(files), resources), manifest)
    assert again.count() == 0
    assert tuple(counts2.collect()[0]) == (0, 2)


def test_a_second_run_writes_no_payload_and_no_manifest_row(spark, scratch):
    files = payloads(spark, [("text/csv", HEADER + b"1,a,2024-01,X\n"), ("text/csv", HEADER + b"2,b,2024-01,X\n"), (None, b"")])
    resources = spark.createDataFrame([("d", "r0", "category")], "dataset_id string, resource_id string, kind string")
    checked = catalogue.validate_payloads(files)
    first = catalogue.keep_payloads(checked.where("resource_id = 'r0'"), resources, scratch)
    assert (first["new_files"], first["known_files"]) == (1, 0)
    stored = os.path.join(scratch, "files", first["manifest"].first()["local_path"])
    with open(stored, "rb") as fh:
        assert fh.read() == HEADER + b"1,a,2024-01,X\n"
    os.utime(stored, (1, 1))
    for new, known in ((1, 1), (0, 2)):
        run = catalogue.keep_payloads(checked, resources, scratch)
        assert (run["new_files"], run["known_files"], run["manifest"].count()) == (new, known, 2)
    assert os.path.getmtime(stored) == 1 and versions(spark, scratch + "/manifest") == [1, 2]
    # After a run that broke off before its manifest was written, the files are found in place.
    assert catalogue.store_payloads(checked, run["manifest"], scratch + "/files") == 0


def test_safe_names(spark):
    df = spark.createDataFrame([("category waitlist 0.csv",), ("..__",), ("a b.CSV",), ("data.xlsx",)], "file_name string")
    assert [r[0] for r in df.select(catalogue.safe_name()).collect()] == [
        "category_waitlist_0.csv", "resource.csv", "a_b.CSV", "data.xlsx.csv"]


def test_scan_raw_csv_keeps_blanks_and_checks_headers(spark, scratch):
    good = os.path.join(scratch, "a.csv")
    with open(good, "w") as fh:
        fh.write('id,name,note\n1,,"x, y"\n2,Bob,\n3\n')
    rows = scan_raw_csv(spark, [good], ["id", "name", "note"]).orderBy("source_line").collect()
    assert [(r.id, r.name, r.note, r.source_line) for r in rows] == [
        ("1", "", "x, y", 2), ("2", "Bob", "", 3), ("3", None, None, 4)]
    bad = os.path.join(scratch, "b.csv")
    with open(bad, "w") as fh:
        fh.write("ID,name,extra\n1,2,3\n")
    with pytest.raises(ValueError, match="missing \\['id', 'note'\\], unexpected \\['ID', 'extra'\\]"):
        scan_raw_csv(spark, [bad], ["id", "name", "note"])


def test_ledger_skips_known_content(spark, scratch):
    f1 = os.path.join(scratch, "x1.csv")
    f2 = os.path.join(scratch, "x2.csv")
    for f in (f1, f2):
        with open(f, "w") as fh:
            fh.write("id,name,note\n1,a,b\n2,c,d\n")  # the same content delivered twice
    ledger, raw = os.path.join(scratch, "ledger"), os.path.join(scratch, "raw")
    first = load_batch_once(spark, [f1], ["id", "name", "note"], ledger, raw, "portal", load_time=T)
    assert [(r.status, r.row_count) for r in first.collect()] == [("loaded", 2)]
    second = load_batch_once(spark, [f2], ["id", "name", "note"], ledger, raw, "portal",
                             load_time=T + dt.timedelta(days=1))
    assert [r.status for r in second.collect()] == ["skipped"]
    assert spark.read.parquet(raw).count() == 2
    forced = load_batch_once(spark, [f2], ["id", "name", "note"], ledger, raw, "portal", force=True,
                             load_time=T + dt.timedelta(days=2))
    assert [r.status for r in forced.collect()] == ["loaded"]
