"""Open-data catalogue ingestion: resource discovery, selection, payload validation and versioning.

Catalogue responses are JSON documents; landed payloads are binary files.
Everything is expressed with Spark's JSON, binary and hash functions, so a
payload is inspected where it is stored and never passes through the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import checkpoint_root, materialise
from cairn.sources.payload_store import writer
from cairn.sources.tables import read_table
from cairn.sources.versioned import current_table, write_version

ALLOWED_FORMATS = ("CSV",)
# Substrings of the case-folded "name url" text that classify a resource, in order.
KIND_PATTERNS = (
    ("category", ("summary 1", "by category", "bycat")),
    ("specialty", ("summary 2", "by speciality", "by specialty", "byspeciality", "byspecialty")),
)
IDENTITY_COLUMNS = ("Facility_Code", "Facility_Name", "Report_Month")
HTML_PREFIXES = ("<!doctype html", "<html", "<head", "<body")
PREFIX_BYTES = 512
UNCLASSIFIED = "unclassified"

CATALOGUE_SCHEMA = (
    "struct<success: boolean, result: struct<id: string, name: string, title: string, license_title: string, "
    "organization: struct<title: string>, resources: array<struct<id: string, package_id: string, name: string, "
    "format: string, url: string, created: string, last_modified: string>>>>")


def catalogue_resources(docs: DataFrame, formats=ALLOWED_FORMATS, patterns=KIND_PATTERNS) -> DataFrame:
    """Downloadable resources of successful responses, classified as category or specialty lists.

    Per (dataset, resource) the values of the latest fetch are kept; the
    choice is a ``max`` over a struct led by ``fetched_at``.
    """
    body = F.from_json("body", CATALOGUE_SCHEMA)
    ok = docs.select("dataset_id", "fetched_at", body.alias("b")).where(
        F.coalesce(F.col("b.success"), F.lit(False)) & F.col("b.result").isNotNull())
    res = ok.select("dataset_id", "fetched_at", F.col("b.result.title").alias("dataset_title"),
                    F.col("b.result.organization.title").alias("organisation"),
                    F.col("b.result.license_title").alias("licence_title"),
                    F.explode("b.result.resources").alias("r"))
    text = F.lower(F.concat_ws(" ", F.col("r.name"), F.col("r.url")))
    kind = None
    for name, needles in patterns:
        cond = F.lit(False)
        for n in needles:
            cond = cond | text.contains(n)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))

    def filled(c):
        return F.col(c).isNotNull() & (F.col(c) != "")
    cand = res.select(
        "dataset_id", "fetched_at", F.col("r.id").alias("resource_id"), kind.alias("kind"),
        F.col("r.name").alias("name"), F.col("r.format").alias("format"), F.col("r.url").alias("url"),
        F.col("r.created").alias("created"), F.col("r.last_modified").alias("last_modified"),
        "dataset_title", "organisation", "licence_title")
    cand = cand.where(filled("resource_id") & filled("name") & filled("url")
                      & F.upper(F.trim("format")).isin(*formats) & F.col("kind").isNotNull())
    cols = ["kind", "name", "format", "url", "created", "last_modified", "dataset_title", "organisation",
            "licence_title"]
    best = cand.groupBy("dataset_id", "resource_id").agg(F.max(F.struct("fetched_at", *cols)).alias("b"))
    return best.select("dataset_id", "resource_id", *[F.col(f"b.{c}").alias(c) for c in cols])


def latest_per_kind(resources: DataFrame) -> DataFrame:
    """The most recent resource of each (dataset, kind) by (modified or created or '', name, id)."""
    recency = F.coalesce("last_modified", "created", F.lit(""))
    best = resources.groupBy("dataset_id", "kind").agg(
        F.max(F.struct(recency.alias("recency"), "name", "resource_id", "url")).alias("b"))
    return best.select("dataset_id", "kind", F.col("b.resource_id").alias("resource_id"),
                       F.col("b.name").alias("name"), F.col("b.url").alias("url"),
                       F.col("b.recency").alias("recency"))


# Up to the first line break outside quotes.
FIRST_RECORD = r'^[^"\r\n]*+(?:"[^"]*+"?+[^"\r\n]*+)*+'


def validate_payloads(files: DataFrame, required=IDENTITY_COLUMNS) -> DataFrame:
    """Each payload's first failed check, or 'valid', with the missing identity columns.

    Checks in order: empty, HTML content type, HTML prefix, invalid UTF-8
    (after an optional byte-order mark), no header record, missing identity
    columns. The header is the first CSV record, whose quoted names may hold
    line breaks. The prefix check lower-cases the decoded text.
    """
    b = F.col("body")
    bom = F.hex(F.substring(b, 1, 3)) == "EFBBBF"
    text = F.when(bom, F.substring(b, 4, 2147483647)).otherwise(b).cast("string")
    prefix = F.lower(F.ltrim(F.substring(b, 1, PREFIX_BYTES).cast("string")))
    prefix = F.regexp_replace(prefix, r"^\s+", "")
    is_html_prefix = F.lit(False)
    for p in HTML_PREFIXES:
        is_html_prefix = is_html_prefix | prefix.startswith(p)
    header = F.regexp_extract(text, FIRST_RECORD, 0)
    # A quote that is never closed ends with the text.
    header = F.when(F.length(F.regexp_replace(header, '[^"]', "")) % 2 == 1, F.concat(header, F.lit('"'))).otherwise(header)
    names = F.transform(F.split(header, r',(?=(?:[^"]*"[^"]*")*[^"]*$)'),
                        lambda n: F.regexp_replace(F.regexp_replace(F.trim(n), r'^"|"$', ""), r"^\s+|\s+$", ""))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), names))
    status = (F.when(F.length(b) == 0, "empty")
              .when(F.lower(F.coalesce("content_type", F.lit(""))).contains("text/html"), "html_content_type")
              .when(is_html_prefix, "html_prefix")
              .when(~F.expr("is_valid_utf8(cast(body AS STRING))"), "invalid_utf8")
              .when(header == "", "no_header")
              .when(F.size(missing) > 0, "missing_identity_columns")
              .otherwise("valid"))
    return files.select("resource_id", "file_name", "retrieved_at", status.alias("status"),
                        F.when(status == "missing_identity_columns", missing)
                        .otherwise(F.array().cast("array<string>")).alias("missing_columns"),
                        "body")


def safe_name(c: str = "file_name"):
    """File name reduced to a safe character set, ending in '.csv'."""
    cleaned = F.regexp_replace(F.regexp_replace(F.col(c), r"[^A-Za-z0-9._\-]+", "_"), r"^[._]+|[._]+$", "")
    cleaned = F.when(cleaned == "", F.lit("resource.csv")).otherwise(cleaned)
    return F.when(F.lower(cleaned).endswith(".csv"), cleaned).otherwise(F.concat(cleaned, F.lit(".csv")))


def version_payloads(validated: DataFrame, resources: DataFrame) -> DataFrame:
    """One row per (resource, content hash) of valid payloads with its immutable path.

    The kind comes from the classified resources ('unclassified' when the
    resource is unknown); the path uses the earliest retrieval's file name.
    """
    kinds = resources.groupBy("resource_id").agg(F.min("kind").alias("kind"))
    valid = validated.where(F.col("status") == "valid").select(
        "resource_id", "file_name", "retrieved_at", F.sha2("body", 256).alias("sha256"),
        F.length("body").cast("long").alias("byte_count"))
    per = valid.groupBy("resource_id", "sha256").agg(
        F.min_by(F.struct("file_name", "byte_count"), "retrieved_at").alias("first"),
        F.min("retrieved_at").alias("first_retrieved_at"), F.count(F.lit(1)).cast("int").alias("times_landed"))
    j = per.join(kinds, "resource_id", "left").withColumn("kind", F.coalesce("kind", F.lit(UNCLASSIFIED)))
    path = F.concat_ws("/", "kind", "resource_id",
                       F.concat(F.substring("sha256", 1, 16), F.lit("_"), safe_name("first.file_name")))
    return j.select("resource_id", "sha256", "kind", path.alias("local_path"), "first_retrieved_at",
                    F.col("first.byte_count").alias("byte_count"), "times_landed")


def append_manifest(versions: DataFrame, manifest: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """New manifest rows (unseen resource and hash pairs) and the run's new/known counts."""
    if manifest is None:
        new = versions
    else:
        new = versions.join(manifest.select("resource_id", "sha256"), ["resource_id", "sha256"], "left_anti")
    counts = versions.join(new.select("resource_id", "sha256", F.lit(True).alias("__new")),
                           ["resource_id", "sha256"], "left") \
        .agg(F.count_if(F.col("__new").isNotNull()).alias("new_files"),
             F.count_if(F.col("__new").isNull()).alias("known_files"))
    return new, counts


def store_payloads(validated: DataFrame, versions: DataFrame, root: str) -> int:
    """Write each payload of ``versions`` to ``root``/local_path from the tasks; returns how many were written.

    The path names the content, so an existing file is the same file and is never written again.
    """
    payloads = (validated.where(F.col("status") == "valid")
                .select("resource_id", F.sha2("body", 256).alias("sha256"), "body")
                .join(versions.select("resource_id", "sha256", "local_path"), ["resource_id", "sha256"])
                .groupBy("local_path").agg(F.any_value("body").alias("body")))

    # One aggregate, so that the tasks run once.
    return payloads.mapInArrow(writer(root), "written boolean").agg(F.count_if("written")).first()[0]


def keep_payloads(validated: DataFrame, resources: DataFrame, target: str) -> dict[str, object]:
    """Store unseen payloads under ``<target>/files`` and list them in the manifest under ``<target>/manifest``.

    Files are written before the manifest names them, and the manifest is keyed by resource and content, so a run that
    is repeated, also after it broke off, adds nothing twice. Returns the manifest and the run's new and known files.
    """
    manifest_dir = f"{target}/manifest"
    manifest = current_table(validated.sparkSession, manifest_dir)
    versions = materialise(version_payloads(validated, resources), "payload-versions")
    new, counts = append_manifest(versions, manifest)
    found = counts.first()
    if found.new_files or manifest is None:
        store_payloads(validated, new, f"{target}/files")
        manifest = write_version(new if manifest is None else manifest.unionByName(new), manifest_dir)
    return {"manifest": manifest, "new_files": found.new_files, "known_files": found.known_files}


def ingest_run(docs: DataFrame, files: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """One run: discover and select resources, validate payloads, version them against the manifest.

    Returns one row per landed payload: whether its resource is the selected
    latest of its kind, its validation status, and for valid payloads the
    content hash, path and whether the manifest already knew it.
    """
    resources = catalogue_resources(docs)
    selected = latest_per_kind(resources).select("resource_id", F.lit(True).alias("selected")).distinct()
    validated = validate_payloads(files)
    versions = version_payloads(validated, resources)
    new, _ = append_manifest(versions, manifest)
    landed = validated.select("resource_id", "file_name", "retrieved_at", "status",
                              F.when(F.col("status") == "valid", F.sha2("body", 256)).alias("sha256"))
    return (landed.join(selected, "resource_id", "left")
            .join(versions.select("resource_id", "sha256", "kind", "local_path"), ["resource_id", "sha256"], "left")
            .join(new.select("resource_id", "sha256", F.lit(True).alias("is_new")), ["resource_id", "sha256"], "left")
            .select("resource_id", "file_name", "retrieved_at", "status",
                    F.coalesce("selected", F.lit(False)).alias("selected_latest"),
                    "sha256", "kind", "local_path",
                    F.when(F.col("status") == "valid", F.coalesce("is_new", F.lit(False))).alias("new_content")))


# ---------------------------------------------------------------- entry points

def catalogue_resources_query(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_resources(read_table(spark, root, "catalogue_docs"))


def latest_resource_per_kind(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_kind(catalogue_resources(read_table(spark, root, "catalogue_docs")))


def payload_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_payloads(read_table(spark, root, "landed_files")).drop("body")


def manifest_versioning(spark: SparkSession, root: str) -> DataFrame:
    """The manifest after storing every landed payload."""
    validated = validate_payloads(read_table(spark, root, "landed_files"))
    resources = catalogue_resources(read_table(spark, root, "catalogue_docs"))
    return keep_payloads(validated, resources, f"{checkpoint_root(spark)}/payloads-{uuid.uuid4().hex}")["manifest"]


def catalogue_ingest_run(spark: SparkSession, root: str) -> DataFrame:
    return ingest_run(read_table(spark, root, "catalogue_docs"), read_table(spark, root, "landed_files"))
