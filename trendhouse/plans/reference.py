"""Category documents -> the Silver reference table and the global lookup.

All files are read in one scan. Each region keeps the rows of its newest
loadable file; bad files are reported in the load manifest without stopping
the others, and the run fails afterwards if any file failed. The reference
table outlives a load: a new one replaces only the regions that it brings,
and may bring new columns.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.operators import history as H
from trendhouse.operators import reference as R
from trendhouse.runtime import RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables

log = logging.getLogger(__name__)

REFERENCE_TABLE = "silver.clean_reference_data"


class ReferenceLoadError(RuntimeError):
    """At least one category file could not be loaded."""


def parsed_documents(spark: SparkSession, root: str) -> DataFrame:
    return R.parse_documents(tables.category_files(spark, root))


def reference_rows(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """The reference rows (lazy): newest loadable file per region, flattened to the fixed columns."""
    files = tables.category_files(spark, root)
    newest = R.newest_documents(files, R.file_outcomes(R.parse_documents(files)))
    return R.reference_rows(R.flatten_reference(newest, all_leaves=False), resolve_now(now))


def lookup_from_files(files: DataFrame, now: datetime | None = None) -> DataFrame:
    """Global id -> name lookup straight from the documents, in one pass:
    no schema discovery and no second scan (`now` does not affect it)."""
    return R.lookup_from_documents(R.parse_documents(files))


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Global category id -> name lookup from the raw category files."""
    return lookup_from_files(tables.category_files(spark, root))


def load_reference(files: DataFrame, run: RunFolder, now: datetime | None = None,
                   table: str | None = REFERENCE_TABLE) -> tuple[str, int]:
    """Load category documents (file_path, content) into the reference table.

    Returns the folder of the rows loaded and the number of files that
    failed. What became of each file is written to the run's folder.
    """
    spark = files.sparkSession
    R.file_outcomes(R.parse_documents(files)).write.parquet(run.path("reference_outcomes"))
    outcomes = spark.read.parquet(run.path("reference_outcomes"))
    failed = outcomes.where(~F.col("loadable")).count()
    if failed:
        log.error("%d category files failed to load; see %s", failed, run.path("reference_outcomes"))
    known = spark.table(table).columns if table and spark.catalog.tableExists(table) else []
    rows = R.reference_rows(R.flatten_reference(R.newest_documents(files, outcomes), taken=known), resolve_now(now))
    path = run.path("silver", "clean_reference_data")
    catalog.write_partitioned(rows, path, ("region",))
    if table and not outcomes.where("loadable").isEmpty():
        catalog.publish_partitions(spark, table, path, "region", run.path("catalog"))
    return path, failed


def read_reference(spark: SparkSession, path: str) -> DataFrame:
    """The rows of one load, fixed columns first; none if no document loaded."""
    out = catalog.scan_optional(spark, path=path)
    if out is None:
        return spark.createDataFrame([], schemas.REFERENCE_SCHEMA)
    extra = [F.col(f"`{c.replace('`', '``')}`") for c in out.columns if c not in schemas.REFERENCE_COLUMNS]
    return out.select(*schemas.REFERENCE_COLUMNS, *extra)


def build_reference(spark: SparkSession, root: str, now: datetime | None = None,
                    run: RunFolder | None = None, fail_on_error: bool = False) -> DataFrame:
    """Load category documents into the reference table and return the rows loaded.

    Files that fail do not stop the others; with `fail_on_error` the run
    raises after loading these.
    """
    run = run or new_run_folder(spark)
    path, failed = load_reference(tables.category_files(spark, root), run, now)
    if failed and fail_on_error:
        raise ReferenceLoadError(f"{failed} category files failed to load")
    return read_reference(spark, path)


def validate_reference(spark: SparkSession, root: str) -> DataFrame:
    """Per category file: valid JSON, state of `items`, missing ids/titles."""
    return R.validate_reference(parsed_documents(spark, root))


def flatten_reference(spark: SparkSession, root: str) -> DataFrame:
    """Every loadable file flattened to one row per item (last of repeated ids)."""
    return R.flatten_reference(parsed_documents(spark, root))


def load_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of loading each category file and the run's overall status."""
    return R.load_manifest(parsed_documents(spark, root))


def reference_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The file that defines each region's reference rows."""
    return R.latest_files(R.file_outcomes(parsed_documents(spark, root)))


def reference_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Leaf columns that only some loadable files have."""
    return R.schema_drift(parsed_documents(spark, root))


def category_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ids with several titles and titles shared by several ids."""
    return R.title_conflicts(R.flatten_reference(parsed_documents(spark, root), all_leaves=False))


def category_history(spark: SparkSession, root: str) -> DataFrame:
    """From which to which day each region listed a category id under which title."""
    parsed = parsed_documents(spark, root)
    numbered = H.snapshots(parsed.where("loadable AND items_state = 'ok'"))
    entries = R.flatten_reference(parsed, all_leaves=False).where("id IS NOT NULL").select(
        F.col("_source_file").alias("file_path"), "id", F.col("snippet_title").alias("title"))
    return H.title_intervals(entries, numbered)


def landed_paths(spark: SparkSession, root: str) -> DataFrame:
    """File paths of both raw folders (statistics and category documents)."""
    return (tables.api_responses(spark, root).select("file_path")
            .unionByName(tables.category_files(spark, root).select("file_path")))


def region_from_path(spark: SparkSession, root: str) -> DataFrame:
    """Region, date and hour partition values parsed from landed paths."""
    from trendhouse.functions import columns as C
    return landed_paths(spark, root).select(
        "file_path", C.region_from_path("file_path").alias("region"),
        C.date_from_path("file_path").alias("date"), C.hour_from_path("file_path").alias("hour"))


def decode_object_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each landed path as a notification would encode it, and decoded back."""
    from trendhouse.functions import columns as C
    enc = landed_paths(spark, root).select("file_path", C.encode_object_key("file_path").alias("encoded"))
    return enc.withColumn("decoded", C.decode_object_key("encoded"))
