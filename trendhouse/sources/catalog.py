"""Partitioned Parquet sinks and catalog registration.

Writers never delete data they did not make: a job writes into its own run
folder, and `publish_table` only replaces catalog entries that point at
external locations (dropping such an entry leaves its files alone).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("region",),
                      mode: str = "errorifexists", rebalance: bool = True) -> None:
    """Write Zstandard Parquet partitioned by `partition_by`.

    The REBALANCE hint on the partition columns lets AQE cluster rows by
    output folder, splitting large folders into advisory-size files and
    merging small ones, instead of every task writing a file into every
    folder. With ``mode="overwrite"`` the session's dynamic partition
    overwrite replaces only the partitions present in `df`.
    """
    if rebalance and partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode(mode)
       .option("compression", "zstd")
       .partitionBy(*partition_by)
       .parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("region",), rebalance: bool = True) -> None:
    """Replace only the partitions that `df` has rows for; others stay."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_partitioned(df, path, partition_by, mode="overwrite", rebalance=rebalance)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                     merge_schema: bool = False) -> DataFrame:
    """Read a partitioned Parquet table (partition columns as text kept typed
    by discovery); `merge_schema` accepts columns added by later loads."""
    df = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    return df.select(*columns) if columns else df


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Read a table whose later loads added columns."""
    return read_partitioned(spark, path, merge_schema=True)


def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    if "." in name:
        db = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}/{db}'")


def publish_table(spark: SparkSession, name: str, path: str, catalog_location: str) -> None:
    """Register (or re-point) an external Parquet table at `path` and
    register its partitions."""
    ensure_database(spark, name, catalog_location)
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            raise RuntimeError(f"{name} is a managed table; refusing to replace it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as exc:  # an unpartitioned table has nothing to recover
        log.debug("no partitions recovered for %s: %s", name, exc)


def _folders(written: DataFrame, column: str) -> dict[str, str]:
    """The folder of each partition of a written table."""
    files = written.groupBy(F.col(column).cast("string").alias("value")).agg(F.max("_metadata.file_path").alias("file"))
    return {r["value"]: r["file"].rsplit("/", 1)[0] for r in files.collect()}  # one row per partition


def _partition(column: str, value: str) -> str:
    quoted = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION (`{column}` = '{quoted}')"


def drop_partitions(spark: SparkSession, name: str, column: str, values: Sequence[str]) -> None:
    """Take partitions out of an external table; their files stay."""
    for value in values:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {_partition(column, value)}")
    spark.catalog.refreshTable(name)


def publish_partitions(spark: SparkSession, name: str, path: str, column: str, catalog_location: str) -> None:
    """Let the table `name` read the partitions written at `path` from there.

    Its other partitions stay as they are, and columns that it lacks are
    added: rows of earlier loads have NULL in them. No file is replaced, so
    running queries finish on the rows that they started with. The first load
    creates the table.
    """
    if not spark.catalog.tableExists(name):
        publish_table(spark, name, path, catalog_location)
        return
    written = read_partitioned(spark, path)
    known = {c.lower() for c in spark.table(name).columns}
    added = [f for f in written.schema if f.name.lower() not in known]
    if added:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    for value, folder in _folders(written, column).items():
        partition = _partition(column, value)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def scan_optional(spark: SparkSession, name: str | None = None, path: str | None = None) -> DataFrame | None:
    """Read a table that may be absent: a missing table is a warning and
    gives None instead of failing the job."""
    try:
        if name is not None and spark.catalog.tableExists(name):
            return spark.table(name)
        if path is not None:
            return spark.read.parquet(path)
    except AnalysisException as exc:
        log.warning("optional table %s unavailable: %s", name or path, exc)
        return None
    log.warning("optional table %s is absent", name or path)
    return None


def scan_regions(df: DataFrame, regions: Sequence[str], column: str = "region") -> DataFrame:
    """Keep only the listed partitions, compared with the raw value so the
    filter reaches the scan (partition pruning / pushed filter)."""
    return df.where(F.col(column).isin(list(regions)))
