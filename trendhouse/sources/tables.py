"""Readers for the raw (Bronze) tables held as Parquet under one folder.

A folder holds one Parquet dataset per table, `<root>/<name>.parquet`:

- ``trending_csv``: one row per historical CSV line, all fields as text,
  plus ``region`` and ``source_file``;
- ``api_responses``: one row per landed API statistics document
  (``file_path``, ``items``, ``_pipeline_metadata``, ``region``, ``date``, ``hour``);
- ``category_files``: one row per category document (``file_path``, ``content``);
- ``fetch_attempts``: one row per API fetch attempt.

Readers only name the table; callers select the columns they need so that
Catalyst prunes the scan (nested fields included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.runtime import prepare_session


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table (Parquet) from `root`.

    The jobs read zone-less timestamps as UTC and print UTC dates, so the
    session time zone is pinned to UTC here."""
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


def trending_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "trending_csv")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "api_responses")


def category_files(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "category_files")


def fetch_attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "fetch_attempts")
