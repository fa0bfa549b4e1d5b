"""Jobs over the poller's fetch attempts and landed statistics files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.operators import ingestion as I
from trendhouse.sources import tables


def ingestion_summary(spark: SparkSession, root: str) -> DataFrame:
    return I.ingestion_summary(tables.fetch_attempts(spark, root))


def poll_gaps(spark: SparkSession, root: str) -> DataFrame:
    return I.poll_gaps(tables.fetch_attempts(spark, root), tables.api_responses(spark, root))
