"""Poll runs: which regions succeeded, and whether landed files match the
fetch attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from trendhouse.functions import columns as C


def ingestion_summary(attempts: DataFrame) -> DataFrame:
    """Per run: regions that fetched both statistics and categories without
    error, the other regions, and the number of failed attempts."""
    per_region = attempts.groupBy("ingestion_id", "region").agg(
        F.count_if(F.col("type") == "trending").alias("trending"),
        F.count_if(F.col("type") == "categories").alias("categories"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )
    ok = (F.col("trending") > 0) & (F.col("categories") > 0) & (F.col("errors") == 0)
    runs = per_region.groupBy("ingestion_id").agg(
        F.array_sort(F.collect_set(F.when(ok, F.col("region")))).alias("succeeded"),
        F.array_sort(F.collect_set(F.when(~ok, F.col("region")))).alias("failed"),
        F.sum("errors").cast("bigint").alias("failures"),
    )
    return runs


def poll_gaps(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per (run, region) trending attempt: fetched or not, landed files and
    items, and a status: failed, missing, empty or ok."""
    trending = (attempts.where(F.col("type") == "trending")
                .groupBy("ingestion_id", "region")
                .agg(F.bool_and(F.col("error").isNull()).alias("fetched")))
    landed = (responses.select(F.col("_pipeline_metadata.ingestion_id").alias("ingestion_id"),
                               F.col("_pipeline_metadata.region").alias("region"),
                               F.coalesce(F.size("items"), F.lit(0)).alias("n"))
              .groupBy("ingestion_id", "region")
              .agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("items")))
    j = trending.join(landed, ["ingestion_id", "region"], "left")
    files = F.coalesce("files", F.lit(0)).cast("bigint")
    items = F.coalesce("items", F.lit(0)).cast("bigint")
    status = (F.when(~F.col("fetched"), F.lit("failed")).when(files == 0, F.lit("missing"))
              .when(items == 0, F.lit("empty")).otherwise(F.lit("ok")))
    return j.select("ingestion_id", "region", "fetched", files.alias("files"), items.alias("items"), status.alias("status"))


def split_unstampable(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tell responses that have a region and a readable `fetched_at` from the others."""
    good = (F.coalesce(C.normalize_region("region"), F.lit("")) != "") & C.parse_utc("fetched_at").isNotNull()
    return responses.where(good).withColumn("fetched_at", C.parse_utc("fetched_at")), responses.where(~good)


def stamp_envelopes(responses: DataFrame, polled_at: datetime | Column, source: str) -> DataFrame:
    """Turn fetched responses into envelopes ready to land.

    `responses` holds the body's fields and a region, `polled_at` is the time
    of the poll or each response's own. Adds the metadata of the run, and the
    values of the region, date and hour folders. Only statistics, whose items
    are an array, are counted.
    """
    at = C.timestamp_literal(polled_at) if isinstance(polled_at, datetime) else polled_at
    region = C.normalize_region("region")
    day, hour, run_id = C.ingestion_keys(at)
    second, fraction = F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss"), F.date_format(at, ".SSSSSS")
    counted = "items" in responses.columns and isinstance(responses.schema["items"].dataType, ArrayType)
    count = F.coalesce(F.array_size("items"), F.lit(0)) if counted else F.lit(None)
    metadata = F.struct(
        run_id.alias("ingestion_id"), region.alias("region"),
        F.concat(second, F.when(fraction == ".000000", "").otherwise(fraction), F.lit("+00:00")).alias("ingestion_timestamp"),
        count.cast("bigint").alias("video_count"), F.lit(source).alias("source"))
    body = [F.col(f"`{c}`") for c in responses.columns if c not in ("region", "_pipeline_metadata")]
    return responses.select(*body, metadata.alias("_pipeline_metadata"), region.alias("region"), day.alias("date"), hour.alias("hour"))
