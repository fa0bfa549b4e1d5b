"""Landing jobs: store fetched API envelopes and historical CSV rows in the
raw folders, then read back what landed."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.operators import ingestion as I
from trendhouse.operators import reference as R
from trendhouse.runtime import RunFolder, new_run_folder
from trendhouse.sources import landing, tables

log = logging.getLogger(__name__)

METADATA = "_pipeline_metadata"


def land_api_responses(spark: SparkSession, root: str, run: RunFolder | None = None) -> DataFrame:
    """Land every envelope as its own JSON document and read the folder back:
    one row per landed file."""
    run = run or new_run_folder(spark)
    target = run.path("bronze", "raw_statistics")
    landing.land_responses(tables.api_responses(spark, root), target)
    back = landing.read_responses(spark, target)
    return back.select("region", "date", "hour",
                       F.col("_pipeline_metadata.ingestion_id").alias("ingestion_id"),
                       F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("items"))


def land_csv_by_region(spark: SparkSession, root: str, run: RunFolder | None = None) -> DataFrame:
    """Land CSV rows under region folders from their file names; rows landed
    per region and source file."""
    run = run or new_run_folder(spark)
    target = run.path("bronze", "raw_statistics_csv")
    landing.land_csv_by_region(tables.trending_csv(spark, root), target)
    back = landing.read_statistics_csv(spark, target)
    return back.groupBy("region", "source_file").agg(F.count(F.lit(1)).alias("rows"))


def _fetched(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Fetched responses by type: their fields, with the region and time of the fetch."""
    documents = R.document_fields(R.parse_documents(tables.category_files(spark, root))).drop("file_path")
    fetched = {"trending": tables.api_responses(spark, root).select("items", f"{METADATA}.region", F.col(f"{METADATA}.ingestion_timestamp").alias("fetched_at"))}
    if METADATA in documents.columns:
        stamped = documents.where(F.col(METADATA).isNotNull())
        fetched["categories"] = stamped.withColumns({
            "region": F.try_variant_get(METADATA, "$.region", "string"),
            "fetched_at": F.try_variant_get(METADATA, "$.ingestion_timestamp", "string")}).drop(METADATA)
    return fetched


def stamp_fetched_responses(spark: SparkSession, root: str, source: str = "trending_api_v3",
                            run: RunFolder | None = None) -> DataFrame:
    """Stamp each fetched response with its run, region, time, source and
    video count, and land it in its folder; one row per landed response.

    Responses without a region or a readable fetch time are not landed. They
    are counted in the log and kept in the run's `rejected` folder.
    """
    run = run or new_run_folder(spark)
    landed = []
    for kind, responses in _fetched(spark, root).items():
        good, rejected = I.split_unstampable(responses)
        refused = rejected.select("region").count()  # reads no bodies
        (rejected if refused else rejected.limit(0)).write.parquet(run.path("rejected", kind))
        if refused:
            log.warning("%d %s responses rejected; see %s", refused, kind, run.path("rejected", kind))
        stamped = I.stamp_envelopes(good, F.col("fetched_at"), source)
        folder = F.format_string("region=%s/date=%s", "region", "date")
        if kind == "trending":
            landing.land_responses(stamped, run.path("bronze", "raw_statistics"))
            folder = F.concat(F.lit("raw_statistics/"), folder, F.lit("/hour="), "hour")
        else:
            landing.land_categories(stamped.drop("fetched_at", "hour"), run.path("bronze", "raw_statistics_reference_data"))
            folder = F.concat(F.lit("raw_statistics_reference_data/"), folder)
        landed.append(stamped.select(F.lit(kind).alias("type"), "region", f"{METADATA}.ingestion_id", F.col("fetched_at").alias("ingestion_timestamp"),
                                     f"{METADATA}.video_count", f"{METADATA}.source", folder.alias("folder")))
    return reduce(DataFrame.unionByName, landed)
