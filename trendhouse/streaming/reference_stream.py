"""Refresh the category reference table as category documents arrive.

Documents arrive as records (`file_path`, `content`). Each micro-batch
appends its documents to a table of all documents seen, partitioned by
region, then reloads only the regions present in the batch from *all* seen
documents of those regions, so an older file arriving late never replaces
a newer one. The reloaded regions are overwritten with dynamic partition
overwrite; other regions' files are not touched. Each batch's load
manifest is appended to a manifest table, so failed files are reported and
skipped.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse.functions import columns as C
from trendhouse.operators import reference as R
from trendhouse.runtime import resolve_now
from trendhouse.sources import catalog

DOCUMENT_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("content", T.StringType())])


def document_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(DOCUMENT_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(src)


def run_reference_stream(spark: SparkSession, src: str, seen_dir: str, table_dir: str, manifest_dir: str,
                         checkpoint: str, now: datetime | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Process all documents not yet committed, then stop."""
    now = resolve_now(now)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("region", C.region_from_path("file_path")).persist()
        try:
            if batch.isEmpty():
                return
            catalog.write_partitioned(batch, seen_dir, ("region",), mode="append")
            parsed_batch = R.parse_documents(batch.drop("region"))
            (R.load_manifest(parsed_batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
             .write.mode("append").parquet(manifest_dir))
            regions = batch.select("region").distinct()
            seen = spark.read.parquet(seen_dir).join(regions, "region", "left_semi").select("file_path", "content")
            seen = seen.distinct()
            newest = R.newest_documents(seen, R.file_outcomes(R.parse_documents(seen)))
            loaded = catalog.scan_optional(spark, path=table_dir)
            rows = R.reference_rows(R.flatten_reference(newest, taken=loaded.columns if loaded else []), now)
            catalog.overwrite_partitions(rows, table_dir, ("region",))
        finally:
            batch.unpersist()

    q = (document_stream(spark, src, max_files_per_trigger).writeStream.foreachBatch(refresh)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
