"""Compact landed API documents into few columnar files per region and day.

The poller lands one small file per page. A first write gathers each day of a
region; its file sizes tell how many files the day needs. Only if a day has
more than that, a second write deals its rows into the planned number. The
result is compared with the input row by row before anyone gets to use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.runtime import RunFolder, new_run_folder
from trendhouse.sources import catalog, tables

PARTITIONS = ["region", "date"]
# Size of a full file. Days below one and a half of it stay in one file.
FILE_BYTES = 128 * 2**20


class CompactionError(RuntimeError):
    """The compacted files do not hold the same rows as the input."""


def read_compacted(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read compacted files with the columns and types of `like`."""
    return spark.read.schema(like.schema).parquet(path).select(like.columns)


def planned_files(compacted: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Per region and day: the number of its files, and the number that its size calls for."""
    sizes = compacted.groupBy(*PARTITIONS, F.col("_metadata.file_path").alias("file")).agg(F.max("_metadata.file_size").alias("size"))
    return sizes.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("files"), F.greatest(F.lit(1), F.round(F.sum("size") / file_bytes).cast("int")).alias("planned"))


def _digests(rows: DataFrame) -> DataFrame:
    return rows.select(F.sha2(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}), 256).alias("digest"))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether both hold the same rows, equally often; only digests are shuffled."""
    sides = _digests(one).withColumn("n", F.lit(1)).unionByName(_digests(other).withColumn("n", F.lit(-1)))
    return sides.groupBy("digest").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty()


def compact(responses: DataFrame, run: RunFolder, file_bytes: int = FILE_BYTES) -> str:
    """Write `responses` partitioned by region and date, and return the folder once it proves complete."""
    spark = responses.sparkSession
    path = run.path("bronze", "gathered")
    catalog.write_partitioned(responses, path, PARTITIONS)
    gathered = read_compacted(spark, path, responses)
    plan = planned_files(gathered, file_bytes)
    if not plan.where("files > planned").isEmpty():
        part = F.pmod(F.xxhash64("file_path"), F.col("planned"))
        dealt = gathered.join(plan.drop("files"), PARTITIONS).withColumn("part", part).repartition(*PARTITIONS, "part")
        path = run.path("bronze", "compacted")
        catalog.write_partitioned(dealt.select(responses.columns), path, PARTITIONS, rebalance=False)
    if not same_rows(responses, read_compacted(spark, path, responses)):
        raise CompactionError(f"rows differ between the landed files and {path}")
    return path


def compact_landed_files(spark: SparkSession, root: str, run: RunFolder | None = None) -> DataFrame:
    """Compact all landed API documents; envelopes, items and files per region and day."""
    responses = tables.api_responses(spark, root)
    compacted = read_compacted(spark, compact(responses, run or new_run_folder(spark)), responses)
    return compacted.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("envelopes"), F.sum(F.coalesce(F.size("items"), F.lit(0)).cast("long")).alias("items"),
        F.count_distinct("_metadata.file_path").alias("files"))
