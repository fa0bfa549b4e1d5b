"""History of category names, built from dated snapshots of each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshots(outcomes: DataFrame) -> DataFrame:
    """Number the snapshots of each region by day, undated ones first.

    `outcomes` has one row per file with region, file_date and file_path. Of
    several files of a region and day the greatest path counts. Adds the day
    of the next snapshot, and whether there is none.
    """
    days = outcomes.groupBy("region", "file_date").agg(F.max("file_path").alias("file_path"))
    by_day = Window.partitionBy("region").orderBy(F.asc_nulls_first("file_date"))
    return days.select("file_path", "region", F.col("file_date").alias("day"), F.row_number().over(by_day).alias("number"),
                       F.lead("file_date").over(by_day).alias("next_day"),
                       F.lead("file_path").over(by_day).isNull().alias("is_last"))


def title_intervals(entries: DataFrame, numbered: DataFrame) -> DataFrame:
    """Maximal runs of consecutive snapshots in which a region lists an id under one title.

    `entries` has one row per file_path and id, with its title. A snapshot
    without the id ends the run, as does another title; NULL is a title too.
    """
    rows = entries.join(numbered, "file_path")
    earlier = Window.partitionBy("region", "id").orderBy("number")
    continues = (F.lag("number").over(earlier) == F.col("number") - 1) & F.lag("title").over(earlier).eqNullSafe(F.col("title"))
    runs = (rows.withColumn("starts", (~F.coalesce(continues, F.lit(False))).cast("int"))
            .withColumn("run", F.sum("starts").over(earlier)))
    ends = runs.groupBy("region", "id", "run").agg(
        F.min(F.struct("number", "day", "title")).alias("first"), F.max(F.struct("number", "next_day", "is_last")).alias("last"))
    return ends.select("region", "id", "first.title", F.col("first.day").alias("valid_from"),
                       F.col("last.next_day").alias("valid_to"), F.col("last.is_last").alias("is_current"))
