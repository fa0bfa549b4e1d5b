"""Erase videos that the platform has removed.

Their rows leave the conformed table, and the analytics tables follow. Only
regions that held such a video are rewritten: their partitions point to new
files, and the other regions keep theirs. The ids stay in a table of their
own, which the builds take as `erased`, so that no rebuild brings a video back.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.operators import conform as K
from trendhouse.plans import gold as PG
from trendhouse.plans import reference as PR
from trendhouse.plans import silver as PS
from trendhouse.runtime import RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables

ERASED_TABLE = "silver.removed_videos"


def removed_videos(csv_raw: DataFrame) -> DataFrame:
    """Ids of the videos that any CSV row marks as removed."""
    return K.conform_csv(csv_raw).where("video_error_or_removed AND video_id <> ''").select("video_id").distinct()


def _replace_regions(table: str, rows: DataFrame, regions: list[str], run: RunFolder, rebalance: bool = True) -> DataFrame:
    """Let `table` hold `rows` in the given regions; returns the rows as written."""
    spark = rows.sparkSession
    path = run.path("erased", table)
    catalog.write_partitioned(rows, path, rebalance=rebalance)
    written = spark.read.schema(rows.schema).parquet(path)
    left = {r["region"] for r in written.select("region").distinct().collect()}  # one row per region
    if left:
        catalog.publish_partitions(spark, table, path, "region", run.path("catalog"))
    catalog.drop_partitions(spark, table, "region", sorted(set(regions) - left))
    return written


def erase_videos(erased: DataFrame, lookup: DataFrame | None, run: RunFolder, now: datetime | None = None) -> list[str]:
    """Erase the videos from all published tables; returns the regions rewritten."""
    spark = erased.sparkSession
    silver = spark.table(PS.SILVER_TABLE)
    regions = [r["region"] for r in silver.join(erased, "video_id", "left_semi").select("region").distinct().collect()]
    if regions:
        left = catalog.scan_regions(silver, regions).join(erased, "video_id", "left_anti").select(silver.columns)
        # read region by region, so they need not be moved to be written so
        written = _replace_regions(PS.SILVER_TABLE, left, regions, run, rebalance=False)
        for name, rows in PG.gold_frames(written, lookup, resolve_now(now)).items():
            _replace_regions(PG.GOLD_TABLES[name], rows, regions, run)
    return regions


def _region_totals(spark: SparkSession) -> DataFrame:
    """Rows and views of every published table and region."""
    published = {"clean_statistics": (PS.SILVER_TABLE, "views")} | {n: (t, "total_views") for n, t in PG.GOLD_TABLES.items()}
    return reduce(DataFrame.unionByName, (
        spark.table(table).groupBy("region").agg(F.count(F.lit(1)).alias("rows"), F.sum(views).cast("long").alias("total_views"))
        .select(F.lit(name).alias("table_name"), "*") for name, (table, views) in published.items()))


def purge_removed_videos(spark: SparkSession, root: str, now: datetime | None = None, run: RunFolder | None = None,
                         erased: DataFrame | None = None) -> DataFrame:
    """Build and publish all tables, then erase removed videos from them.

    `erased` holds the ids of earlier purges. Returns each table's rows per
    region before and after, and the views that are left.
    """
    run = run or new_run_folder(spark)
    csv = tables.trending_csv(spark, root)
    PS.build_silver_table(csv, tables.api_responses(spark, root), run, now)
    lookup = PR.lookup_from_files(tables.category_files(spark, root), now)
    PG.build_gold_from(spark.table(PS.SILVER_TABLE), lookup, run, now)
    _region_totals(spark).write.parquet(run.path("totals", "before"))

    ids = removed_videos(csv) if erased is None else removed_videos(csv).union(erased.select("video_id")).distinct()
    ids.write.parquet(run.path("silver", "removed_videos"))
    catalog.publish_table(spark, ERASED_TABLE, run.path("silver", "removed_videos"), run.path("catalog"))
    erase_videos(spark.table(ERASED_TABLE), lookup, run, now)

    _region_totals(spark).write.parquet(run.path("totals", "after"))
    before, after = (spark.read.parquet(run.path("totals", t)) for t in ("before", "after"))
    return (before.withColumnRenamed("rows", "rows_before").drop("total_views")
            .join(after.withColumnRenamed("rows", "rows_after"), ["table_name", "region"], "left")
            .select("table_name", "region", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    F.coalesce("total_views", F.lit(0)).alias("total_views_after")))
