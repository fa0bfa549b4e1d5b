"""Silver -> Gold: enrich once, then daily, channel and category analytics.

The job functions take the raw folder and build Silver on the way; the
`*_from` functions take Silver (and the lookup) as DataFrames so a
scheduler can run Gold over an already published Silver table.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendhouse.operators import analytics as A
from trendhouse.plans import reference as PR
from trendhouse.plans import silver as PS
from trendhouse.runtime import RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables

log = logging.getLogger(__name__)

GOLD_TABLES = {
    "trending_analytics": "gold.trending_analytics",
    "channel_analytics": "gold.channel_analytics",
    "category_analytics": "gold.category_analytics",
}


def _inputs(spark: SparkSession, root: str, now: datetime | None) -> tuple[DataFrame, DataFrame]:
    silver = PS.silver_rows(spark, root, now)
    lookup = PR.category_lookup(spark, root)
    return silver, lookup


def enriched_from(silver: DataFrame, lookup: DataFrame | None) -> DataFrame:
    if lookup is None:
        log.warning("category lookup absent: every category is %s", A.UNKNOWN_CATEGORY)
    return A.enrich(silver, lookup)


def enrich_categories(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Every Silver row with its category name (Unknown by default)."""
    silver, lookup = _inputs(spark, root, now)
    return enriched_from(silver, lookup).select(
        "video_id", "region", "trending_date", "channel_title", "category_id", "category_name", "views")


def daily_trending(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return A.daily_trending(PS.silver_rows(spark, root, now), resolve_now(now))


def channel_analytics(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    silver, lookup = _inputs(spark, root, now)
    return A.channel_analytics(enriched_from(silver, lookup), resolve_now(now))


def category_analytics(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    silver, lookup = _inputs(spark, root, now)
    return A.category_analytics(enriched_from(silver, lookup), resolve_now(now))


def gold_frames(silver: DataFrame, lookup: DataFrame | None, now: datetime) -> dict[str, DataFrame]:
    enriched = enriched_from(silver, lookup)
    return {
        "trending_analytics": A.daily_trending(silver, now),
        "channel_analytics": A.channel_analytics(enriched, now),
        "category_analytics": A.category_analytics(enriched, now),
    }


def write_gold(frames: dict[str, DataFrame], run: RunFolder, register: bool = True) -> dict[str, str]:
    """Write each table partitioned by region (three separate writes, not
    one transaction) and register it."""
    paths = {}
    for name, df in frames.items():
        path = run.path("gold", name)
        catalog.overwrite_partitions(df, path, ("region",))
        if register:
            catalog.publish_table(df.sparkSession, GOLD_TABLES[name], path, run.path("catalog"))
        paths[name] = path
    return paths


def gold_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table: its row count and summed total_views."""
    parts = [spark.read.parquet(p).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                                       F.sum("total_views").cast("bigint").alias("total_views"))
             for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_gold_from(silver: DataFrame, lookup: DataFrame | None, run: RunFolder,
                    now: datetime | None = None) -> dict[str, str]:
    return write_gold(gold_frames(silver, lookup, resolve_now(now)), run)


def build_gold(spark: SparkSession, root: str, now: datetime | None = None, run: RunFolder | None = None) -> DataFrame:
    """Build Silver, enrich it once and publish the three analytics tables;
    returns rows and summed views per written table."""
    run = run or new_run_folder(spark)
    now = resolve_now(now)
    silver_path, _ = PS.build_silver_table(tables.trending_csv(spark, root), tables.api_responses(spark, root), run, now)
    silver = PS.read_silver(spark, silver_path)
    files = catalog.scan_optional(spark, path=tables.table_path(root, "category_files"))
    lookup = None if files is None else PR.lookup_from_files(files, now)
    paths = build_gold_from(silver, lookup, run, now)
    return gold_summary(spark, paths)


def gold_consistency(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Per region: views in Silver and in each analytics table, and whether
    the channel ranks are exactly 1..n."""
    silver, lookup = _inputs(spark, root, now)
    frames = gold_frames(silver, lookup, resolve_now(now))
    s = silver.groupBy("region").agg(F.sum("views").alias("silver_views"))
    d = frames["trending_analytics"].groupBy("region").agg(F.sum("total_views").alias("daily_views"))
    ch = frames["channel_analytics"].groupBy("region").agg(
        F.sum("total_views").alias("channel_views"),
        F.count(F.lit(1)).alias("n"), F.min("rank_in_region").alias("lo"), F.max("rank_in_region").alias("hi"),
        F.count_distinct("rank_in_region").alias("distinct_ranks"))
    ca = frames["category_analytics"].groupBy("region").agg(F.sum("total_views").alias("category_views"))
    out = s.join(d, "region", "left").join(ch, "region", "left").join(ca, "region", "left")
    return out.select(
        "region", "silver_views", "daily_views", "channel_views", "category_views",
        F.coalesce((F.col("silver_views") == F.col("daily_views")) & (F.col("silver_views") == F.col("channel_views"))
                   & (F.col("silver_views") == F.col("category_views")), F.lit(False)).alias("consistent"),
        F.coalesce((F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("distinct_ranks") == F.col("n")),
                   F.lit(False)).alias("ranks_ok"),
    )


def unknown_categories(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Observations whose category has no name, per region and category id."""
    silver, lookup = _inputs(spark, root, now)
    e = enriched_from(silver, lookup).where(F.col("category_name") == A.UNKNOWN_CATEGORY)
    return e.groupBy("region", "category_id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("views").alias("total_views"),
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
    )


def channel_leaderboard(spark: SparkSession, root: str, k: int = 10, now: datetime | None = None) -> DataFrame:
    """Top k channels per region from the channel ranking."""
    ch = channel_analytics(spark, root, now)
    return ch.where(F.col("rank_in_region") <= k).select(
        "region", "rank_in_region", "channel_title", "total_views", "total_videos", "times_trending")


def top_videos_per_day(spark: SparkSession, root: str, k: int = 10, now: datetime | None = None) -> DataFrame:
    """The k most viewed videos per region and day (ties by video_id).

    `row_number() <= k` over (region, day) is planned as a window group
    limit, so each task keeps only its top k per day before the shuffle."""
    silver = PS.silver_rows(spark, root, now)
    w = Window.partitionBy("region", "trending_date").orderBy(F.col("views").desc(), F.col("video_id").asc())
    ranked = silver.select("region", "trending_date", "video_id", "title", "channel_title", "views",
                           F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "region", "trending_date", "rank", "video_id", "title", "channel_title", "views")
