"""Gold analytics: category enrichment and the three aggregate tables.

Semantics kept on purpose: rate averages are unweighted means of the rows'
already rounded rates; channel totals add every daily snapshot, so a video
counts once per day it trended; a NULL channel is a ranked group of its own
but is left out of distinct channel counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions import columns as C
from trendhouse.runtime import new_run_folder

UNKNOWN_CATEGORY = "Unknown"

def enrich(stats: DataFrame, lookup: DataFrame | None, default: str = UNKNOWN_CATEGORY) -> DataFrame:
    """Left-join the global category lookup on `category_id` (region is not a
    key) and default the name; the row count never changes.

    No broadcast hint: the planner broadcasts the lookup only while its
    estimated size is under `spark.sql.autoBroadcastJoinThreshold`, and AQE
    re-checks the real size at run time; a larger lookup falls back to a
    shuffle join with skew splitting. The lookup holds one row per category
    id, so in practice it is tiny.
    """
    if lookup is None:
        return stats.withColumn("category_name", F.lit(default))
    lk = lookup.select("category_id", "category_name")
    joined = stats.join(lk, "category_id", "left")
    ordered = [c for c in stats.columns] + ["category_name"]
    return joined.select(*ordered).withColumn("category_name", F.coalesce("category_name", F.lit(default)))


def daily_trending(silver: DataFrame, now: datetime) -> DataFrame:
    """Per (region, trending_date): counts, sums, means of row rates, peak
    views and exact distinct channels and categories."""
    return (silver.groupBy("region", "trending_date").agg(
        F.count("video_id").alias("total_videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("dislikes").alias("total_dislikes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("views").alias("avg_views_per_video"),
        C.exact_rate_mean("like_ratio").alias("avg_like_ratio"),
        C.exact_rate_mean("engagement_rate").alias("avg_engagement_rate"),
        F.max("views").alias("max_views"),
        F.count_distinct("channel_title").alias("unique_channels"),
        F.count_distinct("category_id").alias("unique_categories"),
    ).withColumn("_aggregated_at", C.timestamp_literal(now)))


def rank_within(df: DataFrame, by: str, value: str, tiebreak: str, name: str) -> DataFrame:
    """1..n within `by` by `value` descending, ties by `tiebreak` ascending
    with NULL last; no shared ranks.

    Groups are few and may be large, so no task sorts a whole one: the rows
    are sorted in ranges, and each range counts on from those before it. They
    are written in this order, because a repeated sort may cut other ranges.
    """
    spark = df.sparkSession
    path = new_run_folder(spark).path("ranges")
    order = [F.col(by), F.col(value).desc(), F.col(tiebreak).asc_nulls_last()]
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("__range", F.shiftright("__at", 33))
    ranges = rows.groupBy(F.col(by).alias("__by"), "__range").agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__by").orderBy("__range")) - F.col("__n")
    starts = ranges.select("__by", F.col("__range").alias("__of"), (before - F.col("__first") + 1).alias("__shift"))
    joined = rows.join(starts, (F.col("__range") == F.col("__of")) & F.col(by).eqNullSafe(F.col("__by")))
    return joined.select(*df.columns, (F.col("__at") + F.col("__shift")).cast("int").alias(name))


def channel_analytics(enriched: DataFrame, now: datetime) -> DataFrame:
    """Per (region, channel_title): videos, summed daily views, peaks, span,
    sorted category names and the view rank within the region."""
    g = enriched.groupBy("region", "channel_title").agg(
        F.count_distinct("video_id").alias("total_videos"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.avg("views").alias("avg_views_per_video"),
        C.exact_rate_mean("engagement_rate").alias("avg_engagement_rate"),
        F.max("views").alias("peak_views"),
        F.count(F.lit(1)).alias("times_trending"),
        F.min("trending_date").alias("first_trending"),
        F.max("trending_date").alias("last_trending"),
        F.array_sort(F.collect_set("category_name")).alias("categories"),
    )
    ranked = rank_within(g, "region", "total_views", "channel_title", "rank_in_region")
    return ranked.withColumn("_aggregated_at", C.timestamp_literal(now))


def share_of_total(df: DataFrame, value: str, by: list[str], name: str, digits: int = 2) -> DataFrame:
    """round(value / sum(value) over `by` * 100, digits); NULL when the total is 0."""
    total = F.sum(value).over(Window.partitionBy(*by))
    return df.withColumn(name, F.round(F.try_divide(F.col(value).cast("double"), F.nullif(total, F.lit(0)).cast("double")) * 100, digits))


def category_analytics(enriched: DataFrame, now: datetime) -> DataFrame:
    """Per (region, day, category id and name): counts, sums, mean
    engagement, distinct channels and the category's share of the day's views."""
    g = enriched.groupBy("region", "trending_date", "category_id", "category_name").agg(
        F.count("video_id").alias("video_count"),
        F.sum("views").alias("total_views"),
        F.sum("likes").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        C.exact_rate_mean("engagement_rate").alias("avg_engagement_rate"),
        F.count_distinct("channel_title").alias("unique_channels"),
    )
    shared = share_of_total(g, "total_views", ["region", "trending_date"], "view_share_pct")
    return shared.withColumn("_aggregated_at", C.timestamp_literal(now))
