"""Approximate aggregates: distinct videos, view quantiles, heavy hitters.

All three are mergeable aggregates (HyperLogLog++, quantile summaries,
counts), so Spark combines them map-side and a large group never holds
raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_videos(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct video ids per region and day (HyperLogLog++ with a
    relative standard deviation of `rsd`)."""
    return silver.groupBy("region", "trending_date").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("approx_videos"))


def approx_view_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of views per region and category name;
    the rank error is at most n / `accuracy`."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    g = enriched.groupBy("region", "category_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("region", "category_name", "n",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99"))


def heavy_hitter_channels(silver: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Channels with at least `threshold_pct` percent of their region's rows
    that have a channel. Counts are combined map-side, so a channel holding
    a large share of the rows is never gathered in one task; the shares are
    exact, which is within any approximation bound."""
    rows = silver.where(F.col("channel_title").isNotNull())
    per_channel = rows.groupBy("region", "channel_title").agg(F.count(F.lit(1)).alias("n"))
    per_region = rows.groupBy("region").agg(F.count(F.lit(1)).alias("total"))
    shares = per_channel.join(per_region, "region").select(
        "region", "channel_title", (F.col("n").cast("double") / F.col("total").cast("double") * 100).alias("est_share"))
    return shares.where(F.col("est_share") >= threshold_pct)
