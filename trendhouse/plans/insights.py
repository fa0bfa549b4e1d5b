"""Trend analyses, approximate summaries and title/tag similarity jobs over
the conformed observations."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.operators import approx as AP
from trendhouse.operators import classify as CL
from trendhouse.operators import conform as K
from trendhouse.operators import forecast as FC
from trendhouse.operators import insights as IN
from trendhouse.operators import similarity as SM
from trendhouse.plans import gold as PG
from trendhouse.plans import reference as PR
from trendhouse.plans import silver as PS
from trendhouse.runtime import new_run_folder
from trendhouse.sources import tables

# First day that the view forecast is made for.
FORECAST_FROM = date(2024, 3, 1)


def trending_streaks(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.trending_streaks(PS.silver_rows(spark, root, now))


def new_entries_per_day(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.new_entries_per_day(PS.silver_rows(spark, root, now))


def days_to_trend(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.days_to_trend(PS.silver_rows(spark, root, now))


def trending_survival(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.trending_survival(PS.silver_rows(spark, root, now))


def forecast_next_day_views(spark: SparkSession, root: str, split: date = FORECAST_FROM,
                            now: datetime | None = None) -> DataFrame:
    """Next-day views of every observation from `split` on, learned from the days before.

    The features are written once, for the fit and the forecast."""
    path = new_run_folder(spark).path("growth_features")
    FC.growth_features(PS.silver_rows(spark, root, now)).write.parquet(path)
    return FC.forecast_next_day(spark.read.parquet(path), split)


def view_growth(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.view_growth(PS.silver_rows(spark, root, now))


def intraday_growth(spark: SparkSession, root: str) -> DataFrame:
    return IN.intraday_growth(K.conform_api(tables.api_responses(spark, root)))


def cross_region_spread(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.cross_region_spread(PS.silver_rows(spark, root, now))


def tag_rows(spark: SparkSession, root: str) -> DataFrame:
    return IN.tagged_rows(tables.trending_csv(spark, root), tables.api_responses(spark, root))


def tag_trends(spark: SparkSession, root: str) -> DataFrame:
    return IN.tag_trends(tag_rows(spark, root))


def _enriched(spark: SparkSession, root: str, now: datetime | None) -> DataFrame:
    return PG.enriched_from(PS.silver_rows(spark, root, now), PR.category_lookup(spark, root))


def weekly_region_category_rollup(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.weekly_rollup(_enriched(spark, root, now))


def engagement_outliers(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.engagement_outliers(_enriched(spark, root, now))


def disabled_flags_share(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return IN.disabled_flags_share(_enriched(spark, root, now))


def approx_distinct_videos(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return AP.approx_distinct_videos(PS.silver_rows(spark, root, now))


def approx_view_quantiles(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    return AP.approx_view_quantiles(_enriched(spark, root, now))


def heavy_hitter_channels(spark: SparkSession, root: str, threshold_pct: float = 5.0,
                          now: datetime | None = None) -> DataFrame:
    return AP.heavy_hitter_channels(PS.silver_rows(spark, root, now), threshold_pct)


def near_duplicate_titles(spark: SparkSession, root: str, min_jaccard: float = 0.8,
                          now: datetime | None = None) -> DataFrame:
    return SM.near_duplicate_titles(PS.silver_rows(spark, root, now), min_jaccard)


def channel_tag_components(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Connected components of channels linked by sharing tags."""
    ct = tag_rows(spark, root).where(F.col("channel_title").isNotNull()).select("channel_title", "tag").distinct()
    ct = ct.checkpoint(eager=True)
    comp = SM.tag_components(ct, min_shared)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("channel_title", "component", "size")


def category_from_title(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Naive Bayes on title words; videos whose id starts with a digit are
    held out and scored."""
    examples = CL.title_examples(PS.silver_rows(spark, root, now), PR.category_lookup(spark, root))
    held_out = F.col("video_id").rlike("^[0-9]")
    return CL.category_from_title(examples, held_out)
