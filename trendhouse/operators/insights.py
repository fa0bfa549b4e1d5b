"""Trend analyses over the conformed observations.

Per-video time series (streaks, growth, first appearance) use windows
partitioned by (video_id, region): such a partition holds at most one row
per trending day, so it stays small however large the table grows. Group
statistics are computed with aggregates (partial aggregation before the
shuffle) and joined back, never with a window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.functions import columns as C
from trendhouse.operators import conform as K

VIDEO_REGION = ["video_id", "region"]


def trending_streaks(silver: DataFrame) -> DataFrame:
    """Maximal runs of consecutive trending days per video and region, with
    the views on the first and last day of each run."""
    w = Window.partitionBy(*VIDEO_REGION).orderBy("trending_date")
    rows = silver.where(F.col("trending_date").isNotNull()).select(
        *VIDEO_REGION, "trending_date", "views",
        F.date_sub("trending_date", F.row_number().over(w)).alias("island"))
    g = rows.groupBy(*VIDEO_REGION, "island").agg(
        F.min("trending_date").alias("start_date"),
        F.max("trending_date").alias("end_date"),
        F.min_by("views", "trending_date").alias("views_start"),
        F.max_by("views", "trending_date").alias("views_end"),
    )
    return g.select(*VIDEO_REGION, "start_date", "end_date",
                    (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"),
                    "views_start", "views_end")


def new_entries_per_day(silver: DataFrame) -> DataFrame:
    """Per region and day: videos that are new, continuing from the day
    before, or returning after a gap."""
    w = Window.partitionBy(*VIDEO_REGION).orderBy("trending_date")
    rows = silver.where(F.col("trending_date").isNotNull()).select(
        *VIDEO_REGION, "trending_date",
        F.lag("trending_date").over(w).alias("prev_date"))
    is_new = F.col("prev_date").isNull()
    continuing = F.col("prev_date") == F.date_sub("trending_date", 1)
    g = rows.groupBy("region", "trending_date").agg(
        F.count_distinct("video_id").alias("total"),
        F.count_distinct(F.when(is_new, F.col("video_id"))).alias("new"),
        F.count_distinct(F.when(continuing, F.col("video_id"))).alias("continuing"),
    )
    return g.withColumn("returning", F.col("total") - F.col("new") - F.col("continuing"))


def publish_date(c: Column | str) -> Column:
    """UTC calendar date of an ISO-8601 publish time; NULL if unparseable."""
    return F.to_date(C.parse_utc(c))


def days_to_trend(silver: DataFrame) -> DataFrame:
    """Days from publication to the first trending day, per video and region."""
    g = silver.where(F.col("trending_date").isNotNull()).groupBy(*VIDEO_REGION).agg(
        F.min("trending_date").alias("first_trending"),
        F.min_by("publish_time", "trending_date").alias("publish_time"))
    published = publish_date("publish_time")
    return g.select(*VIDEO_REGION, "first_trending", published.alias("published"),
                    F.datediff("first_trending", published).cast("int").alias("days"))


def trending_survival(silver: DataFrame) -> DataFrame:
    """Per region and week of entry: how many videos trend n days after their entry.

    Only videos whose day n lies within the region's data count as followed,
    so that the end of the data does not look like videos leaving.
    """
    rows = silver.where(F.col("trending_date").isNotNull()).select(*VIDEO_REGION, "trending_date")
    entry = F.min("trending_date").over(Window.partitionBy(*VIDEO_REGION))
    # Rows per region, day of entry and day n: few, whatever the number of videos.
    seen = (rows.withColumn("entry", entry)
            .groupBy("region", "entry", F.datediff("trending_date", "entry").alias("day_n"))
            .agg(F.count(F.lit(1)).alias("trending"))
            .withColumn("cohort_week", C.week_start("entry")))
    last = seen.groupBy("region").agg(F.max(F.date_add("entry", F.col("day_n"))).alias("last_date"))
    length = seen.groupBy("region", "cohort_week").agg(F.max("day_n").alias("last_n"))
    followed = (seen.where("day_n = 0").withColumnRenamed("trending", "entered").drop("day_n")
                .join(length, ["region", "cohort_week"]).join(last, "region")
                .withColumn("day_n", F.explode(F.sequence(F.lit(0), "last_n"))))
    in_data = F.date_add("entry", F.col("day_n")) <= F.col("last_date")
    return (followed.join(seen.drop("cohort_week"), ["region", "entry", "day_n"], "left")
            .groupBy("region", "cohort_week", "day_n")
            .agg(F.coalesce(F.sum("trending"), F.lit(0)).alias("trending"),
                 F.coalesce(F.sum(F.when(in_data, F.col("entered"))), F.lit(0)).alias("followed"))
            .withColumn("share", F.col("trending") / F.col("followed")))


def view_growth(silver: DataFrame) -> DataFrame:
    """Day-over-day view change; a gap day is not bridged."""
    w = Window.partitionBy(*VIDEO_REGION).orderBy("trending_date")
    rows = silver.select(*VIDEO_REGION, "trending_date", "views",
                         F.lag("trending_date").over(w).alias("prev_date"),
                         F.lag("views").over(w).alias("lag_views"))
    prev = F.when(F.col("prev_date") == F.date_sub("trending_date", 1), F.col("lag_views"))
    out = rows.withColumn("prev_views", prev).withColumn("growth", F.col("views") - F.col("prev_views"))
    pct = F.when(F.col("prev_views") > 0,
                 F.round(F.col("growth").cast("double") / F.col("prev_views").cast("double") * 100, 2))
    return out.select(*VIDEO_REGION, "trending_date", "views", "prev_views", "growth", pct.alias("growth_pct"))


def intraday_growth(api_rows: DataFrame) -> DataFrame:
    """From the polls of one day: distinct snapshots, views at the first and
    the last snapshot (most views among equal snapshots) and the gain."""
    rows = (K.with_normalized_region(api_rows)
            .where(F.col("video_id").isNotNull() & F.col("views").isNotNull()))
    dated = F.col("snapshot_at").isNotNull()
    g = rows.groupBy("video_id", "region", "trending_date").agg(
        F.count_distinct("snapshot_at").alias("snapshots"),
        F.min(F.when(dated, F.struct("snapshot_at", F.bitwise_not("views").alias("nv")))).alias("first"),
        F.max(F.when(dated, F.struct("snapshot_at", "views"))).alias("last"),
        F.max("views").alias("any_views"),
    )
    first = F.coalesce(F.bitwise_not(F.col("first.nv")), F.col("any_views"))
    last = F.coalesce(F.col("last.views"), F.col("any_views"))
    return g.select("video_id", "region", "trending_date", "snapshots", first.alias("first_views"),
                    last.alias("last_views"), (last - first).alias("gain"))


def cross_region_spread(silver: DataFrame) -> DataFrame:
    """Per video: its regions, where it trended first and the longest delay
    until it reached another region."""
    per_region = (silver.where(F.col("trending_date").isNotNull())
                  .groupBy(*VIDEO_REGION).agg(F.min("trending_date").alias("first_date")))
    g = per_region.groupBy("video_id").agg(
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.count(F.lit(1)).cast("int").alias("n_regions"),
        F.min(F.struct("first_date", "region")).alias("first"),
        F.max("first_date").alias("last_first_date"),
    )
    return g.select("video_id", "regions", "n_regions", F.col("first.first_date").alias("first_date"),
                    F.col("first.region").alias("first_region"),
                    F.datediff("last_first_date", "first.first_date").cast("int").alias("max_lag_days"))


def tagged_rows(csv_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """(video_id, region, trending_date, channel_title, tag) for every tag of
    every CSV row and API item with an id and a valid date."""
    csv = K.conform_csv(csv_raw, extra={"tag_list": C.csv_tag_array("tags")})
    api = K.conform_api(api_raw, item_extra={"tag_list": lambda it: it["snippet"]["tags"]})
    cols = ["video_id", "region", "trending_date", "channel_title", "tag_list"]
    rows = (csv.select(*cols).unionByName(api.select(*cols))
            .where(F.col("video_id").isNotNull() & F.col("trending_date").isNotNull()))
    tags = rows.select("video_id", C.normalize_region("region").alias("region"), "trending_date", "channel_title",
                       F.explode("tag_list").alias("tag"))
    tags = tags.withColumn("tag", C.normalize_tag("tag"))
    return tags.where(F.col("tag").isNotNull() & (F.col("tag") != ""))


def tag_trends(tags: DataFrame) -> DataFrame:
    """Distinct videos per tag, region and week (Monday start)."""
    return (tags.withColumn("week_start", C.week_start("trending_date"))
            .groupBy("region", "week_start", "tag").agg(F.count_distinct("video_id").alias("videos")))


def weekly_rollup(enriched: DataFrame) -> DataFrame:
    """Observations, distinct videos and views by region, week and category
    name, with subtotals per region-week, per region and a grand total."""
    rows = enriched.withColumn("week_start", C.week_start("trending_date"))
    g = rows.rollup("region", "week_start", "category_name").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("video_id").alias("videos"),
        F.sum("views").alias("total_views"),
    )
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "region", "week_start", "category_name",
                    "observations", "videos", "total_views")


def engagement_outliers(enriched: DataFrame, z_min: float = 3.0) -> DataFrame:
    """Observations whose engagement rate is more than `z_min` population
    standard deviations above their region and category mean.

    The group statistics come from an aggregate (one row per group) joined
    back to the rows, so a large category never lands in one task."""
    keys = ["region", "category_name"]
    stats = enriched.groupBy(*keys).agg(F.avg("engagement_rate").alias("mean"),
                                        F.stddev_pop("engagement_rate").alias("std"))
    j = enriched.join(stats, keys, "inner")
    z = (F.col("engagement_rate") - F.col("mean")) / F.col("std")
    return (j.where(F.col("std") > 0).withColumn("z", z).where(F.col("z") > z_min)
            .select("video_id", "region", "trending_date", "category_name", "engagement_rate", "z"))


def disabled_flags_share(enriched: DataFrame) -> DataFrame:
    """Share of observations with each flag set, per region and category name."""
    n = F.count(F.lit(1))

    def pct(flag: str) -> Column:
        return F.round(F.count_if(F.col(flag)).cast("double") / n.cast("double") * 100, 2)

    return enriched.groupBy("region", "category_name").agg(
        n.alias("observations"),
        pct("comments_disabled").alias("comments_disabled_pct"),
        pct("ratings_disabled").alias("ratings_disabled_pct"),
        pct("video_error_or_removed").alias("removed_pct"),
    )
