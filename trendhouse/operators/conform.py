"""Conform both raw shapes to one observation schema.

Historical CSV rows and exploded API items become the same 17 columns
(`schemas.OBSERVATION_COLUMNS`); API rows also carry `snapshot_at`, the
poll instant that orders snapshots of one day.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.functions import columns as C

CSV_PRIORITY = 1
API_PRIORITY = 2


def conform_csv(df: DataFrame, date_rule: str = "compact", extra: dict[str, Column] | None = None) -> DataFrame:
    """Cast raw CSV text rows to the observation columns; nothing is dropped.

    `date_rule` is ``"compact"`` (yy.dd.MM, the strict build) or ``"mixed"``
    (compact when it looks compact, else yyyy-MM-dd: the legacy build).
    `extra` adds named columns computed from the raw row.
    """
    parse = C.parse_compact_date if date_rule == "compact" else C.parse_mixed_date
    cols = [
        F.col("video_id"), F.col("title"), F.col("channel_title"),
        C.lenient_long("category_id").alias("category_id"),
        F.col("publish_time"), F.col("tags"),
        *[C.lenient_long(c).alias(c) for c in schemas.COUNTERS],
        F.col("thumbnail_link"),
        *[C.lenient_bool(c).alias(c) for c in schemas.FLAGS],
        F.col("description"), F.col("region"),
        parse("trending_date").alias("trending_date"),
    ]
    cols += [e.alias(n) for n, e in (extra or {}).items()]
    return df.select(*cols)


def explode_items(df: DataFrame, *keep: str) -> DataFrame:
    """One row per element of `items`; empty or NULL arrays give no rows."""
    return df.select(*keep, F.explode("items").alias("item"))


def conform_api(df: DataFrame, keep_media: bool = False, as_of: datetime | None = None,
                extra: dict[str, Column] | None = None,
                item_extra: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Explode API envelopes into conformed observation rows.

    Default mapping: tags and thumbnail NULL, dislikes 0, flags false and
    the trending date from the `date` partition value. With `keep_media`
    the tags are joined with ``", "`` (``""`` when absent) and the default
    thumbnail is kept; with `as_of` every row is dated that day.
    """
    extra = extra or {}
    if keep_media or item_extra:
        items = F.col("items")
    else:
        # Zip only the fields this mapping reads, so the scan prunes the
        # rest of each item (tags, thumbnails) instead of reading it whole.
        fields = {
            "id": "items.id", "title": "items.snippet.title", "channelTitle": "items.snippet.channelTitle",
            "categoryId": "items.snippet.categoryId", "publishedAt": "items.snippet.publishedAt",
            "description": "items.snippet.description", "viewCount": "items.statistics.viewCount",
            "likeCount": "items.statistics.likeCount", "commentCount": "items.statistics.commentCount",
        }
        items = F.arrays_zip(*[F.col(p).alias(n) for n, p in fields.items()])
    base = df.select(
        "region", "date",
        F.col("_pipeline_metadata.ingestion_timestamp").alias("_ingestion_ts"),
        *[e.alias(n) for n, e in extra.items()],
        F.explode(items).alias("item"),
    )
    it = F.col("item")
    if keep_media or item_extra:
        sn, st = it["snippet"], it["statistics"]
    else:
        sn = st = it
    false = F.lit(False)
    tags = C.join_tags(sn["tags"]) if keep_media else F.lit(None).cast("string")
    thumb = sn["thumbnails"]["default"]["url"] if keep_media else F.lit(None).cast("string")
    trending = C.run_date(as_of) if as_of is not None else C.parse_iso_date("date")
    return base.select(
        it["id"].alias("video_id"),
        sn["title"].alias("title"),
        sn["channelTitle"].alias("channel_title"),
        C.lenient_long(sn["categoryId"]).alias("category_id"),
        sn["publishedAt"].alias("publish_time"),
        tags.alias("tags"),
        C.lenient_long(st["viewCount"]).alias("views"),
        C.lenient_long(st["likeCount"]).alias("likes"),
        F.lit(0).cast("bigint").alias("dislikes"),
        C.lenient_long(st["commentCount"]).alias("comment_count"),
        thumb.alias("thumbnail_link"),
        false.alias("comments_disabled"),
        false.alias("ratings_disabled"),
        false.alias("video_error_or_removed"),
        sn["description"].alias("description"),
        F.col("region"),
        trending.alias("trending_date"),
        C.parse_utc("_ingestion_ts").alias("snapshot_at"),
        *[F.col(n) for n in extra],
        *[fn(it).alias(n) for n, fn in (item_extra or {}).items()],
    )


def tag_source(df: DataFrame, priority: int) -> DataFrame:
    """Add `source_priority` (CSV 1, API 2)."""
    return df.withColumn("source_priority", F.lit(priority).cast("int"))


def combine_sources(csv_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Union conformed CSV and API rows by name, tagged with their priority.

    CSV rows get a NULL `snapshot_at`. Column sets must match exactly:
    `unionByName` without missing-column filling raises otherwise.
    """
    if "snapshot_at" not in csv_rows.columns:
        csv_rows = csv_rows.withColumn("snapshot_at", F.lit(None).cast("timestamp"))
    left = tag_source(csv_rows, CSV_PRIORITY)
    right = tag_source(api_rows, API_PRIORITY)
    if set(left.columns) != set(right.columns):
        raise ValueError(f"column sets differ: {sorted(set(left.columns) ^ set(right.columns))}")
    return left.unionByName(right, allowMissingColumns=False)


def drop_unidentified(df: DataFrame) -> DataFrame:
    """Drop rows without a video id (an empty id is kept)."""
    return df.where(F.col("video_id").isNotNull())


def with_normalized_region(df: DataFrame) -> DataFrame:
    return df.withColumn("region", C.normalize_region("region"))


def fill_metrics(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NULL counters become 0."""
    return df.withColumns({c: C.fill_zero(c) for c in (cols or schemas.COUNTERS)})


def add_rates(df: DataFrame) -> DataFrame:
    """Add `like_ratio` and `engagement_rate` from the (filled) counters."""
    return df.withColumns({
        "like_ratio": C.like_ratio("likes", "views"),
        "engagement_rate": C.engagement_rate("likes", "dislikes", "comment_count", "views"),
    })


def stamp_audit(df: DataFrame, now: datetime, job_name: str) -> DataFrame:
    """Add `_processed_at` (the run instant) and `_job_name`."""
    return df.withColumns({
        "_processed_at": C.timestamp_literal(now),
        "_job_name": F.lit(job_name),
    })


def is_api(raw: DataFrame) -> bool:
    """Whether raw rows are API envelopes rather than CSV lines: only these have items."""
    return "items" in raw.columns


def conformed_observations(*sources: DataFrame) -> DataFrame:
    """Conform raw frames of either shape and combine them with their priorities."""
    conformed = [tag_source(conform_api(raw), API_PRIORITY) if is_api(raw)
                 else tag_source(conform_csv(raw).withColumn("snapshot_at", F.lit(None).cast("timestamp")), CSV_PRIORITY)
                 for raw in sources]
    return reduce(DataFrame.unionByName, conformed)
