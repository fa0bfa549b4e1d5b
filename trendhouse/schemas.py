"""Declared schemas and column lists of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen text fields of one historical CSV line, in file order.
CSV_FIELDS = [
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description",
]

CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_FIELDS])

COUNTERS = ["views", "likes", "dislikes", "comment_count"]
FLAGS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]

# The conformed observation columns shared by both raw shapes.
OBSERVATION_COLUMNS = [
    "video_id", "title", "channel_title", "category_id", "publish_time", "tags",
    "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed",
    "description", "region", "trending_date",
]

OBSERVATION_KEY = ["video_id", "region", "trending_date"]

# Silver adds the two rates and the audit stamps.
SILVER_COLUMNS = OBSERVATION_COLUMNS + ["like_ratio", "engagement_rate", "_processed_at", "_job_name"]

ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("snippet", T.StructType([
        T.StructField("title", T.StringType()),
        T.StructField("channelTitle", T.StringType()),
        T.StructField("categoryId", T.StringType()),
        T.StructField("publishedAt", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("thumbnails", T.StructType([
            T.StructField("default", T.StructType([T.StructField("url", T.StringType())])),
        ])),
    ])),
    T.StructField("statistics", T.StructType([
        T.StructField("viewCount", T.StringType()),
        T.StructField("likeCount", T.StringType()),
        T.StructField("commentCount", T.StringType()),
    ])),
])

PIPELINE_METADATA_SCHEMA = T.StructType([
    T.StructField("ingestion_id", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("ingestion_timestamp", T.StringType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("source", T.StringType()),
])

# The body of one statistics JSON document.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
    T.StructField("_pipeline_metadata", PIPELINE_METADATA_SCHEMA),
])

# Fixed form of one quality check result.
CHECK_RESULT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("negative_count", T.LongType()),
    T.StructField("extreme_count", T.LongType()),
    T.StructField("missing_columns", T.ArrayType(T.StringType())),
    T.StructField("latest_record", T.TimestampType()),
    T.StructField("cutoff", T.TimestampType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("message", T.StringType()),
])

CHECK_RESULT_COLUMNS = [f.name for f in CHECK_RESULT_SCHEMA.fields]

# Reference (category) table: fixed leading columns; later leaves append.
REFERENCE_SCHEMA = T.StructType([
    *(T.StructField(c, T.StringType()) for c in ("kind", "etag", "id", "snippet_channelId", "snippet_title")),
    T.StructField("snippet_assignable", T.BooleanType()),
    T.StructField("_ingestion_timestamp", T.TimestampType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("region", T.StringType()),
])
REFERENCE_COLUMNS = REFERENCE_SCHEMA.names
