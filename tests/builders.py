"""Builders of small raw tables for tests (all values are made up)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendhouse import schemas

CSV_TABLE_SCHEMA = T.StructType(schemas.CSV_SCHEMA.fields + [T.StructField("region", T.StringType()),
                                                             T.StructField("source_file", T.StringType())])

API_TABLE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("items", T.ArrayType(schemas.ITEM_SCHEMA)),
    T.StructField("_pipeline_metadata", schemas.PIPELINE_METADATA_SCHEMA),
    T.StructField("region", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("hour", T.StringType()),
])


def csv_row(video_id, trending_date, channel, category, views, likes, dislikes, comments, region,
            title=None, flags=("False", "False", "False"), tags="[none]", publish_time="2017-11-10T00:00:00.000Z"):
    return {
        "video_id": video_id, "trending_date": trending_date, "title": title or f"title {video_id}",
        "channel_title": channel, "category_id": category, "publish_time": publish_time, "tags": tags,
        "views": views, "likes": likes, "dislikes": dislikes, "comment_count": comments,
        "thumbnail_link": None, "comments_disabled": flags[0], "ratings_disabled": flags[1],
        "video_error_or_removed": flags[2], "description": None, "region": region,
        "source_file": f"{region.strip().upper()}videos.csv",
    }


def item(video_id, channel, category, views, likes, comments, title=None, tags=None):
    return {
        "id": video_id,
        "snippet": {"title": title or f"title {video_id}", "channelTitle": channel, "categoryId": category,
                    "publishedAt": "2017-11-10T00:00:00.000Z", "description": None, "tags": tags,
                    "thumbnails": {"default": {"url": None}}},
        "statistics": {"viewCount": views, "likeCount": likes, "commentCount": comments},
    }


def envelope(region, date, hour, items, ingestion_id=None, ts=None, page="000_000"):
    ingestion_id = ingestion_id or f"{date.replace('-', '')}_{hour}0000"
    ts = ts or f"{date}T{hour}:00:00.000000+00:00"
    return {
        "file_path": f"raw_statistics/region={region}/date={date}/hour={hour}/{ingestion_id}_{page}.json",
        "items": items,
        "_pipeline_metadata": {"ingestion_id": ingestion_id, "region": region, "ingestion_timestamp": ts,
                               "video_count": len(items) if items is not None else 0, "source": "trending_api_v3"},
        "region": region, "date": date, "hour": hour,
    }


def csv_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, CSV_TABLE_SCHEMA)


def api_table(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, API_TABLE_SCHEMA)


def worked_example(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Nine made-up raw rows (seven CSV lines, two API items) and a three-entry lookup."""
    csv = csv_table(spark, [
        csv_row("a", "17.14.11", "X", "10", "1000", "100", "10", "40", "US"),
        csv_row("a", "17.15.11", "X", "10", "5000", "250", "50", "200", "us"),
        csv_row("b", "17.14.11", "Y", "29", "1000", "10", "5", "5", "us"),
        csv_row(None, "bad", "Y", "10", "5", "0", "0", "0", "us"),
        csv_row("c", "17.14.11", "Z", "29", None, "7", "0", "0", "gb"),
        csv_row("d", "17.14.11", None, "99", "3000", "1", "0", "0", "us"),
        csv_row("e", "17.15.11", "Y", "23", "2000", "20", "0", "0", "us"),
    ])
    api = api_table(spark, [
        envelope("us", "2017-11-14", "06", [item("a", "X", "10", "2000", "150", "50")]),
        envelope("us", "2017-11-14", "12", [item("a", "X", "10", "4000", "200", None)]),
    ])
    lookup = spark.createDataFrame([(10, "Music"), (23, "Comedy"), (29, "Nonprofits")],
                                   "category_id bigint, category_name string")
    return csv, api, lookup
