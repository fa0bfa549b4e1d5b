"""Erasing removed videos from the conformed and analytics tables. All rows are made up."""

import json

from trendhouse.plans import erasure, gold, silver
from trendhouse.runtime import DEFAULT_NOW, new_run_folder

from tests.builders import api_table, csv_row, csv_table, envelope, item


def test_removed_videos_leave_all_tables_and_stay_out(spark, tmp_path):
    gone = ("False", "False", "True")
    csv = [csv_row("a", "17.14.11", "X", "10", "1000", "1", "1", "4", "us"), csv_row("b", "17.14.11", "Y", "10", "500", "1", "1", "4", "us"),
           csv_row("b", "17.15.11", "Y", "10", "600", "1", "1", "4", "gb", flags=gone), csv_row("c", "17.15.11", "Z", "10", "70", "1", "1", "4", "ca"),
           csv_row("", "17.15.11", "Z", "10", "7", "1", "1", "4", "ca", flags=gone)]
    csv_table(spark, csv).write.parquet(f"{tmp_path}/trending_csv.parquet")
    api_table(spark, [envelope("us", "2017-11-16", "06", [item("b", "Y", "10", "2000", "5", "5"), item("a", "X", "10", "1500", "5", "5")])]
              ).write.parquet(f"{tmp_path}/api_responses.parquet")
    categories = json.dumps({"items": [{"id": "10", "snippet": {"title": "Music"}}]})
    spark.createDataFrame([("raw/region=us/date=2024-01-01/a.json", categories)], "file_path string, content string"
                          ).write.parquet(f"{tmp_path}/category_files.parquet")

    rows = {(r.table_name, r.region): (r.rows_before, r.rows_after, r.total_views_after)
            for r in erasure.purge_removed_videos(spark, str(tmp_path)).collect()}
    assert rows["clean_statistics", "us"] == (4, 2, 2500)
    assert rows["clean_statistics", "gb"] == rows["channel_analytics", "gb"] == rows["category_analytics", "gb"] == (1, 0, 0)
    assert rows["clean_statistics", "ca"][0] == rows["clean_statistics", "ca"][1]

    left = spark.table(silver.SILVER_TABLE)
    lookup = spark.createDataFrame([(10, "Music")], "category_id long, category_name string")
    for name, frame in gold.gold_frames(left, lookup, DEFAULT_NOW).items():
        found = spark.table(gold.GOLD_TABLES[name]).select(frame.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, frame.collect()))
    assert erasure.erase_videos(spark.table(erasure.ERASED_TABLE), lookup, new_run_folder(spark)) == []
    rebuilt = silver.build_silver(spark, str(tmp_path), erased=spark.table(erasure.ERASED_TABLE))
    assert {r.video_id for r in rebuilt.collect()} == {"a", "c", ""}
