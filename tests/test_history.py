"""Validity intervals of category names. All snapshots here are made up."""

import json
from datetime import date

from trendhouse.plans.reference import category_history


def test_runs_end_with_another_title_or_a_missing_id(spark, tmp_path):
    def file(day, name="a", **titles):
        items = [{"id": i[1:], "snippet": {"title": t}} for i, t in titles.items()]
        return f"raw/region=US/{day}/{name}.json", json.dumps({"items": items})

    files = [file("none", _1="Film"), file("date=2024-01-01", _1="Film", _2="Cars"), file("date=2024-01-01", "0", _1="Ignored"),
             file("date=2024-01-02", _1="Movies", _3=None), file("date=2024-01-03", _1="Film", _2="Cars", _3=None),
             file("date=2024-01-04"), ("raw/region=US/date=2024-01-05/a.json", "no json")]
    spark.createDataFrame(files, "file_path string, content string").write.parquet(f"{tmp_path}/category_files.parquet")
    rows = [tuple(r) for r in category_history(spark, str(tmp_path)).orderBy("id", "valid_from").collect()]
    first, second, third = (date(2024, 1, d) for d in (1, 2, 3))
    assert rows == [("us", "1", "Film", None, second, False), ("us", "1", "Movies", second, third, False),
                    ("us", "1", "Film", third, None, True), ("us", "2", "Cars", first, second, False),
                    ("us", "2", "Cars", third, None, True), ("us", "3", None, second, None, True)]
