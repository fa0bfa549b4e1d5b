"""Fetched responses are stamped and landed. All responses are made up for the test."""

import json

from tests.builders import api_table, envelope, item
from trendhouse.plans.landing import stamp_fetched_responses
from trendhouse.runtime import RunFolder
from trendhouse.sources import landing


def _raw(spark, root):
    late = envelope(" US ", "2024-01-05", "23", [item("a", "Ü", "1", "1", "1", "1")], ts="2024-01-05T23:30:00-02:00")
    rows = [late, late, envelope("gb", "2024-01-05", "06", []), envelope("gb", "2024-01-05", "06", [], ts="soon"), envelope(" ", "2024-01-05", "06", [])]
    api_table(spark, [{**row, "file_path": str(n)} for n, row in enumerate(rows)]).write.parquet(f"{root}/api_responses.parquet")
    metadata = {"region": "FR", "ingestion_timestamp": "2024-01-05T06:00:01.5", "source": "old"}
    documents = [{"kind": "k", "etag": None, "items": [{"id": "1", "title": "Café", "a.b": 1.0}], "_pipeline_metadata": metadata},
                 {"_pipeline_metadata": {"region": "fr"}}, {"kind": "no metadata"}, [metadata]]
    contents = [(f"f{n}.json", json.dumps(d)) for n, d in enumerate(documents)] + [("broken.json", "{")]
    spark.createDataFrame(contents, "file_path string, content string").write.parquet(f"{root}/category_files.parquet")


def test_stamps_and_lands(spark, tmp_path):
    _raw(spark, tmp_path)
    run = RunFolder(f"{tmp_path}/runs")
    rows = sorted(stamp_fetched_responses(spark, str(tmp_path), "feed", run).drop("ingestion_timestamp").collect())
    us = ("trending", "us", "20240106_013000", 1, "feed", "raw_statistics/region=us/date=2024-01-06/hour=01")
    assert [tuple(r) for r in rows] == [
        ("categories", "fr", "20240105_060001", None, "feed", "raw_statistics_reference_data/region=fr/date=2024-01-05"),
        ("trending", "gb", "20240105_060000", 0, "feed", "raw_statistics/region=gb/date=2024-01-05/hour=06"), us, us]
    assert [spark.read.parquet(run.path("rejected", kind)).count() for kind in ("trending", "categories")] == [2, 1]
    landed = landing.read_responses(spark, run.path("bronze", "raw_statistics")).collect()
    assert sorted((r.region, [i.snippet.channelTitle for i in r["items"]]) for r in landed) == [("gb", []), ("us", ["Ü"]), ("us", ["Ü"])]
    [document] = landing.read_documents(spark, run.path("bronze"), "raw_statistics_reference_data").collect()
    assert document["file_path"].startswith("raw_statistics_reference_data/region=fr/date=2024-01-05/")
    assert json.loads(document["content"]) == {
        "kind": "k", "etag": None, "items": [{"id": "1", "title": "Café", "a.b": 1.0}],
        "_pipeline_metadata": {"ingestion_id": "20240105_060001", "region": "fr", "ingestion_timestamp": "2024-01-05T06:00:01.500000+00:00", "source": "feed"}}
    files = [f.name for f in tmp_path.joinpath("runs").rglob("bronze/**/*") if f.is_file()]
    assert len(files) == 4 and all(name.endswith(".json") for name in files)  # nothing but the documents
