"""Jobs publish only what passes their gates, and cope with empty or missing input.

All rows are made up for the tests.
"""

import json
from datetime import datetime, timezone

import pytest

from tests.builders import api_table, csv_row, csv_table, envelope, item
from trendhouse.operators.ingestion import stamp_envelopes
from trendhouse.plans import gold, incremental, silver
from trendhouse.runtime import DEFAULT_NOW, new_run_folder
from trendhouse.sources import landing


def raw_folder(spark, tmp_path, views="100"):
    csv_table(spark, [csv_row("a", "23.14.11", "X", "10", views, "1", "0", "0", "us")]).write.parquet(f"{tmp_path}/trending_csv.parquet")
    api_table(spark, [envelope("us", "2024-01-02", "06", [item("b", "Y", "10", "50", "1", "0")])]).write.parquet(
        f"{tmp_path}/api_responses.parquet")
    return str(tmp_path)


def test_refused_batch_leaves_the_table_unchanged(spark, tmp_path):
    store = incremental.DailySilver.in_run(new_run_folder(spark))
    first = api_table(spark, [envelope("us", "2024-01-02", "06", [item("b", "Y", "10", "50", "1", "0")])])
    incremental.upsert(spark, incremental.api_rows(first), store, DEFAULT_NOW, "test")
    before = incremental.read_daily(spark, store).collect()
    bad = api_table(spark, [envelope("us", "2024-01-02", "12", [item("b", "Y", "10", "-1", "1", "0")])])
    with pytest.raises(silver.SilverGateError):
        incremental.upsert(spark, incremental.api_rows(bad), store, DEFAULT_NOW, "test")
    spark.catalog.clearCache()
    assert incremental.read_daily(spark, store).collect() == before
    assert spark.read.parquet(store.staging).count() == 1


def test_bad_dates_stop_the_build_before_any_write(spark, tmp_path):
    run = new_run_folder(spark)
    csv = csv_table(spark, [csv_row("a", "junk", "X", "10", "1", "1", "0", "0", "us")])
    with pytest.raises(silver.SilverGateError):
        silver.build_silver_table(csv, api_table(spark, []), run)
    assert not (tmp_path.__class__(run.base) / "silver").exists()


def test_lenient_builds_of_other_regions_are_empty(spark, tmp_path):
    folder = raw_folder(spark, tmp_path)
    for build in (silver.build_silver_lenient_csv, silver.build_silver_lenient_api):
        assert build(spark, folder, regions=("us",)).count() == 1
        assert build(spark, folder, regions=("jp",)).collect() == []


def test_gold_without_category_documents(spark, tmp_path):
    summary = {r.table_name: (r.rows, r.total_views) for r in gold.build_gold(spark, raw_folder(spark, tmp_path)).collect()}
    assert summary == {"trending_analytics": (2, 150), "channel_analytics": (2, 150), "category_analytics": (2, 150)}


def test_stamped_envelopes_land_and_read_back(spark, tmp_path):
    responses = api_table(spark, [envelope("x", "x", "x", [item("b", "Y", "10", "50", "1", "0")])]).drop("region")
    polled_at = datetime(2024, 1, 2, 6, 5, 4, tzinfo=timezone.utc)
    stamped = stamp_envelopes(responses.selectExpr("items", "' US ' AS region"), polled_at, "test feed")
    landing.land_responses(stamped, str(tmp_path / "landed"))
    row = landing.read_responses(spark, str(tmp_path / "landed")).first()
    assert row["_pipeline_metadata"].asDict() == {
        "ingestion_id": "20240102_060504", "region": "us", "ingestion_timestamp": "2024-01-02T06:05:04+00:00",
        "video_count": 1, "source": "test feed"}
    assert (row.region, row.hour, row["items"][0].id) == ("us", "06", "b")


def test_pretty_printed_documents_are_read(spark, tmp_path):
    folder = tmp_path / "region=us" / "date=2024-01-02" / "hour=06"
    folder.mkdir(parents=True)
    (folder / "a.json").write_text(json.dumps({"items": [{"id": "b"}, {"id": "c"}]}, indent=2))
    rows = landing.read_responses(spark, str(tmp_path)).collect()
    assert [[i.id for i in r["items"]] for r in rows] == [["b", "c"]]
