"""The warehouse built from raw files of both shapes. All rows are made up for the test."""

import json

from tests.builders import api_table, csv_row, csv_table, envelope, item

from trendhouse import schemas
from trendhouse.operators.conform import conformed_observations
from trendhouse.plans import silver
from trendhouse.plans.warehouse import build_warehouse
from trendhouse.runtime import new_run_folder
from trendhouse.sources import landing


def _write(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def _raw_files(spark, root, videos: int):
    csv = csv_table(spark, [csv_row(f"v{i}", "23.14.11", "Channel", "1", "100", "5", "1", "2", "us", title=title)
                            for i, title in zip(range(videos), [' padded "quoted" ', "two\r\nlines", "", None, "ünïcode, comma", "\\N", "a\\b"] * 9)])
    csv.select(*schemas.CSV_FIELDS, "region").write.options(**landing.EXPORT_OPTIONS).partitionBy("region").csv(str(root / "raw_statistics"))
    api = api_table(spark, [envelope("us", "2024-03-31", "06", [item("v1", "Channel", "1", "900", "1", None, title="Zürich +1 100%"), item(None, "x", "1", "1", "1", "1")]),
                            envelope("gb", "2024-03-31", "12", [])])
    for number, row in enumerate(api.select("items", "_pipeline_metadata", "region", "date", "hour").toPandas().itertuples()):
        body = api.select("items", "_pipeline_metadata").toJSON().collect()[number]
        _write(root / f"raw_statistics/region={row.region}/date={row.date}/hour={row.hour}/a+b {number}.json", json.dumps(json.loads(body), indent=2).encode())
    good = {"items": [{"id": str(i), "snippet": {"title": f"Category {i}"}} for i in range(1, 12)]}
    _write(root / "raw_statistics_reference_data/region=us/US_category_id.json", json.dumps(good, indent=2).replace("\n", "\r\n").encode())
    _write(root / "raw_statistics_reference_data/region=gb/date=2024-01-05/gb_category_id.json", b'{"items": [')
    _write(root / "raw_statistics_reference_data/region=ca/empty.json", b"")
    return csv, api


def test_files_give_the_same_rows_as_tables(spark, tmp_path):
    csv, api = _raw_files(spark, tmp_path, 7)
    frames = landing.scan_statistics(spark, str(tmp_path / "raw_statistics"))
    columns = silver.schemas.OBSERVATION_COLUMNS
    found, expected = (conformed_observations(*sources).select(*columns) for sources in (frames[::-1], (csv, api)))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    documents = {r["file_path"]: r["content"] for r in landing.read_documents(spark, str(tmp_path), "raw_statistics_reference_data").collect()}
    assert documents["raw_statistics_reference_data/region=ca/empty.json"] == ""
    assert "\r\n" in documents["raw_statistics_reference_data/region=us/US_category_id.json"]


def test_publishes_all_tables(spark, tmp_path):
    _raw_files(spark, tmp_path, 60)
    found = {r["table_name"]: (r["rows"], r["total_views"]) for r in build_warehouse(spark, str(tmp_path)).collect()}
    assert found == {"clean_statistics": (61, 6900), "clean_reference_data": (11, None), "trending_analytics": (2, 6900),
                     "channel_analytics": (1, 6900), "category_analytics": (2, 6900)}


def test_publishes_no_analytics_after_a_failed_check(spark, tmp_path):
    _raw_files(spark, tmp_path, 3)
    found = {r["table_name"]: r["rows"] for r in build_warehouse(spark, str(tmp_path)).collect()}
    assert found == {"clean_statistics": 4, "clean_reference_data": 11, "trending_analytics": None, "channel_analytics": None,
                     "category_analytics": None}
