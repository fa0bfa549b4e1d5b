"""Category documents: validation, flattening, latest file per region, lookup.

All documents below are made up for the test, including the broken ones.
"""

import json
from datetime import date

import pytest

from trendhouse.operators import reference as R
from trendhouse.runtime import DEFAULT_NOW


def doc(items, **extra):
    body = {"kind": "catalog#categoryListResponse", "etag": "e0", **extra}
    if items is not None:
        body["items"] = items
    return json.dumps(body, indent=2).replace("\n", "\r\n")


def cat(i, title, **snippet):
    return {"kind": "catalog#category", "etag": f"e{i}", "id": str(i),
            "snippet": {"channelId": "ch", "title": title, "assignable": True, **snippet}}


FILES = [
    ("raw_statistics_reference_data/region=us/US_category_id.json", doc([cat(1, "Film"), cat(10, "Music")])),
    ("raw_statistics_reference_data/region=us/date=2024-01-05/us_category_id.json",
     doc([cat(1, "Film"), cat(10, "Music"), cat(29, "Nonprofits"), cat(10, "Tunes")])),
    ("raw_statistics_reference_data/region=GB/date=2024-01-03/gb_category_id.json",
     doc([cat(1, "Film", extra="x"), {"kind": "k", "etag": "e", "snippet": {"title": "no id"}}])),
    ("raw_statistics_reference_data/region=gb/date=2024-01-04/gb_category_id.json", doc([])),
    ("raw_statistics_reference_data/region=ca/date=2024-01-04/ca_category_id.json", '{"kind": "x", "items": ['),
    ("raw_statistics_reference_data/region=ca/date=2024-01-05/ca_category_id.json", ""),
    ("raw_statistics_reference_data/region=de/date=2024-01-02/de_category_id.json", doc(None, error="quota")),
    ("raw_statistics_reference_data/misc/jp_category_id.json", doc([cat(23, "Comedy"), cat(34, "Comedy")])),
    ("raw_statistics_reference_data/region=fr/date=2024-01-02/fr_category_id.json",
     json.dumps({"kind": "x", "items": {"not": "an array"}})),
]


@pytest.fixture(scope="module")
def parsed(spark):
    files = spark.createDataFrame(FILES, "file_path string, content string")
    return R.parse_documents(files).cache()


def test_validate(parsed):
    got = {r.file_path.split("/")[-2] + "/" + r.file_path.split("/")[-1]: (r.valid_json, r.items_state, r.item_count,
                                                                          r.missing_id, r.missing_title, r.error)
           for r in R.validate_reference(parsed).collect()}
    assert got["region=us/US_category_id.json"] == (True, "ok", 2, 0, 0, False)
    assert got["date=2024-01-03/gb_category_id.json"] == (True, "ok", 2, 1, 0, False)
    assert got["date=2024-01-04/gb_category_id.json"] == (True, "empty", None, None, None, True)
    assert got["date=2024-01-04/ca_category_id.json"] == (False, None, None, None, None, True)
    assert got["date=2024-01-05/ca_category_id.json"] == (False, None, None, None, None, True)
    assert got["date=2024-01-02/de_category_id.json"] == (True, "missing", None, None, None, False)
    assert got["date=2024-01-02/fr_category_id.json"] == (True, "not_array", None, None, None, True)


def test_manifest(parsed):
    rows = {r.file_path: r for r in R.load_manifest(parsed).collect()}
    assert all(r.run_failed for r in rows.values())
    us = rows[FILES[1][0]]
    assert (us.region, us.rows, us.status, us.error_kind) == ("us", 3, "ok", None)
    assert rows[FILES[4][0]].error_kind == "invalid_json"
    assert rows[FILES[3][0]].error_kind == "empty_items"
    assert rows[FILES[8][0]].error_kind == "items_not_array"
    assert rows[FILES[7][0]].region == "unknown"
    assert rows[FILES[6][0]].rows == 1


def test_flatten_keeps_last_repeated_id_and_extra_leaves(parsed):
    flat = R.flatten_reference(parsed)
    assert "snippet_extra" in flat.columns and "error" in flat.columns
    us = {(r.id, r.snippet_title, r.position) for r in flat.where(f"_source_file = '{FILES[1][0]}'").collect()}
    assert us == {("1", "Film", 0), ("29", "Nonprofits", 2), ("10", "Tunes", 3)}
    de = flat.where(f"_source_file = '{FILES[6][0]}'").collect()
    assert len(de) == 1 and de[0].position is None and de[0].kind == "catalog#categoryListResponse"


def test_latest_file_per_region(parsed):
    got = {r.region: (r.file_path, r.file_date, r.files_seen, r.items) for r in R.latest_files(R.file_outcomes(parsed)).collect()}
    assert got["us"] == (FILES[1][0], date(2024, 1, 5), 2, 3)
    assert got["gb"][0] == FILES[2][0]
    assert "ca" not in got and "fr" not in got


def test_reference_rows_and_lookup(spark, parsed):
    files = spark.createDataFrame(FILES, "file_path string, content string")
    ref = R.reference_rows(R.flatten_reference(R.newest_documents(files, R.file_outcomes(parsed))), DEFAULT_NOW)
    assert ref.columns[:9] == ["kind", "etag", "id", "snippet_channelId", "snippet_title", "snippet_assignable",
                               "_ingestion_timestamp", "_source_file", "region"]
    lookup = {r.category_id: r.category_name for r in R.category_lookup(ref).collect()}
    assert lookup == {1: "Film", 10: "Tunes", 29: "Nonprofits", 23: "Comedy", 34: "Comedy"}


def test_title_conflicts(parsed):
    rows = {(r.kind, r.subject): (r.values, r.regions) for r in R.title_conflicts(R.flatten_reference(parsed)).collect()}
    assert rows[("id", "10")] == (["Music", "Tunes"], ["us"])
    assert rows[("title", "Comedy")] == (["23", "34"], ["unknown"])


def test_schema_drift(parsed):
    rows = {r.column_name: (r.files_with, r.files_without) for r in R.schema_drift(parsed).collect()}
    assert rows["snippet_extra"] == (1, 4)
    assert rows["error"] == (1, 4)
