"""The lasting reference table and documents with unusual keys. All documents are made up for the test."""

import json

import pytest

from trendhouse.operators import reference as R
from trendhouse.plans import reference as PR
from trendhouse.runtime import new_run_folder
from trendhouse.streaming import reference_stream

TABLE = "silver.reference_for_tests"


def _files(spark, date="2024-01-05", **documents):
    rows = [(f"reference/region={region}/date={date}/categories.json", content) for region, content in documents.items()]
    return spark.createDataFrame(rows, "file_path string, content string")


def _items(*items):
    return json.dumps({"items": items})


def _load(spark, **documents):
    path, _ = PR.load_reference(_files(spark, **documents), new_run_folder(spark), table=TABLE)
    return PR.read_reference(spark, path)


@pytest.fixture
def no_table(spark):
    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")


def test_loading_one_region_keeps_the_others(spark, no_table):
    _load(spark, xa=_items({"id": "1", "level": 3}, {"id": "2"}), xb=_items({"id": "2"}))
    loaded = _load(spark, xa=_items({"id": "7", "level": "high", "new": True}), xd="broken")
    assert [(r.region, r.id) for r in loaded.collect()] == [("xa", "7")]
    table = spark.table(TABLE)
    assert sorted((r.region, r.id, r.level, r.new) for r in table.collect()) == [("xa", "7", "high", "true"), ("xb", "2", None, None)]
    _load(spark, xc=_items({"id": "5"}))
    assert sorted(r.region for r in spark.table(TABLE).collect()) == ["xa", "xb", "xc"]


def test_leaves_of_any_name_load(spark, no_table):
    odd = {"id": "1", "Id": "other", "a.b": "dotted", "it's \"`so`\"": 1, "nothing": None, "empty": {}, "list": [1, {"x": 2}],
           "snippet": {"title": "Film", "x.y": {"z": 5}}}
    loaded = _load(spark, xc=_items(odd), xd="[1]", xe='{"id": "4"}', xf=_items(7, {"id": "5"}))
    row = loaded.where("region = 'xc'").first().asDict()
    twin = next(c for c in row if c.startswith("Id_"))
    assert (row["id"], row[twin], row["a.b"], row["nothing"], row["snippet_x.y_z"]) == ("1", "other", "dotted", None, "5")
    assert (row["it's \"`so`\""], row["list"]) == ("1", '[1,{"x":2}]')
    assert sorted((r.region, r.id or "") for r in loaded.collect()) == [("xc", "1"), ("xd", ""), ("xe", "4"), ("xf", ""), ("xf", "5")]
    # the same leaf keeps its column when its twin is missing from a later load
    later = _load(spark, xg=_items({"Id": "only"}))
    assert later.first()[twin] == "only" and later.first()["id"] is None


def test_drift_beside_a_document_that_is_no_object(spark):
    parsed = R.parse_documents(_files(spark, a="[1]", b=_items({"id": "1", "Extra": None}), c=_items({"id": "2"})))
    assert {(r.column_name, r.files_with, r.files_without) for r in R.schema_drift(parsed).collect()} == {("id", 2, 1), ("Extra", 1, 2)}


def test_a_document_is_one_json_value(spark):
    files = _files(spark, a='{"id": 1} \r\n', b='{"id": 1}xyz', c='{"id": 1}, {"id": 2}', d="1], [2", e="1}, {2", f="", g="{}", h="1}", i="1]",
                   j='{"items": [1]}, "x": 2')
    valid = {r.region: r.valid_json for r in R.parse_documents(files).collect()}
    assert {region for region, good in valid.items() if good} == {"a", "g"}


def test_lookup_of_documents_without_items_and_of_tables_without_titles(spark):
    document = json.dumps({"id": "12", "snippet": {"title": "Travel"}})
    lookup = R.lookup_from_documents(R.parse_documents(_files(spark, xa=document)))
    assert [tuple(r) for r in lookup.collect()] == [(12, "Travel")]
    assert R.category_lookup(spark.createDataFrame([("1", "x")], "id string, region string")) is None
    crawled = spark.createDataFrame([("1", "Film")], "id string, `snippet.title` string")
    assert [tuple(r) for r in R.category_lookup(crawled).collect()] == [(1, "Film")]


def test_stream_refreshes_regions_and_keeps_newer_files(spark):
    run = new_run_folder(spark)
    source, table = run.path("source"), run.path("table")

    def arrive(**documents):
        _files(spark, **documents).write.mode("append").parquet(source)
        reference_stream.run_reference_stream(spark, source, run.path("seen"), table, run.path("manifest"), run.path("checkpoint"))

    arrive(xa=_items({"id": "1"}), xb=_items({"id": "2"}))
    arrive(xa=_items({"id": "3", "a.b": None}), xb="[1] and more", date="2024-01-06")
    arrive(xa=_items({"id": "9"}), date="2023-12-31")
    rows = PR.read_reference(spark, table)
    assert sorted((r.region, r.id, r["a.b"]) for r in rows.collect()) == [("xa", "3", None), ("xb", "2", None)]
    assert spark.read.parquet(run.path("manifest")).where("status = 'error'").count() == 1
