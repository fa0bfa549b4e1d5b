"""Compaction of landed API documents."""

import pytest

from trendhouse.plans import compaction
from trendhouse.runtime import new_run_folder
from trendhouse.sources import tables

from tests.builders import api_table, envelope, item


def test_compacted_files_hold_every_landed_row(spark, small_dir):
    landed = tables.api_responses(spark, small_dir)
    path = compaction.compact(landed, new_run_folder(spark))
    again = compaction.compact(compaction.read_compacted(spark, path, landed), new_run_folder(spark))
    for folder in (path, again):
        back = compaction.read_compacted(spark, folder, landed)
        assert back.schema == landed.schema and compaction.same_rows(back, landed)
        assert compaction.planned_files(back).where("files <> 1").isEmpty()


def test_large_days_are_dealt_into_planned_files(spark):
    rows = [envelope("us", "2024-01-01", "06", [item(f"v{n}-{i}", "X", "10", str(n * i), "1", None) for i in range(50)], page=f"{n:03}_000")
            for n in range(200)]
    landed = api_table(spark, [*rows, rows[0], envelope("gb", "2024-01-01", "07", None), envelope("gb", "2024-01-01", "08", [])])
    path = compaction.compact(landed.repartition(9), new_run_folder(spark), file_bytes=20_000)
    files = {r.region: (r.files, r.planned) for r in compaction.planned_files(compaction.read_compacted(spark, path, landed), 20_000).collect()}
    assert files["gb"] == (1, 1) and 1 <= files["us"][0] <= files["us"][1] + 1


def test_lost_rows_are_noticed(spark, monkeypatch):
    landed = api_table(spark, [envelope("us", "2024-01-01", "06", []), envelope("us", "2024-01-02", "06", [])])
    read = compaction.read_compacted
    monkeypatch.setattr(compaction, "read_compacted", lambda *a: read(*a).where("date <> '2024-01-02'"))
    with pytest.raises(compaction.CompactionError):
        compaction.compact(landed, new_run_folder(spark))
