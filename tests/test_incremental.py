"""Partition-level upsert and backfill give the same rows as a full build."""

from datetime import date

from pyspark.sql import functions as F

from tests.builders import api_table, csv_row, csv_table, envelope, item
from trendhouse import schemas
from trendhouse.plans import incremental as INC
from trendhouse.plans import silver as PS


def test_upsert_then_backfill_equal_full_build(spark, small_dir):
    full = PS.silver_rows(spark, small_dir)
    up = INC.upsert_silver_partitions(spark, small_dir, cutoff=date(2024, 2, 1)).cache()
    assert up.where("changed").where(F.col("trending_date") < F.lit(date(2024, 2, 1))).count() == 0
    assert up.where("changed").count() > 0
    got = up.drop("changed")
    assert got.count() == full.count()
    assert got.exceptAll(full.select(*schemas.SILVER_COLUMNS)).count() == 0

    run = INC.new_run_folder(spark)
    store = INC.DailySilver.in_run(run)
    INC.initial_build(spark, PS.tables.trending_csv(spark, small_dir), PS.tables.api_responses(spark, small_dir),
                      store, INC.resolve_now(None), INC.DEFAULT_JOB_NAME)
    lo, hi = date(2024, 1, 10), date(2024, 1, 20)
    first = INC.backfill_silver_dates(spark, small_dir, lo, hi, store=store).collect()
    second = INC.backfill_silver_dates(spark, small_dir, lo, hi, store=store).collect()
    assert sorted(first) == sorted(second)
    want = full.where(F.col("trending_date").between(F.lit(lo), F.lit(hi))).count()
    assert len(second) == want
    assert INC.read_daily(spark, store).count() == full.count()


def test_upsert_stages_one_row_per_key_and_writes_one_file_per_region_day(spark, small_dir):
    store = INC.DailySilver.in_run(INC.new_run_folder(spark))
    csv, api = PS.tables.trending_csv(spark, small_dir), PS.tables.api_responses(spark, small_dir)
    INC.initial_build(spark, csv.union(csv), api, store, INC.resolve_now(None), INC.DEFAULT_JOB_NAME)
    staged = INC.staged_rows(spark, store)
    assert staged.count() == staged.select(*schemas.OBSERVATION_KEY).distinct().count()
    files = spark.read.parquet(store.silver).select("region", "trending_date", F.col("_metadata.file_path").alias("file"))
    assert files.distinct().count() == files.select("region", "trending_date").distinct().count()


def test_backfill_of_its_own_table_stages_nothing(spark, tmp_path, monkeypatch):
    """A table given by its run is staged, as upserts may follow. All rows are made up."""
    csv_table(spark, [csv_row("a", "24.11.01", "X", "10", "5", "1", "0", "0", "US"), csv_row("b", "24.01.02", "X", "10", "7", "1", "0", "0", "us")]).write.parquet(f"{tmp_path}/trending_csv.parquet")
    api_table(spark, [envelope("us", "2024-01-11", "06", [item("a", "X", "10", "9", "1", "0")])]).write.parquet(f"{tmp_path}/api_responses.parquet")
    own, given = INC.new_run_folder(spark), INC.new_run_folder(spark)
    monkeypatch.setattr(INC, "new_run_folder", lambda _: own)
    for run, staged in ((None, None), (given, 2)):
        store = INC.DailySilver.in_run(run or own)
        assert [(r.video_id, r.views) for r in INC.backfill_silver_dates(spark, str(tmp_path), run=run).collect()] == [("a", 9)]
        assert INC.read_daily(spark, store).count() == 2
        rows = INC.staged_rows(spark, store)
        assert (rows and rows.where("source_priority = 2 or video_id = 'b'").count()) == staged


def test_staged_rows_stay_where_they_are_when_matched_with_touched_days(spark):
    """However large the batch is that the days come from. All rows are made up."""
    staged = spark.createDataFrame([("a", "us", date(2024, 1, 1)), ("b", None, date(2024, 1, 1)), ("c", "us", date(2024, 1, 2))], "video_id string, region string, trending_date date")
    keys = staged.where("video_id != 'c'").select("region", "trending_date").distinct()
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        touched = INC.touched_rows(staged, keys)
        assert "SortMergeJoin" not in touched._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.video_id for r in touched.collect()) == ["a", "b"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_days_without_earlier_rows_are_not_compared_again(spark, monkeypatch):
    """All rows are made up."""
    store = INC.DailySilver.in_run(INC.new_run_folder(spark))
    for day, views in (("2024-01-01", "1"), ("2024-01-02", "2")):
        polls = [envelope("us", "2024-01-01", "06", [item("a", "X", "10", views, "1", "0")]), envelope("us", day, "12", [item("b", "X", "10", views, "1", "0")])]
        compared, best_per_day = [], INC.best_per_day
        monkeypatch.setattr(INC, "best_per_day", lambda rows: compared.append({r.trending_date.day for r in rows.collect()}) or best_per_day(rows))
        INC.upsert(spark, INC.api_rows(api_table(spark, polls)), store, INC.resolve_now(None), "test")
        monkeypatch.undo()
    assert compared == [{1, 2}, {1}]
    assert sorted((r.video_id, r.trending_date.day, r.views) for r in INC.read_daily(spark, store).collect()) == [("a", 1, 2), ("b", 1, 1), ("b", 2, 2)]
