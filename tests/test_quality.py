"""Boundary cases of the quality rules."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from trendhouse.operators import quality as Q

NOW = datetime(2024, 4, 1, tzinfo=timezone.utc)


def stats(spark, n, null_titles=0, views=None, processed=None):
    data = []
    for i in range(n):
        data.append((f"v{i}", None if i < null_titles else "t", "c", (views[i] if views and i < len(views) else 1),
                     "us", processed))
    return spark.createDataFrame(
        data, "video_id string, title string, channel_title string, views long, region string, _processed_at timestamp")


def result(df, table="clean_statistics", check=None, column=None, rules=None):
    rows = Q.run_table_checks(df, table, rules or Q.Rules(), NOW).collect()
    return [r for r in rows if r.check == check and (column is None or r.column == column)][0]


def test_row_count(spark):
    assert result(stats(spark, 10), check="row_count").passed
    assert not result(stats(spark, 9), check="row_count").passed


def test_null_pct(spark):
    ok = result(stats(spark, 100, null_titles=5), check="null_pct", column="title")
    bad = result(stats(spark, 100, null_titles=6), check="null_pct", column="title")
    assert ok.passed and ok.value == 5.0 and not bad.passed and bad.value == 6.0
    empty = result(stats(spark, 0), check="null_pct", column="title")
    assert empty.value == 0.0 and empty.passed


def test_missing_column(spark):
    df = stats(spark, 20).drop("title")
    assert not result(df, check="null_pct", column="title").passed
    schema = result(df, check="schema")
    assert schema.missing_columns == ["title"] and not schema.passed


def test_value_range(spark):
    ok = result(stats(spark, 20, views=[50_000_000_000]), check="value_range")
    bad = result(stats(spark, 20, views=[50_000_000_001, -1]), check="value_range")
    assert ok.passed and (bad.negative_count, bad.extreme_count, bad.passed) == (1, 1, False)


def test_freshness(spark):
    edge = (NOW - timedelta(hours=48)).replace(tzinfo=None)
    assert result(stats(spark, 20, processed=edge), check="freshness").passed
    old = edge - timedelta(seconds=1)
    assert not result(stats(spark, 20, processed=old), check="freshness").passed
    assert not result(stats(spark, 20, processed=None), check="freshness").passed
    assert result(stats(spark, 20).drop("_processed_at"), check="freshness").passed
    text = stats(spark, 20).withColumn("_processed_at", F.lit("not a time"))
    assert result(text, check="freshness").passed


def test_gate_keeps_going_and_summarizes(spark):
    tables = {"clean_statistics": stats(spark, 20, processed=NOW.replace(tzinfo=None)),
              "clean_reference_data": RuntimeError("table is unreadable")}
    results = Q.run_checks(spark, tables, None, NOW)
    rows = results.collect()
    assert len(rows) == 10
    assert [r.check for r in rows if r.table == "clean_reference_data"] == ["read_table"]
    s = Q.summarize(results).first()
    assert (s.quality_passed, s.checks_passed, s.checks_total) == (False, 9, 10)
    f = Q.failures(results).collect()
    assert len(f) == 1 and '"check":"read_table"' in f[0].detail


def test_no_results_is_a_pass(spark):
    empty = spark.createDataFrame([], Q.schemas.CHECK_RESULT_SCHEMA)
    assert Q.summarize(empty).first().quality_passed
