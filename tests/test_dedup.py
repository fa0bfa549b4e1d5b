"""Best-row-per-key laws: total order, order independence, idempotence."""

from pyspark.sql import functions as F

from trendhouse.operators import dedup as D

SCHEMA = ("video_id string, region string, trending_date date, title string, views long, "
          "snapshot_at timestamp, source_priority int")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_priority_then_snapshot_then_views(spark):
    import datetime as dt
    d = dt.date(2024, 1, 5)
    t6, t12 = dt.datetime(2024, 1, 5, 6), dt.datetime(2024, 1, 5, 12)
    df = rows(spark, [
        ("a", "us", d, "csv", 9000, None, 1),
        ("a", "us", d, "api6", 5000, t6, 2),
        ("a", "us", d, "api12", 4000, t12, 2),
        ("a", "us", d, "api12b", 4500, t12, 2),
        ("a", "us", d, "nosnap", 99999, None, 2),
        ("b", "us", None, "z", 1, None, 1),
        ("b", "us", None, "y", 1, None, 1),
        ("b", "us", None, "w", None, None, 1),
    ])
    got = {(r.video_id, r.trending_date): r.title for r in D.dedup_by_priority(df).collect()}
    assert got == {("a", d): "api12b", ("b", None): "y"}


def test_order_and_partitioning_do_not_matter(spark):
    import datetime as dt
    base = [(f"v{i % 7}", "us", dt.date(2024, 1, 1 + i % 3), f"t{i % 5}", i % 11, None, 1 + i % 2)
            for i in range(300)]
    a = D.dedup_by_priority(rows(spark, base)).collect()
    b = D.dedup_by_priority(rows(spark, list(reversed(base))).repartition(7)).collect()
    key = lambda r: (r.video_id, r.trending_date)
    assert sorted(a, key=key) == sorted(b, key=key)
    again = D.dedup_by_priority(D.dedup_by_priority(rows(spark, base))).collect()
    assert sorted(again, key=key) == sorted(a, key=key)


def test_whole_row_is_kept(spark):
    import datetime as dt
    d = dt.date(2024, 1, 1)
    df = rows(spark, [("a", "us", d, None, 10, None, 1), ("a", "us", d, "other", 5, None, 1)])
    r = D.best_row_per_key(df, ["video_id", "region", "trending_date"], ["views"]).first()
    assert (r.title, r.views) == (None, 10)
    assert D.dedup_latest(df).count() == 1
    assert df.select(F.count("*")).first()[0] == 2
