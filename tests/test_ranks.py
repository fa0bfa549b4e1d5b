"""Ranks of large groups equal those of a sort of each whole group."""

import random

from trendhouse.operators.analytics import rank_within


def test_ranks_count_on_across_ranges(spark):
    made = random.Random(6)
    rows = [("us" if made.random() < 0.8 else made.choice(["gb", None]), made.randrange(30), f"channel {i}" if i else None) for i in range(4000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, "region string, views long, channel string")
        found = rank_within(table, "region", "views", "channel", "rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for region in ("us", "gb", None):
        expected = sorted((r for r in rows if r[0] == region), key=lambda r: (-r[1], r[2] is None, r[2] or ""))
        assert [tuple(r)[:3] for r in sorted((r for r in found if r.region == region), key=lambda r: r.rank)] == expected
        assert sorted(r.rank for r in found if r.region == region) == list(range(1, len(expected) + 1))


def test_no_rows(spark):
    assert rank_within(spark.createDataFrame([], "region string, views long, channel string"), "region", "views", "channel", "rank").count() == 0
