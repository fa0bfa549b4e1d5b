"""The worked example: nine raw rows through Silver and the three Gold tables."""

from datetime import date

import pytest

from trendhouse.operators import analytics as A
from trendhouse.operators import conform as K
from trendhouse.operators import quality as Q
from trendhouse.plans import silver as PS
from trendhouse.runtime import DEFAULT_NOW

from tests.builders import worked_example

D14, D15 = date(2017, 11, 14), date(2017, 11, 15)


@pytest.fixture(scope="module")
def example(spark):
    csv, api, lookup = worked_example(spark)
    silver = PS.clean_statistics(csv, api).cache()
    return csv, api, lookup, silver


def test_profile_counts_before_cleaning(example):
    csv, api, _, _ = example
    r = K.conformed_observations(csv, api).agg(*Q.profile_counts()).first()
    assert (r["rows"], r["null_video_id"], r["null_channel_title"], r["null_views"], r["negative_views"]) == (9, 1, 1, 1, 0)


def test_silver_rows(example):
    silver = example[3]
    got = {(r.video_id, r.region, r.trending_date): (r.views, r.like_ratio, r.engagement_rate)
           for r in silver.collect()}
    assert got == {
        ("a", "us", D14): (4000, 5.0, 5.0),
        ("a", "us", D15): (5000, 5.0, 10.0),
        ("b", "us", D14): (1000, 1.0, 2.0),
        ("c", "gb", D14): (0, 0.0, 0.0),
        ("d", "us", D14): (3000, 0.0333, 0.0333),
        ("e", "us", D15): (2000, 1.0, 1.0),
    }


def test_daily(example):
    silver = example[3]
    rows = {(r.region, r.trending_date): r for r in A.daily_trending(silver, DEFAULT_NOW).collect()}
    us14 = rows[("us", D14)]
    assert (us14.total_videos, us14.total_views, us14.total_likes, us14.max_views) == (3, 8000, 211, 4000)
    assert round(us14.avg_like_ratio, 4) == 2.0111 and round(us14.avg_engagement_rate, 4) == 2.3444
    assert (us14.unique_channels, us14.unique_categories) == (2, 3)
    us15 = rows[("us", D15)]
    assert (us15.total_videos, us15.total_views, us15.avg_like_ratio, us15.avg_engagement_rate) == (2, 7000, 3.0, 5.5)
    gb = rows[("gb", D14)]
    assert (gb.total_videos, gb.total_views, gb.total_likes, gb.unique_channels) == (1, 0, 7, 1)


def test_channel(example):
    _, _, lookup, silver = example
    ch = A.channel_analytics(A.enrich(silver, lookup), DEFAULT_NOW).collect()
    got = {(r.region, r.channel_title): (r.total_videos, r.total_views, r.peak_views, r.times_trending,
                                          r.first_trending, r.last_trending, r.categories, r.rank_in_region)
           for r in ch}
    assert got == {
        ("gb", "Z"): (1, 0, 0, 1, D14, D14, ["Nonprofits"], 1),
        ("us", "X"): (1, 9000, 5000, 2, D14, D15, ["Music"], 1),
        ("us", "Y"): (2, 3000, 2000, 2, D14, D15, ["Comedy", "Nonprofits"], 2),
        ("us", None): (1, 3000, 3000, 1, D14, D14, ["Unknown"], 3),
    }


def test_category(example):
    _, _, lookup, silver = example
    cat = A.category_analytics(A.enrich(silver, lookup), DEFAULT_NOW).collect()
    got = {(r.region, r.trending_date, r.category_id): (r.category_name, r.video_count, r.total_views,
                                                         r.unique_channels, r.view_share_pct) for r in cat}
    assert got == {
        ("gb", D14, 29): ("Nonprofits", 1, 0, 1, None),
        ("us", D14, 10): ("Music", 1, 4000, 1, 50.0),
        ("us", D14, 29): ("Nonprofits", 1, 1000, 1, 12.5),
        ("us", D14, 99): ("Unknown", 1, 3000, 0, 37.5),
        ("us", D15, 10): ("Music", 1, 5000, 1, 71.43),
        ("us", D15, 23): ("Comedy", 1, 2000, 1, 28.57),
    }


def test_missing_lookup_names_everything_unknown(example):
    silver = example[3]
    names = {r.category_name for r in A.enrich(silver, None).collect()}
    assert names == {"Unknown"}


def test_gate_on_example(example, spark):
    silver = example[3]
    results = Q.run_table_checks(silver, "clean_statistics", Q.Rules(), DEFAULT_NOW).collect()
    failed = {(r.check, r.column) for r in results if not r.passed}
    assert failed == {("row_count", None), ("null_pct", "channel_title")}
    assert len(results) == 9
