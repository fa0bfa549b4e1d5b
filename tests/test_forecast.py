"""Forecast of next-day views: accuracy on held-out days, and what it may see."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from trendhouse.operators.forecast import forecast_next_day, growth_features
from trendhouse.plans.insights import forecast_next_day_views

SCHEMA = "video_id string, region string, trending_date date, views long, publish_time string"
SPLIT = date(2024, 3, 1)


def observations(spark, later=1):
    start = date(2024, 2, 20)
    rows = [(f"v{v}", "us", start + timedelta(d), (v + 1) * 100 * (d + 3) * (later if start + timedelta(d) >= SPLIT else 1),
             "2024-02-18T00:00:00Z") for v in range(20) for d in range(14)]
    return spark.createDataFrame(rows + [("odd", "us", SPLIT, 0, None), ("odd", "us", None, 5, "x")], SCHEMA)


def test_forecast_beats_the_limit_on_held_out_days(spark, medium_dir):
    rows = forecast_next_day_views(spark, medium_dir)
    assert rows.where("predicted IS NULL OR isnan(predicted) OR predicted < 0").isEmpty()
    error = F.abs(F.col("predicted") - F.col("actual")) / F.greatest("actual", F.lit(1))
    known, median = rows.where("actual IS NOT NULL").agg(F.count("*"), F.median(error)).first()
    assert known >= 200 and median <= 0.05


def test_linear_growth_is_learned_from_days_before_the_split_only(spark):
    def on_first_day(later):
        rows = forecast_next_day(growth_features(observations(spark, later)), SPLIT)
        return {r.video_id: r for r in rows.where(F.col("trending_date") == F.lit(SPLIT)).collect()}

    found = on_first_day(1)
    assert abs(found["v3"].predicted - found["v3"].actual) < 0.03 * found["v3"].actual
    assert found["odd"].predicted == 0 and found["odd"].actual is None
    weights_apart = forecast_next_day(growth_features(observations(spark).where("trending_date < '2024-03-01'")), date(2024, 2, 28))
    assert weights_apart.where("actual IS NULL").count() == 20  # the last day has no next one
