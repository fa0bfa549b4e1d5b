"""Forecast of a video's views on the next day.

A linear model predicts the share by which the views grow. It knows how long
the video has been public and, if the video trended the day before, how much
it gained since. Spark sums the products that the least-squares fit needs in
one aggregate, so that training takes one pass over the rows, however many.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendhouse.operators.insights import VIDEO_REGION, publish_date

FEATURES = ("constant", "youth", "gain")
# Growth outside of this range comes from broken counts and would bend the fit.
LEARNED_GROWTH = (-0.5, 4.0)


def growth_features(silver: DataFrame) -> DataFrame:
    """Per dated observation: the features, whether the day before is known, and the next day's views.

    `youth` falls with the days since publication, 0 if those are unknown;
    `gain` is the share of today's views that came since yesterday.
    """
    days = Window.partitionBy(*VIDEO_REGION).orderBy("trending_date")

    def on_day(column: Column, offset: int) -> Column:
        """The neighbouring row's value if it lies `offset` days from this one."""
        return F.when(F.lag("trending_date", -offset).over(days) == F.date_add("trending_date", offset), column)

    age = F.datediff("trending_date", publish_date("publish_time"))
    rows = silver.where(F.col("trending_date").isNotNull()).select(
        *VIDEO_REGION, "trending_date", "views", age.alias("age"), on_day(F.lag("views").over(days), -1).alias("previous"),
        on_day(F.lead("views").over(days), 1).alias("actual"))
    return rows.select(
        *VIDEO_REGION, "trending_date", "views", "actual", F.col("previous").isNotNull().alias("has_previous"),
        F.lit(1.0).alias("constant"), F.coalesce(1 / (1 + F.greatest("age", F.lit(0))), F.lit(0.0)).alias("youth"),
        F.coalesce(F.when(F.col("views") > 0, (F.col("views") - F.col("previous")) / F.col("views")), F.lit(0.0)).alias("gain"))


def fit_growth(rows: DataFrame) -> dict[bool, list[float]]:
    """Weights of the features for rows with and without a known day before; without rows, no growth."""
    growth = F.col("actual") / F.col("views") - 1
    rows = rows.where(F.col("views") > 0).withColumn("growth", growth).where(F.col("growth").between(*LEARNED_GROWTH))
    names = (*FEATURES, "growth")
    products = F.array(*(F.sum(F.col(a) * F.col(b)) for a in FEATURES for b in names))
    weights = {known: [0.0] * len(FEATURES) for known in (False, True)}
    for row in rows.groupBy("has_previous").agg(products.alias("sums")).collect():  # two rows at most
        sums = np.array(row["sums"]).reshape(len(FEATURES), len(names))
        weights[row["has_previous"]] = np.linalg.lstsq(sums[:, :-1], sums[:, -1], rcond=None)[0].tolist()
    return weights


def forecast_next_day(rows: DataFrame, split: date) -> DataFrame:
    """Forecast every observation from `split` on, by a model of the days before.

    `rows` come from `growth_features`. The model sees only pairs of days that
    both lie before `split`.
    """
    weights = fit_growth(rows.where((F.date_add("trending_date", 1) < F.lit(split)) & F.col("actual").isNotNull()))

    def growth(known: bool) -> Column:
        return sum((F.col(name) * weight for name, weight in zip(FEATURES, weights[known], strict=True)), F.lit(0.0))

    predicted = F.col("views") * (1 + F.when(F.col("has_previous"), growth(True)).otherwise(growth(False)))
    return rows.where(F.col("trending_date") >= F.lit(split)).select(
        *VIDEO_REGION, "trending_date", "actual", F.greatest(F.coalesce(predicted, F.lit(0.0)), F.lit(0.0)).alias("predicted"))
