"""Keep one whole row per key under a total order.

The winner of each key is found with one aggregate, `min(struct(order
key, row))`, instead of a window: the aggregate combines map-side before
the shuffle, so a key holding a large share of the rows never lands in one
task as raw rows, and the result does not depend on input order or
partitioning. Rows are never merged: the struct carries the whole winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse import schemas


def _descending_nulls_last(df: DataFrame, name: str) -> list[Column]:
    """Order-key fields that make `min` prefer the greatest non-NULL value."""
    c = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = F.unix_micros(c.cast("timestamp"))
    elif isinstance(dtype, T.DateType):
        v = F.unix_date(c).cast("bigint")
    elif isinstance(dtype, (T.StringType, T.DoubleType, T.FloatType, T.DecimalType)):
        raise TypeError(f"descending order on {dtype} is not supported: {name}")
    else:
        v = c.cast("bigint")
    # bitwise NOT reverses the order of 64-bit integers without overflow.
    return [c.isNull(), F.bitwise_not(v)]


def best_row_per_key(df: DataFrame, keys: Sequence[str], descending: Sequence[str],
                     exclude_from_tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per `keys`: greatest values of `descending` first (NULLs last),
    then the row first in ascending order of every remaining column (NULLs
    first). NULL keys form their own group. Column order is kept.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    remaining = [c for c in payload if c not in descending and c not in exclude_from_tiebreak]
    order_fields: list[Column] = []
    for name in descending:
        order_fields += _descending_nulls_last(df, name)
    fields = [f.alias(f"__o{i}") for i, f in enumerate(order_fields)]
    fields += [F.col(c).alias(f"__r_{c}") for c in remaining]
    fields += [F.col(c).alias(f"__p_{c}") for c in payload if c not in remaining]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("__best"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in remaining:
            out.append(F.col(f"__best.__r_{c}").alias(c))
        else:
            out.append(F.col(f"__best.__p_{c}").alias(c))
    return best.select(*out)


def dedup_by_priority(df: DataFrame, keys: Sequence[str] = schemas.OBSERVATION_KEY) -> DataFrame:
    """Highest `source_priority`, then latest `snapshot_at`, then most views."""
    return best_row_per_key(df, keys, ["source_priority", "snapshot_at", "views"])


def dedup_latest(df: DataFrame, keys: Sequence[str] = schemas.OBSERVATION_KEY) -> DataFrame:
    """Latest `snapshot_at`, then most views, then highest `source_priority`."""
    return best_row_per_key(df, keys, ["snapshot_at", "views", "source_priority"])


def dedup_most_viewed(df: DataFrame, keys: Sequence[str] = schemas.OBSERVATION_KEY,
                      then: Sequence[str] = ()) -> DataFrame:
    """Most views first, then the columns in `then` (descending)."""
    return best_row_per_key(df, keys, ["views", *then])
