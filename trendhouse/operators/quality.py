"""Quality checks over whole tables, one fixed result schema.

Every rule for one table is folded into a single aggregate, so a table is
scanned once however many checks run on it; the results are then spread
into rows with `inline`. No sampling: all rows are checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendhouse import schemas
from trendhouse.functions import columns as C

STATISTICS_CRITICAL = ("video_id", "title", "channel_title", "views", "region")
REFERENCE_CRITICAL = ("id", "region")


@dataclass
class Rules:
    """Thresholds of the gate (defaults as the pipeline ships them)."""

    min_rows: int = 10
    max_null_pct: float = 5.0
    views_lo: int = 0
    views_hi: int = 50_000_000_000
    freshness_hours: float = 48.0
    critical: dict[str, Sequence[str]] = field(default_factory=lambda: {
        "clean_statistics": STATISTICS_CRITICAL,
        "clean_reference_data": REFERENCE_CRITICAL,
    })


def profile_counts(after_fill: bool = False) -> list[Column]:
    """Row count, NULL id, title, channel and views, and negative views.

    Usable in `agg` or `observe` (no distinct aggregates)."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("video_id").isNull()).alias("null_video_id"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.col("channel_title").isNull()).alias("null_channel_title"),
        F.count_if(F.col("views").isNull()).alias("null_views"),
        F.count_if(F.col("views") < 0).alias("negative_views"),
    ]


def profile(df: DataFrame) -> DataFrame:
    """One row of profile counts (warning only)."""
    return df.agg(*profile_counts())


def _result(check: str, table: str, column: Column | str | None = None, value: Column | None = None,
            threshold: float | None = None, negative: Column | None = None, extreme: Column | None = None,
            missing: Column | None = None, latest: Column | None = None, cutoff: Column | None = None,
            passed: Column | None = None, message: Column | None = None) -> Column:
    def lit(v, t):
        return v.cast(t) if isinstance(v, Column) else F.lit(v).cast(t)
    return F.struct(
        F.lit(check).alias("check"), F.lit(table).alias("table"),
        lit(column, "string").alias("column"),
        lit(value, "double").alias("value"),
        lit(threshold, "double").alias("threshold"),
        lit(negative, "bigint").alias("negative_count"),
        lit(extreme, "bigint").alias("extreme_count"),
        lit(missing, "array<string>").alias("missing_columns"),
        lit(latest, "timestamp").alias("latest_record"),
        lit(cutoff, "timestamp").alias("cutoff"),
        lit(passed, "boolean").alias("passed"),
        lit(message, "string").alias("message"),
    )


def _is_null(df: DataFrame, col: str) -> Column:
    c = F.col(f"`{col}`")
    if isinstance(df.schema[col].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def check_expressions(df: DataFrame, table: str, rules: Rules, now: datetime,
                      only: Sequence[str] | None = None) -> list[Column]:
    """Result structs of every rule for one table, all computed in one aggregate."""
    cols = set(df.columns)
    n = F.count(F.lit(1))
    out: list[Column] = []

    def want(name: str) -> bool:
        return only is None or name in only

    if want("row_count"):
        out.append(_result("row_count", table, value=n, threshold=float(rules.min_rows),
                           passed=n >= F.lit(rules.min_rows),
                           message=F.format_string("%d rows (minimum %d)", n, F.lit(rules.min_rows))))
    if want("null_pct"):
        for col in rules.critical.get(table, ()):
            if col not in cols:
                out.append(_result("null_pct", table, column=col, threshold=rules.max_null_pct,
                                   passed=F.lit(False), message=F.lit(f"column {col} is missing")))
                continue
            nulls = F.count_if(_is_null(df, col))
            pct = F.when(n == 0, F.lit(0.0)).otherwise(nulls.cast("double") / n.cast("double") * 100)
            out.append(_result("null_pct", table, column=col, value=F.bround(pct, 2),
                               threshold=rules.max_null_pct, passed=pct <= F.lit(rules.max_null_pct),
                               message=F.format_string("%d of %d NULL", nulls, n)))
    if want("schema"):
        expected = list(rules.critical.get(table, ()))
        missing = sorted(c for c in expected if c not in cols)
        arr = F.array(*[F.lit(m) for m in missing]).cast("array<string>")
        out.append(_result("schema", table, missing=arr, passed=F.lit(not missing),
                           message=F.lit("missing: " + ", ".join(missing) if missing else "all expected columns present")))
    if want("value_range") and table == "clean_statistics" and "views" in cols:
        v = F.col("views")
        neg = F.count_if(v < F.lit(rules.views_lo))
        ext = F.count_if(v > F.lit(rules.views_hi))
        out.append(_result("value_range", table, column="views", negative=neg, extreme=ext,
                           passed=(neg == 0) & (ext == 0),
                           message=F.format_string("%d below %d, %d above %d", neg, F.lit(rules.views_lo), ext, F.lit(rules.views_hi))))
    if want("freshness"):
        ts_col = "_processed_at" if "_processed_at" in cols else ("_ingestion_timestamp" if "_ingestion_timestamp" in cols else None)
        cutoff_dt = now - timedelta(hours=rules.freshness_hours)
        cutoff = C.timestamp_literal(cutoff_dt)
        if ts_col is None:
            out.append(_result("freshness", table, passed=F.lit(True), message=F.lit("no timestamp column")))
        else:
            raw = F.col(ts_col)
            parsed = C.parse_utc(raw)
            latest = F.max(parsed)
            unparseable = F.count_if(raw.isNotNull() & parsed.isNull())
            passed = (F.when(unparseable > 0, F.lit(True))
                      .when(latest.isNull(), F.lit(False))
                      .otherwise(latest >= cutoff))
            out.append(_result("freshness", table, column=ts_col, latest=latest, cutoff=cutoff, passed=passed,
                               message=F.when(unparseable > 0, F.lit("unparseable timestamps; passed"))
                               .when(latest.isNull(), F.lit("no timestamp values"))
                               .otherwise(F.lit("latest record compared with cutoff"))))
    return out


def run_table_checks(df: DataFrame, table: str, rules: Rules | None = None, now: datetime | None = None,
                     only: Sequence[str] | None = None) -> DataFrame:
    """All results for one table from one scan."""
    from trendhouse.runtime import resolve_now
    rules = rules or Rules()
    exprs = check_expressions(df, table, rules, resolve_now(now), only)
    return df.agg(F.array(*exprs).alias("r")).select(F.inline("r"))


def read_failure(spark: SparkSession, table: str, error: str) -> DataFrame:
    """The single failed result of a table that could not be read."""
    row = {c: None for c in schemas.CHECK_RESULT_COLUMNS}
    row.update({"check": "read_table", "table": table, "passed": False, "message": error})
    return spark.createDataFrame([row], schemas.CHECK_RESULT_SCHEMA)


def run_checks(spark: SparkSession, tables: dict[str, DataFrame | Exception], rules: Rules | None = None,
               now: datetime | None = None) -> DataFrame:
    """Check every table without stopping at the first failure.

    The checks run here, a few result rows per table, so that a table whose
    files turn out unreadable halfway gives one failed `read_table` result too.
    """
    results = []
    for name, df in tables.items():
        try:
            if isinstance(df, Exception):
                raise df
            checked = run_table_checks(df, name, rules, now).collect()
            results.append(spark.createDataFrame(checked, schemas.CHECK_RESULT_SCHEMA))
        except Exception as error:
            results.append(read_failure(spark, name, str(error)))
    return reduce(DataFrame.unionByName, results)


def summarize(results: DataFrame) -> DataFrame:
    """quality_passed (true with no results), checks_passed, checks_total."""
    return results.agg(
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("quality_passed"),
        F.count_if(F.col("passed")).alias("checks_passed"),
        F.count(F.lit(1)).alias("checks_total"),
    )


def failures(results: DataFrame) -> DataFrame:
    """Failed results with a JSON `detail` of all fields: the alert content."""
    failed = results.where(~F.col("passed"))
    return failed.withColumn("detail", F.to_json(F.struct(*[F.col(f"`{c}`") for c in schemas.CHECK_RESULT_COLUMNS])))
