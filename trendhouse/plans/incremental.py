"""Incremental maintenance of Silver and Gold without a MERGE-capable format.

Silver is kept by day in this mode, partitioned by (region, trending_date).
The best conformed row per key of each batch, with its source priority and
snapshot time, is also appended to a staging table partitioned by trending_date
(region is a column there, so a day is one folder however many regions report).
An upsert appends its rows to staging and rebuilds only the (region, day)
partitions they touch from all staged rows of those partitions. Every task gets
the small set of touched keys, so that other days of staging are skipped and no
row moves to be compared with them. Partitions without earlier rows, as most are
when days arrive in order, are copied from staging as they are. Dynamic partition
overwrite then replaces exactly the touched partitions of Silver. Because the best row per key does not depend on
arrival order, the result equals a full rebuild, and late data is never
dropped.

Gold depends on whole regions (channel ranks span all dates), so a refresh
recomputes the three analytics tables for the regions that changed and
overwrites only those region partitions.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.operators import conform as K
from trendhouse.operators.dedup import dedup_by_priority
from trendhouse.plans import gold as PG
from trendhouse.plans import reference as PR
from trendhouse.plans import silver as PS
from trendhouse.runtime import DEFAULT_JOB_NAME, RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables

log = logging.getLogger(__name__)

DAY_PARTITIONS = ("region", "trending_date")
PARTITION_KEY = list(DAY_PARTITIONS)
STAGING_PARTITIONS = ("trending_date",)
# They tell which row of a key has the winning views.
DECIDING_COLUMNS = (*schemas.OBSERVATION_KEY, "source_priority", "snapshot_at", "views")

# Defaults used when a caller does not name the split or the backfill range.
DEFAULT_CUTOFF = date(2024, 2, 1)
DEFAULT_BACKFILL = (date(2024, 1, 10), date(2024, 1, 20))


@dataclass
class DailySilver:
    """Paths of the staged rows and of Silver partitioned by day."""

    staging: str
    silver: str

    @classmethod
    def in_run(cls, run: RunFolder) -> DailySilver:
        return cls(run.path("silver", "staged_observations"), run.path("silver", "clean_statistics_daily"))


def api_rows(api_raw: DataFrame) -> DataFrame:
    """Prepared API rows only (priority 2), as an upsert batch."""
    rows = K.tag_source(K.conform_api(api_raw), K.API_PRIORITY)
    return K.with_normalized_region(K.drop_unidentified(rows))


def staged_rows(spark: SparkSession, store: DailySilver) -> DataFrame | None:
    """The rows of all batches so far; None before the first one."""
    try:
        return spark.read.parquet(store.staging)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def touched_rows(staged: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Staged rows of the (region, day) partitions in `keys`; rows without a region belong together.

    The keys number regions times days, however many rows there are, so they
    are sent to the rows. The planner would judge them by the size of their batch."""
    same = staged["region"].eqNullSafe(keys["region"]) & (staged["trending_date"] == keys["trending_date"])
    return staged.join(F.broadcast(keys), same, how)


def check_winners(observations: DataFrame, strict: bool = True) -> None:
    """Gate the best rows of `observations` before anything is written, so that a
    refused batch leaves the live table as it was.

    Which views win depends on the key, priority, snapshot time and views
    alone, so the other columns are not read. Without `strict`, failures are
    only logged (a stream, where a later snapshot may still replace a row with
    negative views)."""
    winners = dedup_by_priority(K.fill_metrics(observations.select(*DECIDING_COLUMNS), ["views"]))
    counts = PS.audit_silver(winners.select(*schemas.OBSERVATION_KEY, "views"))
    if counts.failures and strict:
        raise PS.SilverGateError("; ".join(counts.failures))
    if counts.failures:
        log.warning("rebuilt partitions: %s", "; ".join(counts.failures))


def best_per_day(observations: DataFrame) -> DataFrame:
    """The best row per key, with the rows of a region and day in one task.

    They are moved once, for the choice and for the partitioned write after it.
    The choice sorts them by day first, as the write of staged rows needs them."""
    return dedup_by_priority(K.fill_metrics(observations).repartition(*PARTITION_KEY), ["trending_date", "region", "video_id"])


def replace_days(rows: DataFrame, store: DailySilver, now: datetime, job_name: str) -> None:
    """Write the best of `rows`, which must be all rows of their days, over these days of the
    table if they pass the gate. Nothing is staged."""
    check_winners(rows)
    catalog.overwrite_partitions(PS.stamp_silver(best_per_day(rows), now, job_name), store.silver, DAY_PARTITIONS, rebalance=False)


def read_daily(spark: SparkSession, store: DailySilver) -> DataFrame:
    return spark.read.parquet(store.silver).select(*schemas.SILVER_COLUMNS)


def initial_build(spark: SparkSession, csv_raw: DataFrame, api_raw: DataFrame, store: DailySilver,
                  now: datetime, job_name: str) -> None:
    upsert(spark, PS.prepared_observations(csv_raw, api_raw), store, now, job_name)


def upsert(spark: SparkSession, batch: DataFrame, store: DailySilver, now: datetime, job_name: str,
           strict: bool = True) -> DataFrame:
    """Merge a prepared batch; returns the (region, day) keys it rewrote.

    Those partitions are computed from the batch and all rows staged for
    them. Only when they pass the gate is the batch staged and are they
    replaced."""
    deciding = batch.select(*DECIDING_COLUMNS).persist()
    try:
        PS.require_dates(deciding)
        keys = deciding.select(*PARTITION_KEY).distinct().checkpoint(eager=True)
        earlier = staged_rows(spark, store)
        check_winners(deciding if earlier is None else deciding.unionByName(touched_rows(earlier.select(*DECIDING_COLUMNS), keys)), strict)
    finally:
        deciding.unpersist()
    catalog.write_partitioned(best_per_day(batch), store.staging, STAGING_PARTITIONS, mode="append", rebalance=False)
    best = staged_rows(spark, store)
    if earlier is not None:
        known = touched_rows(earlier.select(*PARTITION_KEY), keys).distinct().checkpoint(eager=True)
        best = touched_rows(best, touched_rows(keys, known, "left_anti")).unionByName(best_per_day(touched_rows(best, known)))
    catalog.overwrite_partitions(PS.stamp_silver(best, now, job_name), store.silver, DAY_PARTITIONS, rebalance=False)
    return keys


def _split(spark: SparkSession, root: str, cutoff: date) -> tuple[DataFrame, DataFrame, DataFrame]:
    csv = tables.trending_csv(spark, root)
    api = tables.api_responses(spark, root)
    c = cutoff.isoformat()
    return csv, api.where(F.col("date") < c), api.where(F.col("date") >= c)


def upsert_silver_partitions(spark: SparkSession, root: str, cutoff: date = DEFAULT_CUTOFF,
                             now: datetime | None = None, job_name: str = DEFAULT_JOB_NAME,
                             run: RunFolder | None = None) -> DataFrame:
    """Build Silver from the CSV rows and the API files dated before
    `cutoff`, then upsert the later API files. Returns the final table with
    `changed` marking rows of the partitions the upsert rewrote."""
    run = run or new_run_folder(spark)
    now = resolve_now(now)
    store = DailySilver.in_run(run)
    csv, old_api, new_api = _split(spark, root, cutoff)
    initial_build(spark, csv, old_api, store, now, job_name)
    keys = upsert(spark, api_rows(new_api), store, now, job_name)
    marked = keys.withColumn("changed", F.lit(True))
    out = read_daily(spark, store).join(marked, PARTITION_KEY, "left")
    return out.select(*schemas.SILVER_COLUMNS, F.coalesce("changed", F.lit(False)).alias("changed"))


def gold_region_summary(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [spark.read.parquet(p).groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_views").cast("bigint").alias("total_views"))
        .select(F.lit(n).alias("table_name"), "region", "rows", "total_views")
        for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_gold_regions(spark: SparkSession, root: str, cutoff: date = DEFAULT_CUTOFF,
                         now: datetime | None = None, run: RunFolder | None = None) -> DataFrame:
    """Gold over the pre-upsert Silver, then the upsert, then a rebuild of
    the three analytics tables for the changed regions only."""
    run = run or new_run_folder(spark)
    now = resolve_now(now)
    store = DailySilver.in_run(run)
    csv, old_api, new_api = _split(spark, root, cutoff)
    initial_build(spark, csv, old_api, store, now, DEFAULT_JOB_NAME)
    lookup = PR.lookup_from_files(tables.category_files(spark, root), now)
    paths = PG.write_gold(PG.gold_frames(read_daily(spark, store), lookup, now), run, register=False)
    keys = upsert(spark, api_rows(new_api), store, now, DEFAULT_JOB_NAME)
    regions = keys.select("region").distinct().checkpoint(eager=True)
    changed = read_daily(spark, store).join(F.broadcast(regions), "region", "left_semi")
    for name, df in PG.gold_frames(changed, lookup, now).items():
        catalog.overwrite_partitions(df, paths[name], ("region",))
    summary = gold_region_summary(spark, paths)
    flagged = summary.join(regions.withColumn("refreshed", F.lit(True)), "region", "left")
    return flagged.select("table_name", "region", "rows", "total_views",
                          F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def backfill_silver_dates(spark: SparkSession, root: str, date_from: date = DEFAULT_BACKFILL[0],
                          date_to: date = DEFAULT_BACKFILL[1], now: datetime | None = None,
                          job_name: str = DEFAULT_JOB_NAME, run: RunFolder | None = None,
                          store: DailySilver | None = None) -> DataFrame:
    """Rebuild the Silver days from `date_from` to `date_to` (inclusive) from
    all raw input and replace only those day partitions. Without a `store`
    the current table is first built in this run's folder. Returns the
    rewritten rows; rerunning gives the same rows and no duplicates."""
    now = resolve_now(now)
    csv, api = tables.trending_csv(spark, root), tables.api_responses(spark, root)
    if store is None and run is None:
        # Nobody else knows this table, so no upsert will need staged rows.
        store = DailySilver.in_run(new_run_folder(spark))
        current = PS.prepared_observations(csv, api)
        PS.require_dates(current)
        replace_days(current, store, now, job_name)
    elif store is None:
        store = DailySilver.in_run(run)
        initial_build(spark, csv, api, store, now, job_name)
    in_range = F.col("trending_date").between(F.lit(date_from), F.lit(date_to))
    api = api.where(F.col("date").between(date_from.isoformat(), date_to.isoformat()))
    replace_days(PS.prepared_observations(csv, api).where(in_range), store, now, job_name)
    return read_daily(spark, store).where(in_range)
