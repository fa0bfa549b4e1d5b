"""Bronze -> Silver: the conformed daily observation table.

`clean_statistics` is the lazy transform (conform both sources, drop rows
without id, normalize region, fill counters, derive rates, stamp, keep the
best row per key). `build_silver` is the job around it, written as
write-audit-publish: one pass conforms, deduplicates and writes into the
run's folder while `observe` collects the input profile; one narrow scan of
the written files checks the gates; only then is the table registered. A
failed gate leaves nothing published.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.operators import conform as K
from trendhouse.operators.dedup import best_row_per_key, dedup_by_priority
from trendhouse.operators.quality import profile_counts
from trendhouse.runtime import DEFAULT_JOB_NAME, LEGACY_JOB_NAME_DEFAULT, RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables

log = logging.getLogger(__name__)

SILVER_TABLE = "silver.clean_statistics"


class SilverGateError(RuntimeError):
    """The strict build refused to publish: bad dates, negative winning views
    or repeated keys."""


def prepared_observations(csv_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """combine_sources, rows without id dropped, region normalized."""
    combined = K.conformed_observations(csv_raw, api_raw)
    return K.with_normalized_region(K.drop_unidentified(combined))


def finish_silver(rows: DataFrame, now: datetime, job_name: str) -> DataFrame:
    """Keep the best of the prepared rows per key (priority, latest snapshot,
    most views, then the other columns), with rates and audit stamps."""
    return stamp_silver(dedup_by_priority(K.fill_metrics(rows)), now, job_name)


def stamp_silver(best: DataFrame, now: datetime, job_name: str) -> DataFrame:
    """Silver rows from the best row of each key: rates and audit stamps added."""
    return K.stamp_audit(K.add_rates(best), now, job_name).select(*schemas.SILVER_COLUMNS)


def clean_statistics(csv_raw: DataFrame, api_raw: DataFrame, now: datetime | None = None,
                     job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """The Silver rows as a lazy DataFrame (no gates, no write)."""
    return finish_silver(prepared_observations(csv_raw, api_raw), resolve_now(now), job_name)


def silver_rows(spark: SparkSession, root: str, now: datetime | None = None,
                job_name: str = DEFAULT_JOB_NAME) -> DataFrame:
    """Silver rows computed from the raw tables under `root`."""
    return clean_statistics(tables.trending_csv(spark, root), tables.api_responses(spark, root), now, job_name)


@dataclass
class GateCounts:
    rows: int
    null_video_id: int
    null_trending_date: int
    negative_views: int
    repeated_keys: int

    @property
    def failures(self) -> list[str]:
        out = []
        if self.null_video_id:
            out.append(f"{self.null_video_id} rows without video_id")
        if self.null_trending_date:
            out.append(f"{self.null_trending_date} rows with an id but no valid trending_date")
        if self.negative_views:
            out.append(f"{self.negative_views} winning rows with negative views")
        if self.repeated_keys:
            out.append(f"{self.repeated_keys} repeated keys")
        return out


def audit_silver(written: DataFrame) -> GateCounts:
    """One aggregate over the written key and views columns.

    A NULL trending date survives deduplication as its own key, so a NULL
    date in the output means a row with an id had no valid date before it.
    """
    key = F.struct(*schemas.OBSERVATION_KEY)
    r = written.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("video_id").isNull()).alias("null_video_id"),
        F.count_if(F.col("trending_date").isNull()).alias("null_trending_date"),
        F.count_if(F.col("views") < 0).alias("negative_views"),
        F.count_distinct(key).alias("keys"),
    ).first()
    return GateCounts(r["rows"], r["null_video_id"], r["null_trending_date"], r["negative_views"], r["rows"] - r["keys"])


def require_dates(rows: DataFrame) -> None:
    """The date gate before anything is written: an id without a valid date aborts."""
    if not rows.where(F.col("trending_date").isNull()).isEmpty():
        raise SilverGateError("rows with an id but no valid trending_date")


def build_silver_table(csv_raw: DataFrame, api_raw: DataFrame, run: RunFolder, now: datetime | None = None,
                       job_name: str = DEFAULT_JOB_NAME, table: str | None = SILVER_TABLE,
                       partition_by: tuple[str, ...] = ("region",), erased: DataFrame | None = None) -> tuple[str, dict]:
    """Write, audit and publish Silver; returns (path, observed counts).

    Videos whose ids are in `erased` stay out."""
    spark = csv_raw.sparkSession
    now = resolve_now(now)
    require_dates(prepared_observations(csv_raw, api_raw))
    combined = K.conformed_observations(csv_raw, api_raw)
    profile = Observation("silver_input_profile")
    combined = combined.observe(profile, *profile_counts())
    rows = K.with_normalized_region(K.drop_unidentified(combined))
    silver = finish_silver(rows, now, job_name)
    if erased is not None:
        silver = silver.join(erased, "video_id", "left_anti").select(silver.columns)
    path = run.path("silver", "clean_statistics")
    catalog.write_partitioned(silver, path, partition_by)
    observed = profile.get
    for name in ("null_video_id", "null_title", "null_channel_title", "null_views", "negative_views"):
        if observed.get(name):
            log.warning("raw input: %s = %s", name, observed[name])
    counts = audit_silver(spark.read.parquet(path).select(*schemas.OBSERVATION_KEY, "views"))
    if counts.failures:
        raise SilverGateError("; ".join(counts.failures))
    if table:
        catalog.publish_table(spark, table, path, run.path("catalog"))
    observed = dict(observed)
    observed["written"] = counts.rows
    return path, observed


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*schemas.SILVER_COLUMNS)


def build_silver(spark: SparkSession, root: str, now: datetime | None = None,
                 job_name: str = DEFAULT_JOB_NAME, run: RunFolder | None = None,
                 erased: DataFrame | None = None) -> DataFrame:
    """Strict two-source build: write, gate and register Silver, and return it.

    `erased` may name videos to keep out, such as the table silver.removed_videos."""
    run = run or new_run_folder(spark)
    path, _ = build_silver_table(tables.trending_csv(spark, root), tables.api_responses(spark, root),
                                 run, now, job_name, erased=erased)
    return read_silver(spark, path)


# ---------------------------------------------------------------- legacy build

LEGACY_REGIONS = ("ca", "gb", "us", "in")
LEGACY_JOB_NAME = LEGACY_JOB_NAME_DEFAULT


def lenient_csv_observations(csv_raw: DataFrame, regions: tuple[str, ...] = LEGACY_REGIONS) -> DataFrame:
    """Conformed CSV rows with an id, of the listed regions only."""
    src = catalog.scan_regions(csv_raw, regions)
    return K.with_normalized_region(K.drop_unidentified(K.conform_csv(src, date_rule="mixed")))


def lenient_api_observations(api_raw: DataFrame, now: datetime, regions: tuple[str, ...] = LEGACY_REGIONS) -> DataFrame:
    """Conformed API rows with an id, of the listed regions only, dated by the run day."""
    src = catalog.scan_regions(api_raw, regions)
    return K.with_normalized_region(K.drop_unidentified(K.conform_api(src, keep_media=True, as_of=now)))


def lenient_csv_rows(csv_raw: DataFrame, now: datetime | None = None, job_name: str = LEGACY_JOB_NAME,
                     regions: tuple[str, ...] = LEGACY_REGIONS) -> DataFrame:
    """Legacy one-source rows over CSV: listed regions only (raw value, so
    the filter is pushed to the scan), mixed date rule, most views wins."""
    now = resolve_now(now)
    rows = lenient_csv_observations(csv_raw, regions)
    filled = K.stamp_audit(K.add_rates(K.fill_metrics(rows)), now, job_name)
    return best_row_per_key(filled, schemas.OBSERVATION_KEY, ["views"]).select(*schemas.SILVER_COLUMNS)


def lenient_api_rows(api_raw: DataFrame, now: datetime | None = None, job_name: str = LEGACY_JOB_NAME,
                     regions: tuple[str, ...] = LEGACY_REGIONS) -> DataFrame:
    """Legacy one-source rows over API envelopes: tags and thumbnail kept,
    every row dated by the run day; most views, then latest snapshot wins."""
    now = resolve_now(now)
    rows = lenient_api_observations(api_raw, now, regions)
    filled = K.stamp_audit(K.add_rates(K.fill_metrics(rows)), now, job_name)
    best = best_row_per_key(filled, schemas.OBSERVATION_KEY, ["views", "snapshot_at"])
    return best.select(*schemas.SILVER_COLUMNS)


def publish_lenient(observations: DataFrame, rows: DataFrame, run: RunFolder, name: str) -> DataFrame:
    """Write the legacy output unless it is empty (warning-only profile).

    `rows` are the deduplicated `observations`, so one is empty if the other
    is; the latter tell it without a shuffle."""
    spark = rows.sparkSession
    if observations.isEmpty():
        log.warning("%s: no rows; nothing written", name)
        return spark.createDataFrame([], rows.schema)
    path = run.path("silver", name)
    profile = Observation(f"{name}_profile")
    catalog.write_partitioned(rows.observe(profile, *profile_counts(after_fill=True)), path)
    counts = profile.get
    for k in ("null_video_id", "null_title", "null_channel_title", "negative_views"):
        if counts.get(k):
            log.warning("%s output: %s = %s", name, k, counts[k])
    return read_silver(spark, path)


def build_silver_lenient_csv(spark: SparkSession, root: str, now: datetime | None = None,
                             job_name: str = LEGACY_JOB_NAME, regions: tuple[str, ...] = LEGACY_REGIONS,
                             run: RunFolder | None = None) -> DataFrame:
    run = run or new_run_folder(spark)
    raw = tables.trending_csv(spark, root)
    return publish_lenient(lenient_csv_observations(raw, regions), lenient_csv_rows(raw, now, job_name, regions), run, "clean_statistics_legacy_csv")


def build_silver_lenient_api(spark: SparkSession, root: str, now: datetime | None = None,
                             job_name: str = LEGACY_JOB_NAME, regions: tuple[str, ...] = LEGACY_REGIONS,
                             run: RunFolder | None = None) -> DataFrame:
    run = run or new_run_folder(spark)
    raw, now = tables.api_responses(spark, root), resolve_now(now)
    return publish_lenient(lenient_api_observations(raw, now, regions), lenient_api_rows(raw, now, job_name, regions), run, "clean_statistics_legacy_api")
