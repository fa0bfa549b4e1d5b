"""Jobs over conformed raw rows: the conform steps themselves, the two
deduplication policies, and the audits that explain what the strict build
keeps, drops or would refuse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.operators import audit as AU
from trendhouse.operators import conform as K
from trendhouse.operators import dedup as D
from trendhouse.operators.quality import profile_counts
from trendhouse.plans import silver as PS
from trendhouse.runtime import LEGACY_JOB_NAME_DEFAULT, RunFolder, new_run_folder, resolve_now
from trendhouse.sources import catalog, tables


def conform_csv(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV rows cast to the 17 observation columns; nothing dropped."""
    return K.conform_csv(tables.trending_csv(spark, root))


def conform_api(spark: SparkSession, root: str) -> DataFrame:
    """One conformed row per API item (current mapping), with snapshot_at."""
    return K.conform_api(tables.api_responses(spark, root))


def conform_api_legacy(spark: SparkSession, root: str, now: datetime | None = None,
                       as_of: datetime | None = None) -> DataFrame:
    """Legacy API mapping: tags and thumbnail kept, every row dated `as_of`
    (the UTC date of `now` by default)."""
    as_of = as_of or resolve_now(now)
    return K.conform_api(tables.api_responses(spark, root), keep_media=True, as_of=as_of)


def combined(spark: SparkSession, root: str) -> DataFrame:
    return K.conformed_observations(tables.trending_csv(spark, root), tables.api_responses(spark, root))


def prepared(spark: SparkSession, root: str) -> DataFrame:
    return PS.prepared_observations(tables.trending_csv(spark, root), tables.api_responses(spark, root))


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    """All conformed CSV and API rows with their source priority."""
    return combined(spark, root)


def dedup_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """One whole row per key: API over CSV, latest snapshot, most views."""
    return D.dedup_by_priority(prepared(spark, root))


def dedup_latest(spark: SparkSession, root: str) -> DataFrame:
    """Legacy policy: latest snapshot, most views, then source priority."""
    return D.dedup_latest(prepared(spark, root))


def stage_counts(spark: SparkSession, root: str, now: datetime | None = None) -> DataFrame:
    """Row counts at each stage of the strict build."""
    csv = tables.trending_csv(spark, root)
    api = tables.api_responses(spark, root)
    c = csv.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("video_id").isNotNull()).alias("with_id")).first()
    items = F.coalesce(F.size("items"), F.lit(0))
    with_id_items = F.coalesce(F.size(F.filter("items", lambda x: x["id"].isNotNull())), F.lit(0))
    a = api.agg(F.count(F.lit(1)).alias("n"), F.sum(items).alias("items"), F.sum(with_id_items).alias("with_id")).first()
    written = PS.clean_statistics(csv, api, now).count()
    api_items = int(a["items"] or 0)
    with_id = int(c["with_id"]) + int(a["with_id"] or 0)
    rows = [("csv_read", int(c["n"])), ("api_envelopes", int(a["n"])), ("api_items", api_items),
            ("combined", int(c["n"]) + api_items), ("with_id", with_id),
            ("duplicates_removed", with_id - written), ("written", written)]
    return spark.createDataFrame(rows, "stage string, rows bigint")


def profile_input(spark: SparkSession, root: str) -> DataFrame:
    """NULL and negative counts over all raw rows before cleaning."""
    return combined(spark, root).agg(*profile_counts())


def profile_output(spark: SparkSession, root: str, now: datetime | None = None,
                   job_name: str = LEGACY_JOB_NAME_DEFAULT, regions: tuple[str, ...] = PS.LEGACY_REGIONS) -> DataFrame:
    """The legacy output profile: counts after dedup and whether the write
    would be skipped (no rows)."""
    rows = PS.lenient_csv_rows(tables.trending_csv(spark, root), now, job_name, regions)
    return rows.agg(*profile_counts()).withColumn("skipped_write", F.col("rows") == 0)


def audit_rows(spark: SparkSession, root: str) -> DataFrame:
    return AU.raw_audit_rows(tables.trending_csv(spark, root), tables.api_responses(spark, root))


def date_gate_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows with an id but no valid trending date (would abort the strict build)."""
    return AU.date_gate_violations(audit_rows(spark, root))


def invariant_violations(spark: SparkSession, root: str) -> DataFrame:
    """Final invariant breaches after priority dedup."""
    return AU.invariant_violations(D.dedup_by_priority(prepared(spark, root)))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once among conformed raw rows."""
    return AU.duplicate_keys(prepared(spark, root))


def parse_trending_dates(spark: SparkSession, root: str) -> DataFrame:
    """How each distinct raw trending date text parses."""
    return AU.parse_trending_dates(tables.trending_csv(spark, root))


def envelope_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return AU.envelope_count_mismatch(tables.api_responses(spark, root))


def payload_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    return AU.payload_roundtrip(tables.api_responses(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str, run: RunFolder | None = None) -> DataFrame:
    """Write quarantined rows (with a reason) to their own table and the
    accepted rows onward; return the quarantine."""
    run = run or new_run_folder(spark)
    accepted, quarantined = AU.split_quarantine(audit_rows(spark, root))
    q_path = run.path("quarantine", "bad_rows")
    quarantined.write.mode("errorifexists").parquet(q_path)
    keep = schemas.OBSERVATION_COLUMNS + ["snapshot_at", "source_priority"]
    catalog.write_partitioned(K.with_normalized_region(accepted.select(*keep)), run.path("quarantine", "accepted"))
    return spark.read.parquet(q_path)


def source_overlap_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """CSV versus API views for keys both sources report."""
    return AU.source_overlap(prepared(spark, root))


def region_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Winners per source for every region and day of the span."""
    return AU.region_day_coverage(D.dedup_by_priority(prepared(spark, root)))
