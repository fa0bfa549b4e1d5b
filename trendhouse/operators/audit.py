"""Audits of raw and conformed rows: gates, duplicates, overlaps, coverage.

Each audit is one or two aggregates over the rows it inspects; results that
are a handful of numbers are spread into rows with `inline` rather than
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendhouse import schemas
from trendhouse.functions import columns as C
from trendhouse.operators import conform as K

KEY = schemas.OBSERVATION_KEY


def invariant_violations(deduped: DataFrame) -> DataFrame:
    """Breaches of the strict build's final invariants, in checking order:
    NULL id, NULL date, negative views and keys occurring more than once."""
    counts = deduped.agg(
        F.count_if(F.col("video_id").isNull()).alias("null_video_id"),
        F.count_if(F.col("trending_date").isNull()).alias("null_trending_date"),
        F.count_if(F.col("views") < 0).alias("negative_views"),
    ).select(F.inline(F.array(
        *[F.struct(F.lit(n).alias("invariant"), F.col(n).alias("count"), F.lit(i).alias("o"))
          for i, n in enumerate(["null_video_id", "null_trending_date", "negative_views"])])))
    dup = (deduped.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
           .agg(F.count_if(F.col("n") > 1).alias("count"))
           .select(F.lit("duplicate_keys").alias("invariant"), "count", F.lit(3).alias("o")))
    return (counts.unionByName(dup)
            .select("invariant", F.col("count").cast("bigint").alias("count"), (F.col("count") > 0).alias("fatal")))


def duplicate_keys(prepared: DataFrame) -> DataFrame:
    """Observation keys seen more than once, with per-source counts and the
    number of distinct view values."""
    g = prepared.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(F.col("source_priority") == K.CSV_PRIORITY).alias("csv_rows"),
        F.count_if(F.col("source_priority") == K.API_PRIORITY).alias("api_rows"),
        F.count_distinct("views").alias("distinct_views"),
    )
    return g.where(F.col("occurrences") > 1)


def parse_trending_dates(csv_raw: DataFrame) -> DataFrame:
    """Each distinct raw date text, how often it occurs and how it parses
    under the compact and the mixed rule."""
    g = csv_raw.groupBy(F.col("trending_date").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return g.select("raw", "rows", C.parse_compact_date("raw").alias("compact"),
                    C.parse_mixed_date("raw").alias("mixed"))


def envelope_count_mismatch(api_raw: DataFrame) -> DataFrame:
    """Envelopes whose stamped count, region or time disagree with content
    or path."""
    md = F.col("_pipeline_metadata")
    items = F.coalesce(F.size("items"), F.lit(0)).cast("int")
    ts = C.parse_utc(md["ingestion_timestamp"])
    date_s, hour_s, _ = C.ingestion_keys(ts)
    region_ok = F.coalesce(md["region"] == F.col("region"), F.lit(False))
    time_ok = F.coalesce((date_s == F.col("date")) & (hour_s == F.col("hour")), F.lit(False))
    out = api_raw.select("file_path", items.alias("items"), md["video_count"].alias("video_count"),
                         region_ok.alias("region_ok"), time_ok.alias("time_ok"))
    count_ok = F.coalesce(F.col("video_count") == F.col("items"), F.lit(False))
    return out.where(~count_ok | ~F.col("region_ok") | ~F.col("time_ok"))


def payload_roundtrip(api_raw: DataFrame) -> DataFrame:
    """Each envelope as JSON text (non-ASCII kept as characters) and whether
    parsing it back with the declared schema gives the same value."""
    body = F.struct("items", "_pipeline_metadata")
    schema = api_raw.select(body.alias("b")).schema["b"].dataType
    payload = F.to_json(body)
    back = F.from_json(payload, schema)
    return api_raw.select("file_path", payload.alias("payload"),
                          F.coalesce(back.eqNullSafe(body), F.lit(False)).alias("same"))


def raw_audit_rows(csv_raw: DataFrame, api_raw: DataFrame) -> DataFrame:
    """combine_sources plus the raw text needed to explain a rejection:
    `source`, `raw_region`, `raw_date`, `raw_views` and `bad_counter` (a
    counter present as text that is not an integer)."""
    def bad(raw: Column) -> Column:
        return raw.isNotNull() & C.lenient_long(raw).isNull()

    csv = K.conform_csv(csv_raw, extra={
        "source": F.lit("csv"), "raw_region": F.col("region"), "raw_date": F.col("trending_date"),
        "raw_views": F.col("views"),
        "bad_counter": bad(F.col("views")) | bad(F.col("likes")) | bad(F.col("dislikes")) | bad(F.col("comment_count")),
    })
    api = K.conform_api(
        api_raw,
        extra={"source": F.lit("api"), "raw_region": F.col("region"), "raw_date": F.col("date")},
        item_extra={
            "raw_views": lambda it: it["statistics"]["viewCount"],
            "bad_counter": lambda it: (bad(it["statistics"]["viewCount"]) | bad(it["statistics"]["likeCount"])
                                       | bad(it["statistics"]["commentCount"])),
        })
    return K.combine_sources(csv, api)


def date_gate_violations(audit_rows: DataFrame) -> DataFrame:
    """Rows with an id but no valid trending date."""
    return (audit_rows.where(F.col("video_id").isNotNull() & F.col("trending_date").isNull())
            .select("source", "video_id", F.col("raw_region").alias("region"), "raw_date"))


def quarantine_reason(audit_rows: DataFrame) -> Column:
    return (F.when(F.col("video_id").isNull(), F.lit("null_video_id"))
            .when(F.col("trending_date").isNull(), F.lit("bad_trending_date"))
            .when(F.col("bad_counter"), F.lit("bad_counter"))
            .when(F.col("views") < 0, F.lit("negative_views")))


def split_quarantine(audit_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a reason)."""
    tagged = audit_rows.withColumn("reason", quarantine_reason(audit_rows))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull()).select(
        "source", "video_id", F.col("raw_region").alias("region"), "reason", "raw_views")
    return accepted, quarantined


def source_overlap(prepared: DataFrame) -> DataFrame:
    """Keys present in both sources: greatest CSV views, the API views of
    the latest snapshot (most views among ties) and their difference."""
    is_csv = F.col("source_priority") == K.CSV_PRIORITY
    is_api = F.col("source_priority") == K.API_PRIORITY
    latest = F.max(F.when(is_api & F.col("views").isNotNull(),
                          F.struct(F.col("snapshot_at").isNotNull().alias("dated"), "snapshot_at", "views")))
    g = prepared.groupBy(*KEY).agg(
        F.count_if(is_csv).alias("n_csv"), F.count_if(is_api).alias("n_api"),
        F.max(F.when(is_csv, F.col("views"))).alias("csv_views"),
        latest.alias("latest"),
    )
    return (g.where((F.col("n_csv") > 0) & (F.col("n_api") > 0))
            .select(*KEY, "csv_views", F.col("latest.views").alias("api_views"))
            .withColumn("diff", F.col("api_views") - F.col("csv_views")))


def region_day_coverage(deduped: DataFrame) -> DataFrame:
    """Every region and every day of the whole span, with the winners each
    source contributed; days without data are marked missing."""
    dated = deduped.where(F.col("trending_date").isNotNull())
    span = dated.agg(F.min("trending_date").alias("lo"), F.max("trending_date").alias("hi")).first()
    counts = dated.groupBy("region", "trending_date").agg(
        F.count_if(F.col("source_priority") == K.CSV_PRIORITY).alias("csv_rows"),
        F.count_if(F.col("source_priority") == K.API_PRIORITY).alias("api_rows"),
    )
    if span["lo"] is None:
        return counts.select("region", "trending_date", "csv_rows", "api_rows",
                             (F.col("csv_rows") + F.col("api_rows")).alias("total"), F.lit(False).alias("missing"))
    days = (dated.select("region").distinct()
            .select("region", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))).alias("trending_date")))
    full = days.join(counts, ["region", "trending_date"], "left")
    csv_rows = F.coalesce("csv_rows", F.lit(0)).cast("bigint")
    api_rows = F.coalesce("api_rows", F.lit(0)).cast("bigint")
    return full.select("region", "trending_date", csv_rows.alias("csv_rows"), api_rows.alias("api_rows"),
                       (csv_rows + api_rows).alias("total"), ((csv_rows + api_rows) == 0).alias("missing"))
