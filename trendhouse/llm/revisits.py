"""Give not-modified captures of a web archive the response that they stand for.

A crawler that asks for a page again may get "not modified" (status 304)
without a body. Such a revisit is resolved to the latest earlier full response
for the same canonical address, if the validators of both agree. The headers
that a 304 response may update replace the stored ones.

The search runs within one address and day, and across the days of an address
on one summary row per day. An address with very many captures is thus spread
over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Headers that a not-modified response sends for the stored one to take over (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

URL_PARTS = r"(?i)^\s*(?:(https?)://)?(?:[^/@?#]*@)?([^/:?#]*)(?::(\d*))?([^?#]*)(\?[^#]*)?"


def canonical_url(url: Column | str) -> Column:
    """One spelling per page: no scheme, user, `www.`, default port, fragment or closing slash; parameters sorted."""
    url = F.col(url) if isinstance(url, str) else url

    def part(i: int) -> Column:
        return F.regexp_extract(url, URL_PARTS, i)

    host = F.regexp_replace(F.lower(part(2)), r"^www\d*\.|\.$", "")
    port = F.when(part(3).isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), part(3)))
    path = F.regexp_replace(part(4), r"/+$", "")
    parameters = F.array_join(F.array_sort(F.filter(F.split(F.regexp_replace(part(5), r"^\?", ""), "&"), lambda p: p != "")), "&")
    return F.concat(host, port, path, F.when(parameters != "", F.concat(F.lit("?"), parameters)).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case; of repeated names the last counts. Null: no headers."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    named = F.transform(entries, lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, i: ~F.exists(F.slice(named, i + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per revisit: record_id, url, captured_at, outcome, original_id, headers and body.

    `captures` has record_id (unique), url, captured_at (timestamp), status
    (int), headers (map of strings) and body; other columns are ignored.
    Status 304 marks revisits, and 200 with a body full responses. The outcome
    is "resolved", "no_earlier_response", or "changed" if an ETag, or else a
    Last-Modified date, is present in both records and differs; only resolved
    revisits get a body and merged headers. Of responses at one instant the
    largest record_id counts as the latest, and a revisit at that instant
    comes after them. Captures without a url or time resolve to nothing;
    repeated revisits give repeated rows, repeated responses count once.
    """
    light = captures.select(
        "record_id", "url", "captured_at", canonical_url("url").alias("page"), F.to_date("captured_at").alias("day"),
        (F.col("status") == 304).alias("is_revisit"), ((F.col("status") == 200) & F.col("body").isNotNull()).alias("is_response"),
        _lower_keys(F.col("headers")).alias("headers")).where("is_revisit OR is_response")
    response = F.when(F.col("is_response") & F.col("captured_at").isNotNull(), F.struct(
        "captured_at", "record_id", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")))

    within_day = W.partitionBy("page", "day").orderBy("captured_at", "is_revisit", "record_id").rowsBetween(W.unboundedPreceding, 0)
    earlier_days = W.partitionBy("page").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = (light.groupBy("page", "day").agg(F.max(response).alias("newest"))
            .select("page", "day", F.last("newest", ignorenulls=True).over(earlier_days).alias("carried")))
    revisits = (light.withColumn("same_day", F.last(response, ignorenulls=True).over(within_day)).where("is_revisit")
                .join(days, ["page", "day"], "left")
                .withColumn("original", F.when(F.col("captured_at").isNotNull(), F.coalesce("same_day", "carried"))))

    def differs(header: str, stored: str) -> Column:
        return F.col("headers")[header] != F.col("original")[stored]

    changed = F.coalesce(differs("etag", "etag"), differs("last-modified", "modified"), F.lit(False))
    outcome = F.when(F.col("original").isNull(), "no_earlier_response").when(changed, "changed").otherwise("resolved")
    judged = revisits.select("record_id", "url", "captured_at", outcome.alias("outcome"), F.col("original.record_id").alias("original_id"),
                             F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS)).alias("updates"))
    stored = (captures.where("status = 200 AND body IS NOT NULL")
              .select(F.col("record_id").alias("stored_id"), _lower_keys(F.col("headers")).alias("stored_headers"), "body")
              .dropDuplicates(["stored_id"]))
    resolved = F.col("outcome") == "resolved"
    merged = F.map_concat(F.map_filter("stored_headers", lambda name, _: ~F.map_contains_key("updates", name)), "updates")
    return (judged.join(stored, resolved & (F.col("original_id") == F.col("stored_id")), "left")
            .select("record_id", "url", "captured_at", "outcome", "original_id", F.when(resolved, merged).alias("headers"), "body"))
