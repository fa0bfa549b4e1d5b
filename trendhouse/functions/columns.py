"""Column expressions used across the jobs.

Every function takes and returns a `Column`; nothing here triggers work.
Casts are lenient by design: malformed raw text becomes NULL instead of
failing a whole job, and the quality gates report the NULLs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts accepted as booleans (compared lower-cased, spaces trimmed).
TRUE_TEXTS = ["true", "t", "yes", "y", "1"]
FALSE_TEXTS = ["false", "f", "no", "n", "0"]

COMPACT_DATE_PATTERN = r"\A\d{2}\.\d{2}\.\d{2}\z"
ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"
FULL_TIME_PATTERN = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"
INTEGER_TEXT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_region(c: Column | str) -> Column:
    """Trim spaces and lower-case a region code."""
    return F.lower(F.trim(_c(c)))


def lenient_long(c: Column | str) -> Column:
    """Text to a 64-bit integer: optional sign and digits only, else NULL.

    Surrounding white space is ignored; decimals, `N/A`, empty text and
    out-of-range numbers give NULL.
    """
    digits = F.regexp_extract(_c(c), INTEGER_TEXT_PATTERN, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def lenient_bool(c: Column | str) -> Column:
    """Text to boolean for the usual spellings (true/false, t/f, yes/no, y/n, 1/0)."""
    t = F.lower(F.trim(_c(c)))
    return F.when(t.isin(TRUE_TEXTS), F.lit(True)).when(t.isin(FALSE_TEXTS), F.lit(False))


def parse_compact_date(c: Column | str) -> Column:
    """`yy.dd.MM` (year, day, month) to a date in 20yy; invalid text gives NULL."""
    s = _c(c)
    iso = F.concat(F.lit("20"), F.substring(s, 1, 2), F.lit("-"),
                   F.substring(s, 7, 2), F.lit("-"), F.substring(s, 4, 2))
    return F.when(s.rlike(COMPACT_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_iso_date(c: Column | str) -> Column:
    """`yyyy-MM-dd` to a date; anything else gives NULL."""
    s = _c(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def parse_mixed_date(c: Column | str) -> Column:
    """The compact rule for `dd.dd.dd` text, the ISO rule otherwise."""
    s = _c(c)
    return F.when(s.rlike(COMPACT_DATE_PATTERN), parse_compact_date(s)).otherwise(parse_iso_date(s))


def parse_utc(c: Column | str) -> Column:
    """Text or timestamp to an instant; text without a zone is read as UTC
    (the session time zone), text without a full date and time gives NULL."""
    text = _c(c).cast("string")
    return F.when(text.rlike(FULL_TIME_PATTERN), F.try_to_timestamp(text))


def run_date(now: datetime) -> Column:
    """The UTC calendar date of the run instant."""
    return F.to_date(F.lit(now.strftime("%Y-%m-%d")))


def timestamp_literal(ts: datetime) -> Column:
    """A TIMESTAMP literal for an aware datetime; the instant does not depend
    on the session time zone."""
    return F.lit(ts).cast("timestamp")


def join_tags(c: Column | str) -> Column:
    """Tag array to `a, b` text, skipping NULL elements; a NULL array gives ``""``."""
    return F.concat_ws(", ", _c(c))


def fill_zero(c: Column | str) -> Column:
    return F.coalesce(_c(c), F.lit(0).cast("bigint"))


def _pct(numerator: Column, views: Column) -> Column:
    return F.when(views > 0, F.round(F.try_divide(numerator, views.cast("double")) * 100, 4)).otherwise(F.lit(0.0))


def like_ratio(likes: Column | str, views: Column | str) -> Column:
    """likes / views * 100 rounded to 4 places (half away from zero); 0.0 without views."""
    return _pct(_c(likes).cast("double"), _c(views))


def engagement_rate(likes: Column | str, dislikes: Column | str,
                    comments: Column | str, views: Column | str) -> Column:
    """(likes + dislikes + comments) / views * 100 rounded to 4 places; 0.0 without views."""
    total = _c(likes).cast("double") + _c(dislikes).cast("double") + _c(comments).cast("double")
    return _pct(total, _c(views))


def exact_rate_mean(c: Column | str) -> Column:
    """Mean of rates that carry four decimals, computed on integers so the
    result does not depend on summation order or partitioning."""
    scaled = F.round(_c(c) * 10000).cast("decimal(28,0)")
    return F.try_divide(F.sum(scaled).cast("double"), F.count(scaled).cast("double")) / 10000


def path_segment_value(path: Column | str, key: str) -> Column:
    """Value of the first path segment starting `key=`, NULL when absent."""
    p = _c(path)
    pattern = f"(^|/){key}=([^/]*)"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 2))


def region_from_path(path: Column | str) -> Column:
    """Region of a landed file: the first `region=` segment, lower-cased and
    trimmed, or ``"unknown"``."""
    return F.coalesce(normalize_region(path_segment_value(path, "region")), F.lit("unknown"))


def date_from_path(path: Column | str) -> Column:
    """The date of a `date=yyyy-MM-dd` segment, else NULL."""
    v = path_segment_value(path, "date")
    return parse_iso_date(v)


def hour_from_path(path: Column | str) -> Column:
    """The two-digit text of an `hour=HH` segment, else NULL."""
    v = path_segment_value(path, "hour")
    return F.when(v.rlike(r"^\d{2}$"), v)


def encode_object_key(c: Column | str) -> Column:
    """Percent-encode a key the way storage event notifications deliver it:
    unreserved characters and `/` stay, spaces become `+`, every other byte
    becomes `%XX` (UTF-8, upper-case hex)."""
    e = F.url_encode(_c(c))
    e = F.replace(e, F.lit("%2F"), F.lit("/"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("*"), F.lit("%2A"))


def decode_object_key(c: Column | str) -> Column:
    """URL-decode an object key (`+` is a space); malformed escapes give NULL."""
    return F.try_url_decode(_c(c))


def week_start(c: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.to_date(F.date_trunc("week", _c(c)))


def normalize_tag(c: Column | str) -> Column:
    """Trim and lower-case one tag."""
    return F.lower(F.trim(_c(c)))


def csv_tag_array(c: Column | str) -> Column:
    """Split a CSV tag field `"a"|"b c"` into trimmed, unquoted parts;
    `[none]` means no tags."""
    s = _c(c)
    parts = F.split(s, r"\|")
    cleaned = F.transform(parts, lambda p: F.regexp_replace(F.trim(p), r'^"(.*)"$', "$1"))
    return F.when(s.isNull() | (F.trim(s) == "[none]"), F.array().cast("array<string>")).otherwise(cleaned)


def ingestion_keys(ts: Column | str) -> tuple[Column, Column, Column]:
    """UTC date, two-digit hour and run id (`yyyyMMdd_HHmmss`) of an instant."""
    t = _c(ts)
    return (F.date_format(t, "yyyy-MM-dd"), F.date_format(t, "HH"), F.date_format(t, "yyyyMMdd_HHmmss"))
