"""Column expressions for pageview lines, dump file names and plain text.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is an optional minus sign followed by ASCII digits and nothing else.
# \A and \z anchor at the true ends: Java's $ would also match before a
# trailing carriage return.
COUNT_PATTERN = r"\A-?[0-9]+\z"

# Hourly dump names carry the dump date and hour: pageviews-YYYYMMDD-HH....gz
HOURLY_NAME_PATTERN = r"\Apageviews-([0-9]{8})-([0-9]{2})[^/]*\.gz\z"
# Daily per-article dumps: pageviews-YYYYMMDD-user
DAILY_NAME_PATTERN = r"\Apageviews-([0-9]{8})-user\z"
# The producer only needs a date and a third dash-separated part for the hour.
PRODUCER_NAME_PATTERN = r"\Apageviews-([0-9]{8})-([^-]*)"

# Java's Unicode-aware white space: the no-break space splits words too.
WORD_PATTERN = r"(?U)\S+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split at every single space, keeping empty fields (``a  b`` has three)."""
    return F.split(col_of(line), " ", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field, null when the line is too short."""
    return F.get(fields, index)


def parse_count(text: Column) -> Column:
    """A view count, or null for anything that is not an integer."""
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(col_of(value).cast("string"))


def hourly_dump_hour(file_name: Column | str) -> Column:
    """The dump hour (UTC) named by an hourly dump file, or null."""
    name = col_of(file_name)
    day = F.regexp_extract(name, HOURLY_NAME_PATTERN, 1)
    hour = F.regexp_extract(name, HOURLY_NAME_PATTERN, 2)
    return F.when(name.rlike(HOURLY_NAME_PATTERN),
                  F.try_to_timestamp(F.concat(day, hour, F.lit(" +00")), F.lit("yyyyMMddHH x")))


def daily_dump_day(file_name: Column | str) -> Column:
    """The day named by a daily dump file, or null."""
    name = col_of(file_name)
    day = F.regexp_extract(name, DAILY_NAME_PATTERN, 1)
    return F.when(name.rlike(DAILY_NAME_PATTERN),
                  F.try_to_date(day, "yyyyMMdd"))


def message_event_time(date_text: Column, hour_text: Column) -> Column:
    """UTC time of a message's dump: ``YYYY-MM-DD`` plus a two-digit hour."""
    ok = date_text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & hour_text.rlike(r"\A[0-9]{2}\z")
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", date_text, hour_text, F.lit("+00")),
                                         F.lit("yyyy-MM-dd HH x")))


def words(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, case and punctuation kept."""
    return F.regexp_extract_all(col_of(text), F.lit(WORD_PATTERN), 0)
