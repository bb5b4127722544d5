"""Text expressions for trimming, tokenization, and strict parsing of ids, dates and timestamps.

Whitespace means any character up to and including U+0020. The parsers return null for input that does
not exactly match the expected format and never fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    substring,
    when,
)

_WHITESPACE = "".join(map(chr, range(0x21)))
_SEPARATORS = r"[,\x00-\x20]+"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_INSTANT = rf"\A{_DATE}T{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE})\z"
_EMAIL = r"\A[^@\x00-\x20]++@(?=[^@\x00-\x20]++\z)[^@]+?\.[^@]"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` would leave tabs and line breaks."""
    return btrim(text, lit(_WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparing address components and emails."""
    return lower(trim(text))


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return coalesce(text.rlike(r"[^\x00-\x20]"), lit(False))


def word_sequence(text: Column | str) -> Column:
    """Return the lowercased words joined by single spaces, treating commas and whitespace as delimiters."""
    return F.trim(regexp_replace(lower(text), _SEPARATORS, " "))


def ngrams(text: Column | str, size: int) -> Column:
    """Extract all character n-grams of ``size`` code points, in order, in a single pass."""
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1)


def parse_id(text: Column, *, signed: bool = False) -> Column:
    """Parse a string of digits that fits in a bigint, allowing a leading minus if ``signed``."""
    return when(
        text.rlike(r"\A-?\d+\z" if signed else r"\A\d+\z"), text.try_cast("bigint")
    )


def parse_date(text: Column) -> Column:
    """Parse a valid date in YYYY-MM-DD format."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a valid YYYY-MM-DDThh:mm:ss timestamp with optional fractional seconds, followed by Z or an offset.

    The offset is applied manually because RFC 3339 allows up to 23:59, while Spark's cast is limited to 18:00.
    """
    local_timestamp = overlay(text, lit("Z"), length(text) - 5, 6).try_cast("timestamp")
    utc_timestamp = local_timestamp - substring(text, -6, 6).try_cast(
        "interval hour to minute"
    )
    return when(
        text.rlike(_INSTANT),
        when(text.endswith("Z"), text.try_cast("timestamp")).otherwise(utc_timestamp),
    )


def is_email(text: Column) -> Column:
    """Check email format: no whitespace, exactly one '@', a non-empty local part and an interior dot in the domain."""
    return text.rlike(_EMAIL)
