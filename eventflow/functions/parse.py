"""Column expressions that turn the raw text of the feeds into typed values.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none needs a Python UDF.  Each returns
null for unusable input instead of raising, so callers can quarantine rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a feed time text: yyyy-MM-dd HH:mm:ss, two-digit fields.
# \A and \z anchor at the true ends of the text (a "$" would also accept a
# trailing line break).
TIME_TEXT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A decimal integer: optional minus sign and ASCII digits, nothing else.
INT_TEXT_PATTERN = r"\A-?[0-9]+\z"

TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_utc_timestamp(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC, or null.

    Only texts with exactly that layout and naming a real calendar time are
    accepted: ``2026-3-5 7:04:01``, ISO ``T...Z`` texts, ``0000-00-00
    00:00:00``, February 30th and second 60 all give null.  The result does
    not depend on the session time zone.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).try_cast("int")

    secs = part(18, 2)
    stamp = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2),
                                 part(12, 2), part(15, 2), secs, F.lit("UTC"))
    return F.when(t.rlike(TIME_TEXT_PATTERN) & (secs < 60), stamp)


def strict_int(text: Column | str) -> Column:
    """Decimal integer text within INT range as INT, else null.

    Signs other than a leading minus, spaces, decimals, blanks and overflow
    all give null.
    """
    t = _col(text)
    return F.when(t.rlike(INT_TEXT_PATTERN), t.try_cast("int"))


def epoch_millis_to_timestamp(millis: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP (an instant, independent of zone)."""
    return F.timestamp_millis(_col(millis))


def space_tokens(text: Column | str) -> Column:
    """Split at every single space, the way ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing ones are dropped: an
    all-space line has no token and the empty line has one empty token.
    Tabs and other white space belong to tokens.
    """
    t = _col(text)
    # rtrim strips only the space character, matching the drop of trailing
    # empty tokens; tabs survive.
    trimmed = F.rtrim(t)
    return (F.when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def comma_fields(text: Column | str) -> Column:
    """Split at every comma; quote characters have no special meaning."""
    return F.split(_col(text), ",", -1)


def contains_ignore_case(text: Column | str, needle: str) -> Column:
    """True when the lower-cased text contains ``needle`` (lower case)."""
    return F.lower(_col(text)).contains(needle.lower())
