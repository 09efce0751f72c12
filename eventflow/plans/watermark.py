"""Event-time watermarks and lateness classes for tables that record arrival.

A stream's watermark is the greatest event time seen so far minus an allowed
delay.  It is global (not per key) and advances with every arrival.  For a
stored feed we recompute, for each row, the watermark it met on arrival: the
greatest event time among all *earlier* arrivals, minus the delay.  That is a
prefix maximum over arrival order with no key, computed with
:func:`eventflow.plans.prefix.ordered_prefix` in arrival buckets so that no
task ever holds the whole feed.

Window rules (windows are ``[start, start + size)``, aligned to the epoch;
``end`` is the window end minus 1 ms, the last instant the window covers):

* ``on_time``      no watermark yet, or ``watermark < end``
* ``allowed_late`` ``end <= watermark < end + allowed_lateness``
* ``late``         otherwise
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.plans.prefix import Prefix, ordered_prefix, time_bucket

# Width of the arrival buckets the global prefix maximum is split into: one
# task sorts the arrivals of one bucket, so it is kept short.
DEFAULT_ARRIVAL_BUCKET_SECONDS = 1.0
# With bucket_seconds="auto" buckets are sized from the data instead: at
# most this many rows per bucket ...
MAX_ROWS_PER_BUCKET = 1_000_000
# ... and at least this many buckets per shuffle partition, for parallelism.
BUCKETS_PER_PARTITION = 2
# Above this many buckets, the carry over buckets gets a level of its own.
MAX_BUCKETS_ONE_LEVEL = 100_000

ON_TIME = "on_time"
ALLOWED_LATE = "allowed_late"
LATE = "late"


def arrival_buckets(df: DataFrame, time_col: str) -> tuple[float, int]:
    """Bucket width (seconds) and carry levels for a global prefix over ``df``.

    One pass over the arrival column gives row count and time span; buckets
    hold at most ``MAX_ROWS_PER_BUCKET`` rows on average and there are at
    least ``BUCKETS_PER_PARTITION`` per shuffle partition.  Only the count
    and two numbers reach the driver.
    """
    stats = df.agg(*arrival_stats(time_col)).first()
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return buckets_for(stats["n"], stats["lo"], stats["hi"], partitions)


def arrival_stats(time_col: str) -> list[Column]:
    """Aggregates ``n``, ``lo`` and ``hi`` (arrival micros) that size buckets."""
    return [F.count(F.lit(1)).alias("n"), F.min(F.unix_micros(time_col)).alias("lo"),
            F.max(F.unix_micros(time_col)).alias("hi")]


def buckets_for(n: int, lo_us: int | None, hi_us: int | None, partitions: int) -> tuple[float, int]:
    """Bucket width (seconds) and carry levels for ``n`` rows over ``[lo, hi]``."""
    if not n:
        return 1.0, 0
    buckets = max(BUCKETS_PER_PARTITION * partitions, -(-n // MAX_ROWS_PER_BUCKET))
    span_us = max(hi_us - lo_us, 1)
    width = max(span_us / buckets, 1.0) / 1_000_000
    return width, (1 if buckets > MAX_BUCKETS_ONE_LEVEL else 0)


def with_watermark_before(df: DataFrame, event_ms: Column, delay_ms: int, *,
                          arrival: tuple[str, str] = ("recv_time", "seq"),
                          bucket_seconds: float | str = DEFAULT_ARRIVAL_BUCKET_SECONDS,
                          name: str = "watermark", carried_max: int | None = None,
                          levels: int = 1, collapse_copies: bool = False) -> DataFrame:
    """Add ``name``: greatest ``event_ms`` over earlier arrivals minus ``delay_ms``.

    Null before the first row.  ``bucket_seconds="auto"`` sizes the arrival
    buckets from the data (one extra pass over the arrival column) instead
    of using a fixed width.  ``carried_max`` is the greatest event time of
    arrivals before ``df`` (earlier micro-batches of a stream), if any.
    ``arrival`` names the arrival time column and its tie-breaker; rows equal
    in both are copies and see each other in some order, which cannot change
    any result because copies carry equal times.  ``levels`` is the number
    of carry levels above the buckets; ``collapse_copies`` merges exact
    copies before sorting (both as in ``ordered_prefix``).
    """
    time_col, tie_col = arrival
    if bucket_seconds == "auto":
        bucket_seconds, levels = arrival_buckets(df, time_col)
    out = ordered_prefix(
        df, keys=[], order=[F.col(time_col), F.col(tie_col)],
        bucket=time_bucket(time_col, bucket_seconds),
        prefixes=[Prefix("_ef_max_before", "max", event_ms)],
        include_current=False, levels=levels, collapse_copies=collapse_copies)
    seen = F.col("_ef_max_before")
    if carried_max is not None:
        seen = F.greatest(seen, F.lit(carried_max))
    return out.withColumn(name, seen - F.lit(delay_ms)).drop("_ef_max_before")


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``."""
    return F.floor(event_ms / F.lit(size_ms)) * F.lit(size_ms)


def lateness_class(watermark: Column, window_end_ms: Column, allowed_ms: int = 0) -> Column:
    """``on_time``, ``allowed_late`` or ``late`` for a row of the given window."""
    last = window_end_ms - F.lit(1)
    return (F.when(watermark.isNull() | (watermark < last), F.lit(ON_TIME))
            .when(watermark < last + F.lit(allowed_ms), F.lit(ALLOWED_LATE))
            .otherwise(F.lit(LATE)))
