"""Event-time tumbling windows with watermarks, allowed lateness and late rows.

These operators reproduce, on a stored feed, what a streaming windowed count
emits: which rows a window counted, which re-fired it during its grace
period and which were too late and went to a side output.  The watermark a
row met is recomputed from arrival order (see
:mod:`eventflow.plans.watermark`), so the results do not depend on how a
stream was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.plans.watermark import (
    ALLOWED_LATE,
    DEFAULT_ARRIVAL_BUCKET_SECONDS,
    LATE,
    ON_TIME,
    lateness_class,
    window_start_ms,
    with_watermark_before,
)


def classify_lateness(df: DataFrame, *, event_ms: str, size_ms: int, delay_ms: int,
                      allowed_ms: int = 0, arrival: tuple[str, str] = ("recv_time", "seq"),
                      bucket_seconds: float | str = DEFAULT_ARRIVAL_BUCKET_SECONDS,
                      carried_max: int | None = None, levels: int = 1) -> DataFrame:
    """Add ``watermark`` (ms), ``window_start_ms`` and ``class`` to every row.

    Rows must already be filtered to the ones that take part (for example
    non-null key and event time): every row passed in moves the watermark.
    ``carried_max`` is the greatest event time seen before these rows.
    """
    ev = F.col(event_ms)
    out = with_watermark_before(df, ev, delay_ms, arrival=arrival, bucket_seconds=bucket_seconds,
                                carried_max=carried_max, levels=levels)
    start = window_start_ms(ev, size_ms)
    return (out.withColumn("window_start_ms", start)
            .withColumn("class", lateness_class(F.col("watermark"), start + F.lit(size_ms), allowed_ms)))


def _bounds(size_ms: int) -> list[Column]:
    return [F.timestamp_millis(F.col("window_start_ms")).alias("window_start"),
            F.timestamp_millis(F.col("window_start_ms") + F.lit(size_ms)).alias("window_end")]


def counted_windows(classified: DataFrame, keys: list[str], size_ms: int,
                    count_name: str = "cnt") -> DataFrame:
    """Per key and window, the number of rows that were not late."""
    return (classified.where(F.col("class") != LATE)
            .groupBy(*keys, "window_start_ms")
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(*keys, *_bounds(size_ms), count_name))


def window_summaries(classified: DataFrame, keys: list[str], size_ms: int,
                     arrival: tuple[str, str] = ("recv_time", "seq"),
                     id_col: str = "seq") -> DataFrame:
    """Count plus the first and last counted rows by arrival, per key and window."""
    order = F.struct(*[F.col(c) for c in arrival])
    return (classified.where(F.col("class") != LATE)
            .groupBy(*keys, "window_start_ms")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.min_by(F.col(id_col), order).alias(f"first_{id_col}"),
                 F.max_by(F.col(id_col), order).alias(f"last_{id_col}"))
            .select(*keys, *_bounds(size_ms), "cnt", f"first_{id_col}", f"last_{id_col}"))


def late_rows(classified: DataFrame) -> DataFrame:
    """The side output: rows that met a watermark past their window's grace."""
    return classified.where(F.col("class") == LATE)


def window_firings(classified: DataFrame, keys: list[str], size_ms: int,
                   arrival: tuple[str, str] = ("recv_time", "seq")) -> DataFrame:
    """Every firing of every window under allowed lateness.

    The first firing counts the window's on-time rows (if it has any).  Each
    allowed-late row then re-fires the window with the count of all its rows
    so far.  On-time rows always precede allowed-late rows of the same window
    because the watermark never decreases, so the count of the k-th
    allowed-late firing is ``on_time + k``.  One pass: both window functions
    partition by the window, so the rows are shuffled once.
    """
    group = [*keys, "window_start_ms"]
    kind = F.col("class")
    per_window = Window.partitionBy(*group)
    per_class = Window.partitionBy(*group, "class").orderBy(*[F.col(c) for c in arrival])
    counted = (classified.where(kind != LATE)
               .withColumn("_ef_on", F.count(F.when(kind == ON_TIME, F.lit(1))).over(per_window))
               .withColumn("_ef_k", F.row_number().over(per_class)))
    fires = counted.where(((kind == ON_TIME) & (F.col("_ef_k") == 1)) | (kind == ALLOWED_LATE))
    cnt = F.when(kind == ON_TIME, F.col("_ef_on")).otherwise(F.col("_ef_on") + F.col("_ef_k"))
    return fires.select(*keys, *_bounds(size_ms), cnt.cast("bigint").alias("cnt"), kind.alias("kind"))
