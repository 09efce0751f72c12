"""Ordered prefix aggregates that never put a whole key in one task.

Many event jobs need, for every row, an aggregate over all *earlier* rows of
its key in some order: a running count, a running mean, the previous login,
the latest retained login, the greatest event time seen so far (a
watermark).  The textbook plan is a window function partitioned by the key,
which sends every row of a key to one task: a hot key (a shared service
account, a busy sensor, a word that carries a tenth of the feed, or a global
watermark with no key at all) then serialises the whole job.

``ordered_prefix`` splits each key's order into buckets of a monotone column
(arrival time, line number, ...) and combines two cheap pieces:

1. the aggregate over earlier rows *inside* the row's bucket: a window
   partitioned by ``(key, bucket)``, so each task holds one bucket of one key;
2. the aggregate over all *earlier buckets* of the key: bucket totals are
   taken from the same shuffled rows (one per key and bucket), a running window over that
   small table gives each bucket its carry, and an equi-join on
   ``(key, bucket)`` brings it back.  Adaptive execution broadcasts the carry
   table when it is small and shuffles it otherwise.  The running window
   over the bucket table is computed the same way one level up, so it too
   is spread over tasks.

Only decomposable aggregates are supported (sum, count, max, min; max and min
also work on structs, which gives "latest row" and "previous row").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_ef_bucket"


@dataclass(frozen=True)
class Prefix:
    """One prefix aggregate: output ``name``, ``kind`` and input ``value``.

    ``kind`` is ``sum``, ``count``, ``max`` or ``min``.  ``value`` may be
    omitted for ``count`` (count rows); otherwise null values are ignored, as
    in the matching SQL aggregate.
    """

    name: str
    kind: str
    value: Column | None = None


def time_bucket(ts: Column | str, width_seconds: float) -> Column:
    """Bucket number of a timestamp: whole multiples of ``width_seconds``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(int(width_seconds * 1_000_000)))


def number_bucket(n: Column | str, width: int) -> Column:
    """Bucket number of an integer column: whole multiples of ``width``."""
    c = F.col(n) if isinstance(n, str) else n
    return F.floor(c / F.lit(width))


def row_aggregate(p: Prefix) -> Column:
    """The aggregate that ``p`` takes over rows."""
    if p.kind == "count":
        return F.count(p.value if p.value is not None else F.lit(1))
    return {"sum": F.sum, "max": F.max, "min": F.min}[p.kind](p.value)


def merge_carry(p: Prefix, carry: Column, inner: Column) -> Column:
    """``p`` over two runs of rows, from its value over the earlier and the later one."""
    if p.kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
    if p.kind == "sum":
        return (F.when(carry.isNull() & inner.isNull(), F.lit(None))
                .otherwise(F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))))
    if p.kind == "max":
        return F.greatest(carry, inner)
    return F.least(carry, inner)


def ordered_prefix(df: DataFrame, *, keys: list[str], order: list[Column],
                   bucket: Column | None, prefixes: list[Prefix],
                   include_current: bool, levels: int = 1,
                   collapse_copies: bool = False) -> DataFrame:
    """Add one column per ``Prefix``, aggregated over the row's key in ``order``.

    ``include_current`` selects "this and all earlier rows" (a running
    aggregate) or "all earlier rows only" (the state a row meets on arrival).
    Rows that tie on every order column are still separate rows: each sees
    the ones the window places before it.

    ``bucket`` must never decrease along ``order`` within a key (for example
    :func:`time_bucket` of the first order column).  With ``bucket=None`` the
    plan is a single window per key, which is right only for keys known to
    be small.  Rows with a null key are left out.

    The carry over earlier buckets is itself an ordered prefix over the
    bucket totals, bucketed again by ``CARRY_FANOUT`` for ``levels`` more
    levels.  By default that happens once, so that no task holds all buckets
    of the feed or of a hot key.

    With ``collapse_copies`` exact copies (rows equal in every column) are
    merged first, by partial aggregation inside each task before any
    shuffle, the prefix runs over distinct rows weighted by their number of
    copies, and the copies are re-created afterwards in chunks of
    ``COPY_CHUNK`` spread over tasks.  That keeps a feed where one redelivered
    row accounts for a large share of all rows from sorting them all in one
    task, at the price of one more shuffle of the distinct rows.
    """
    if collapse_copies:
        return _collapsed_prefix(df, keys, order, bucket, prefixes, include_current, levels)
    return _prefix(df, keys, order, bucket, prefixes, include_current, levels, depth=0)


# Copies re-created per task when collapsed copies are expanded again.
COPY_CHUNK = 100_000
_COPIES = "_ef_copies"


def _collapsed_prefix(df: DataFrame, keys: list[str], order: list[Column], bucket: Column | None,
                      prefixes: list[Prefix], include_current: bool, levels: int) -> DataFrame:
    columns = df.columns
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COPIES))
    m = F.col(_COPIES)

    def weighted(p: Prefix) -> Prefix:
        if p.kind == "count":
            present = F.lit(1) if p.value is None else F.when(p.value.isNotNull(), F.lit(1)).otherwise(0)
            return Prefix(f"_ef_x_{p.name}", "sum", present * m)
        if p.kind == "sum":
            return Prefix(f"_ef_x_{p.name}", "sum", p.value * m)
        return Prefix(f"_ef_x_{p.name}", p.kind, p.value)

    values = distinct.withColumns({f"_ef_v_{p.name}": (p.value if p.value is not None else F.lit(1))
                                   for p in prefixes})
    before = _prefix(values, keys, order, bucket, [weighted(p) for p in prefixes],
                     False, levels, depth=0)

    # Copy k (1-based) of a row sees the earlier copies of itself as well.
    few = before.where(m <= COPY_CHUNK).withColumn("_ef_k", F.explode(F.sequence(F.lit(1), m)))
    many = (before.where(m > COPY_CHUNK)
            .withColumn("_ef_c", F.explode(F.sequence(F.lit(0), F.floor((m - 1) / COPY_CHUNK))))
            .repartition("_ef_c", *keys)
            .withColumn("_ef_k", F.explode(F.sequence(
                F.col("_ef_c") * COPY_CHUNK + 1, F.least(m, (F.col("_ef_c") + 1) * COPY_CHUNK))))
            .drop("_ef_c"))
    rows = few.unionByName(many)
    j = F.col("_ef_k") if include_current else F.col("_ef_k") - 1
    out = {}
    for p in prefixes:
        earlier, v = F.col(f"_ef_x_{p.name}"), F.col(f"_ef_v_{p.name}")
        if p.kind == "count":
            present = F.lit(1) if p.value is None else F.when(v.isNotNull(), F.lit(1)).otherwise(0)
            out[p.name] = F.coalesce(earlier, F.lit(0)) + j * present
        elif p.kind == "sum":
            out[p.name] = (F.when((j == 0) | v.isNull(), earlier)
                           .otherwise(F.coalesce(earlier, F.lit(0)) + j * v))
        else:
            combine = F.greatest if p.kind == "max" else F.least
            out[p.name] = F.when(j == 0, earlier).otherwise(combine(earlier, v))
    temps = [_COPIES, "_ef_k"] + [f"_ef_x_{p.name}" for p in prefixes] + [f"_ef_v_{p.name}" for p in prefixes]
    return rows.withColumns(out).drop(*temps)


# Buckets grouped into one bucket of the next level when carries are summed.
CARRY_FANOUT = 1024


def _prefix(df: DataFrame, keys: list[str], order: list[Column], bucket: Column | None,
            prefixes: list[Prefix], include_current: bool, levels: int, depth: int) -> DataFrame:
    frame_end = Window.currentRow if include_current else -1
    known = reduce(and_, [F.col(key).isNotNull() for key in keys], F.lit(True))
    if bucket is None:
        df = df.where(known)
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumns({p.name: row_aggregate(p).over(w) for p in prefixes})

    b = f"{_BUCKET}{depth}"
    shuffled = df.where(known).withColumn(b, bucket).repartition(*keys, b)
    w_in = (Window.partitionBy(*keys, b).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, frame_end))
    rows = shuffled.withColumns({f"_in{depth}_{p.name}": row_aggregate(p).over(w_in) for p in prefixes})

    # Both branches read the same columns, so Spark runs the scan and the shuffle below them once.
    every_column = F.max(F.xxhash64(*shuffled.columns))
    totals = (shuffled.groupBy(*keys, b)
              .agg(*[row_aggregate(p).alias(f"_tot{depth}_{p.name}") for p in prefixes], every_column.alias("_ef_seen"))
              .where(F.col("_ef_seen").isNotNull()).drop("_ef_seen"))
    carry_prefixes = [Prefix(f"_carry{depth}_{p.name}", CARRY_KIND[p.kind], F.col(f"_tot{depth}_{p.name}"))
                      for p in prefixes]
    coarse = F.floor(F.col(b) / F.lit(CARRY_FANOUT)) if levels > 0 else None
    carry = _prefix(totals, keys, [F.col(b)], coarse, carry_prefixes, False, levels - 1, depth + 1)
    carry = carry.select(*keys, b, *[p.name for p in carry_prefixes])

    out = rows.join(carry, on=[*keys, b], how="left")
    out = out.withColumns({p.name: merge_carry(p, F.col(f"_carry{depth}_{p.name}"), F.col(f"_in{depth}_{p.name}"))
                           for p in prefixes})
    temps = [b] + [f"_in{depth}_{p.name}" for p in prefixes] + [f"_carry{depth}_{p.name}" for p in prefixes]
    return out.drop(*temps)


# How bucket totals of each kind combine into a carry.
CARRY_KIND = {"count": "sum", "sum": "sum", "max": "max", "min": "min"}
