"""Per-key running results: one output per input row, in an explicit order.

All of them go through :func:`eventflow.plans.prefix.ordered_prefix`, so a
hot key is spread over many buckets instead of landing in one task.  The
order must be unique enough to be meaningful; rows equal in every order
column are treated as separate, interchangeable rows (exact copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.plans.prefix import Prefix, ordered_prefix


def running_count(df: DataFrame, keys: list[str], order: list[Column], bucket: Column | None,
                  name: str = "n", collapse_copies: bool = False) -> DataFrame:
    """``name``: rows of the key up to and including this one.

    ``collapse_copies`` merges exact copies before sorting (see
    :func:`eventflow.plans.prefix.ordered_prefix`), for feeds with heavy
    redelivery.
    """
    return ordered_prefix(df, keys=keys, order=order, bucket=bucket,
                          prefixes=[Prefix(name, "count")], include_current=True,
                          collapse_copies=collapse_copies)


def running_sum(df: DataFrame, keys: list[str], value: Column, order: list[Column],
                bucket: Column | None, name: str = "total", collapse_copies: bool = False) -> DataFrame:
    """``name``: sum of ``value`` over this and all earlier rows of the key."""
    return ordered_prefix(df, keys=keys, order=order, bucket=bucket,
                          prefixes=[Prefix(name, "sum", value)], include_current=True,
                          collapse_copies=collapse_copies)


def running_mean(df: DataFrame, keys: list[str], value: Column, order: list[Column],
                 bucket: Column | None, min_count: int = 1,
                 count_name: str = "n", mean_name: str = "avg") -> DataFrame:
    """Cumulative mean that never resets, kept from the ``min_count``-th row on.

    Integer values are summed exactly (as BIGINT), so the mean does not
    depend on the order in which partial sums were combined.
    """
    out = ordered_prefix(df, keys=keys, order=order, bucket=bucket,
                         prefixes=[Prefix(count_name, "count", value), Prefix("_ef_sum", "sum", value)],
                         include_current=True)
    out = out.where(F.col(count_name) >= min_count)
    return (out.withColumn(mean_name, F.col("_ef_sum").cast("double") / F.col(count_name))
            .drop("_ef_sum"))


def previous_row(df: DataFrame, keys: list[str], order_fields: list[str], carried: list[str],
                 bucket: Column | None, name: str = "prev") -> DataFrame:
    """``name``: struct of the immediately preceding row of the key, or null.

    The preceding row is the greatest earlier row in ``order_fields`` order,
    so a prefix maximum of ``struct(order_fields..., carried...)`` finds it.
    """
    value = F.struct(*[F.col(c) for c in order_fields + carried])
    return ordered_prefix(df, keys=keys, order=[F.col(c) for c in order_fields], bucket=bucket,
                          prefixes=[Prefix(name, "max", value)], include_current=False)


def retained_before(df: DataFrame, keys: list[str], arrival: list[str], rank_fields: list[str],
                    carried: list[str], bucket: Column | None, name: str = "retained") -> DataFrame:
    """``name``: the earlier arrival of the key that ranks highest, or null.

    Rank is ``rank_fields`` then arrival, so on a tie the newer arrival wins;
    this is "keep the incoming row unless its time is earlier than the one
    already kept".
    """
    value = F.struct(*[F.col(c) for c in rank_fields + arrival + carried])
    return ordered_prefix(df, keys=keys, order=[F.col(c) for c in arrival], bucket=bucket,
                          prefixes=[Prefix(name, "max", value)], include_current=False)
