"""Dimension lookups that keep the probe side's row count.

A lookup enriches every probe row with columns of at most one dimension row.
Duplicate dimension keys are resolved *before* the join (last or first
write wins), so they can never multiply probe rows.  Spark picks the join: it
broadcasts a dimension it measures as small, and shuffles a larger one with
adaptive skew splitting for hot probe keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIT = "_ef_hit"


def latest_per_key(dim: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the row greatest in ``order``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), F.struct(*[F.col(c) for c in order]))
    return dim.groupBy(key).agg(picked.alias("_ef_v")).select(key, "_ef_v.*")


def lookup_with_default(probe: DataFrame, dim: DataFrame, *, probe_key: str, dim_key: str,
                        values: list[str], defaults: dict[str, object]) -> DataFrame:
    """Left lookup; a probe without a dimension row gets ``defaults``.

    ``dim`` must already hold one row per key (see :func:`latest_per_key`).
    A matched row keeps the dimension's value even when that value is null.
    """
    side = dim.select(F.col(dim_key).alias("_ef_key"), *values, F.lit(True).alias(_HIT))
    joined = probe.join(side, F.col(probe_key) == F.col("_ef_key"), "left")
    filled = {c: F.when(F.col(_HIT).isNull(), F.lit(defaults[c])).otherwise(F.col(c))
              for c in values if c in defaults}
    return joined.withColumns(filled).drop("_ef_key", _HIT)


def lookup_required(probe: DataFrame, dim: DataFrame, *, probe_key: str, dim_key: str,
                    values: list[str], what: str = "key") -> DataFrame:
    """Left lookup that fails the job when a probe key has no dimension row.

    The check sits in a filter, so it runs however the result is consumed
    (even by a bare ``count()``), and the error names the missing key.
    """
    side = dim.select(F.col(dim_key).alias("_ef_key"), *values, F.lit(True).alias(_HIT))
    joined = probe.join(side, F.col(probe_key) == F.col("_ef_key"), "left")
    message = F.concat(F.lit(f"unknown {what}: "), F.col(probe_key).cast("string"))
    check: Column = F.when(F.col(_HIT).isNull(), F.raise_error(message)).otherwise(F.lit(True))
    return joined.where(check).drop("_ef_key", _HIT)
