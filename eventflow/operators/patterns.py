"""Event-sequence patterns over keyed, ordered rows.

* :func:`earlier_within` pairs every row with the earlier rows of its key
  that lie within a time span (the building block of "followed by any").
  The span is cut into buckets as wide as the span; each row meets only its
  own bucket and the one before, so a hot key is spread over many tasks and
  no pair is missed.
* :func:`count_earlier_within` only counts those earlier rows, without pairing.
* :func:`ordered_triples` lists every ordered triple ending at a row.
* :func:`first_following` finds, for every row, the first later row of its
  key that satisfies a predicate ("followed by" with the first match).

Patterns never skip: matches overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.plans.prefix import Prefix, ordered_prefix


def earlier_within(rows: DataFrame, *, key: str, time_ms: str, order: list[str],
                   within_ms: int, carried: list[str], ends: DataFrame | None = None) -> DataFrame:
    """Pairs (``c``, row): ``c`` earlier than the row, ``time - c.time < within``.

    ``order`` (starting with ``time_ms``) must be a strict total order within
    a key.  The output keeps the row's columns and adds struct ``c`` holding
    the earlier row's ``order`` and ``carried`` columns.  ``ends`` restricts
    the rows that end a pair (default: all of ``rows``).
    """
    bucket = F.floor(F.col(time_ms) / F.lit(within_ms))
    home = (rows if ends is None else ends).withColumn("_ef_b", bucket)
    cand_fields = list(dict.fromkeys(order + carried))
    cands = rows.select(
        F.col(key).alias("_ef_ck"),
        F.struct(*[F.col(c) for c in cand_fields]).alias("c"),
        F.explode(F.array(bucket, bucket + F.lit(1))).alias("_ef_cb"))
    cond = ((F.col(key) == F.col("_ef_ck")) & (F.col("_ef_b") == F.col("_ef_cb"))
            & (F.struct(*[F.col(f"c.{o}") for o in order]) < F.struct(*[F.col(o) for o in order]))
            & (F.col(time_ms) - F.col(f"c.{time_ms}") < F.lit(within_ms)))
    return home.join(cands, cond, "inner").drop("_ef_b", "_ef_ck", "_ef_cb")


def count_earlier_within(rows: DataFrame, *, key: str, time_ms: str, order: list[str],
                         within_ms: int, name: str) -> DataFrame:
    """``name``: how many earlier rows of the key lie less than ``within_ms`` before the row.

    The rows and ``order`` are those of :func:`earlier_within`.  Each row is
    placed in its own bucket and the next; there, its position less the
    number of rows that are too old gives the count.
    """
    home = F.floor(F.col(time_ms) / F.lit(within_ms))
    placed = rows.withColumn("_ef_b", F.explode(F.array(home, home + F.lit(1))))
    bucket = Window.partitionBy(key, "_ef_b")
    position = F.row_number().over(bucket.orderBy(*order))
    too_old = F.count(F.lit(1)).over(
        bucket.orderBy(time_ms).rangeBetween(Window.unboundedPreceding, -within_ms))
    return (placed.withColumn(name, position - F.lit(1) - too_old)
            .where(F.col("_ef_b") == home).drop("_ef_b"))


def ordered_triples(pairs: DataFrame, *, row_id: list[str], order: list[str]) -> DataFrame:
    """Every (first, second, row) with first < second among a row's partners.

    ``pairs`` comes from :func:`earlier_within`.  Partners are gathered per
    ending row (they all lie within one span of it) and sorted by ``order``;
    each in turn is the second, and the ones before it are the first.
    """
    sort_key = F.struct(*[F.col(f"c.{o}") for o in order]).alias("k")
    grouped = (pairs.groupBy(*row_id)
               .agg(F.array_sort(F.collect_list(F.struct(sort_key, F.col("c").alias("c")))).alias("_ef_p"))
               .where(F.size("_ef_p") >= 2))
    seconds = grouped.select(*row_id, "_ef_p", F.posexplode("_ef_p").alias("_ef_i", "_ef_s")).where("_ef_i > 0")
    firsts = F.explode(F.slice("_ef_p", F.lit(1), F.col("_ef_i")))
    return seconds.select(*row_id, "_ef_s", firsts.alias("_ef_f")).select(
        *row_id, F.col("_ef_f.c").alias("first"), F.col("_ef_s.c").alias("second"))


def first_following(df: DataFrame, *, keys: list[str], order: list[str], bucket: Column,
                    is_match: Column, carried: list[str], name: str = "next_match") -> DataFrame:
    """``name``: struct of the first later row of the key with ``is_match``.

    A suffix minimum: the prefix machinery runs over the reversed order, so
    ``bucket`` must never increase along ``order`` (negate a time bucket).
    """
    value = F.when(is_match, F.struct(*[F.col(c) for c in order + carried]))
    return ordered_prefix(df, keys=keys, order=[F.col(c).desc() for c in order], bucket=bucket,
                          prefixes=[Prefix(name, "min", value)], include_current=False)
