"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import stored

#: A node with more than one in so many links is joined apart; there can be no more such nodes than twice this number.
HOT_SHARE = 1000


def _with_least(pairs: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """Give each pair the ``least`` node known for its ``a``, without one task holding all pairs of a node."""
    hot = F.broadcast(least.where(F.col("n") * HOT_SHARE > total).drop("n"))
    rest = least.where(F.col("n") * HOT_SHARE <= total).drop("n")
    return pairs.join(hot, "a").unionByName(pairs.join(hot, "a", "left_anti").join(rest, "a"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node, component``.

    ``links`` has columns ``a`` and ``b``, never null.  Every pass ties a node's
    larger neighbours, then its smaller ones, to the smallest node among them.
    Distances shrink fast, so a few passes do, and no component is gathered.
    """
    def known(pairs: DataFrame) -> tuple:
        return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = known(pairs)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"), F.count(F.lit(1)).alias("n"))
        # A larger neighbour b, and the node a itself, are tied to the least node around a.
        large = (_with_least(both, least, 2 * state[0])
                 .select(F.when(F.col("b") > F.col("a"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        small = (_with_least(large, least, 2 * state[0]).where("b <> least")
                 .select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        pairs = stored(small, "links")
        before, state = state, known(pairs)
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
