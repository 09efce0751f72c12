"""Generated sequences sized by a feed: even numbers, parallel copies, rebalancing.

The size ``n`` is the row count of ``word_events`` (a count over Parquet
footers and one column), so the work grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.routing import spread_evenly, tag_partition
from eventflow.sources.sequence import number_sequence, parallel_sequences
from eventflow.sources.tables import read_table

DEFAULT_COPIES = 4
DEFAULT_PARTITIONS = 4
REBALANCE_ABOVE = 10


def _feed_size(spark: SparkSession, root: str) -> int:
    return read_table(spark, root, "word_events", ["seq"]).count()


def even_sequence_source(spark: SparkSession, root: str) -> DataFrame:
    """Even numbers of the sequence 2 .. n + 1."""
    n = _feed_size(spark, root)
    return number_sequence(spark, 2, n).where(F.col("value") % 2 == 0)


def parallel_sequence_source(spark: SparkSession, root: str, copies: int = DEFAULT_COPIES) -> DataFrame:
    """Even numbers of 2 .. n + 1, emitted once by each of ``copies`` copies."""
    n = _feed_size(spark, root)
    return parallel_sequences(spark, 2, n, copies).where(F.col("value") % 2 == 0)


def number_rebalance(spark: SparkSession, root: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Numbers 1 .. n above 10, spread round robin and tagged with their partition."""
    n = _feed_size(spark, root)
    kept = number_sequence(spark, 1, n).where(F.col("value") > REBALANCE_ABOVE)
    return tag_partition(spread_evenly(kept, partitions), "part")


EVEN_SEQUENCE_SOURCE_SQL = """
SELECT range AS value FROM range(2, (SELECT count(*) FROM word_events) + 2) WHERE range % 2 = 0
"""

PARALLEL_SEQUENCE_SOURCE_SQL = """
SELECT (range // (SELECT count(*) FROM word_events))::INTEGER AS copy,
       range % (SELECT count(*) FROM word_events) + 2 AS value
FROM range(0, 4 * (SELECT count(*) FROM word_events))
WHERE (range % (SELECT count(*) FROM word_events) + 2) % 2 = 0
"""
