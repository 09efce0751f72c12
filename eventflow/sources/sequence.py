"""Generated number sequences, as tables or as streams.

A sequence ``start, start + 1, ...`` is produced by ``spark.range`` split
over tasks, so it scales with the cluster instead of being emitted by one
generator.  Parallel copies (each copy its own full sequence) come from one
range of ``copies * count`` numbers, not from a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def number_sequence(spark: SparkSession, start: int, count: int,
                    num_partitions: int | None = None) -> DataFrame:
    """``value``: ``start .. start + count - 1``, each once."""
    return spark.range(start, start + count, 1, num_partitions).select(F.col("id").alias("value"))


def parallel_sequences(spark: SparkSession, start: int, count: int, copies: int,
                       num_partitions: int | None = None) -> DataFrame:
    """``copy, value``: every copy in ``0 .. copies - 1`` emits the whole sequence."""
    ids = spark.range(0, copies * count, 1, num_partitions)
    return ids.select((F.col("id") / F.lit(count)).cast("int").alias("copy"),
                      (F.col("id") % F.lit(count) + F.lit(start)).alias("value"))


def number_stream(spark: SparkSession, rows_per_second: int, start: int = 0,
                  num_partitions: int | None = None) -> DataFrame:
    """An unbounded stream ``value = start, start + 1, ...`` from the rate source."""
    reader = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second)
    if num_partitions:
        reader = reader.option("numPartitions", num_partitions)
    return reader.load().select((F.col("value") + F.lit(start)).alias("value"))
