"""Key-value output where the last write for a key wins.

Two ways to keep a store current:

* :func:`upsert_with_client` writes pairs from the executors through a
  client the caller supplies (for example one connection per task to a
  Redis-like store); it never collects pairs on the driver.
* :func:`key_value_stream` keeps the store as a table for readers that query it
  with Spark.  Each micro-batch adds the keys it changed; the newest change of a
  key counts.

Either way only the newest value per key within a batch is written, so a
hot key costs one write per batch, and re-running a batch rewrites the same
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


class KeyValueClient(Protocol):
    """What a store client must offer; created on an executor, per task."""

    def put_many(self, pairs: Iterable[tuple[str, str]]) -> None: ...

    def close(self) -> None: ...


def latest_pairs(df: DataFrame, *, key: str, value: str, order: list[str]) -> DataFrame:
    """``key, value``: per key, the value of the row greatest in ``order``."""
    return (df.where(F.col(value).isNotNull())
            .groupBy(F.col(key).alias("key"))
            .agg(F.max_by(F.col(value), F.struct(*[F.col(c) for c in order])).alias("value")))


def upsert_with_client(pairs: DataFrame, client_factory: Callable[[], KeyValueClient],
                       batch_size: int = 500) -> None:
    """Write ``key, value`` rows from every task through its own client."""

    def write_partition(rows):
        client = client_factory()
        try:
            chunk = []
            for row in rows:
                chunk.append((row["key"], row["value"]))
                if len(chunk) >= batch_size:
                    client.put_many(chunk)
                    chunk = []
            if chunk:
                client.put_many(chunk)
        finally:
            client.close()

    pairs.select("key", "value").foreachPartition(write_partition)


def key_value_stream(stream: DataFrame, folder: str, *, key: str, value: str, order: list[str]) -> DataStreamWriter:
    """A streaming query that keeps the store under ``folder`` current.

    Spark's state holds the value of the greatest row in ``order`` per key.  A
    batch that is run again after a stop replaces what it wrote.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/store/batch={batch_id}")

    return latest_pairs(stream, key=key, value=value, order=order).writeStream.outputMode("update").foreachBatch(upsert)


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """The current ``key, value`` pairs of a :func:`key_value_stream` store."""
    changes = spark.read.schema("key string, value string, batch bigint").parquet(f"{folder}/store")
    return changes.groupBy("key").agg(F.max_by("value", "batch").alias("value"))
