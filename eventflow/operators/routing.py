"""Routing, placement and multi-input operators.

* Named routes: every row gets a list of route labels; selecting a route is
  a filter on that list, and an unknown route name is an error.
* Placement: rows are sent to the partition a column names, or spread round
  robin, and can be tagged with the partition that holds them.
* Several inputs: a union that keeps duplicates, and "connected" inputs of
  different shapes processed by one function per side into one schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_labels(df: DataFrame, routes: Sequence[tuple[str, Column]], default: str,
                 name: str = "routes") -> DataFrame:
    """Add ``name``: labels of all routes whose predicate holds, else [default]."""
    labels = F.array_compact(F.array(*[F.when(pred, F.lit(label)) for label, pred in routes]))
    return df.withColumn(name, F.when(F.size(labels) > 0, labels)
                         .otherwise(F.array(F.lit(default))))


def select_route(routed: DataFrame, route: str, known: Sequence[str], name: str = "routes") -> DataFrame:
    """Rows carrying label ``route``; raises ``ValueError`` for unknown names."""
    if route not in known:
        raise ValueError(f"unknown route {route!r}; known routes: {', '.join(known)}")
    return routed.where(F.array_contains(name, route))


def place_by(df: DataFrame, partition: Column, num_partitions: int) -> DataFrame:
    """Send each row to the partition number ``partition`` evaluates to."""
    return df.repartitionById(num_partitions, partition.cast("int"))


def spread_evenly(df: DataFrame, num_partitions: int) -> DataFrame:
    """Round-robin rows over ``num_partitions`` partitions (roughly even)."""
    return df.repartition(num_partitions)


def tag_partition(df: DataFrame, name: str = "part") -> DataFrame:
    """Add the index of the partition that holds each row."""
    return df.withColumn(name, F.spark_partition_id())


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate inputs of one shape by column name, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def connect(left: DataFrame, right: DataFrame, left_fn, right_fn) -> DataFrame:
    """Process two inputs of different shapes into one output.

    ``left_fn`` and ``right_fn`` map each side to frames; columns missing on
    one side become null.  The sides share no state.
    """
    return left_fn(left).unionByName(right_fn(right), allowMissingColumns=True)
