"""Small literal inputs given with a job, as a table or a finite stream.

Small fixed inputs and test feeds are often a handful of literal rows.  As a
table they are a ``createDataFrame`` with an explicit schema.  As a finite
stream they are staged in list order (an ``order`` column is added and the
rows are replayed slice by slice), so a streaming job sees them arrive in
the order given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventflow.streaming.replay import Replay

ORDER_COLUMN = "_ef_position"


def collection_table(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """The literal ``rows`` as a table with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def collection_stream(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str,
                      path: str, slices: int = 1) -> Replay:
    """The literal ``rows`` as a replay delivering them in list order.

    Rows are staged under ``path`` (which must not exist yet) in ``slices``
    consecutive slices; the stream's columns are the schema's plus the list
    position ``_ef_position``.
    """
    table = collection_table(spark, [(*row, i) for i, row in enumerate(rows)],
                             _with_position(spark, schema))
    return Replay(table, path, arrival_time=ORDER_COLUMN, slices=slices)


def _with_position(spark: SparkSession, schema: StructType | str) -> StructType:
    base = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    return base.add(ORDER_COLUMN, "long", False)


def in_list_order(df: DataFrame) -> DataFrame:
    """Drop the position column after a finite stream has been collected in order."""
    return df.orderBy(F.col(ORDER_COLUMN)).drop(ORDER_COLUMN)
