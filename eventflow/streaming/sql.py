"""SQL over streams and append/retract flags.

A streaming DataFrame registered as a temporary view can be queried with
``spark.sql`` like a table; Spark plans the query incrementally.  Results of
queries over closed windows only ever add rows, so an append stream with an
``is_add`` flag of true is the retract-stream view of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sql_over_stream(stream: DataFrame, view: str, query: str) -> DataFrame:
    """Register ``stream`` as ``view`` and return ``query`` over it (a stream)."""
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query)


def with_add_flag(df: DataFrame, name: str = "is_add") -> DataFrame:
    """Mark every row as an addition, as a retract stream of appends would."""
    return df.withColumn(name, F.lit(True))
