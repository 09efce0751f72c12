"""Compare a Spark result with reference SQL run by DuckDB over the same tables.

Rows are compared as multisets after normalising values: instants become
epoch milliseconds, floats are rounded, nested values become tuples.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def norm(value):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((value - _EPOCH).total_seconds() * 1000))
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, int):  # Decimal
        return round(float(value), 6)
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb_connection(root)
    try:
        return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]
    finally:
        con.close()


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def diff(spark_df: DataFrame, root: str, sql: str, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    left = Counter(spark_rows(spark_df))
    right = Counter(sql_rows(root, sql))
    if left == right:
        return ""
    only_spark = list((left - right).elements())[:show]
    only_sql = list((right - left).elements())[:show]
    return (f"spark rows {sum(left.values())}, sql rows {sum(right.values())}\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
