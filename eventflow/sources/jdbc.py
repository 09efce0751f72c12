"""Parallel, each-row-once scans of a database table over JDBC.

The table is split into ``num_partitions`` ranges of a numeric column; each
task reads one range with its own connection, so every row is read exactly
once however many readers share the scan.  Credentials and the URL come from
the caller.  Column selection and filters applied to the result are pushed
into the generated SQL by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows fetched per round trip.
DEFAULT_FETCH_SIZE = 1000


def read_jdbc_table(spark: SparkSession, url: str, table: str, *, user: str, password: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    columns: list[str] | None = None, driver: str | None = None,
                    fetch_size: int = DEFAULT_FETCH_SIZE) -> DataFrame:
    """Read ``table``; with a partition column, in ``num_partitions`` ranges.

    Bounds only shape the ranges: rows outside them are still read (by the
    first and last range), never dropped or repeated.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("user", user).option("password", password)
              .option("fetchsize", fetch_size))
    if driver:
        reader = reader.option("driver", driver)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None:
            raise ValueError("a partition column needs lower and upper bounds")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df
