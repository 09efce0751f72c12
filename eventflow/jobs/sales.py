"""Revenue by place and month, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import use_utc
from eventflow.sources.tables import read_table


def revenue_by_place_and_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and orders by region, nation and month, with all subtotals and the grand total.

    ``place_level`` and ``time_level`` name what a row sums up.  A place or month
    that is missing or can't be found is null, and a group of its own.

    Revenue is summed in decimals, so the order of lines doesn't matter.  Lines
    are summed up per order before anything is joined, and orders per place and
    month before the subtotals, which then add up few rows.
    """
    use_utc(spark)
    revenue = F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0)).cast("decimal(28,6)")
    sold = read_table(spark, root, "lineitem", ["l_orderkey", "l_extendedprice", "l_discount"]).groupBy(
        F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(revenue).alias("revenue"))
    orders = read_table(spark, root, "orders", ["o_orderkey", "o_custkey", "o_orderdate"])
    customers = read_table(spark, root, "customer", ["c_custkey", "c_nationkey"])
    places = read_table(spark, root, "nation").join(
        read_table(spark, root, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    placed = (sold.join(orders, "o_orderkey", "left").join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
              .join(places, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    month = F.trunc("o_orderdate", "month").alias("month_start")
    base = placed.groupBy(F.col("r_name").alias("region"), F.col("n_name").alias("nation"), month).agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    region, nation, month = F.col("region"), F.col("nation"), F.col("month_start")
    sets = [place + time for place in ([region, nation], [region], []) for time in ([month], [])]
    place_level = F.when(F.grouping("nation") == 0, "nation").when(F.grouping("region") == 0, "region").otherwise("all")
    return base.groupingSets(sets, region, nation, month).agg(
        place_level.alias("place_level"), F.when(F.grouping("month_start") == 0, "month").otherwise("all").alias("time_level"),
        F.sum("revenue").cast("double").alias("revenue"), F.sum("n_orders").alias("n_orders")).select(
        "place_level", "time_level", "region", "nation", "month_start", "revenue", "n_orders")


_PART_SQL = """
SELECT '{place}' AS place_level, '{time}' AS time_level, {region} AS region, {nation} AS nation, {month} AS month_start,
       sum(coalesce(l_extendedprice * (1 - l_discount), 0)::DECIMAL(28, 6))::DOUBLE AS revenue, count(DISTINCT l_orderkey) AS n_orders
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
GROUP BY {region}, {nation}, {month} HAVING count(*) > 0
"""

#: Each subtotal as a plain GROUP BY of its own (DuckDB dialect).
REVENUE_BY_PLACE_AND_MONTH_SQL = "UNION ALL".join(
    _PART_SQL.format(place=place, time=time, region=region, nation=nation, month=month)
    for place, region, nation in [("nation", "r_name", "n_name"), ("region", "r_name", "NULL"), ("all", "NULL", "NULL")]
    for time, month in [("month", "date_trunc('month', o_orderdate)::DATE"), ("all", "NULL::DATE")])
