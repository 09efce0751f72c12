"""Jobs over ``order_events``: typed ingest, running totals, payment patterns.

Status ``1`` creates an order, ``2`` pays it.  The event time is
``order_create_time`` as text.  The pattern jobs first drop rows that a
5 s bounded-delay watermark (over all orders, by arrival) had already passed,
then pair every creation with the first later payment of its order: a match
if it comes strictly within 15 minutes, a timeout otherwise (also when no
payment follows at all, as at the end of input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import strict_utc_timestamp
from eventflow.operators.ingest import ingest_order_events
from eventflow.operators.patterns import first_following
from eventflow.operators.running import running_sum
from eventflow.plans.prefix import time_bucket
from eventflow.plans.watermark import with_watermark_before
from eventflow.session import fresh_path, path_exists, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table

# Per-key arrival buckets; the global watermark uses its own 1 s default.
ARRIVAL_BUCKET_SECONDS = 60.0
EVENT_BUCKET_MS = 3600 * 1000
WATERMARK_DELAY_MS = 5_000
PAY_WITHIN_MS = 15 * 60 * 1000
CREATED = "1"
PAID = "2"


def order_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed order events; rows with an unusable time go to quarantine.

    Written as ``rows`` and ``quarantine`` under ``folder`` (default: a new one).
    """
    use_utc(spark)
    split = ingest_order_events(read_table(spark, root, "order_events"))
    return write_outputs(folder or fresh_path(spark, "order-ingest"),
                         shared=split.parsed, rows=split.valid, quarantine=split.quarantine)["rows"]


def running_order_total(spark: SparkSession, root: str) -> DataFrame:
    """For every priced event, the running sum of its order's prices by arrival."""
    use_utc(spark)
    events = (read_table(spark, root, "order_events", ["seq", "order_id", "price", "recv_time"])
              .where(F.col("price").isNotNull()))
    out = running_sum(events, ["order_id"], F.col("price"), [F.col("recv_time"), F.col("seq")],
                      time_bucket("recv_time", ARRIVAL_BUCKET_SECONDS), name="total")
    return out.select("seq", "order_id", "total")


def paired_starts(spark: SparkSession, root: str) -> DataFrame:
    """Every creation that survived the watermark, with its first later payment."""
    use_utc(spark)
    raw = read_table(spark, root, "order_events",
                     ["seq", "order_id", "status", "order_create_time", "price", "recv_time"])
    timed = (raw.withColumn("event_time", strict_utc_timestamp("order_create_time"))
             .where(F.col("event_time").isNotNull())
             .withColumn("ms", F.unix_millis("event_time")))
    timed = with_watermark_before(timed, F.col("ms"), WATERMARK_DELAY_MS)
    kept = timed.where(F.col("watermark").isNull() | (F.col("ms") > F.col("watermark")))
    paired = first_following(kept, keys=["order_id"], order=["ms", "seq"],
                             bucket=-F.floor(F.col("ms") / F.lit(EVENT_BUCKET_MS)),
                             is_match=F.col("status") == PAID,
                             carried=["event_time", "price"], name="pay")
    starts = paired.where(F.col("status") == CREATED)
    matched = F.coalesce(F.col("pay.ms") - F.col("ms") < F.lit(PAY_WITHIN_MS), F.lit(False))
    return starts.withColumn("matched", matched)


def _timeouts(starts: DataFrame) -> DataFrame:
    return starts.where(~F.col("matched")).select(
        "order_id", F.col("seq").alias("start_seq"), F.col("event_time").alias("created_time"),
        (F.col("event_time") + F.expr("INTERVAL 15 MINUTES")).alias("deadline"))


def order_payments(spark: SparkSession, root: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Payments matched with their creations, and the creations that timed out.

    Orders are paired once; ``starts``, ``matches`` and ``timeouts`` are
    written under ``folder`` (default: a new one).
    """
    folder = folder or fresh_path(spark, "order-payments")
    starts = write_outputs(folder, starts=paired_starts(spark, root))["starts"]
    matches = starts.where("matched").select(
        "order_id", F.col("seq").alias("start_seq"), F.col("pay.seq").alias("pay_seq"),
        F.col("event_time").alias("created_time"),
        F.col("pay.event_time").alias("paid_time"), F.col("pay.price").alias("price"))
    written = write_outputs(folder, matches=matches, timeouts=_timeouts(starts))
    return written["matches"], written["timeouts"]


def order_payment_match(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Creations paired with the first later payment within 15 minutes."""
    return order_payments(spark, root, folder)[0]


def order_payment_timeout(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The side output: creations not paid within 15 minutes, with the deadline."""
    return order_payments(spark, root, folder)[1]


def order_timeouts_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Unpaid-order timeouts per UTC hour of creation."""
    timeouts = _timeouts(paired_starts(spark, root))
    return (timeouts.groupBy(F.date_trunc("hour", "created_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n")))


#: Partitions of the order table; a run rewrites those that hold orders of new events.
ORDER_PARTS = 32


def update_orders(events: DataFrame, folder: str) -> None:
    """Bring the order table under ``folder`` up to date with raw status ``events``.

    The table ``orders`` has one row per order, ``events`` the typed events that
    it comes from.  Events may come in any order and any number of times; those
    already known change nothing.  A run that was stopped is made good by feeding
    its events again.
    """
    spark = events.sparkSession
    typed = ingest_order_events(events).valid.where(F.col("status").isin("1", "2", "3"))
    new = typed.select("seq", "order_id", "status", "event_time", "price",
                       F.pmod(F.xxhash64("order_id"), F.lit(ORDER_PARTS)).cast("int").alias("part"))
    history, orders = f"{folder}/events", f"{folder}/orders"
    if path_exists(spark, history):
        known = spark.read.schema(new.schema).parquet(history)
        fresh = new.join(known.select("seq", "part"), ["part", "seq"], "left_anti").select(new.columns)
    else:
        fresh = new
    parts = [row["part"] for row in new.select("part").distinct().collect()]
    fresh.dropDuplicates(["seq"]).write.mode("append").partitionBy("part").parquet(history)
    # A run cut off while it wrote may have left some events twice.
    by_time = F.struct("event_time", "seq")
    touched = spark.read.schema(new.schema).parquet(history).where(F.col("part").isin(parts)).dropDuplicates(["part", "seq"])
    current = touched.groupBy("part", "order_id").agg(
        F.max_by(F.struct("status", "event_time"), by_time).alias("last"),
        F.min(F.when(F.col("status") == CREATED, F.col("event_time"))).alias("created_time"),
        F.min(F.when(F.col("status") == PAID, F.col("event_time"))).alias("paid_time"),
        F.max_by("price", F.when(F.col("price").isNotNull(), by_time)).alias("price"),
        F.count(F.lit(1)).alias("n_events"))
    (current.select("order_id", "last.status", F.col("last.event_time").alias("status_time"), "created_time", "paid_time",
                    "price", "n_events", "part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(orders))


def order_current_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current state of every order, kept in a table that grows with its events.

    The stored feed is taken in two runs, as it would arrive: its first half
    makes the table, the other updates it.
    """
    use_utc(spark)
    folder = folder or fresh_path(spark, "orders")
    events = read_table(spark, root, "order_events")
    half = events.agg(F.percentile_approx(F.unix_micros("recv_time"), 0.5)).first()[0]
    for part in (events.where(F.unix_micros("recv_time") <= half), events.where(F.unix_micros("recv_time") > half)):
        update_orders(part, folder)
    return spark.read.parquet(f"{folder}/orders").drop("part")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TIME = ("CASE WHEN regexp_full_match(order_create_time, "
         "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
         "THEN try_strptime(order_create_time, '%Y-%m-%d %H:%M:%S') END")

ORDER_INGEST_SQL = f"""
SELECT seq, order_id, status, {_TIME} AS event_time, price, recv_time
FROM order_events WHERE {_TIME} IS NOT NULL
"""

RUNNING_ORDER_TOTAL_SQL = """
SELECT seq, order_id,
       sum(price) OVER (PARTITION BY order_id ORDER BY recv_time, seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM order_events WHERE price IS NOT NULL
"""

_PAIRED_SQL = f"""
WITH v AS (SELECT *, {_TIME} AS t FROM order_events),
v2 AS (SELECT *, epoch_ms(t) AS ms,
              max(epoch_ms(t)) OVER (ORDER BY recv_time, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm
       FROM v WHERE t IS NOT NULL),
k AS (SELECT * FROM v2 WHERE wm IS NULL OR ms > wm),
n AS (SELECT *, min(CASE WHEN status = '2' THEN {{'ms': ms, 's': seq, 't': t, 'p': price}} END)
                  OVER (PARTITION BY order_id ORDER BY ms, seq
                        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e
      FROM k),
s AS (SELECT *, coalesce(e.ms - ms < 900000, false) AS matched FROM n WHERE status = '1')
"""

ORDER_PAYMENT_MATCH_SQL = _PAIRED_SQL + """
SELECT order_id, seq AS start_seq, e.s AS pay_seq, t AS created_time, e.t AS paid_time,
       e.p AS price
FROM s WHERE matched
"""

ORDER_PAYMENT_TIMEOUT_SQL = _PAIRED_SQL + """
SELECT order_id, seq AS start_seq, t AS created_time, t + INTERVAL 15 MINUTE AS deadline
FROM s WHERE NOT matched
"""

ORDER_TIMEOUTS_PER_HOUR_SQL = _PAIRED_SQL + """
SELECT date_trunc('hour', t) AS hour_start, count(*)::BIGINT AS n FROM s WHERE NOT matched GROUP BY 1
"""

ORDER_CURRENT_STATE_SQL = f"""
WITH e AS (SELECT DISTINCT seq, order_id, status, {_TIME} AS t, price FROM order_events
           WHERE {_TIME} IS NOT NULL AND status IN ('1', '2', '3'))
SELECT order_id, arg_max(status, (t, seq)) AS status, max(t) AS status_time,
       min(t) FILTER (WHERE status = '1') AS created_time, min(t) FILTER (WHERE status = '2') AS paid_time,
       arg_max(price, (t, seq)) FILTER (WHERE price IS NOT NULL) AS price, count(DISTINCT seq) AS n_events
FROM e GROUP BY order_id
"""
