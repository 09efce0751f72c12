"""Pattern stream jobs as :class:`~eventflow.streaming.batch_state.StatefulBatches` steps.

* :func:`payment_timeouts` — creations paired with the first later payment
  of their order; a creation times out once the watermark passes its
  deadline without a payment in time.  Payments may arrive before the
  creation they close, so recent payments are kept as state too.
* :func:`overheat_alarms` — ordered triples of hot readings per sensor within
  a time span, with late readings dropped (and counted) first.

State holds only what can still matter: undecided creations and payments
newer than the oldest of them; hot readings within one span of the newest
time seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventflow.functions.parse import strict_int, strict_utc_timestamp
from eventflow.operators.patterns import earlier_within, first_following, ordered_triples
from eventflow.plans.watermark import with_watermark_before
from eventflow.streaming.batch_state import StatefulBatches
from eventflow.streaming.windows import batch_profile

_META = StructType([StructField("max_seen", LongType())])
_EVENT_BUCKET_MS = 3600 * 1000


def _scalar(df: DataFrame, column) -> int | None:
    return df.agg(F.max(column)).first()[0]


def _meta(spark: SparkSession, value: int | None) -> DataFrame:
    return spark.createDataFrame([(value,)], _META)


def _greater(a: int | None, b: int | None) -> int | None:
    known = [x for x in (a, b) if x is not None]
    return max(known) if known else None


def payment_timeouts(spark: SparkSession, root: str, *, delay_ms: int, within_ms: int,
                     created: str = "1", paid: str = "2") -> StatefulBatches:
    """Outputs ``timeouts`` and ``matches`` over a raw order-event stream."""
    event = StructType([StructField("order_id", StringType()), StructField("seq", LongType()),
                        StructField("ms", LongType()), StructField("event_time", TimestampType()),
                        StructField("price", DoubleType()), StructField("is_end", BooleanType())])
    timeout_schema = StructType([StructField("order_id", StringType()), StructField("start_seq", LongType()),
                                 StructField("created_time", TimestampType()),
                                 StructField("deadline", TimestampType())])
    match_schema = StructType([StructField("order_id", StringType()), StructField("start_seq", LongType()),
                               StructField("pay_seq", LongType()), StructField("created_time", TimestampType()),
                               StructField("paid_time", TimestampType()), StructField("price", DoubleType())])

    def pair(events: DataFrame) -> DataFrame:
        paired = first_following(events, keys=["order_id"], order=["ms", "seq"],
                                 bucket=-F.floor(F.col("ms") / F.lit(_EVENT_BUCKET_MS)),
                                 is_match=F.col("is_end"), carried=["event_time", "price"], name="pay")
        return paired.where(~F.col("is_end"))

    def matches(starts: DataFrame) -> DataFrame:
        return starts.select("order_id", F.col("seq").alias("start_seq"), F.col("pay.seq").alias("pay_seq"),
                             F.col("event_time").alias("created_time"),
                             F.col("pay.event_time").alias("paid_time"), F.col("pay.price").alias("price"))

    def timeouts(starts: DataFrame) -> DataFrame:
        return starts.select("order_id", F.col("seq").alias("start_seq"),
                             F.col("event_time").alias("created_time"),
                             F.timestamp_millis(F.col("ms") + F.lit(within_ms)).alias("deadline"))

    in_time = F.col("pay.ms") < F.col("ms") + F.lit(within_ms)

    def step(batch, previous, _batch_id, hold):
        timed = (batch.withColumn("event_time", strict_utc_timestamp("order_create_time"))
                 .where(F.col("event_time").isNotNull())
                 .withColumn("ms", F.unix_millis("event_time")))
        seen = _scalar(previous["meta"], "max_seen")
        profile = batch_profile(timed, "ms")
        marked = with_watermark_before(timed, F.col("ms"), delay_ms, carried_max=seen,
                                       bucket_seconds=profile["bucket_seconds"], levels=profile["levels"])
        kept = (marked.where(F.col("watermark").isNull() | (F.col("ms") > F.col("watermark")))
                .where(F.col("status").isin(created, paid))
                .select("order_id", "seq", "ms", "event_time", "price",
                        (F.col("status") == paid).alias("is_end")))
        events = hold(previous["events"].unionByName(kept))
        seen = _greater(seen, profile["max_ms"])
        if seen is None:
            return {"meta": _meta(spark, None), "events": events}, {}
        mark = seen - delay_ms
        starts = hold(pair(events))
        matched = F.col("pay").isNotNull() & in_time & (F.col("pay.ms") <= F.lit(mark))
        timed_out = (F.lit(mark) >= F.col("ms") + F.lit(within_ms)) & (F.col("pay").isNull() | ~in_time)
        undecided = starts.where(~matched & ~timed_out).select(*event.fieldNames())
        # A payment matters while it can still close an undecided or future
        # creation: those are all newer than mark - within.
        recent_ends = events.where(F.col("is_end") & (F.col("ms") > F.lit(mark - within_ms)))
        return ({"meta": _meta(spark, seen), "events": undecided.unionByName(recent_ends)},
                {"matches": matches(starts.where(matched)), "timeouts": timeouts(starts.where(timed_out))})

    def finish(state):
        starts = pair(state["events"])
        done = F.col("pay").isNotNull() & in_time
        return {"matches": matches(starts.where(done)), "timeouts": timeouts(starts.where(~done))}

    return StatefulBatches(spark, root, states={"meta": _META, "events": event},
                           outputs={"timeouts": timeout_schema, "matches": match_schema},
                           step=step, finish=finish)


def overheat_alarms(spark: SparkSession, root: str, *, hot_degrees: int, within_ms: int) -> StatefulBatches:
    """Outputs ``alarms`` and ``dropped`` (late readings per batch) over raw readings."""
    hot_schema = StructType([StructField("sensor_mac", StringType()), StructField("device_mac", StringType()),
                             StructField("temperature", StringType()), StructField("seq", LongType()),
                             StructField("ms", LongType()), StructField("copy", LongType()),
                             StructField("decided", BooleanType())])
    alarm_schema = StructType([StructField("sensor_mac", StringType()), StructField("device_mac", StringType()),
                               StructField("temperature", StringType()), StructField("first_seq", LongType()),
                               StructField("second_seq", LongType()), StructField("third_seq", LongType())])
    dropped_schema = StructType([StructField("batch_id", LongType()), StructField("dropped", LongType())])
    order = ["ms", "seq", "copy"]
    row_id = ["sensor_mac", "ms", "seq", "copy", "device_mac", "temperature"]

    def alarms(rows: DataFrame, ends: DataFrame) -> DataFrame:
        pairs = earlier_within(rows, key="sensor_mac", time_ms="ms", order=order, within_ms=within_ms,
                               carried=[], ends=ends)
        return ordered_triples(pairs, row_id=row_id, order=order).select(
            "sensor_mac", "device_mac", "temperature", F.col("first.seq").alias("first_seq"),
            F.col("second.seq").alias("second_seq"), F.col("seq").alias("third_seq"))

    def step(batch, previous, batch_id, hold):
        timed = (batch.withColumn("reading_time", strict_utc_timestamp("date"))
                 .where(F.col("reading_time").isNotNull())
                 .withColumn("ms", F.unix_millis("reading_time")))
        seen = _scalar(previous["meta"], "max_seen")
        profile = batch_profile(timed, "ms")
        marked = hold(with_watermark_before(timed, F.col("ms"), 0, carried_max=seen,
                                            bucket_seconds=profile["bucket_seconds"],
                                            levels=profile["levels"]).withColumn(
            "late", F.coalesce(F.col("ms") < F.col("watermark"), F.lit(False))))
        dropped = marked.agg(F.lit(batch_id).cast("bigint").alias("batch_id"),
                             F.count_if("late").alias("dropped"))
        hot = marked.where(~F.col("late") & (strict_int("temperature") >= hot_degrees))
        earlier_copies = (previous["hot"].groupBy("sensor_mac", "seq", "ms")
                          .agg(F.max("copy").alias("_copies")))
        copies = Window.partitionBy("sensor_mac", "seq", "ms").orderBy("recv_time")
        new = (hot.join(earlier_copies, ["sensor_mac", "seq", "ms"], "left")
               .withColumn("copy", F.row_number().over(copies) + F.coalesce("_copies", F.lit(0)))
               .withColumn("decided", F.lit(False)).select(*hot_schema.fieldNames()))
        rows = hold(previous["hot"].unionByName(new))
        seen = _greater(seen, profile["max_ms"])
        outs = {"dropped": dropped}
        if seen is None:
            return {"meta": _meta(spark, None), "hot": rows}, outs
        # Rows older than the newest time seen can gain no earlier peer any more.
        ready = ~F.col("decided") & (F.col("ms") < F.lit(seen))
        outs["alarms"] = alarms(rows, rows.where(ready))
        state = (rows.where(F.col("ms") > F.lit(seen - within_ms))
                 .withColumn("decided", F.col("decided") | ready))
        return {"meta": _meta(spark, seen), "hot": state}, outs

    def finish(state):
        rows = state["hot"]
        return {"alarms": alarms(rows, rows.where(~F.col("decided")))}

    return StatefulBatches(spark, root, states={"meta": _META, "hot": hot_schema},
                           outputs={"alarms": alarm_schema, "dropped": dropped_schema},
                           step=step, finish=finish)
