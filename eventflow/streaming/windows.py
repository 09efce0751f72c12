"""Windowed stream jobs as :class:`~eventflow.streaming.batch_state.StatefulBatches` steps.

* :func:`event_time_windows` — tumbling event-time counts under a watermark
  that advances with every arrival; each window is appended once, when the
  watermark passes its end (or at end of input).
* :func:`lateness_windows` — the same with allowed lateness: re-firings for
  allowed-late rows, late rows to their own output, window state released
  once its grace period is over.
* :func:`last_n_arrival_windows` — the last n rows per key and arrival-time
  window, holding at most n rows of state per open window.

Within a micro-batch everything is a distributed batch plan (the global
watermark uses the bucketed prefix plan); across batches only open windows
and one number (the greatest event time seen) are carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventflow.operators.lateness import classify_lateness
from eventflow.plans.watermark import ALLOWED_LATE, LATE, ON_TIME, arrival_stats, buckets_for
from eventflow.streaming.batch_state import StatefulBatches

# The greatest event time (ms) or arrival time (us) seen so far.
_META = StructType([StructField("max_seen", LongType())])


def _scalar_max(df: DataFrame, column) -> int | None:
    return df.agg(F.max(column)).first()[0]


def _meta(spark: SparkSession, value: int | None) -> DataFrame:
    return spark.createDataFrame([(value,)], _META)


def _combine(a: int | None, b: int | None) -> int | None:
    known = [x for x in (a, b) if x is not None]
    return max(known) if known else None


def batch_profile(rows: DataFrame, event_ms: str, arrival: str = "recv_time") -> dict:
    """One pass over a micro-batch: the greatest event time and how to bucket it.

    Returns ``max_ms`` and the ``bucket_seconds`` and ``levels`` that size
    the watermark plan for this batch.
    """
    stats = rows.agg(F.max(event_ms).alias("max_ms"), *arrival_stats(arrival)).first()
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    width, levels = buckets_for(stats["n"], stats["lo"], stats["hi"], partitions)
    return {"max_ms": stats["max_ms"], "bucket_seconds": width, "levels": levels}


def _bounds(size_ms: int):
    return [F.timestamp_millis(F.col("ws")).alias("window_start"),
            F.timestamp_millis(F.col("ws") + F.lit(size_ms)).alias("window_end")]


def event_time_windows(spark: SparkSession, root: str, *, key: str, event_ms: str,
                       size_ms: int, delay_ms: int) -> StatefulBatches:
    """Counts per key and event-time window; output ``windows``."""
    open_schema = StructType([StructField(key, StringType()), StructField("ws", LongType()),
                              StructField("cnt", LongType())])
    out_schema = StructType([StructField(key, StringType()), StructField("window_start", TimestampType()),
                             StructField("window_end", TimestampType()), StructField("cnt", LongType())])

    def step(batch, previous, _batch_id, hold):
        rows = batch.where(F.col(key).isNotNull() & F.col(event_ms).isNotNull())
        seen = _scalar_max(previous["meta"], "max_seen")
        profile = batch_profile(rows, event_ms)
        classified = classify_lateness(rows, event_ms=event_ms, size_ms=size_ms, delay_ms=delay_ms,
                                       carried_max=seen, bucket_seconds=profile["bucket_seconds"],
                                       levels=profile["levels"])
        counts = (classified.where(F.col("class") != LATE)
                  .groupBy(key, F.col("window_start_ms").alias("ws"))
                  .agg(F.count(F.lit(1)).alias("cnt")))
        merged = hold(previous["open"].unionByName(counts)
                      .groupBy(key, "ws").agg(F.sum("cnt").cast("bigint").alias("cnt")))
        seen = _combine(seen, profile["max_ms"])
        if seen is None:
            return {"meta": _meta(spark, None), "open": merged}, {}
        closed = F.col("ws") + F.lit(size_ms - 1) <= F.lit(seen - delay_ms)
        return ({"meta": _meta(spark, seen), "open": merged.where(~closed)},
                {"windows": merged.where(closed).select(key, *_bounds(size_ms), "cnt")})

    def finish(state):
        return {"windows": state["open"].select(key, *_bounds(size_ms), "cnt")}

    return StatefulBatches(spark, root, states={"meta": _META, "open": open_schema},
                           outputs={"windows": out_schema}, step=step, finish=finish)


def lateness_windows(spark: SparkSession, root: str, *, key: str, event_ms: str, size_ms: int,
                     delay_ms: int, allowed_ms: int) -> StatefulBatches:
    """Firings (output ``firings``) and late rows (output ``late``) under allowed lateness."""
    open_schema = StructType([StructField(key, StringType()), StructField("ws", LongType()),
                              StructField("n_on", LongType()), StructField("n_late_ok", LongType()),
                              StructField("fired", BooleanType())])
    firing_schema = StructType([StructField(key, StringType()), StructField("window_start", TimestampType()),
                                StructField("window_end", TimestampType()), StructField("cnt", LongType()),
                                StructField("kind", StringType())])
    late_schema = StructType([StructField("seq", LongType()), StructField(key, StringType()),
                              StructField("window_start", TimestampType()),
                              StructField("watermark", LongType()), StructField("class", StringType())])
    group = [key, "ws"]

    def step(batch, previous, _batch_id, hold):
        rows = batch.where(F.col(key).isNotNull() & F.col(event_ms).isNotNull())
        seen = _scalar_max(previous["meta"], "max_seen")
        profile = batch_profile(rows, event_ms)
        classified = hold(classify_lateness(rows, event_ms=event_ms, size_ms=size_ms, delay_ms=delay_ms,
                                            allowed_ms=allowed_ms, carried_max=seen,
                                            bucket_seconds=profile["bucket_seconds"],
                                            levels=profile["levels"]).withColumn(
            "ws", F.col("window_start_ms")))
        late = classified.where(F.col("class") == LATE).select(
            "seq", key, F.timestamp_millis("ws").alias("window_start"),
            F.col("watermark").cast("bigint").alias("watermark"), "class")

        ok = classified.where(F.col("class") == ALLOWED_LATE)
        ok = ok.withColumn("_k", F.row_number().over(
            Window.partitionBy(*group).orderBy("recv_time", "seq")))
        none = F.lit(0).cast("bigint")
        counts = (classified.where(F.col("class") != LATE).groupBy(*group)
                  .agg(F.count_if(F.col("class") == ON_TIME).alias("n_on"), none.alias("_ok_before"),
                       F.count_if(F.col("class") == ALLOWED_LATE).alias("b_ok"), F.lit(False).alias("fired")))
        before = previous["open"].select(*group, "n_on", F.col("n_late_ok").alias("_ok_before"), none.alias("b_ok"), "fired")
        state = hold(before.unionByName(counts).groupBy(*group).agg(
            *[F.sum(name).alias(name) for name in ("n_on", "_ok_before", "b_ok")], F.max("fired").alias("fired")))
        refires = ok.join(state, group).select(
            key, *_bounds(size_ms), (F.col("n_on") + F.col("_ok_before") + F.col("_k")).cast("bigint").alias("cnt"),
            F.lit(ALLOWED_LATE).alias("kind"))
        state = state.withColumn("n_late_ok", F.col("_ok_before") + F.col("b_ok"))

        seen = _combine(seen, profile["max_ms"])
        watermark = None if seen is None else seen - delay_ms
        if watermark is None:
            return {"meta": _meta(spark, None), "open": state}, {"late": late, "firings": refires}
        passed = F.col("ws") + F.lit(size_ms - 1) <= F.lit(watermark)
        fire_now = passed & ~F.col("fired") & (F.col("n_on") > 0)
        first = state.where(fire_now).select(key, *_bounds(size_ms), F.col("n_on").alias("cnt"),
                                             F.lit(ON_TIME).alias("kind"))
        expired = F.col("ws") + F.lit(size_ms - 1 + allowed_ms) <= F.lit(watermark)
        kept = state.where(~expired).withColumn("fired", F.col("fired") | passed)
        return ({"meta": _meta(spark, seen), "open": kept},
                {"late": late, "firings": first.unionByName(refires)})

    def finish(state):
        pending = state["open"].where(~F.col("fired") & (F.col("n_on") > 0))
        return {"firings": pending.select(key, *_bounds(size_ms), F.col("n_on").alias("cnt"),
                                          F.lit(ON_TIME).alias("kind"))}

    return StatefulBatches(spark, root, states={"meta": _META, "open": open_schema},
                           outputs={"firings": firing_schema, "late": late_schema},
                           step=step, finish=finish)


ACTION_ITEM = StructType([StructField("seq", LongType()), StructField("event_time", TimestampType()),
                          StructField("product_id", StringType()), StructField("product_price", DoubleType())])


def last_n_arrival_windows(spark: SparkSession, root: str, *, parse, key: str, size: str,
                           n: int) -> StatefulBatches:
    """Last ``n`` parsed rows per key and arrival window; outputs ``windows`` and ``quarantine``.

    ``parse`` maps the raw batch to a ``Split`` of typed rows (with
    ``recv_time``, ``seq`` and the item fields) and quarantined rows.
    """
    row_schema = StructType([StructField(key, StringType()), StructField("window_start", TimestampType()),
                             StructField("window_end", TimestampType()),
                             StructField("recv_time", TimestampType()), *ACTION_ITEM.fields])
    out_schema = StructType([StructField(key, StringType()), StructField("window_start", TimestampType()),
                             StructField("window_end", TimestampType()),
                             StructField("actions", ArrayType(ACTION_ITEM))])
    quarantine_schema = StructType([StructField("seq", LongType()), StructField("value", StringType()),
                                    StructField("recv_time", TimestampType())])
    fields = [f.name for f in ACTION_ITEM.fields]

    def step(batch, previous, _batch_id, hold):
        split = parse(batch)
        rows = (split.valid.withColumn("w", F.window("recv_time", size))
                .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "recv_time", *fields))
        latest_first = Window.partitionBy(key, "window_start").orderBy(F.col("recv_time").desc(),
                                                                      F.col("seq").desc())
        kept = hold(previous["open"].unionByName(rows)
                    .withColumn("_rn", F.row_number().over(latest_first)).where(F.col("_rn") <= n).drop("_rn"))
        seen = _combine(_scalar_max(previous["meta"], "max_seen"),
                        _scalar_max(split.valid, F.unix_micros("recv_time")))
        outs = {"quarantine": split.quarantine}
        if seen is None:
            return {"meta": _meta(spark, None), "open": kept}, outs
        closed = F.unix_micros("window_end") <= F.lit(seen)
        outs["windows"] = _collect(kept.where(closed), key, fields)
        return {"meta": _meta(spark, seen), "open": kept.where(~closed)}, outs

    def finish(state):
        return {"windows": _collect(state["open"], key, fields)}

    return StatefulBatches(spark, root, states={"meta": _META, "open": row_schema},
                           outputs={"windows": out_schema, "quarantine": quarantine_schema},
                           step=step, finish=finish)


def _collect(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    item = F.struct(F.struct("recv_time", "seq").alias("o"), F.struct(*fields).alias("v"))
    grouped = rows.groupBy(key, "window_start", "window_end").agg(F.array_sort(F.collect_list(item)).alias("a"))
    return grouped.select(key, "window_start", "window_end", F.transform("a", lambda x: x["v"]).alias("actions"))


def native_window_counts(stream: DataFrame, *, key: str, event_time: str, size: str, delay: str,
                         slide: str | None = None) -> DataFrame:
    """Spark's own watermarked window count, for feeds that accept its rules.

    Spark advances the watermark once per micro-batch (to the greatest event
    time of earlier batches minus ``delay``) and drops rows behind it, so the
    rows counted can depend on batch cuts; the jobs above instead apply the
    watermark per arrival.  In exchange this plan needs no extra state
    tables and runs in append mode straight into any sink.
    """
    w = F.window(event_time, size, slide) if slide else F.window(event_time, size)
    return (stream.withWatermark(event_time, delay)
            .groupBy(F.col(key), w.alias("w"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "cnt"))
