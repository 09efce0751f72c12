"""Streaming jobs: the feeds read as streams in arrival order.

Each job here builds a streaming plan over a feed, runs it with a checkpoint
and returns the committed output as a DataFrame.  When run by these entry
points the feed is a replay of the stored table
(:mod:`eventflow.streaming.replay`), cut into micro-batches by arrival;
the results equal those of the batch jobs over the same table, whatever the
cuts.  In production the same plan-building functions take a live stream.

Every job keeps its feed, checkpoint, state and output in one ``folder``, by
default a new one under ``spark.checkpoint.dir``.  A job that was stopped
goes on from there when it is given its folder again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import strict_int, strict_utc_timestamp
from eventflow.jobs.actions import VALID_ACTIONS_SQL
from eventflow.jobs.logins import flag_ip_changes, quick_ip_changes
from eventflow.operators.ingest import ingest_actions, ingest_word_events, parse_member_lines_counted
from eventflow.operators.text import tokens
from eventflow.plans.prefix import Prefix, number_bucket, time_bucket
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import tuple_text, write_text
from eventflow.sinks.key_value import key_value_stream, read_store
from eventflow.sources.tables import read_table
from eventflow.streaming.batch_state import StatefulBatches, run_batches
from eventflow.streaming.keyed import carried_prefix
from eventflow.streaming.patterns import overheat_alarms, payment_timeouts
from eventflow.streaming.replay import Replay
from eventflow.streaming.runner import read_output, run_to_files, run_writer
from eventflow.streaming.windows import (
    event_time_windows,
    last_n_arrival_windows,
    lateness_windows,
    native_window_counts,
)

REPLAY_SLICES = 4
BUCKET_SECONDS = 60.0
ARRIVAL = ["recv_time", "seq"]


def replay_feed(spark: SparkSession, root: str, table: str, columns: list[str], folder: str, *,
                arrival_time: str = "recv_time", **options) -> Replay:
    """``table`` as a stream in arrival order, kept in the job's ``folder``."""
    use_utc(spark)
    return Replay(read_table(spark, root, table, columns), os.path.join(folder, "feed"),
                  arrival_time=arrival_time, slices=REPLAY_SLICES, **options)


def run_streams(feed: Replay, folder: str, **outputs: DataFrame) -> list[DataFrame]:
    """Run several plans over ``feed``, each to files of its own and with its own checkpoint."""
    feed.run(lambda: [run_to_files(rows, os.path.join(folder, name), os.path.join(folder, f"{name}-checkpoint"))
                      for name, rows in outputs.items()])
    return [read_output(feed.spark, os.path.join(folder, name), rows) for name, rows in outputs.items()]


def run_stream(feed: Replay, stream: DataFrame, folder: str) -> DataFrame:
    """Run ``stream``, a plan over ``feed``, to files and return what it committed."""
    out = os.path.join(folder, "out")
    feed.run(lambda: run_to_files(stream, out, os.path.join(folder, "checkpoint")))
    return read_output(feed.spark, out, stream)


def run_stateful(feed: Replay, job: StatefulBatches) -> StatefulBatches:
    """Run ``job`` over ``feed`` to its end, then close what is open."""
    feed.run(lambda: run_batches(feed.stream, job, os.path.join(job.root, "checkpoint"), end_of_input=False))
    job.finish()
    return job


# --- jobs that keep a value per key: the stream and the job's folder in, the job out ---

def word_running_counts(words: DataFrame, folder: str) -> StatefulBatches:
    """Per arriving word event, the running count of its word."""
    return carried_prefix(words, folder, key="word", order=ARRIVAL,
                          bucket=time_bucket("recv_time", BUCKET_SECONDS),
                          prefixes=[Prefix("n", "count")], include_current=True,
                          prepare=lambda rows: rows.where(F.col("word").isNotNull()),
                          finish=lambda rows: rows.select("seq", "word", "n"))


def token_running_counts(lines: DataFrame, folder: str) -> StatefulBatches:
    """Per token occurrence, in line order, the running count of the token."""
    return carried_prefix(lines, folder, key="word", order=["line_id", "pos"],
                          bucket=number_bucket("line_id", 4096),
                          prefixes=[Prefix("n", "count")], include_current=True,
                          prepare=lambda rows: tokens(rows, keep=["line_id"], token_name="word"),
                          finish=lambda rows: rows.select("line_id", "pos", "word", "n"))


def sensor_running_means(readings: DataFrame, folder: str, min_count: int = 2) -> StatefulBatches:
    """Per usable reading, the sensor's cumulative mean temperature from its ``min_count``-th on."""
    mean = F.col("total").cast("double") / F.col("n")
    return carried_prefix(readings, folder, key="sensor_mac", order=ARRIVAL,
                          bucket=time_bucket("recv_time", BUCKET_SECONDS),
                          prefixes=[Prefix("n", "count"), Prefix("total", "sum", F.col("temp"))],
                          include_current=True,
                          prepare=lambda rows: (rows.withColumn("temp", strict_int("temperature"))
                                                .where(F.col("temp").isNotNull())),
                          finish=lambda rows: (rows.where(F.col("n") >= min_count)
                                               .select("seq", "sensor_mac", "n", mean.alias("avg_temp"))))


def login_ip_changes(logins: DataFrame, folder: str) -> StatefulBatches:
    """Every valid login, flagged when its address differs from the retained login's."""
    return carried_prefix(logins, folder, key="username", order=ARRIVAL,
                          bucket=time_bucket("recv_time", BUCKET_SECONDS),
                          prefixes=[Prefix("_kept", "max", F.struct("login_time", *ARRIVAL, "ip"))],
                          include_current=False,
                          prepare=lambda rows: (rows.withColumn("login_time", strict_utc_timestamp("time"))
                                                .where(F.col("login_time").isNotNull() & F.col("ip").isNotNull())),
                          finish=lambda rows: flag_ip_changes(rows).drop("login_time"))


def login_ip_matches(logins: DataFrame, folder: str) -> StatefulBatches:
    """Adjacent logins of a user from different addresses within 120 s of arrival."""
    return carried_prefix(logins, folder, key="username", order=ARRIVAL,
                          bucket=time_bucket("recv_time", BUCKET_SECONDS),
                          prefixes=[Prefix("_prev", "max", F.struct(*ARRIVAL, "ip"))], include_current=False,
                          prepare=lambda rows: rows.where(F.col("ip").isNotNull()), finish=quick_ip_changes)


# --- registered jobs ----------------------------------------------------------

def word_event_ingest_stream(spark: SparkSession, root: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed events and quarantined rows, each through its own checkpointed sink."""
    folder = folder or fresh_path(spark, "word-events")
    feed = replay_feed(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"], folder)
    split = ingest_word_events(feed.stream)
    events, quarantine = run_streams(feed, folder, events=split.valid, quarantine=split.quarantine)
    return events, quarantine


def word_event_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The typed word events appended by the ingest stream."""
    return word_event_ingest_stream(spark, root, folder)[0]


def word_running_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per arriving word event, its word's running count."""
    folder = folder or fresh_path(spark, "word-running-count")
    feed = replay_feed(spark, root, "word_events", ["seq", "word", "recv_time"], folder)
    return run_stateful(feed, word_running_counts(feed.stream, folder)).read("rows")


def sensor_running_avg_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per usable reading, the sensor's cumulative mean temperature from its second reading on."""
    folder = folder or fresh_path(spark, "sensor-running-avg")
    feed = replay_feed(spark, root, "sensor_readings", ["seq", "sensor_mac", "temperature", "recv_time"], folder)
    return run_stateful(feed, sensor_running_means(feed.stream, folder)).read("rows")


def login_ip_change_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every valid login, flagged when its address differs from the user's retained login."""
    folder = folder or fresh_path(spark, "login-ip-change")
    feed = replay_feed(spark, root, "logins", ["seq", "ip", "username", "time", "recv_time"], folder)
    return run_stateful(feed, login_ip_changes(feed.stream, folder)).read("rows")


def login_ip_match_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Adjacent logins of a user from different addresses within 120 s of arrival."""
    folder = folder or fresh_path(spark, "login-ip-match")
    feed = replay_feed(spark, root, "logins", ["seq", "ip", "username", "recv_time"], folder)
    return run_stateful(feed, login_ip_matches(feed.stream, folder)).read("rows")


def member_csv_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Parsed member lines; how many lines each micro-batch had and skipped is a second output."""
    return member_csv_stream_report(spark, root, folder)[0]


def member_csv_stream_report(spark: SparkSession, root: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parsed member lines, and ``batch, lines, skipped`` of every micro-batch."""
    folder = folder or fresh_path(spark, "member-csv")
    feed = replay_feed(spark, root, "member_lines", ["line_no", "value"], folder, arrival_time="line_no")
    rows, report = os.path.join(folder, "rows"), os.path.join(folder, "report")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed, counts = parse_member_lines_counted(batch)
        parsed.write.mode("overwrite").parquet(f"{rows}/batch={batch_id}")
        found = spark.range(1).select(*[F.lit(counts.get[name]).cast("bigint").alias(name) for name in ("lines", "skipped")])
        found.write.mode("overwrite").parquet(f"{report}/batch={batch_id}")

    feed.run(lambda: run_writer(feed.stream.writeStream.foreachBatch(write), os.path.join(folder, "checkpoint")))
    return spark.read.parquet(rows).drop("batch"), spark.read.parquet(report).select("batch", "lines", "skipped")


def word_window_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Word counts per 5 s event-time window, each appended once when it closes."""
    folder = folder or fresh_path(spark, "word-window")
    feed = replay_feed(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"], folder)
    job = event_time_windows(spark, folder, key="word", event_ms="create_time", size_ms=5_000, delay_ms=5_000)
    return run_stateful(feed, job).read("windows")


def word_lateness_stream_outputs(spark: SparkSession, root: str,
                                 folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Window firings and late rows under 5 s delay and 2 s allowed lateness."""
    folder = folder or fresh_path(spark, "word-lateness")
    feed = replay_feed(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"], folder)
    job = run_stateful(feed, lateness_windows(spark, folder, key="word", event_ms="create_time",
                                              size_ms=5_000, delay_ms=5_000, allowed_ms=2_000))
    return job.read("firings"), job.read("late")


def word_lateness_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Window firings under allowed lateness (the late rows are a second output)."""
    return word_lateness_stream_outputs(spark, root, folder)[0]


def word_lateness_stream_late(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The late-row output of the lateness stream, with the watermark each row met."""
    return word_lateness_stream_outputs(spark, root, folder)[1]


def sliding_window_word_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Word counts in 2 s arrival-time windows sliding by 1 s."""
    folder = folder or fresh_path(spark, "word-sliding")
    feed = replay_feed(spark, root, "word_events", ["word", "recv_time"], folder, end=[{"word": ""}])
    # Arrival times only grow, so no row can be late.
    counts = native_window_counts(feed.stream.where(F.col("word").isNotNull()), key="word", event_time="recv_time",
                                  size="2 seconds", slide="1 second", delay="0 seconds")
    return run_stream(feed, counts.withColumnRenamed("cnt", "n"), folder)


def action_window_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Last three actions per user and 3 s arrival window, each emitted once."""
    folder = folder or fresh_path(spark, "action-window")
    feed = replay_feed(spark, root, "action_log", ["seq", "value", "recv_time"], folder)
    job = last_n_arrival_windows(spark, folder, parse=ingest_actions, key="user_id", size="3 seconds", n=3)
    return run_stateful(feed, job).read("windows")


def order_timeout_stream_outputs(spark: SparkSession, root: str,
                                 folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Timeouts (returned rows) and matched payments (second output)."""
    folder = folder or fresh_path(spark, "order-timeout")
    feed = replay_feed(spark, root, "order_events",
                       ["seq", "order_id", "status", "order_create_time", "price", "recv_time"], folder)
    job = run_stateful(feed, payment_timeouts(spark, folder, delay_ms=5_000, within_ms=15 * 60_000))
    return job.read("timeouts"), job.read("matches")


def order_timeout_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Creations not paid within 15 minutes, emitted once the watermark passes the deadline."""
    return order_timeout_stream_outputs(spark, root, folder)[0]


def order_timeout_stream_matches(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The matched-payment output of the order timeout stream."""
    return order_timeout_stream_outputs(spark, root, folder)[1]


def sensor_alarm_stream_outputs(spark: SparkSession, root: str,
                                folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Overheating alarms and the count of late readings dropped per batch."""
    folder = folder or fresh_path(spark, "sensor-alarm")
    feed = replay_feed(spark, root, "sensor_readings",
                       ["seq", "sensor_mac", "device_mac", "temperature", "date", "recv_time"], folder)
    job = run_stateful(feed, overheat_alarms(spark, folder, hot_degrees=40, within_ms=5 * 60_000))
    return job.read("alarms"), job.read("dropped")


def sensor_alarm_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Overheating triples, each emitted once no earlier peer can still arrive."""
    return sensor_alarm_stream_outputs(spark, root, folder)[0]


def sensor_alarm_stream_dropped(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Total readings the alarm stream dropped as late (summed over its batches)."""
    dropped = sensor_alarm_stream_outputs(spark, root, folder)[1]
    return dropped.agg(F.coalesce(F.sum("dropped"), F.lit(0)).cast("bigint").alias("dropped"))


SENSOR_ALARM_STREAM_DROPPED_SQL = """
WITH v AS (
  SELECT recv_time, seq,
         epoch_ms(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END) AS ms
  FROM sensor_readings),
m AS (SELECT ms, max(ms) OVER (ORDER BY recv_time, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM v WHERE ms IS NOT NULL)
SELECT count(*) FILTER (WHERE ms < mx)::BIGINT AS dropped FROM m
"""


def file_word_count_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Running count of every token occurrence of the lines read as a finite stream.

    The results are also written as ``(word,n)`` lines by four tasks, under
    ``text`` in the job's folder.
    """
    folder = folder or fresh_path(spark, "file-word-count")
    feed = replay_feed(spark, root, "text_lines", ["line_id", "value"], folder, arrival_time="line_id")
    rows = run_stateful(feed, token_running_counts(feed.stream, folder)).read("rows")
    write_text(rows, os.path.join(folder, "text"), tuple_text("word", "n"), partitions=4)
    return rows


def sensor_latest_kv_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The key-value store after upserting each batch's latest temperature per sensor."""
    folder = folder or fresh_path(spark, "sensor-kv")
    feed = replay_feed(spark, root, "sensor_readings", ["seq", "sensor_mac", "temperature", "recv_time"], folder)
    writer = key_value_stream(feed.stream, folder, key="sensor_mac", value="temperature", order=ARRIVAL)
    feed.run(lambda: run_writer(writer, os.path.join(folder, "checkpoint")))
    return read_store(spark, folder)


def collection_source(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The member lines, as a literal list would be, read back as a finite stream in list order."""
    folder = folder or fresh_path(spark, "collection")
    feed = replay_feed(spark, root, "member_lines", ["line_no", "value"], folder, arrival_time="line_no")
    return run_stream(feed, feed.stream.select("value"), folder)


COLLECTION_SOURCE_SQL = "SELECT value FROM member_lines"


# --- visits, live lines and purchases: Spark's own stateful operators ------------

#: A visit ends when more time than this passes without an action.
VISIT_GAP = "5 minutes"
#: An action that belongs to nobody, to end the feed with.
_LAST_ACTION = '{"userID": "", "eventTime": "9000-01-01 00:00:00"}'


def user_sessions(actions: DataFrame) -> DataFrame:
    """Visits of each user: a stream of ``user_id, session_start, session_end, n_actions, n_products``.

    An action that arrives within 5 minutes of the user's previous one belongs to
    the same visit.  A visit is returned once, when no action can join it any
    more.  An action delivered again counts once.
    """
    once = actions.withWatermark("recv_time", "0 seconds").dropDuplicates(["seq", "recv_time"])
    visits = once.groupBy("user_id", F.session_window("recv_time", VISIT_GAP).alias("visit")).agg(
        F.min("recv_time").alias("session_start"), F.max("recv_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_actions"), F.collect_set("product_id").alias("products"))
    return visits.select("user_id", "session_start", "session_end", "n_actions",
                         F.size("products").cast("bigint").alias("n_products"))


def user_session_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Product actions grouped into visits that end after 5 minutes without one; unusable lines go to ``quarantine``."""
    folder = folder or fresh_path(spark, "user-sessions")
    feed = replay_feed(spark, root, "action_log", ["seq", "value", "recv_time"], folder, end=[{"value": _LAST_ACTION}])
    split = ingest_actions(feed.stream)
    return run_streams(feed, folder, sessions=user_sessions(split.valid), quarantine=split.quarantine)[0]


LINE_RECORD = "seq bigint, source string, value string, recv_time timestamp"
_LINE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def lines_per_minute(records: DataFrame) -> DataFrame:
    """Lines and characters per source and minute, of a live feed with one JSON record per line.

    A record holds the line as its ``value``, so that line breaks and blanks in
    it survive the way.  A minute is returned once it is over.
    """
    lines = records.select(F.from_json("value", LINE_RECORD, _LINE_OPTIONS).alias("line")).select("line.*")
    minute = F.window("recv_time", "1 minute").alias("minute")
    return (lines.withWatermark("recv_time", "0 seconds").groupBy("source", minute)
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.char_length("value")).alias("n_chars"))
            .select("source", F.col("minute.start").alias("minute_start"), "n_lines", "n_chars"))


def socket_line_ingest_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Lines per source and minute of ``line_feed``, taken in through the live-feed reader."""
    folder = folder or fresh_path(spark, "line-counts")
    feed = replay_feed(spark, root, "line_feed", ["seq", "source", "value", "recv_time"], folder, end=[{"value": ""}],
                       line=F.to_json(F.struct("seq", "source", "value", "recv_time"), _LINE_OPTIONS))
    return run_stream(feed, lines_per_minute(feed.stream), folder)


def socket_line_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The text lines of a live feed, as they come."""
    folder = folder or fresh_path(spark, "line-feed")
    feed = replay_feed(spark, root, "text_lines", ["line_id", "value"], folder, arrival_time="line_id", line=F.col("value"))
    return run_stream(feed, feed.stream, folder)


def purchases_after_clicks(events: DataFrame, within: str = "24 hours") -> DataFrame:
    """Each click with each purchase that its user makes ``within`` that time; clicks without one have nulls.

    Events must come in ``ts`` order.  Clicks and purchases are kept only as long
    as they can still join.
    """
    timed = events.where("ts IS NOT NULL AND user_id IS NOT NULL")

    def side(kind: str, *columns) -> DataFrame:
        return (timed.where(F.col("event_type") == kind).withWatermark("ts", "0 seconds")
                .dropDuplicates(events.columns).select(*columns))

    clicks = side("click", "user_id", F.col("event_id").alias("click_id"), F.col("ts").alias("click_time"))
    purchases = side("purchase", F.col("user_id").alias("buyer"), F.col("event_id").alias("purchase_id"),
                     F.col("ts").alias("purchase_time"), "value")
    joins = F.expr(f"user_id = buyer AND purchase_time > click_time AND purchase_time <= click_time + INTERVAL {within}")
    return clicks.join(purchases, joins, "left").select("user_id", "click_id", "click_time", "purchase_id", "purchase_time", "value")


def click_purchase_attribution_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clicks joined with the purchases of the next 24 hours, from the events as a stream."""
    folder = folder or fresh_path(spark, "click-purchases")
    use_utc(spark)
    events = read_table(spark, root, "events").withColumn("ts", F.col("ts").cast("timestamp"))
    feed = Replay(events, os.path.join(folder, "feed"), arrival_time="ts", slices=REPLAY_SLICES,
                  end=[{"user_id": -1, "event_type": kind} for kind in ("click", "purchase")])
    return run_stream(feed, purchases_after_clicks(feed.stream), folder)


USER_SESSION_STREAM_SQL = VALID_ACTIONS_SQL + """,
o AS (SELECT DISTINCT seq, user_id, product_id, recv_time FROM a),
g AS (SELECT *, CASE WHEN recv_time - lag(recv_time) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
      FROM o WINDOW w AS (PARTITION BY user_id ORDER BY recv_time, seq)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY recv_time, seq) AS visit FROM g)
SELECT user_id, min(recv_time) AS session_start, max(recv_time) AS session_end, count(*) AS n_actions,
       count(DISTINCT product_id) AS n_products
FROM s GROUP BY user_id, visit
"""

SOCKET_LINE_INGEST_COUNTS_SQL = """
SELECT source, date_trunc('minute', recv_time) AS minute_start, count(*) AS n_lines, sum(length(value))::BIGINT AS n_chars
FROM line_feed GROUP BY ALL
"""

CLICK_PURCHASE_ATTRIBUTION_STREAM_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT c.user_id, c.event_id AS click_id, c.ts AS click_time, p.event_id AS purchase_id, p.ts AS purchase_time, p.value
FROM (SELECT * FROM e WHERE event_type = 'click') c LEFT JOIN (SELECT * FROM e WHERE event_type = 'purchase') p
  ON p.user_id = c.user_id AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
"""
