"""A report over all event feeds: how much came in, how much of it was usable, and how late it was."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.jobs.actions import VALID_ACTIONS_SQL
from eventflow.operators.ingest import (
    ACCEPTED,
    ingest_actions,
    ingest_logins,
    ingest_order_events,
    ingest_sensor_readings,
    ingest_word_events,
)
from eventflow.plans.prefix import Prefix, number_bucket, ordered_prefix
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table

#: How each feed is parsed, and the name of its event time.
FEEDS = {"word_events": (ingest_word_events, "event_time"), "logins": (ingest_logins, "login_time"),
         "sensor_readings": (ingest_sensor_readings, "reading_time"), "order_events": (ingest_order_events, "event_time"),
         "action_log": (ingest_actions, "event_time")}
#: Delays, in milliseconds, that one task puts in order.
DELAY_BUCKET = 60_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def feed_quality_report(spark: SparkSession, root: str, folder: str | None = None, percent: int = 99) -> DataFrame:
    """Rows, repeated and rejected rows per feed and hour of arrival, and the delay that ``percent`` % keep to.

    The percentile is exact.  Rows are counted per delay, the counts are summed up
    in the order of delays, and the first delay to reach the wanted rank is
    taken; no group of rows is ever sorted.  ``folder`` takes the counts.
    """
    use_utc(spark)
    hour = F.date_trunc("hour", "recv_time").alias("hour_start")
    parsed, arrivals = [], []
    for feed, (ingest, time) in FEEDS.items():
        raw = read_table(spark, root, feed)
        delay = F.floor((F.unix_micros("recv_time") - F.unix_micros(f"_ef_{time}")) / 1000)
        parsed.append(ingest(raw).parsed.select(F.lit(feed).alias("feed"), hour,
                                                F.when(F.col(ACCEPTED), delay).alias("delay")))
        arrivals.append(raw.select(F.lit(feed).alias("feed"), hour, "seq"))
    group = ["feed", "hour_start"]
    counts = write_outputs(folder or fresh_path(spark, "feed-quality"), delays=_union(parsed).groupBy(*group, "delay").agg(
        F.count(F.lit(1)).alias("n")))["delays"]
    rows = counts.groupBy(*group).agg(F.sum("n").alias("n_rows"), F.sum(F.when(F.col("delay").isNull(), F.col("n")).otherwise(
        0)).alias("n_rejected"))
    different = _union(arrivals).distinct().groupBy(*group).agg(F.count(F.lit(1)).alias("n_different"))
    ranked = ordered_prefix(counts.where("delay IS NOT NULL"), keys=group, order=[F.col("delay")],
                            bucket=number_bucket("delay", DELAY_BUCKET), prefixes=[Prefix("rank", "sum", F.col("n"))],
                            include_current=True)
    reached = F.col("rank") * 100 >= (F.col("n_rows") - F.col("n_rejected")) * percent
    delays = ranked.join(rows, group).where(reached).groupBy(*group).agg(F.min("delay").alias(f"p{percent}_delay_ms"))
    return rows.join(different, group).join(delays, group, "left").select(
        *group, "n_rows", (F.col("n_rows") - F.col("n_different")).alias("n_repeated"), "n_rejected", f"p{percent}_delay_ms")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TEXT_TIME = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END")

FEED_QUALITY_REPORT_SQL = VALID_ACTIONS_SQL + f""",
f AS (
  SELECT 'word_events' AS feed, seq, recv_time, epoch_us(epoch_ms(create_time)) AS t FROM word_events
  UNION ALL
  SELECT 'logins', seq, recv_time, CASE WHEN ip IS NOT NULL THEN epoch_us({_TEXT_TIME.format('time')}) END FROM logins
  UNION ALL
  SELECT 'sensor_readings', seq, recv_time, epoch_us({_TEXT_TIME.format('date')}) FROM sensor_readings
  UNION ALL
  SELECT 'order_events', seq, recv_time, epoch_us({_TEXT_TIME.format('order_create_time')}) FROM order_events
  UNION ALL
  SELECT 'action_log', p.seq, p.recv_time, CASE WHEN user_id IS NOT NULL THEN epoch_us(event_time) END FROM p),
d AS (SELECT *, date_trunc('hour', recv_time) AS hour_start, floor((epoch_us(recv_time) - t) / 1000)::BIGINT AS delay FROM f)
SELECT feed, hour_start, count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_repeated,
       count(*) - count(delay) AS n_rejected,
       list_sort(list(delay) FILTER (WHERE delay IS NOT NULL))[((count(delay) * 99 + 99) // 100)::BIGINT] AS p99_delay_ms
FROM d GROUP BY feed, hour_start
"""
