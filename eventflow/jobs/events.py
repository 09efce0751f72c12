"""Window counts over the generic ``events`` table.

``events.ts`` is stored without a zone; it is read as UTC.  These jobs apply
the tumbling and sliding window operators to a second feed: counts per event
type and hour, per user and day, and per type in 2-hour windows sliding by
one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.patterns import count_earlier_within, first_following
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table


def _events(spark: SparkSession, root: str, key: str) -> DataFrame:
    use_utc(spark)
    return (read_table(spark, root, "events", [key, "ts"])
            .where(F.col("ts").isNotNull())
            .withColumn("ts", F.col("ts").cast("timestamp")))


def _window_counts(df: DataFrame, key: str, size: str, slide: str | None = None) -> DataFrame:
    w = F.window("ts", size, slide) if slide else F.window("ts", size)
    return (df.groupBy(key, w.alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


DAY_MS = 86_400_000
CLICK_TO_PURCHASE_MS = 15 * 60_000


def event_value_triples(spark: SparkSession, root: str) -> DataFrame:
    """For each event of value 40 or more, how many ordered triples of its user's such events within a day end there.

    Events of a user are ordered by (time, event id); repeated rows are numbered
    so the order is strict.  Triples are counted, not listed; events that end none are left out.
    """
    use_utc(spark)
    high = (read_table(spark, root, "events", ["event_id", "ts", "user_id", "value"])
            .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & (F.col("value") >= 40))
            .withColumn("ms", F.unix_millis(F.col("ts").cast("timestamp"))))
    high = high.withColumn("copy", F.row_number().over(
        Window.partitionBy("user_id", "event_id", "ms").orderBy("value")))
    before = count_earlier_within(high, key="user_id", time_ms="ms", order=["ms", "event_id", "copy"], within_ms=DAY_MS, name="m")
    return before.where("m > 1").select("user_id", F.col("event_id").alias("third_id"), "copy",
                                        (F.col("m") * (F.col("m") - 1) / 2).cast("bigint").alias("n_triples"))


def _clicks_paired(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    events = (read_table(spark, root, "events", ["event_id", "ts", "user_id", "event_type"])
              .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()
                     & F.col("event_type").isin("click", "purchase"))
              .withColumn("ms", F.unix_millis(F.col("ts").cast("timestamp"))))
    paired = first_following(events, keys=["user_id"], order=["ms", "event_id"],
                             bucket=-F.floor(F.col("ms") / F.lit(DAY_MS)),
                             is_match=F.col("event_type") == "purchase", carried=[], name="buy")
    clicks = paired.where(F.col("event_type") == "click")
    ok = F.coalesce(F.col("buy.ms") - F.col("ms") < F.lit(CLICK_TO_PURCHASE_MS), F.lit(False))
    return clicks.withColumn("matched", ok)


def event_click_purchase_match(spark: SparkSession, root: str) -> DataFrame:
    """Each click paired with the user's first later purchase within 15 minutes."""
    return (_clicks_paired(spark, root).where("matched")
            .select("user_id", F.col("event_id").alias("click_id"), F.col("buy.event_id").alias("purchase_id")))


def event_click_purchase_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Clicks not followed by a purchase within 15 minutes, with the deadline."""
    return (_clicks_paired(spark, root).where(~F.col("matched"))
            .select("user_id", F.col("event_id").alias("click_id"),
                    F.timestamp_millis(F.col("ms") + F.lit(CLICK_TO_PURCHASE_MS)).alias("deadline")))


def event_type_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type and UTC hour."""
    return _window_counts(_events(spark, root, "event_type"), "event_type", "1 hour")


def user_daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per user and UTC day."""
    return _window_counts(_events(spark, root, "user_id"), "user_id", "1 day")


def event_type_sliding_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type in 2-hour windows sliding by one hour."""
    return _window_counts(_events(spark, root, "event_type"), "event_type", "2 hours", "1 hour")


#: Size of a daily summary as a power of two; the error of an estimate is 0.8 %, in one standard deviation.
SKETCH_SIZE = 14


def _user_events(spark: SparkSession, root: str) -> DataFrame:
    return _events(spark, root, "user_id").where(F.col("user_id").isNotNull()).withColumn("day", F.to_date("ts"))


def active_users(days: DataFrame) -> DataFrame:
    """The users of every period of days, from a table ``day, users`` of daily summaries alone.

    Every day is copied to the periods' first days before it, and the summaries
    are then merged day by day.
    """
    first = days.agg(F.min("day").alias("first")).scalar()
    spans = (days.withColumn("first_day", F.explode(F.sequence(first, "day")))
             .join(days.select(F.col("day").alias("first_day")), "first_day", "left_semi"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return spans.select("first_day", F.col("day").alias("last_day"), users.cast("double").alias("n_users"))


def active_users_any_period(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Estimated number of different users in every period of days.

    The daily summaries, of a fixed size each, are written as ``days`` under
    ``folder`` (default: a new one); periods never read the events again.
    """
    daily = _user_events(spark, root).groupBy("day").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
    return active_users(write_outputs(folder or fresh_path(spark, "active-users"), days=daily)["days"])


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    days = _user_events(spark, root).groupBy("user_id").agg(F.collect_set("day").alias("days"))
    active = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counts = active.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("n_active"))
    # All users of a cohort are active on its first day.
    n_users = F.max("n_active").over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "day_number", n_users.alias("n_users"), "n_active",
                         (F.col("n_active") / n_users).alias("retention"))


FUNNEL = ("view", "click", "purchase")
FUNNEL_DAYS = 7


def signup_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Of the users who sign up on a day, how many then view, click and purchase within a week.

    Each step takes the earliest event after the one before it, which leaves
    the most time for the next.
    """
    use_utc(spark)
    events = (read_table(spark, root, "events", ["user_id", "ts", "event_type"]).withColumn("ts", F.col("ts").cast("timestamp"))
              .where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()))
    reached = events.where("event_type = 'signup'").groupBy("user_id").agg(F.min("ts").alias("signup"))
    before = "signup"
    for step in FUNNEL:
        in_time = (F.col("ts") > F.col(before)) & (F.col("ts") <= F.col("signup") + F.make_dt_interval(F.lit(FUNNEL_DAYS)))
        done = (events.where(F.col("event_type") == step).join(reached, "user_id").where(in_time)
                .groupBy("user_id").agg(F.min("ts").alias(step)))
        reached, before = reached.join(done, "user_id", "left"), step
    return reached.groupBy(F.to_date("signup").alias("signup_day")).agg(
        F.count(F.lit(1)).alias("n_signups"), F.count("view").alias("n_viewed"), F.count("click").alias("n_clicked"),
        F.count("purchase").alias("n_purchased"))


EVENT_TYPE_HOURLY_COUNTS_SQL = """
SELECT event_type, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*)::BIGINT AS n
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

USER_DAILY_EVENT_COUNTS_SQL = """
SELECT user_id, date_trunc('day', ts) AS window_start,
       date_trunc('day', ts) + INTERVAL 1 DAY AS window_end, count(*)::BIGINT AS n
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

EVENT_TYPE_SLIDING_COUNTS_SQL = """
WITH x AS (
  SELECT event_type, date_trunc('hour', ts) AS window_start FROM events WHERE ts IS NOT NULL
  UNION ALL
  SELECT event_type, date_trunc('hour', ts) - INTERVAL 1 HOUR FROM events WHERE ts IS NOT NULL)
SELECT event_type, window_start, window_start + INTERVAL 2 HOUR AS window_end, count(*)::BIGINT AS n
FROM x GROUP BY 1, 2
"""

EVENT_VALUE_TRIPLES_SQL = """
WITH h AS (
  SELECT event_id, user_id, epoch_us(ts) // 1000 AS ms,
         row_number() OVER (PARTITION BY user_id, event_id, epoch_us(ts) // 1000 ORDER BY value) AS cp
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value >= 40)
SELECT c.user_id, c.event_id AS third_id, c.cp AS copy, count(*) AS n_triples
FROM h a
JOIN h b ON a.user_id = b.user_id AND [a.ms, a.event_id, a.cp] < [b.ms, b.event_id, b.cp]
JOIN h c ON b.user_id = c.user_id AND [b.ms, b.event_id, b.cp] < [c.ms, c.event_id, c.cp]
        AND c.ms - a.ms < 86400000
GROUP BY ALL
"""

_CLICKS_SQL = """
WITH e AS (
  SELECT event_id, user_id, event_type, epoch_us(ts) // 1000 AS ms FROM events
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('click', 'purchase')),
n AS (
  SELECT *, min(CASE WHEN event_type = 'purchase' THEN {'ms': ms, 'id': event_id} END)
              OVER (PARTITION BY user_id ORDER BY ms, event_id
                    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b
  FROM e),
c AS (SELECT *, coalesce(b.ms - ms < 900000, false) AS matched FROM n WHERE event_type = 'click')
"""

EVENT_CLICK_PURCHASE_MATCH_SQL = _CLICKS_SQL + """
SELECT user_id, event_id AS click_id, b.id AS purchase_id FROM c WHERE matched
"""

EVENT_CLICK_PURCHASE_TIMEOUT_SQL = _CLICKS_SQL + """
SELECT user_id, event_id AS click_id, make_timestamp((ms + 900000) * 1000) AS deadline FROM c WHERE NOT matched
"""
_ACTIVE_SQL = """
WITH a AS (SELECT DISTINCT user_id, ts::DATE AS day FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
"""

#: The exact numbers that the estimates come near to.
EXACT_ACTIVE_USERS_SQL = _ACTIVE_SQL + """,
d AS (SELECT DISTINCT day FROM a)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT user_id)::DOUBLE AS n_users
FROM d f JOIN d l ON f.day <= l.day JOIN a ON a.day BETWEEN f.day AND l.day GROUP BY ALL
"""

USER_RETENTION_COHORTS_SQL = _ACTIVE_SQL + """,
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS n_users FROM c GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INTEGER AS day_number, any_value(n_users) AS n_users, count(*) AS n_active,
       count(*) / any_value(n_users) AS retention
FROM a JOIN c USING (user_id) JOIN n USING (cohort_day) GROUP BY cohort_day, day
"""

SIGNUP_FUNNEL_SQL = """
WITH e AS (SELECT user_id, ts, event_type FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT user_id, min(ts) AS s FROM e WHERE event_type = 'signup' GROUP BY user_id),
v AS (SELECT user_id, s, (SELECT min(ts) FROM e WHERE e.user_id = s.user_id AND event_type = 'view' AND ts > s
                          AND ts <= s + INTERVAL 7 DAY) AS v FROM s),
c AS (SELECT user_id, s, v, (SELECT min(ts) FROM e WHERE e.user_id = v.user_id AND event_type = 'click' AND ts > v
                             AND ts <= s + INTERVAL 7 DAY) AS c FROM v),
p AS (SELECT s, v, c, (SELECT min(ts) FROM e WHERE e.user_id = c.user_id AND event_type = 'purchase' AND ts > c
                       AND ts <= s + INTERVAL 7 DAY) AS p FROM c)
SELECT s::DATE AS signup_day, count(*) AS n_signups, count(v) AS n_viewed, count(c) AS n_clicked, count(p) AS n_purchased
FROM p GROUP BY 1
"""
