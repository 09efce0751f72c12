"""Jobs over ``action_log``: JSON product actions.

Each ``value`` should be one JSON object with string ``userID`` and
``eventTime`` fields; other lines are quarantined.  ``recv_time`` is the
processing time of the feed.  ``guest`` is a shared user with many actions,
so "last n per group" jobs rely on Spark's group-limit plan, which keeps only
n rows per group in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.ingest import ingest_actions
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table

WINDOW = "3 seconds"
KEEP_LAST = 3
# Products of one visit that a task pairs with the later ones of that visit.
PRODUCTS_PER_BLOCK = 100


def _actions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return ingest_actions(read_table(spark, root, "action_log")).valid


def action_json_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed actions from the JSON lines; unusable lines go to quarantine.

    Written as ``rows`` and ``quarantine`` under ``folder`` (default: a new one).
    """
    use_utc(spark)
    split = ingest_actions(read_table(spark, root, "action_log"))
    return write_outputs(folder or fresh_path(spark, "action-ingest"),
                         shared=split.parsed, rows=split.valid, quarantine=split.quarantine)["rows"]


def last_n_per_window(actions: DataFrame, *, key: str, ts: str, size: str, n: int,
                      arrival: list[str], fields: list[str]) -> DataFrame:
    """Per key and tumbling window of ``ts``: the last ``n`` rows by arrival.

    Returns ``key, window_start, window_end, actions``; ``actions`` lists the
    kept rows' ``fields`` in arrival order.
    """
    framed = actions.withColumn("_ef_w", F.window(ts, size))
    latest_first = Window.partitionBy(key, "_ef_w").orderBy(*[F.col(c).desc() for c in arrival])
    kept = framed.withColumn("_ef_rn", F.row_number().over(latest_first)).where(F.col("_ef_rn") <= n)
    order = F.struct(*[F.col(c) for c in arrival]).alias("o")
    item = F.struct(*[F.col(c) for c in fields]).alias("v")
    grouped = kept.groupBy(key, "_ef_w").agg(F.array_sort(F.collect_list(F.struct(order, item))).alias("_ef_a"))
    return grouped.select(key, F.col("_ef_w.start").alias("window_start"),
                          F.col("_ef_w.end").alias("window_end"),
                          F.transform("_ef_a", lambda x: x["v"]).alias("actions"))


def user_action_window_last3(spark: SparkSession, root: str) -> DataFrame:
    """Per user and 3 s processing-time window, the last three actions."""
    return last_n_per_window(_actions(spark, root), key="user_id", ts="recv_time", size=WINDOW,
                             n=KEEP_LAST, arrival=["recv_time", "seq"],
                             fields=["seq", "event_time", "product_id", "product_price"])


def action_last3_per_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Each user's three latest actions of every UTC day, ranked from the latest."""
    actions = _actions(spark, root).withColumn("day_start", F.date_trunc("day", "event_time"))
    latest_first = (Window.partitionBy("user_id", "day_start")
                    .orderBy(F.col("event_time").desc(), F.col("recv_time").desc(), F.col("seq").desc()))
    ranked = actions.withColumn("rank", F.row_number().over(latest_first)).where(F.col("rank") <= KEEP_LAST)
    return ranked.select("user_id", "day_start", "seq", "event_time", "product_id",
                         F.col("rank").cast("int").alias("rank"))


def top_products_hourly(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the most actions in every UTC hour, and how many users took part.

    An action delivered again counts once; equal products are ranked by id.
    """
    actions = _actions(spark, root).where(F.col("product_id").isNotNull())
    hour = F.date_trunc("hour", "event_time").alias("hour_start")
    # Actions are counted per user first, so that a popular product is no single group.
    per_user = (actions.select("seq", hour, "product_id", "user_id").distinct()
                .groupBy("hour_start", "product_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    products = per_user.groupBy("hour_start", "product_id").agg(
        F.sum("n").alias("n_actions"), F.count(F.lit(1)).alias("n_users"))
    most_first = Window.partitionBy("hour_start").orderBy(F.desc("n_actions"), "product_id")
    ranked = products.withColumn("rank", F.row_number().over(most_first)).where(F.col("rank") <= n)
    return ranked.select("hour_start", "rank", "product_id", "n_actions", "n_users")


def visit_products(actions: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """The products of each visit: ``user_id, visit, product_id``, once each.

    A visit ends when its user does nothing for more than ``gap_seconds``, which
    is a minute or more.  Actions of one minute then share a visit, so visits are
    told apart on one row per user and minute, however busy the user is.
    """
    timed = actions.withColumn("minute", F.date_trunc("minute", "recv_time"))
    minutes = timed.groupBy("user_id", "minute").agg(F.min("recv_time").alias("first"), F.max("recv_time").alias("last"))
    order = Window.partitionBy("user_id").orderBy("minute")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    visits = minutes.withColumn("starts", (idle > gap_seconds * 1_000_000).cast("int")).select(
        "user_id", "minute", F.coalesce(F.sum("starts").over(order), F.lit(0)).alias("visit"))
    products = timed.where("product_id IS NOT NULL").select("user_id", "minute", "product_id").distinct()
    return products.join(visits, ["user_id", "minute"]).select("user_id", "visit", "product_id").distinct()


def products_seen_together(seen: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that share the largest part of its visits.

    ``seen`` is what :func:`visit_products` returns.  ``share`` is the number of
    visits with both products over those with either; equal shares go by id.
    """
    position = F.row_number().over(Window.partitionBy("user_id", "visit").orderBy("product_id")) - 1
    placed = seen.withColumn("block", F.floor(position / PRODUCTS_PER_BLOCK))
    # A product meets the later ones of its visit in its own block, so that several tasks share a long visit.
    later = placed.select("user_id", "visit", F.col("product_id").alias("related_id"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("block"))
    pairs = (placed.join(later, ["user_id", "visit", "block"]).where("product_id < related_id")
             .select("product_id", "related_id"))
    # Pairs are dealt out before they are counted: most are rare, and a task would hold all that its visits have.
    together = (pairs.repartition("product_id", "related_id")
                .groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("n_sessions")))
    visits = seen.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_visits"))
    either = (together.join(visits, "product_id")
              .join(visits.select(F.col("product_id").alias("related_id"), F.col("n_visits").alias("n_others")), "related_id")
              .withColumn("share", F.col("n_sessions") / (F.col("n_visits") + F.col("n_others") - F.col("n_sessions"))))
    both_ways = either.select(F.inline(F.array(
        F.struct("product_id", "related_id", "n_sessions", "share"),
        F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"), "n_sessions", "share"))))
    closest = Window.partitionBy("product_id").orderBy(F.desc("share"), "related_id")
    return both_ways.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= n).select(
        "product_id", "rank", "related_id", "n_sessions", "share")


def related_products(spark: SparkSession, root: str) -> DataFrame:
    """The five products that users most often look at in the same visit, for every product."""
    return products_seen_together(visit_products(_actions(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

VALID_ACTIONS_SQL = """
WITH j AS (
  SELECT seq, recv_time, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js
  FROM action_log),
p AS (
  SELECT seq, recv_time,
         CASE WHEN json_type(js, '$.userID') = 'VARCHAR' THEN json_extract_string(js, '$.userID') END AS user_id,
         CASE WHEN json_type(js, '$.eventTime') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(js, '$.eventTime'),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(json_extract_string(js, '$.eventTime'), '%Y-%m-%d %H:%M:%S') END AS event_time,
         CASE WHEN json_type(js, '$.productID') = 'VARCHAR' THEN json_extract_string(js, '$.productID') END AS product_id,
         CASE WHEN json_type(js, '$.productPrice') = 'VARCHAR'
                THEN TRY_CAST(json_extract_string(js, '$.productPrice') AS DOUBLE)
              WHEN json_type(js, '$.productPrice') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract(js, '$.productPrice')::DOUBLE END AS product_price
  FROM j),
a AS (SELECT * FROM p WHERE user_id IS NOT NULL AND event_time IS NOT NULL)
"""

ACTION_JSON_INGEST_SQL = VALID_ACTIONS_SQL + """
SELECT seq, user_id, event_time, product_id, product_price, recv_time FROM a
"""

USER_ACTION_WINDOW_LAST3_SQL = VALID_ACTIONS_SQL + """,
w AS (SELECT *, time_bucket(INTERVAL 3 SECOND, recv_time::TIMESTAMP, TIMESTAMP '1970-01-01') AS ws FROM a),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ws ORDER BY recv_time DESC, seq DESC) AS rn FROM w)
SELECT user_id, ws AS window_start, ws + INTERVAL 3 SECOND AS window_end,
       list({'seq': seq, 'event_time': event_time, 'product_id': product_id,
             'product_price': product_price} ORDER BY recv_time, seq) AS actions
FROM r WHERE rn <= 3 GROUP BY user_id, ws
"""

ACTION_LAST3_PER_USER_DAY_SQL = VALID_ACTIONS_SQL + """,
r AS (SELECT *, date_trunc('day', event_time) AS day_start,
             row_number() OVER (PARTITION BY user_id, date_trunc('day', event_time)
                                ORDER BY event_time DESC, recv_time DESC, seq DESC) AS rk
      FROM a)
SELECT user_id, day_start, seq, event_time, product_id, rk::INTEGER AS rank FROM r WHERE rk <= 3
"""

TOP_PRODUCTS_HOURLY_SQL = VALID_ACTIONS_SQL + """,
o AS (SELECT DISTINCT seq, user_id, event_time, product_id FROM a WHERE product_id IS NOT NULL),
h AS (SELECT date_trunc('hour', event_time) AS hour_start, product_id, count(*) AS n_actions,
             count(DISTINCT user_id) AS n_users
      FROM o GROUP BY ALL)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY n_actions DESC, product_id)::INTEGER AS rank,
       product_id, n_actions, n_users
FROM h QUALIFY rank <= 10
"""

RELATED_PRODUCTS_SQL = VALID_ACTIONS_SQL + """,
g AS (SELECT *, CASE WHEN recv_time - lag(recv_time) OVER w <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS starts
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY recv_time, seq)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY recv_time, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g),
seen AS (SELECT DISTINCT user_id, visit, product_id FROM s WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM seen GROUP BY 1),
t AS (SELECT x.product_id, y.product_id AS related_id, count(*) AS n_sessions
      FROM seen x JOIN seen y USING (user_id, visit) WHERE x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT t.*, n_sessions / (n.n + o.n - n_sessions) AS share
      FROM t JOIN n USING (product_id) JOIN n o ON o.product_id = related_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY share DESC, related_id)::INTEGER AS rank,
       related_id, n_sessions, share
FROM r QUALIFY rank <= 5
"""
