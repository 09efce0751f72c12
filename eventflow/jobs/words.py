"""Jobs over the timed word feed ``word_events``.

The feed carries ``word``, an event time ``create_time`` in epoch
milliseconds and an arrival time ``recv_time``; ``(recv_time, seq)`` is the
order in which a stream would have delivered the rows.  Windows are 5 s,
epoch-aligned.  Each job takes ``(spark, root)`` where ``root`` is the folder
holding the tables, and returns a DataFrame; nothing is collected.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (window functions over the whole feed in one engine), used to test the
distributed plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.ingest import ingest_word_events
from eventflow.operators.lateness import (
    classify_lateness,
    counted_windows,
    late_rows,
    window_firings,
    window_summaries,
)
from eventflow.operators.running import running_count
from eventflow.plans.prefix import time_bucket
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sources.tables import read_table

WINDOW_MS = 5_000
# Arrival buckets per word (the global watermark sizes its own from the data).
WORD_BUCKET_SECONDS = 10.0


def _timed_words(spark: SparkSession, root: str) -> DataFrame:
    """Rows that take part in event-time windows: word and time present."""
    use_utc(spark)
    return (read_table(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"])
            .where(F.col("word").isNotNull() & F.col("create_time").isNotNull()))


def _classified(spark: SparkSession, root: str, delay_ms: int, allowed_ms: int = 0) -> DataFrame:
    return classify_lateness(_timed_words(spark, root), event_ms="create_time", size_ms=WINDOW_MS,
                             delay_ms=delay_ms, allowed_ms=allowed_ms)


def word_event_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed word events (rows without an event time go to quarantine)."""
    use_utc(spark)
    return ingest_word_events(read_table(spark, root, "word_events")).valid


def word_table_tumble(spark: SparkSession, root: str) -> DataFrame:
    """Count per word and 5 s window under a 5 s watermark delay, with bounds."""
    return counted_windows(_classified(spark, root, delay_ms=5_000), ["word"], WINDOW_MS)


def word_sql_tumble(spark: SparkSession, root: str) -> DataFrame:
    """The same count in SQL over a registered event-time table.

    The rows that a 5 s watermark did not drop are registered as a view with
    a TIMESTAMP event-time column; the SQL groups by ``window(...)`` and
    flags every row as an addition, like an append-only retract stream.
    """
    counted = (_classified(spark, root, delay_ms=5_000)
               .where(F.col("class") != "late")
               .select("word", F.timestamp_millis("create_time").alias("event_time")))
    counted.createOrReplaceTempView("word_events_on_time")
    return spark.sql("""
        SELECT word, count(*) AS cnt, true AS is_add
        FROM word_events_on_time
        GROUP BY window(event_time, '5 seconds'), word
    """)


def word_ordered_tumble(spark: SparkSession, root: str) -> DataFrame:
    """Count per word and window assuming ascending times (1 ms watermark delay)."""
    return counted_windows(_classified(spark, root, delay_ms=1), ["word"], WINDOW_MS)


def word_window_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and first/last counted arrival per word and window, 3 s delay."""
    return window_summaries(_classified(spark, root, delay_ms=3_000), ["word"], WINDOW_MS)


def _late_words(classified: DataFrame) -> DataFrame:
    return late_rows(classified).select("seq", "word", "create_time",
                                        F.timestamp_millis("window_start_ms").alias("window_start"))


def word_late_side_output(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows that arrived after their window closed under a 3 s delay.

    They are written as ``late`` under ``folder`` (default: a new one); the
    main output, ``counts``, has the other rows per word and window.
    """
    classified = _classified(spark, root, delay_ms=3_000)
    return write_outputs(folder or fresh_path(spark, "word-late"), shared=classified, late=_late_words(classified),
                         counts=counted_windows(classified, ["word"], WINDOW_MS))["late"]


def lateness_firings(spark: SparkSession, root: str) -> DataFrame:
    """Window firings with 5 s delay and 2 s allowed lateness."""
    return window_firings(_classified(spark, root, delay_ms=5_000, allowed_ms=2_000), ["word"], WINDOW_MS)


def word_allowed_lateness(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """:func:`lateness_firings`, written with tag ``ok`` beside the late rows, tagged ``late``.

    Both go to ``folder`` (default: a new one) and replace its earlier output.
    """
    classified = _classified(spark, root, delay_ms=5_000, allowed_ms=2_000)
    return write_outputs(folder or fresh_path(spark, "word-allowed-lateness"), shared=classified, **{
        "tag=ok": window_firings(classified, ["word"], WINDOW_MS), "tag=late": _late_words(classified)})["tag=ok"]


def word_lateness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every row with the watermark it met and its lateness class."""
    return _classified(spark, root, delay_ms=5_000, allowed_ms=2_000).select(
        "seq", "word", F.timestamp_millis("window_start_ms").alias("window_start"),
        F.col("watermark").cast("bigint").alias("watermark"), "class")


def sliding_window_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows per word in 2 s windows sliding by 1 s of arrival (processing) time."""
    use_utc(spark)
    words = (read_table(spark, root, "word_events", ["word", "recv_time"])
             .where(F.col("word").isNotNull()))
    windows = words.select("word", F.window("recv_time", "2 seconds", "1 second").alias("w"))
    # Few rows share a word and window, so they are dealt out before they are counted:
    # a task that counted the rows of its file first would hold nearly all of them.
    return (windows.select("word", F.col("w.start").alias("window_start")).repartition("word", "window_start")
            .groupBy("word", "window_start").agg(F.count(F.lit(1)).alias("n"))
            .select("word", "window_start", (F.col("window_start") + F.expr("INTERVAL 2 SECONDS")).alias("window_end"), "n"))


def word_running_count(spark: SparkSession, root: str) -> DataFrame:
    """For every word event, the count of that word's events so far by arrival."""
    use_utc(spark)
    words = (read_table(spark, root, "word_events", ["seq", "word", "recv_time"])
             .where(F.col("word").isNotNull()))
    out = running_count(words, ["word"], [F.col("recv_time"), F.col("seq")],
                        time_bucket("recv_time", WORD_BUCKET_SECONDS), name="n")
    return out.select("seq", "word", "n")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the raw tables, one statement each.

_CLASSIFIED_SQL = """
WITH r AS (
  SELECT seq, word, create_time, recv_time FROM word_events
  WHERE word IS NOT NULL AND create_time IS NOT NULL),
w AS (
  SELECT *, max(create_time) OVER (ORDER BY recv_time, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
         (create_time // 5000) * 5000 AS ws
  FROM r),
c AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 4999 THEN 'on_time'
                 WHEN wm < ws + 4999 + {allowed} THEN 'allowed_late'
                 ELSE 'late' END AS class
  FROM w)
"""

WORD_TABLE_TUMBLE_SQL = _CLASSIFIED_SQL.format(delay=5000, allowed=0) + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*)::BIGINT AS cnt
FROM c WHERE class <> 'late' GROUP BY word, ws
"""

WORD_SQL_TUMBLE_SQL = _CLASSIFIED_SQL.format(delay=5000, allowed=0) + """
SELECT word, count(*)::BIGINT AS cnt, true AS is_add
FROM c WHERE class <> 'late' GROUP BY word, ws
"""

WORD_ORDERED_TUMBLE_SQL = _CLASSIFIED_SQL.format(delay=1, allowed=0) + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*)::BIGINT AS cnt
FROM c WHERE class <> 'late' GROUP BY word, ws
"""

WORD_WINDOW_SUMMARY_SQL = _CLASSIFIED_SQL.format(delay=3000, allowed=0) + """
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       count(*)::BIGINT AS cnt,
       arg_min(seq, (recv_time, seq)) AS first_seq,
       arg_max(seq, (recv_time, seq)) AS last_seq
FROM c WHERE class <> 'late' GROUP BY word, ws
"""

WORD_LATE_SIDE_OUTPUT_SQL = _CLASSIFIED_SQL.format(delay=3000, allowed=0) + """
SELECT seq, word, create_time, epoch_ms(ws) AS window_start
FROM c WHERE class = 'late'
"""

WORD_ALLOWED_LATENESS_SQL = _CLASSIFIED_SQL.format(delay=5000, allowed=2000) + """,
k AS (
  SELECT word, ws, class,
         count(*) FILTER (WHERE class = 'on_time')
           OVER (PARTITION BY word, ws) AS n_on,
         row_number() OVER (PARTITION BY word, ws, class ORDER BY recv_time, seq) AS k
  FROM c)
SELECT word, epoch_ms(ws) AS window_start, epoch_ms(ws + 5000) AS window_end,
       max(n_on)::BIGINT AS cnt, 'on_time' AS kind
FROM k WHERE class = 'on_time' GROUP BY word, ws
UNION ALL
SELECT word, epoch_ms(ws), epoch_ms(ws + 5000), (n_on + k)::BIGINT, 'allowed_late'
FROM k WHERE class = 'allowed_late'
"""

WORD_LATENESS_AUDIT_SQL = _CLASSIFIED_SQL.format(delay=5000, allowed=2000) + """
SELECT seq, word, epoch_ms(ws) AS window_start, wm::BIGINT AS watermark, class FROM c
"""

LATE_WORD_ROWS_SQL = _CLASSIFIED_SQL.format(delay=5000, allowed=2000) + """
SELECT seq, word, epoch_ms(ws) AS window_start, wm::BIGINT AS watermark, class FROM c
WHERE class = 'late'
"""

SLIDING_WINDOW_WORD_COUNT_SQL = """
WITH r AS (
  SELECT word, date_trunc('second', recv_time) AS s FROM word_events
  WHERE word IS NOT NULL),
x AS (
  SELECT word, s AS window_start FROM r
  UNION ALL
  SELECT word, s - INTERVAL 1 SECOND FROM r)
SELECT word, window_start, window_start + INTERVAL 2 SECOND AS window_end,
       count(*)::BIGINT AS n
FROM x GROUP BY word, window_start
"""

WORD_RUNNING_COUNT_SQL = """
SELECT seq, word,
       count(*) OVER (PARTITION BY word ORDER BY recv_time, seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM word_events WHERE word IS NOT NULL
"""

WORD_EVENT_INGEST_SQL = """
SELECT seq, word, epoch_ms(create_time) AS event_time, recv_time
FROM word_events WHERE create_time IS NOT NULL
"""
