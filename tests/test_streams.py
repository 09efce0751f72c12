"""Streaming jobs: equal to the batch results, whatever the micro-batch cuts,
and after a stop and restart on the same checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from eventflow.jobs import actions, lines, logins, members, orders, sensors, streams, words
from eventflow.session import fresh_path
from eventflow.sources.tables import read_table
from eventflow.streaming.batch_state import run_batches
from eventflow.streaming.replay import Replay
from eventflow.streaming.windows import lateness_windows
from oracle import diff, spark_rows

PAIRS = [
    (streams.word_event_ingest, words.WORD_EVENT_INGEST_SQL),
    (streams.word_window_stream, words.WORD_TABLE_TUMBLE_SQL),
    (streams.word_lateness_stream, words.WORD_ALLOWED_LATENESS_SQL),
    (streams.word_running_count_stream, words.WORD_RUNNING_COUNT_SQL),
    (streams.sliding_window_word_count_stream, words.SLIDING_WINDOW_WORD_COUNT_SQL),
    (streams.sensor_running_avg_stream, sensors.RUNNING_AVG_FROM_SECOND_SQL),
    (streams.sensor_alarm_stream, sensors.SENSOR_OVERHEAT_ALARM_SQL),
    (streams.sensor_latest_kv_stream, sensors.SENSOR_LATEST_KEY_VALUE_SQL),
    (streams.login_ip_change_stream, logins.LOGIN_IP_CHANGE_ALERT_SQL),
    (streams.login_ip_match_stream, logins.LOGIN_IP_CHANGE_MATCH_SQL),
    (streams.order_timeout_stream, orders.ORDER_PAYMENT_TIMEOUT_SQL),
    (streams.action_window_stream, actions.USER_ACTION_WINDOW_LAST3_SQL),
    (streams.member_csv_stream, members.MEMBER_CSV_INGEST_SQL),
    (streams.file_word_count_stream, lines.FILE_WORD_COUNT_STREAM_SQL),
    (streams.collection_source, streams.COLLECTION_SOURCE_SQL),
    (streams.user_session_stream, streams.USER_SESSION_STREAM_SQL),
    (streams.socket_line_ingest_counts, streams.SOCKET_LINE_INGEST_COUNTS_SQL),
    (streams.click_purchase_attribution_stream, streams.CLICK_PURCHASE_ATTRIBUTION_STREAM_SQL),
]


def test_streams_equal_batch_results(spark, data_root, monkeypatch):
    monkeypatch.setattr(streams, "REPLAY_SLICES", 3)
    root = os.path.join(data_root, "sf0.001")
    failures = {}
    for job, sql in PAIRS:
        found = diff(job(spark, root), root, sql)
        if found:
            failures[job.__name__] = found
    assert failures == {}


def test_second_outputs_of_streams(spark, data_root, monkeypatch):
    monkeypatch.setattr(streams, "REPLAY_SLICES", 3)
    root = os.path.join(data_root, "sf0.001")
    _, matches = streams.order_timeout_stream_outputs(spark, root)
    assert diff(matches, root, orders.ORDER_PAYMENT_MATCH_SQL) == ""
    _, late = streams.word_lateness_stream_outputs(spark, root)
    assert diff(late, root, words.LATE_WORD_ROWS_SQL) == ""
    dropped = streams.sensor_alarm_stream_dropped(spark, root)
    assert diff(dropped, root, streams.SENSOR_ALARM_STREAM_DROPPED_SQL) == ""


def _lateness_job(spark, root=None):
    return lateness_windows(spark, root or fresh_path(spark, "lateness"), key="word", event_ms="create_time",
                            size_ms=5_000, delay_ms=5_000, allowed_ms=2_000)


class Stopped(Exception):
    """Stands for a run that is cut off."""


RESUMABLE = [(streams.login_ip_change_stream, logins.LOGIN_IP_CHANGE_ALERT_SQL),
             (streams.word_event_ingest, words.WORD_EVENT_INGEST_SQL),
             (streams.word_lateness_stream, words.WORD_ALLOWED_LATENESS_SQL),
             (streams.user_session_stream, streams.USER_SESSION_STREAM_SQL),
             (streams.socket_line_ingest_counts, streams.SOCKET_LINE_INGEST_COUNTS_SQL),
             (streams.click_purchase_attribution_stream, streams.CLICK_PURCHASE_ATTRIBUTION_STREAM_SQL),
             (streams.order_timeout_stream, orders.ORDER_PAYMENT_TIMEOUT_SQL)]


@pytest.mark.parametrize("job,sql", RESUMABLE, ids=[job.__name__ for job, _ in RESUMABLE])
def test_stopped_job_goes_on_in_its_folder(spark, data_root, monkeypatch, job, sql):
    """Other cuts than above, a stop after the second slice was staged, then a second run."""
    monkeypatch.setattr(streams, "REPLAY_SLICES", 4)
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "stopped")
    write_next = Replay._write_next

    def stop_after_two(feed):
        write_next(feed)
        if feed.written == 2:
            raise Stopped

    monkeypatch.setattr(Replay, "_write_next", stop_after_two)
    with pytest.raises(Stopped):
        job(spark, root, folder)
    monkeypatch.setattr(Replay, "_write_next", write_next)
    assert diff(job(spark, root, folder), root, sql) == ""


def test_far_login_time_passes_the_stream(spark, tmp_path):
    # Logins made up for the test; the second has the last time that can be written.
    rows = [(1, "10.0.0.1", "ada", "2024-01-01 00:00:00", 0), (2, "10.0.0.2", "ada", "9999-12-31 23:59:59", 5),
            (3, "10.0.0.1", "ada", "2024-01-01 00:00:09", 9)]
    table = spark.createDataFrame(rows, "seq long, ip string, username string, time string, at int")
    table.select("seq", "ip", "username", "time", F.timestamp_seconds("at").alias("recv_time")).write.parquet(
        str(tmp_path / "logins.parquet"))
    found = streams.login_ip_change_stream(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.prev_ip, r.changed) for r in found] == [(None, False), ("10.0.0.1", True), ("10.0.0.2", True)]


def test_word_counts_are_written_as_text(spark, data_root):
    root, folder = os.path.join(data_root, "sf0.001"), fresh_path(spark, "word-text")
    rows = streams.file_word_count_stream(spark, root, folder)
    written = [r.value for r in spark.read.text(os.path.join(folder, "text")).collect()]
    assert sorted(written) == sorted(f"({r.word},{r.n})" for r in rows.collect())


def test_sql_filter_over_a_stream(spark, data_root):
    from eventflow.operators.ingest import parse_member_lines
    from eventflow.streaming.sql import sql_over_stream

    root = os.path.join(data_root, "sf0.001")
    feed = Replay(read_table(spark, root, "member_lines"), fresh_path(spark, "member-replay"),
                  arrival_time="line_no", slices=3)
    parsed = parse_member_lines(feed.stream).valid
    adults = sql_over_stream(parsed, "member_stream", "SELECT id, name, age FROM member_stream WHERE age > 20")
    query = adults.writeStream.format("memory").queryName("member_adults").outputMode("append").start()
    feed.run(query.processAllAvailable)
    query.stop()
    assert diff(spark.table("member_adults"), root, members.MEMBER_SQL_FILTER_SQL) == ""


def test_native_watermark_windows_in_one_batch(spark, data_root):
    from eventflow.streaming.windows import native_window_counts

    root = os.path.join(data_root, "sf0.001")
    replay = Replay(read_table(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"]),
                    fresh_path(spark, "native-replay"), arrival_time="recv_time", slices=1)
    feed = replay.stream.where(F.col("word").isNotNull() & F.col("create_time").isNotNull())
    counts = native_window_counts(feed.withColumn("event_time", F.timestamp_millis("create_time")),
                                  key="word", event_time="event_time", size="5 seconds", delay="5 seconds")
    query = counts.writeStream.format("memory").queryName("native_counts").outputMode("update").start()
    replay.run(query.processAllAvailable)
    query.stop()
    # One micro-batch: nothing is late yet, so every row is counted once.
    total = spark.table("native_counts").agg(F.sum("cnt")).first()[0]
    expected = read_table(spark, root, "word_events").where("word IS NOT NULL AND create_time IS NOT NULL")
    assert total == expected.count()


def test_member_stream_reports_skips_per_batch(spark, data_root, monkeypatch):
    monkeypatch.setattr(streams, "REPLAY_SLICES", 3)
    root = os.path.join(data_root, "sf0.001")
    rows, report = streams.member_csv_stream_report(spark, root)
    report = report.collect()
    lines = read_table(spark, root, "member_lines").count()
    assert len(report) >= 2
    assert sum(r["lines"] for r in report) == lines
    assert sum(r["skipped"] for r in report) == lines - rows.count()


def test_finished_job_accepts_no_more_input(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    table = read_table(spark, root, "word_events", ["seq", "word", "create_time", "recv_time"])
    checkpoint = fresh_path(spark, "ckpt")
    job = _lateness_job(spark)

    def run(rows):
        feed = Replay(rows, fresh_path(spark, "replay"), arrival_time="recv_time", slices=1)
        feed.run(lambda: run_batches(feed.stream, _lateness_job(spark, job.root), checkpoint))

    run(table.limit(50))
    with pytest.raises(Exception, match="already ended"):
        run(table)


def test_replay_goes_on_after_a_stop_while_it_wrote_a_slice(spark, tmp_path, monkeypatch):
    rows, folder = spark.range(100).withColumnRenamed("id", "at"), str(tmp_path / "feed")
    monkeypatch.setattr("eventflow.streaming.replay.rename", lambda *args: (_ for _ in ()).throw(Stopped))
    with pytest.raises(Stopped):
        Replay(rows, folder, arrival_time="at", slices=4)
    monkeypatch.undo()
    first = Replay(rows, folder, arrival_time="at", slices=4)
    first._write_next()
    monkeypatch.setattr("eventflow.streaming.replay.rename", lambda *args: (_ for _ in ()).throw(Stopped))
    with pytest.raises(Stopped):
        first._write_next()
    monkeypatch.undo()
    again, calls = Replay(rows, folder, arrival_time="at", slices=9), []
    again.run(lambda: calls.append(again.written))
    assert calls == [1, 2, 3, 4] and spark.read.parquet(f"{folder}/slice-*").count() == 100


def test_visits_end_after_more_than_five_minutes(spark, tmp_path):
    # Actions made up for the test: one after exactly 5 minutes, one repeated, one a microsecond too late, one unusable.
    line = '{"userID": "ada", "eventTime": "2026-03-02 00:00:00", "productID": "%s"}'
    rows = [(1, line % "a", 0), (2, line % "b", 300_000_000), (2, line % "b", 300_000_000), (3, "{", 400_000_000),
            (4, line % "a", 600_000_001)]
    table = spark.createDataFrame(rows, "seq long, value string, at long")
    table.select("seq", "value", F.timestamp_micros(F.col("at") + 10 ** 15).alias("recv_time")).write.parquet(
        str(tmp_path / "action_log.parquet"))
    folder = str(tmp_path / "job")
    found = streams.user_session_stream(spark, str(tmp_path), folder).orderBy("session_start").collect()
    assert [(r.n_actions, r.n_products) for r in found] == [(2, 2), (1, 1)]
    assert [r.seq for r in spark.read.parquet(f"{folder}/quarantine").collect()] == [3]


def test_lines_keep_their_breaks(spark, tmp_path):
    rows = [(1, "a", "one\r\ntwo\n", 60), (2, "a", "", 119), (3, "A", " \u4e2d\U0001f600", 120)]
    table = spark.createDataFrame(rows, "seq long, source string, value string, at long")
    table.select("seq", "source", "value", F.timestamp_seconds("at").alias("recv_time")).write.parquet(
        str(tmp_path / "line_feed.parquet"))
    found = streams.socket_line_ingest_counts(spark, str(tmp_path))
    assert sorted((r.source, r.n_lines, r.n_chars) for r in found.collect()) == [("A", 1, 3), ("a", 2, 9)]
