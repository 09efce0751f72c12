"""Physical plans have the intended shape: pruned scans with pushed filters,
broadcast lookups, partial top-k before shuffles, no Python in batch jobs."""

import os

import pytest

from eventflow.jobs import actions, lines, logins, orders, sensors, words
from eventflow.streaming.windows import lateness_windows


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


BATCH_JOBS = [words.lateness_firings, words.word_running_count, logins.login_ip_change_alert,
              logins.login_min_gap, sensors.sensor_overheat_alarm, sensors.running_avg_from_second,
              orders.paired_starts, actions.user_action_window_last3, lines.file_word_count_stream,
              sensors.sensor_overheat_count]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_run_without_python_workers(spark, root, job):
    plan = _plan(job(spark, root))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_lookup_is_broadcast_after_size_check(spark, root):
    plan = _plan(logins.age_lookup_broadcast(spark, root))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_last_three_keep_partial_limit_before_shuffle(spark, root):
    plan = _plan(actions.action_last3_per_user_day(spark, root))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_are_pruned_and_filtered(spark, root):
    df = words.word_table_tumble(spark, root)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,word:string,create_time:bigint,recv_time:timestamp>" in text
    assert "isnotnull(word" in text and "isnotnull(create_time" in text


def test_watermark_never_orders_the_whole_feed_in_one_task(spark, root):
    plan = _plan(words.word_lateness_audit(spark, root))
    # The only single-partition exchange feeds the running maximum over bucket
    # maxima, an aggregate table with one row per arrival bucket.
    single = [line for line in plan.splitlines() if "SinglePartition" in line]
    assert len(single) <= 1


@pytest.mark.parametrize("job", [words.word_running_count, words.word_lateness_audit, logins.login_order_within_user],
                         ids=lambda j: j.__name__)
def test_ordered_plans_scan_and_shuffle_their_rows_once(spark, root, job):
    rows = job(spark, root)
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_sliding_counts_hold_no_rows_before_the_shuffle(spark, root):
    plan = _plan(words.sliding_window_word_count(spark, root))
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("Exchange")[-1]


def test_products_of_a_long_visit_are_paired_in_blocks_and_counted_after_the_shuffle(spark):
    seen = spark.range(250).selectExpr("'u' AS user_id", "0L AS visit", "format_string('p%03d', id) AS product_id")
    related = actions.products_seen_together(seen, n=249)
    assert related.where("n_sessions = 1 AND share = 1 AND product_id <> related_id").distinct().count() == 250 * 249
    plan = _plan(related).splitlines()
    assert any("Join" in line and "block" in line for line in plan)
    dealt = [i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line]
    assert dealt and not any("HashAggregate" in line for i in dealt for line in plan[i + 1:i + 3])


def test_lateness_stream_adds_a_batch_to_its_open_windows_without_joining_them(spark, root, tmp_path):
    job = lateness_windows(spark, str(tmp_path), key="word", event_ms="create_time", size_ms=5_000, delay_ms=5_000,
                           allowed_ms=2_000)
    previous = {name: job.load(name, -1) for name in job.states}
    states, _ = job.step(spark.read.parquet(os.path.join(root, "word_events.parquet")), previous, 0, lambda rows: rows)
    assert "FullOuter" not in states["open"]._jdf.queryExecution().analyzed().toString()
