"""The bucketed prefix plan against a single window per key (brute force)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.plans.prefix import Prefix, number_bucket, ordered_prefix


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 9)}"
        t = rnd.randint(0, 2000)
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((key, t, i, value))
    rows += [rows[5], rows[5], rows[17]]  # exact copies
    return rows


def test_bucketed_prefix_equals_one_window_per_key(spark, monkeypatch):
    import eventflow.plans.prefix as prefix_plan

    monkeypatch.setattr(prefix_plan, "CARRY_FANOUT", 3)  # several carry buckets per key
    df = spark.createDataFrame(_rows(), "k string, t long, s long, v int")
    prefixes = [Prefix("n", "count"), Prefix("total", "sum", F.col("v")), Prefix("hi", "max", F.col("v")),
                Prefix("lo", "min", F.col("v")),
                Prefix("last", "max", F.struct("t", "s", "v"))]
    for include_current in (True, False):
        fast = ordered_prefix(df, keys=["k"], order=[F.col("t"), F.col("s")], bucket=number_bucket("t", 97),
                              prefixes=prefixes, include_current=include_current, levels=2)
        end = 0 if include_current else -1
        w = Window.partitionBy("k").orderBy("t", "s").rowsBetween(Window.unboundedPreceding, end)
        slow = df.select("*", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("total"),
                         F.max("v").over(w).alias("hi"), F.min("v").over(w).alias("lo"),
                         F.max(F.struct("t", "s", "v")).over(w).alias("last"))
        cols = ["k", "t", "s", "v", "n", "total", "hi", "lo", "last"]
        assert sorted(map(tuple, fast.select(cols).collect()), key=repr) == \
            sorted(map(tuple, slow.select(cols).collect()), key=repr)


def test_global_prefix_without_key(spark):
    df = spark.createDataFrame(_rows(3, 300), "k string, t long, s long, v int")
    fast = ordered_prefix(df, keys=[], order=[F.col("t"), F.col("s")], bucket=number_bucket("t", 50),
                          prefixes=[Prefix("m", "max", F.col("v"))], include_current=False)
    w = Window.orderBy("t", "s").rowsBetween(Window.unboundedPreceding, -1)
    slow = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, slow.collect()), key=repr)


def test_auto_sized_watermark_equals_fixed(spark):
    import datetime as dt

    from eventflow.plans.watermark import with_watermark_before

    rows = _rows(11, 400)
    t0 = dt.datetime(2026, 3, 2)
    df = spark.createDataFrame([(s, t0 + dt.timedelta(milliseconds=37 * s), v or 0) for _, _, s, v in rows],
                               "seq long, recv_time timestamp, ev long")
    fixed = with_watermark_before(df, F.col("ev"), 5, bucket_seconds=1.0)
    auto = with_watermark_before(df, F.col("ev"), 5, bucket_seconds="auto")
    collapsed = with_watermark_before(df.union(df.limit(40)), F.col("ev"), 5, collapse_copies=True)
    plain = with_watermark_before(df.union(df.limit(40)), F.col("ev"), 5)
    assert sorted(map(tuple, fixed.collect()), key=repr) == sorted(map(tuple, auto.collect()), key=repr)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, collapsed.collect()), key=repr)


def test_empty_inputs(spark):
    from eventflow.operators.lateness import classify_lateness, counted_windows, window_firings
    from eventflow.operators.patterns import earlier_within, ordered_triples

    empty = spark.createDataFrame([], "seq long, recv_time timestamp, word string, create_time long")
    classified = classify_lateness(empty, event_ms="create_time", size_ms=5000, delay_ms=5000, allowed_ms=2000)
    assert classified.count() == 0
    assert counted_windows(classified, ["word"], 5000).count() == 0
    assert window_firings(classified, ["word"], 5000).count() == 0
    rows = spark.createDataFrame([], "k string, ms long, seq long")
    pairs = earlier_within(rows, key="k", time_ms="ms", order=["ms", "seq"], within_ms=1000, carried=[])
    assert ordered_triples(pairs, row_id=["k", "ms", "seq"], order=["ms", "seq"]).count() == 0


def test_collapsed_copies_equal_plain_prefix(spark, monkeypatch):
    import eventflow.plans.prefix as prefix_plan

    monkeypatch.setattr(prefix_plan, "COPY_CHUNK", 2)  # exercise the chunked expansion
    rows = _rows(5, 200)
    rows += [rows[3]] * 6 + [rows[40]] * 2 + [rows[41]] * 3
    df = spark.createDataFrame(rows, "k string, t long, s long, v int")
    prefixes = [Prefix("n", "count"), Prefix("nv", "count", F.col("v")), Prefix("total", "sum", F.col("v")),
                Prefix("hi", "max", F.col("v")), Prefix("lo", "min", F.col("v")),
                Prefix("last", "max", F.struct("t", "s", "v"))]
    for include_current in (True, False):
        args = dict(keys=["k"], order=[F.col("t"), F.col("s")], bucket=number_bucket("t", 97),
                    prefixes=prefixes, include_current=include_current)
        plain = ordered_prefix(df, **args)
        collapsed = ordered_prefix(df, collapse_copies=True, **args)
        assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, collapsed.collect()), key=repr)
