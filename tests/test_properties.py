"""Property tests: distributed plans against a plain sequential simulation.

The simulation walks the rows in arrival order the way a single-threaded
stream processor would; the plans under test compute the same results with
windows, joins and aggregates.  Inputs are small random feeds with ties,
exact window bounds and repeated rows.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators.lateness import classify_lateness, window_firings
from eventflow.operators.patterns import first_following
from eventflow.plans.watermark import with_watermark_before

T0 = dt.datetime(2026, 3, 2)
SIZE, DELAY, ALLOWED = 5000, 3000, 2000

feeds = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40_000)), min_size=1, max_size=40)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _simulate_lateness(events):
    seen, classes = None, []
    for word, ms in events:
        wm = None if seen is None else seen - DELAY
        last = (ms // SIZE) * SIZE + SIZE - 1
        if wm is None or wm < last:
            cls = "on_time"
        elif wm < last + ALLOWED:
            cls = "allowed_late"
        else:
            cls = "late"
        classes.append(cls)
        seen = ms if seen is None else max(seen, ms)
    firings, on_time, refired = Counter(), Counter(), Counter()
    for (word, ms), cls in zip(events, classes):
        if cls == "on_time":
            on_time[(word, ms // SIZE)] += 1
    for key, n in on_time.items():
        firings[(key, n, "on_time")] += 1
    for (word, ms), cls in zip(events, classes):
        if cls == "allowed_late":
            key = (word, ms // SIZE)
            refired[key] += 1
            firings[(key, on_time[key] + refired[key], "allowed_late")] += 1
    return classes, firings


@FAST
@given(feeds)
def test_lateness_classes_and_firings(spark, events):
    rows = [(i, T0 + dt.timedelta(milliseconds=i // 3), w, ms) for i, (w, ms) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, recv_time timestamp, word string, create_time long")
    classified = classify_lateness(df, event_ms="create_time", size_ms=SIZE, delay_ms=DELAY, allowed_ms=ALLOWED)
    expected_classes, expected_firings = _simulate_lateness(events)
    got = {r.seq: r["class"] for r in classified.collect()}
    assert [got[i] for i in range(len(events))] == expected_classes
    firings = Counter(((r.word, int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // SIZE),
                       r.cnt, r.kind) for r in window_firings(classified, ["word"], SIZE).collect())
    assert firings == expected_firings


order_feeds = st.lists(st.tuples(st.sampled_from(["o1", "o2"]), st.sampled_from(["1", "2", "3"]),
                                 st.integers(0, 40).map(lambda m: m * 60_000)), min_size=1, max_size=30)


def _simulate_orders(events, within=15 * 60_000, delay=5000):
    seen, kept = None, []
    for i, (order, status, ms) in enumerate(events):
        if seen is None or ms > seen - delay:
            kept.append((order, status, ms, i))
        seen = ms if seen is None else max(seen, ms)
    matched, timed_out = set(), set()
    for order, status, ms, i in kept:
        if status != "1":
            continue
        later = sorted((m, j) for o, s, m, j in kept if o == order and s == "2" and (m, j) > (ms, i))
        if later and later[0][0] - ms < within:
            matched.add((i, later[0][1]))
        else:
            timed_out.add(i)
    return matched, timed_out


@FAST
@given(order_feeds)
def test_payment_pairing(spark, events):
    rows = [(i, T0 + dt.timedelta(seconds=i), o, s, ms) for i, (o, s, ms) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, recv_time timestamp, order_id string, status string, ms long")
    marked = with_watermark_before(df, F.col("ms"), 5000)
    kept = marked.where(F.col("watermark").isNull() | (F.col("ms") > F.col("watermark")))
    paired = first_following(kept, keys=["order_id"], order=["ms", "seq"],
                             bucket=-F.floor(F.col("ms") / F.lit(600_000)),
                             is_match=F.col("status") == "2", carried=[], name="pay")
    starts = paired.where(F.col("status") == "1").collect()
    ok = [r for r in starts if r.pay is not None and r.pay.ms - r.ms < 15 * 60_000]
    matched = {(r.seq, r.pay.seq) for r in ok}
    timed_out = {r.seq for r in starts} - {r.seq for r in ok}
    assert (matched, timed_out) == _simulate_orders(events)


readings = st.lists(st.tuples(st.sampled_from(["s1", "s2"]), st.integers(0, 12).map(lambda m: m * 30_000),
                              st.integers(0, 5)), min_size=1, max_size=25)


@FAST
@given(readings)
def test_overheat_triples_match_enumeration(spark, raw):
    from pyspark.sql import Window

    from eventflow.operators.patterns import earlier_within, ordered_triples

    # Each reading may appear twice as an exact copy (same seq).
    rows = []
    for i, (sensor, ms, copies) in enumerate(raw):
        rows += [(sensor, ms, i)] * (2 if copies == 0 else 1)
    df = spark.createDataFrame(rows, "sensor string, ms long, seq long")
    df = df.withColumn("copy", F.row_number().over(Window.partitionBy("sensor", "seq", "ms").orderBy("ms")))
    pairs = earlier_within(df, key="sensor", time_ms="ms", order=["ms", "seq", "copy"], within_ms=120_000,
                           carried=[])
    got = Counter((r.sensor, r.first.seq, r.second.seq, r.seq) for r in ordered_triples(
        pairs, row_id=["sensor", "ms", "seq", "copy"], order=["ms", "seq", "copy"]).collect())

    ordered = sorted((s, ms, seq, k) for k, (s, ms, seq) in enumerate(rows))
    expected = Counter()
    for a in ordered:
        for b in ordered:
            for c in ordered:
                same = a[0] == b[0] == c[0]
                if same and (a[1], a[2], a[3]) < (b[1], b[2], b[3]) < (c[1], c[2], c[3]) and c[1] - a[1] < 120_000:
                    expected[(a[0], a[2], b[2], c[2])] += 1
    assert got == expected


logins_feed = st.lists(st.tuples(st.sampled_from(["u", "v"]), st.sampled_from(["A", "B", "C"]),
                                 st.integers(0, 6)), min_size=1, max_size=30)


@FAST
@given(logins_feed)
def test_retained_login_flags(spark, feed):
    from eventflow.operators.running import retained_before
    from eventflow.plans.prefix import number_bucket

    rows = [(i, T0 + dt.timedelta(seconds=i), user, ip, T0 + dt.timedelta(minutes=t))
            for i, (user, ip, t) in enumerate(feed)]
    df = spark.createDataFrame(rows, "seq long, recv_time timestamp, user string, ip string, t timestamp")
    out = retained_before(df, ["user"], ["recv_time", "seq"], ["t"], ["ip"], number_bucket("seq", 4), "kept")
    got = {r.seq: (r.kept.ip if r.kept else None) for r in out.collect()}

    kept, expected = {}, {}
    for seq, _, user, ip, t in rows:
        previous = kept.get(user)
        expected[seq] = previous[1] if previous else None
        if previous is None or t >= previous[0]:
            kept[user] = (t, ip)
    assert got == expected
