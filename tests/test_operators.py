"""Operators on small hand-built inputs with known answers."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventflow.operators.ingest import ingest_actions, parse_member_lines, parse_member_lines_counted
from eventflow.operators.lateness import classify_lateness, counted_windows, late_rows, window_firings
from eventflow.operators.lookup import latest_per_key, lookup_required, lookup_with_default
from eventflow.operators.patterns import earlier_within, first_following, ordered_triples
from eventflow.operators.routing import connect, place_by, route_labels, select_route, spread_evenly, tag_partition
from eventflow.operators.running import previous_row, retained_before, running_count, running_mean, running_sum
from eventflow.operators.text import matching_line_counts, pass_through_counting, word_counts
from eventflow.plans.prefix import number_bucket

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _arrivals(spark, rows, schema):
    """Rows given in arrival order get seq 1.. and recv_time one second apart."""
    data = [(i + 1, T0 + dt.timedelta(seconds=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, recv_time timestamp, " + schema)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_running_count_and_sum(spark):
    words = _arrivals(spark, [("kiwi",), ("fig",), ("kiwi",), ("kiwi",), ("plum",)], "word string")
    out = running_count(words, ["word"], [F.col("recv_time"), F.col("seq")], number_bucket("seq", 2))
    assert [(r.word, r.n) for r in out.orderBy("seq").collect()] == [
        ("kiwi", 1), ("fig", 1), ("kiwi", 2), ("kiwi", 3), ("plum", 1)]
    pairs = _arrivals(spark, [("x", 7), ("y", 1), ("x", 10), ("y", 4), ("z", 0)], "k string, n int")
    out = running_sum(pairs, ["k"], F.col("n"), [F.col("seq")], number_bucket("seq", 3))
    assert [(r.k, r.total) for r in out.orderBy("seq").collect()] == [
        ("x", 7), ("y", 1), ("x", 17), ("y", 5), ("z", 0)]


def test_running_mean_from_second_and_third(spark):
    one = _arrivals(spark, [(8, 10), (8, 20), (8, 60), (8, 30)], "k long, v int")
    out = running_mean(one, ["k"], F.col("v"), [F.col("seq")], number_bucket("seq", 2), min_count=2)
    assert [r.avg for r in out.orderBy("seq").collect()] == [15.0, 30.0, 30.0]
    two = _arrivals(spark, [(7, 2), (9, 1), (7, 4), (9, 1), (7, 12), (9, 10)], "k long, v int")
    out = running_mean(two, ["k"], F.col("v"), [F.col("seq")], None, min_count=3)
    assert _sorted((r.k, r.avg) for r in out.collect()) == [(7, 6.0), (9, 4.0)]


def test_retained_login_change(spark):
    # Address A at second 0, B at 10, A at 20, A at 30, B at 150: 10, 20 and 150 are changes.
    rows = [("A", 0), ("B", 10), ("A", 20), ("A", 30), ("B", 150)]
    logins = _arrivals(spark, [("u", ip, T0 + dt.timedelta(seconds=s)) for ip, s in rows],
                       "user string, ip string, t timestamp")
    out = retained_before(logins, ["user"], ["recv_time", "seq"], ["t"], ["ip"], number_bucket("seq", 2), "kept")
    flagged = [r.seq for r in out.where(F.col("kept.ip") != F.col("ip")).collect()]
    assert sorted(flagged) == [2, 3, 5]
    # Out of order: A at 100, B at 50, A at 110: only B differs from the retained A.
    rows = [("A", 100), ("B", 50), ("A", 110)]
    logins = _arrivals(spark, [("u", ip, T0 + dt.timedelta(seconds=s)) for ip, s in rows],
                       "user string, ip string, t timestamp")
    out = retained_before(logins, ["user"], ["recv_time", "seq"], ["t"], ["ip"], None, "kept")
    assert [r.seq for r in out.where(F.col("kept.ip") != F.col("ip")).collect()] == [2]


def test_adjacent_change_within_120_seconds(spark):
    data = [(i + 1, T0 + dt.timedelta(seconds=s), "u", ip)
            for i, (ip, s) in enumerate([("A", 0), ("B", 10), ("A", 20), ("A", 30), ("B", 150)])]
    logins = spark.createDataFrame(data, "seq long, recv_time timestamp, user string, ip string")
    out = previous_row(logins, ["user"], ["recv_time", "seq"], ["ip"], number_bucket("seq", 2), "prev")
    gap = F.unix_micros("recv_time") - F.unix_micros("prev.recv_time")
    hits = out.where((F.col("prev.ip") != F.col("ip")) & (gap < 120_000_000))
    assert sorted(r.seq for r in hits.collect()) == [2, 3]


def test_overheat_triples(spark):
    temps = [(40, 0), (39, 1), (41, 2), (42, 3), (43, 4), (44, 5)]
    rows = spark.createDataFrame([("s", m * 60_000, i + 1, 1) for i, (t, m) in enumerate(temps) if t >= 40],
                                 "sensor string, ms long, seq long, copy long")
    pairs = earlier_within(rows, key="sensor", time_ms="ms", order=["ms", "seq", "copy"],
                           within_ms=5 * 60_000, carried=[])
    triples = ordered_triples(pairs, row_id=["sensor", "ms", "seq", "copy"], order=["ms", "seq", "copy"])
    ends = [r.ms // 60_000 for r in triples.collect()]
    assert len(ends) == 7 and sorted(ends) == [3, 4, 4, 4, 5, 5, 5]


def _orders(spark, events):
    data = [("o", i + 1, m * 60_000, status == "2", status) for i, (status, m) in enumerate(events)]
    df = spark.createDataFrame(data, "order_id string, seq long, ms long, is_end boolean, status string")
    paired = first_following(df, keys=["order_id"], order=["ms", "seq"], bucket=-F.floor(F.col("ms") / 3_600_000),
                             is_match=F.col("is_end"), carried=[], name="pay")
    starts = paired.where(F.col("status") == "1")
    ok = F.coalesce(F.col("pay.ms") - F.col("ms") < 15 * 60_000, F.lit(False))
    return ([(r.seq, r.pay.seq) for r in starts.where(ok).collect()],
            [r.seq for r in starts.where(~ok).collect()])


def test_first_payment_after_creation(spark):
    assert _orders(spark, [("1", 0), ("3", 1), ("2", 5), ("2", 6)]) == ([(1, 3)], [])
    matched, _ = _orders(spark, [("1", 0), ("1", 1), ("2", 5)])
    assert sorted(matched) == [(1, 3), (2, 3)]
    assert _orders(spark, [("1", 0)]) == ([], [1])
    assert _orders(spark, [("1", 0), ("2", 15)]) == ([], [1])
    assert _orders(spark, [("2", 0)]) == ([], [])


BASE_MS = 1700000000000


def _second(ts):
    """Seconds of a window start after the fixture's base time."""
    return (int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - BASE_MS) // 1000


def _timed(spark, arrivals, base=BASE_MS):
    data = [(i + 1, T0 + dt.timedelta(seconds=i), "pear", base + 1000 * s) for i, s in enumerate(arrivals)]
    return spark.createDataFrame(data, "seq long, recv_time timestamp, word string, create_time long")


def test_late_side_output(spark):
    rows = _timed(spark, [11, 14, 17, 19, 12, 24, 16, 21])
    classified = classify_lateness(rows, event_ms="create_time", size_ms=5000, delay_ms=3000, bucket_seconds=2)
    counts = {(_second(r.window_start), r.cnt) for r in counted_windows(classified, ["word"], 5000).collect()}
    assert counts == {(10, 2), (15, 2), (20, 2)}
    assert sorted(r.seq for r in late_rows(classified).collect()) == [5, 7]


def test_allowed_lateness_refires(spark):
    rows = _timed(spark, [31, 33, 38, 41, 32, 43, 46, 34])
    classified = classify_lateness(rows, event_ms="create_time", size_ms=5000, delay_ms=5000, allowed_ms=2000,
                                   bucket_seconds=3)
    fired = _sorted((_second(r.window_start), r.cnt, r.kind)
                    for r in window_firings(classified, ["word"], 5000).collect())
    assert [f for f in fired if f[0] == 30] == [(30, 2, "on_time"), (30, 3, "allowed_late")]
    assert (35, 1, "on_time") in fired and (40, 2, "on_time") in fired
    assert [r.seq for r in late_rows(classified).collect()] == [8]


def test_lookups(spark):
    names = spark.createDataFrame([(4, "Ana"), (5, "Björn"), (8, "Chloé")], "id int, name string")
    ages = spark.createDataFrame([(4, "51"), (8, "27")], "id int, age string")
    joined = names.join(ages, "id").orderBy("id")
    assert [tuple(r) for r in joined.collect()] == [(4, "Ana", "51"), (8, "Chloé", "27")]

    dim = spark.createDataFrame([("ana", 51, 1), ("bo", 64, 1), ("cy", 27, 1), ("ana", 52, 2)],
                                "name string, age int, version int")
    probes = spark.createDataFrame([("ana",), ("cy",), ("dee",), ("bo",), ("ana",)], "name string")
    out = lookup_with_default(probes, latest_per_key(dim, "name", ["age"], ["version"]),
                              probe_key="name", dim_key="name", values=["age"], defaults={"age": 20})
    assert _sorted(tuple(r) for r in out.collect()) == _sorted(
        [("ana", 52), ("cy", 27), ("dee", 20), ("bo", 64), ("ana", 52)])

    scores = spark.createDataFrame([(4, "art", 71), (77, "music", 12)], "id int, subject string, score int")
    with pytest.raises(Exception, match="unknown id: 77"):
        lookup_required(scores, names, probe_key="id", dim_key="id", values=["name"], what="id").count()


def test_csv_lines_and_skip_count(spark):
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(
        ["id,name,age", "1,a,30", "x,b,31", "3,c", "4,d,", "5,e,33,extra", "", '6,"x,y",7'])],
        "line_no long, value string")
    assert sorted(r.id for r in parse_member_lines(lines).valid.collect()) == [1, 5]
    parsed, observation = parse_member_lines_counted(lines)
    parsed.collect()
    assert observation.get == {"lines": 8, "skipped": 6}


def test_json_actions(spark):
    # Action lines made up for this test, including broken and misspelt ones.
    good = '{"userID": "tamsin", "eventTime": "2031-04-07 16:20:05", "productID": "lamp", "productPrice": 3.75}'
    values = [good, '{"productPrice": "1e2", "eventTime": "2031-04-07 16:20:09", "userID": "tamsin"}',
              '{"userId": "odo", "eventTime": "2031-04-07 16:21:00"}',
              '{"userID": null, "eventTime": "2031-04-07 16:21:00"}',
              '{"userID": "odo", "eventTime": "2031-4-7 16:21:00"}',
              '{"userID": "odo", "eventTime": "2031-04-07 16:2', '', None,
              good + ',"z":1', good + ", 1", good + "]", good + "}", good + " x", f"[{good}]", good + good]
    raw = _arrivals(spark, [(v,) for v in values], "value string")
    split = ingest_actions(raw)
    assert _sorted((r.user_id, r.product_id, r.product_price) for r in split.valid.collect()) == _sorted([
        ("tamsin", None, 100.0), ("tamsin", "lamp", 3.75)])
    assert split.quarantine.count() == len(values) - 2


def test_text_counts_and_routes(spark):
    lines = spark.createDataFrame([("Exception exception",), ("ok",), ("IOException",)], "value string")
    assert tuple(matching_line_counts(lines, "exception").first()) == (3, 2)
    observed, observation = pass_through_counting(lines, "exception")
    assert observed.count() == 3 and observation.get["n_matching"] == 2
    counts = word_counts(spark.createDataFrame([("a  b  ",), ("a",), ("",)], "value string"))
    assert _sorted(tuple(r) for r in counts.collect()) == [("", 2), ("a", 2), ("b", 1)]

    routed = route_labels(spark.createDataFrame([("a job on hadoop",), ("nothing of note",)], "value string"),
                          [("first", F.col("value").contains("hadoop"))], default="second")
    assert [r.routes for r in routed.collect()] == [["first"], ["second"]]
    assert select_route(routed, "second", ["first", "second"]).count() == 1
    with pytest.raises(ValueError):
        select_route(routed, "frist", ["first", "second"])


def test_placement_and_connect(spark):
    lines = spark.createDataFrame([("say hello",), ("quiet",), ("hello again",), ("no greeting",), ("bye",)],
                                  "value string")
    labelled = lines.withColumn("part", F.when(F.col("value").contains("hello"), 0).otherwise(1))
    placed = place_by(labelled, F.col("part"), 2).withColumn("pid", F.spark_partition_id())
    assert all(r.part == r.pid for r in placed.collect())
    numbers = spark.range(0, 60).where(F.col("id") > 11)
    spread = tag_partition(spread_evenly(numbers, 4), "part")
    sizes = [r["count"] for r in spread.groupBy("part").count().collect()]
    assert sum(sizes) == 48 and len(sizes) == 4 and max(sizes) - min(sizes) <= 4

    texts = spark.createDataFrame([("north ",), ("south ",)], "value string")
    nums = spark.createDataFrame([(6,), (9,)], "n int")
    out = connect(texts, nums, lambda t: t.select(F.concat("value", F.lit("abc")).alias("s")),
                  lambda m: m.select((F.col("n") * 2).alias("n")))
    assert _sorted(tuple(r) for r in out.collect()) == _sorted(
        [("north abc", None), ("south abc", None), (None, 12), (None, 18)])


def test_collection_as_table_and_stream(spark, tmp_path):
    from eventflow.sources.collection import collection_stream, collection_table, in_list_order

    rows = [("b",), ("a",), ("b",), (None,)]
    assert [r.value for r in collection_table(spark, rows, "value string").collect()] == ["b", "a", "b", None]
    feed = collection_stream(spark, rows, "value string", str(tmp_path / "feed"), slices=2)
    query = feed.stream.writeStream.format("memory").queryName("collection_feed").start()
    feed.run(query.processAllAvailable)
    query.stop()
    assert [r.value for r in in_list_order(spark.table("collection_feed")).collect()] == ["b", "a", "b", None]


def test_delimited_lines(spark):
    from eventflow.sources.delimited import parse_delimited

    lines = spark.createDataFrame([("id|name|age",), ("1|a|30",), ("x|b|31",), ("3|c",), ("4|d|",),
                                   ("5|e|33|extra",), ("6| f |2147483648",)], "value string")
    split = parse_delimited(lines, [("id", "int"), ("name", "string"), ("age", "int")], sep="|")
    assert sorted(tuple(r) for r in split.valid.collect()) == [(1, "a", 30), (5, "e", 33)]
    assert split.quarantine.count() == 5


def test_map_partitions_appends_text(spark):
    from eventflow.operators.partitions import append_text, map_partitions

    df = spark.createDataFrame([(1, "left shoe "), (2, "")], "line_id long, value string")
    out = map_partitions(df, append_text("value", "result"), df.schema)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "left shoe result"), (2, "result")]


class FolderStore:
    """Made-up key-value client for the test: one file per key in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def put_many(self, pairs):
        import os

        for key, value in pairs:
            tmp = os.path.join(self.folder, f".{key}.tmp")
            with open(tmp, "w", encoding="utf-8") as handle:
                handle.write(value)
            os.replace(tmp, os.path.join(self.folder, key))

    def close(self):
        pass


def test_key_value_upsert_through_client(spark, tmp_path):
    import sys

    from pyspark import cloudpickle

    from eventflow.sinks.key_value import latest_pairs, upsert_with_client

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    readings = _arrivals(spark, [("s1", "20"), ("s2", "21"), ("s1", "22"), ("s2", None), ("s3", "x")],
                         "sensor string, temperature string")
    pairs = latest_pairs(readings, key="sensor", value="temperature", order=["recv_time", "seq"])
    folder = str(tmp_path)
    for _ in range(2):  # writing the same pairs again changes nothing
        upsert_with_client(pairs, lambda: FolderStore(folder))
    stored = {name: open(tmp_path / name, encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    assert stored == {"s1": "22", "s2": "21", "s3": "x"}


def test_exception_lines_written_and_counted(spark, data_root, tmp_path):
    from eventflow.jobs.lines import export_lines_counting_exceptions

    root = os.path.join(data_root, "sf0.001")
    counts = export_lines_counting_exceptions(spark, root, str(tmp_path / "lines"))
    written = spark.read.text(str(tmp_path / "lines"))
    assert counts["n_lines"] == written.count() == spark.read.parquet(f"{root}/text_lines.parquet").count()
    expected = written.where(F.lower("value").contains("exception")).count()
    assert counts["n_matching"] == expected


def test_action_lines_hold_one_object_and_json_numbers(spark):
    from eventflow.operators import ingest

    # Lines made up for the test; some are deliberately broken.
    line = '{"userID":"u","eventTime":"2026-03-02 00:00:00","productID":"p","productPrice":%s}'
    prices = {'"10.5"': 10.5, '"NaN"': None, '"10d"': None, '" 10 "': None, '"0x1p3"': None, "7": 7.0, '"1e2"': 100.0}
    lines = [line % price for price in prices] + [line % 1 + " xyz", line % 1 + line % 2, "", None]
    raw = spark.createDataFrame([(n, v, T0) for n, v in enumerate(lines)], "seq long, value string, recv_time timestamp")
    split = ingest.ingest_actions(raw)
    assert [r.product_price for r in split.valid.orderBy("seq").collect()] == list(prices.values())
    assert split.quarantine.count() == 4


def test_address_groups_reach_through_other_accounts(spark):
    from eventflow.jobs.logins import address_groups

    # Names and addresses made up for the test: a chain of 40 accounts, an address with 300 accounts, and one on its own.
    uses = [(f"c{n:02}", f"10.0.0.{n + k}") for n in range(40) for k in (0, 1)]
    uses += [(f"h{n:03}", "hub") for n in range(300)] + [("alone", "x"), ("alone", "y"), ("alone", "y")]
    found = {r.account: tuple(r)[1:] for r in address_groups(spark.createDataFrame(uses, "account string, address string")).collect()}
    assert found == ({f"c{n:02}": ("c00", 40, 41) for n in range(40)} | {f"h{n:03}": ("h000", 300, 1) for n in range(300)}
                     | {"alone": ("alone", 1, 2)})
