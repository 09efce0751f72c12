"""Column expressions on hand-built edge cases."""

import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.parse import space_tokens, strict_int, strict_utc_timestamp


def test_strict_time_accepts_only_exact_real_times(spark):
    texts = ["2026-03-05 07:04:01", "2026-3-5 7:04:01", "2026-03-05T07:04:01Z", "0000-00-00 00:00:00",
             "2026-02-30 00:00:00", "2026-02-28 00:00:60", "2026-02-28 24:00:00", " 2026-03-05 07:04:01",
             "2026-03-05 07:04:01\n", "junk", None, "2024-02-29 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_utc_timestamp("t")).collect()]
    expected = [dt.datetime(2026, 3, 5, 7, 4, 1)] + [None] * 10 + [dt.datetime(2024, 2, 29, 23, 59, 59)]
    assert got == expected


def test_strict_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-03-05 07:04:01",)], "t string")
        millis = df.select(F.unix_millis(strict_utc_timestamp("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert millis == int(dt.datetime(2026, 3, 5, 7, 4, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_strict_int(spark):
    texts = ["42", "-7", "007", "+3", " 5", "5 ", "4.0", "", None, "2147483647", "2147483648", "-2147483648",
             "NaN", "ERR", "-999", "１２"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int("t")).collect()]
    assert got == [42, -7, 7, None, None, None, None, None, None, 2147483647, None, -2147483648,
                   None, None, -999, None]


def test_space_tokens_follow_java_split(spark):
    # Lines as in the tokenising rule: trailing empties dropped, leading and inner kept.
    lines = ["a  b  ", " a", "", "  ", "a\tb c", "x"]
    df = spark.createDataFrame([(t,) for t in lines], "v string")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb", "c"], ["x"]]
