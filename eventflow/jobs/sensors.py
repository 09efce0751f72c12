"""Jobs over ``sensor_readings``: typed ingest, running means and overheating.

Measurements arrive as text; a temperature is usable only as a plain decimal
integer.  Readings arrive in ``(recv_time, seq)`` order.  One shared sensor
is far busier than the rest, so per-sensor jobs use bucketed plans.

Overheating is the pattern "three readings of a sensor at 40 degrees or more,
in (time, seq) order, the third less than 5 minutes after the first", with
overlapping matches.  A reading whose time is earlier than that of some
earlier arrival (of any sensor) is dropped as late first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.parse import strict_int, strict_utc_timestamp
from eventflow.operators.ingest import ingest_sensor_readings
from eventflow.operators.patterns import count_earlier_within, earlier_within, ordered_triples
from eventflow.operators.running import running_count, running_mean
from eventflow.plans.prefix import time_bucket
from eventflow.plans.watermark import with_watermark_before
from eventflow.session import fresh_path, stored, use_utc
from eventflow.sinks.files import write_outputs
from eventflow.sinks.key_value import KeyValueClient, latest_pairs, upsert_with_client
from eventflow.sources.tables import read_table

# Per-key arrival buckets; the global watermark uses its own 1 s default.
ARRIVAL_BUCKET_SECONDS = 60.0
HOT_DEGREES = 40
OVERHEAT_WITHIN_MS = 5 * 60 * 1000
_ORDER = ["ms", "seq", "copy"]


def sensor_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Typed readings; rows with an unusable ``date`` go to quarantine.

    Written as ``rows`` and ``quarantine`` under ``folder`` (default: a new one).
    """
    use_utc(spark)
    split = ingest_sensor_readings(read_table(spark, root, "sensor_readings"))
    return write_outputs(folder or fresh_path(spark, "sensor-ingest"),
                         shared=split.parsed, rows=split.valid, quarantine=split.quarantine)["rows"]


def _usable_temperatures(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, root, "sensor_readings", ["seq", "sensor_mac", "temperature", "recv_time"])
    return (raw.withColumn("temp", strict_int("temperature"))
            .where(F.col("temp").isNotNull()))


def _running_avg(spark: SparkSession, root: str, min_count: int) -> DataFrame:
    out = running_mean(_usable_temperatures(spark, root), ["sensor_mac"], F.col("temp"),
                       [F.col("recv_time"), F.col("seq")],
                       time_bucket("recv_time", ARRIVAL_BUCKET_SECONDS),
                       min_count=min_count, count_name="n", mean_name="avg_temp")
    return out.select("seq", "sensor_mac", "n", "avg_temp")


def running_avg_from_second(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean temperature per sensor, from its second usable reading."""
    return _running_avg(spark, root, 2)


def running_avg_from_third(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative mean temperature per sensor, from its third usable reading."""
    return _running_avg(spark, root, 3)


def hot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings at 40 degrees or more that were not dropped as late.

    Adds ``ms`` (reading time, epoch ms) and ``copy``, which numbers exact
    copies of one reading so that ``(ms, seq, copy)`` orders a sensor's
    readings strictly.
    """
    use_utc(spark)
    raw = read_table(spark, root, "sensor_readings",
                     ["seq", "sensor_mac", "device_mac", "temperature", "date", "recv_time"])
    timed = (raw.withColumn("reading_time", strict_utc_timestamp("date"))
             .where(F.col("reading_time").isNotNull())
             .withColumn("ms", F.unix_millis("reading_time")))
    timed = with_watermark_before(timed, F.col("ms"), 0, name="_seen_max")
    kept = timed.where(F.col("_seen_max").isNull() | (F.col("ms") >= F.col("_seen_max")))
    hot = kept.where(strict_int("temperature") >= HOT_DEGREES).drop("_seen_max", "date")
    copies = Window.partitionBy("sensor_mac", "seq", "ms").orderBy("recv_time")
    return hot.withColumn("copy", F.row_number().over(copies))


def sensor_overheat_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Every overheating triple, reported at its third reading."""
    pairs = earlier_within(hot_readings(spark, root), key="sensor_mac", time_ms="ms", order=_ORDER,
                           within_ms=OVERHEAT_WITHIN_MS, carried=[])
    triples = ordered_triples(pairs,
                              row_id=["sensor_mac", "ms", "seq", "copy", "device_mac", "temperature"],
                              order=_ORDER)
    return triples.select("sensor_mac", "device_mac", "temperature",
                          F.col("first.seq").alias("first_seq"),
                          F.col("second.seq").alias("second_seq"),
                          F.col("seq").alias("third_seq"))


def _overheat_counts(spark: SparkSession, root: str) -> DataFrame:
    m = count_earlier_within(hot_readings(spark, root), key="sensor_mac", time_ms="ms", order=_ORDER,
                             within_ms=OVERHEAT_WITHIN_MS, name="m").where(F.col("m") >= 2)
    return m.withColumn("n_matches", (F.col("m") * (F.col("m") - 1) / 2).cast("bigint"))


def sensor_overheat_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of overheating triples ending at each hot reading (no listing)."""
    return _overheat_counts(spark, root).select("seq", "sensor_mac", "n_matches")


def sensor_alarms_per_device_hour(spark: SparkSession, root: str) -> DataFrame:
    """Overheating matches and alarming sensors per gateway and UTC hour."""
    counts = _overheat_counts(spark, root)
    return (counts.groupBy("device_mac", F.date_trunc("hour", "reading_time").alias("hour_start"))
            .agg(F.sum("n_matches").cast("bigint").alias("n_alarms"),
                 F.count_distinct("sensor_mac").alias("n_sensors")))


def sensor_latest_key_value(spark: SparkSession, root: str,
                            client_factory: Callable[[], KeyValueClient] | None = None) -> DataFrame:
    """Per sensor, the temperature text of its last reading by arrival.

    With ``client_factory`` the pairs are also written to its store.
    """
    raw = read_table(spark, root, "sensor_readings", ["seq", "sensor_mac", "temperature", "recv_time"])
    pairs = latest_pairs(raw, key="sensor_mac", value="temperature", order=["recv_time", "seq"])
    if client_factory:
        upsert_with_client(pairs, client_factory)
    return pairs


NO_READING = -999


def regular_series(readings: DataFrame, *, slot_seconds: int = 300, carry_seconds: int = 3600) -> DataFrame:
    """An even series per sensor: ``sensor_mac, slot_start, temperature, n_readings``.

    A slot holds the mean of its readings.  Empty slots between two others repeat
    the earlier one, with ``n_readings`` 0, up to ``carry_seconds`` after it; the
    rest of a longer gap stays open.
    """
    slot = F.floor(F.unix_seconds("reading_time") / slot_seconds) * slot_seconds
    # One row per reading, whatever the number of deliveries; then few rows per sensor are left to order.
    once = readings.groupBy("sensor_mac", slot.alias("slot"), "seq").agg(F.first("temperature").alias("temperature"))
    slots = once.groupBy("sensor_mac", "slot").agg(
        F.avg("temperature").alias("temperature"), F.count(F.lit(1)).alias("n_readings"))
    following = F.lead("slot").over(Window.partitionBy("sensor_mac").orderBy("slot"))
    last = F.least(F.coalesce(following, F.col("slot") + slot_seconds) - slot_seconds, F.col("slot") + carry_seconds)
    filled = slots.withColumn("last", last).withColumn(
        "at", F.explode(F.sequence("slot", "last", F.lit(slot_seconds).cast("bigint"))))
    return filled.select("sensor_mac", F.timestamp_seconds("at").alias("slot_start"), "temperature",
                         F.when(F.col("at") == F.col("slot"), F.col("n_readings")).otherwise(0).alias("n_readings"))


def sensor_regular_series(spark: SparkSession, root: str) -> DataFrame:
    """Temperatures in 5-minute slots per sensor, with gaps of up to an hour filled."""
    use_utc(spark)
    readings = ingest_sensor_readings(read_table(spark, root, "sensor_readings")).valid
    return regular_series(readings.where(F.col("temperature") != NO_READING))


HORIZON_SECONDS = 5 * 60
#: Temperatures below and above are taken as these, so that each level has examples.
FORECAST_LEVELS = (30, 44)
#: So many readings with the overall share of overheating are added to those of each level.
PRIOR_READINGS = 5


def with_overheating_ahead(readings: DataFrame, within: int = HORIZON_SECONDS, span: int = 3600) -> DataFrame:
    """Add ``overheated``: whether the sensor has a later reading of 40 degrees or more ``within`` so many seconds.

    A sensor's readings are looked at in spans of time, each with the readings
    that follow it, so a busy sensor is spread over tasks.
    """
    at = F.unix_seconds("reading_time")
    spans = F.array_distinct(F.array(F.floor((at - within) / span), F.floor(at / span)))
    ahead = Window.partitionBy("sensor_mac", "span").orderBy(at).rangeBetween(1, within)
    return (readings.withColumn("span", F.explode(spans))
            .withColumn("overheated", F.coalesce(F.max("temperature").over(ahead) >= HOT_DEGREES, F.lit(False)))
            .where(F.col("span") == F.floor(at / span)).drop("span"))


def forecast_overheating(readings: DataFrame) -> DataFrame:
    """Learn from the first 80% of the readings how likely overheating is, and tell it for the others.

    The probability is the share of earlier readings at the same temperature that
    were followed by overheating.  Readings whose next minutes reach beyond the
    first 80% teach nothing.  ``readings`` holds each reading once.  Returns
    ``seq, sensor_mac, reading_time, overheated, probability``.
    """
    ordered = running_count(with_overheating_ahead(readings), [], [F.col("reading_time"), F.col("seq")],
                            time_bucket("reading_time", ARRIVAL_BUCKET_SECONDS), name="position")
    low, high = FORECAST_LEVELS
    rows = stored(ordered.withColumn("level", F.least(F.greatest("temperature", F.lit(low)), F.lit(high))), "forecast-readings")
    learning = F.col("position") <= rows.count() * 4 // 5
    end = rows.where(learning).agg(F.max(F.unix_seconds("reading_time"))).first()[0] or 0
    known = rows.where(learning & (F.unix_seconds("reading_time") + HORIZON_SECONDS < end))
    overall = known.agg(F.avg(F.col("overheated").cast("int"))).first()[0] or 0.0
    shares = known.groupBy("level").agg(((F.count_if("overheated") + PRIOR_READINGS * overall)
                                         / (F.count(F.lit(1)) + PRIOR_READINGS)).alias("share"))
    return rows.where(~learning).join(shares, "level", "left").select(
        "seq", "sensor_mac", "reading_time", "overheated", F.coalesce("share", F.lit(overall)).alias("probability"))


def sensor_overheat_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Probability, at each newer reading, that its sensor reaches 40 degrees within 5 minutes."""
    use_utc(spark)
    readings = ingest_sensor_readings(read_table(spark, root, "sensor_readings")).valid.where(F.col("temperature") != NO_READING)
    return forecast_overheating(readings.select("seq", "sensor_mac", "reading_time", "temperature").distinct())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TIME = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
         "THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END")
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

SENSOR_INGEST_SQL = f"""
SELECT seq, sensor_mac, device_mac, {_INT.format(c='temperature')} AS temperature,
       {_INT.format(c='dampness')} AS dampness, {_INT.format(c='pressure')} AS pressure,
       {_TIME} AS reading_time, recv_time
FROM sensor_readings WHERE {_TIME} IS NOT NULL
"""

_AVG_SQL = f"""
WITH u AS (SELECT seq, sensor_mac, recv_time, {_INT.format(c='temperature')} AS temp
           FROM sensor_readings),
a AS (SELECT seq, sensor_mac,
             count(*) OVER w AS n, (sum(temp) OVER w)::DOUBLE / count(*) OVER w AS avg_temp
      FROM u WHERE temp IS NOT NULL
      WINDOW w AS (PARTITION BY sensor_mac ORDER BY recv_time, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, sensor_mac, n::BIGINT AS n, avg_temp FROM a WHERE n >= {{min_n}}
"""

RUNNING_AVG_FROM_SECOND_SQL = _AVG_SQL.format(min_n=2)
RUNNING_AVG_FROM_THIRD_SQL = _AVG_SQL.format(min_n=3)

_HOT_SQL = f"""
WITH v AS (SELECT *, {_TIME} AS t FROM sensor_readings),
v2 AS (SELECT *, epoch_ms(t) AS ms,
              max(epoch_ms(t)) OVER (ORDER BY recv_time, seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
       FROM v WHERE t IS NOT NULL),
h AS (SELECT *, row_number() OVER (PARTITION BY sensor_mac, seq, ms ORDER BY recv_time) AS cp
      FROM v2 WHERE (mx IS NULL OR ms >= mx) AND {_INT.format(c='temperature')} >= 40)
"""

SENSOR_OVERHEAT_ALARM_SQL = _HOT_SQL + """
SELECT c.sensor_mac, c.device_mac, c.temperature,
       a.seq AS first_seq, b.seq AS second_seq, c.seq AS third_seq
FROM h a
JOIN h b ON a.sensor_mac = b.sensor_mac AND [a.ms, a.seq, a.cp] < [b.ms, b.seq, b.cp]
JOIN h c ON b.sensor_mac = c.sensor_mac AND [b.ms, b.seq, b.cp] < [c.ms, c.seq, c.cp]
        AND c.ms - a.ms < 300000
"""

_COUNT_SQL = _HOT_SQL + """,
m AS (
  SELECT c.seq, c.sensor_mac, c.device_mac, c.t, count(*) AS m
  FROM h c JOIN h b ON b.sensor_mac = c.sensor_mac
       AND [b.ms, b.seq, b.cp] < [c.ms, c.seq, c.cp] AND c.ms - b.ms < 300000
  GROUP BY c.seq, c.sensor_mac, c.device_mac, c.t, c.ms, c.cp
  HAVING count(*) >= 2)
"""

SENSOR_OVERHEAT_COUNT_SQL = _COUNT_SQL + """
SELECT seq, sensor_mac, (m * (m - 1) // 2)::BIGINT AS n_matches FROM m
"""

SENSOR_ALARMS_PER_DEVICE_HOUR_SQL = _COUNT_SQL + """
SELECT device_mac, date_trunc('hour', t) AS hour_start,
       sum(m * (m - 1) // 2)::BIGINT AS n_alarms, count(DISTINCT sensor_mac)::BIGINT AS n_sensors
FROM m GROUP BY 1, 2
"""

SENSOR_LATEST_KEY_VALUE_SQL = """
SELECT sensor_mac AS key, max({'r': recv_time, 's': seq, 'v': temperature}).v AS value
FROM sensor_readings WHERE temperature IS NOT NULL GROUP BY sensor_mac
"""

SENSOR_REGULAR_SERIES_SQL = """
WITH r AS (
  SELECT DISTINCT seq, sensor_mac,
         CASE WHEN regexp_full_match(temperature, '-?[0-9]+') THEN TRY_CAST(temperature AS INTEGER) END AS t,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS reading_time
  FROM sensor_readings),
s AS (SELECT sensor_mac, time_bucket(INTERVAL 5 MINUTE, reading_time, TIMESTAMP '1970-01-01') AS slot, avg(t) AS t, count(*) AS n
      FROM r WHERE reading_time IS NOT NULL AND t IS NOT NULL AND t <> -999 GROUP BY ALL),
gaps AS (SELECT *, lead(slot) OVER (PARTITION BY sensor_mac ORDER BY slot) AS following FROM s)
SELECT sensor_mac, slot AS slot_start, t AS temperature, n AS n_readings FROM s
UNION ALL
SELECT sensor_mac, slot + k * INTERVAL 5 MINUTE, t, 0
FROM gaps, range(1, 13) AS steps(k) WHERE slot + k * INTERVAL 5 MINUTE < following
"""

SENSOR_OVERHEAT_FORECAST_SQL = f"""
WITH i AS ({SENSOR_INGEST_SQL}),
d AS (SELECT DISTINCT seq, sensor_mac, reading_time, temperature FROM i WHERE temperature <> -999),
r AS (SELECT *, row_number() OVER (ORDER BY reading_time, seq) <= count(*) OVER () * 4 // 5 AS learning,
             coalesce(max(temperature) OVER (PARTITION BY sensor_mac ORDER BY reading_time
                 RANGE BETWEEN INTERVAL 1 SECOND FOLLOWING AND INTERVAL 5 MINUTE FOLLOWING) >= 40, false) AS overheated,
             least(greatest(temperature, 30), 44) AS level FROM d),
k AS (SELECT * FROM r WHERE learning
      AND reading_time + INTERVAL 5 MINUTE < (SELECT max(reading_time) FROM r WHERE learning)),
o AS (SELECT coalesce(avg(overheated::INT), 0) AS overall FROM k),
s AS (SELECT level, (count_if(overheated) + 5 * any_value(overall)) / (count(*) + 5) AS share FROM k, o GROUP BY level)
SELECT seq, sensor_mac, reading_time, overheated, coalesce(share, overall) AS probability
FROM r CROSS JOIN o LEFT JOIN s USING (level) WHERE NOT learning
"""
