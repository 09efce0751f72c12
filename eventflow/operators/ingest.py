"""Typed ingestion of the raw feeds, with a quarantine output for bad rows.

Every function takes the raw frame (batch or streaming) and returns a
:class:`Split`: ``valid`` holds the typed rows, ``quarantine`` the rejected
rows exactly as they came (plus a ``reason`` where the feed
names one).  Each input row lands in exactly one of the two.  Parsing is done
with built-in column expressions, so it is pushed into the scan stage and
runs the same way in batch and streaming plans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.parse import (
    comma_fields,
    epoch_millis_to_timestamp,
    strict_int,
    strict_utc_timestamp,
)


#: Column of ``Split.parsed`` that says whether a row is valid; typed columns are named ``_ef_`` and their name there.
ACCEPTED = "_ef_ok"


class Split(NamedTuple):
    """The two outputs of an ingestion step, and the parsed rows that both are taken from."""

    valid: DataFrame
    quarantine: DataFrame
    parsed: DataFrame


def _split(df: DataFrame, ok: Column, typed: dict[str, Column], keep: list[str], reason: Column | None = None) -> Split:
    """Parse every row once; ``typed`` columns go to valid rows in the order of ``keep``."""
    named = {name: f"_ef_{name}" for name in typed}
    parsed = df.select("*", F.coalesce(ok, F.lit(False)).alias(ACCEPTED), *[c.alias(named[n]) for n, c in typed.items()],
                       *([reason.alias("reason")] if reason is not None else []))
    return Split(parsed.where(F.col(ACCEPTED)).select(*[F.col(named.get(c, c)).alias(c) for c in keep]),
                 parsed.where(~F.col(ACCEPTED)).select(*df.columns, *(["reason"] if reason is not None else [])), parsed)


def ingest_word_events(raw: DataFrame) -> Split:
    """Word events with ``event_time`` from epoch-ms ``create_time``.

    Rows without ``create_time`` are quarantined; ``word`` is kept as is.
    """
    ok = F.col("create_time").isNotNull()
    return _split(raw, ok, {"event_time": epoch_millis_to_timestamp("create_time")},
                  ["seq", "word", "event_time", "recv_time"])


def ingest_logins(raw: DataFrame) -> Split:
    """Logins with ``login_time`` parsed from ``time``.

    Quarantine reasons: ``bad_time`` when the time is unusable, ``null_ip``
    when only the address is missing.  Text columns are not trimmed.
    """
    t = strict_utc_timestamp("time")
    reason = F.when(t.isNull(), F.lit("bad_time")).when(F.col("ip").isNull(), F.lit("null_ip"))
    return _split(raw, reason.isNull(), {"login_time": t},
                  ["seq", "ip", "username", "operate_url", "login_time", "recv_time"], reason)


def ingest_sensor_readings(raw: DataFrame) -> Split:
    """Readings with INT measurements and ``reading_time`` from ``date``.

    A measurement that is not a plain decimal integer becomes null; only an
    unusable ``date`` sends a row to quarantine.
    """
    t = strict_utc_timestamp("date")
    numbers = {name: strict_int(name) for name in ("temperature", "dampness", "pressure")}
    return _split(raw, t.isNotNull(), numbers | {"reading_time": t},
                  ["seq", "sensor_mac", "device_mac", *numbers, "reading_time", "recv_time"])


def ingest_order_events(raw: DataFrame) -> Split:
    """Order status events with ``event_time`` from ``order_create_time``."""
    t = strict_utc_timestamp("order_create_time")
    return _split(raw, t.isNotNull(), {"event_time": t},
                  ["seq", "order_id", "status", "event_time", "price", "recv_time"])


#: A number as JSON writes it.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# The action fields, each kept as a variant so its JSON type can be checked.
_ACTION_FIELDS = "struct<userID: variant, eventTime: variant, productID: variant, productPrice: variant>"


def _fenced(df: DataFrame) -> DataFrame:
    """``df`` behind a generator, so that the optimizer doesn't copy its expressions into later steps."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _text_of(v: Column) -> Column:
    """The text of a JSON string, null for other types."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def ingest_actions(raw: DataFrame) -> Split:
    """Product actions parsed from JSON text in ``value``.

    A line is usable when it is one JSON object whose ``userID`` and
    ``eventTime`` are JSON strings and ``eventTime`` is a valid time text.
    Names match exactly (``userId`` is another field).  ``productID`` is kept
    when it is a string; ``productPrice`` is a JSON number or a number written
    as a JSON string, else null.  Every line is parsed once.
    """
    # The parser stops after a first value, so the line becomes the first element of an array that must
    # go on with the line's own hash; whatever else stands in the line moves the hash or breaks the array.
    mark = F.xxhash64("value")
    array = F.try_parse_json(F.concat(F.lit("["), F.col("value"), F.lit(","), mark.cast("string"), F.lit("]")))
    lines = _fenced(raw.select("*", array.alias("_ef_array")))
    whole = F.try_variant_get("_ef_array", "$[1]", "bigint") == mark
    fields = _fenced(lines.select(*raw.columns, F.when(whole, F.try_variant_get(
        "_ef_array", "$[0]", _ACTION_FIELDS)).alias("_ef_fields")))
    user, when, item, cost = (F.col(f"_ef_fields.{name}") for name in ("userID", "eventTime", "productID", "productPrice"))
    cost_text, cost_type = _text_of(cost), F.schema_of_variant(cost)
    price = (F.when(cost_text.isNotNull(), F.when(cost_text.rlike(JSON_NUMBER), cost_text.try_cast("double")))
             .when(cost_type.startswith("DECIMAL") | cost_type.isin("BIGINT", "DOUBLE", "FLOAT"),
                   F.try_variant_get(cost, "$", "double")))
    texts = _fenced(fields.select(*raw.columns, _text_of(user).alias("_ef_user"), _text_of(when).alias("_ef_when"),
                                  _text_of(item).alias("_ef_item"), price.alias("_ef_price")))
    event_time = strict_utc_timestamp("_ef_when")
    split = _split(texts, F.col("_ef_user").isNotNull() & event_time.isNotNull(),
                   {"user_id": F.col("_ef_user"), "event_time": event_time, "product_id": F.col("_ef_item"),
                    "product_price": F.col("_ef_price")},
                   ["seq", "user_id", "event_time", "product_id", "product_price", "recv_time"])
    return split._replace(quarantine=split.quarantine.select(*raw.columns))


def parse_member_lines(raw: DataFrame, *, line_col: str = "line_no",
                       value_col: str = "value") -> Split:
    """``id,name,age`` lines to typed rows; header and bad lines are skipped.

    Fields are split at every comma (no quoting).  A line parses when it has
    at least three fields and the first and third are decimal integers in
    INT range; later fields are ignored and the name is kept as written.
    ``quarantine`` holds the skipped lines, so its count is the skip count.
    """
    fields = comma_fields(value_col)
    member_id = strict_int(F.get(fields, 0))
    age = strict_int(F.get(fields, 2))
    ok = (F.size(fields) >= 3) & member_id.isNotNull() & age.isNotNull()
    return _split(raw, ok, {"line_no": F.col(line_col), "id": member_id, "name": F.get(fields, 1), "age": age},
                  ["line_no", "id", "name", "age"])


def parse_member_lines_counted(raw: DataFrame, *, line_col: str = "line_no",
                               value_col: str = "value") -> tuple[DataFrame, object]:
    """:func:`parse_member_lines` plus a count of skipped lines.

    Returns the parsed rows and an ``Observation`` whose ``get`` holds ``lines``
    and ``skipped`` once the rows have been consumed by an action; the count
    rides along with that action, with no extra pass.
    """
    from pyspark.sql import Observation

    fields = comma_fields(value_col)
    member_id = strict_int(F.get(fields, 0))
    age = strict_int(F.get(fields, 2))
    ok = F.coalesce((F.size(fields) >= 3) & member_id.isNotNull() & age.isNotNull(), F.lit(False))
    observation = Observation()
    flagged = raw.withColumn("_ef_ok", ok).observe(
        observation, F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("_ef_ok")).alias("skipped"))
    parsed = flagged.where(F.col("_ef_ok")).select(
        F.col(line_col).alias("line_no"), member_id.alias("id"),
        F.get(fields, 1).alias("name"), age.alias("age"))
    return parsed, observation
