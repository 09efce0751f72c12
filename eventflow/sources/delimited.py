"""Typed delimited text (CSV-like) with strict, per-row parsing.

Spark's CSV reader decides what a malformed row is by the columns a query
selects, so the same file can give different row counts.  Here every line is
read as text, split at a literal delimiter (no quoting) and each declared
field is parsed strictly; a line parses when it has at least as many fields
as declared and every required field parses.  Extra fields are ignored.
The result does not depend on which columns are selected later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import strict_int
from eventflow.operators.ingest import Split

_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _typed(text: Column, kind: str) -> Column:
    if kind == "int":
        return strict_int(text)
    if kind == "bigint":
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
    if kind == "double":
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if kind == "string":
        return text
    raise ValueError(f"unsupported field type {kind!r}")


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], *, value_col: str = "value",
                    sep: str = ",", required: list[str] | None = None,
                    keep: list[str] | None = None) -> Split:
    """Split lines into the declared ``(name, type)`` fields.

    ``required`` names the fields that must parse (default: all non-string
    fields).  ``keep`` carries other input columns (such as a line number).
    Skipped lines, headers included, go to ``quarantine`` unchanged.
    """
    parts = F.split(F.col(value_col), _literal(sep), -1)
    typed = [_typed(F.get(parts, i), kind).alias(name) for i, (name, kind) in enumerate(fields)]
    required = required if required is not None else [n for n, k in fields if k != "string"]
    with_fields = lines.select("*", *typed)
    ok = F.size(parts) >= len(fields)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    valid = with_fields.where(ok).select(*(keep or []), *[name for name, _ in fields])
    return Split(valid, with_fields.where(~ok).select(*lines.columns), with_fields)


def _literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_delimited(spark: SparkSession, path: str, fields: list[tuple[str, str]], *, sep: str = ",",
                   required: list[str] | None = None) -> Split:
    """Read text files at ``path`` and parse them with :func:`parse_delimited`."""
    return parse_delimited(spark.read.text(path), fields, sep=sep, required=required)


def read_delimited_stream(spark: SparkSession, path: str, fields: list[tuple[str, str]], *, sep: str = ",",
                          required: list[str] | None = None, max_files_per_trigger: int | None = None) -> Split:
    """The same over files arriving in a watched folder."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return parse_delimited(reader.text(path), fields, sep=sep, required=required)
