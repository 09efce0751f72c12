"""Jobs over text lines (``text_lines``), with ``member_lines`` and ``members``
as second inputs for the union and connected-input jobs.

Tokens are split at every single space the way ``String.split(" ")`` does:
leading and inner empty tokens count, trailing ones are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.parse import contains_ignore_case, strict_utc_timestamp
from eventflow.operators.routing import connect, place_by, route_labels, select_route, union_all
from eventflow.operators.running import running_count
from eventflow.operators.text import distinct_tokens as distinct_token_rows
from eventflow.operators.text import matching_line_counts, pass_through_counting, tokens, word_counts
from eventflow.plans.prefix import number_bucket
from eventflow.session import fresh_path, use_utc
from eventflow.sinks.files import tuple_text, write_outputs, write_text
from eventflow.sources.lines import read_lines
from eventflow.sources.tables import read_table

EXCEPTION = "exception"
ROUTES = ("first", "second")
LINE_BUCKET = 4096


def _lines(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, root, "text_lines", columns or ["line_id", "source", "value"])


def exception_lines_per_source(spark: SparkSession, root: str) -> DataFrame:
    """Lines and lines mentioning an exception (any case) per source file."""
    return matching_line_counts(_lines(spark, root, ["source", "value"]), EXCEPTION, by=["source"])


def exception_line_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All lines and lines mentioning an exception (any case), as one row.

    Every line is written as text to ``lines`` under ``folder`` (default: a new one).
    """
    counts = export_lines_counting_exceptions(
        spark, root, f"{folder or fresh_path(spark, 'exception-lines')}/lines")
    return spark.range(1).select(F.lit(counts["n_lines"]).cast("bigint").alias("n_lines"),
                                 F.lit(counts["n_matching"]).cast("bigint").alias("n_exception"))


def export_lines_counting_exceptions(spark: SparkSession, root: str, out_path: str) -> dict:
    """Write every line unchanged as text and return the job-wide counts.

    The counts (``n_lines``, ``n_matching``) ride along with the write as an
    observation; the lines are read once.
    """
    observed, observation = pass_through_counting(_lines(spark, root, ["value"]), EXCEPTION)
    write_text(observed, out_path)
    return observation.get


def file_word_count(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Occurrences of every space-separated token over all lines.

    Written under ``folder`` (default: a new one) as table ``rows`` and, in
    ``text``, as ``(word,n)`` lines.
    """
    folder = folder or fresh_path(spark, "file-word-count")
    counts = write_outputs(folder, rows=word_counts(_lines(spark, root, ["value"])))["rows"]
    write_text(counts, f"{folder}/text", tuple_text("word", "n"))
    return counts


def file_word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Running count of every token occurrence in (line, position) order.

    This is the finite-stream result computed over the stored lines; the
    streaming job in :mod:`eventflow.streaming.jobs` produces the same rows.
    """
    occurrences = tokens(_lines(spark, root, ["line_id", "value"]), keep=["line_id"], token_name="word")
    out = running_count(occurrences, ["word"], [F.col("line_id"), F.col("pos")],
                        number_bucket("line_id", LINE_BUCKET), name="n")
    return out.select("line_id", "pos", "word", "n")


def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per token of every line, with its position."""
    return tokens(_lines(spark, root, ["line_id", "value"]), keep=["line_id"])


def distinct_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The distinct tokens of all lines."""
    return distinct_token_rows(_lines(spark, root, ["value"]))


def line_suffix(spark: SparkSession, root: str) -> DataFrame:
    """Every line with ``result`` appended, computed task by task on the JVM."""
    lines = _lines(spark, root, ["line_id", "value"])
    return lines.select("line_id", F.concat("value", F.lit("result")).alias("value"))


def _routed(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root, ["line_id", "value"])
    return route_labels(lines, [("first", F.col("value").contains("hadoop"))], default="second")


def line_route_split(spark: SparkSession, root: str) -> DataFrame:
    """Each line's route labels: first if it mentions hadoop, else second."""
    return _routed(spark, root).select("line_id", "routes")


def line_route_select(spark: SparkSession, root: str, route: str = "first") -> DataFrame:
    """The lines of one named route; unknown names are rejected."""
    return select_route(_routed(spark, root), route, ROUTES).select("line_id", "value")


def line_custom_partition(spark: SparkSession, root: str) -> DataFrame:
    """Lines mentioning hello placed in partition 0, all others in partition 1."""
    lines = _lines(spark, root, ["line_id", "value"])
    labelled = lines.select("line_id", F.when(F.col("value").contains("hello"), 0).otherwise(1).alias("part"))
    return place_by(labelled, F.col("part"), 2)


def line_union(spark: SparkSession, root: str) -> DataFrame:
    """Text lines and member lines as one feed, duplicates kept."""
    return union_all(_lines(spark, root, ["value"]), read_table(spark, root, "member_lines", ["value"]))


def line_connect_map(spark: SparkSession, root: str) -> DataFrame:
    """Texts get abc appended and ages are doubled, in one output."""
    return connect(
        _lines(spark, root, ["value"]), read_table(spark, root, "members", ["age"]),
        lambda t: t.select(F.lit("text").alias("side"), F.concat("value", F.lit("abc")).alias("s"),
                           F.lit(None).cast("int").alias("n")),
        lambda m: m.select(F.lit("number").alias("side"), F.lit(None).cast("string").alias("s"),
                           (F.col("age") * 2).cast("int").alias("n")))


def line_connect_flat_map(spark: SparkSession, root: str) -> DataFrame:
    """Texts get ddd appended; known ages get 2 added and become text."""
    return connect(
        _lines(spark, root, ["value"]), read_table(spark, root, "members", ["age"]),
        lambda t: t.select(F.concat("value", F.lit("ddd")).alias("value")),
        lambda m: m.where(F.col("age").isNotNull()).select((F.col("age") + 2).cast("string").alias("value")))


#: ``time LEVEL [thread] component - message``
LOG_LINE = r"\A[0-9: -]{19} [A-Z]+ \[[^\[\]]+\] ([^ ]+) - "


def component_report(lines: DataFrame) -> DataFrame:
    """Log lines, errors and lines with exceptions per component and UTC hour; ``lines`` has one ``value`` each.

    Lines that are no log lines, or whose time is no real one, don't count.
    """
    parsed = lines.where(F.col("value").rlike(LOG_LINE)).select(
        "value", F.regexp_extract("value", LOG_LINE, 1).alias("component"),
        F.split_part("value", F.lit(" "), F.lit(3)).alias("level"),
        F.date_trunc("hour", strict_utc_timestamp(F.substring("value", 1, 19))).alias("hour_start"))
    return parsed.where(F.col("hour_start").isNotNull()).groupBy("component", "hour_start").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("level") == "ERROR").alias("n_errors"),
        F.count_if(contains_ignore_case("value", "exception")).alias("n_exceptions"))


def log_file_report(spark: SparkSession, path: str) -> DataFrame:
    """:func:`component_report` of the text files at ``path``; lines may end in any of the three usual ways."""
    use_utc(spark)
    return component_report(read_lines(spark, path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).  Tokens: a trailing run of spaces is cut,
# then the line is split at every space; an all-space line has no token.

_TOKENS_SQL = """
WITH l AS (
  SELECT line_id, source, value,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines),
t AS (SELECT line_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos FROM l)
"""

EXCEPTION_LINES_PER_SOURCE_SQL = """
SELECT source, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE contains(lower(value), 'exception'))::BIGINT AS n_exception
FROM text_lines GROUP BY source
"""

EXCEPTION_LINE_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE contains(lower(value), 'exception'))::BIGINT AS n_exception
FROM text_lines
"""

FILE_WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*)::BIGINT AS n FROM t GROUP BY token"

FILE_WORD_COUNT_STREAM_SQL = _TOKENS_SQL + """
SELECT line_id, pos::INTEGER AS pos, token AS word,
       count(*) OVER (PARTITION BY token ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM t
"""

LINE_TOKENS_SQL = _TOKENS_SQL + "SELECT line_id, pos::INTEGER AS pos, token FROM t"

DISTINCT_TOKENS_SQL = _TOKENS_SQL + "SELECT DISTINCT token FROM t"

LINE_SUFFIX_SQL = "SELECT line_id, value || 'result' AS value FROM text_lines"

LINE_ROUTE_SPLIT_SQL = """
SELECT line_id, CASE WHEN contains(value, 'hadoop') THEN ['first'] ELSE ['second'] END AS routes
FROM text_lines
"""

LINE_ROUTE_SELECT_SQL = "SELECT line_id, value FROM text_lines WHERE contains(value, 'hadoop')"

LINE_CUSTOM_PARTITION_SQL = """
SELECT line_id, CASE WHEN contains(value, 'hello') THEN 0 ELSE 1 END AS part FROM text_lines
"""

LINE_UNION_SQL = "SELECT value FROM text_lines UNION ALL SELECT value FROM member_lines"

LINE_CONNECT_MAP_SQL = """
SELECT 'text' AS side, value || 'abc' AS s, NULL::INTEGER AS n FROM text_lines
UNION ALL
SELECT 'number', NULL, age * 2 FROM members
"""

LINE_CONNECT_FLAT_MAP_SQL = """
SELECT value || 'ddd' AS value FROM text_lines
UNION ALL
SELECT (age + 2)::VARCHAR FROM members WHERE age IS NOT NULL
"""
