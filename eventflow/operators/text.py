"""Line and token operators: tokenising, word counts, line counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventflow.functions.parse import contains_ignore_case, space_tokens


def tokens(lines: DataFrame, *, value_col: str = "value", keep: list[str] | None = None,
           token_name: str = "token") -> DataFrame:
    """One row per space-separated token with its 1-based position ``pos``.

    Lines without tokens (all spaces) give no row; the empty line gives one
    empty token.
    """
    keep = keep or []
    return lines.select(*keep, F.posexplode(space_tokens(value_col)).alias("_ef_p", token_name)).select(
        *keep, (F.col("_ef_p") + 1).cast("int").alias("pos"), token_name)


def word_counts(lines: DataFrame, *, value_col: str = "value") -> DataFrame:
    """Occurrences per distinct token (``word``, ``n``) over all lines.

    Partial counts are combined inside each task before the shuffle, so a
    very frequent token costs one row per task, not one per occurrence.
    """
    return (tokens(lines, value_col=value_col, token_name="word")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def distinct_tokens(lines: DataFrame, *, value_col: str = "value") -> DataFrame:
    """Every distinct token of all lines."""
    return tokens(lines, value_col=value_col).select("token").distinct()


def matching_line_counts(lines: DataFrame, needle: str, *, value_col: str = "value",
                         by: list[str] | None = None) -> DataFrame:
    """``n_lines`` and ``n_exception``-style counts of lines containing ``needle``.

    Matching ignores letter case and counts a line once however often it
    mentions the needle.  ``by`` groups the counts (for example per source).
    """
    hit: Column = contains_ignore_case(value_col, needle)
    aggs = [F.count(F.lit(1)).alias("n_lines"), F.count_if(hit).alias(f"n_{needle.lower()}")]
    if by:
        return lines.groupBy(*by).agg(*aggs)
    return lines.agg(*aggs)


def pass_through_counting(lines: DataFrame, needle: str, *, value_col: str = "value",
                          name: str = "matching_lines") -> tuple[DataFrame, Observation]:
    """Lines unchanged plus a job-wide counter of lines containing ``needle``.

    The counter is an ``Observation`` filled by whatever action consumes the
    lines (for example writing them), so counting needs no second pass.
    """
    observation = Observation(name)
    hit = contains_ignore_case(value_col, needle)
    observed = lines.observe(observation, F.count(F.lit(1)).alias("n_lines"),
                             F.count_if(hit).alias("n_matching"))
    return observed, observation
