"""Mixing document sources to target weights.

Targets come from capped water-filling: sources share the mixture by weight,
those that would be repeated too often are clamped, and what they leave is
shared anew until none is above its cap.  Each source is then repeated whole as
often as its target allows, and a seeded random part of it fills the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import ROW, WORD, whole_text, with_row_ids
from eventflow.session import stored
from eventflow.sources.tables import read_table

#: Rows in a piece of a source's random order; pieces are ordered side by side.
PIECE_ROWS = 2_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources take the ``weights`` in turn, in code point order, null last.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    in_turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn").cast("int"))
    sources = stored(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", (F.row_number().over(order) - 1) % len(weights) + 1)
        .select("source", "source_size", in_turn.alias("weight"),
                (F.col("source_size") * F.lit(float(max_epochs))).alias("cap")), "source-sizes")
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") <= F.col("weight") * F.lit(level)
        now = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count(F.when(over, 1)),
                          F.coalesce(F.sum(F.when(over, F.col("cap"))), F.lit(0.0)),
                          F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0))).first()
        if now[1] == clamped or not now[3]:
            break
        level, clamped = max(level, (float(share) * now[0] - now[2]) / now[3]), now[1]
    return sources.select("source", "source_size",
                          F.least("cap", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words the mixture takes from each document.

    Returns ``doc_id, size, source_size, target, taken``.  Sizes are words
    between ASCII white space.  Every document of a source is taken whole
    ``floor(target / source_size)`` times; the remaining words come from its
    documents in a random order fixed by ``seed``, the last of them in part.
    So each source gives its target to the word.  A null or empty text has size
    0 and gives nothing, a null source is a source, and repeated rows count
    each.  If all sources are at their caps, the mixture stays below ``share``.
    """
    sizes = stored(docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size")),
                   "document-sizes")
    targets = stored(source_targets(sizes, weights, share, max_epochs), "source-targets")
    pieces = max(1, sizes.count() // PIECE_ROWS)
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    rows = sizes.select("*", shuffled.alias("place")).withColumn(
        "piece", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.lit(pieces)))
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")).select(
        F.col("source").alias("of"), F.col("piece").alias("at"),
        F.coalesce(F.sum("piece_size").over(earlier), F.lit(0)).alias("start"))
    goals = targets.withColumnRenamed("source", "name")
    before = Window.partitionBy("source", "piece").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round("target").cast("long") - times * F.col("source_size")
    begins = F.col("start") + F.col("before")
    return (rows.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("at")))
            .join(goals, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target",
                    (times * F.col("size") + F.greatest(F.lit(0), F.least("size", rest - begins))).alias("taken")))


def repeat_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with each row as often as the mixture takes it.

    A document taken in part comes whole if at least half of it is taken.  Rows
    that lack a ``doc_id`` or share it are rows like any other.  ``settings`` are
    those of ``mix_sources``.
    """
    rows = with_row_ids(docs)
    taken = mix_sources(rows.select(F.col(ROW).alias("doc_id"), "source", "text"), **settings).where(
        "size > 0 and taken > 0").select(F.col("doc_id").alias(ROW), F.round(F.col("taken") / F.col("size")).cast("int").alias("_ef_times"))
    return rows.join(taken, ROW).select(
        *docs.columns, F.explode(F.array_repeat(F.lit(0), F.col("_ef_times"))).alias("_ef_copy")).drop("_ef_copy")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The mixture of all documents under ``root``."""
    return mix_sources(read_table(spark, root, "documents"))
