"""Exact duplicates by sorting documents on their content.

White space is dropped from the texts, sampled splitters deal the texts out by
range, each partition is sorted externally, and neighbours are compared in
full.  Equal texts stand side by side, so no group is ever gathered.  A text
with a large share of all rows is first cut into slices that are sorted on
their own; one row per slice is then enough to join them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import ROW, SPACE, whole_text, with_row_ids
from eventflow.session import stored
from eventflow.sources.tables import read_table

#: A text held by more than one in so many rows is sorted in slices of at most
#: about that share.  There can be no more such texts than this number.
SLICE_SHARE = 1000

#: Characters of a text that splitters hold.  Texts with the same beginning are
#: told apart by a hash, so splitters stay small and templates are dealt out too.
HEAD_CHARS = 24


def find_copies(docs: DataFrame) -> DataFrame:
    """Say for each document which one stays of all that have its text.

    Texts are equal when they differ in ASCII white space only; null counts as
    empty, and empty texts are copies of each other.  The longest original text
    stays, then the smallest ``doc_id``.  Returns ``doc_id, keep_id,
    group_size, kept, text_sha256`` for every row; rows that repeat a
    ``doc_id`` count each and stay or go together.  Other columns are ignored.
    """
    rows = docs.select("doc_id", F.char_length(whole_text()).alias("length"),
                       F.regexp_replace(whole_text(), f"{SPACE}+", "").alias("body"))
    total = docs.count()
    common = (rows.groupBy(F.xxhash64("body").alias("body_hash")).count()
              .where(F.col("count") * SLICE_SHARE > total)
              .select("body_hash", F.ceil(F.col("count") * SLICE_SHARE / F.lit(max(total, 1))).alias("slices")))
    sliced = (rows.join(F.broadcast(common), F.xxhash64("body") == F.col("body_hash"), "left")
              .select("doc_id", "length", "body", F.substring("body", 1, HEAD_CHARS).alias("head"),
                      F.xxhash64("body").alias("tail"), F.col("slices").isNotNull().alias("in_slices"),
                      F.coalesce(F.pmod(F.xxhash64("doc_id"), "slices"), F.lit(0)).alias("slice")))
    equal = Window.partitionBy("head", "tail", "slice", "body")
    best_first = equal.orderBy(F.desc("length"), F.asc_nulls_last("doc_id"))
    runs = stored(
        sliced.repartitionByRange("head", "tail", "slice")
        .select("doc_id", "in_slices", F.sha2("body", 256).alias("text_sha256"),
                F.first("doc_id").over(best_first).alias("run_id"),
                F.first("length").over(best_first).alias("run_length"),
                F.row_number().over(best_first).alias("place"), F.count(F.lit(1)).over(equal).alias("run_size")),
        "content-runs")
    # At most SLICE_SHARE texts are in slices, so this table is small.
    joined = (runs.where("in_slices and place = 1").groupBy("text_sha256")
              .agg(F.min_by("run_id", F.struct(-F.col("run_length"), F.isnull("run_id"), "run_id")).alias("joined_id"),
                   F.sum("run_size").alias("joined_size")))
    keep_id = F.coalesce("joined_id", "run_id")
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("joined_size", "run_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without exact copies: one row of each text stays, the longest one as in ``find_copies``.

    Rows that lack a ``doc_id`` or share it are rows like any other.
    """
    rows = with_row_ids(docs)
    kept = find_copies(rows.select(F.col(ROW).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The exact copies among all documents under ``root``."""
    return find_copies(read_table(spark, root, "documents"))
