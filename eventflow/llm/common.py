"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import stored

#: ASCII white space, the only characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of documents that Python code handles at once, which bounds its working memory.
SLICE_BYTES = 4 << 20


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


ROW = "_ef_row"


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, in column ``ROW``.

    That is ``doc_id`` where all rows have different ones.  If some lack it or
    share it, the rows are numbered and stored with their numbers.
    """
    ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if dict(docs.dtypes)["doc_id"] in ("tinyint", "smallint", "int", "bigint") and ids[0] == ids[1]:
        return docs.withColumn(ROW, F.col("doc_id").cast("bigint"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` (null as empty); other columns are left behind."""
    return docs.select("doc_id", whole_text().alias("text"))


def slices(batches, most: int = SLICE_BYTES):
    """Arrow record batches cut until each has at most ``most`` bytes or one row."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > most:
            half = batch.num_rows // 2
            yield from slices([batch.slice(0, half), batch.slice(half)], most)
        else:
            yield batch


def broadcast_value(spark: SparkSession, value):
    """A read-only value for tasks; callers pass only values of bounded size."""
    return spark.sparkContext.broadcast(value)
