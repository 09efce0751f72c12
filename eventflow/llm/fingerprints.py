"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by their counts.  For each sample a word
draws gamma-distributed values from a hash of itself, its weight is rounded at
random but alike in all documents, and the word with the smallest value is
taken, together with its rounded weight.  Two documents take the same sample as
often as their generalised Jaccard similarity says: the sum of the smaller
weights over the sum of the larger.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import SPACE, whole_text
from eventflow.session import stored
from eventflow.sources.tables import read_table

#: Samples in a fingerprint, and the hexadecimal digits of each.
SAMPLES = 32
DIGITS = 4
NO_WORDS = "0" * (SAMPLES * DIGITS)

#: Stands for a missing ``doc_id`` in joins.
NO_ID = -(1 << 63)

_HALF = 1 << 31


def _uniforms(key: Column) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 from the halves of a 64-bit hash."""
    high, low = F.shiftright(key, 32), key.bitwiseAND(0xFFFFFFFF)
    return (high + (_HALF + 0.5)) / 2.0**32, (low + 0.5) / 2.0**32


def _gamma(key: Column) -> Column:
    """A value of the gamma distribution of shape 2 and scale 1."""
    one, two = _uniforms(key)
    return -F.log(one * two)


def _sample(k: int) -> Column:
    """The word, with its rounded weight, that sample ``k`` takes from a document."""
    step = _gamma(F.xxhash64("word", F.lit(3 * k)))
    shift = _uniforms(F.xxhash64("word", F.lit(3 * k + 1)))[0]
    level = F.floor(F.col("weight") / step + shift)
    value = _gamma(F.xxhash64("word", F.lit(3 * k + 2))) * F.exp(-step * (level - shift + 1))
    return F.min_by(F.xxhash64("word", level), value)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` of each ``text`` that has a word; ``keys`` identify a row."""
    words = (texts.select(*keys, F.explode(F.split("text", f"{SPACE}+")).alias("word")).where("word <> ''")
             .groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.log(F.count(F.lit(1)).cast("double")).alias("weight")))
    samples = words.groupBy(*keys).agg(*[_sample(k).alias(f"s{k}") for k in range(SAMPLES)])
    short = [F.lpad(F.hex(F.pmod(F.col(f"s{k}"), F.lit(16**DIGITS))), DIGITS, "0") for k in range(SAMPLES)]
    return samples.select(*keys, F.concat(*short).alias("fingerprint"))


def likeness(one: str, two: str) -> Column:
    """Share of samples that two fingerprints have in common."""
    same = [(F.substring(one, 1 + DIGITS * k, DIGITS) == F.substring(two, 1 + DIGITS * k, DIGITS)).cast("int")
            for k in range(SAMPLES)]
    return reduce(add, same) / F.lit(float(SAMPLES))


def next_documents(ids: DataFrame) -> DataFrame:
    """Add ``next_id``, the next smaller ``doc_id``, or the largest after the smallest.

    Ids are dealt out by range and ordered side by side; one row for each
    partition then joins the partitions.
    """
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = tops.select("part", F.coalesce(F.lag("top").over(Window.orderBy("part")),
                                           F.max("top").over(Window.partitionBy())).alias("below"))
    within = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return ranged.withColumn("inside", F.lead("doc_id").over(within)).join(below, "part").select(
        *ids.columns, F.coalesce("inside", "below").alias("next_id"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited text, and compare them.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of ``doc_id``.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.  A
    null text is empty; texts without words are alike.  Rows that repeat a
    ``doc_id`` are one document, with the longest of their texts; rows without
    ``doc_id`` are one document after the smallest.
    """
    rows = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("doc_id"), whole_text().alias("text"))
    length = F.char_length("text")
    order = stored(next_documents(rows.groupBy("doc_id").agg(F.max(length).alias("n_chars"))), "next-documents")
    # From here to the fingerprints all joins and groups are by doc_id, so the texts are shuffled once.
    whole = rows.groupBy("doc_id").agg(F.max(F.struct(length.alias("n"), "text")).getField("text").alias("text"))
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to_id"),
                          F.floor(F.col("n_chars") / 3).cast("int").alias("missing"))
    heads = whole.join(wanted, "doc_id").select(
        F.col("to_id").alias("doc_id"), "missing", F.substring("text", F.lit(1), F.col("missing")).alias("head"))
    kept = F.substring("text", F.lit(1), length - F.col("missing"))
    pairs = whole.join(heads, "doc_id").select("doc_id", "text", F.concat(kept, "head").alias("edited"))
    bodies = pairs.select("doc_id", F.posexplode(F.array("text", "edited")).alias("edition", "text"))
    signed = fingerprints(bodies, ["doc_id", "edition"]).groupBy("doc_id").agg(
        F.max(F.when(F.col("edition") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edition") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    signed = stored(pairs.select("doc_id", length.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
                    .join(signed, "doc_id", "left").fillna(NO_WORDS), "fingerprints")
    following = signed.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    found = (signed.join(order.select("doc_id", "next_id"), "doc_id").join(following, "next_id")
             .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents under ``root`` and of their edited texts."""
    return compare_edits(read_table(spark, root, "documents"))
