"""Near-duplicate documents by MinHash with odd sketches.

1. Each text becomes its set of distinct word shingles.  Texts with equal sets
   are one text from here on.
2. MinHash samples are cut into bands.  Texts that share a band meet in a
   bucket, and buckets with the same members are looked at once.
3. The samples are also folded into an odd sketch, a bitmap of parities.  The
   bits in which two sketches differ tell how like two texts are, and group the
   texts of a bucket into families.
4. Links are confirmed on the full sets within a family.  Connected components
   of confirmed links are the groups of near-duplicates.

A bucket or family beyond a fixed size is cut into blocks, and each pair of its
blocks is a task of its own.  What leaves a block is one row per text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import ROW, slices, texts, with_row_ids
from eventflow.operators.components import components
from eventflow.session import stored
from eventflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 75  # percent

#: 32 bands of 4 samples miss a pair at the threshold once in 200,000 times.
BANDS, ROWS = 32, 4
SKETCH_BYTES = 64
#: Texts that look this much less alike than the threshold are still confirmed; four standard errors.
MARGIN = 0.16

#: Texts, and bytes of text, that two blocks of a bucket or family bring to a task.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 4 << 20

_RNG = np.random.default_rng(20)
_MULTIPLIERS = _RNG.integers(1, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32) | np.uint32(1)
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, np.uint64).astype(np.uint32)
_LETTERS = _RNG.integers(0, 1 << 63, 256, np.uint64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 bytes, and where each word starts."""
    blank = (letters == 32) | ((letters >= 9) & (letters <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    place = np.arange(len(letters)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(letters)]])))
    parts = np.where(blank, np.uint64(0), _mixed(_LETTERS[letters] + place.astype(np.uint64) * _GOLDEN))
    return _mixed(np.add.reduceat(parts, starts) + (ends - starts).astype(np.uint64)), starts


def word_runs(words: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """A hash of each run of ``n`` words, or of ``n`` shorter runs that begin ``step`` words apart."""
    whole = np.full(max(0, len(words) - (n - 1) * step), n, np.uint64)
    for k in range(0, n * step, step):
        whole = _mixed(whole * _GOLDEN + words[k:len(whole) + k])
    return whole


def shingles(text: str) -> np.ndarray:
    """Hashes of the distinct shingles of a text, sorted.

    A-Z are read as a-z.  A text with fewer than ``SHINGLE_WORDS`` words has
    them all as its one shingle, a text without words has none.
    """
    words, _ = word_hashes(np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8))
    return np.unique(word_runs(words, min(SHINGLE_WORDS, len(words)))) if len(words) else words


def signature(found: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Band hashes and odd sketch of a set of shingles."""
    low = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    samples = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 2048):
        hashed = low[start:start + 2048, None] * _MULTIPLIERS + _SHIFTS
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        np.minimum(samples, hashed.min(axis=0), out=samples)
    numbered = _mixed(samples.astype(np.uint64) + np.arange(len(samples), dtype=np.uint64) * _GOLDEN)
    odd = np.bincount((numbered % np.uint64(8 * SKETCH_BYTES)).astype(np.int64), minlength=8 * SKETCH_BYTES) % 2
    bands = np.arange(BANDS, dtype=np.uint64)
    for column in numbered.reshape(BANDS, ROWS).T:
        bands = _mixed(bands * _GOLDEN + column)
    return bands.view(np.int64), np.packbits(odd.astype(np.uint8)).tobytes()


def _most_bits() -> float:
    """Bits in which the odd sketches of two texts may differ if they are to be confirmed."""
    bits, likeness = 8 * SKETCH_BYTES, SIMILARITY / 100 - MARGIN
    return bits / 2 * (1 - np.exp(-4 * BANDS * ROWS * (1 - likeness) / bits))


def joined(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a square matrix of links, the smallest id it reaches."""
    order = np.argsort(ids, kind="stable")
    linked, reached = linked[np.ix_(order, order)] | np.eye(len(ids), dtype=bool), np.arange(len(ids))
    while True:
        now = np.where(linked, reached, len(ids)).min(axis=1)
        now = now[now]
        if (now == reached).all():
            break
        reached = now
    out = np.empty_like(ids)
    out[order] = ids[order][reached]
    return out


def _families(rows: pd.DataFrame) -> pd.DataFrame:
    """Link the texts of two blocks of a bucket whose odd sketches are near."""
    sketches = np.frombuffer(b"".join(rows["sketch"]), np.uint64).reshape(len(rows), -1)
    differ = np.zeros((len(rows), len(rows)), np.uint16)
    for column in sketches.T:
        differ += np.bitwise_count(column[:, None] ^ column)
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": joined(differ <= _most_bits(), ids)})


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Link the texts of two blocks of a family whose full sets are alike enough."""
    sets = [shingles(text) for text in rows["text"]]
    sizes = np.array([len(one) for one in sets])
    common, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(common)) > 1
    number = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        one, end = np.searchsorted(column, [start, start + 4096])
        block = np.zeros((len(sets), 4096), np.float32)
        block[owner[one:end], column[one:end] - start] = 1
        both += block @ block.T
    either = sizes[:, None] + sizes - both
    ids = rows["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": joined(100 * both >= SIMILARITY * either, ids)})


def _block_pairs(rows: DataFrame, group: str, blocks: DataFrame) -> DataFrame:
    """Copy each row to all pairs of blocks of its group that its own block is in."""
    mine = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    return (rows.join(blocks, group).withColumn("mine", mine)
            .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                F.array_remove(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1), F.col("mine")))))
            .withColumn("one", F.least("mine", "other")).withColumn("two", F.greatest("mine", "other")))


def confirmed_links(bodies: DataFrame) -> DataFrame:
    """Links ``a, b`` between alike texts of a family, from a stored table ``id, family, text``.

    Each text is tied to the smallest id that it reaches within two blocks.
    """
    blocks = bodies.groupBy("family").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("blocks"))
    return (_block_pairs(bodies, "family", blocks).select("family", "one", "two", "id", "text")
            .groupBy("family", "one", "two").applyInPandas(_links, "a bigint, b bigint"))


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands, sketch`` of every document."""

    def describe(batches):
        for part in slices(batches):
            found = [shingles(text) for text in part.column("text").to_pylist()]
            signed = [signature(one) if len(one) else (None, None) for one in found]
            keys = [one.tobytes() and np.array([_mixed(one * _GOLDEN).sum(), _mixed(one + _GOLDEN).sum()]).tobytes()
                    for one in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(keys, pa.binary()),
                 pa.array([bands for bands, _ in signed], pa.list_(pa.int64())),
                 pa.array([sketch for _, sketch in signed], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return texts(docs).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary")


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Group documents that share 75 % or more of their word shingles.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row.
    ``component_id`` is the smallest ``doc_id`` that links lead to; that
    document is kept.  A null or empty text, or one without words, is linked
    with nothing.  Repeated rows of an id count as one document.  ``doc_id`` is
    an integer; a row without one is returned with no component and not kept.
    """
    sets = stored(shingle_sets(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")), "shingle-sets")
    known = sets.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(known.groupBy("set_key").agg(F.min("doc_id").alias("id")), "distinct-sets")
    distinct = known.join(firsts.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    in_bands = stored(distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")), "bands")
    buckets = (in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))
    met = _block_pairs(in_bands, "bucket", stored(buckets, "buckets"))
    sketched = met.join(distinct.select(F.col("doc_id").alias("id"), "sketch"), "id")
    near = sketched.select("bucket", "one", "two", "id", "sketch").groupBy("bucket", "one", "two").applyInPandas(
        _families, "a bigint, b bigint")
    families = stored(components(near), "families")
    bodies = texts(docs).join(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "doc_id")
    bodies = stored(bodies.select(F.col("doc_id").alias("id"), "family", "text"), "family-texts")
    groups = firsts.join(components(confirmed_links(bodies)), F.col("id") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "id").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates.

    Rows that lack a ``doc_id`` or share it are rows like any other.
    """
    rows = with_row_ids(docs)
    kept = find_near_copies(rows.select(F.col(ROW).alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicates among all documents under ``root``."""
    return find_near_copies(read_table(spark, root, "documents"))
