"""Remove paragraphs and passages that repeat within or across documents.

1. Each paragraph is hashed where its document lies: a key for its sequence of
   words, and MinHash bands over its shingles.  No text is moved for that.
2. Paragraphs that share a band are candidates.  Only their texts are fetched,
   and links are confirmed by the exact Jaccard similarity of the shingle sets.
3. Connected components of the links are the groups of repeats.  The first
   paragraph of each group stays where it is, the others are taken out.
4. Long passages also repeat inside paragraphs that differ, or spread over short
   lines.  Anchors, a few short runs of words that equal passages have in common
   wherever they stand, tell which documents to look at.  All long runs of words
   around shared anchors are compared there, and those found earlier are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import slices, whole_text
from eventflow.llm.near_copies import SHINGLE_WORDS, confirmed_links, word_hashes, word_runs
from eventflow.operators.components import components
from eventflow.session import stored
from eventflow.sources.tables import read_table

#: Shorter paragraphs, such as headings, may repeat.
LEAST_WORDS = 20

#: 12 bands of 3 samples miss a pair at a similarity of 0.75 once in 700 times, at 0.9 once in 4 million.
BANDS, ROWS = 12, 3

#: So many words in the same order are a passage.  Each passage holds an anchor of ``ANCHOR_WORDS`` words.
PASSAGE_WORDS, ANCHOR_WORDS = 50, 10

_RNG = np.random.default_rng(21)
_MULTIPLIERS = _RNG.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


def _over(values: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """``pick``, the minimum or maximum, of each ``n`` neighbours."""
    reach = 1
    while 2 * reach <= n:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - n + reach], values[n - reach:])


def _anchors(runs: np.ndarray, text: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of the anchors: the smallest hashes of ``ANCHOR_WORDS`` words within any passage.

    ``runs`` are the shingles of all words, ``text`` and ``line`` say where each
    word is.  An anchor is given twice at most for a line.
    """
    if len(text) < PASSAGE_WORDS:
        return line[:0], runs[:0]
    hashed = _anchor_runs(runs)
    width = PASSAGE_WORDS - ANCHOR_WORDS + 1
    least = _over(hashed, width, np.minimum)
    least[text[:len(least)] != text[PASSAGE_WORDS - 1:]] = 0
    at = np.flatnonzero(_over(np.pad(least, width - 1), width, np.maximum) == hashed)
    at = at[np.lexsort((hashed[at], line[at]))]
    line, hashed = line[at], hashed[at]
    new = np.ones(len(at), bool)
    new[2:] = (line[2:] != line[:-2]) | (hashed[2:] != hashed[:-2])
    return line[new], hashed[new]


def _anchor_runs(runs: np.ndarray) -> np.ndarray:
    return word_runs(runs, ANCHOR_WORDS // SHINGLE_WORDS, SHINGLE_WORDS)


def describe(texts: list[str]) -> tuple[tuple, tuple]:
    """The paragraphs of ``LEAST_WORDS`` or more words: text, line, key and bands of each; and text, line and hash of anchors.

    Equal sequences of words have equal keys, whatever their case and spacing.
    """
    encoded = [text.encode("utf-8", "surrogatepass").lower() for text in texts]
    letters = np.frombuffer(b"\n".join(encoded), np.uint8)
    words, starts = word_hashes(letters)
    line = np.searchsorted(np.flatnonzero(letters == 10), starts)
    long = np.bincount(line, minlength=1) >= LEAST_WORDS
    runs = word_runs(words, SHINGLE_WORDS)
    first_line = np.cumsum([0, *(text.count(b"\n") + 1 for text in encoded)])
    anchor_line, anchors = _anchors(runs, np.searchsorted(first_line, line, side="right"), line)
    anchor_owner = np.searchsorted(first_line, anchor_line, side="right") - 1
    anchored = anchor_owner, anchor_line - first_line[anchor_owner], anchors.view(np.int64)
    inside = (line[:len(runs)] == line[len(words) - len(runs):]) & long[line[:len(runs)]]
    runs, line = runs[inside], line[:len(runs)][inside]
    lines, at = np.unique(line, return_index=True)
    owner = np.searchsorted(first_line, lines, side="right") - 1
    if not len(lines):
        return (owner, lines, np.empty(0, np.int64), np.empty((0, BANDS), np.int64)), anchored
    keys = np.add.reduceat(runs * (runs >> np.uint64(32) | np.uint64(1)), at)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(lines), 1))
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashed = (runs ^ multiplier) * multiplier
        hashed ^= hashed >> np.uint64(32)
        band = bands[:, k // ROWS]
        band += np.minimum.reduceat(hashed * multiplier, at)
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(29)
    return (owner, lines - first_line[owner], keys.view(np.int64), bands.view(np.int64)), anchored


def _paragraphs(batches):
    """One row for each paragraph, and one without bands for each anchor."""
    for part in slices(batches):
        (owner, line, keys, bands), anchored = describe(part.column("text").to_pylist())
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
        for owner, line, keys, lists in ((owner, line, keys, lists), (*anchored, pa.nulls(len(anchored[0]), lists.type))):
            chosen = part.select(["row", "doc_id"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(line.astype(np.int32)), pa.array(keys), lists],
                                             ["row", "doc_id", "line", "key", "bands"])


def _candidate_texts(batches):
    for part in slices(batches):
        found = [(place["key"], place["family"], lines[place["line"]])
                 for text, places in zip(part.column("text").to_pylist(), part.column("places").to_pylist(), strict=True)
                 for lines in [text.split("\n")] for place in places]
        ids, families, texts = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(families, pa.int64()), pa.array(texts, pa.string())], ["id", "family", "text"])


def _remaining_words(text: bytes, removed: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, line and shingle of each word outside ``removed`` lines; shingles run on over those lines."""
    letters = np.frombuffer(text.lower(), np.uint8)
    words, starts = word_hashes(letters)
    line = np.searchsorted(np.flatnonzero(letters == 10), starts)
    if removed:
        left = ~np.isin(line, removed)
        words, starts, line = words[left], starts[left], line[left]
    return starts, line, word_runs(words, SHINGLE_WORDS)


def _passages(runs: np.ndarray) -> np.ndarray:
    """Hash of the passage that starts at each word."""
    return word_runs(_anchor_runs(runs), PASSAGE_WORDS // ANCHOR_WORDS, ANCHOR_WORDS).view(np.int64)


def _remaining_anchors(batches):
    """The anchors of texts without their removed lines."""
    for part in slices(batches):
        found = [np.empty(0, np.uint64)]
        for text, removed in zip(part.column("text"), part.column("removed"), strict=True):
            _, line, runs = _remaining_words(text.as_py().encode("utf-8", "surrogatepass"), removed.as_py())
            found.append(_anchors(runs, np.zeros(len(line), np.int64), line)[1])
        owner = np.repeat(np.arange(len(found) - 1), [len(anchors) for anchors in found[1:]])
        yield pa.RecordBatch.from_arrays([part.column("row").take(pa.array(owner)), pa.array(np.concatenate(found).view(np.int64))],
                                         ["row", "key"])


def _said_before(found: np.ndarray) -> np.ndarray:
    """Which passages of a text stand in it before.

    Passages that overlap their own repetition, as in a word said many times, are not counted.
    """
    order = np.argsort(found, kind="stable")
    same = np.diff(found[order], prepend=0) == 0
    same[:1] = False
    apart = np.cumsum(same & (np.diff(order, prepend=0) >= PASSAGE_WORDS))
    before = np.empty(len(found), bool)
    before[order] = apart > np.maximum.accumulate(np.where(same, 0, apart))
    return before


def _shared_passages(batches):
    """The passages around shared anchors, once for each text, and whether the text itself repeats them."""
    for part in slices(batches):
        owner, every, repeated = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
        for n, (text, removed, anchors) in enumerate(zip(*(part.column(c) for c in ("text", "removed", "anchors")), strict=True)):
            _, _, runs = _remaining_words(text.as_py().encode("utf-8", "surrogatepass"), removed.as_py() or [])
            found = _passages(runs)
            shared = np.cumsum(np.append(0, np.isin(_anchor_runs(runs).view(np.int64), anchors.values.to_numpy())))
            again = found[_said_before(found)]
            every.append(np.unique(found[shared[PASSAGE_WORDS - ANCHOR_WORDS + 1:] > shared[:len(found)]]))
            repeated.append(np.isin(every[-1], again))
            owner.append(np.full(len(every[-1]), n))
        chosen = part.select(["row", "doc_id"]).take(pa.array(np.concatenate(owner)))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(every)), *chosen.columns, pa.array(np.concatenate(repeated))],
                                         ["passage", "row", "doc_id", "again"])


def _without(text: str, removed: list[int], cut: np.ndarray | None) -> tuple[str, int]:
    """The text without ``removed`` lines, ``cut`` passages and, if there are any, those it repeats; and how many went."""
    gone, n_cut = set(removed), 0
    if cut is not None:
        encoded = text.encode("utf-8", "surrogatepass")
        starts, line, runs = _remaining_words(encoded, removed)
        found = _passages(runs)
        at = np.flatnonzero(np.isin(found, cut) | _said_before(found))
        edges = np.zeros(len(starts) + 1, np.int64)
        edges[at] += 1
        edges[at + PASSAGE_WORDS] -= 1
        out = np.cumsum(edges[:-1]) > 0
        n_cut = int(np.count_nonzero(np.diff(out, prepend=False) & out))
        letters = np.frombuffer(encoded, np.uint8)
        line_ends = np.append(np.flatnonzero(letters == 10), len(letters))
        ends = np.minimum(np.append(starts[1:], len(letters)), line_ends[line])
        edges = np.zeros(len(letters) + 1, np.int8)
        edges[starts[out]] += 1
        edges[ends[out]] -= 1
        text = letters[np.cumsum(edges[:-1], dtype=np.int8) == 0].tobytes().decode("utf-8", "surrogatepass")
        gone |= set(line[out].tolist()) - set(line[~out].tolist())
    if gone:
        text = "\n".join(part for n, part in enumerate(text.split("\n")) if n not in gone)
    return text, len(removed) + n_cut


def _without_repeats(batches):
    for part in slices(batches):
        found = [_without(text.as_py(), removed.as_py() or [], cut.values.to_numpy() if cut.is_valid else None)
                 for text, removed, cut in zip(*(part.column(c) for c in ("text", "removed", "cut")), strict=True)]
        texts, counts = zip(*found, strict=True) if found else ((), ())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_removed"])


def drop_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_removed``: each row of ``docs`` without paragraphs and passages found earlier.

    Paragraphs are lines, and go if they are much like an earlier one.  Passages
    are ``PASSAGE_WORDS`` or more words in what then remains, across lines too,
    and go if the same words stand earlier.  Earlier means a smaller ``doc_id``
    (null first), then an earlier place in the text.  A null text is empty.
    Rows equal in ``doc_id`` and text are one document and are cleaned alike.
    """
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_paragraphs, f"row bigint, doc_id {id_type}, line int, key bigint, bands array<bigint>"),
                   "paragraphs")
    lines, anchors = found.where("bands is not null"), found.where("bands is null").select("row", "line", "key")
    in_bands = lines.select("key", F.explode("bands").alias("bucket"))
    shared = in_bands.groupBy("bucket").agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b <> most")
    met = in_bands.join(shared, "bucket").where("key <> b").select(F.col("key").alias("a"), "b")
    families = components(met).select(F.col("node").alias("key"), F.col("component").alias("family"))
    places = (lines.select("row", "line", "key").join(families, "key")
              .groupBy("key", "family").agg(F.min(F.struct("row", "line")).alias("place"))
              .groupBy("place.row").agg(F.collect_list(F.struct("key", "family", "place.line")).alias("places")))
    bodies = stored(rows.join(places, "row").select("text", "places")
                    .mapInArrow(_candidate_texts, "id bigint, family bigint, text string"), "paragraph-texts")
    groups = stored(components(confirmed_links(bodies)), "paragraph-groups")
    known = (lines.select("row", "doc_id", "line", "key").join(groups, F.col("key") == F.col("node"), "left")
             .select(F.coalesce("component", "key").alias("group"), F.struct("doc_id", "row", "line").alias("place")))
    firsts = (known.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("last"))
              .where("first <> last").select("group", "first"))
    gone = stored(known.join(firsts, "group").where("place <> first").select("place.row", "place.line").distinct(),
                  "repeated-lines")
    removed = gone.groupBy("row").agg(F.collect_list("line").alias("removed"))
    cut = _repeated_passages(rows, removed, anchors.select("row", "key"))
    return rows.join(removed.join(cut, "row", "full"), "row", "left").select("doc_id", "text", "removed", "cut").mapInArrow(
        _without_repeats, f"doc_id {id_type}, text string, n_removed bigint")


def _shared(anchors: DataFrame) -> DataFrame:
    """Anchors that stand in more than one place."""
    return anchors.join(anchors.groupBy("key").count().where("count > 1").select("key"), "key")


def _repeated_passages(rows: DataFrame, removed: DataFrame, anchors: DataFrame) -> DataFrame:
    """``row, cut``: the passages that earlier texts have, for each text that repeats those or its own.

    ``anchors`` are those of whole texts; texts that lose lines get new ones.
    """
    left = rows.join(removed, "row").select("row", "text", "removed").mapInArrow(_remaining_anchors, "row bigint, key bigint")
    both = anchors.withColumn("whole", F.lit(True)).union(left.withColumn("whole", F.lit(False)))
    # Few anchors are shared, so only those are held against the texts that lost lines.
    old = stored(_shared(both), "shared-anchors")
    anchors = _shared(old.where("whole").join(removed.select("row"), "row", "left_anti").unionByName(old.where("not whole")))
    near = anchors.groupBy("row").agg(F.collect_set("key").alias("anchors"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    passages = stored(rows.join(near.join(removed, "row", "left"), "row").select("row", "doc_id", "text", "removed", "anchors")
                      .mapInArrow(_shared_passages, f"passage bigint, row bigint, doc_id {id_type}, again boolean"), "passages")
    place = F.struct("doc_id", "row")
    firsts = (passages.groupBy("passage").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.max("again").alias("any"))
              .where("n > 1 or any").select("passage", "first"))
    return (passages.join(firsts, "passage").withColumn("later", place != F.col("first")).where("later or again")
            .groupBy("row").agg(F.collect_set(F.when(F.col("later"), F.col("passage"))).alias("cut")))


def document_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without repeated paragraphs."""
    return drop_repeated_paragraphs(read_table(spark, root, "documents"))
