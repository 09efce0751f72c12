"""Document quality by co-training on two views.

One classifier reads the content of a text, the other only what a crawl notes
about a page: where it is from, its language, its size and its layout.  Few
documents are labelled.  In each round both classifiers score all others where
they lie, either one names the documents it is surest of, and the other one
learns them too.  In the end both are calibrated on labelled documents that
neither has seen, and their odds are combined.

The driver holds the views of learned documents, a fixed number of bytes each;
texts never reach it.
"""

from __future__ import annotations

import heapq
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.common import broadcast_value, slices, whole_text
from eventflow.llm.toxicity import held_out
from eventflow.sources.tables import read_table

BUCKETS = 1 << 12
#: Bytes of text that count as little evidence.
LITTLE = 300
#: Passes over all documents in which the views teach each other.
ROUNDS = 3
#: Documents that a view hands to the other in a round, divided as good ones are among the labelled, and how sure it has to be.
TAUGHT, SURE = 200, 0.9
#: One labelled document in so many is kept for calibration.
CALIBRATE = 4

#: Labelled documents of each class to learn from.
LEARN_DOCUMENTS = 1000

COLUMNS = ("text", "source", "lang")


def content_view(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte trigrams and a constant, all nearer 0 the less a short text can tell."""
    letters = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(letters) - 2, 1 << 20):
        part = letters[start:start + (1 << 20) + 2].astype(np.uint32)
        codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(codes >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(np.append(counts, total := counts.sum()) / (total + LITTLE)).astype(np.float32)


def metadata_view(text: str, source: str | None, lang: str | None) -> np.ndarray:
    """Source, language, and steps of size and layout, each a hashed yes or no, nearer 0 for short texts too."""
    size, lines, words = len(text), text.count("\n") + 1, text.count(" ") + 1
    packed = len(zlib.compress(text.encode("utf-8", "surrogatepass"), 1))
    facts = {"source": source, "lang": lang}
    for name, value in (("size", size), ("line", size / lines), ("word", size / words), ("packed", packed / (size + 1))):
        facts[name] = round(4 * np.log2(value + 0.01))
    found = np.zeros(BUCKETS + 1, np.float32)
    found[-1] = 1
    found[[zlib.crc32(f"{name}={value}".encode("utf-8", "surrogatepass")) % BUCKETS for name, value in facts.items()]] = 0.4
    return found * np.float32(np.sqrt(size / (size + LITTLE)))


VIEWS = (lambda row: content_view(row[0]), lambda row: metadata_view(*row))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 100) -> np.ndarray:
    """Weights of a logistic regression in which both classes count the same."""
    shares = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()).astype(x.dtype)
    rate = 4 / np.square(x).sum(axis=1).max()
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        error = (_chance(x @ ahead) - y) * shares
        now = ahead - rate * (error @ x + penalty * ahead)
        ahead, weights = now + step / (step + 3) * (now - weights), now
    return weights


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class QualityModel:
    """Weights of each view, the slope and shift that calibrate it, and the log-odds of a good document."""

    weights: list[np.ndarray]
    scales: list[np.ndarray]
    prior: float

    def _odds(self, rows: list[tuple]) -> np.ndarray:
        """What each view adds to the log-odds of each (text, source, lang)."""
        return np.array([[slope * (view(row) @ weights) + shift for row in rows]
                         for view, weights, (slope, shift) in zip(VIEWS, self.weights, self.scales, strict=True)])

    def chances(self, rows: list[tuple]) -> np.ndarray:
        """Probability that each row is good, by each view alone."""
        return _chance(self._odds(rows) + self.prior)

    def score(self, rows: list[tuple]) -> list[float]:
        """Probability that each row is good."""
        return _chance(self._odds(rows).sum(axis=0) + self.prior).tolist()


def _calibrate(odds: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and shift that turn a view's output into what it adds to the log-odds of a good document."""
    spread = max(float(odds.std()), 1e-6)
    slope, shift = _fit(np.column_stack([odds / spread, np.ones(len(odds))]), y, 1e-3, 500)
    return np.array([max(0.0, slope) / spread, shift])


def _learned_views(docs: DataFrame, picked: DataFrame) -> list[dict]:
    """The rows of ``picked`` (``doc_id`` and more, of bounded number) with both views of their documents."""

    names = picked.columns

    def describe(batches):
        for part in slices(batches):
            rows = list(zip(*(part.column(c).to_pylist() for c in COLUMNS), strict=True))
            seen = [pa.array([view(row).tobytes() for row in rows], pa.binary()) for view in VIEWS]
            yield pa.RecordBatch.from_arrays([*map(part.column, names), *seen], [*names, "content", "metadata"])

    schema = ", ".join(f"{name} {kind}" for name, kind in picked.dtypes)
    found = _views(docs).join(F.broadcast(picked), "doc_id").mapInArrow(describe, f"{schema}, content binary, metadata binary")
    rows = [row.asDict() | {"views": [np.frombuffer(row[name], np.float32) for name in ("content", "metadata")]}
            for row in found.collect()]
    return sorted(rows, key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), str(row["doc_id"]), row["content"]))


def surest(docs: DataFrame, model: QualityModel, known: set, counts: dict[int, int]) -> DataFrame:
    """``doc_id, view, label``: the documents that each view is surest of, up to ``counts`` of a label; none of ``known``.

    Every task passes on no more candidates than could be chosen from it.
    """
    shared = broadcast_value(docs.sparkSession, (model, known))

    def name(batches):
        model, known = shared.value
        best: dict[tuple[int, int], list] = {(view, label): [] for view in (0, 1) for label in counts}
        for part in slices(batches):
            rows = list(zip(*(part.column(c).to_pylist() for c in COLUMNS), strict=True))
            ids = part.column("doc_id").to_pylist()
            for view, chances in enumerate(model.chances(rows)):
                for label, most in counts.items():
                    sure = chances if label else 1 - chances
                    found = [(-sure[n], ids[n]) for n in np.flatnonzero(sure >= SURE) if ids[n] not in known]
                    best[view, label] = heapq.nsmallest(most, best[view, label] + found)
        chosen = [(one, view, label, -sure) for (view, label), rows in best.items() for sure, one in rows]
        if chosen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*chosen), (id_type, pa.int32(), pa.int32(), pa.float64()))],
                ["doc_id", "view", "label", "sure"])

    rows = _views(docs).where(F.col("doc_id").isNotNull())
    id_type = pa.string() if rows.schema["doc_id"].dataType.typeName() == "string" else pa.int64()
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string" if id_type == pa.string() else "bigint"))
    candidates = rows.mapInArrow(name, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, view int, label int, sure double")
    place = F.row_number().over(Window.partitionBy("view", "label").orderBy(F.desc("sure"), "doc_id"))
    most = F.when(F.col("label") == 1, counts[1]).otherwise(counts[0])
    return candidates.distinct().withColumn("place", place).where(F.col("place") <= most).select("doc_id", "view", "label")


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> QualityModel:
    """Learn from ``labels`` (``doc_id, quality``) and the rows of ``docs``.

    At most ``LEARN_DOCUMENTS`` labelled documents of each class are used,
    chosen by a hash of their id among those that ``learn_from`` admits.  All
    other admitted documents, whatever their number and length, are scored in
    every round, and the surest ones teach.  A document labelled both ways counts
    as not good; null labels and labels without a document teach nothing.

    With labels of one class only, or too few to calibrate, every document
    scores the share of good ones.
    """
    admitted = F.lit(True) if learn_from is None else learn_from
    docs = docs.where(admitted)
    known = (labels.where(F.col("quality").isNotNull() & admitted)
             .groupBy("doc_id").agg(F.min((F.col("quality") == 1).cast("int")).alias("good")))
    total = known.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")).first()
    share = (total.good + 0.5) / (total.all + 1)
    some = [known.where(F.col("good") == good).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCUMENTS) for good in (0, 1)]
    rows = _learned_views(docs, some[0].union(some[1]))
    y = np.array([row["good"] for row in rows], np.float32)
    aside = np.arange(len(y)) % CALIBRATE == 0
    prior = float(np.log(share / (1 - share)))
    if any(len(np.unique(y[part])) < 2 for part in (aside, ~aside)):
        return QualityModel([np.zeros(BUCKETS + 1)] * 2, [np.zeros(2)] * 2, prior)

    views = [np.stack([row["views"][view] for row in rows]) for view in (0, 1)]
    learned = [[(x[~aside], y[~aside])] for x in views]
    seen, counts = {row["doc_id"] for row in rows}, {1: int(np.ceil(TAUGHT * share)), 0: int(np.ceil(TAUGHT * (1 - share)))}
    for left in range(ROUNDS, -1, -1):
        weights = [_fit(np.concatenate([x for x, _ in parts]), np.concatenate([known for _, known in parts]), 1e-4)
                   for parts in learned]
        scales = [_calibrate(x[aside] @ w, y[aside]) for x, w in zip(views, weights, strict=True)]
        model = QualityModel(weights, scales, prior)
        taught = _learned_views(docs, surest(docs, model, seen, counts)) if left else []
        if not taught:
            return model
        seen |= {row["doc_id"] for row in taught}
        for view in (0, 1):
            # What one view is sure of, the other learns.
            news = [row for row in taught if row["view"] != view]
            if news:
                learned[view].append((np.stack([row["views"][view] for row in news]),
                                      np.array([row["label"] for row in news], np.float32)))


def _views(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", whole_text().alias("text"), "source", "lang")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row: how likely the document is good.

    A null text is read as empty; a null source or language is a value of its own.
    """
    shared = broadcast_value(docs.sparkSession, model)

    def score(batches):
        for part in slices(batches):
            found = shared.value.score(list(zip(*(part.column(c).to_pylist() for c in COLUMNS), strict=True)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    rows = _views(docs)
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents under ``root``; one labelled document in five is held out."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels"), ~held_out(0, 5))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(0, 5), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
