"""Toxicity from subword-bag embeddings under a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelling or
an unseen ending shares most of what is known about a word.  The words of a
short passage are averaged and classified; vectors and classifier are trained
jointly.  A document is as toxic as its most toxic passage, because a few words
among thousands are enough.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import broadcast_value, slices, texts
from eventflow.sources.tables import read_table

WORDS = re.compile(r"\w+")
PASSAGE_WORDS = 2
LENGTHS = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 4
STEPS = 40
RATE = 0.15

#: An n-gram found in fewer documents than this says nothing.
LEAST_DOCUMENTS = 10
#: Share of the steepest slope below which a value moves in proportion to its slope.
DAMPING = 0.006
#: Log-odds of a passage of which nothing is known.  As it is fixed, clean words stay near 0.
BIAS = -3.0
#: A passage whose probability is this near its label has no more to teach.
SETTLED = 0.13

#: Labelled documents of each class to learn from, and the longest of them.
LEARN_DOCUMENTS = 1200
LEARN_CHARS = 50_000

#: Words a worker remembers the weights of; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000


def subwords(words: list[str], at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the words, end to end, and where each word starts."""
    parts = [_subwords(words[start:start + at_once]) for start in range(0, len(words), at_once)]
    ends = np.cumsum([0, *(len(buckets) for buckets, _ in parts)])
    return (np.concatenate([buckets for buckets, _ in parts]),
            np.concatenate([starts + end for (_, starts), end in zip(parts, ends[:-1], strict=True)]))


def _subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(word) + 2 for word in words])
    letters = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
    buckets, owners = [], []
    for n in LENGTHS:
        fits = np.flatnonzero(left >= n)
        hashed = np.full(len(fits), n, np.uint64)
        for k in range(n):
            hashed = (hashed ^ letters[fits + k]) * np.uint64(0x9E3779B97F4A7C15)
            hashed ^= hashed >> np.uint64(29)
        buckets.append((hashed % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[fits])
    buckets, owners = np.concatenate(buckets), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return buckets[order], np.searchsorted(owners[order], np.arange(len(words)))


def distinct_words(text: str) -> list[str]:
    """The words of a text in lower case, each once, by first appearance."""
    return list(dict.fromkeys(WORDS.findall(text.lower())))


def passages(n_words: int) -> np.ndarray:
    """Where the passages of a text start; words that the last one lacks count as neutral."""
    return np.arange(0, n_words, PASSAGE_WORDS)


@dataclass
class ToxicityModel:
    """What each n-gram adds to the log-odds of its word, and the bias."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict)

    def __getstate__(self):
        return {"weights": self.weights, "bias": self.bias, "known": {}}

    def log_odds(self, words: list[str]) -> np.ndarray:
        """Log-odds of each passage of a text."""
        at = passages(len(words))
        values = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
        return np.add.reduceat(values, at) / PASSAGE_WORDS + self.bias

    def score(self, texts: list[str]) -> list[float]:
        """Probability that a text is toxic; 0 for a text without words."""
        split = [distinct_words(text) for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if new := list(set().union(*split) - self.known.keys()):
            buckets, starts = subwords(new)
            means = np.add.reduceat(self.weights[buckets], starts) / np.diff(starts, append=len(buckets))
            self.known.update(zip(new, means.tolist(), strict=True))
        return [float(1 / (1 + np.exp(-min(30, self.log_odds(words).max())))) if words else 0.0 for words in split]


def _train(words, starts, known, text_words, at, labels, seed) -> tuple[np.ndarray, float]:
    """Fit vectors and classifier to labelled passages by full-batch Adam steps."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (DIMENSIONS, BUCKETS)) * known
    out = np.ones(DIMENSIONS)
    sizes = np.diff(starts, append=len(words))
    lengths = np.diff(at, append=len(text_words))
    of_passage = np.repeat(np.arange(len(at), dtype=np.int32), lengths)
    shares = np.where(labels == 1, 0.3 / max(1, (labels == 1).sum()), 0.7 / max(1, (labels == 0).sum())) * (labels >= 0)
    values, momenta = [vectors, out], None
    for step in range(1, STEPS + 1):
        by_word = np.stack([np.add.reduceat(v[words], starts) / sizes for v in vectors])
        means = np.stack([np.add.reduceat(w[text_words], at) / PASSAGE_WORDS for w in by_word])
        error = 1 / (1 + np.exp(-np.clip(out @ means + BIAS, -30, 30))) - labels
        error = np.where(np.abs(error) > SETTLED, error, 0) * shares
        to_word = np.bincount(text_words, (error / PASSAGE_WORDS)[of_passage], len(starts))
        to_bucket = np.bincount(words, np.repeat((to_word / sizes).astype(np.float32), sizes), BUCKETS)
        slopes = [out[:, None] * (to_bucket * known), means @ error]
        momenta = momenta or [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for value, slope, (first, second) in zip(values, slopes, momenta, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            value -= RATE * (first / (1 - 0.9**step)) / (
                np.sqrt(scale := second / (1 - 0.99**step)) + DAMPING * np.sqrt(scale.max()) + 1e-12)
    return out @ vectors, BIAS


def train(texts: list[str], toxic: list[int], seed: int = 5) -> ToxicityModel:
    """Learn from labelled texts which passages make a text toxic.

    At first every passage of a toxic text counts as toxic.  Models of one half
    of the texts then pick the toxic passages of the other half, which drops
    passages that only chance sets apart, and the final model learns from those.
    """
    # Words become numbers at once, so that only one text's words are held as such.
    names: dict[str, int] = {}
    numbered = [np.array([names.setdefault(word, len(names)) for word in distinct_words(text)], np.int32) for text in texts]
    keep = [n for n, words in enumerate(numbered) if len(words)]
    split, toxic = [numbered[n] for n in keep], np.array([toxic[n] for n in keep])
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(np.zeros(BUCKETS), 30.0 if len(toxic) and toxic.min() else -30.0)
    words, starts = subwords(list(names))
    text_words = np.concatenate(split)
    begins = np.cumsum([0, *map(len, split)])
    at = np.concatenate([start + passages(len(one)) for start, one in zip(begins[:-1], split, strict=True)])
    text = np.repeat(np.arange(len(split)), [len(passages(len(one))) for one in split])
    labels = toxic[text].astype(float)
    pairs = np.unique(np.repeat(np.arange(len(split)), np.diff(begins)) * len(names) + text_words.astype(np.int64))
    found_in = np.bincount(pairs % len(names), minlength=len(names))
    known = np.bincount(words, np.repeat(found_in, np.diff(starts, append=len(words))), BUCKETS) >= LEAST_DOCUMENTS

    def log_odds(weights: np.ndarray, bias: float) -> np.ndarray:
        """Log-odds of all passages."""
        values = np.add.reduceat(weights[words], starts) / np.diff(starts, append=len(words))
        return np.add.reduceat(values[text_words], at) / PASSAGE_WORDS + bias

    picked = np.full(len(at), -1.0)
    for half in (0, 1):
        odds = log_odds(*_train(words, starts, known, text_words, at, np.where(text % 2 == half, labels, -1), seed + half))
        picked[text % 2 != half] = odds[text % 2 != half]
    best = np.full(len(split), -np.inf)
    np.maximum.at(best, text, picked)
    found = (picked > 0.7 * np.maximum(best[text], 0)) & (best[text] > 0)
    labels = np.where(labels == 0, 0, np.where(found, 1, -1))
    if not (labels == 1).any():
        labels = toxic[text]
    model = ToxicityModel(*_train(words, starts, known, text_words, at, labels, seed))
    odds = np.full(len(split), -np.inf)
    np.maximum.at(odds, text, log_odds(model.weights, model.bias))
    # Half-way between the most toxic of the clean texts and the least toxic of the others, exceptions aside.
    clean = np.quantile(odds[toxic == 0], 0.99)
    model.bias -= (clean + max(clean, np.quantile(odds[toxic == 1], 0.02))) / 2
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``LEARN_DOCUMENTS`` documents of each class are used, chosen by a
    hash of their id among those that ``learn_from`` admits; unlabelled and null
    rows teach nothing.  Without both classes the model answers with the one.
    """
    known = labels.where(F.col("toxic").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    some = [known.where(is_toxic).select("doc_id", "toxic").orderBy(*order).limit(LEARN_DOCUMENTS)
            for is_toxic in (F.col("toxic") == 1, F.col("toxic") != 1)]
    # Twice LEARN_DOCUMENTS ids at most, so the table is small enough to broadcast and its texts to collect.
    rows = (texts(docs).where(F.char_length("text") <= LEARN_CHARS)
            .join(F.broadcast(some[0].union(some[1])), "doc_id").collect())
    rows.sort(key=lambda row: (row.doc_id, row.text))
    return train([row.text for row in rows], [int(row.toxic == 1) for row in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row; a null text, or one without words, scores 0."""
    shared = broadcast_value(docs.sparkSession, model)

    def score(batches):
        for part in slices(batches):
            found = shared.value.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    rows = texts(docs)
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    shared = broadcast_value(docs.sparkSession, model)
    names = docs.columns

    def clean(batches):
        for part in slices(batches):
            found = shared.value.score([text or "" for text in part.column("text").to_pylist()])
            yield part.filter(pa.array([score < threshold for score in found]))

    return docs.mapInArrow(clean, docs.schema).select(names)


def held_out(remainder: int, parts: int) -> Column:
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents under ``root``; one labelled document in five is held out."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels"), ~held_out(0, 5))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(0, 5), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
