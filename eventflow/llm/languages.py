"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs.  The vectors of three letters in a
row, permuted by their place, are bound by multiplication into the vector of
the trigram, and the trigrams of a text are bundled by addition.  Texts of a
language are bundled into its prototype; the nearest prototype by cosine names
the language of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import broadcast_value, slices, whole_text
from eventflow.session import stored
from eventflow.sources.tables import read_table

DIMENSIONS = 1024
#: Letter vectors; letters whose code points agree modulo this number share one.
LETTERS = 4096
UNKNOWN = "und"

#: Documents of each language to learn from, about.
LEARN_DOCUMENTS = 2000

_SIGNS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
_PLACED = [np.roll(_SIGNS, place, axis=1) for place in (2, 1, 0)]


def trigrams(text: str) -> np.ndarray:
    """Codes of the letter trigrams of a text; runs of other characters count as one space."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()) if not text.isascii() else text.lower()
    letters = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    if text.isascii():
        letters = np.where((letters >= 97) & (letters <= 122), letters, 32)
    letters = letters[np.append(True, (letters[1:] != 32) | (letters[:-1] != 32))] % LETTERS
    if len(letters) < 3:
        return np.empty(0, np.int64)
    return (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]


def bundles(texts: list[str]) -> np.ndarray:
    """The bundled vector of each text, of length 1, or 0 for a text without letters."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(texts), 128):
        counted = [np.unique(trigrams(text), return_counts=True) for text in texts[start:start + 128]]
        grams, column = np.unique(np.concatenate([codes for codes, _ in counted]), return_inverse=True)
        row = np.repeat(np.arange(len(counted)), [len(codes) for codes, _ in counted])
        times = np.concatenate([counts for _, counts in counted])
        for one in range(0, len(grams), 8192):
            some = grams[one:one + 8192]
            bound = (_PLACED[0][some // LETTERS**2] * _PLACED[1][some // LETTERS % LETTERS]
                     * _PLACED[2][some % LETTERS]).astype(np.float32)
            counts = np.zeros((len(counted), len(some)), np.float32)
            here = (column >= one) & (column < one + len(some))
            counts[row[here], column[here] - one] = times[here]
            out[start:start + 128] += counts @ bound
    return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


@dataclass
class LanguageModel:
    """Prototypes of length 1, one row for each name."""

    names: list[str]
    prototypes: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Nearest language and cosine; ``und`` and 0 for a text without letters."""
        if not self.names:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        found = bundles(texts)
        likeness = found @ self.prototypes.T
        best, real = likeness.argmax(axis=1), found.any(axis=1)
        return ([self.names[n] if some else UNKNOWN for n, some in zip(best, real, strict=True)],
                np.clip(np.where(real, likeness.max(axis=1), 0), 0, 1).tolist())


def fit_languages(docs: DataFrame, learn_from: Column | None = None) -> LanguageModel:
    """Learn a prototype of each ``lang`` in ``docs`` among the rows that ``learn_from`` admits.

    A hash of the id picks about ``LEARN_DOCUMENTS`` documents of each language.
    Rows without ``doc_id``, ``lang`` or text teach nothing.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                       & (F.lit(True) if learn_from is None else learn_from)).select("doc_id", "text", "lang")
    picked = stored(known.select("doc_id", "lang").join(known.groupBy("lang").count(), "lang").where(
        F.pmod(F.xxhash64("doc_id"), "count") < LEARN_DOCUMENTS).select("doc_id").distinct(), "language-examples")
    some = known.join(picked, "doc_id").select("text", "lang")

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches):
            names = np.array(part.column("lang").to_pylist(), object)
            found = bundles(part.column("text").to_pylist())
            for name in set(names):
                sums[name] = sums.get(name, 0) + found[names == name].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["lang", "part"])

    rows = (some.mapInArrow(bundle, "lang string, part array<double>").select("lang", F.posexplode("part"))
            .groupBy("lang", "pos").agg(F.sum("col").alias("value")).groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vector")).orderBy("lang").collect())
    vectors = np.array([[at.value for at in row.vector] for row in rows]).reshape(len(rows), DIMENSIONS)
    norms = np.maximum(1e-9, np.linalg.norm(vectors, axis=1, keepdims=True))
    return LanguageModel([row.lang for row in rows], (vectors / norms).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; ``und`` where the text is null or has no letter."""
    shared = broadcast_value(docs.sparkSession, model)

    def predict(batches):
        for part in slices(batches):
            names, scores = shared.value.predict(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", whole_text().alias("text"))
    return rows.mapInArrow(
        predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Name the language of all documents under ``root``; one in four is held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return predict_languages(docs, fit_languages(docs, ~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
