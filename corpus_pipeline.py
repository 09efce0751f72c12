"""Prepare a corpus for training: clean, deduplicate, mix and encode documents.

Each stage takes ``(spark, docs, root)`` and works on all documents that the one
before it kept; ``root`` is the folder of the other tables.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import byte_pairs, exact_copies, mixing, near_copies, toxicity
from eventflow.session import stored
from eventflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, trained on ``labels``, does not reject."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, root, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.repeat_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document: ``doc_id, n_tokens, token_ids``."""
    return byte_pairs.encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_copies", remove_copies),
    ("near_copies", remove_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``root``, storing what each returns."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
