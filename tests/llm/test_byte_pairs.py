import hashlib
import os

import numpy as np
import pytest
import tiktoken

from eventflow.llm import byte_pairs
from eventflow.sources.tables import read_table

TEXTS = [None, "", " ", "a", "Hello world, it's 2024!", "aaaaaaaaaaaaaaaa" * 40, "\n\n  \t x  \r\n ", "naïve café über 你好世界 🙂👍🏽",
         "x" * 5000 + " end", "=" * 3000, "the the the", "\x00\x1c  z", "12345 678", "<|endoftext|>"]


@pytest.fixture(scope="module")
def reference():
    ranks = byte_pairs.MergeRules(byte_pairs.read_ranks()).ranks
    pattern = byte_pairs.SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}")
    return tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(make_docs, reference):
    docs = make_docs([*enumerate(TEXTS), (4, TEXTS[4])])
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert row.decoded.decode() == text and row.n_tokens * 4 == len(row.token_ids)


def test_characters_newer_than_the_pattern_are_no_letters(reference):
    rules = byte_pairs.MergeRules(byte_pairs.read_ranks())
    text = "ab\U0003d000cd ՘x 1\U00011de02"
    assert np.frombuffer(rules.encode([text])[0], "<u4").tolist() == reference.encode_ordinary(text)


def test_digests(make_docs, spark, data_root, reference):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents")
    kept = {row.doc_id: row.text or "" for row in docs.collect()}
    rows = byte_pairs.token_digests(docs.withColumn("token_ids", docs.lang)).collect()
    assert {row.doc_id for row in rows} == kept.keys()
    for row in rows[:50]:
        ids = np.array(reference.encode_ordinary(kept[row.doc_id]), "<u4").tobytes()
        assert row.ids_sha256 == hashlib.sha256(ids).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(kept[row.doc_id].encode()).hexdigest()
    assert byte_pairs.token_digests(docs.limit(0)).count() == 0
