import random

import pytest

import corpus_pipeline
from eventflow.llm.exact_copies import drop_copies
from eventflow.llm.mixing import repeat_documents


@pytest.fixture()
def folder(spark, make_docs, tmp_path):
    """Made-up documents: some without an id, some sharing one, repeated rows, and texts that a made-up curse marks as toxic."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]

    def text():
        return " ".join(rng.choices(words, k=60))

    rows = [(n, text() + (" grobnak vilth" if n % 4 == 0 else ""), rng.choice(["a", "b", None])) for n in range(240)]
    odd = [(None, text(), "a"), (None, text(), "a"), (1001, text(), "b"), (1001, text(), "b"), (1002, None, "b"), (None, None, None)]
    near = " ".join(words[:200])
    copies = [rows[1], rows[1], (None, rows[2][1] + " ", "a"), (1003, near, "a"), (1004, near + " end", "a")]
    make_docs(rows + odd + copies).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(240)], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        kept[name] = docs.collect()
    clean = [r.text or "" for r in kept["toxicity"]]
    assert not any("grobnak" in text for text in clean) and len(clean) >= 0.98 * (180 + 11)
    assert len(kept["exact_copies"]) == len({text.replace(" ", "") for text in clean})
    left = {r.text for r in kept["near_copies"]}
    assert len(left) == len(kept["near_copies"]) == len(kept["exact_copies"]) - 1
    assert sum(r.doc_id is None and bool(r.text) for r in kept["near_copies"]) >= 2
    assert sum(r.doc_id == 1001 for r in kept["near_copies"]) == 2
    assert {r.text for r in kept["mixing"]} <= left and len(kept["encoding"]) == len(kept["mixing"])


def test_run_applies_all_stages(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "token_ids"] and 100 < found.count() < 400


def test_shared_and_missing_ids_mix_alike(make_docs):
    docs = make_docs([(7, "a b c", "x"), (7, "d e f", "x"), (None, "g h i", "x"), (None, None, "x")])
    runs = [sorted(r.text for r in repeat_documents(docs, weights=(1,), share=2.0).collect()) for _ in range(3)]
    assert runs == [["a b c", "a b c", "d e f", "d e f", "g h i", "g h i"]] * 3
    assert drop_copies(docs).count() == 4
