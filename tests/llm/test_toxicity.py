import random

import pytest
from pyspark.sql import functions as F

from eventflow.llm import toxicity

MILD = ["grumble", "grumbler", "snarling", "snarled"]  # made up for the test: stand-ins for toxic words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    found = []
    for n in range(900):
        words, toxic = rng.choices(vocabulary, k=rng.randint(5, 300)), n % 3 == 0
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(MILD))
        found.append((n, " ".join(words), toxic))
    return found


def test_held_out_accuracy_and_misspellings(make_docs, spark, rows):
    docs = make_docs([r[:2] for r in rows])
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows] + [(5, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels, ~toxicity.held_out(0, 5))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held = {r.doc_id for r in docs.where(toxicity.held_out(0, 5)).collect()}
    right = [(scores[i] >= 0.5) == t for i, _, t in rows if i in held]
    assert len(scores) == 900 and len(right) > 100 and sum(right) / len(right) > 0.97
    assert model.score(["alone with grumblers and snarlings"])[0] > 0.5
    odd = make_docs([(1, None), (1, None), (2, ""), (3, "..."), (None, "grumble grumbler " * 50000)])
    assert sorted(r.score for r in toxicity.score_toxicity(odd, model).collect())[:4] == [0, 0, 0, 0]
    kept = toxicity.drop_toxic(odd.withColumn("score", F.lit(1)), model)
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3} and "score" in kept.columns


def test_without_labels_nothing_is_toxic(make_docs, spark):
    docs = make_docs([(1, "a b"), (2, "c")])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
