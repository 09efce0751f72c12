import random

import pytest
from pyspark.sql import functions as F

from eventflow.llm import quality
from eventflow.llm.toxicity import held_out


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: plain sentences, and menus with signs between their words."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(2000)]
    found = []
    for n in range(700):
        good = n % 3 > 0
        words = rng.choices(vocabulary, k=rng.randint(40, 200))
        source = rng.choice(["news", "blog", None] if good else ["farm", "blog", None])
        found.append((n, (" " if good else " >> ").join(words), source, int(good)))
    return found


def test_few_labels_teach_both_views(make_docs, spark, rows):
    docs = make_docs([r[:3] for r in rows])
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 200] + [(3, None), (9999, 1)], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels, ~held_out(0, 5))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    unseen = [r for r in rows if r[0] >= 200]
    assert len(scores) == 700
    assert sum((scores[r[0]] >= 0.5) == r[3] for r in unseen) / len(unseen) > 0.97
    metadata = model.weights[1]
    text = "word " * 100
    assert quality.metadata_view(text, "news", None) @ metadata > quality.metadata_view(text, "farm", None) @ metadata

    odd = make_docs([(1, None), (1, None), (2, ""), (None, "word " * 100_000), (3, "é")])
    found = quality.score_quality(odd.withColumn("score", F.lit("x")), model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)


def test_without_two_classes_all_score_the_share(make_docs, spark):
    docs = make_docs([(1, "a b"), (2, None)])
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in quality.score_quality(docs, quality.fit_quality(docs, none)).collect()] == [0.5, 0.5]
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), none)).count() == 0
