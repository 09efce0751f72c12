import random

from pyspark.sql import functions as F

from eventflow.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ver"], "cc": ["ão", "ção", "que", "os"]}


def test_held_out_accuracy(make_docs):
    rng = random.Random(2)
    rows = []
    for n in range(400):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 200))]
        rows.append((n, " ".join(words).upper() if n % 5 == 0 else "! ".join(words), None, lang))
    docs = make_docs(rows)
    model = languages.fit_languages(docs, F.col("doc_id") < 200)
    found = {r.doc_id: r for r in languages.predict_languages(docs, model).collect()}
    assert len(found) == 400 and model.names == ["aa", "bb", "cc"]
    assert sum(found[i].lang_pred == lang for i, _, _, lang in rows[200:]) >= 198
    assert all(0 <= r.score <= 1 for r in found.values())


def test_odd_texts(make_docs):
    docs = make_docs([(1, None, None, "aa"), (2, "", None, "aa"), (3, "12 !?", None, "aa"), (4, "kalo " * 50000, None, "aa"),
                      (4, "你好世界", None, None), (None, "é", None, None)]).withColumn("score", F.lit(1))
    model = languages.fit_languages(docs)
    found = sorted((str(r.doc_id), r.lang_pred) for r in languages.predict_languages(docs, model).collect())
    assert found == [("1", "und"), ("2", "und"), ("3", "und"), ("4", "aa"), ("4", "aa"), ("None", "aa")]
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.predict_languages(docs, nothing).collect()} == {"und"}
