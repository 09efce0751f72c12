import random

import duckdb
import pytest
from oracle import diff, sql_rows
from pyspark.sql import functions as F

from eventflow.llm import phrases


def test_equals_counting_each_length(spark, tmp_path, make_docs, monkeypatch):
    """Made-up texts in which some phrases repeat, over tables so small that runs share their bits."""
    monkeypatch.setattr(phrases, "TABLE_CELLS", 4)
    rng = random.Random(6)
    common = ["New York City", "new york", "in  spite of\tall that", "of all", "a a a a a", "ÉTÉ à"]
    words = ["of", "a", "b", "new", "city", "é", "Zebra"]
    texts = [" ".join(rng.choice(common if rng.random() < 0.5 else words) + rng.choice(["", "", ",", "\n", "\x0b"])
                      for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(n, text, None, rng.choice(["en", "en", "de", None])) for n, text in enumerate([*texts, None, "", " , "])]
    folder = tmp_path / "documents.parquet"
    make_docs(rows).write.parquet(str(folder))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    found = sorted(map(tuple, phrases.document_phrases(spark, str(tmp_path)).collect()))
    assert len(found) > 20 and found == sorted(con.execute(phrases.DOCUMENT_PHRASES_SQL).fetchall())


def test_equals_sql_on_documents(spark, data_root):
    root = f"{data_root}/sf0.01"
    assert len(sql_rows(root, phrases.DOCUMENT_PHRASES_SQL)) > 10
    assert diff(phrases.document_phrases(spark, root), root, phrases.DOCUMENT_PHRASES_SQL) == ""


def test_odd_tables(make_docs):
    docs = make_docs([(None, "to be or not " * 40), (1, None)]).withColumn("phrase", F.lit("x"))
    found = {r.phrase: (r.lang, r.a, r.n) for r in phrases.find_phrases(docs).collect()}
    assert found["to be or not"] == ("und", 40, 160) and "be or" not in found
    assert phrases.find_phrases(docs.limit(0)).count() == 0
    assert [r["rank"] for r in phrases.find_phrases(docs, top=1).collect()] == [1]
