import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from eventflow.llm import exact_copies


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {(doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(body.encode()).hexdigest())
            for body, group in groups.items() for _, doc_id in group}


ROWS = [(5, "a b c"), (3, "abc"), (9, "a  b c"), (2, "a  b\tc"), (7, None), (8, " \n"), (1, ""), (4, "ABC"),
        (6, "é x"), (10, "éx"), (11, "long " * 20000), (12, "long" * 20000)]


def test_equals_grouping_by_content(make_docs):
    rows = ROWS + [(100 + n, "many copies  here"[: 15 + n % 3]) for n in range(3000)]
    found = exact_copies.find_copies(make_docs(rows))
    assert {tuple(row) for row in found.collect()} == expected(rows)
    assert found.count() == len(rows)


def test_sliced_and_whole_groups_agree(make_docs, monkeypatch):
    docs = make_docs(ROWS)
    whole = {tuple(row) for row in exact_copies.find_copies(docs).collect()}
    monkeypatch.setattr(exact_copies, "SLICE_SHARE", 1)
    assert {tuple(row) for row in exact_copies.find_copies(docs).collect()} == whole == expected(ROWS)


def test_odd_tables(make_docs):
    docs = make_docs([(1, "x"), (1, "x"), (None, "x"), (None, "y")]).withColumn("body", F.lit(1))
    found = sorted(exact_copies.find_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_copies.find_copies(docs.limit(0)).count() == 0
    assert {r.doc_id for r in exact_copies.drop_copies(make_docs(ROWS)).collect()} == {2, 8, 4, 6, 10, 11}
