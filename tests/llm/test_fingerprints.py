import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from eventflow.llm import fingerprints


def jaccard(one, two):
    one, two = Counter(one.split()), Counter(two.split())
    return (one & two).total() / max(1, (one | two).total())


def test_collisions_follow_generalised_jaccard(make_docs):
    rng = random.Random(3)
    rows = [(n * 7 % 1009, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", weights=range(1, 27), k=rng.randint(20, 200))))
            for n in range(300)]
    rows += [(2000, None), (2001, ""), (2002, "é" * 7), (2003, "x " * 40000), (2004, "x " * 40000)]
    text = {i: t or "" for i, t in rows}
    order = sorted(text, reverse=True)
    found = fingerprints.compare_edits(make_docs(rows)).collect()
    assert len(found) == len(rows)
    errors = []
    for row in found:
        own, other = text[row.doc_id], text[order[(order.index(row.doc_id) + 1) % len(order)]]
        edited = own[: len(own) - len(own) // 3] + other[: len(own) // 3]
        assert row.n_chars == len(own) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        if own and other:
            errors += [row.near_edited - jaccard(own, edited), row.near_next - jaccard(own, other)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.1
    by_id = {row.doc_id: row.fingerprint for row in found}
    assert by_id[2003] == by_id[2004] and by_id[2000] == by_id[2001] == fingerprints.NO_WORDS


def test_odd_tables(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "c"), (2, "d e f")]).withColumn("edited", F.lit(1))
    assert sorted(str(r.doc_id) for r in fingerprints.compare_edits(docs).collect()) == ["1", "2", "None"]
    assert fingerprints.compare_edits(make_docs([(1, "a")])).first().near_next == 1.0
    assert fingerprints.compare_edits(docs.limit(0)).count() == 0
