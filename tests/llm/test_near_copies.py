import random

from pyspark.sql import functions as F

from eventflow.llm import near_copies
from eventflow.operators.components import components


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                one, two = sorted((top(a), top(b)))
                root[two] = one
    return {(i, len(sets[i]), top(i), top(i) == i) for i in ids}


def table():
    rng = random.Random(4)
    rows, word = [], lambda: "".join(rng.choices("abcdefghij", k=rng.randint(1, 9)))
    for group in range(40):
        base = [word() for _ in range(rng.choice([3, 12, 80, 200]))]
        for _ in range(rng.choice([1, 2, 3, 40])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy) if rng.random() < 0.8 else "\n ".join(copy).upper())
    rows += [None, "", " \t", "", "one", "ONE", "é", "É", "x " * 30000]
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_equals_comparing_all_pairs(make_docs, monkeypatch):
    rows = table()
    found = near_copies.find_near_copies(make_docs(rows)).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected(rows)


def test_blocks_lose_no_link(make_docs, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 7)
    rows = table()
    assert {tuple(r) for r in near_copies.find_near_copies(make_docs(rows)).collect()} == expected(rows)


def test_odd_tables(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "a b"), (2, "A  b"), (3, None)]).withColumn("family", F.lit("x"))
    found = sorted(near_copies.find_near_copies(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True),
                                         (None, 1, None, False)]
    assert near_copies.find_near_copies(docs.limit(0)).count() == 0
    assert near_copies.drop_near_copies(docs).columns == docs.columns


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    far = spark.createDataFrame([(1001, 1000), (1001, 1002), (5000, 5000)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links.union(far)).collect()}
    assert found == {n: 0 for n in range(300)} | {1000: 1000, 1001: 1000, 1002: 1000}
