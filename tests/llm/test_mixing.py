import re
from collections import Counter, defaultdict

from eventflow.llm import mixing


def water_fill(sizes, weights, total, epochs):
    """Targets by repeated clamping."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {name: weights[n % len(weights)] for n, name in enumerate(names)}
    target, free, left = {}, set(names), total
    while True:
        level = left / sum(weight[n] for n in free) if free else 0
        over = {n for n in free if level * weight[n] > epochs * sizes[n]}
        if not over:
            return target | {n: level * weight[n] for n in free}
        for n in over:
            target[n], left = epochs * sizes[n], left - epochs * sizes[n]
        free -= over


def table():
    rows = [(n, "word " * (n % 37 + 1), "hot" if n % 3 else f"s{n % 7}") for n in range(4000)]
    return rows + [(5000, None, "s1"), (5001, "", "empty"), (5002, "one two\tthree", None), (5003, "big " * 9000, "é")]


def test_takes_the_target_of_each_source(make_docs, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_ROWS", 300)
    rows = table()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, _ in rows}
    source = {i: name for i, _, name in rows}
    totals = defaultdict(int)
    for i, n in size.items():
        totals[source[i]] += n
    wanted = water_fill(totals, [5, 2, 1], 1.5 * sum(totals.values()), 2)
    docs = make_docs(rows)
    found = mixing.mix_sources(docs).collect()
    taken = Counter()
    for row in found:
        name = source[row.doc_id]
        taken[name] += row.taken
        assert row["size"] == size[row.doc_id] and row.source_size == totals[name]
        assert abs(row.target - wanted[name]) < 1e-6 * max(1, wanted[name])
        assert 0 <= row.taken <= 2 * row["size"]
    assert len(found) == len(rows)
    assert all(abs(taken[name] - wanted[name]) <= 1 for name in totals)
    assert sorted(found) == sorted(mixing.mix_sources(docs.repartition(7)).collect())


def test_repeats_rows_and_takes_odd_tables(make_docs):
    docs = make_docs([(1, "a b", "x"), (2, "c d", "x"), (3, None, "y"), (3, None, "y")])
    assert Counter(r.doc_id for r in mixing.repeat_documents(docs, share=2.0).collect()) == {1: 2, 2: 2}
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs).count() == 4
    assert mixing.mix_sources(docs.limit(0)).count() == 0
