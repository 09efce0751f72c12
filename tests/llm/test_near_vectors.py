import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import near_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def made_up(count, group, seed):
    """Random vectors, one large group of near copies, pairs at all cosines from 0.8 up, and equal vectors."""
    rng = np.random.default_rng(seed)
    base = near_vectors.unit_vectors(rng.standard_normal((count, 64)))
    crowd = base[0] + 0.02 * rng.standard_normal((group, 64))
    cosine = rng.uniform(0.8, 1, (count // 3, 1))
    aside = rng.standard_normal((count // 3, 64))
    mine = base[1:count // 3 + 1]
    aside = near_vectors.unit_vectors(aside - (aside * mine).sum(axis=1, keepdims=True) * mine)
    return rng.permutation(np.vstack([base, crowd, 3 * (cosine * mine + np.sqrt(1 - cosine ** 2) * aside), crowd[:9]]))


def expected(vectors):
    units = near_vectors.unit_vectors(vectors)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    reached = np.arange(len(units))
    while True:
        now = np.minimum(reached, np.where(linked, reached, len(units)).min(axis=1))
        if (now == reached).all():
            return {n: (int(linked[n].sum()), int(now[n])) for n in range(len(units))}
        reached = now


def found(spark, vectors, **options):
    rows = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], SCHEMA).repartition(5)
    return {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.find_near_vectors(rows, **options).collect()}


def test_one_cell_equals_comparing_all_pairs(spark):
    vectors = made_up(300, 120, 1)
    assert found(spark, vectors) == expected(vectors)


@pytest.mark.parametrize("block", [40, 2000])
def test_grid_finds_nearly_all_links_and_no_wrong_one(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    vectors = made_up(2000, 500, 2)
    right, rows = expected(vectors), found(spark, vectors, cell_vectors=40)
    assert all(rows[n][0] <= right[n][0] for n in right)
    assert sum(n for n, _ in rows.values()) >= 0.95 * sum(n for n, _ in right.values())
    single = {n for n, (links, _) in right.items() if links == 1}
    assert sum(rows[n][0] for n in single) >= 0.9 * len(single)


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 30)
    vectors = made_up(200, 300, 3)
    assert found(spark, vectors) == expected(vectors)


def test_odd_tables(spark):
    one = [1.0] + [0.0] * 63
    rows = [(5, one), (5, one), (3, [2.0] + [0.0] * 63), (4, None), (6, [0.0] * 64), (7, one[:9]), (8, [None] * 64),
            (9, [float("nan")] * 64), (None, one), (5, [-1.0] + [0.0] * 63)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x"))
    result = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors.find_near_vectors(vectors).collect())
    assert result == [(0, 0, None, False), (3, 1, 3, True), (4, 0, 4, True), (5, 0, 3, False), (5, 1, 3, False), (5, 1, 3, False),
                      (6, 0, 6, True), (7, 0, 7, True), (8, 0, 8, True), (9, 0, 9, True)]
    assert near_vectors.find_near_vectors(vectors.limit(0)).count() == 0
    assert near_vectors.find_near_vectors(vectors.where("vec_id = 4")).count() == 1
