import hashlib

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>"


def expected(rows):
    """The same clusters with whole vectors and Python's integers."""
    kept = [(i, [int(np.floor(64 * float(np.float32(x)))) for x in v]) for i, v in rows]
    first = sorted(kept, key=lambda row: hashlib.sha256(f"1:{row[0]}".encode()).hexdigest())[:16]
    centroids = [v for _, v in first]

    def assign():
        apart = [[sum((x - y) ** 2 for x, y in zip(v, c)) for c in centroids] for _, v in kept]
        return [(row.index(min(row)), min(row)) for row in apart]

    for _ in range(3):
        found = assign()
        for c in range(len(centroids)):
            members = [v for (_, v), (mine, _) in zip(kept, found) if mine == c]
            if members:
                centroids[c] = [sum(column) // len(members) for column in zip(*members)]
    found = assign()
    inertia = [sum(d for mine, d in found if mine == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (c, d) in zip(kept, found))


def test_equals_whole_vectors(spark, monkeypatch):
    monkeypatch.setattr(clusters, "BATCH", 50)
    rng = np.random.default_rng(5)
    rows = [(n, (rng.standard_normal(64) / 8).tolist()) for n in range(400)]
    rows += [(1000 + n, rows[3][1]) for n in range(30)] + [rows[7]]
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] + [0.5] * 63), (2003, [float("nan")] * 64),
           (2004, [float("inf")] + [0.0] * 63)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3).withColumn("cluster", F.lit("x"))
    assert sorted(map(tuple, clusters.find_clusters(vectors).collect())) == expected(rows)


def test_odd_tables(spark):
    few = spark.createDataFrame([(None, [3e38] * 64), (2, [0.0] * 64), (2, [0.0] * 64)], SCHEMA)
    found = clusters.find_clusters(few).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert clusters.find_clusters(few.limit(0)).count() == 0
