"""Nearest vectors against a comparison of all pairs. The vectors are made up for the tests."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rentroll.llm import pivot_search


def brute(ids, vectors, queries, k):
    out = {}
    for q in queries:
        distance = np.sqrt(((vectors - vectors[list(ids).index(q)]) ** 2).sum(1))
        out[q] = [(int(ids[i]), float(distance[i])) for i in np.lexsort((ids, distance)) if ids[i] != q][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_most_of_the_true_neighbours_are_found(spark, monkeypatch):
    monkeypatch.setattr(pivot_search, "SHARD_ROWS", 4000)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(12_000, 24)).astype(np.float32)
    vectors[3000:7000] = vectors[3000]  # a third of all rows is the same vector
    ids = rng.permutation(12_000)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": ids, "embedding": vectors.tolist()}), "vec_id long, embedding array<float>")
    got = found(pivot_search.nearest_vectors(table, F.col("vec_id") % 100 == 0))
    true = brute(ids, vectors.astype(np.float64), range(0, 12_000, 100), 10)
    assert got.keys() == true.keys() and all(len(own) == 10 for own in got.values())
    hits = [len({v for v, _ in own} & {v for v, _ in true[q]}) for q, own in got.items()]
    assert np.mean(hits) >= 9.3
    for q in range(0, 12_000, 100):
        if (vectors[list(ids).index(q)] == vectors[3000]).all():
            assert got[q] == true[q]  # ties go to the smaller ids


def test_small_and_odd_tables(spark):
    rows = [
        (0, [1.0, 0.0], 9), (1, [1.0, 0.0], 9), (2, [0.0, 2.0], 9), (2, [0.0, 2.0], 9), (3, None, 9), (4, [0.0, 0.0], 9),
        (5, [1.0, None], 9), (6, [float("nan"), 1.0], 9), (7, [float("inf"), 1.0], 9), (8, [1.0], 9), (None, [1.0, 1.0], 9), (9, [], 9),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = found(pivot_search.nearest_vectors(table, F.col("vec_id") % 2 == 0))
    assert got == {0: [(1, 0.0), (2, 5**0.5), (2, 5**0.5)], 2: [(0, 5**0.5), (1, 5**0.5)]}
    assert pivot_search.nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert found(pivot_search.nearest_vectors(table.where("vec_id = 0"), F.lit(True))) == {}
