"""Top products by cover trees against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from starlayout.llm.nearest import largest_products


def expected(vectors, k):
    out = []
    for query in sorted(q for q in vectors if q % 5 == 0):
        scores = sorted((-int(np.dot(vectors[query], v)), item) for item, v in vectors.items() if item != query)
        out += [(query, rank, item, -score) for rank, (score, item) in enumerate(scores[:k], 1)]
    return out


def search(spark, rows, k):
    items = spark.createDataFrame(rows, "item long, vector array<long>, rank string")
    found = largest_products(items, F.col("item") % 5 == 0, k).orderBy("query", "rank").collect()
    return [tuple(row) for row in found]


def test_clustered_vectors_with_copies_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    centers = rng.integers(-60, 60, (6, 8))
    vectors = {i: centers[i % 6] + rng.integers(-2, 3, 8) for i in range(900)}
    vectors |= {i: centers[0] for i in range(900, 1200)}
    rows = [(i, v.tolist(), None) for i, v in vectors.items()]
    odd = [rows[7], (None, [1] * 8, None), (5000, None, None), (5001, [1, None], None)]
    assert search(spark, rows + odd, 20) == expected(vectors, 20)


def test_few_and_no_vectors(spark):
    assert search(spark, [(0, [3, 1], None), (1, [2], None)], 20) == [(0, 1, 1, 6)]
    assert search(spark, [], 20) == []
