"""Hard negatives against whole-number scores of all pairs, on vectors made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessellake.llm.mining import exact_products, hard_negatives, moduli

SCHEMA = "id long, label int, vector array<double>, rank string"


def expected(rows, anchors, positives=5, negatives=5):
    rows = [r for r in rows if None not in r[:3]]
    width = max((len(r[2]) for r in rows), default=0)
    matrix = np.array([[*map(int, r[2]), *[0] * (width - len(r[2]))] for r in rows], dtype=np.int64)
    found = []
    for a in anchors:
        _, label, vector = min((r[:3] for r in rows if r[0] == a), key=lambda r: r[1:])
        scores = (matrix @ np.array([*map(int, vector), *[0] * (width - len(vector))])).tolist()
        same = sorted((-s, r[0]) for s, r in zip(scores, rows, strict=True) if r[1] == label and r[0] != a)[:positives]
        other = sorted((-s, r[0]) for s, r in zip(scores, rows, strict=True) if r[1] != label)
        for top, positive in same:
            inside = [(n, -s) for s, n in other if 80 * -top <= 100 * -s <= 100 * -top][:negatives]
            found += [(a, positive, i, n, -top, s) for i, (n, s) in enumerate(inside, 1)]
    return sorted(found)


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 60, (4, 12))
    rows = [(i, int(rng.integers(3)), np.floor(centres[i % 4] + rng.normal(0, 25, 12)).tolist(), None) for i in range(400)]
    rows += [(400 + i, i % 3, rows[0][2], None) for i in range(30)]  # copies, so that scores tie
    rows += [(500, None, [1.0], None), (501, 1, None, None), (None, 1, [1.0], None), (502, 1, [], None), (503, 2, [9.0], None), rows[7]]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives(df, F.col("id") % 20 == 0, shard_rows=90, block_rows=8)
    want = expected(rows, range(0, 430, 20))
    assert want and sorted(map(tuple, found.collect())) == want


def test_no_rows_and_no_positives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, 1, [1.0], None), (2, 2, [1.0], None)], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize(("terms", "size"), [(1, 3), (64, 300), (64, 200_000), (1500, 20_000)])
def test_products_are_exact(terms, size):
    rng = np.random.default_rng(terms)
    left, right = rng.integers(-size, size + 1, (300, terms)), rng.integers(-size, size + 1, (50, terms))
    left[0], right[0], right[1] = size, size, -size
    scores = np.concatenate([s for _, s in exact_products(left.astype(float), right.astype(float))])
    assert (scores == left @ right.T).all()
    primes = moduli(terms, terms * size * size)
    assert all(terms * (p // 2) ** 2 < 2**24 for p in primes)
