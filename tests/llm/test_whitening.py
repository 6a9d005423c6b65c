import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from bookpulse.llm import queries


def stored(spark, folder, vectors):
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def assert_whitened(spark, folder, vectors, expected_components):
    """Against exact sums and the covariance matrix's own eigenvectors."""
    kept = {i: v for i, v in enumerate(vectors) if v is not None and len(v) == 12 and all(c is not None and math.isfinite(c) for c in v)}
    x = {i: [math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for i, v in kept.items()}
    n, sums = len(x), [sum(v[k] for v in x.values()) for k in range(12)]
    centred = np.array([[float(Fraction(n * v[k] - sums[k], n)) for k in range(12)] for v in x.values()])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = queries.whitened_embeddings(spark, stored(spark, folder, vectors)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c + 1) for i in x for c in range(expected_components)]
    assert {(r.vec_id, r.deviation) for r in found} == {(i, sum((n * v[k] - sums[k]) ** 2 for k in range(12))) for i, v in x.items()}
    assert {r.n for r in found} == {n} and len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    by_place = {(r.vec_id, r.component): r for r in found}
    for c in range(expected_components):
        wanted = centred @ directions[:, c] / math.sqrt(values[c])
        got = np.array([by_place[i, c + 1].whitened for i in x])
        assert min(np.abs(got - wanted).max(), np.abs(got + wanted).max()) < 1e-8
        assert math.isclose(by_place[0, c + 1].explained, values[c] / values.sum(), rel_tol=1e-9)


def test_components_of_scattered_vectors(spark, tmp_path):
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1 + k) / 10 for k in range(12)] for _ in range(300)]
    odd = [None, [], [None] * 12, [math.nan] + [0.0] * 11, [math.inf] + [0.0] * 11, [0.5] * 11, [0.1, None] + [0.0] * 10]
    assert_whitened(spark, tmp_path, [*vectors, *odd, *[vectors[0]] * 150], 8)


def test_components_of_dependent_vectors(spark, tmp_path):
    """Only three of twelve entries are free, and one of these hardly varies."""
    draw = random.Random(6)
    free = [(draw.randint(-400, 400) / 1024, draw.randint(-400, 400) / 1024, draw.randint(0, 1) / 1024) for _ in range(200)]
    assert_whitened(spark, tmp_path, [[a, b, c, a, b, a + b, 0.0, 1.0, a - b, a, a, b] for a, b, c in free], 3)


@pytest.mark.parametrize("vectors", [[], [None], [[0.5] * 12], [[0.5] * 12] * 9, [[]]])
def test_nothing_varies(spark, tmp_path, vectors):
    assert queries.whitened_embeddings(spark, stored(spark, tmp_path, vectors)).count() == 0
