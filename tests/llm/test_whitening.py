"""Whitening against direct linear algebra and known polynomials, on small made-up vectors."""

from fractions import Fraction

import numpy as np

from brickwork.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def table_of(spark, vectors):
    return spark.createDataFrame([(i, v, "kept", 3) for i, v in enumerate(vectors)], SCHEMA)


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (2, 2), (5, 3), (9, 9)):
        x = rng.integers(-(10**6), 10**6, (rank, size)).astype(object)
        matrix = x.T @ x
        got = whitening.characteristic(spark, matrix)
        for at in (0, 1, -3, 10**9):  # determinants by exact elimination
            a = [[Fraction((at if i == j else 0) - int(matrix[i, j])) for j in range(size)] for i in range(size)]
            value = Fraction(1)
            for k in range(size):
                best = next((i for i in range(k, size) if a[i][k]), None)
                if best is None:
                    value = Fraction(0)
                    break
                if best != k:
                    a[k], a[best], value = a[best], a[k], -value
                value *= a[k][k]
                for i in range(k + 1, size):
                    f = a[i][k] / a[k][k]
                    a[i] = [u - f * v for u, v in zip(a[i], a[k])]
            assert sum(c * at**k for k, c in enumerate(got)) == value


def test_roots_are_counted_with_their_multiplicity():
    # (x - 2) (x - 5)^2 (x - 9) x
    polynomial = np.poly1d([1])
    for root in (2, 5, 5, 9, 0):
        polynomial *= np.poly1d([1, -root])
    polynomial = [int(c) for c in polynomial.coeffs[::-1]]
    assert [whitening.roots_above(polynomial, b) for b in (-1, 0, 2, 4, 5, 9)] == [5, 4, 3, 3, 1, 0]
    roots, power = whitening.largest_roots(polynomial, 21, 9)
    assert [r >> power for r in roots] == [9, 5, 5, 2]


def test_whitened_rows_equal_direct_algebra(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 6)) * [3, 2, 2, 1, 0.5, 0] + 7
    bad = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    got = whitening.whiten(table_of(spark, [*base.tolist(), *base[:50].tolist(), *bad])).toPandas()
    x = np.floor(base * 256)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 350 * 4 and set(got["n"]) == {300} and got["identity_error"].max() < 1e-10
    for k in range(4):
        own = got[got["component"] == k + 1].sort_values("vec_id")
        expected = (x - x.mean(axis=0)) @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(own["whitened"].iloc[0] * expected[0])
        assert np.allclose(own["whitened"].to_numpy() * sign, np.concatenate([expected, expected[:50]]), atol=1e-9)
        assert np.isclose(own["explained"].iloc[0], values[-1 - k] / values.sum(), rtol=1e-10)
    whole = x.astype(int).astype(object)
    exact = ((whole * 300 - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in got[(got["component"] == 1) & (got["vec_id"] < 300)].sort_values("vec_id")["deviation"]] == exact.tolist()


def test_equal_variances_give_orthogonal_components(spark):
    corners = [[float(a), float(b), float(c)] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    got = whitening.whiten(table_of(spark, corners)).toPandas()
    assert set(got["component"]) == {1, 2, 3} and np.allclose(got["explained"], 1 / 3) and got["identity_error"].max() < 1e-12


def test_huge_entries_and_tables_without_variance(spark):
    got = whitening.whiten(table_of(spark, [[1e15, 0.0], [-1e15, 1.0], [3e14, 2.0]])).toPandas()
    x = [[int(1e15) * 256, 0], [-int(1e15) * 256, 256], [int(3e14) * 256, 512]]
    sums = [sum(c) for c in zip(*x)]
    exact = {i: sum((3 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(x)}
    assert {r.vec_id: int(r.deviation) for r in got.itertuples()} == exact and got["identity_error"].max() < 1e-6
    assert whitening.whiten(table_of(spark, [[1.0, 2.0]] * 5)).count() == 0
    assert whitening.whiten(table_of(spark, [None]).limit(0)).count() == 0
