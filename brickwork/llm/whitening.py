"""Whitening of embeddings along principal components found from exact arithmetic.

Vectors are rounded to whole numbers, so their scatter matrix is exact. Its characteristic
polynomial comes from residues modulo many primes, one Hessenberg reduction each, put
together by the Chinese remainder theorem. As all its roots are real, sign changes of its
shifted coefficients count them exactly; bisection isolates the largest, and inverse
iteration in high precision finds the vectors they annihilate.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickwork.llm.common import written

SCALE = 256
COMPONENTS = 4
# Roots are isolated to this many bits below the trace; vectors are solved for in decimals of DIGITS.
ROOT_BITS = 128
DIGITS = 60
# Sums leave tasks in digits of this many bits, so that Spark adds them as longs without overflow.
_DIGIT = 40
_LIMB = 18


def whole(vector: Column) -> Column:
    """Each entry times ``SCALE``, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Neither null nor with null, infinite or undefined entries."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _matrix(column: pa.ListArray, kind: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for whole numbers, exact, as Python integers.

    Numbers are cut into limbs small enough for exact sums in floating point.
    """
    limbs, rest = [], x
    while True:
        low = ((rest + (1 << _LIMB - 1)) & ((1 << _LIMB) - 1)) - (1 << _LIMB - 1)
        limbs.append(low.astype(float))
        rest = (rest - low) >> _LIMB
        if not rest.any():
            break
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), 1 << 16):
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a[at : at + (1 << 16)].T @ b[at : at + (1 << 16)]).astype(np.int64).astype(object) << (i + j) * _LIMB
    return total


def exact_scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of the vectors ``x`` of ``fit``, their sums, and the sums of all products."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2, object)
        for batch in batches:
            if batch.num_rows:
                total += products(np.column_stack([_matrix(batch.column(0)), np.ones(batch.num_rows, np.int64)]))
        cells = []
        for (i, j), value in np.ndenumerate(total):
            place = 0
            while i <= j and value:
                low = ((value + (1 << _DIGIT - 1)) & ((1 << _DIGIT) - 1)) - (1 << _DIGIT - 1)
                cells.append((i * (size + 1) + j, place, low))
                value, place = (value - low) >> _DIGIT, place + 1
        if cells:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*cells, strict=True), (pa.int32(), pa.int32(), pa.int64()), strict=True)], ["cell", "place", "digit"])

    total = np.zeros((size + 1) ** 2, object)
    for r in fit.select("x").mapInArrow(add, "cell int, place int, digit long").groupBy("cell", "place").agg(F.sum("digit").alias("digit")).collect():
        total[r.cell] += r.digit << r.place * _DIGIT
    total = total.reshape(size + 1, size + 1)
    total = np.triu(total) + np.triu(total, 1).T
    return int(total[-1, -1]), total[-1, :-1], total[:-1, :-1]


@cache
def _prime(n: int) -> bool:
    if any(n % p == 0 for p in (2, 3, 5, 7, 11, 13)):
        return False
    odd = (n - 1) // (n - 1 & 1 - n)
    for base in (2, 3, 5, 7):  # enough below 3,215,031,751
        x, k = pow(base, odd, n), odd
        while x not in (1, n - 1) and k < n - 1 >> 1:
            x, k = x * x % n, 2 * k
        if x != n - 1 and not (x == 1 and k == odd):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """The largest 31-bit primes whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def residues(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomials modulo each prime, lowest power first, one row each."""
    p = np.array(primes, np.int64)
    size, all_ = len(matrix), np.arange(len(p))
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    q2, q3 = p[:, None], p[:, None, None]
    for k in range(1, size - 1):
        # A similar matrix with zeros below the first subdiagonal.
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[all_, k], h[all_, pivot] = h[all_, pivot], h[all_, k].copy()
        h[all_, :, k], h[all_, :, pivot] = h[all_, :, pivot], h[all_, :, k].copy()
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, k, k - 1], primes, strict=True)])
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % q2
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, None, k] % q3) % q3
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % q3).sum(axis=2)) % q2
    made = np.zeros((len(p), size + 1, size + 1), np.int64)
    made[:, 0, 0] = 1
    for k in range(1, size + 1):
        made[:, k, 1:] = made[:, k - 1, :-1]
        weight, path = np.zeros((len(p), k), np.int64), np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            weight[:, i] = h[:, i, k - 1] * path % p
            path = path * h[:, i, i - 1] % p
        made[:, k] = (made[:, k] - (weight[:, :, None] * made[:, :k] % q3).sum(axis=1)) % q2
    return made[:, size]


def characteristic(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact characteristic polynomial of a symmetric whole matrix without negative roots.

    Lowest power first. Each task reduces the matrix modulo its share of the primes.
    """
    size, mean = len(matrix), int(np.trace(matrix)) // len(matrix) + 1
    primes = primes_beyond(2 * max(comb(size, k) * mean**k for k in range(size + 1)))
    step = max(1, (1 << 21) // size**2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            for at in range(0, len(own), step):
                yield pa.RecordBatch.from_pydict({"prime": own[at : at + step], "rest": residues(matrix, own[at : at + step]).tolist()})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks).mapInArrow(reduce, "prime long, rest array<long>").collect()
    modulus = 1
    for q in primes:
        modulus *= q
    parts = [modulus // r.prime * pow(modulus // r.prime, -1, r.prime) for r in rows]
    found = [sum(part * r.rest[k] for part, r in zip(parts, rows, strict=True)) % modulus for k in range(size + 1)]
    return [c - modulus if 2 * c > modulus else c for c in found]


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, repeated ones counted each, if all roots are real."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += bound * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], top: int, count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, at most ``top``, times two to the returned power.

    Each is rounded up to a whole number.
    """
    power = max(0, ROOT_BITS - top.bit_length())
    size = len(polynomial) - 1
    scaled = [c << power * (size - k) for k, c in enumerate(polynomial)]
    counted = {0: roots_above(scaled, 0), top << power: 0}
    found = []
    for k in range(1, min(count, counted[0]) + 1):
        low, high = max(a for a, n in counted.items() if n >= k), min(a for a, n in counted.items() if n < k)
        while high - low > 1:
            middle = (low + high) // 2
            counted[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counted[middle] >= k else (low, middle)
        found.append(high)
    return found, power


def null_vector(matrix: np.ndarray, root: decimal.Decimal, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit vector that ``matrix`` only stretches by ``root``, orthogonal to ``earlier`` ones.

    Solves with the nearly singular difference; each step brings about as many digits as the
    root has. Signs make the largest entry positive.
    """
    size = len(matrix)
    a = np.array([[decimal.Decimal(int(v)) for v in row] for row in matrix], object)
    a[np.diag_indices(size)] -= root
    tiny = (max(abs(a).max(), 1)) * decimal.Decimal(10) ** -DIGITS
    order = np.arange(size)
    for k in range(size):
        best = k + max(range(size - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(a[k + 1 :, k], a[k, k + 1 :])
    v = np.array([decimal.Decimal(int(i)) for i in np.random.default_rng(len(earlier)).integers(1, 1_000, size)], object)
    for _ in range(4):
        v = v[order]
        for k in range(size):
            v[k] -= a[k, :k] @ v[:k] if k else 0
        for k in range(size - 1, -1, -1):
            v[k] = (v[k] - (a[k, k + 1 :] @ v[k + 1 :] if k + 1 < size else 0)) / a[k, k]
        for _ in range(2):
            v = v / max(abs(v))
            for other in earlier:
                v = v - other * (other @ v)
        v = v / (v @ v).sqrt()
    return v if v[abs(v).argmax()] > 0 else -v


@dataclass
class Whitening:
    n: int
    sums: np.ndarray
    vectors: np.ndarray  # a column for each component
    roots: np.ndarray  # variances along the components
    explained: np.ndarray

    def deviations(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n * x - sums`` as floating-point numbers, and the exact sums of its squares."""
        largest = (int(np.abs(x.astype(float)).max(initial=0)) + 1) * self.n + max(map(abs, self.sums), default=0)
        if largest**2 * max(x.shape[1], 1) >= 1 << 63:
            x = x.astype(object)
        off = x * self.n - np.array(self.sums, x.dtype)
        return off.astype(float), (off * off).sum(axis=1)

    def apply(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        off, squares = self.deviations(x)
        return (off / self.n) @ self.vectors / np.sqrt(self.roots), squares


def fit_whitening(fit: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """The whitening of the vectors ``x`` in ``fit``, along fewer components if others have no variance."""
    n, sums, squares = exact_scatter(fit, size)
    # The covariance times the square of n.
    matrix = squares * n - np.outer(sums, sums)
    top = int(np.trace(matrix))
    found, power = largest_roots(characteristic(fit.sparkSession, matrix), top, components) if top else ([], 0)
    vectors: list[np.ndarray] = []
    with decimal.localcontext(prec=DIGITS):
        roots = [decimal.Decimal(r) / (1 << power) for r in found]
        for root in roots:
            vectors.append(null_vector(matrix, root, vectors))
        return Whitening(
            n, sums, np.array(vectors, float).reshape(-1, size).T,
            np.array([float(r / n / n) for r in roots]), np.array([float(r / top) for r in roots]),
        )


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' measured covariance and the identity."""
    k = len(model.roots)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            white = np.column_stack([model.apply(_matrix(batch.column(0)))[0], np.ones(batch.num_rows)])
            total += white.T @ white
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = fit.select("x").mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    total = np.array([c.value for c in cells]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whiten(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``component`` (from 1) and ``whitened`` for every usable vector of ``table``.

    The components are fitted on the distinct rounded vectors, so copies don't shift them.
    Also returns ``n`` (distinct vectors), ``deviation`` (squared distance of ``n`` times the
    vector from the sums, exact; null beyond 38 digits), ``explained`` (share of the variance)
    and ``identity_error``.

    Vectors that are null or hold null, infinite or undefined entries are left out, as are
    those whose length isn't the most common one (of equally common ones the smaller).
    Repeated rows are returned each. Components without variance are left out: an empty table
    or one with a single distinct vector gives no row. Other columns are ignored.
    """
    kept = table.where(usable(F.col(vector))).select("vec_id", whole(F.col(vector)).alias("x"))
    fit = written(kept.select("x").distinct())
    lengths = fit.groupBy(F.size("x").alias("size")).count().where("size > 0").orderBy(F.desc("count"), "size").first()
    kind = f"vec_id {table.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    size = lengths["size"] if lengths else 0
    fit = fit.where(F.size("x") == size)
    model = fit_whitening(fit, size, components) if size else None
    if model is None or not len(model.roots):
        return table.sparkSession.createDataFrame([], kind)
    error, k = identity_error(fit, model), len(model.roots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white, squares = model.apply(_matrix(batch.column("x")))
            rows, component = np.repeat(np.arange(batch.num_rows), k), np.tile(np.arange(k), batch.num_rows)
            if squares.dtype == object:
                exact = pa.array([decimal.Decimal(s) if s < 10**38 else None for s in squares.tolist()], pa.decimal128(38))
            else:
                exact = pa.array(squares).cast(pa.decimal128(38))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(rows)),
                "component": pa.array(component + 1, pa.int32()),
                "n": np.full(len(rows), model.n),
                "deviation": exact.take(pa.array(rows)),
                "whitened": white.ravel(),
                "explained": model.explained[component],
                "identity_error": np.full(len(rows), error),
            })

    return kept.where(F.size("x") == size).select("vec_id", "x").mapInArrow(project, kind)
