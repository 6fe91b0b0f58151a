"""L1 penalty selection by cross-validation from per-fold sufficient statistics.

One distributed pass computes, per fold, the Gram matrix ``X'X``, ``X'y``, sums and
counts of the encoded training rows. Every candidate penalty of every fold is then
solved by an active-set method on those small ``p x p`` statistics, instead of one pass
over the data per (penalty, fold).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickwork.session import ensure_workers_import


@dataclass
class FoldStats:
    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def __add__(self, o: FoldStats) -> FoldStats:
        return FoldStats(self.n + o.n, self.sx + o.sx, self.sy + o.sy, self.xx + o.xx, self.xy + o.xy, self.yy + o.yy)

    def __sub__(self, o: FoldStats) -> FoldStats:
        return FoldStats(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.xx - o.xx, self.xy - o.xy, self.yy - o.yy)


def fold_statistics(df: DataFrame, features: str, label: str, fold: str, p: int) -> dict[int, FoldStats]:
    """Sufficient statistics per fold of rows with a complete feature array.

    Each task accumulates its batches with numpy; Spark sums the flattened statistics
    per (fold, position), and only ``folds x (p + 2)^2`` numbers reach the driver.
    """
    size = 1 + p + 1 + p * p + p + 1

    def stats(batches):
        import pandas as pd

        acc: dict[int, np.ndarray] = {}
        for pdf in batches:
            for k, part in pdf.groupby(fold):
                x = np.vstack(part[features].to_numpy()) if len(part) else np.zeros((0, p))
                y = part[label].to_numpy(dtype=float)
                vec = np.concatenate([[len(y)], x.sum(0), [y.sum()], (x.T @ x).ravel(), x.T @ y, [y @ y]])
                acc[int(k)] = acc.get(int(k), 0) + vec
        for k, vec in acc.items():
            yield pd.DataFrame({"fold": np.full(size, k, dtype="int32"), "pos": np.arange(size, dtype="int32"), "v": vec})

    ensure_workers_import(df.sparkSession)
    rows = (
        df.where(F.col(features).isNotNull() & F.col(label).isNotNull() & F.forall(features, lambda v: v.isNotNull()))
        .select(features, label, fold)
        .mapInPandas(stats, "fold int, pos int, v double")
        .groupBy("fold", "pos")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    vecs: dict[int, np.ndarray] = {}
    for r in rows:
        vecs.setdefault(r.fold, np.zeros(size))[r.pos] = r.v
    out = {}
    for k, v in vecs.items():
        i = 0
        n = v[i]; i += 1
        sx = v[i : i + p]; i += p
        sy = v[i]; i += 1
        xx = v[i : i + p * p].reshape(p, p); i += p * p
        xy = v[i : i + p]; i += p
        yy = v[i]
        out[k] = FoldStats(n, sx, sy, xx, xy, yy)
    return out


def centred(s: FoldStats) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    xbar = s.sx / s.n
    ybar = s.sy / s.n
    g = s.xx - s.n * np.outer(xbar, xbar)
    c = s.xy - s.n * xbar * ybar
    return g, c, xbar, ybar


def alpha_max(s: FoldStats) -> float:
    """The smallest penalty at which every coefficient is zero."""
    _, c, _, _ = centred(s)
    return float(np.max(np.abs(c)) / s.n) if s.n else 0.0


def lasso_path(s: FoldStats, alphas: np.ndarray, tol: float = 1e-9) -> list[tuple[np.ndarray, float]]:
    """Coefficients and intercept minimising ``1/(2n)||y - Xw - b||^2 + alpha ||w||_1`` per alpha.

    An active-set method on the centred Gram matrix, warm-started along decreasing alphas. The
    signs of the active coefficients are held while their optimum is solved for directly; one
    that reaches zero on the way leaves, and the coefficient that most violates its optimality
    condition enters. Each step lowers the objective, so no set comes twice and the search ends
    by itself, also where columns depend on each other. ``tol`` is the violation allowed, as a
    correlation with the label.
    """
    g, c, xbar, ybar = centred(s)
    length = np.sqrt(np.maximum(np.diag(g), 0.0))
    # A column without spread has no coefficient.
    usable = length > 1e-12 * np.sqrt(np.maximum(np.diag(s.xx), 0.0))
    length = np.where(usable, length, 1.0)
    norm = np.sqrt(max(s.yy - s.n * ybar * ybar, 1e-300))
    # From here on, columns and label have unit length.
    g = g / np.outer(length, length)
    c = np.where(usable, c / length, 0.0) / norm
    w, signs = np.zeros(len(c)), np.zeros(len(c))
    out = []
    for alpha in alphas:
        pull = alpha * s.n / (length * norm)
        refused = ~usable
        while True:
            _settle(g, c, pull, w, signs)
            excess = np.where(refused | (signs != 0), 0.0, np.abs(c - g @ w) - pull)
            j = int(np.argmax(excess))
            if excess[j] <= tol:
                break
            before = w.copy()
            signs[j] = np.sign(c[j] - g[j] @ w)
            _settle(g, c, pull, w, signs)
            # Only rounding can send a new coefficient straight back.
            refused = refused | (np.arange(len(c)) == j) if np.array_equal(before, w) else ~usable
        coef = w * norm / length
        out.append((coef, float(ybar - xbar @ coef)))
    return out


def _settle(g: np.ndarray, c: np.ndarray, pull: np.ndarray, w: np.ndarray, signs: np.ndarray) -> None:
    """Moves ``w`` to the optimum for the given signs; coefficients that reach zero lose theirs."""
    while (active := np.flatnonzero(signs)).size:
        values, vectors = np.linalg.eigh(g[np.ix_(active, active)])
        rest = vectors.T @ (c[active] - g[active] @ w - pull[active] * signs[active])
        flat = values <= 1e-11 * len(values)
        if np.abs(rest[flat]).max(initial=0.0) > 1e-11:
            # The fit doesn't change this way, while the penalty falls until a coefficient is zero.
            move, most = vectors[:, flat] @ rest[flat], np.inf
        else:
            move, most = vectors[:, ~flat] @ (rest[~flat] / values[~flat]), 1.0
        shrinking = move * signs[active] < 0
        steps = np.full(len(active), np.inf)
        steps[shrinking] = np.abs(w[active][shrinking] / move[shrinking])
        first = int(np.argmin(steps))
        if steps[first] >= most:
            w[active] += most * move if np.isfinite(most) else 0.0
            return
        w[active] += steps[first] * move
        w[active[first]] = signs[active[first]] = 0.0


def fold_mse(s: FoldStats, w: np.ndarray, b: float) -> float:
    """Mean squared error of ``Xw + b`` on a fold, from its statistics."""
    sse = s.yy - 2 * w @ s.xy - 2 * b * s.sy + w @ s.xx @ w + 2 * b * (w @ s.sx) + s.n * b * b
    return float(sse / s.n) if s.n else float("nan")


def choose_alpha(folds: dict[int, FoldStats], n_alphas: int = 100, eps: float = 1e-3) -> tuple[float, np.ndarray, np.ndarray]:
    """Penalty with the smallest mean validation MSE over folds; also returns the grid and mean MSEs."""
    total = None
    for s in folds.values():
        total = s if total is None else total + s
    top = alpha_max(total)
    if top <= 0:
        return 0.0, np.array([0.0]), np.array([0.0])
    grid = np.logspace(np.log10(top), np.log10(top * eps), n_alphas)
    errors = np.zeros((len(folds), len(grid)))
    for i, (k, held) in enumerate(sorted(folds.items())):
        path = lasso_path(total - held, grid)
        errors[i] = [fold_mse(held, w, b) for w, b in path]
    mean = errors.mean(axis=0)
    return float(grid[int(np.argmin(mean))]), grid, mean
