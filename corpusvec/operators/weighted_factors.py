"""Word vectors fitted to the stored cells of a matrix only, by weighted alternating least squares."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.sizing import broadcast_if_bounded, materialize
from corpusvec.operators.svd import BLOCK

#: The fit ends when neither half of a round lowers the error by this share.
SETTLED = 5e-4
ROUNDS = 200


def _solve(cells: DataFrame, other: DataFrame, words: int) -> DataFrame:
    """For each row ``i`` of ``cells``, the vector that fits best to the given ones of its columns, and the error that is left."""

    def best(row: pd.DataFrame) -> pd.DataFrame:
        y, w, m = np.stack(row["y"].to_list()), row["weight"].to_numpy(), row["value"].to_numpy()
        weighted = y * w[:, None]
        x = np.linalg.solve(y.T @ weighted + np.eye(y.shape[1]), weighted.T @ m)
        return pd.DataFrame({"i": row["i"].iloc[:1], "x": [x], "error": (w * (m - y @ x) ** 2).sum() + x @ x})

    side = broadcast_if_bounded(other.select(F.col("i").alias("j"), F.col("x").alias("y")), words)
    return materialize(cells.join(side, "j").groupBy("i").applyInPandas(best, "i bigint, x array<double>, error double"), "fitted-vectors")


def _error(solved: DataFrame, other: DataFrame) -> float:
    squares = F.aggregate("x", F.lit(0.0), lambda acc, x: acc + x * x)
    return solved.agg(F.sum("error")).first()[0] + other.agg(F.sum(squares)).first()[0]


def _settled(errors: list[float]) -> bool:
    return len(errors) > 2 and errors[-1] > errors[-2] * (1 - SETTLED) and errors[-2] > errors[-3] * (1 - SETTLED)


def _fit_block(cells: DataFrame, start: DataFrame) -> tuple[DataFrame, list[float]]:
    """The same fit for a matrix of up to :data:`BLOCK` words, with all rounds in one task."""

    def fit(table: pd.DataFrame) -> pd.DataFrame:
        rows, first = table[table["j"].notna()], table[table["j"].isna()].sort_values("i")
        places, b = first["i"].to_numpy(), np.stack(first["x"].to_list())
        n, k = b.shape
        at = np.searchsorted(places, rows["i"]), np.searchsorted(places, rows["j"].astype("int64"))
        m, w = np.zeros((n, n)), np.zeros((n, n))
        m[at], w[at] = rows["value"], rows["weight"]
        errors: list[float] = []
        sides = [b, b]
        while len(errors) < 2 * ROUNDS and not (len(errors) % 2 == 0 and _settled(errors)):
            y = sides[1]
            squares = (w @ (y[:, :, None] * y[:, None, :]).reshape(n, k * k)).reshape(n, k, k) + np.eye(k)
            x = np.linalg.solve(squares, ((w * m) @ y)[:, :, None])[:, :, 0]
            errors.append(float((w * (m - x @ y.T) ** 2).sum() + (x**2).sum() + (y**2).sum()))
            sides = [y, x]  # the matrix is symmetric, so the other side is solved alike
        return pd.DataFrame({"i": places, "a": list(sides[0]), "b": list(sides[1]), "errors": [errors] * n})

    table = cells.select("i", "j", "value", "weight").unionByName(start.select("i", "x"), allowMissingColumns=True)
    found = materialize(table.groupBy().applyInPandas(fit, "i bigint, a array<double>, b array<double>, errors array<double>"), "fitted-vectors")
    return found.select("i", "a", "b"), list(found.first()["errors"])


def fit_seen_cells(cells: DataFrame, start: DataFrame, block: int = BLOCK) -> tuple[DataFrame, list[float]]:
    """``(i, a, b)`` for which ``a_i . b_j`` fits the cells, and the error after each half round.

    ``cells`` is a symmetric set of places ``(i, j, value, weight)``, ``start`` the
    first guess ``(i, x)`` of the ``b``. The error is the weighted sum of squared
    differences over the cells plus the sum of squares of all numbers. In each half
    round one side is solved exactly for the other, so the error never rises.
    A matrix whose places are all below ``block`` is fitted in one task, a larger one
    row by row on the cluster.
    """
    if start.isEmpty():
        return start.select("i", F.col("x").alias("a"), F.col("x").alias("b")), []
    if start.agg(F.max("i")).first()[0] < min(block, BLOCK):
        return _fit_block(cells, start)
    words, errors = start.count(), []
    a, b = None, start.select("i", "x")
    while len(errors) < 2 * ROUNDS:
        a = _solve(cells, b, words)
        errors.append(_error(a, b))
        b = _solve(cells, a, words)
        errors.append(_error(b, a))
        if _settled(errors):
            break
    return a.select("i", F.col("x").alias("a")).join(b.select("i", F.col("x").alias("b")), "i"), errors
