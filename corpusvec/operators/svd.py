"""Truncated SVD of a symmetric matrix, given as cells.

A matrix of up to :data:`BLOCK` words is one dense block of 8 MB, which a task
factorises at once. For larger ones, a block of k + :data:`SPARE` vectors is
multiplied again and again by a Chebyshev polynomial of the matrix, which
enlarges the components of the largest singular values and holds the rest down
(Zhou, Saad, Tiago and Chelikowsky, 2006). The matrix and the vectors then lie on
the cluster in blocks of words; each product is a join of the two and a sum per
block. The vectors are made orthogonal by QR factorisations of the blocks, merged
as a tree. Unlike inner products, these keep components whose singular values
are a billionth of the largest. Only small square matrices reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.operators.sizing import materialize

#: Components below this share of the largest singular value are dropped.
RCOND = 1e-9

#: Words in a block: a block pair of the matrix takes 8 MB as a dense array.
BLOCK = 1024

#: Vectors beyond the k wanted ones. More of them need fewer rounds.
SPARE = 112

#: Degree of the polynomial of a round.
DEGREE = 4

#: Rounds after which the components are taken as they are: they are too close to be told apart.
ROUNDS = 60

#: Residual of a component, as a share of its singular value, at which it counts as settled.
SETTLED = 1e-7

#: Triangular factors that are merged in one task.
FAN_IN = 16

#: Per block of words: the vectors and, beside them, those of the step before.
_STATE = "b bigint, x binary, prev binary"


def _matrix(data: bytes) -> np.ndarray:
    return np.frombuffer(data).reshape(BLOCK, -1)


def _by_row(change: Callable[[dict], dict]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield pd.DataFrame([change(row)])

    return run


def _sum_of_block(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x) for x in parts["x"])
    kept = [p for p in parts["prev"] if p is not None]
    return pd.DataFrame([{"b": parts["b"].iloc[0], "x": total.tobytes(), "prev": kept[0] if kept else None}])


def _matrix_blocks(spark: SparkSession, cells: DataFrame, n: int) -> DataFrame:
    """The cells by pairs of blocks; zeros make sure that every block on the diagonal is there."""
    diagonal = spark.range(math.ceil(n / BLOCK)).select((F.col("id") * BLOCK).alias("i"), (F.col("id") * BLOCK).alias("j"), F.lit(0.0).alias("value"))
    placed = cells.select("i", "j", "value").unionByName(diagonal).select(
        F.floor(F.col("i") / BLOCK).alias("rb"), F.floor(F.col("j") / BLOCK).alias("cb"),
        F.struct((F.col("i") % BLOCK * BLOCK + F.col("j") % BLOCK).cast("int").alias("at"), "value").alias("cell"),
    )
    pairs = placed.groupBy("rb", "cb").agg(F.collect_list("cell").alias("cells"))
    return materialize(pairs.select("rb", "cb", F.col("cells.at").alias("at"), F.col("cells.value").alias("value")), "matrix-blocks")


def _in_blocks(u: DataFrame) -> DataFrame:
    """Vectors ``(i, u)`` as ``(b, y)``: one dense matrix for each block of words, 0 where a word has none."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros((BLOCK, len(rows["u"].iloc[0])))
        y[rows["i"] % BLOCK] = np.stack(rows["u"].to_list())
        return pd.DataFrame([{"b": rows["i"].iloc[0] // BLOCK, "y": y.tobytes()}])

    rows = u.select(F.col("i").cast("bigint").alias("i"), "u")
    return rows.groupBy(F.floor(F.col("i") / BLOCK)).applyInPandas(pack, "b bigint, y binary")


def quadratic_forms(spark: SparkSession, cells: DataFrame, n: int, u: DataFrame) -> np.ndarray:
    """``u_c' M u_c`` for each component c of the vectors ``(i, u)``, M being the n x n matrix of ``cells``.

    For the vectors of M itself these are its eigenvalues, with their signs.
    """
    blocks = materialize(_in_blocks(u), "vector-blocks")
    left, right = blocks.select(F.col("b").alias("rb"), F.col("y").alias("prev")), blocks.select(F.col("b").alias("cb"), F.col("y").alias("x"))
    pairs = _matrix_blocks(spark, cells, n).join(left, "rb").join(right, "cb")

    def form(row: dict) -> np.ndarray:
        block = np.bincount(row["at"], row["value"], BLOCK * BLOCK).reshape(BLOCK, BLOCK)
        return (_matrix(row["prev"]) * (block @ _matrix(row["x"]))).sum(0)

    return _square_of(pairs, form)


def _multiply(matrix: DataFrame, state: DataFrame, scale: float, subtract: bool) -> DataFrame:
    """``scale * M x``, less ``prev`` where ``subtract`` is set; the old ``x`` becomes ``prev``."""

    def part(row: dict) -> dict:
        block = np.bincount(row["at"], row["value"], BLOCK * BLOCK).reshape(BLOCK, BLOCK)
        product = scale * (block @ _matrix(row["x"]))
        on_diagonal = row["rb"] == row["cb"]
        if on_diagonal and subtract:
            product -= _matrix(row["prev"])
        return {"b": row["rb"], "x": product.tobytes(), "prev": row["x"] if on_diagonal else None}

    pairs = matrix.join(state, matrix["cb"] == state["b"]).drop("b")
    return pairs.mapInPandas(_by_row(part), _STATE).groupBy("b").applyInPandas(_sum_of_block, _STATE)


def _square_of(state: DataFrame, part: Callable[[dict], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of a small matrix made from each."""
    rows = state.mapInPandas(_by_row(lambda row: {"b": 0, "x": part(row).tobytes(), "prev": None}), _STATE)
    return np.frombuffer(rows.groupBy("b").applyInPandas(_sum_of_block, _STATE).first()["x"])


def _triangle(state: DataFrame, blocks: int) -> np.ndarray:
    """R of the QR factorisation of all vectors: blocks are factorised alone, their triangles together, :data:`FAN_IN` at a time."""

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        stacked = np.concatenate([np.frombuffer(x).reshape(-1, width) for x in parts["x"]])
        return pd.DataFrame([{"b": parts["b"].iloc[0] // FAN_IN, "x": np.linalg.qr(stacked, "r").tobytes(), "prev": None}])

    width = len(state.select("x").first()["x"]) // 8 // BLOCK
    level = state.mapInPandas(_by_row(lambda row: {"b": row["b"], "x": np.linalg.qr(_matrix(row["x"]), "r").tobytes(), "prev": None}), _STATE)
    while blocks > 1:
        level = level.groupBy(F.floor(F.col("b") / FAN_IN)).applyInPandas(merge, _STATE)
        blocks = -(-blocks // FAN_IN)
    return np.frombuffer(level.first()["x"]).reshape(-1, width)


def _orthogonal(state: DataFrame, blocks: int) -> DataFrame:
    """Vectors of length 1, orthogonal to each other, with the same span; where they were almost parallel, a second pass removes what rounding left."""
    for _ in range(2):
        triangle = _triangle(state, blocks)
        length = np.linalg.norm(triangle, axis=0)
        length[length == 0] = 1.0
        _, weight, axes = np.linalg.svd(triangle / length)
        use = weight > 1e-14 * weight[0]
        factor = axes[use].T / weight[use] / length[:, None]
        turned = _by_row(lambda row, factor=factor: {"b": row["b"], "x": (_matrix(row["x"]) @ factor).tobytes(), "prev": None})
        state = materialize(state.mapInPandas(turned, _STATE), "vectors")
        if weight[use][-1] > 1e-4 * weight[0]:
            break
    return state


def _ritz(state: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best approximations within the span of orthogonal vectors Y, largest first: factor S with vectors ``Y S``, eigenvalues, residuals.

    ``state`` holds ``x = MY`` and ``prev = Y``.
    """
    inner = _square_of(state, lambda row: _matrix(row["prev"]).T @ _matrix(row["x"]))
    inner = inner.reshape(math.isqrt(len(inner)), -1)
    values, factor = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-np.abs(values), kind="stable")
    values, factor = values[order], factor[:, order]
    rest = lambda row: ((_matrix(row["x"]) @ factor - _matrix(row["prev"]) @ factor * values) ** 2).sum(0)
    return factor, values, np.sqrt(_square_of(state, rest))


def _one_block(cells: DataFrame, k: int, rcond: float) -> tuple[DataFrame, list[float]]:
    """The factorisation of a matrix that is one block, in one task."""

    def factorise(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((BLOCK, BLOCK))
        np.add.at(matrix, (rows["i"], rows["j"]), rows["value"])
        stored = np.unique(rows["i"])
        values, vectors = np.linalg.eigh(matrix[np.ix_(stored, stored)])
        order = np.argsort(-np.abs(values), kind="stable")[:k]
        sigma = np.abs(values[order])
        order, sigma = order[sigma >= rcond * sigma[0]], sigma[sigma >= rcond * sigma[0]]
        u = vectors[:, order]
        largest = np.abs(u).round(9).argmax(0)  # the first of equal ones
        u = u * np.where(u[largest, np.arange(len(order))] < 0, -1.0, 1.0)
        return pd.DataFrame({"i": stored, "u": list(u), "sigma": [sigma] * len(stored)})

    rows = cells.select(F.col("i").cast("bigint").alias("i"), F.col("j").cast("bigint").alias("j"), F.col("value").cast("double").alias("value"))
    found = materialize(rows.groupBy().applyInPandas(factorise, "i bigint, u array<double>, sigma array<double>"), "vectors")
    return found.select("i", "u"), list(found.first()["sigma"])


def fix_signs(u: DataFrame, decimals: int = 9) -> DataFrame:
    """Flip each component so its largest-magnitude entry is positive.

    Magnitudes are compared after rounding to ``decimals``; ties go to the
    lowest row index. The k signs come from one aggregation over the exploded
    entries and are applied through a scalar subquery, so rows never regroup.
    """
    entries = u.select("i", F.posexplode("u").alias("c", "x"))
    best = entries.groupBy("c").agg(
        F.max(F.struct(F.round(F.abs("x"), decimals).alias("m"), (-F.col("i")).alias("ni"), F.col("x"))).alias("b")
    )
    signs = best.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("c", F.when(F.col("b.x") < 0, -1.0).otherwise(1.0).alias("s")))),
            lambda e: e["s"],
        ).alias("signs")
    ).scalar()
    flipped = u.withColumn("_s", signs).withColumn("u", F.transform("u", lambda x, c: x * F.element_at(F.col("_s"), c + 1)))
    return flipped.drop("_s")


def truncated_svd(
    spark: SparkSession, cells: DataFrame, n: int, k: int, rcond: float = RCOND, approximate: bool = False, seed: int = 17, known: DataFrame | None = None
) -> tuple[DataFrame, list[float]]:
    """Top-k left singular vectors and singular values of a symmetric n x n matrix given by cells.

    ``cells`` is ``(i, j, value)``, read several times, so pass a stored table.
    Components whose singular value is below ``rcond`` times the largest are
    dropped, so fewer than k may come back. Returns ``(U as (i, u array<double>)
    for rows with a cell, singular values)``. Where many singular values are
    almost equal, only the span of their components is fixed. ``approximate``
    stops a matrix of several blocks after one round. ``known``, the ``(i, u)`` of
    a similar matrix, is where the rounds begin; with it, a matrix of one block goes through them too.
    """
    if k < 1:
        raise ValueError("dimension must be at least 1")
    if k > n:
        raise ValueError(f"dimension k={k} exceeds the matrix size V={n}")
    if cells.where("value != 0").isEmpty():
        return spark.createDataFrame([], "i bigint, u array<double>"), []
    if n <= BLOCK and known is None:
        return _one_block(cells, k, rcond)
    width, blocks = min(n, k + SPARE), math.ceil(n / BLOCK)
    matrix = _matrix_blocks(spark, cells, n)

    def start(row: dict) -> dict:
        # Places beyond the matrix stay 0.
        x = np.random.default_rng([seed, row["id"]]).normal(size=(BLOCK, width))
        x[max(n - row["id"] * BLOCK, 0) :] = 0
        return {"b": row["id"], "x": x.tobytes(), "prev": None}

    state = spark.range(blocks).mapInPandas(_by_row(start), _STATE)
    if known is not None:

        def replace(row: dict) -> dict:
            x = _matrix(row["x"]).copy()
            if row["y"] is not None:
                y = _matrix(row["y"])[:, :width]
                x[:, : y.shape[1]] = y * np.sqrt(n)  # as long as the random ones
            return {"b": row["b"], "x": x.tobytes(), "prev": None}

        state = state.join(_in_blocks(known), "b", "left").mapInPandas(_by_row(replace), _STATE)
    state = _multiply(matrix, state, 1.0, False)
    for done in range(ROUNDS + 1):
        state = materialize(_multiply(matrix, _orthogonal(materialize(state, "vectors"), blocks), 1.0, False), "vectors")
        factor, values, residuals = _ritz(state)
        wanted = np.abs(values[:k]) >= rcond * abs(values[0])
        # Rounding of the products leaves about 1e-15 of the largest value in every residual.
        allowed = np.maximum(SETTLED * np.abs(values[:k]), 1e-14 * abs(values[0]))
        if done == ROUNDS or (approximate and done == 1) or (residuals[:k] <= allowed)[wanted].all():
            break
        # Components up to the edge are held down; it lies between the wanted ones and the end of the block.
        edge = abs(values[min(len(values) - 1, k + 3 * SPARE // 4)])
        # Where the wanted components differ widely, a polynomial would drown the small ones in the large.
        plain = abs(values[min(len(values), k) - 1]) < 0.01 * abs(values[0])
        edge = 1.0 if plain else max(edge, 0.01 * abs(values[0]))

        def first(row: dict, factor=factor, edge=edge) -> dict:
            return {"b": row["b"], "x": (_matrix(row["x"]) @ factor / edge).tobytes(), "prev": (_matrix(row["prev"]) @ factor).tobytes()}

        state = state.mapInPandas(_by_row(first), _STATE)
        for _ in range(0 if plain else DEGREE - 1):
            state = _multiply(matrix, state, 2.0 / edge, True)

    sigma = [float(s) for s in np.abs(values[:k]) if s >= rcond * abs(values[0])]
    chosen = factor[:, : len(sigma)]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b, y in zip(batch["b"], batch["prev"]):
                yield pd.DataFrame({"i": b * BLOCK + np.arange(BLOCK), "u": list(_matrix(y) @ chosen)})

    u = state.mapInPandas(rows, "i bigint, u array<double>").join(cells.select("i").distinct(), "i", "left_semi")
    return materialize(fix_signs(materialize(u, "vectors")), "vectors"), sigma
