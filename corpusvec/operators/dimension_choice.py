"""How many dimensions word vectors need: what a matrix of few components says about another sample of the same corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.operators.svd import quadratic_forms, truncated_svd

#: Singular values that differ by less than this share are equal, so their components are kept together.
EQUAL = 1e-9


def dimension_errors(spark: SparkSession, seen: DataFrame, unseen: DataFrame, n: int) -> DataFrame:
    """``(dimension, error_seen, error_unseen, best)`` for dimensions 1, 2, 4 and so on, up to ``n``.

    ``seen`` and ``unseen`` are cells ``(i, j, value)`` of two symmetric n x n
    matrices, read several times. The errors are the shares of each one's sum of squares that
    the largest components of ``seen`` leave unexplained; null for a matrix of zeros. ``best``
    marks the smallest dimension with the lowest ``error_unseen``.

    No approximation is formed: with orthogonal u_c, the squared distance of B to the sum of
    l_c u_c u_c' is |B|^2 less the sum of l_c (2 u_c' B u_c - l_c).
    """
    squares = [m.agg(F.sum(F.col("value") * F.col("value"))).first()[0] or 0.0 for m in (seen, unseen)]
    u, sigma = truncated_svd(spark, seen, n, n) if n else (None, [])
    own, other = (quadratic_forms(spark, m, n, u) for m in (seen, unseen)) if sigma else (np.zeros(0), np.zeros(0))
    gains = [np.concatenate([[0.0], np.cumsum(own * (2 * form - own))]) for form in (own, other)]
    rows, k, sizes = [], 1, np.array(sigma)
    while k <= n:
        kept = int((sizes >= sizes[k - 1] * (1 - EQUAL)).sum()) if k <= len(sizes) else len(sizes)
        rows.append([k, *(round(max(s - float(g[kept]), 0.0) / s, 6) if s else None for s, g in zip(squares, gains))])
        k *= 2
    lowest = min((r[2] for r in rows if r[2] is not None), default=None)
    best = next((r[0] for r in rows if r[2] is not None and r[2] == lowest), None)
    return spark.createDataFrame([(*r, r[0] == best) for r in rows], "dimension int, error_seen double, error_unseen double, best boolean")
