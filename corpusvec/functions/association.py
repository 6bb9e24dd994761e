"""Association scores of (p_x, p_y, p_xy) as Column expressions.

A score is any callable ``(p_x, p_y, p_xy) -> Column``; the matrix builder puts
its value into the symmetric word-by-word matrix. Built-ins stay in the JVM; a
``pandas_udf`` of three double Series fits the same slot when a score cannot be
written with ``pyspark.sql.functions``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Score = Callable[[Column, Column, Column], Column]


def pmi(p_x: Column, p_y: Column, p_xy: Column) -> Column:
    """Pointwise mutual information ln(p_xy / p_x / p_y); negative values stay."""
    return F.ln(p_xy / p_x / p_y)


def shifted_pmi(shift: float) -> Score:
    """PMI minus ln(shift), the shifted PMI of Levy and Goldberg (2014)."""
    offset = math.log(shift)

    def score(p_x: Column, p_y: Column, p_xy: Column) -> Column:
        return pmi(p_x, p_y, p_xy) - F.lit(offset)

    return score


def positive_pmi(p_x: Column, p_y: Column, p_xy: Column) -> Column:
    """max(PMI, 0)."""
    return F.greatest(pmi(p_x, p_y, p_xy), F.lit(0.0))


_NAMED: dict[str, Score] = {"PMI": pmi, "PPMI": positive_pmi}


def resolve_score(score: str | Score) -> Score:
    """Map a configured score name (``PMI``) or a callable to a score function."""
    if callable(score):
        return score
    try:
        return _NAMED[score]
    except KeyError:
        raise ValueError(f"unknown association score {score!r}; known: {sorted(_NAMED)}") from None
