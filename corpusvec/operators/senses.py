"""Senses of a word: groups of the words that it keeps company with."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.matrix import matrix_rows

DECIMALS = 9


def group_contexts(similarity: np.ndarray) -> np.ndarray:
    """A group number for each context, by moving one after the other to where it is pulled most.

    The pull between two contexts is their similarity less what their similarities
    to all contexts would give by chance. A group without other members, an
    empty one included, pulls with 0. On a tie a context stays where it is, or else takes
    the lowest number. It ends when no context moves.
    """
    s = similarity - np.diag(np.diag(similarity))
    d = s.sum(1)
    pull = s - np.outer(d, d) / (d.sum() or 1.0)
    np.fill_diagonal(pull, 0.0)
    groups, moved = np.arange(len(s)), True
    while moved:
        moved = False
        for u in range(len(s)):
            sums = np.bincount(groups, pull[u], len(s)).round(DECIMALS)
            best = int(sums.argmax())
            if sums[best] > sums[groups[u]]:
                groups[u], moved = best, True
    return groups


def word_senses(cells: DataFrame, size: int) -> DataFrame:
    """``(i, j, value, sense)`` for the cells off the diagonal of a symmetric association matrix ``(i, j, value)`` of ``size`` words.

    The contexts of word ``i`` are compared by the cosines of their whole rows and
    grouped by :func:`group_contexts`. Sense 1 is the group with the highest summed
    association. A task holds the rows of one word's contexts at a time.
    """

    def group(contexts: pd.DataFrame) -> pd.DataFrame:
        contexts = contexts.sort_values("j")
        rows = np.zeros((len(contexts), size))
        for row, indices, values in zip(rows, contexts["indices"], contexts["values"]):
            row[indices] = values
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        groups = group_contexts(rows @ rows.T)
        sums = np.bincount(groups, contexts["value"], len(groups)).round(DECIMALS)
        used = np.unique(groups)
        place = np.zeros(len(groups), np.int32)
        place[used[np.lexsort((used, -sums[used]))]] = np.arange(1, len(used) + 1)
        return contexts[["i", "j", "value"]].assign(sense=place[groups])

    contexts = cells.where("i <> j").join(matrix_rows(cells, size).withColumnRenamed("i", "j"), "j")
    return contexts.select("i", "j", "value", "indices", "values").groupBy("i").applyInPandas(group, "i bigint, j bigint, value double, sense int")
