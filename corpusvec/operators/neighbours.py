"""Exact cosine nearest neighbours of word vectors, computed block by block.

Words are split into B blocks of at most ``block_size`` vectors. Every
(left block, right block) combination is one group of an ``applyInPandas``
call that holds two blocks of unit vectors, multiplies them with NumPy and
keeps each left word's best ``k`` candidates; a final window picks the top
``k`` of the at most ``B * k`` candidates per word. Per-task memory is bounded
by ``block_size``, not by the vocabulary, and no row per word pair is ever
materialised.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_OUT = "word string, neighbour string, cosine double"


def _no_candidates() -> pd.DataFrame:
    # Typed empty columns: untyped empty lists become float columns, which do
    # not convert to the string fields of the output schema.
    return pd.DataFrame({
        "word": pd.Series([], dtype=object),
        "neighbour": pd.Series([], dtype=object),
        "cosine": pd.Series([], dtype="float64"),
    })


def _block_top_k(k: int, decimals: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        left = pdf[pdf["side"] == 0]
        right = pdf[pdf["side"] == 1]
        if left.empty or right.empty:
            return _no_candidates()
        a = np.vstack(left["unit"].to_numpy())
        b = np.vstack(right["unit"].to_numpy())
        sims = a @ b.T
        lw = left["word"].to_numpy()
        rw = right["word"].to_numpy()
        sims[lw[:, None] == rw[None, :]] = -np.inf
        take = min(k, len(rw))
        # Columns in neighbour-word order, then one stable sort by rounded cosine
        # descending per row: ties keep the word order.
        order_names = np.argsort(rw, kind="stable")
        rounded = np.round(sims[:, order_names], decimals)
        cols = order_names[np.argsort(-rounded, axis=1, kind="stable")[:, :take]]
        rows = np.repeat(np.arange(len(lw)), take)
        cols = cols.reshape(-1)
        best = sims[rows, cols]
        keep = np.isfinite(best)
        out_w, out_n, out_c = lw[rows[keep]], rw[cols[keep]], best[keep].astype(float)
        return pd.DataFrame({"word": out_w, "neighbour": out_n, "cosine": out_c})

    return run


def nearest_neighbours(vectors: DataFrame, k: int = 10, block_size: int = 2048, decimals: int = 9) -> DataFrame:
    """For each word with a non-zero vector, its ``k`` most cosine-similar other words.

    Input ``(word, vector)``. Output ``(word, pos, neighbour, cosine)`` with
    ``pos`` from 1; cosines compare after rounding to ``decimals``, ties by
    neighbour word.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    units = (
        vectors.select("word", "vector", norm.alias("_norm"))
        .where(F.col("_norm") > 0)
        .select("word", F.transform("vector", lambda x: x / F.col("_norm")).alias("unit"))
        .persist()
    )
    n = units.count()
    blocks = max(1, math.ceil(n / block_size))
    block = F.pmod(F.xxhash64("word"), F.lit(blocks))
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    left = units.select(
        block.alias("lb"), F.explode(every).alias("rb"), F.lit(0).alias("side"), "word", "unit"
    )
    right = units.select(
        F.explode(every).alias("lb"), block.alias("rb"), F.lit(1).alias("side"), "word", "unit"
    )
    candidates = left.unionByName(right).groupBy("lb", "rb").applyInPandas(_block_top_k(k, decimals), _OUT)
    w = Window.partitionBy("word").orderBy(F.round("cosine", decimals).desc(), F.col("neighbour").asc())
    return (
        candidates.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("word", F.col("pos").cast("int").alias("pos"), "neighbour", "cosine")
    )
