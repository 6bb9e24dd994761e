"""Turn new word vectors into the coordinates of older ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _padded(vector: str, k: int) -> Column:
    """The vector with zeros up to ``k`` components."""
    return F.slice(F.concat(vector, F.array_repeat(F.lit(0.0), k)), 1, k)


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def align_vectors(new: DataFrame, old: DataFrame, k: int) -> DataFrame:
    """``new`` turned as close to ``old`` as a rotation or reflection can, with the cosine to the old vector.

    Both are ``(word, vector)`` with at most ``k`` components; other columns of
    ``new`` stay. The turn is the orthogonal Procrustes solution over the words
    in both: only the k x k sums of products reach the driver. ``similarity``
    is null for words without an old vector and for vectors of length 0.
    """
    before = old.select("word", _padded("vector", k).alias("_old"))
    both = new.withColumn("vector", _padded("vector", k)).join(before, "word", "left")
    pairs = both.where("_old is not null").select("_old", F.posexplode("vector").alias("a", "x"))
    products = pairs.select("a", "x", F.posexplode("_old").alias("b", "y")).groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y")).alias("s"))
    cross = np.zeros((k, k))
    for row in products.collect():  # k x k sums
        cross[row["a"], row["b"]] = row["s"]
    left, _, right = np.linalg.svd(cross)
    columns = (left @ right).T.tolist()
    turned = F.array(*[_dot("vector", F.array(*map(F.lit, column))) for column in columns])
    lengths = F.sqrt(_dot("vector", "vector")) * F.sqrt(_dot("_old", "_old"))
    return both.withColumn("vector", turned).withColumn("similarity", F.when(lengths > 0, _dot("vector", "_old") / lengths)).drop("_old")
