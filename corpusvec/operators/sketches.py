"""Bounded-memory approximations: distinct words, heavy-hitter words, pair counts.

* Distinct words: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation well inside the stated error.
* Most frequent words: one pass that keeps a bounded number of sums per task.
* Pair counts: a weighted Count-Min sketch (Cormode and Muthukrishnan, 2005) built
  as a DataFrame aggregation over ``d x w`` cells, so every task keeps at most
  ``d * w`` partial sums no matter how large the input is. Estimates never
  fall below the true count when weights are non-negative, and exceed it by
  at most ``epsilon * T`` with probability ``1 - delta`` per key, where
  ``w = ceil(e / epsilon)`` and ``d = ceil(ln(1 / delta))``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(records: DataFrame, column: str, rsd: float = 0.005) -> DataFrame:
    """One row ``distinct_<column>s``-style estimate of the distinct non-null values of ``column``."""
    return records.agg(F.approx_count_distinct(column, rsd).cast("bigint").alias("distinct"))


class CountMinSketch:
    """A weighted Count-Min sketch over one or more key columns, held as a Spark aggregate."""

    def __init__(self, keys: Sequence[str], epsilon: float = 1e-4, delta: float = 0.01, seed: int = 7):
        self.keys = list(keys)
        self.width = math.ceil(math.e / epsilon)
        self.depth = math.ceil(math.log(1.0 / delta))
        self.seed = seed

    def _bucket(self, row: int) -> Column:
        h = F.xxhash64(*[F.col(k) for k in self.keys], F.lit(self.seed + 1000 * row))
        return F.pmod(h, F.lit(self.width))

    def cells(self, records: DataFrame, weight: str) -> DataFrame:
        """Sketch cells ``(r, b, s)``: per hash row ``r`` and bucket ``b`` the summed weight."""
        exploded = records.select(
            F.inline(F.array(*[F.struct(F.lit(r).alias("r"), self._bucket(r).alias("b")) for r in range(self.depth)])),
            F.col(weight).cast("bigint").alias("w"),
        )
        return exploded.groupBy("r", "b").agg(F.sum("w").alias("s"))

    def estimates(self, keys: DataFrame, cells: DataFrame) -> DataFrame:
        """Estimates ``(keys..., cnt_estimate)`` for distinct keys: the minimum of their d probed cells.

        The cells table has at most ``depth * width`` rows, a size fixed by
        epsilon and delta, so it is broadcast.
        """
        probes = keys.select(
            *self.keys,
            F.inline(F.array(*[F.struct(F.lit(r).alias("r"), self._bucket(r).alias("b")) for r in range(self.depth)])),
        )
        return probes.join(F.broadcast(cells), ["r", "b"]).groupBy(*self.keys).agg(F.min("s").alias("cnt_estimate"))


def approx_top_k(records: DataFrame, key: str, weight: str, k: int, epsilon: float = 1e-4, min_count: int | None = None) -> DataFrame:
    """Approximate top-k keys by summed weight: ``(key, cnt_estimate)``, at most k rows, ties by key.

    One pass with bounded memory (Misra and Gries, 1982, with weights): each
    task holds the sums of at most ``2 / epsilon`` keys between batches. When there are
    more, it takes the sum of the key at place ``1 / epsilon`` off every key and
    drops those left without weight. Each such step takes as much from
    ``1 / epsilon`` keys at once, so no estimate is more than ``epsilon`` times the
    total weight below the true count, and none is above it.
    """
    capacity = math.ceil(1 / epsilon)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.Series(dtype="int64")
        for batch in batches:
            held = held.add(batch.groupby(key)["cnt"].sum(), fill_value=0).astype("int64")
            if len(held) > 2 * capacity:
                held = held - max(int(held.nlargest(capacity + 1).iloc[-1]), 0)
                held = held[held > 0]
        yield pd.DataFrame({key: held.index.astype(object), "cnt": held.to_numpy()})

    weights = records.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias(key), F.coalesce(F.col(weight), F.lit(0)).cast("bigint").alias("cnt"))
    sums = weights.mapInPandas(summarise, f"`{key}` string, cnt bigint").groupBy(key).agg(F.sum("cnt").alias("cnt_estimate"))
    if min_count is not None:
        sums = sums.where(F.col("cnt_estimate") > min_count)
    return sums.orderBy(F.col("cnt_estimate").desc(), F.col(key).asc()).limit(k)


def approx_counts(records: DataFrame, keys: Sequence[str], weight: str, epsilon: float = 1e-4, delta: float = 0.01) -> DataFrame:
    """Count-Min estimates for every distinct key of ``records``: ``(keys..., cnt_estimate)``.

    Negative weights are clipped to 0 in the sketch, so a key whose weights
    are all non-negative is never under-counted.
    """
    from corpusvec.operators.sizing import materialize

    sketch = CountMinSketch(keys, epsilon, delta)
    recs = records.select(*keys, F.greatest(F.coalesce(F.col(weight), F.lit(0)), F.lit(0)).cast("bigint").alias("_w"))
    cells = materialize(sketch.cells(recs, "_w"), "sketch")
    return sketch.estimates(recs.select(*keys).distinct(), cells)
