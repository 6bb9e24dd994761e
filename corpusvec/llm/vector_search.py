"""Exact top-k search by inner product over bit-sliced vectors.

Vectors are quantised to integers. Slice i of a component is a bitmap with the
i-th bit of every row. A query's scores are built for all rows at once by
adding slices with bitmap arithmetic, and the best rows are picked from the most
significant slice of the scores downward.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
#: Rows that are indexed, and queries that are answered, in one piece of work.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 512
#: Pieces of work for each set of queries at least, so that small tables are spread too.
LEAST_BLOCKS = 12


def quantised(vector: Column) -> Column:
    """``floor(256 x)`` of each component; null for null or empty vectors and for any component that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")))


class BitSlicedIndex:
    """Bit slices of integer vectors; rows must come in the order in which ties are resolved."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.rows = vectors, len(vectors)
        shifted = vectors - vectors.min(0)
        self.width = max(int(shifted.max()).bit_length(), 1)
        padded = np.zeros((vectors.shape[1], -(-self.rows // 64) * 64), np.int64)
        padded[:, : self.rows] = shifted.T
        bits = [np.packbits((padded >> i & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for i in range(self.width)]
        # A negative weight adds the complement instead, which shifts every score alike.
        self.slices = np.stack([np.concatenate([b, ~b]) for b in bits])
        self.all = self.bitmap(np.arange(self.rows))

    def bitmap(self, rows: np.ndarray) -> np.ndarray:
        bits = np.zeros(-(-self.rows // 64) * 64, np.uint8)
        bits[rows] = 1
        return np.packbits(bits, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's inner product with ``query``, up to a constant; the least significant comes first."""
        size, side = np.abs(query), np.where(query < 0, len(query), 0) + np.arange(len(query))
        top, out, carried, weight = int(size.max()).bit_length(), [], [], 0
        while weight < top + self.width or carried:
            added = [self.slices[i, side[size >> (weight - i) & 1 > 0]] for i in range(self.width) if 0 <= weight - i < top]
            column, carried = np.concatenate([np.zeros((1, len(self.all)), np.uint64), *added, *carried]), []
            while len(column) > 1:  # three bitmaps become a sum and a carry
                n = len(column) // 3
                if n:
                    a, b, c = column[:n], column[n : 2 * n], column[2 * n : 3 * n]
                    either = a ^ b
                    carried.append(a & b | either & c)
                    column = np.concatenate([either ^ c, column[3 * n :]])
                else:
                    carried.append(column[:1] & column[1:])
                    column = column[:1] ^ column[1:]
            if not any(c.any() for c in carried):
                carried = []
            out.append(column[0])
            weight += 1
        return out

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """Positions of the ``k`` best rows; ``without`` lists rows that take no part."""
        chosen, tied = np.zeros_like(self.all), self.all & ~self.bitmap(without)
        for ones in reversed(self.scores(query)):
            more = chosen | tied & ones
            n = int(np.bitwise_count(more).sum())
            if n < k:
                chosen, tied = more, tied & ~ones
            else:
                tied = tied & ones
        rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        sure = rows(chosen)
        # The rows at the boundary have equal scores: the first ones fill up.
        return np.concatenate([sure, rows(tied)[: k - len(sure)]])


def top_by_inner_product(rows: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the largest integer inner product for each query: ``(query_id, rank, vec_id, score)``.

    Both tables hold ids and vectors, quantised by :func:`quantised`; a row never
    answers a query with its own id, and ties go to the smaller id. Vectors that
    cannot be quantised take no part, and vectors of different length never
    meet. All rows are compared with all queries, block by block.
    """
    def ready(df: DataFrame) -> DataFrame:
        out = df.select(df[id_col].cast("bigint").alias("id"), quantised(df[vector_col]).alias("v")).where("v is not null")
        return out.withColumn("dim", F.size("v"))

    rows, queries = ready(rows), ready(queries)
    row_blocks = max(-(-rows.count() // BLOCK_ROWS), LEAST_BLOCKS)
    query_blocks = max(-(-queries.count() // BLOCK_QUERIES), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    rows = rows.withColumn("block", place(row_blocks)).withColumn("part", every(query_blocks))
    queries = queries.withColumn("part", place(query_blocks)).withColumn("block", every(row_blocks))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("id", kind="stable")
            ids, index = rows["id"].to_numpy(), BitSlicedIndex(np.stack(rows["v"].to_list()))
            for query_id, query in zip(queries["id"], queries["v"]):
                best = index.top(query, k, np.flatnonzero(ids == query_id))
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": index.vectors[best] @ query}))
        return pd.concat(found) if found else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    keys = ["dim", "block", "part"]
    best = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
