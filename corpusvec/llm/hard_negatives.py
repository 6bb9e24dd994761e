"""Hard negatives for contrastive training: rows of another label that score close below a positive.

Vectors are quantised to integers and scored by exact inner products. These come
from float32 matrix products in a residue number system: the components are
taken modulo several small primes, one product is made for each prime, small
enough to be exact, and the signed scores are put together again by the Chinese
remainder theorem.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.llm.vector_search import quantised
from corpusvec.operators.sizing import materialize

#: Vector components in a block of rows or anchors (8 MB), and blocks of rows at least, so that small tables are spread too.
BLOCK_VALUES, LEAST_BLOCKS = 1 << 20, 12
#: Rows whose scores are held at a time, for each anchor of a block.
STEP_ROWS = 2_048
#: Size of the anchors that one join sends to the rows.
SENT_BYTES = 64 << 20
#: Whole numbers up to here are exact in float32.
EXACT = 1 << 24


def primes_for(dim: int, largest: int) -> list[int]:
    """Primes whose residues give exact float32 products over ``dim`` components, as many as scores of components up to ``largest`` need."""
    limit = max(math.isqrt(4 * EXACT // max(dim, 1)), 3)  # residues lie between -p/2 and p/2
    need, product, out = 2 * dim * largest * largest + 1, 1, []
    for n in range(min(limit, 4_093), 1, -1):
        if product >= need:
            return out
        if all(n % d for d in range(2, math.isqrt(n) + 1)):
            out.append(n)
            product *= n
    raise ValueError(f"vectors of {dim} components are too long for exact scores")


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """For each prime, the components modulo it, nearest to zero, as float32."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows on the left with all on the right, from their residues.

    Mixed radix digits are found one prime at a time; each lies around zero, so
    the sum is the signed score itself.
    """
    total, digits = None, []
    for i, p in enumerate(primes):
        digit = (left[i] @ right[i].T).astype(np.int64)
        factor = 1
        for q, earlier in zip(primes, digits):
            digit -= earlier * (factor % p)
            factor *= q
        digit = digit * pow(factor, -1, p) % p if i else digit % p
        digit -= p * (digit > p // 2)
        digits.append(digit)
        weight = (factor + (1 << 63)) % (1 << 64) - (1 << 63)
        with np.errstate(over="ignore"):
            total = digit if total is None else total + digit * np.int64(weight)
    return total


def _ready(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    out = df.select(df[id_col].cast("bigint").alias("id"), df[label_col].cast("string").alias("label"), quantised(df[vector_col]).alias("v"))
    return out.where("id is not null and label is not null and v is not null").withColumn("dim", F.size("v"))


def _blocks(df: DataFrame, least: int) -> DataFrame:
    """``(dim, block, rows)``: rows as arrays in the order of their ids, about :data:`BLOCK_VALUES` components in each."""
    values = df.agg(F.sum(F.col("dim").cast("bigint"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id"), F.lit(max(-(-values // BLOCK_VALUES), least))).cast("int")
    fields = [c for c in df.columns if c != "dim"]
    return df.groupBy("dim", block.alias("block")).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))


def _unpacked(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block."""
    ids, labels, vectors = (block.field(c) for c in ("id", "label", "v"))
    return ids.to_numpy(), labels.to_numpy(zero_copy_only=False), vectors.flatten().to_numpy().reshape(len(ids), -1)


def _scored(rows: DataFrame, anchors: DataFrame, choose: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Score every block of rows with every block of anchors; ``choose`` picks rows of each anchor.

    Blocks of rows stay where they are. The anchors are broadcast in parts of at
    most about :data:`SENT_BYTES`, each part in a join of its own.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, asked in zip(*(batch.column(i) for i in range(2))):
                (ids, labels, v), (anchor_ids, anchor_labels, a) = _unpacked(own.values), _unpacked(asked.values)
                sought = asked.values.field("sought").to_pylist()
                primes = primes_for(v.shape[1], max(_largest(v), _largest(a)))
                queries, found = residues(a, primes), []
                for start in range(0, len(v), STEP_ROWS):
                    step = slice(start, start + STEP_ROWS)
                    scores = exact_scores(queries, residues(v[step], primes), primes)
                    for anchor in zip(anchor_ids.tolist(), anchor_labels, sought, scores):
                        found.extend(choose(*anchor, ids[step], labels[step]))
                columns = np.array(found, np.int64).reshape(-1, len(names)).T
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    anchors = materialize(anchors, "anchor-blocks")
    size = anchors.agg(F.sum(F.col("dim").cast("bigint") * F.size("rows")) * 8).first()[0] or 0
    parts = max(-(-size // SENT_BYTES), 1)
    found = None
    for part in range(parts):
        sent = anchors.where(F.pmod("block", F.lit(parts)) == part).select("dim", F.col("rows").alias("anchors"))
        some = rows.join(F.broadcast(sent), "dim").select("rows", "anchors").mapInArrow(search, schema)
        found = some if found is None else found.unionAll(some)
    return found


def _largest(vectors: np.ndarray) -> int:
    return max(int(vectors.max()), -int(vectors.min()))


def _best(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    """The ``k`` highest scores for each key, with their ``rank`` from 1; ties go to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which ``is_anchor`` holds. An anchor's positives are
    the ``positives`` other rows of its label with the highest scores. For each of
    them come the first ``negatives`` rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` hundredths of the positive's. Ties go to the
    smaller id.

    Rows without id or label, and vectors that :func:`quantised` refuses (null, empty,
    or with a component that is null or not finite) take no part; vectors of
    different length never meet. Rows that share an id never meet; each can
    answer other anchors, and the anchor is the one with the smallest label and vector.
    Scores beyond 64 bits wrap around.
    """
    own = _ready(rows, id_col, vector_col, label_col)
    asked = _ready(rows.where(is_anchor), id_col, vector_col, label_col)
    asked = asked.groupBy("id").agg(F.min(F.struct("label", "v", "dim")).alias("a")).select("id", "a.*")
    blocks = materialize(_blocks(own, LEAST_BLOCKS), "vector-blocks")

    def positive(anchor: int, label: str, sought: None, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero((labels == label) & (ids != anchor))
        best = at[np.argsort(-scores[at], kind="stable")[:positives]]
        return zip([anchor] * len(best), ids[best], scores[best])

    anchors = _blocks(asked.withColumn("sought", F.lit(None).cast("array<bigint>")), 1)
    found = _scored(blocks, anchors, positive, "anchor_id bigint, positive_id bigint, positive_score bigint")
    chosen = materialize(_best(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    goals = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("sought"))

    def negative(anchor: int, label: str, sought: list[int], scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        at = np.flatnonzero((labels != label) & (ids != anchor))
        at = at[np.argsort(-scores[at], kind="stable")]
        falling = -scores[at]
        for goal in sought:
            # The ends of the window as whole scores: the upper is rounded down, the lower up.
            first = np.searchsorted(falling, -(high_percent * goal // 100), "left")
            last = np.searchsorted(falling, -low_percent * goal // 100, "right")
            window = at[first : min(last, first + negatives)]
            yield from zip([anchor] * len(window), [goal] * len(window), ids[window], scores[window])

    found = _scored(blocks, _blocks(asked.join(goals, "id"), 1), negative, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    windows = _best(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return windows.join(chosen, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score"
    )
