"""The symmetric word-by-word association matrix in coordinate form.

Cells are rows ``(i, j, value)`` over vocabulary ranks; unseen cells are
implicit zeros. Rows of the matrix are gathered once, as sparse vectors of
width V, for the factorisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.functions.association import Score, pmi, resolve_score


def score_pairs(pair_freqs: DataFrame, score: str | Score = pmi) -> DataFrame:
    """Score each ordered pair from ``(p1, p2, frequency)``: ``(w1, w2, r1, r2, score)``."""
    fn = resolve_score(score)
    return pair_freqs.select(
        "w1", "w2", "r1", "r2", fn(F.col("p1"), F.col("p2"), F.col("frequency")).alias("score")
    )


def pmi_score(pair_freqs: DataFrame) -> DataFrame:
    """PMI ``ln(p(x, y) / p(x) / p(y))`` with margins from the vocabulary: ``(w1, w2, r1, r2, pmi)``."""
    return score_pairs(pair_freqs, pmi).withColumnRenamed("score", "pmi")


def symmetrize(scores: DataFrame, value: str = "score") -> DataFrame:
    """M = P + P transposed: each ``(r1, r2, v)`` goes to ``(r1, r2)`` and ``(r2, r1)``; a cell sums what reaches it.

    The diagonal therefore holds twice its score. Every reached cell is kept,
    even when its sum is 0.
    """
    v = F.col(value).cast("double")
    mirrored = scores.select(
        F.inline(
            F.array(
                F.struct(F.col("r1").alias("i"), F.col("r2").alias("j"), v.alias("value")),
                F.struct(F.col("r2").alias("i"), F.col("r1").alias("j"), v.alias("value")),
            )
        )
    )
    return mirrored.groupBy("i", "j").agg(F.sum("value").alias("value"))


def association_matrix(pair_freqs: DataFrame, score: str | Score = pmi) -> DataFrame:
    """Cells ``(i, j, value)`` of the symmetric matrix filled with ``score``."""
    return symmetrize(score_pairs(pair_freqs, score), "score")


def positive_pmi_matrix(pair_freqs: DataFrame) -> DataFrame:
    """Symmetric positive PMI: scores clipped at 0, then summed per cell; zero cells not stored."""
    clipped = pmi_score(pair_freqs).withColumn("pmi", F.greatest(F.col("pmi"), F.lit(0.0)))
    return symmetrize(clipped, "pmi").where(F.col("value") != 0)


def pooled_pmi_matrix(pair_freqs: DataFrame) -> DataFrame:
    """Symmetric PMI that pools ``cnt(x, y) + cnt(y, x)`` before the logarithm.

    Off the diagonal the pooled probability is ``c / (2T)``; on it ``cnt(x, x) / T``.
    T is recovered exactly as ``cnt / frequency`` of any pair, so only the pair
    table is needed.
    """
    t = pair_freqs.select((F.col("cnt") / F.col("frequency")).alias("t")).agg(F.max("t")).scalar()
    a = F.least("r1", "r2")
    b = F.greatest("r1", "r2")
    pooled = pair_freqs.groupBy(a.alias("a"), b.alias("b")).agg(
        F.sum("cnt").alias("c"), F.first(F.when(F.col("r1") == a, F.col("p1")).otherwise(F.col("p2"))).alias("pa"),
        F.first(F.when(F.col("r1") == a, F.col("p2")).otherwise(F.col("p1"))).alias("pb"),
    )
    share = F.when(F.col("a") == F.col("b"), F.col("c") / t).otherwise(F.col("c") / (F.lit(2.0) * t))
    scored = pooled.select("a", "b", F.ln(share / F.col("pa") / F.col("pb")).alias("value"))
    return scored.select(
        F.inline(
            F.when(
                F.col("a") == F.col("b"),
                F.array(F.struct(F.col("a").alias("i"), F.col("b").alias("j"), F.col("value"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("a").alias("i"), F.col("b").alias("j"), F.col("value")),
                    F.struct(F.col("b").alias("i"), F.col("a").alias("j"), F.col("value")),
                )
            )
        )
    )


def matrix_rows(cells: DataFrame, size: int | Column) -> DataFrame:
    """One sparse row per ``i``: ``(i, size, indices, values)`` with ascending indices of width ``size``.

    A row holds at most V cells, so gathering it into one array is bounded by
    the vocabulary size.
    """
    size_col = size if isinstance(size, Column) else F.lit(size)
    gathered = cells.groupBy("i").agg(F.sort_array(F.collect_list(F.struct("j", "value"))).alias("_c"))
    return gathered.select(
        "i",
        size_col.cast("int").alias("size"),
        F.transform("_c", lambda s: s["j"].cast("int")).alias("indices"),
        F.transform("_c", lambda s: s["value"]).alias("values"),
    )


def sparse_concat(left: Column, right: Column) -> Column:
    """Concatenate two sparse vectors ``struct<size, indices, values>`` end to end.

    Sizes add and the right indices shift by the left size. The result is null
    when neither part stores an entry.
    """
    shifted = F.transform(right["indices"], lambda x: x + left["size"])
    empty = (F.size(left["indices"]) + F.size(right["indices"])) == 0
    return F.when(
        ~empty,
        F.struct(
            (left["size"] + right["size"]).alias("size"),
            F.concat(left["indices"], shifted).alias("indices"),
            F.concat(left["values"], right["values"]).alias("values"),
        ),
    )


def sparse_vector(cells: DataFrame, key: str, index: str, value: str, size: int | Column) -> DataFrame:
    """Gather ``(key, index, value)`` cells into ``(key, vec struct<size, indices, values>)``."""
    size_col = size if isinstance(size, Column) else F.lit(size)
    gathered = cells.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(index, value))).alias("_c"))
    return gathered.select(
        key,
        F.struct(
            size_col.cast("int").alias("size"),
            F.transform("_c", lambda s: s[index].cast("int")).alias("indices"),
            F.transform("_c", lambda s: s[value].cast("double")).alias("values"),
        ).alias("vec"),
    )


def top_associations(cells: DataFrame, k: int = 10, decimals: int = 9) -> DataFrame:
    """For each row ``i``, its ``k`` strongest off-diagonal cells: ``(i, pos, j, value)``.

    Values are compared after rounding to ``decimals``, ties by ``j``. A row has
    at most V cells, so the per-row window is bounded by the vocabulary size.
    """
    w = Window.partitionBy("i").orderBy(F.round("value", decimals).desc(), F.col("j").asc())
    return (
        cells.where(F.col("i") != F.col("j"))
        .withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .select("i", F.col("pos").cast("int").alias("pos"), "j", "value")
    )


def row_similarity(left: DataFrame, right: DataFrame) -> DataFrame:
    """``(i, similarity)``: the cosine of row ``i`` of two matrices, for rows with a cell in both.

    Both are cells ``(i, j, value)``, each cell once; a missing cell is 0.
    """
    zero = F.lit(0.0)
    both = left.select("i", "j", F.col("value").alias("a"), zero.alias("b")).unionAll(right.select("i", "j", zero, "value"))
    cells = both.groupBy("i", "j").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    rows = cells.groupBy("i").agg(
        F.sum(F.col("a") * F.col("b")).alias("dot"), F.sum(F.col("a") * F.col("a")).alias("aa"), F.sum(F.col("b") * F.col("b")).alias("bb")
    )
    cosine = F.col("dot") / (F.sqrt("aa") * F.sqrt("bb"))
    return rows.where("aa > 0 and bb > 0").select("i", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)).alias("similarity"))
