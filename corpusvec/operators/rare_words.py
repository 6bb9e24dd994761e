"""Vectors for words outside the vocabulary, from the company they keep with words inside it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.association import pmi
from corpusvec.operators.sizing import broadcast_if_bounded


def context_counts(records: DataFrame, vocab: DataFrame, vocab_bound: int | None = None) -> DataFrame:
    """``(word, context, first, cnt)``: how often any word stands with the vocabulary word of rank ``context``.

    ``first`` tells whether ``word`` is the earlier of the two. ``records`` are
    pairs ``(w1, w2, occurrences)``; null weights count 0. Pairs of two
    vocabulary words appear from both sides.
    """
    ranks = lambda word, rank: broadcast_if_bounded(vocab.select(F.col("word").alias(word), F.col("rank").alias(rank)), vocab_bound)
    known = records.join(ranks("w1", "r1"), "w1", "left").join(ranks("w2", "r2"), "w2", "left").where("r1 is not null or r2 is not null")
    sides = F.array(
        F.struct(F.col("w1").alias("word"), F.col("r2").alias("context"), F.lit(True).alias("first")),
        F.struct(F.col("w2").alias("word"), F.col("r1").alias("context"), F.lit(False).alias("first")),
    )
    each = known.select("occurrences", F.inline(sides)).where("context is not null")
    return each.groupBy("word", "context", "first").agg(F.sum(F.coalesce("occurrences", F.lit(0))).alias("cnt"))


def place_words(
    counts: DataFrame, total: int, words: DataFrame, vocab: DataFrame, u: DataFrame, eigenvalues: Sequence[float], vocab_bound: int | None = None
) -> DataFrame:
    """``(word, cnt, frequency, vector)`` for each of ``words`` that has a count above 0 with a vocabulary word.

    ``counts`` are those of :func:`context_counts`, ``total`` the sum over pairs
    inside the vocabulary, ``(i, u)`` the vectors of the vocabulary's matrix with
    their ``eigenvalues``. A word's associations take the place of a matrix row: multiplied
    by the vectors and divided by the eigenvalues, they give vocabulary words their own vectors again.
    """
    contexts = vocab.select(F.col("rank").alias("context"), F.col("frequency").alias("p_context"))
    contexts = contexts.join(u.withColumnRenamed("i", "context"), "context", "left")
    rows = counts.where("cnt > 0").join(broadcast_if_bounded(contexts, vocab_bound), "context").join(words.select("word", "frequency", F.col("cnt").alias("word_cnt")), "word")
    score = pmi(F.col("frequency"), F.col("p_context"), F.col("cnt") / F.lit(float(total)))
    parts = [F.coalesce(F.sum(F.col("score") * F.get("u", F.lit(c))), F.lit(0.0)) / F.lit(float(value)) for c, value in enumerate(eigenvalues)]
    placed = rows.withColumn("score", score).groupBy("word").agg(F.first("word_cnt").alias("cnt"), F.first("frequency").alias("frequency"), F.array(*parts).alias("vector"))
    return placed
