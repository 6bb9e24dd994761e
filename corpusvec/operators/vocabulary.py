"""The ranked vocabulary: cap, rank, and the lookups the vector job needs.

A vocabulary is one table ``(word, cnt, frequency, rank)``: rank is a unique,
consecutive, 0-based id by descending count (ties by word), used as the matrix
row and column of the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.sizing import LOCAL_RANK_LIMIT, rank_rows


def vocab_order() -> list:
    """Descending count, then word ascending: the total order of a vocabulary."""
    return [F.col("cnt").desc(), F.col("word").asc()]


def vocab_top_k(banded: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` words with the highest ``cnt``, ties broken by word ascending.

    Planned as ``TakeOrderedAndProject``: every task keeps its own top ``k`` and
    one final task merges them, so only ``k`` rows per partition move.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return banded.orderBy(*vocab_order()).limit(k)


def vocab_rank(banded: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Add ``rank``: 0-based position by ``cnt`` descending, then word ascending.

    ``row_bound`` (a proven cap such as ``max_words``) lets a small input use
    one window; without it the ranks come from a distributed sort, so an
    uncapped word list never funnels through one task.
    """
    return rank_rows(banded, vocab_order(), "rank", row_bound)


def build_vocabulary(frequencies: DataFrame, max_words: int) -> DataFrame:
    """Cap banded ``(word, cnt, frequency)`` at ``max_words`` and rank: ``(word, cnt, frequency, rank)``."""
    capped = vocab_top_k(frequencies, max_words)
    bound = max_words if max_words <= LOCAL_RANK_LIMIT else None
    return vocab_rank(capped, bound).select("word", "cnt", "frequency", "rank")


def decode_ranks(rows: DataFrame, vocab: DataFrame, index: str = "i", vocab_bound: int | None = None) -> DataFrame:
    """Label rows whose ``index`` column is a vocabulary rank with that word.

    Inner join: an index that is no rank is dropped, never labelled null. The
    vocabulary side is broadcast when ``vocab_bound`` proves it small.
    """
    from corpusvec.operators.sizing import broadcast_if_bounded

    words = broadcast_if_bounded(vocab.select(F.col("rank").alias(index), "word"), vocab_bound)
    return rows.join(words, index, "inner")
