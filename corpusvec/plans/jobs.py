"""The two batch jobs: ranked vocabulary and word vectors.

Both are lazy DataFrame chains until their sink. Settings mirror the JSON job
configs (see :mod:`corpusvec.plans.config`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.functions.association import Score
from corpusvec.operators.frequency import unigram_frequencies
from corpusvec.operators.matrix import association_matrix
from corpusvec.operators.pairs import pair_frequencies
from corpusvec.operators.sizing import LOCAL_RANK_LIMIT, materialize
from corpusvec.operators.svd import truncated_svd
from corpusvec.operators.vocabulary import build_vocabulary, decode_ranks


@dataclass(frozen=True)
class VocabularySettings:
    where: str | None = "year > 1990"
    min_count: int | None = 5
    max_count: int | None = None
    max_words: int = 500

    @classmethod
    def from_config(cls, config: dict) -> "VocabularySettings":
        """From the settings that :func:`corpusvec.plans.config.read_config` returns."""
        return cls(config["filter"], config["min_count"], config["max_count"], config["max_words"])


@dataclass(frozen=True)
class VectorSettings:
    where: str | None = "year > 1990"
    dimension: int = 16
    score: str | Score = "PMI"

    @classmethod
    def from_config(cls, config: dict) -> "VectorSettings":
        """From the settings that :func:`corpusvec.plans.config.read_config` returns."""
        return cls(config["filter"], config["dimension"], config["score"])


def vocabulary(ngrams: DataFrame, stopwords: DataFrame | None, settings: VocabularySettings = VocabularySettings()) -> DataFrame:
    """Ranked vocabulary ``(word, cnt, frequency, rank)`` from 1-gram rows."""
    freqs = unigram_frequencies(ngrams, stopwords, settings.where, settings.min_count, settings.max_count)
    return build_vocabulary(freqs, settings.max_words)


def vocabulary_size(vocab: DataFrame) -> int:
    """V, the matrix width: the number of vocabulary rows (an action over at most max_words rows)."""
    return vocab.count()


def pmi_matrix(
    ngrams: DataFrame,
    vocab: DataFrame,
    stopwords: DataFrame | None,
    settings: VectorSettings = VectorSettings(),
    vocab_size: int | None = None,
) -> DataFrame:
    """Cells ``(i, j, value)`` of M = P + P^T over vocabulary ranks."""
    bound = vocab_size if vocab_size is not None else None
    freqs = pair_frequencies(ngrams, vocab, stopwords, settings.where, bound)
    return association_matrix(freqs, settings.score)


def word_vectors(
    spark: SparkSession,
    ngrams: DataFrame,
    vocab: DataFrame,
    stopwords: DataFrame | None,
    settings: VectorSettings = VectorSettings(),
    approximate: bool = False,
) -> tuple[DataFrame, list[float]]:
    """Word vectors ``(word, rank, vector)`` and the singular values.

    V is the vocabulary size (the matrix width); k > V fails before any work.
    Words in no pair have no matrix row and get no vector. ``vocab`` is read
    several times, so pass a stored one.
    """
    n = vocabulary_size(vocab)
    if settings.dimension > n:
        raise ValueError(f"dimension k={settings.dimension} exceeds the vocabulary size V={n}")
    cells = materialize(pmi_matrix(ngrams, vocab, stopwords, settings, n))
    u, sigma = truncated_svd(spark, cells, n, settings.dimension, approximate=approximate)
    bound = n if n <= LOCAL_RANK_LIMIT else None
    vectors = decode_ranks(u, vocab, "i", bound).select("word", F.col("i").alias("rank"), F.col("u").alias("vector"))
    return vectors, sigma
