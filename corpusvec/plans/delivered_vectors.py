"""Word vectors that are kept up to date as deliveries arrive.

Pair counts and vectors are stored run by run. A delivery adds the counts of its
own rows; the matrix is built from the sums, and its factorisation begins at the
stored vectors, so a few rounds bring them up to date. A record of the run,
written last as one file, is the commit: a run that died half way never shows,
and its files are taken again. Vocabulary, ranks and frequencies stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corpusvec.operators.frequency import apply_predicate
from corpusvec.operators.matrix import association_matrix
from corpusvec.operators.pairs import pair_counts, pair_frequencies_from_counts, pair_vocab_encode, skipgram_records
from corpusvec.operators.sizing import materialize
from corpusvec.operators.svd import truncated_svd
from corpusvec.operators.vocabulary import decode_ranks

_RUN = "number int, run string, files array<bigint>"


def _runs(spark: SparkSession, root: str) -> list[Row]:
    """The recorded runs, oldest first; each names the files it counted."""
    try:
        return spark.read.schema(_RUN).parquet(f"{root}/runs").orderBy("number").collect()
    except AnalysisException:
        return []


def _stored(spark: SparkSession, root: str, runs: list[Row], table: str) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{table}/{r.run}" for r in runs])


def _run(spark: SparkSession, ngrams: DataFrame, files: list[int], vocab: DataFrame, stopwords: DataFrame, where: str | None, k: int, root: str) -> None:
    runs, n, run = _runs(spark, root), vocab.count(), uuid.uuid4().hex
    if k > n:
        raise ValueError(f"dimension k={k} exceeds the vocabulary size V={n}")
    encoded = pair_vocab_encode(skipgram_records(apply_predicate(ngrams, where), stopwords), vocab, n)
    pair_counts(encoded).write.parquet(f"{root}/counts/{run}")
    counts = _stored(spark, root, [*runs, Row(run=run)], "counts").groupBy("r1", "r2").agg(F.sum("cnt").alias("cnt"))
    cells = materialize(association_matrix(pair_frequencies_from_counts(counts, vocab, n)), "cells")
    known = _stored(spark, root, runs[-1:], "vectors") if runs else None
    if known is not None and known.isEmpty():
        known = None
    u, _ = truncated_svd(spark, cells, n, k, approximate=known is not None, known=known)
    u.write.parquet(f"{root}/vectors/{run}")
    spark.createDataFrame([(len(runs), run, files)], _RUN).coalesce(1).write.mode("append").parquet(f"{root}/runs")


def first_vectors(spark: SparkSession, ngrams: DataFrame, vocab: DataFrame, stopwords: DataFrame, root: str, where: str | None = None, k: int = 16) -> None:
    """Count all pairs and factorise their matrix; does nothing if ``root`` already holds a run."""
    if not _runs(spark, root):
        _run(spark, ngrams, [], vocab, stopwords, where, k, root)


def add_delivery(spark: SparkSession, delivered: DataFrame, vocab: DataFrame, stopwords: DataFrame, root: str, where: str | None = None, k: int = 16) -> int:
    """Bring the vectors up to date with the files of ``delivered`` that no run has counted; returns their number.

    ``delivered`` holds count rows with their ``file_id``. Without new files nothing is computed and all vectors stay.
    """
    done = [(f,) for r in _runs(spark, root) for f in r.files]
    new = delivered.join(F.broadcast(spark.createDataFrame(done, "file_id bigint")), "file_id", "left_anti")
    files = [r.file_id for r in new.select("file_id").distinct().collect()]
    if files:
        _run(spark, new, files, vocab, stopwords, where, k, root)
    return len(files)


def current_vectors(spark: SparkSession, vocab: DataFrame, root: str) -> DataFrame:
    """``(word, rank, vector)`` of the latest recorded run."""
    u = _stored(spark, root, _runs(spark, root)[-1:], "vectors")
    return decode_ranks(u, vocab, "i", vocab.count()).select("word", F.col("i").alias("rank"), F.col("u").alias("vector"))
