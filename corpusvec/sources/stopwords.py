"""Stopword lists: loading, normalising and handing them to the token filters.

Lists arrive as text files with one word per line, or as ``stopword_lines``
rows ``(list_name, line_no, line)``. The jobs normalise every line the same way
as the tokens, so case and punctuation never decide whether a token is a
stopword.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.functions.text import normalize_token, trim_control

#: Largest list handed to executors as an in-expression literal set. Larger
#: lists are still handled exactly, by joins (see the callers).
LITERAL_LIST_LIMIT = 50_000


def read_stopword_file(spark: SparkSession, path: str, list_name: str | None = None) -> DataFrame:
    """Read a one-word-per-line text file as ``(list_name, line)`` rows.

    ``list_name`` defaults to the file's base name without extension. A missing
    file raises, as the jobs require.
    """
    name = list_name or os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    return spark.read.text(path).select(F.lit(name).alias("list_name"), F.col("value").alias("line"))


def stopword_table(lines: DataFrame) -> DataFrame:
    """The jobs' loader: ``(list_name, word)`` with every line normalised, empties dropped, each word once per list."""
    return (
        lines.select("list_name", normalize_token("line").alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )


def stopword_table_trim_only(lines: DataFrame) -> DataFrame:
    """The lighter loader: trim control characters and spaces only; empty lines stay as ``''``."""
    return lines.select("list_name", trim_control("line").alias("word")).where(F.col("word").isNotNull()).distinct()


def stopwords_for(lines: DataFrame, list_name: str) -> DataFrame:
    """Normalised words ``(word)`` of one list. Fails when the list is missing.

    A list of at most :data:`LITERAL_LIST_LIMIT` words (every real stopword
    list) is read once and returned as a small local relation, so later uses
    start no job; a larger one stays a distributed, materialized table.
    """
    chosen = lines.where(F.col("list_name") == list_name)
    words = stopword_table(chosen).select("word")
    head = words.limit(LITERAL_LIST_LIMIT + 1).collect()
    if not head and chosen.limit(1).count() == 0:
        raise ValueError(f"stopword list {list_name!r} not found")
    if len(head) <= LITERAL_LIST_LIMIT:
        return lines.sparkSession.createDataFrame([(r.word,) for r in head], "word string")
    from corpusvec.operators.sizing import materialize

    return materialize(words)


def stopword_list(words: DataFrame, limit: int = LITERAL_LIST_LIMIT) -> list[str] | None:
    """Collect a stopword DataFrame ``(word)`` when it has at most ``limit`` words.

    Returns ``None`` for a larger list, so callers switch to the join-based path
    instead of shipping an unbounded literal to every task.
    """
    head = words.select("word").distinct().limit(limit + 1).collect()
    if len(head) > limit:
        return None
    return sorted(r.word for r in head)
