"""Weighted counts, totals, count bands and relative frequencies.

The pattern of the vocabulary job, generalised: expand each input row into
``(key..., weight)`` records, sum per key in 64-bit integers (map-side partial
sums absorb frequent keys), take the grand total *before* the band, keep keys
whose count lies strictly inside the band, and divide by the total.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.text import normalize_token
from corpusvec.operators.sizing import materialize
from corpusvec.sources.stopwords import stopword_list
from corpusvec.sources.tables import NGRAM_SCHEMA


_QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"", re.S)
_SUBQUERY = re.compile(r"\b(?:select|table|values)\b", re.I)


def without_quoted_text(sql: str) -> str:
    """``sql`` with every quoted text emptied, to look for SQL words in what is left."""
    return _QUOTED.sub("''", sql)


def apply_predicate(ngrams: DataFrame, where: str | Column | None) -> DataFrame:
    """Apply the job's SQL predicate (expression text or Column) before any counting.

    Text must be a single boolean expression over the n-gram columns; trailing
    clauses (``year > 1990 limit 1``), aliases, subqueries and unknown columns
    fail before anything runs.
    """
    if where is None or (isinstance(where, str) and not where.strip()):
        return ngrams
    if isinstance(where, str):
        if _SUBQUERY.search(without_quoted_text(where)):
            raise ValueError("a predicate cannot hold a subquery")
        cond = F.expr(where)
        # Analyse against an empty relation with exactly the five n-gram columns, so
        # references to any other column fail here, before anything runs.
        empty = ngrams.sparkSession.createDataFrame([], NGRAM_SCHEMA)
        empty.where(cond).schema
        empty.where(F.expr(f"({where}\n)")).schema  # inside parentheses an alias is a syntax error
        return ngrams.where(cond)
    return ngrams.where(where)


def unigram_records(ngrams: DataFrame, stopwords: DataFrame | None, keep: Sequence[str] = ()) -> DataFrame:
    """``(keep..., word, occurrences)`` per 1-gram row: the whole field normalised as one word.

    Rows whose word is null or a stopword give nothing. ``stopwords`` is a
    ``(word)`` DataFrame; a small list becomes an in-expression hash set, a
    large one an anti-join that the planner sizes at run time.
    """
    records = ngrams.select(*keep, normalize_token("ngram").alias("word"), "occurrences").where(
        F.col("word").isNotNull()
    )
    if stopwords is None:
        return records
    words = stopword_list(stopwords)
    if words is not None:
        return records.where(~F.col("word").isin(words)) if words else records
    return records.join(stopwords.select("word").distinct(), "word", "left_anti").select(*keep, "word", "occurrences")


def weighted_count(records: DataFrame, keys: Sequence[str], weight: str = "occurrences") -> DataFrame:
    """Sum ``weight`` per key as ``cnt bigint``; a null weight counts 0, zero and negative sums stay."""
    return records.groupBy(*keys).agg(F.sum(F.coalesce(F.col(weight).cast("bigint"), F.lit(0))).alias("cnt"))


def total_count(counts: DataFrame) -> DataFrame:
    """One row ``total bigint``: the sum of ``cnt`` over all keys, 0 when there are none."""
    return counts.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("total"))


def count_band(counts: DataFrame, min_count: int | None = 0, max_count: int | None = None) -> DataFrame:
    """Keep keys with ``min_count < cnt < max_count`` (both strict); a null count never passes."""
    cond = F.col("cnt").isNotNull()
    if min_count is not None:
        cond = cond & (F.col("cnt") > F.lit(min_count))
    if max_count is not None:
        cond = cond & (F.col("cnt") < F.lit(max_count))
    return counts.where(cond)


def relative_frequency(banded: DataFrame, total: DataFrame) -> DataFrame:
    """Add ``frequency = cnt / total``; the total is a one-row scalar subquery.

    A zero total produces no rows. The scalar is computed once and shipped with
    the plan, so this adds no join and no shuffle.
    """
    t = total.select("total").scalar()
    return banded.where(t != 0).withColumn("frequency", F.col("cnt").cast("double") / t.cast("double"))


def banded_frequencies(
    counts: DataFrame, min_count: int | None = 0, max_count: int | None = None
) -> DataFrame:
    """Counts -> total before the band -> band -> relative frequency.

    The counts feed both the total and the band, so they are materialized
    once rather than aggregated twice from the source rows.
    """
    counts = materialize(counts)
    return relative_frequency(count_band(counts, min_count, max_count), total_count(counts))


def keyed_frequencies(
    records: DataFrame,
    keys: Sequence[str],
    weight: str = "occurrences",
    min_count: int | None = 0,
    max_count: int | None = None,
) -> DataFrame:
    """The general hook: caller-expanded ``(key..., weight)`` records -> banded relative frequencies.

    Expand rows with ``F.explode``/``F.inline`` (or a UDTF) before calling.
    Output: ``keys..., cnt, frequency``.
    """
    return banded_frequencies(weighted_count(records, keys, weight), min_count, max_count)


def unigram_frequencies(
    ngrams: DataFrame,
    stopwords: DataFrame | None,
    where: str | Column | None = None,
    min_count: int | None = 0,
    max_count: int | None = None,
) -> DataFrame:
    """Word probability p(x): predicate -> whole-field word -> stopwords -> count -> band -> frequency."""
    records = unigram_records(apply_predicate(ngrams, where), stopwords)
    return keyed_frequencies(records, ["word"], "occurrences", min_count, max_count)


def yearly_share(records: DataFrame, words: DataFrame, words_bound: int | None = None) -> DataFrame:
    """Each listed word's share of its year's total weight: ``(word, year, cnt, year_total, share)``.

    ``records`` is ``(word, year, occurrences)``. The year totals cover every
    record (all words, not only the listed ones) and are one small aggregation;
    the listed words are a semi-join, broadcast when ``words_bound`` proves
    the list small. Years whose total is 0 give no rows.
    """
    from corpusvec.operators.sizing import broadcast_if_bounded

    totals = weighted_count(records, ["year"]).withColumnRenamed("cnt", "year_total")
    listed = records.join(broadcast_if_bounded(words.select("word"), words_bound), "word", "left_semi")
    counts = weighted_count(listed, ["word", "year"])
    return (
        counts.join(totals, "year")
        .where(F.col("year_total") != 0)
        .select(
            "word", "year", "cnt", "year_total",
            (F.col("cnt").cast("double") / F.col("year_total").cast("double")).alias("share"),
        )
    )
