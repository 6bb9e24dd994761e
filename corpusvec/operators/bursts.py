"""Spans of years in which a word was used far more than it usually is."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.sizing import materialize

FIRST_YEAR, LAST_YEAR = 1800, 2019
#: What a span costs, and words at or below this count have none.
SPAN_COST, MIN_COUNT = 3.0, 5
#: Sums closer than this are equal.
EQUAL = 1e-9


def best_spans(gains: np.ndarray, span_cost: float = SPAN_COST) -> np.ndarray:
    """For each row, the steps to take so that their gains, less the cost of each unbroken span, are highest; on a tie the fewest steps.

    Two states, in a span or not, are followed through all rows at once.
    """
    rows, steps = gains.shape
    out, out_steps = np.zeros(rows), np.zeros(rows)
    within, within_steps = np.full(rows, -np.inf), np.zeros(rows)
    stays, leaves = np.zeros((2, steps, rows), bool)
    for t in range(steps):
        better = lambda a, a_steps, b, b_steps: (a > b + EQUAL) | ((a >= b - EQUAL) & (a_steps < b_steps))
        stays[t] = better(within, within_steps, out - span_cost, out_steps)
        leaves[t] = better(within, within_steps, out, out_steps)
        new = np.where(stays[t], within, out - span_cost) + gains[:, t], np.where(stays[t], within_steps, out_steps) + 1
        out, out_steps = np.where(leaves[t], within, out), np.where(leaves[t], within_steps, out_steps)
        within, within_steps = new
    taken = np.zeros((rows, steps), bool)
    inside = (within > out + EQUAL) | ((within >= out - EQUAL) & (within_steps < out_steps))
    for t in reversed(range(steps)):
        taken[:, t] = inside
        inside = np.where(inside, stays[t], leaves[t])
    return taken


def word_bursts(records: DataFrame) -> DataFrame:
    """``(word, first_year, last_year, strength)`` from ``(word, year, occurrences)``.

    A word's usual level is its mean share of a year's words, over all years from
    :data:`FIRST_YEAR` to :data:`LAST_YEAR` that have words; others are passed over.
    A year at ``s`` times that level gains ``s ln 2 - 1``. The spans are those whose
    gains, less :data:`SPAN_COST` each, add up highest.
    """
    dated = records.where(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    counts = dated.groupBy("word", "year").agg(F.greatest(F.sum(F.coalesce("occurrences", F.lit(0))), F.lit(0)).alias("n")).where("n > 0")
    counts = materialize(counts, "yearly-counts")
    # At most one row for each year.
    totals = {r.year: int(r.total) for r in counts.groupBy("year").agg(F.sum("n").alias("total")).collect()}
    years = np.array(sorted(totals), np.int64)
    total = np.array([totals[y] for y in years.tolist()], np.float64)
    words = counts.groupBy("word").agg(F.collect_list("year").alias("years"), F.collect_list("n").alias("counts"), F.sum("n").alias("cnt")).where(F.col("cnt") > MIN_COUNT)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, seen, n = batch.columns
            row = np.repeat(np.arange(len(names)), pa.compute.list_value_length(seen).to_numpy())
            share = np.zeros((len(names), len(years)))
            at = np.searchsorted(years, seen.flatten().to_numpy())
            share[row, at] = n.flatten().to_numpy() / total[at]
            gains = share / share.mean(1, keepdims=True) * math.log(2) - 1 if len(names) else share
            taken = best_spans(gains)
            edges = np.diff(np.pad(taken.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (row, first), (_, behind) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            sums = np.pad(gains.cumsum(1), ((0, 0), (1, 0)))
            strength = sums[row, behind] - sums[row, first] - SPAN_COST
            columns = [names.take(pa.array(row)), pa.array(years[first].astype(np.int32)), pa.array(years[behind - 1].astype(np.int32)), pa.array(strength)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "first_year", "last_year", "strength"])

    return words.select("word", "years", "counts").mapInArrow(spans, "word string, first_year int, last_year int, strength double")
