"""Vocabularies built separately per group (corpus, decade) in one distributed pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.frequency import count_band
from corpusvec.operators.sizing import broadcast_if_bounded, materialize, top_k_per_group
from corpusvec.operators.vocabulary import vocab_order


def grouped_vocabulary(
    records: DataFrame,
    groups: Sequence[str],
    min_count: int | None = 5,
    max_count: int | None = None,
    max_words: int = 500,
) -> DataFrame:
    """Per group: counts, the group's own total before the band, band, top ``max_words``, 0-based rank.

    ``records`` holds ``(groups..., word, occurrences)``. The top-k runs per
    salted slice first, so one large group never lands in a single task.
    Output ``(groups..., word, cnt, frequency, rank)``.
    """
    counts = materialize(records.groupBy(*groups, "word").agg(F.sum(F.coalesce("occurrences", F.lit(0))).alias("cnt")), "grouped-counts")
    # The totals, a row per group, are sent to the counts, which stay where they are.
    totals = materialize(counts.groupBy(*groups).agg(F.sum("cnt").alias("total")), "group-totals")
    totals = broadcast_if_bounded(totals, totals.count())
    banded = (
        count_band(counts, min_count, max_count)
        .join(totals, list(groups))
        .where(F.col("total") != 0)
        .withColumn("frequency", F.col("cnt").cast("double") / F.col("total").cast("double"))
    )
    ranked = top_k_per_group(banded, groups, vocab_order(), max_words, key="word")
    return ranked.select(*groups, "word", "cnt", "frequency", "rank")


def grouped_pmi_cells(pairs: DataFrame, vocabs: DataFrame, groups: Sequence[str], vocab_rows: int | None = None) -> DataFrame:
    """Cells ``(groups..., i, j, value)`` of each group's symmetric PMI matrix in one pass.

    ``pairs`` is ``(groups..., w1, w2, occurrences)``; ``vocabs`` holds each
    group's ``(groups..., word, frequency, rank)``. Pairs are encoded against
    their own group's vocabulary, counted per ``(group, r1, r2)``, divided by
    the group's own total of in-vocabulary pairs, kept when ``cnt > 0``,
    scored by PMI and mirrored, exactly as the single-corpus job does.
    """
    keys = list(groups)

    def side(suffix: str) -> DataFrame:
        v = vocabs.select(
            *keys, F.col("word").alias(f"w{suffix}"), F.col("rank").alias(f"r{suffix}"),
            F.col("frequency").alias(f"p{suffix}"),
        )
        return broadcast_if_bounded(v, vocab_rows)

    encoded = pairs.join(side("1"), [*keys, "w1"]).join(side("2"), [*keys, "w2"])
    counts = encoded.groupBy(*keys, "r1", "r2", "p1", "p2").agg(
        F.sum(F.coalesce("occurrences", F.lit(0))).alias("cnt")
    )
    totals = counts.groupBy(*keys).agg(F.sum("cnt").alias("total"))
    scored = (
        counts.join(totals, keys)
        .where((F.col("cnt") > 0) & (F.col("total") != 0))
        .select(
            *keys, "r1", "r2",
            F.ln(F.col("cnt").cast("double") / F.col("total").cast("double") / F.col("p1") / F.col("p2")).alias("v"),
        )
    )
    mirrored = scored.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("r1").alias("i"), F.col("r2").alias("j"), F.col("v").alias("value")),
                F.struct(F.col("r2").alias("i"), F.col("r1").alias("j"), F.col("v").alias("value")),
            )
        ),
    )
    return mirrored.groupBy(*keys, "i", "j").agg(F.sum("value").alias("value"))
