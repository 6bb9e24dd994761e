"""Skip-gram pairs of n-grams, their vocabulary encoding and ordered pair frequencies.

Each n-gram row expands to at most m(m-1)/2 ordered token pairs (10 for a
5-gram) inside one narrow stage; the vocabulary lookups are broadcast hash
joins (the vocabulary is capped by ``max_words``). Where only the counts of
pairs are wanted, whole batches of n-grams are encoded and summed by rank before
anything is shuffled (:func:`count_pairs`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.letters import plain_letters, word_finder
from corpusvec.functions.text import remove_stopwords, tokenize
from corpusvec.operators.frequency import apply_predicate, total_count
from corpusvec.operators.sizing import broadcast_if_bounded, materialize
from corpusvec.sources.stopwords import LITERAL_LIST_LIMIT, stopword_list


def ngram_tokens(ngrams: DataFrame, stopwords: DataFrame | None = None, literal_limit: int = LITERAL_LIST_LIMIT) -> DataFrame:
    """Distinct non-null ``ngram`` values with their tokens after stopword removal.

    ``tokens`` keeps order and repeats of the surviving tokens. With no
    ``stopwords`` it is the plain :func:`tokenize` result.
    """
    distinct = ngrams.select("ngram").where(F.col("ngram").isNotNull()).distinct()
    if stopwords is None:
        return distinct.select("ngram", tokenize("ngram").alias("tokens"))
    words = stopword_list(stopwords, literal_limit)
    if words is not None:
        return distinct.select("ngram", remove_stopwords(tokenize("ngram"), words).alias("tokens"))
    # A very large list: drop stopwords by joining exploded tokens, then rebuild the arrays in order.
    exploded = distinct.select("ngram", F.posexplode_outer(tokenize("ngram")).alias("pos", "word"))
    # Stopwords are marked, not dropped: an n-gram made of them alone keeps its row, with an empty array.
    marked = exploded.join(stopwords.select("word", F.lit(True).alias("_stop")).distinct(), "word", "left")
    kept = F.col("word").isNotNull() & F.col("_stop").isNull()
    rebuilt = marked.groupBy("ngram").agg(
        F.sort_array(F.collect_list(F.when(kept, F.struct("pos", "word")))).alias("_t")
    )
    return rebuilt.select("ngram", F.transform("_t", lambda s: s["word"]).alias("tokens"))


def ordered_pairs(tokens: DataFrame, carried: list[str], distance: bool = False) -> DataFrame:
    """``(w1, w2, carried...)`` for every ``i < j`` of the ``_t`` token array, with ``distance = j - i`` on request.

    Two chained position generators and a ``j > i`` filter: generators stay in
    generated code, which is cheaper than building the pair structs with
    nested array lambdas.
    """
    first = tokens.select(F.posexplode("_t").alias("_i", "w1"), "_t", *carried)
    second = first.select("_i", "w1", F.posexplode("_t").alias("_j", "w2"), *carried)
    steps = [(F.col("_j") - F.col("_i")).alias("distance")] if distance else []
    return second.where(F.col("_j") > F.col("_i")).select("w1", "w2", *carried, *steps)


def skipgram_records(
    ngrams: DataFrame, stopwords: DataFrame | None = None, keep: tuple[str, ...] = (), literal_limit: int = LITERAL_LIST_LIMIT
) -> DataFrame:
    """``(w1, w2, year, occurrences, keep...)``: every ordered pair ``i < j`` of each row's tokens.

    Tokens are normalised and stopwords removed first; the row's weight, year
    and any ``keep`` columns ride along unchanged, so the output is a multiset
    with one row per pair occurrence. Fewer than two tokens give nothing.
    """
    rows = ngrams.where(F.col("ngram").isNotNull())
    carried = ["year", "occurrences", *keep]
    words = stopword_list(stopwords, literal_limit) if stopwords is not None else []
    if words is not None:
        tokens = rows.select(remove_stopwords(tokenize("ngram"), words).alias("_t"), *carried)
        return ordered_pairs(tokens, carried)
    # Pairs among non-stopword tokens are exactly the pairs whose two words are not stopwords.
    tokens = rows.select(tokenize("ngram").alias("_t"), *carried)
    pairs = ordered_pairs(tokens, carried)
    stop = stopwords.select("word").distinct()
    pairs = pairs.join(stop.withColumnRenamed("word", "w1"), "w1", "left_anti")
    return pairs.join(stop.withColumnRenamed("word", "w2"), "w2", "left_anti").select("w1", "w2", *carried)


def _vocab_side(vocab: DataFrame, suffix: str, vocab_bound: int | None) -> DataFrame:
    side = vocab.select(
        F.col("word").alias(f"w{suffix}"), F.col("rank").alias(f"r{suffix}"), F.col("frequency").alias(f"p{suffix}")
    )
    return broadcast_if_bounded(side, vocab_bound)


def pair_vocab_encode(pairs: DataFrame, vocab: DataFrame, vocab_bound: int | None = None) -> DataFrame:
    """Replace both words of each pair with their vocabulary ``(rank, frequency)``.

    Inner joins: a pair with either word outside the vocabulary is dropped.
    Output ``(w1, w2, r1, r2, p1, p2, occurrences)`` with the row's full weight.
    """
    return (
        pairs.join(_vocab_side(vocab, "1", vocab_bound), "w1")
        .join(_vocab_side(vocab, "2", vocab_bound), "w2")
        .select("w1", "w2", "r1", "r2", "p1", "p2", "occurrences")
    )


def pair_counts(encoded: DataFrame) -> DataFrame:
    """Sum the weights per ordered rank pair: ``(r1, r2, cnt)``; null weights count 0."""
    return encoded.groupBy("r1", "r2").agg(F.sum(F.coalesce(F.col("occurrences"), F.lit(0))).alias("cnt"))


#: Pairs that a task gathers before it sums them up.
PAIRS_AT_ONCE = 4_000_000


def _sums_of_pairs(codes: list[np.ndarray], weights: list[np.ndarray], width: int) -> pa.RecordBatch:
    code, weight = np.concatenate(codes), np.concatenate(weights)
    # Sums that 64 bits may not hold are left to Spark, which reports an overflow.
    if np.abs(weight.astype(float)).sum() < 2.0**62:
        if width * width <= PAIRS_AT_ONCE:
            table = np.zeros(width * width, "int64")
            np.add.at(table, code, weight)
            code = np.flatnonzero(np.bincount(code))
            weight = table[code]
        else:
            sums = pa.table({"code": code, "cnt": weight}).group_by("code", use_threads=False).aggregate([("cnt", "sum")])
            code, weight = sums["code"].to_numpy(), sums["cnt_sum"].to_numpy()
    return pa.RecordBatch.from_arrays([pa.array(code // width), pa.array(code % width), pa.array(weight)], ["r1", "r2", "cnt"])


def count_pairs(ngrams: DataFrame, ranks: dict[str, int], column: str = "ngram") -> DataFrame:
    """``(r1, r2, cnt)``: the summed ``occurrences`` of every ordered pair ``i < j`` of tokens that have a rank.

    ``column`` holds n-grams as text, cut and normalised as :func:`tokenize`
    does, or arrays of finished tokens. Tokens without a rank are passed over,
    which drops exactly the pairs that they are part of.
    """
    width = max(ranks.values(), default=0) + 1
    is_text = ngrams.schema[column].dataType.typeName() == "string"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_of = word_finder(ranks)
        codes, weights, held = [], [], 0
        for batch in batches:
            lists = pc.split_pattern(plain_letters(batch.column(0)), " ") if is_text else batch.column(0)
            found = rank_of(pc.list_flatten(lists))
            row = pc.list_parent_indices(lists).to_numpy()[found >= 0]
            found = found[found >= 0]
            weight = batch.column(1).fill_null(0).to_numpy(zero_copy_only=False)
            first, step = np.arange(len(row)), 1
            while len(first := first[first + step < len(row)]):
                first = first[row[first] == row[first + step]]
                codes.append(found[first] * width + found[first + step])
                weights.append(weight[row[first]])
                held, step = held + len(first), step + 1
            if held >= PAIRS_AT_ONCE:
                yield _sums_of_pairs(codes, weights, width)
                codes, weights, held = [], [], 0
        if held:
            yield _sums_of_pairs(codes, weights, width)

    rows = ngrams.where(F.col(column).isNotNull()).select(column, F.col("occurrences").cast("bigint"))
    parts = rows.mapInArrow(count, "r1 bigint, r2 bigint, cnt bigint")
    return parts.groupBy("r1", "r2").agg(F.sum("cnt").alias("cnt"))


def vocabulary_ranks(vocab: DataFrame, vocab_bound: int | None, limit: int = LITERAL_LIST_LIMIT) -> dict[str, int] | None:
    """The rank of each word, or None where the vocabulary is not known to be small or names a word or rank twice."""
    if vocab_bound is None or vocab_bound > limit:
        return None
    rows = vocab.where("word is not null and rank is not null").select("word", "rank").collect()
    ranks = {r["word"]: r["rank"] for r in rows}
    return ranks if len(rows) == len(ranks) == len(set(ranks.values())) else None


def label_pairs(counts: DataFrame, vocab: DataFrame, vocab_bound: int | None = None) -> DataFrame:
    """Attach ``w1, w2, p1, p2`` to rank pairs, by broadcast lookups on the ranks."""
    return counts.join(_vocab_side(vocab, "1", vocab_bound), "r1").join(_vocab_side(vocab, "2", vocab_bound), "r2")


def pair_frequencies_from_counts(counts: DataFrame, vocab: DataFrame, vocab_bound: int | None = None) -> DataFrame:
    """``p(x, y) = cnt / T`` with T the sum over all in-vocabulary pairs, then ``cnt > 0``.

    The counts (at most V^2 rows) are materialized once for the total and the filter.
    """
    counts = materialize(counts)
    t = total_count(counts).select("total").scalar()
    kept = counts.where((F.col("cnt") > 0) & (t != 0)).withColumn(
        "frequency", F.col("cnt").cast("double") / t.cast("double")
    )
    return label_pairs(kept, vocab, vocab_bound).select("w1", "w2", "r1", "r2", "p1", "p2", "cnt", "frequency")


def pair_frequencies(
    ngrams: DataFrame,
    vocab: DataFrame,
    stopwords: DataFrame | None = None,
    where: str | None = None,
    vocab_bound: int | None = None,
) -> DataFrame:
    """Ordered pair probabilities among in-vocabulary skip-gram pairs.

    predicate -> skip-gram records -> vocabulary encoding -> counts by rank ->
    total over the kept pairs -> ``cnt > 0`` -> frequency. ``(x, y)`` and
    ``(y, x)`` stay separate. With a small vocabulary and stopword list, the
    first steps are one pass over batches of n-grams.
    """
    rows = apply_predicate(ngrams, where)
    ranks = vocabulary_ranks(vocab, vocab_bound)
    stop = stopword_list(stopwords) if stopwords is not None else []
    if ranks is None or stop is None:
        counts = pair_counts(pair_vocab_encode(skipgram_records(rows, stopwords), vocab, vocab_bound))
    else:
        counts = count_pairs(rows, {w: r for w, r in ranks.items() if w not in set(stop)})
    return pair_frequencies_from_counts(counts, vocab, vocab_bound)


def near_pair_frequencies(
    ngrams: DataFrame,
    vocab: DataFrame,
    stopwords: DataFrame | None = None,
    where: str | None = None,
    vocab_bound: int | None = None,
    reach: int = 2,
    literal_limit: int = LITERAL_LIST_LIMIT,
) -> DataFrame:
    """Pair frequencies over all distances beside those of near pairs, in one pass over the n-grams.

    ``(w1, w2, cnt, frequency, near_cnt, near_frequency)``. ``cnt`` and
    ``frequency`` are those of :func:`pair_frequencies`. ``near_cnt`` sums
    ``occurrences / distance`` over pairs at most ``reach`` tokens apart, where
    stopwords do not count as tokens and words outside the vocabulary do. A
    count that is not above 0 is null, as is its frequency; pairs with neither
    count are dropped.
    """
    rows = apply_predicate(ngrams, where).where(F.col("ngram").isNotNull())
    words = stopword_list(stopwords, literal_limit) if stopwords is not None else []
    if words is not None:
        tokens = rows.select(remove_stopwords(tokenize("ngram"), words).alias("_t"), "occurrences")
    else:
        tokens = rows.join(ngram_tokens(rows, stopwords, literal_limit), "ngram").select(F.col("tokens").alias("_t"), "occurrences")
    pairs = ordered_pairs(tokens, ["occurrences"], distance=True)
    known = pairs.join(_vocab_side(vocab, "1", vocab_bound), "w1").join(_vocab_side(vocab, "2", vocab_bound), "w2")
    weight = F.coalesce(F.col("occurrences"), F.lit(0))
    counts = materialize(
        known.groupBy("w1", "w2").agg(
            F.sum(weight).alias("cnt"), F.sum(F.when(F.col("distance") <= reach, weight / F.col("distance"))).alias("near_cnt")
        )
    )
    total, near_total = (counts.agg(F.sum(c)).scalar() for c in ("cnt", "near_cnt"))
    counted = counts.withColumns({"total": total, "near_total": near_total})
    has_all = (F.col("cnt") > 0) & (F.col("total") != 0)
    has_near = (F.col("near_cnt") > 0) & (F.col("near_total") != 0)
    return counted.where(has_all | has_near).select(
        "w1", "w2",
        F.when(has_all, F.col("cnt")).alias("cnt"), F.when(has_all, F.col("cnt") / F.col("total")).alias("frequency"),
        F.when(has_near, F.col("near_cnt")).alias("near_cnt"),
        F.when(has_near, F.col("near_cnt") / F.col("near_total")).alias("near_frequency"),
    )
