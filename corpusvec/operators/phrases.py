"""Phrases: neighbouring words that stand together far more often than chance, joined into one token."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.operators.sizing import materialize

ROUNDS = 3
#: A phrase has more than one in so many of all tokens, which also bounds the number of phrases, and is so many times as frequent as chance.
ONE_IN, TIMES_CHANCE = 100_000, 10


def token_counts(lists: DataFrame) -> DataFrame:
    """``(word, cnt)``: the summed weight of each token of ``(tokens, occurrences)``."""
    return lists.select(F.explode("tokens").alias("word"), "occurrences").groupBy("word").agg(F.sum("occurrences").alias("cnt"))


def find_phrases(lists: DataFrame) -> DataFrame:
    """``(a, b)``: tokens of which the second follows the first often enough to be a phrase."""
    counts = materialize(token_counts(lists), "token-counts")
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    total = counts.agg(F.sum("cnt")).scalar()
    follow = F.transform(F.sequence(F.lit(1), F.size("tokens") - 1), lambda i: F.struct(F.get("tokens", i - 1).alias("a"), F.get("tokens", i).alias("b")))
    pairs = lists.where(F.size("tokens") > 1).select(F.explode(follow).alias("p"), "occurrences")
    pairs = pairs.groupBy("p.a", "p.b").agg(F.sum("occurrences").alias("n")).withColumn("total", total).where(F.col("n") * ONE_IN > F.col("total"))
    first, second = (counts.select(F.col("word").alias(x), F.col("cnt").alias(f"n_{x}")) for x in ("a", "b"))
    known = pairs.join(first, "a").join(second, "b")
    return known.where(wide("n") * wide("total") > wide("n_a") * wide("n_b") * TIMES_CHANCE).select("a", "b")


def join_phrases(lists: DataFrame, phrases: set[tuple[str, str]]) -> DataFrame:
    """Turn neighbours that form a phrase into one token ``a_b``, from the left; a joined token is not joined again."""

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for tokens in batch.column(0).to_pylist():
                i, new = 0, []
                while i < len(tokens):
                    pair = tuple(tokens[i : i + 2])
                    new.append("_".join(pair) if pair in phrases else tokens[i])
                    i += 2 if pair in phrases else 1
                out.append(new)
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.string())), batch.column(1)], ["tokens", "occurrences"])

    return lists.select("tokens", "occurrences").mapInArrow(joined, "tokens array<string>, occurrences bigint")


def with_phrases(lists: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(tokens, occurrences)`` after ``rounds`` of finding and joining phrases; each round can lengthen those before.

    Fewer than :data:`ONE_IN` phrases can pass the frequency limit of a round
    where no count is negative, so they are sent to the tasks as a set.
    """
    lists = materialize(lists, "token-lists")
    for _ in range(rounds):
        found = {(r.a, r.b) for r in find_phrases(lists).collect()}
        if not found:
            break
        lists = materialize(join_phrases(lists, found), "token-lists")
    return lists
