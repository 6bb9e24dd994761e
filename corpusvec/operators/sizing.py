"""Size-checked broadcasting and distributed ranking helpers.

A side is broadcast only behind a proven bound on its row count (a configured
cap such as ``max_words``, or a measured count). Beyond the bound the join is
left to the planner, and AQE converts it to a broadcast only when the measured
shuffle output is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a small side (a vocabulary, a word list) that may be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

#: Above this many rows, ranks are assigned by a distributed sort instead of a
#: single-task window.
LOCAL_RANK_LIMIT = 1_000_000


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder and read it back.

    For aggregated intermediates used more than once (a vocabulary, pair
    counts, word counts feeding both a total and a band): every later use
    reads the table instead of rescanning the count tables, a lost executor
    does not force a recomputation from the source, and the read-back carries
    exact size statistics for the planner's broadcast decisions. One write job,
    where an eager ``checkpoint()`` would run the plan twice.
    """
    from corpusvec.session import work_folder

    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_bounded(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a proven upper bound on rows) is small enough."""
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank", row_bound: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free ``bigint`` position of each row in ``order``.

    ``order`` must be a total order (unique keys) so the result is
    deterministic. When ``row_bound`` proves the input small, one window over it
    is cheapest. Otherwise rows are range-partitioned and sorted (no hot key,
    because the sort keys are unique), positions within each partition come from
    ``monotonically_increasing_id``, the per-partition row counts (one row per
    partition) give offsets, and a materialized table pins the sorted layout so the two
    uses of it agree.
    """
    if row_bound is not None and row_bound <= LOCAL_RANK_LIMIT:
        w = Window.orderBy(*order)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    ordered = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    key: str,
    rank_name: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 0.

    ``order`` must be total within a group. A group may hold a large share of
    all rows, so a first round keeps the top ``k`` inside each
    ``(group, hash(key) % salt_buckets)`` slice in parallel; the final window per
    group then sees at most ``salt_buckets * k`` rows.
    """
    salt = F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets))
    sliced = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = (
        df.withColumn("_salt", salt)
        .withColumn("_r", F.row_number().over(sliced))
        .where(F.col("_r") <= k)
        .drop("_r", "_salt")
    )
    final = Window.partitionBy(*groups).orderBy(*order)
    return (
        pre.withColumn(rank_name, (F.row_number().over(final) - 1).cast("bigint"))
        .where(F.col(rank_name) < k)
    )
