"""The vocabulary store: one Parquet table ``(word, cnt, frequency, rank)``.

The vector job looks words up by word (for pair encoding) and by rank (to
label matrix rows); both are broadcast joins against this table, so no
key-value store is needed on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOCAB_COLUMNS = ["word", "cnt", "frequency", "rank"]


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Write the vocabulary as Parquet to a new folder; an existing one is refused.

    Valid for any size, including an empty vocabulary (the schema is kept).
    """
    vocab.select(*VOCAB_COLUMNS).write.mode("errorifexists").parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Open a stored vocabulary read-only; a location without one fails."""
    df = spark.read.parquet(path)
    missing = [c for c in ("word", "frequency", "rank") if c not in df.columns]
    if missing:
        raise ValueError(f"{path} holds no vocabulary (missing columns {missing})")
    return df
