"""Data-quality reports over the count tables, run before any job trusts them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.text import normalize_token
from corpusvec.sources.tables import NGRAM_COLUMNS


def ngram_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per ``(source, file_id)``: rows with missing values or broken count relations.

    A comparison with a null side counts as not broken. One aggregation per
    table with map-side partial sums.
    """
    def count_if(cond):
        return F.count(F.when(cond, 1))

    parts = []
    for source, df in tables.items():
        occ, pages, books = F.col("occurrences"), F.col("pages"), F.col("books")
        parts.append(
            df.groupBy("file_id").agg(
                F.count(F.lit(1)).alias("rows"),
                count_if(F.col("ngram").isNull()).alias("null_ngram"),
                count_if(F.col("ngram").isNotNull() & normalize_token("ngram").isNull()).alias("empty_word"),
                count_if(F.col("year").isNull()).alias("null_year"),
                count_if(occ.isNull()).alias("null_occurrences"),
                count_if(occ <= 0).alias("nonpositive_occurrences"),
                count_if(pages > occ).alias("pages_over_occurrences"),
                count_if(books > pages).alias("books_over_pages"),
            ).select(F.lit(source).alias("source"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (null equals null) with at least two members, and their size."""
    cols = [*NGRAM_COLUMNS, "file_id"]
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def normalization_collisions(rows: DataFrame) -> DataFrame:
    """Words reached from two or more distinct raw spellings, with their combined weight.

    ``top_spelling`` is the raw value with the largest summed occurrences, ties
    to the smallest value. Two aggregations: per (word, spelling), then per word
    over distinct spellings only.
    """
    spelled = (
        rows.where(F.col("ngram").isNotNull())
        .select(normalize_token("ngram").alias("word"), F.col("ngram").alias("raw"), "occurrences")
        .where(F.col("word").isNotNull())
        .groupBy("word", "raw")
        .agg(F.sum(F.coalesce("occurrences", F.lit(0))).alias("w"))
    )
    return (
        spelled.groupBy("word")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("w").alias("cnt"),
            F.min(F.struct((-F.col("w")).alias("nw"), F.col("raw"))).alias("top"),
        )
        .where(F.col("spellings") >= 2)
        .select("word", "spellings", "cnt", F.col("top.raw").alias("top_spelling"))
    )
