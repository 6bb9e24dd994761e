"""The count tables and their schemas.

A corpus folder holds one Parquet table per name: ``onegram_rows`` and
``fivegram_rows`` (n-gram counts per year with the delivery ``file_id``),
``ngram_files`` (the delivery manifest), ``tsv_lines`` (raw lines of deliveries
not yet loaded), ``stopword_lines`` and ``run_configs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The five-column n-gram schema of a delivered count file.
NGRAM_SCHEMA = "ngram string, year int, occurrences bigint, pages bigint, books bigint"
NGRAM_COLUMNS = ["ngram", "year", "occurrences", "pages", "books"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a corpus folder (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def onegram_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "onegram_rows")


def fivegram_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fivegram_rows")


def ngram_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ngram_files")


def tsv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tsv_lines")


def stopword_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopword_lines")


def run_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_configs")


def range_configs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "range_configs")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
