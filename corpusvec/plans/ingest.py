"""Restartable ingest of pending TSV deliveries into the typed n-gram tables.

Each run takes the files not yet ingested, writes their accepted rows (by
``n``) and their quarantined lines under a new batch id, and commits by
appending the batch's file ids to the ingest log last. Readers only trust
batches present in the log, so a run that dies half way leaves nothing
visible and its files are taken again by the next run; no file is loaded twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corpusvec.sources.tsv import accepted_lines, rejected_lines

ACCEPTED_COLUMNS = ["file_id", "line_no", "ngram", "year", "occurrences", "pages", "books", "n", "corpus"]


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/ingested_files")
    except AnalysisException:
        return None


def ingest_deliveries(lines: DataFrame, manifest: DataFrame, root: str) -> str | None:
    """Ingest every file of ``lines`` not yet in the log; returns the batch id, or None when nothing was new."""
    spark = lines.sparkSession
    log = _log(spark, root)
    pending = lines if log is None else lines.join(log.select("file_id"), "file_id", "left_anti")
    pending = pending.persist()
    try:
        files = pending.select("file_id").distinct()
        if files.limit(1).count() == 0:
            return None
        batch = "b" + uuid.uuid4().hex
        accepted = accepted_lines(pending, manifest).withColumn("batch", F.lit(batch))
        accepted.write.mode("append").partitionBy("n", "batch").parquet(f"{root}/ngrams")
        rejected_lines(pending).withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(
            f"{root}/rejects"
        )
        # One file, so that the whole batch appears at once.
        files.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(f"{root}/ingested_files")
        return batch
    finally:
        pending.unpersist()


def _committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    log = _log(spark, root)
    data = spark.read.parquet(f"{root}/{table}")
    if log is None:
        return data.limit(0)
    return data.join(F.broadcast(log.select("batch").distinct()), "batch", "left_semi")


def read_accepted(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows of committed batches, in the typed schema."""
    rows = _committed(spark, root, "ngrams")
    return rows.select(*[F.col(c).cast("int") if c in ("n", "year") else F.col(c) for c in ACCEPTED_COLUMNS])


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines of committed batches with their reason."""
    return _committed(spark, root, "rejects").select("file_id", "line_no", "line", "reason", "field")
