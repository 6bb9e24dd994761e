"""Incremental per-word 1-gram counts that stay current as shard files arrive.

Each run counts the files not yet counted, oldest delivery first, and writes
their per-file word counts plus one marker row per file into a new ``run=``
partition. A record of the run, written last as one file, is the commit: only
recorded runs are read, so the counts of a run that died half way never show,
and its files are taken again. Counts of a replaced file are withdrawn when the
stored state is read, whatever the delivery times.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from corpusvec.operators.deliveries import replaced_files
from corpusvec.operators.frequency import apply_predicate, unigram_records


#: Files that a run counts unless told otherwise.
FILES_PER_RUN = 1_000


def _stored(spark: SparkSession, root: str) -> DataFrame | None:
    """Counts of the recorded runs; None before the first."""
    try:
        runs = spark.read.schema("run string").parquet(f"{root}/runs")
    except AnalysisException:
        return None
    counts = spark.read.schema("file_id bigint, word string, cnt bigint, run string").parquet(f"{root}/counts")
    return counts.join(runs, "run", "left_semi").drop("run")


def count_new_files(
    rows: DataFrame, manifest: DataFrame, stopwords: DataFrame, where: str, root: str, max_files: int = FILES_PER_RUN
) -> int:
    """One run: count up to ``max_files`` uncounted files in delivery order; returns how many were counted.

    Only the rows of files not yet counted are read. A listed file without
    rows has not been loaded yet and stays for a later run.
    """
    spark = rows.sparkSession
    stored = _stored(spark, root)
    new = manifest.where("n = 1").select("file_id", "delivered_at")
    if stored is not None:
        new = new.join(stored.select("file_id").distinct(), "file_id", "left_anti")
    loaded = rows.select("file_id").join(new, "file_id", "left_semi").distinct()
    files = [r.file_id for r in new.join(loaded, "file_id", "left_semi").orderBy("delivered_at", "file_id").limit(max_files).collect()]
    if not files:
        return 0
    # The ids stand in the filter itself, so that the scan skips row groups of other files.
    records = unigram_records(apply_predicate(rows.where(F.col("file_id").isin(files)), where), stopwords, keep=["file_id"])
    counts = records.groupBy("file_id", "word").agg(F.sum(F.coalesce("occurrences", F.lit(0))).alias("cnt"))
    markers = spark.createDataFrame([(f, None, 0) for f in files], "file_id bigint, word string, cnt bigint")
    run = "r" + uuid.uuid4().hex
    counts.unionByName(markers).withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{root}/counts")
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{root}/runs")
    return len(files)


def current_word_counts(spark: SparkSession, manifest: DataFrame, root: str) -> DataFrame:
    """The stored state: ``(word, cnt, files)`` over counted files that are listed and not replaced."""
    stored = _stored(spark, root)
    if stored is None:
        return spark.createDataFrame([], "word string, cnt bigint, files bigint")
    live = stored.where(F.col("word").isNotNull()).join(manifest.select("file_id"), "file_id", "left_semi")
    live = live.join(replaced_files(manifest), "file_id", "left_anti")
    return live.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.countDistinct("file_id").alias("files"))
