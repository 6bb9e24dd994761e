"""A stored count table in which redelivered shards replace the rows of earlier files.

Rows are appended in batches. A batch counts once the log names it: the log
gets one file per merge, written last, with the files of the batch and what
they replace. A file that is listed before its rows arrive is logged for what it
replaces, and again once it has rows. So new rows appear and replaced ones vanish in the same commit, a
merge that died leaves nothing visible, and stored rows are never rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.operators.deliveries import shard_redelivery_merge
from corpusvec.operators.sizing import materialize

MANIFEST_COLUMNS = ["file_id", "corpus", "shard", "supersedes"]


def _log(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/files")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_deliveries(rows: DataFrame, manifest: DataFrame, root: str) -> bool:
    """Merge what the table at ``root`` does not have yet: rows of new files and new entries of the manifest; false if there is none."""
    log = _log(rows.sparkSession, root)
    loaded = rows.select("file_id").distinct().withColumn("loaded", F.lit(True))
    files = manifest.select(*MANIFEST_COLUMNS, F.lit(True).alias("listed")).join(loaded, "file_id", "full")
    files = files.fillna(False, ["listed", "loaded"])
    if log is not None:
        known = log.groupBy("file_id").agg(F.max("listed").alias("was_listed"), F.max("loaded").alias("was_loaded"))
        files = files.join(known, "file_id", "left").fillna(False, ["was_listed", "was_loaded"])
        files = files.where("(listed and not was_listed) or (loaded and not was_loaded)")
        files = files.withColumn("loaded", F.expr("loaded and not was_loaded")).drop("was_listed", "was_loaded")
    files = materialize(files, "merged-files")
    if files.isEmpty():
        return False
    batch = uuid.uuid4().hex
    new = rows.join(files.where("loaded").select("file_id"), "file_id", "left_semi")
    new.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch").parquet(f"{root}/rows")
    files.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return True


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The table's current rows with the ``corpus`` and ``shard`` of their file."""
    log = spark.read.parquet(f"{root}/files")
    batches = F.broadcast(log.where("loaded").select("batch").distinct())
    committed = spark.read.parquet(f"{root}/rows").join(batches, "batch", "left_semi")
    files = log.groupBy("file_id").agg(*[F.max(c).alias(c) for c in MANIFEST_COLUMNS[1:]])
    return shard_redelivery_merge(committed, files)
