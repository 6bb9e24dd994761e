"""Restart and idempotence of the writing jobs: ingest, incremental counts, streams, merges."""

import os

from pyspark.sql import functions as F

from conftest import ngram_df
from corpusvec.operators.deliveries import replaced_files, shard_redelivery_merge
from corpusvec.operators.frequency import apply_predicate, unigram_records, weighted_count
from corpusvec.plans.incremental import count_new_files, current_word_counts
from corpusvec.plans.ingest import ingest_deliveries
from corpusvec.plans.merge import merge_deliveries, read_merged
from corpusvec.sources import tables as T
from corpusvec.sources.stopwords import stopwords_for


def _rows(df):
    return sorted(df.collect(), key=repr)


def _sw(spark, folder):
    return stopwords_for(T.stopword_lines(spark, folder), "project_custom")


def _land(spark, table, folder, out, parts):
    """Write a table as several Parquet files, one group of deliveries per file."""
    df = T.read_table(spark, folder, table)
    ids = sorted(r.file_id for r in df.select("file_id").distinct().collect())
    for k in range(parts):
        chunk = ids[k::parts]
        df.where(F.col("file_id").isin(chunk)).coalesce(1).write.parquet(os.path.join(out, f"part{k}"))
    return [os.path.join(out, f"part{k}") for k in range(parts)]


def test_incremental_counts_resume(spark, small, scratch):
    rows, manifest, sw = T.onegram_rows(spark, small), T.ngram_files(spark, small), _sw(spark, small)
    root = os.path.join(scratch, "inc")
    assert count_new_files(rows, manifest, sw, "year > 1990", root, 1) == 1
    first = current_word_counts(spark, manifest, root).count()
    while count_new_files(rows, manifest, sw, "year > 1990", root, 1):
        pass
    assert count_new_files(rows, manifest, sw, "year > 1990", root, 1) == 0
    full = current_word_counts(spark, manifest, root)
    assert full.count() >= first
    recent = unigram_records(apply_predicate(rows, "year > 1990"), sw, keep=["file_id"]).join(replaced_files(manifest), "file_id", "left_anti")
    want = {r.word: r.cnt for r in weighted_count(recent, ["word"]).collect()}
    assert {r.word: r.cnt for r in full.collect()} == want
    per_file = spark.read.parquet(f"{root}/counts").where(F.col("word").isNull())
    assert per_file.count() == per_file.select("file_id").distinct().count()


def test_counts_without_a_run_record_are_taken_again(spark, small, scratch):
    rows, manifest, sw = T.onegram_rows(spark, small), T.ngram_files(spark, small), _sw(spark, small)
    whole, torn = os.path.join(scratch, "whole"), os.path.join(scratch, "torn")
    files = count_new_files(rows, manifest, sw, "year > 1990", whole)
    # A run that died after writing its markers, before the rest and its record.
    markers = spark.read.parquet(f"{whole}/counts").where("word is null")
    markers.write.partitionBy("run").parquet(f"{torn}/counts")
    assert current_word_counts(spark, manifest, torn).count() == 0
    assert count_new_files(rows, manifest, sw, "year > 1990", torn) == files
    assert _rows(current_word_counts(spark, manifest, torn)) == _rows(current_word_counts(spark, manifest, whole))


def test_merge_is_idempotent_and_order_free(spark, small):
    rows, manifest = T.fivegram_rows(spark, small), T.ngram_files(spark, small)
    once = shard_redelivery_merge(rows, manifest)
    twice = shard_redelivery_merge(once.drop("corpus", "shard"), manifest)
    assert _rows(once) == _rows(twice)
    shuffled = shard_redelivery_merge(rows.repartition(7), manifest.orderBy(F.desc("delivered_at")))
    assert _rows(once) == _rows(shuffled)


def test_stored_table_replaces_redelivered_shards_in_one_commit(spark, scratch):
    rows = ngram_df(spark, [("old", 2000, 1, 1, 1, 1), ("kept", 2000, 1, 1, 1, 2), ("unlisted", 2000, 1, 1, 1, 9)])
    later = ngram_df(spark, [("new", 2000, 1, 1, 1, 3), ("new", 2000, 1, 1, 1, 3)])
    files = [(1, "c", "s1", None), (2, "c", "s2", None), (3, "c", "s1", 1)]
    schema = "file_id bigint, corpus string, shard string, supersedes bigint"
    words = lambda: sorted((r.ngram, r.shard) for r in read_merged(spark, scratch).collect())
    assert merge_deliveries(rows, spark.createDataFrame(files[:2], schema), scratch)
    first = [("kept", "s2"), ("old", "s1"), ("unlisted", None)]
    assert words() == first
    # Rows of a merge that died before its log entry stay invisible.
    later.withColumn("batch", F.lit("dead")).write.mode("append").partitionBy("batch").parquet(f"{scratch}/rows")
    assert words() == first
    everything = rows.unionAll(later), spark.createDataFrame(files, schema)
    assert merge_deliveries(*everything, scratch)
    second = [("kept", "s2"), ("new", "s1"), ("new", "s1"), ("unlisted", None)]
    assert sorted(words(), key=str) == sorted(second, key=str)
    assert not merge_deliveries(*everything, scratch) and len(words()) == 4


def test_rows_of_a_file_listed_earlier_appear_once_they_arrive(spark, scratch):
    manifest = spark.createDataFrame([(1, "eng", "a", None), (2, "eng", "b", None), (3, "eng", "a", 1)], "file_id bigint, corpus string, shard string, supersedes bigint")
    rows = ngram_df(spark, [(word, 2000, 5, 1, 1, i) for i, word in enumerate(["old", "late", "new", "unlisted"], 1)])
    words = lambda: sorted((r.ngram, r.shard) for r in read_merged(spark, scratch).collect())
    assert merge_deliveries(rows.where("file_id = 1"), manifest.where("file_id < 3"), scratch)
    assert words() == [("old", "a")]
    assert merge_deliveries(rows.where("file_id in (1, 2, 4)"), manifest, scratch)
    assert words() == [("late", "b"), ("unlisted", None)]
    listed = manifest.unionAll(spark.createDataFrame([(4, "eng", "d", None)], manifest.schema))
    assert merge_deliveries(rows, listed, scratch)
    assert words() == [("late", "b"), ("new", "a"), ("unlisted", "d")]
    assert not merge_deliveries(rows, listed, scratch)


def test_an_ingest_appears_in_the_log_as_one_file(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/tsv_lines.parquet").repartition(5)
    ingest_deliveries(lines, spark.read.parquet(f"{small}/ngram_files.parquet"), scratch)
    assert len([f for f in os.listdir(f"{scratch}/ingested_files") if f.startswith("part-")]) == 1
