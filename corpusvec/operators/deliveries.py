"""Delivery bookkeeping: redelivered shards, manifest reconciliation, redelivery diffs.

A delivery replaces an earlier one when its manifest row names the earlier
``file_id`` in ``supersedes``, whatever the delivery times say. The set of
replaced files is one small projection of the manifest; every merge is an
anti-join against it, so the result does not depend on the order in which
deliveries are merged, and merging again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.text import normalize_token
from corpusvec.operators.sizing import materialize


def replaced_files(manifest: DataFrame) -> DataFrame:
    """``(file_id)`` of every delivery that a later manifest row supersedes."""
    return manifest.where(F.col("supersedes").isNotNull()).select(F.col("supersedes").alias("file_id")).distinct()


def current_rows(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows whose file is not replaced (rows of files unknown to the manifest are kept)."""
    return rows.join(replaced_files(manifest), "file_id", "left_anti")


def shard_redelivery_merge(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Current rows with their file's ``corpus`` and ``shard`` (null for unknown files)."""
    files = manifest.select("file_id", "corpus", "shard")
    return current_rows(rows, manifest).join(files, "file_id", "left").select(
        "ngram", "year", "occurrences", "pages", "books", "file_id", "corpus", "shard"
    )


def rows_with_corpus(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows of files the manifest lists, with their ``corpus`` (unknown files dropped)."""
    return rows.join(manifest.select("file_id", "corpus"), "file_id", "inner")


def redelivery_diff(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """How each redelivered file differs from the file it replaces, by ``(ngram, year)`` key.

    Keys match null-safely. A key in both files is ``same`` if each combination
    of ``(occurrences, pages, books)`` stands in both equally often, else
    ``changed``; the rest are ``added`` or ``dropped``.
    """
    links = manifest.where(F.col("supersedes").isNotNull()).select(
        F.col("file_id").alias("new_file_id"), F.col("supersedes").alias("old_file_id")
    )
    involved = links.select(F.col("new_file_id").alias("file_id")).union(
        links.select(F.col("old_file_id").alias("file_id"))
    ).distinct()
    mine = rows.join(involved, "file_id", "left_semi")
    # One scan of the involved files: equal rows are counted, so no key gathers its rows in one place.
    value = ["ngram", "year", "occurrences", "pages", "books"]
    per_value = materialize(mine.groupBy("file_id", *value).agg(F.count("*").alias("n")), "redelivery")
    sizes = per_value.groupBy("file_id").agg(F.sum("n").alias("rows"))
    none = F.lit(0).cast("bigint")
    old = links.join(per_value.withColumnRenamed("file_id", "old_file_id"), "old_file_id")
    new = links.join(per_value.withColumnRenamed("file_id", "new_file_id"), "new_file_id")
    sides = old.select("new_file_id", *value, F.col("n").alias("o"), none.alias("n")).unionAll(new.select("new_file_id", *value, none, "n"))
    values = sides.groupBy("new_file_id", *value).agg(F.sum("o").alias("o"), F.sum("n").alias("n"))
    both = values.groupBy("new_file_id", "ngram", "year").agg(
        (F.sum("o") > 0).alias("in_old"), (F.sum("n") > 0).alias("in_new"), F.bool_and(F.col("o") == F.col("n")).alias("equal")
    )
    counts = both.groupBy("new_file_id").agg(
        F.count(F.when(F.col("in_old") & F.col("in_new") & F.col("equal"), 1)).alias("same"),
        F.count(F.when(F.col("in_old") & F.col("in_new") & ~F.col("equal"), 1)).alias("changed"),
        F.count(F.when(~F.col("in_old") & F.col("in_new"), 1)).alias("added"),
        F.count(F.when(F.col("in_old") & ~F.col("in_new"), 1)).alias("dropped"),
    )
    out = (
        links.join(counts, "new_file_id", "left")
        .join(sizes.select(F.col("file_id").alias("old_file_id"), F.col("rows").alias("old_rows")), "old_file_id", "left")
        .join(sizes.select(F.col("file_id").alias("new_file_id"), F.col("rows").alias("new_rows")), "new_file_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "new_file_id",
        "old_file_id",
        F.coalesce("old_rows", zero).alias("old_rows"),
        F.coalesce("new_rows", zero).alias("new_rows"),
        *[F.coalesce(c, zero).alias(c) for c in ["same", "changed", "added", "dropped"]],
    )


def manifest_reconcile(manifest: DataFrame, onegrams: DataFrame, fivegrams: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per file id seen in the manifest or any data table, with row counts and flags.

    ``replaced``: some manifest row supersedes it. ``misplaced``: rows sit in
    the table that does not match the manifest's ``n`` (null when unlisted).
    """
    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("file_id").agg(F.count(F.lit(1)).alias(name))

    listed = manifest.select("file_id", "n", F.lit(True).alias("in_manifest"))
    replaced = replaced_files(manifest).withColumn("replaced", F.lit(True))
    joined = (
        listed.join(per_file(onegrams, "onegram"), "file_id", "full_outer")
        .join(per_file(fivegrams, "fivegram"), "file_id", "full_outer")
        .join(per_file(lines, "lines"), "file_id", "full_outer")
        .join(replaced, "file_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    one = F.coalesce("onegram", zero)
    five = F.coalesce("fivegram", zero)
    in_manifest = F.coalesce("in_manifest", F.lit(False))
    misplaced = F.when(~in_manifest, F.lit(None).cast("boolean")).otherwise(
        ((F.col("n") == 5) & (one > 0)) | ((F.col("n") == 1) & (five > 0))
    )
    return joined.select(
        "file_id",
        in_manifest.alias("in_manifest"),
        F.col("n").cast("int").alias("n"),
        one.alias("onegram"),
        five.alias("fivegram"),
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("replaced", F.lit(False)).alias("replaced"),
        misplaced.alias("misplaced"),
    )


def corpus_year_totals(onegrams: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per ``(corpus, year)`` of the current 1-gram rows: rows, summed occurrences, distinct words."""
    rows = rows_with_corpus(current_rows(onegrams, manifest), manifest)
    return rows.groupBy("corpus", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.coalesce("occurrences", F.lit(0))), F.lit(0)).cast("bigint").alias("occurrences"),
        F.countDistinct(normalize_token("ngram")).alias("words"),
    )
