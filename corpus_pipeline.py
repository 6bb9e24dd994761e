"""From raw documents to token ids: the steps that prepare a corpus for training.

Each stage takes what the one before kept. All but the last return the columns
of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.llm import byte_bpe, credentials, decontamination, language_id, near_copies
from corpusvec.llm.queries import vocabulary_path
from corpusvec.session import work_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """``(key, doc_id, text, whole)``: each row with a key of its id and text, as ids may be missing or shared by unrelated texts."""
    return docs.select(F.xxhash64("doc_id", F.lit("text"), "text").alias("key"), "doc_id", "text", F.struct(*[docs[c] for c in docs.columns]).alias("whole"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    The model is fitted on the labelled documents themselves. Without any
    labelled document no language is known and none is dropped.
    """
    model = language_id.fit_filter(docs)
    if not model.languages:
        return docs
    rows = _keyed(docs)
    languages = language_id.identify_language(rows, model, "key")
    unknown = languages.where(languages["lang_pred"] == language_id.UNDETERMINED).select(F.col("doc_id").alias("key")).distinct()
    return rows.join(unknown, "key", "left_anti").select("whole.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by fingerprints that differ in at most 3 bits, keep the one with the smallest id.

    Rows without an id come last. Rows that only share an id are not linked, so each of them stays.
    """
    rows = _keyed(docs)
    groups = near_copies.near_copy_groups(rows, "key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    named = rows.select("key", "doc_id").join(groups, "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    return rows.join(first.select("key"), "key", "left_semi").dropDuplicates(["key"]).select("whole.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Items of a few words, such as a yes or no, stand in clean documents too and drop none.
    Null and empty texts stay, and each of several equal rows is judged alike.
    """
    rows = _keyed(docs)
    leaks = decontamination.find_leaks(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    leaks = leaks.where((F.col("end_word") - F.col("start_word") >= decontamination.LEAST_WORDS) | (F.col("edits") > 0))
    return rows.join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("whole.*")


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document; credentials that are not widely copied examples give way to a mark."""
    return credentials.redact_live_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each document."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
