"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.llm import byte_bpe, credentials, decontamination, language_id, near_copies, ngram_overlap, page_text, personal_data, piece_counts, repeated_text, vector_search


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path() -> str:
    """The rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data_by_document(_table(spark, folder, "documents"))


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    return credentials.credentials_by_document(_table(spark, folder, "documents"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def visible_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    return page_text.extract_page_text(_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of the ids and of the bytes they decode to."""
    pieces = byte_bpe.read_ranks(vocabulary_path())
    encoded = byte_bpe.encode_documents(_table(spark, folder, "documents"), pieces)
    return byte_bpe.decode_documents(encoded, pieces).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), byte_bpe.ids_digest(F.col("ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a model that is fitted on two thirds of the documents; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents")
    model = language_id.fit_filter(docs.where(~language_id.held_out(docs["doc_id"])))
    return language_id.identify_language(docs, model).select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def piece_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    return piece_counts.count_pieces(_table(spark, folder, "documents"), byte_bpe.read_ranks(vocabulary_path()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best answers to every fiftieth vector, from all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.top_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once every passage that stands in two places is gone from both."""
    docs = _table(spark, folder, "documents")
    kept = repeated_text.remove_repeated(docs, repeated_text.repeated_spans(docs, keep_first=False))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their runs of four words."""
    return ngram_overlap.ngram_overlap_groups(_table(spark, folder, "documents"))
