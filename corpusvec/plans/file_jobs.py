"""Both batch jobs as launched in production: from JSON config files that name real folders and files.

A config file holds one JSON object with the keys of :mod:`corpusvec.plans.config`.
Missing configs, inputs, stopword files and vocabularies raise, as do output
folders that exist already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusvec.plans.config import read_config
from corpusvec.plans.jobs import VectorSettings, VocabularySettings, vocabulary, word_vectors
from corpusvec.sources.stopwords import read_stopword_file, stopword_table
from corpusvec.sources.tsv import read_ngram_lines
from corpusvec.sources.vector_text import read_vector_text, write_vector_text
from corpusvec.sources.vocab_store import read_vocabulary, write_vocabulary


def _open(spark: SparkSession, job: str, path: str) -> tuple[dict, DataFrame, DataFrame]:
    """The settings, n-gram rows and stopwords that a config file names."""
    config = read_config(job, spark.read.text(path, wholetext=True).first()["value"])
    stopwords = stopword_table(read_stopword_file(spark, config["stopwords_list"])).select("word")
    return config, read_ngram_lines(spark, config["input_loc"]), stopwords


def run_vocabulary_file(spark: SparkSession, path: str) -> DataFrame:
    """Run the vocabulary job of a config file and return the vocabulary that it stored."""
    config, ngrams, stopwords = _open(spark, "vocabulary", path)
    write_vocabulary(vocabulary(ngrams, stopwords, VocabularySettings.from_config(config)), config["output_loc"])
    return read_vocabulary(spark, config["output_loc"])


def run_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Run the vector job of a config file on the stored vocabulary it names; returns the exported vectors."""
    config, ngrams, stopwords = _open(spark, "vectorize", path)
    vocab = read_vocabulary(spark, config["vocab_loc"])
    vectors, _ = word_vectors(spark, ngrams, vocab, stopwords, VectorSettings.from_config(config))
    write_vector_text(vectors, config["output_loc"])
    return read_vector_text(spark, config["output_loc"])
