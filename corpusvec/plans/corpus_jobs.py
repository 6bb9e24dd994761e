"""Jobs over a corpus folder, each ``(spark, folder) -> DataFrame``.

These are the standard runs of the library on a folder of count tables (see
:mod:`corpusvec.sources.tables`): the standard settings are the ones a
production run uses (predicate ``year > 1990``, the ``project_custom``
stopword list, ``min_count`` 5, 500 words, 16 dimensions).
Jobs that write (vocabulary store, vector text, ingest tables) write into a
fresh folder under the cluster's shared checkpoint location and return what
they wrote, read back.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusvec.functions.association import shifted_pmi
from corpusvec.functions.text import normalize_token, tokenize
from corpusvec.operators import deliveries, quality
from corpusvec.operators.alignment import align_vectors
from corpusvec.operators.document_ngrams import count_ngrams, mean_vectors
from corpusvec.operators.frequency import (
    apply_predicate,
    banded_frequencies,
    count_band,
    keyed_frequencies,
    total_count,
    unigram_frequencies,
    unigram_records,
    weighted_count,
)
from corpusvec.operators.matrix import (
    association_matrix,
    matrix_rows,
    pmi_score,
    pooled_pmi_matrix,
    positive_pmi_matrix,
    row_similarity,
    sparse_concat,
    sparse_vector,
    symmetrize,
    top_associations,
)
from corpusvec.operators.neighbours import nearest_neighbours
from corpusvec.operators.pairs import (
    near_pair_frequencies,
    ngram_tokens,
    pair_counts,
    pair_frequencies,
    pair_vocab_encode,
    skipgram_records,
)
from corpusvec.operators.sizing import broadcast_if_bounded, materialize, rank_rows
from corpusvec.operators.svd import truncated_svd
from corpusvec.operators.vocabulary import decode_ranks, vocab_rank, vocab_top_k
from corpusvec.plans.config import read_config, run_config_validate as validate_configs
from corpusvec.plans.grouped import grouped_vocabulary
from corpusvec.plans.ingest import ingest_deliveries, read_accepted, read_rejects
from corpusvec.plans.jobs import (
    VectorSettings,
    VocabularySettings,
    pmi_matrix,
    vocabulary,
    vocabulary_size,
    word_vectors,
)
from corpusvec.plans.merge import merge_deliveries, read_merged
from corpusvec.session import work_folder
from corpusvec.sources import tables as T
from corpusvec.sources.stopwords import stopword_table, stopword_table_trim_only, stopwords_for
from corpusvec.sources.tsv import ngram_tsv_scan as scan_lines, strict_file_check
from corpusvec.sources.vector_text import read_vector_text, write_vector_text
from corpusvec.sources.vocab_store import read_vocabulary, write_vocabulary

STOPWORD_LIST = "project_custom"
AFTER_1990 = "year > 1990"
DIMENSION = 16


def vocabulary_config(folder: str, path: str) -> str:
    """The standard vocabulary job over a corpus folder, in the JSON form jobs are submitted in."""
    return json.dumps({
        "inputLoc": f"{folder}/onegram_rows.parquet", "filter": AFTER_1990, "stopwordsList": STOPWORD_LIST,
        "minCount": 5, "maxWords": 500, "unigramdb": path,
    })


def vector_config(folder: str, vocabulary_path: str, path: str) -> str:
    """The standard vector job over a corpus folder and a stored vocabulary, in its JSON form."""
    return json.dumps({
        "inputLoc": f"{folder}/fivegram_rows.parquet", "filter": AFTER_1990, "stopwordsList": STOPWORD_LIST,
        "frequencyDBLoc": vocabulary_path, "dimension": DIMENSION, "outputLoc": path,
    })


def _stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return stopwords_for(T.stopword_lines(spark, folder), STOPWORD_LIST)


def _store_vocabulary(spark: SparkSession, folder: str, stopwords: DataFrame | None = None) -> str:
    """Run the standard vocabulary job from its JSON config; returns where it is stored."""
    config = read_config("vocabulary", vocabulary_config(folder, work_folder(spark, "vocabulary")))
    sw = stopwords if stopwords is not None else stopwords_for(T.stopword_lines(spark, folder), config["stopwords_list"])
    write_vocabulary(vocabulary(spark.read.parquet(config["input_loc"]), sw, VocabularySettings.from_config(config)), config["output_loc"])
    return config["output_loc"]


def standard_vocabulary(spark: SparkSession, folder: str, stopwords: DataFrame | None = None) -> DataFrame:
    """The standard vocabulary, stored and read back."""
    return read_vocabulary(spark, _store_vocabulary(spark, folder, stopwords))


# ---------------------------------------------------------------- text and stopwords


def token_normalize(spark: SparkSession, folder: str) -> DataFrame:
    raw = T.onegram_rows(spark, folder).select(F.col("ngram").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", normalize_token("raw").alias("word"))


def ngram_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return ngram_tokens(T.fivegram_rows(spark, folder))


def stopword_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ngram_tokens(T.fivegram_rows(spark, folder), _stopwords(spark, folder))


def stopword_lists(spark: SparkSession, folder: str) -> DataFrame:
    return stopword_table(T.stopword_lines(spark, folder))


def stopword_lists_trim_only(spark: SparkSession, folder: str) -> DataFrame:
    return stopword_table_trim_only(T.stopword_lines(spark, folder))


def unigram_extract(spark: SparkSession, folder: str) -> DataFrame:
    return unigram_records(T.onegram_rows(spark, folder), _stopwords(spark, folder))


def skipgram_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return skipgram_records(T.fivegram_rows(spark, folder), _stopwords(spark, folder))


# ---------------------------------------------------------------- counting


def _word_counts(spark: SparkSession, folder: str, where: str | None = None) -> DataFrame:
    ngrams = apply_predicate(T.onegram_rows(spark, folder), where)
    return weighted_count(unigram_records(ngrams, _stopwords(spark, folder)), ["word"])


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _word_counts(spark, folder)


def word_total(spark: SparkSession, folder: str) -> DataFrame:
    return total_count(_word_counts(spark, folder))


def word_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return banded_frequencies(_word_counts(spark, folder), 0, None).select("word", "cnt", "frequency")


def banded_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return count_band(_word_counts(spark, folder, AFTER_1990), 20, 5_000_000).select("word", "cnt")


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    freqs = unigram_frequencies(T.onegram_rows(spark, folder), _stopwords(spark, folder), AFTER_1990, 5, None)
    return freqs.select("word", "cnt", "frequency")


def token_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed hook on 5-grams: every surviving token of a row is a key weighted by the row."""
    sw = _stopwords(spark, folder)
    rows = apply_predicate(T.fivegram_rows(spark, folder), AFTER_1990).where(F.col("ngram").isNotNull())
    from corpusvec.functions.text import remove_stopwords
    from corpusvec.sources.stopwords import stopword_list

    words = stopword_list(sw)
    if words is not None:
        records = rows.select(F.explode(remove_stopwords(tokenize("ngram"), words)).alias("key"), "occurrences")
    else:
        records = rows.select(F.explode(tokenize("ngram")).alias("key"), "occurrences").join(
            sw.select(F.col("word").alias("key")).distinct(), "key", "left_anti"
        )
    return keyed_frequencies(records, ["key"], "occurrences", 5, None).select("key", "cnt", "frequency")


def word_year_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    ngrams = apply_predicate(T.onegram_rows(spark, folder), AFTER_1990)
    records = _records_with(ngrams, _stopwords(spark, folder), ["year"])
    return keyed_frequencies(records, ["word", "year"], "occurrences", 0, None).select(
        "word", "year", "cnt", "frequency"
    )


def vocabulary_year_share(spark: SparkSession, folder: str) -> DataFrame:
    """Year-by-year share of each vocabulary word in all words of that year, after 1990."""
    from corpusvec.operators.frequency import yearly_share

    sw = _stopwords(spark, folder)
    records = _records_with(apply_predicate(T.onegram_rows(spark, folder), AFTER_1990), sw, ["year"])
    vocab = standard_vocabulary(spark, folder, sw)
    return yearly_share(records, vocab, vocab.count())


def large_vocabulary_cut(spark: SparkSession, folder: str) -> DataFrame:
    """A 20,000-word cap on 20 < cnt < 5,000,000 after 1990."""
    freqs = unigram_frequencies(T.onegram_rows(spark, folder), _stopwords(spark, folder), AFTER_1990, 20, 5_000_000)
    return vocab_top_k(freqs, 20_000).select("word", "cnt", "frequency")


def word_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every banded word (cnt > 5 after 1990) ranked, uncapped: ranks come from a distributed sort."""
    freqs = unigram_frequencies(T.onegram_rows(spark, folder), _stopwords(spark, folder), AFTER_1990, 5, None)
    return vocab_rank(freqs.select("word", "cnt")).select("word", "cnt", "rank")


def filtered_fivegrams(spark: SparkSession, folder: str) -> DataFrame:
    return apply_predicate(T.fivegram_rows(spark, folder), "year > 1990 AND occurrences > 40")


# ---------------------------------------------------------------- vocabulary job and store


def vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the vocabulary job from its JSON config, store it, and return the stored table."""
    return standard_vocabulary(spark, folder).select("word", "cnt", "frequency", "rank")


def stored_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return standard_vocabulary(spark, folder).select("word", "frequency", "rank")


# ---------------------------------------------------------------- pairs and matrix


def _pair_inputs(spark: SparkSession, folder: str):
    sw = _stopwords(spark, folder)
    vocab = standard_vocabulary(spark, folder, sw)
    return T.fivegram_rows(spark, folder), vocab, sw


def encoded_pairs(spark: SparkSession, folder: str) -> DataFrame:
    five, vocab, sw = _pair_inputs(spark, folder)
    records = skipgram_records(apply_predicate(five, AFTER_1990), sw)
    return pair_vocab_encode(records, vocab, vocab.count()).select("r1", "r2", "p1", "p2", "occurrences")


def ordered_pair_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    five, vocab, sw = _pair_inputs(spark, folder)
    return pair_frequencies(five, vocab, sw, AFTER_1990, vocab.count())


def near_and_all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of near neighbours, weighted by 1/distance, beside the unlimited pairs of the vector job."""
    five, vocab, sw = _pair_inputs(spark, folder)
    return near_pair_frequencies(five, vocab, sw, AFTER_1990, vocab.count())


def word_meaning_change(spark: SparkSession, folder: str) -> DataFrame:
    """How alike the company of each word is in books up to 1990 and after."""
    sw = _stopwords(spark, folder)
    periods = {"before": "year <= 1990", "after": AFTER_1990}
    words = {p: unigram_frequencies(T.onegram_rows(spark, folder), sw, where, 5, None) for p, where in periods.items()}
    shared = words["before"].select("word", F.col("cnt").alias("cnt_before"), F.col("frequency").alias("p_before")).join(
        words["after"].select("word", F.col("cnt").alias("cnt_after"), F.col("frequency").alias("p_after")), "word"
    )
    shared = materialize(rank_rows(shared, [F.col("word")]), "shared-words")
    n = shared.count()
    cells = []
    for period, where in periods.items():
        vocab = shared.select("word", "rank", F.col(f"p_{period}").alias("frequency"))
        cells.append(positive_pmi_matrix(pair_frequencies(T.fivegram_rows(spark, folder), vocab, sw, where, n)))
    alike = row_similarity(*cells).withColumnRenamed("i", "rank")
    return shared.join(alike, "rank").select("word", "cnt_before", "cnt_after", "similarity")


def _scored_pairs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, int]:
    """PMI of the ordered pairs, the vocabulary that it rests on, and the vocabulary's size."""
    five, vocab, sw = _pair_inputs(spark, folder)
    size = vocab.count()
    return pmi_score(pair_frequencies(five, vocab, sw, AFTER_1990, size)), vocab, size


def pair_pmi(spark: SparkSession, folder: str) -> DataFrame:
    return _scored_pairs(spark, folder)[0].select("w1", "w2", "r1", "r2", "pmi")


def pmi_cells(spark: SparkSession, folder: str) -> DataFrame:
    return symmetrize(pair_pmi(spark, folder), "pmi").select("i", "j", "value")


def pmi_rows(spark: SparkSession, folder: str) -> DataFrame:
    scores, _, size = _scored_pairs(spark, folder)
    return matrix_rows(symmetrize(scores, "pmi"), size)


def labelled_pmi_rows(spark: SparkSession, folder: str) -> DataFrame:
    scores, vocab, size = _scored_pairs(spark, folder)
    labelled = decode_ranks(matrix_rows(symmetrize(scores, "pmi"), size), vocab, "i", size)
    return labelled.select(
        "word",
        F.col("i").alias("rank"),
        F.size("indices").cast("bigint").alias("cells"),
        F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x).alias("row_sum"),
    )


def pmi_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's outgoing and incoming PMI rows, concatenated into one sparse feature vector."""
    scores, vocab, size = _scored_pairs(spark, folder)
    outgoing = sparse_vector(scores, "r1", "r2", "pmi", size).withColumnRenamed("r1", "rank")
    incoming = sparse_vector(scores, "r2", "r1", "pmi", size).withColumnRenamed("r2", "rank")
    empty = F.struct(F.lit(size).alias("size"), F.array().cast("array<int>").alias("indices"),
                     F.array().cast("array<double>").alias("values"))
    joined = (
        vocab.select("word", "rank")
        .join(outgoing.withColumnRenamed("vec", "left"), "rank", "left")
        .join(incoming.withColumnRenamed("vec", "right"), "rank", "left")
    )
    both = joined.select(
        "word", sparse_concat(F.coalesce("left", empty), F.coalesce("right", empty)).alias("v")
    )
    return both.select("word", F.col("v.size").alias("size"), F.col("v.indices").alias("indices"),
                       F.col("v.values").alias("values"))


def shifted_pmi_cells(spark: SparkSession, folder: str) -> DataFrame:
    return association_matrix(ordered_pair_frequencies(spark, folder), shifted_pmi(5.0))


def positive_pmi_cells(spark: SparkSession, folder: str) -> DataFrame:
    return positive_pmi_matrix(ordered_pair_frequencies(spark, folder))


def pooled_pmi_cells(spark: SparkSession, folder: str) -> DataFrame:
    return pooled_pmi_matrix(ordered_pair_frequencies(spark, folder))


def strongest_contexts(spark: SparkSession, folder: str) -> DataFrame:
    scores, vocab, size = _scored_pairs(spark, folder)
    top = top_associations(symmetrize(scores, "pmi"), 10)
    words = broadcast_if_bounded(vocab.select(F.col("rank").alias("i"), "word"), size)
    contexts = broadcast_if_bounded(vocab.select(F.col("rank").alias("j"), F.col("word").alias("context")), size)
    return top.join(words, "i").join(contexts, "j").select("word", "pos", "context", "value")


# ---------------------------------------------------------------- factorisation and vectors


def _svd(spark: SparkSession, folder: str):
    five, vocab, sw = _pair_inputs(spark, folder)
    n = vocabulary_size(vocab)
    cells = materialize(pmi_matrix(five, vocab, sw, VectorSettings(AFTER_1990, DIMENSION), n))
    return truncated_svd(spark, cells, n, DIMENSION)


def left_singular_vectors(spark: SparkSession, folder: str) -> DataFrame:
    u, _ = _svd(spark, folder)
    return u


def leading_singular_values(spark: SparkSession, folder: str) -> DataFrame:
    _, sigma = _svd(spark, folder)
    rows = [(i + 1, s) for i, s in enumerate(sigma)]
    return spark.createDataFrame(rows, "component int, sigma double")


def _vectors(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    five, vocab, sw = _pair_inputs(spark, folder)
    vectors, _ = word_vectors(spark, five, vocab, sw, VectorSettings(AFTER_1990, DIMENSION), approximate)
    return vectors


def word_vector_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the standard run from its JSON config and the stored vocabulary, written as text to a new folder."""
    config = read_config("vectorize", vector_config(folder, _store_vocabulary(spark, folder), work_folder(spark, "vectors")))
    sw = stopwords_for(T.stopword_lines(spark, folder), config["stopwords_list"])
    vocab = read_vocabulary(spark, config["vocab_loc"])
    vectors, _ = word_vectors(spark, spark.read.parquet(config["input_loc"]), vocab, sw, VectorSettings.from_config(config))
    return exported(vectors, config["output_loc"])


def exported(vectors: DataFrame, path: str) -> DataFrame:
    """The vectors, computed once and written as text lines to a new folder."""
    vectors = materialize(vectors, "vector-rows")
    write_vector_text(vectors, path)
    return vectors


def vectors_from_stored_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """A vector run with its own predicate and stopwords, on the vocabulary that an earlier run stored."""
    vocab = standard_vocabulary(spark, folder)
    sw = stopwords_for(T.stopword_lines(spark, folder), "english")
    settings = VectorSettings("year > 1990 AND occurrences > 40", DIMENSION)
    vectors, _ = word_vectors(spark, T.fivegram_rows(spark, folder), vocab, sw, settings)
    vectors = exported(vectors, work_folder(spark, "vectors"))
    return vectors.join(vocab.select("word", "frequency"), "word").select("word", "rank", "frequency", "vector")


def _document_word_vectors(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, str]:
    """Vocabulary and word vectors of the documents' own n-grams, and the folder with the vectors' text lines."""
    docs, sw = T.documents(spark, folder), _stopwords(spark, folder)
    ones, fives = (materialize(count_ngrams(docs, n), f"document-{n}grams") for n in (1, 5))
    path = work_folder(spark, "vocabulary")
    write_vocabulary(vocabulary(ones, sw, VocabularySettings(where=None)), path)
    vocab = read_vocabulary(spark, path)
    vectors, _ = word_vectors(spark, fives, vocab, sw, VectorSettings(None, DIMENSION))
    path = work_folder(spark, "vectors")
    return vocab, exported(vectors, path), path


def word_vectors_from_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both jobs on n-grams counted in the documents themselves."""
    vocab, vectors, _ = _document_word_vectors(spark, folder)
    return vocab.join(vectors.select("word", "vector"), "word").select("word", "cnt", "frequency", "rank", "vector")


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One vector per document: the mean of its words' vectors, read from their exported lines."""
    _, _, path = _document_word_vectors(spark, folder)
    return mean_vectors(T.documents(spark, folder), read_vector_text(spark, path))


def refreshed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of the current corpus in the coordinates of the standard run's, with how far each word moved."""
    turned = align_vectors(vector_job_current_corpus(spark, folder), word_vector_job(spark, folder), DIMENSION)
    return exported(turned.select("word", "rank", "vector", "similarity"), work_folder(spark, "vectors"))


def vector_text(spark: SparkSession, folder: str) -> DataFrame:
    """The exported text lines, read back from the part files: ``(word, line)``."""
    path = work_folder(spark, "vectors")
    write_vector_text(_vectors(spark, folder), path)
    lines = spark.read.text(path)
    return lines.select(F.substring_index("value", ",", 1).alias("word"), F.col("value").alias("line"))


def approximate_word_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return _vectors(spark, folder, approximate=True)


def word_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_neighbours(_vectors(spark, folder), 10)


# ---------------------------------------------------------------- deliveries


def tsv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return scan_lines(T.tsv_lines(spark, folder))


def tsv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the pending lines and return the quarantine table that the ingest wrote."""
    root = work_folder(spark, "ingest")
    ingest_deliveries(T.tsv_lines(spark, folder), T.ngram_files(spark, folder), root)
    return read_rejects(spark, root)


def tsv_strict_check(spark: SparkSession, folder: str) -> DataFrame:
    return strict_file_check(T.tsv_lines(spark, folder)).select("file_id", "lines", "readable", "first_bad_line")


def tsv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the pending deliveries into new tables and return the committed accepted rows."""
    root = work_folder(spark, "ingest")
    ingest_deliveries(T.tsv_lines(spark, folder), T.ngram_files(spark, folder), root)
    return read_accepted(spark, root)


def merged_fivegrams(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries into a new stored 5-gram table and return its current rows."""
    root = work_folder(spark, "fivegrams")
    merge_deliveries(T.fivegram_rows(spark, folder), T.ngram_files(spark, folder), root)
    return read_merged(spark, root)


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.redelivery_diff(T.fivegram_rows(spark, folder), T.ngram_files(spark, folder))


def manifest_check(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.manifest_reconcile(
        T.ngram_files(spark, folder), T.onegram_rows(spark, folder), T.fivegram_rows(spark, folder),
        T.tsv_lines(spark, folder),
    )


def corpus_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.corpus_year_totals(T.onegram_rows(spark, folder), T.ngram_files(spark, folder)).select(
        "corpus", F.col("year").cast("int").alias("year"), "rows", "occurrences", "words"
    )


def row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ngram_row_audit(
        {"onegram_rows": T.onegram_rows(spark, folder), "fivegram_rows": T.fivegram_rows(spark, folder)}
    )


def fivegram_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows(T.fivegram_rows(spark, folder))


def spelling_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.normalization_collisions(T.onegram_rows(spark, folder))


# ---------------------------------------------------------------- per-group and current-corpus runs


def _records_with(ngrams: DataFrame, sw: DataFrame, extra: list[str]) -> DataFrame:
    return unigram_records(ngrams, sw, keep=extra)


def vocabulary_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    rows = deliveries.rows_with_corpus(T.onegram_rows(spark, folder), T.ngram_files(spark, folder))
    records = _records_with(apply_predicate(rows, AFTER_1990), _stopwords(spark, folder), ["corpus"])
    return grouped_vocabulary(records, ["corpus"], 5, None, 500)


def vocabulary_per_decade(spark: SparkSession, folder: str) -> DataFrame:
    rows = T.onegram_rows(spark, folder).where(F.col("year").between(1990, 2019))
    rows = rows.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int"))
    records = _records_with(rows, _stopwords(spark, folder), ["decade"])
    return grouped_vocabulary(records, ["decade"], 5, None, 500)


def _current_ngrams(spark: SparkSession, folder: str, table: str, n: int, accepted: DataFrame) -> DataFrame:
    """Loaded rows of unreplaced files plus the newly accepted ones with this ``n``."""
    manifest = T.ngram_files(spark, folder)
    loaded = deliveries.current_rows(T.read_table(spark, folder, table), manifest)
    pending = accepted.where(F.col("n") == n)
    pending = deliveries.current_rows(pending, manifest)
    cols = ["ngram", "year", "occurrences", "pages", "books", "file_id"]
    return loaded.select(*cols).unionByName(pending.select(*cols))


def _current_vocab(spark: SparkSession, folder: str, accepted: DataFrame) -> DataFrame:
    path = work_folder(spark, "vocabulary")
    write_vocabulary(vocabulary(_current_ngrams(spark, folder, "onegram_rows", 1, accepted), _stopwords(spark, folder)), path)
    return read_vocabulary(spark, path)


def vocabulary_current_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return _current_vocab(spark, folder, tsv_ingest(spark, folder)).select("word", "cnt", "frequency", "rank")


def vector_job_current_corpus(spark: SparkSession, folder: str) -> DataFrame:
    accepted = tsv_ingest(spark, folder)
    vocab = _current_vocab(spark, folder, accepted)
    five = _current_ngrams(spark, folder, "fivegram_rows", 5, accepted)
    vectors, _ = word_vectors(spark, five, vocab, _stopwords(spark, folder), VectorSettings(AFTER_1990, DIMENSION))
    return exported(vectors, work_folder(spark, "vectors"))


def vector_job_per_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors per corpus from that corpus's own vocabulary and 5-grams (corpora under 16 words give none).

    One pass over the 5-grams builds every corpus's matrix cells, keyed by
    corpus; only the per-corpus factorisations (V x V each) run one by one.
    """
    from corpusvec.plans.grouped import grouped_pmi_cells

    sw = _stopwords(spark, folder)
    vocabs = materialize(vocabulary_per_corpus(spark, folder))
    sizes = {r["corpus"]: r["count"] for r in vocabs.groupBy("corpus").count().collect()}
    manifest = T.ngram_files(spark, folder)
    five = apply_predicate(deliveries.rows_with_corpus(T.fivegram_rows(spark, folder), manifest), AFTER_1990)
    pairs = skipgram_records(five, sw, keep=("corpus",))
    cells = materialize(grouped_pmi_cells(pairs, vocabs, ["corpus"], sum(sizes.values())))
    parts = []
    for corpus in sorted(c for c, n in sizes.items() if n >= DIMENSION):
        n = sizes[corpus]
        u, _ = truncated_svd(spark, cells.where(F.col("corpus") == corpus).drop("corpus"), n, DIMENSION)
        words = vocabs.where(F.col("corpus") == corpus).select(F.col("rank").alias("i"), "word")
        parts.append(
            u.join(words, "i").select(F.lit(corpus).alias("corpus"), "word", F.col("i").alias("rank"), F.col("u").alias("vector"))
        )
    if not parts:
        return spark.createDataFrame([], "corpus string, word string, rank bigint, vector array<double>")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- configs


def config_check(spark: SparkSession, folder: str) -> DataFrame:
    return validate_configs(T.run_configs(spark, folder))


def launch_configs(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.plans.launch import ManifestLocations, run_valid_configs

    locations = ManifestLocations.from_folder(spark, folder, work_folder(spark, "launch"))
    return run_valid_configs(spark, T.run_configs(spark, folder), locations)


def vocabularies_by_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabularies of all submitted configs whose filter picks years by range or list."""
    from corpusvec.plans.launch import ManifestLocations, vocabularies_by_range

    configs = T.run_configs(spark, folder).unionByName(T.range_configs(spark, folder))
    return vocabularies_by_range(spark, configs, ManifestLocations.from_folder(spark, folder, work_folder(spark, "launch")))


# ---------------------------------------------------------------- streaming and incremental runs


def streaming_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.streaming.counts import count_stream, daily_word_counts

    rows = count_stream(spark, folder, "onegram_rows.parquet")
    return daily_word_counts(
        spark, rows, T.ngram_files(spark, folder), _stopwords(spark, folder), AFTER_1990, work_folder(spark, "daily")
    )


def streaming_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.streaming.counts import count_stream, streaming_vocabulary as stream_vocab

    rows = count_stream(spark, folder, "onegram_rows.parquet")
    return stream_vocab(spark, rows, _stopwords(spark, folder), AFTER_1990, work_folder(spark, "vocab-stream"))


def streaming_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.streaming.counts import count_stream, streaming_pair_counts as stream_pairs

    vocab = standard_vocabulary(spark, folder)
    rows = count_stream(spark, folder, "fivegram_rows.parquet")
    return stream_pairs(spark, rows, vocab, _stopwords(spark, folder), AFTER_1990, work_folder(spark, "pairs"), vocab.count())


def streaming_tsv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.streaming.ingest import line_stream, stream_ingest

    lines = line_stream(spark, folder, "tsv_lines.parquet")
    return stream_ingest(spark, lines, T.ngram_files(spark, folder), work_folder(spark, "ingest-stream"))


def incremental_word_counts(spark: SparkSession, folder: str, runs: int = 4) -> DataFrame:
    """Count in about ``runs`` successive runs (oldest deliveries first), then return the stored state."""
    import math

    from corpusvec.plans.incremental import count_new_files, current_word_counts

    root = work_folder(spark, "incremental")
    rows, manifest, sw = T.onegram_rows(spark, folder), T.ngram_files(spark, folder), _stopwords(spark, folder)
    pending = manifest.where("n = 1").count()
    per_run = max(1, math.ceil(pending / runs))
    while count_new_files(rows, manifest, sw, AFTER_1990, root, per_run):
        pass
    return current_word_counts(spark, manifest, root)


# ---------------------------------------------------------------- approximations


def _recent_records(spark: SparkSession, folder: str) -> DataFrame:
    return unigram_records(apply_predicate(T.onegram_rows(spark, folder), AFTER_1990), _stopwords(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.operators.sketches import approx_distinct

    return approx_distinct(_recent_records(spark, folder), "word").withColumnRenamed("distinct", "distinct_words")


def approx_vocab_top_k(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.operators.sketches import approx_top_k

    return approx_top_k(_recent_records(spark, folder), "word", "occurrences", 500, min_count=5)


def approx_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    from corpusvec.operators.sketches import approx_counts

    five, vocab, sw = _pair_inputs(spark, folder)
    records = skipgram_records(apply_predicate(five, AFTER_1990), sw)
    encoded = pair_vocab_encode(records, vocab, vocab.count()).select("w1", "w2", "occurrences")
    return approx_counts(encoded, ["w1", "w2"], "occurrences")
