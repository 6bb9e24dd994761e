"""Independent SQL statements of what the jobs compute, for checking them.

Each ``sql/<name>.sql`` file states one job's result in plain SQL over the
count tables registered as views under their table names (written for DuckDB:
``regexp_replace(..., 'g')``, ``ln``, ``string_split``). Tests run the Spark job
and the SQL on the same small tables and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

#: Which SQL file states which job (job name -> file stem).
STATEMENTS = {
    "token_normalize": "normalized_spellings",
    "stopword_table": "stopword_words",
    "stopword_table_trim_only": "stopword_lines_trimmed",
    "ngram_tokenize": "fivegram_tokens",
    "stopword_filter": "fivegram_tokens_without_stopwords",
    "unigram_extract": "word_records",
    "skipgram_pairs": "skipgram_records",
    "weighted_count": "word_counts",
    "total_count": "word_total",
    "relative_frequency": "word_relative_frequency",
    "count_band_filter": "banded_word_counts",
    "unigram_frequencies": "word_frequencies",
    "keyed_frequencies": "token_frequencies",
    "word_year_frequencies": "word_year_frequencies",
    "vocab_top_k": "large_vocabulary_cut",
    "vocabulary_year_share": "vocabulary_year_share",
    "vocab_rank": "word_ranks",
    "vocabulary_job": "vocabulary",
    "vocab_write": "vocabulary",
    "vocab_read": "vocabulary_lookup",
    "ngram_predicate_filter": "filtered_fivegrams",
    "pair_vocab_encode": "encoded_pairs",
    "pair_frequencies": "pair_frequencies",
    "pair_frequencies_window": "near_and_all_pairs",
    "word_meaning_change": "word_meaning_change",
    "pmi_score": "pair_pmi",
    "matrix_symmetrize": "pmi_cells",
    "matrix_rows": "pmi_rows",
    "vector_word_decode": "labelled_pmi_rows",
    "sparse_concat": "pmi_feature_vectors",
    "custom_association": "shifted_pmi_cells",
    "positive_pmi_matrix": "positive_pmi_cells",
    "pooled_pmi_matrix": "pooled_pmi_cells",
    "top_associated_pairs": "strongest_contexts",
    "ngram_tsv_scan": "tsv_scan",
    "ngram_tsv_ingest": "tsv_accepted",
    "streaming_tsv_ingest": "tsv_accepted",
    "tsv_line_rejects": "tsv_rejects",
    "tsv_file_strict_check": "tsv_strict_check",
    "shard_redelivery_merge": "merged_fivegrams",
    "redelivery_diff": "redelivery_changes",
    "manifest_reconcile": "manifest_check",
    "corpus_year_totals": "corpus_year_totals",
    "ngram_row_audit": "row_audit",
    "duplicate_rows": "fivegram_duplicates",
    "normalization_collisions": "spelling_collisions",
    "vocabulary_per_corpus": "vocabulary_per_corpus",
    "vocabulary_per_decade": "vocabulary_per_decade",
    "vocabulary_current_corpus": "vocabulary_current_corpus",
    "incremental_word_counts": "current_word_counts",
    "streaming_daily_word_counts": "daily_word_counts",
    "streaming_vocabulary": "vocabulary",
    "streaming_pair_counts": "vocabulary_pair_counts",
}


def statement(stem: str) -> str:
    return (SQL_DIR / f"{stem}.sql").read_text()


def load_all() -> dict[str, str]:
    """Job name -> SQL text, for every job with a statement file present."""
    return {job: statement(stem) for job, stem in STATEMENTS.items() if (SQL_DIR / f"{stem}.sql").exists()}
