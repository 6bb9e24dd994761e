import pytest
from pyspark.sql import functions as F

from conftest import ngram_df, words_df
from corpusvec.operators.frequency import (
    apply_predicate,
    banded_frequencies,
    count_band,
    total_count,
    unigram_frequencies,
    unigram_records,
    weighted_count,
)

# Of the words after 1990, "glacier" weighs 9, "moss" 3 and "fern" 8; "such" is a stopword.
FIELD_NOTES = [
    ("Glacier", 2003, 4), ("glacier,", 2011, 5), ("glacier", 1950, 70), ("moss", 1999, 3), ("Fern", 2003, 8), ("such", 2003, 40), ("such", 1880, 6),
]


def _shares(spark, min_count=0):
    df = unigram_frequencies(ngram_df(spark, FIELD_NOTES), words_df(spark, ["such"]), "year > 1990", min_count)
    return {r.word: r.frequency for r in df.collect()}


def test_shares_of_filtered_words(spark):
    assert _shares(spark) == {"glacier": pytest.approx(0.45), "moss": pytest.approx(0.15), "fern": pytest.approx(0.4)}


def test_band_is_strict_and_keeps_denominator(spark):
    assert _shares(spark, 3) == {"glacier": pytest.approx(0.45), "fern": pytest.approx(0.4)}
    assert _shares(spark, 8) == {"glacier": pytest.approx(0.45)}
    assert _shares(spark, 9) == {}


def test_counts_are_64_bit_and_keep_negatives(spark):
    rows = [("big", 2000, 3_000_000_000), ("big", 2001, 3_000_000_000), ("neg", 2000, -5), ("neg", 2000, None)]
    counts = weighted_count(unigram_records(ngram_df(spark, rows), None), ["word"])
    got = {r.word: r.cnt for r in counts.collect()}
    assert got == {"big": 6_000_000_000, "neg": -5}
    assert total_count(counts).first().total == 6_000_000_000 - 5


def test_zero_total_gives_no_rows(spark):
    rows = [("up", 2000, 5), ("down", 2000, -5)]
    counts = weighted_count(unigram_records(ngram_df(spark, rows), None), ["word"])
    assert banded_frequencies(counts, 0, None).count() == 0


def test_band_upper_bound_and_null(spark):
    counts = spark.createDataFrame([("a", 20), ("b", 21), ("c", 99), ("d", 100), ("e", None)], "word string, cnt bigint")
    assert sorted(r.word for r in count_band(counts, 20, 100).collect()) == ["b", "c"]


def test_predicate_rejects_trailing_clause_and_unknown_column(spark):
    df = ngram_df(spark, FIELD_NOTES)
    assert apply_predicate(df, "year > 1990 AND occurrences > 4").count() == 3
    for text in ("year > 1990 limit 1", "year > 1990 limit", "year > 1990 AS late", "year > (select 2000)", "year > 1) or (year < 2"):
        with pytest.raises(Exception):
            apply_predicate(df, text)
    assert apply_predicate(df, "ngram <> 'select'").count() == len(FIELD_NOTES)
    with pytest.raises(Exception):
        apply_predicate(df, "nonexistent > 3")
    with pytest.raises(Exception):
        apply_predicate(df, "file_id > 3")


def test_predicate_three_valued_logic(spark):
    df = ngram_df(spark, [("x", None, 50), ("y", 2000, None), ("z", 2000, 50)])
    assert [r.ngram for r in apply_predicate(df, "year > 1990 AND occurrences > 40").collect()] == ["z"]


def test_repartitioning_changes_nothing(spark):
    df = ngram_df(spark, FIELD_NOTES * 7)
    a = unigram_frequencies(df, words_df(spark, ["such"]), "year > 1990").orderBy("word").collect()
    b = unigram_frequencies(df.repartition(5), words_df(spark, ["such"]), "year > 1990").orderBy("word").collect()
    assert a == b
    assert sum(r.frequency for r in unigram_frequencies(df, None, None).collect()) == pytest.approx(1.0)


def test_unigram_whole_field_is_one_word(spark):
    recs = unigram_records(ngram_df(spark, [("New York", 2000, 1), ("a\tb", 2000, 1), ("1999", 2000, 1)]), None)
    assert sorted(r.word for r in recs.collect()) == ["ab", "newyork"]
    assert recs.where(F.col("word") == "x").count() == 0
