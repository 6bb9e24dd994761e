import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from conftest import ngram_df, words_df
from corpusvec.functions.text import normalize_token, remove_stopwords, tokenize, trim_control
from corpusvec.operators.pairs import ngram_tokens, skipgram_records


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_normalisation_table(spark):
    cases = {
        " Don't ": "dont", "New York": "newyork", "run_VERB": "runverb", "R2-D2": "rd", "café": "caf",
        "Straße": "strae", "İx": "ix", "a\tb": "ab", "1991": None, "": None, None: None,
    }
    got = _one(spark, normalize_token, list(cases))
    assert got == list(cases.values())


def test_tokenize_splits_on_space_only(spark):
    got = _one(spark, tokenize, ["Cat the cat!", "go  go 42 go", " a\tb  c ", "42 !!", None])
    assert got == [["cat", "the", "cat"], ["go", "go", "go"], ["ab", "c"], [], None]


def test_remove_stopwords_keeps_repeats(spark):
    got = _one(spark, lambda c: remove_stopwords(tokenize(c), ["the", "a"]), ["the cat the cat a dog"])
    assert got == [["cat", "cat", "dog"]]


def _pairs(spark, texts, stopwords, **limit):
    rows = skipgram_records(ngram_df(spark, [(t, 2000, 1) for t in texts]), words_df(spark, stopwords), **limit)
    return sorted((r.w1, r.w2) for r in rows.collect())


@pytest.mark.parametrize("limit", [{}, {"literal_limit": 1}])
def test_pairs_of_a_phrase(spark, limit):
    got = _pairs(spark, ["Wet moss covers their northern wall!"], ["their", "covers"], **limit)
    assert got == [("moss", "northern"), ("moss", "wall"), ("northern", "wall"), ("wet", "moss"), ("wet", "northern"), ("wet", "wall")]


def test_pairs_of_short_and_repeated_words(spark):
    assert _pairs(spark, ["", "one", "go  go 42 go"], ["their"]) == [("go", "go")] * 3


def test_long_and_short_stopword_lists_agree(spark):
    ngrams = ngram_df(spark, [(t, 2000, 1) for t in ["the the", "the moss", "moss of moss", "42", ""]])
    stop = words_df(spark, ["the", "of"])
    short, long = ({r.ngram: r.tokens for r in ngram_tokens(ngrams, stop, limit).collect()} for limit in (10, 1))
    assert short == long == {"the the": [], "the moss": ["moss"], "moss of moss": ["moss", "moss"], "42": [], "": []}


def test_trim_control(spark):
    got = _one(spark, trim_control, ["  a \t", "\x01The\x1f", "", "in side"])
    assert got == ["a", "The", "", "in side"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=30))
def test_normalise_is_idempotent_and_ascii(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(normalize_token("s").alias("w")).select("w", normalize_token("w").alias("ww")).collect()
    for r in rows:
        assert r.w == r.ww
        assert r.w is None or (r.w.isascii() and r.w.isalpha() and r.w.islower())


def test_words_df_helper(spark):
    assert words_df(spark, ["x"]).count() == 1
