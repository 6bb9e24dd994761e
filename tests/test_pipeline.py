"""The whole pipeline on inputs small enough to check by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import ngram_df, words_df
from corpusvec.operators.matrix import matrix_rows, pmi_score, symmetrize
from corpusvec.operators.pairs import pair_frequencies
from corpusvec.plans.jobs import VectorSettings, VocabularySettings, vocabulary, word_vectors

ONEGRAMS = [
    ("Cat", 2000, 5), ("cat", 2001, 3), ("dog", 2000, 6), ("fish", 2000, 3), ("owl", 2000, 2), ("yak", 2000, 1),
    ("the", 2000, 50), ("1999", 2000, 9), ("dog", 1900, 99),
]
TRIGRAMS = [
    ("the cat dog", 2000, 4), ("dog cat fish", 2000, 1), ("Cat the cat!", 2001, 1), ("dog yak fish", 2001, 2),
    ("owl the yak", 2001, 7), ("cat the dog", 1900, 99),
]
SETTINGS = VocabularySettings("year > 1990", 1, None, 4)


@pytest.fixture(scope="module")
def parts(spark):
    sw = words_df(spark, ["the"])
    vocab = vocabulary(ngram_df(spark, ONEGRAMS), sw, SETTINGS).persist()
    return sw, vocab, ngram_df(spark, TRIGRAMS)


def test_vocabulary(parts):
    _, vocab, _ = parts
    got = [(r.rank, r.word, r.cnt, round(r.frequency, 6)) for r in vocab.orderBy("rank").collect()]
    assert got == [(0, "cat", 8, 0.4), (1, "dog", 6, 0.3), (2, "fish", 3, 0.15), (3, "owl", 2, 0.1)]


def test_pairs_and_pmi(parts):
    sw, vocab, tri = parts
    freqs = pair_frequencies(tri, vocab, sw, "year > 1990")
    got = {(r.w1, r.w2): (r.cnt, round(r.pmi, 6)) for r in pmi_score(freqs).join(freqs.select("w1", "w2", "cnt"), ["w1", "w2"]).collect()}
    assert got == {
        ("cat", "cat"): (1, -0.470004), ("cat", "dog"): (4, 1.203973), ("cat", "fish"): (1, 0.510826),
        ("dog", "cat"): (1, -0.182322), ("dog", "fish"): (3, 1.897120),
    }
    assert sum(r.cnt for r in freqs.collect()) == 10


def test_matrix_is_symmetric_sum(parts):
    sw, vocab, tri = parts
    cells = symmetrize(pmi_score(pair_frequencies(tri, vocab, sw, "year > 1990")), "pmi")
    got = {(r.i, r.j): round(r.value, 6) for r in cells.collect()}
    assert got == {
        (0, 0): -0.940007, (0, 1): 1.021651, (1, 0): 1.021651, (0, 2): 0.510826, (2, 0): 0.510826,
        (1, 2): 1.897120, (2, 1): 1.897120,
    }
    rows = {r.i: (r.size, r.indices) for r in matrix_rows(cells, 4).collect()}
    assert rows == {0: (4, [0, 1, 2]), 1: (4, [0, 2]), 2: (4, [0, 1])}


def test_vectors_match_hand_computed(spark, parts):
    sw, vocab, tri = parts
    vectors, sigma = word_vectors(spark, tri, vocab, sw, VectorSettings("year > 1990", 4))
    assert [round(s, 6) for s in sigma] == [2.266894, 2.05636, 1.150541]
    got = {r.word: [round(x, 6) for x in r.vector] for r in vectors.collect()}
    assert got == {
        "cat": [0.322826, -0.400950, 0.857335],
        "dog": [0.688756, 0.720812, 0.077754],
        "fish": [0.649152, -0.565393, -0.508853],
    }
    two, _ = word_vectors(spark, tri, vocab, sw, VectorSettings("year > 1990", 2))
    assert {r.word: len(r.vector) for r in two.collect()} == {"cat": 2, "dog": 2, "fish": 2}
    with pytest.raises(ValueError):
        word_vectors(spark, tri, vocab, sw, VectorSettings("year > 1990", 5))


def test_vectors_are_orthonormal_eigenvectors(spark, parts):
    sw, vocab, tri = parts
    vectors, sigma = word_vectors(spark, tri, vocab, sw, VectorSettings("year > 1990", 3))
    u = np.array([r.vector for r in vectors.orderBy("rank").collect()])
    assert np.allclose(u.T @ u, np.eye(3), atol=1e-9)
    m = np.array([[-0.940007, 1.021651, 0.510826], [1.021651, 0, 1.897120], [0.510826, 1.897120, 0]])
    assert np.allclose(m @ m.T @ u, u * np.array(sigma) ** 2, atol=1e-4)
    assert vectors.where(F.col("word") == "owl").count() == 0
