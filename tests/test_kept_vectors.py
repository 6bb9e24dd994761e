"""Vectors of rare words, choice of the dimension, vectors kept up to date, and changes of the vocabulary by day."""

import datetime

import numpy as np
import pytest

from compare import diff
from corpusvec.operators.dimension_choice import dimension_errors
from corpusvec.plans import corpus_jobs as J
from corpusvec.plans import delivered_vectors
from corpusvec.sources import tables as T
from corpusvec.sources.stopwords import stopwords_for


def _dense(cells, n):
    m = np.zeros((n, n))
    for r in cells.collect():
        m[r.i, r.j] = r.value
    return m


def _cells(spark, m):
    return spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "i bigint, j bigint, value double")


def test_dimension_errors_against_dense_matrices(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(11, 3))
    a, b = (base @ np.diag([9, -5, 2]) @ base.T + (x := rng.normal(size=(11, 11))) + x.T for _ in range(2))
    rows = dimension_errors(spark, _cells(spark, a), _cells(spark, b), 11).collect()
    values, vectors = np.linalg.eigh(a)
    order = np.argsort(-abs(values))
    assert [r.dimension for r in rows] == [1, 2, 4, 8]
    for r in rows:
        c = order[: r.dimension]
        near = vectors[:, c] * values[c] @ vectors[:, c].T
        assert r.error_seen == pytest.approx(((a - near) ** 2).sum() / (a**2).sum(), abs=2e-6)
        assert r.error_unseen == pytest.approx(((b - near) ** 2).sum() / (b**2).sum(), abs=2e-6)
    assert [r.dimension for r in rows if r.best] == [min(rows, key=lambda r: r.error_unseen).dimension]
    none = spark.createDataFrame([], "i bigint, j bigint, value double")
    # Equal singular values stay together: one dimension of the identity is all of it.
    assert [tuple(r) for r in dimension_errors(spark, _cells(spark, np.eye(2)), none, 2).collect()] == [(1, 0.0, None, False), (2, 0.0, None, False)]
    assert [tuple(r) for r in dimension_errors(spark, none, _cells(spark, np.eye(2)), 2).collect()] == [(1, None, 1.0, True), (2, None, 1.0, False)]


def test_vectors_follow_a_delivery(spark, small, scratch):
    sw = stopwords_for(T.stopword_lines(spark, small), J.STOPWORD_LIST)
    vocab = J.standard_vocabulary(spark, small, sw)
    n, rows, root = vocab.count(), T.fivegram_rows(spark, small), f"{scratch}/vectors"
    delivered = J.tsv_ingest(spark, small).where("n = 5")
    delivered_vectors.first_vectors(spark, rows, vocab, sw, root, J.AFTER_1990)
    before = sorted(delivered_vectors.current_vectors(spark, vocab, root).collect())
    assert delivered_vectors.add_delivery(spark, delivered.limit(0), vocab, sw, root, J.AFTER_1990) == 0
    assert sorted(delivered_vectors.current_vectors(spark, vocab, root).collect()) == before
    assert delivered_vectors.add_delivery(spark, delivered, vocab, sw, root, J.AFTER_1990) > 0
    after = sorted(delivered_vectors.current_vectors(spark, vocab, root).collect())
    assert delivered_vectors.add_delivery(spark, delivered, vocab, sw, root, J.AFTER_1990) == 0
    assert sorted(delivered_vectors.current_vectors(spark, vocab, root).collect()) == after != before

    both = rows.select("ngram", "year", "occurrences").unionByName(delivered.select("ngram", "year", "occurrences"))
    m = _dense(J.pmi_matrix(both, vocab, sw, J.VectorSettings(J.AFTER_1990), n), n)
    u = np.zeros((n, 16))
    for r in after:
        u[r["rank"]] = r.vector
    assert {r["rank"] for r in after} == set(np.flatnonzero(m.any(0)))
    assert np.allclose(u.T @ u, np.eye(16), atol=1e-6)
    assert ((m @ u) ** 2).sum() >= 0.9999 * (np.linalg.svd(m, compute_uv=False)[:16] ** 2).sum()
