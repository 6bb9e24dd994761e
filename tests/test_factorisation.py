import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusvec.operators.neighbours import nearest_neighbours
from corpusvec.operators.sizing import materialize
from corpusvec.operators.svd import truncated_svd
from corpusvec.plans import corpus_jobs as J


@pytest.fixture(scope="module")
def matrix(spark, small):
    cells = J.pmi_cells(spark, small).checkpoint(eager=True)
    n = J.standard_vocabulary(spark, small).count()
    dense = np.zeros((n, n))
    for r in cells.collect():
        dense[r.i, r.j] = r.value
    return cells, n, dense


def _signed(u):
    """Apply the sign rule to the columns of a dense U (largest |entry| at 9 decimals positive, lowest row on ties)."""
    out = u.copy()
    for c in range(u.shape[1]):
        mags = np.round(np.abs(u[:, c]), 9)
        row = int(np.flatnonzero(mags == mags.max())[0])
        if u[row, c] < 0:
            out[:, c] = -u[:, c]
    return out


def test_exact_svd_agrees_with_numpy(spark, matrix):
    cells, n, dense = matrix
    u, sigma = truncated_svd(spark, cells, n, 16)
    assert len(sigma) == 16
    s = np.linalg.svd(dense, compute_uv=False)
    assert np.allclose(sigma, s[: len(sigma)], rtol=1e-8)
    assert all(a >= b for a, b in zip(sigma, sigma[1:]))
    assert np.isclose(np.sum(s**2), np.sum(dense**2))
    rows = {r.i: r.u for r in u.collect()}
    assert set(rows) == {i for i in range(n) if np.any(dense[i] != 0)}
    mat = np.zeros((n, len(sigma)))
    for i, vec in rows.items():
        mat[i] = vec
    assert np.allclose(mat.T @ mat, np.eye(len(sigma)), atol=1e-8)
    assert np.allclose(dense @ dense.T @ mat, mat * np.array(sigma) ** 2, atol=1e-6 * sigma[0] ** 2)
    # Components with distinct singular values match NumPy's up to the sign rule.
    w, v = np.linalg.eigh(dense)
    order = np.argsort(-np.abs(w))[: len(sigma)]
    ref = _signed(v[:, order])
    gaps = np.diff(np.abs(w[order]))
    for c in range(len(sigma)):
        left = abs(gaps[c - 1]) if c > 0 else np.inf
        right = abs(gaps[c]) if c < len(gaps) else np.inf
        if min(left, right) > 1e-6 * sigma[0]:
            assert np.allclose(mat[:, c], ref[:, c], atol=1e-6)


def test_matrix_of_several_blocks(spark):
    # Two and a half thousand rows lie in three blocks; row 1500 has no cell.
    rng = np.random.default_rng(5)
    n = 2500
    i, j = rng.integers(0, n, (2, 60_000))
    keep = (i != 1500) & (j != 1500)
    dense = np.zeros((n, n))
    dense[i[keep], j[keep]] = rng.normal(size=keep.sum())
    for c in range(10):
        v = np.zeros(n)
        v[rng.choice(1500, 60, replace=False)] = rng.normal(size=60) / np.sqrt(60)
        dense += (-1) ** c * (40 + 3 * c) * np.outer(v, v)
    dense = dense + dense.T
    at = np.nonzero(dense)
    cells = materialize(spark.createDataFrame(pd.DataFrame({"i": at[0], "j": at[1], "value": dense[at]})))
    values, vectors = np.linalg.eigh(dense)
    order = np.argsort(-np.abs(values))[:12]
    u, sigma = truncated_svd(spark, cells, n, 12)
    rows = {r.i: r.u for r in u.collect()}
    assert set(rows) == set(range(n)) - {1500}
    got = np.array([rows.get(r, [0.0] * 12) for r in range(n)])
    assert np.allclose(sigma, np.abs(values[order]), rtol=1e-9)
    assert np.allclose(got, _signed(vectors[:, order]), atol=1e-6)
    _, rough = truncated_svd(spark, cells, n, 12, approximate=True)
    assert np.allclose(rough[:8], sigma[:8], rtol=1e-3)


def test_low_rank_and_empty_matrices(spark):
    # Rank two: of the four components asked for, two are left.
    cells = spark.createDataFrame([(0, 1, 3.0), (1, 0, 3.0), (5, 5, 0.0)], "i long, j long, value double")
    u, sigma = truncated_svd(spark, cells, 6, 4)
    assert np.allclose(sigma, [3.0, 3.0])
    rows = {r.i: r.u for r in u.collect()}
    assert set(rows) == {0, 1, 5} and np.allclose(rows[5], 0)
    u, sigma = truncated_svd(spark, cells.where("value = 0"), 6, 4)
    assert u.count() == 0 and sigma == []


def test_k_above_vocabulary_fails(spark, matrix):
    cells, n, _ = matrix
    with pytest.raises(ValueError):
        truncated_svd(spark, cells, n, n + 1)


def test_nearest_neighbours_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(60, 5))
    vecs[7] = 0.0
    rows = [(f"w{i:02d}", [float(x) for x in v]) for i, v in enumerate(vecs)]
    df = spark.createDataFrame(rows, "word string, vector array<double>")
    got = nearest_neighbours(df, 10, block_size=16).collect()
    words = [w for w, _ in rows]
    unit = {w: np.array(v) / np.linalg.norm(v) for w, v in rows if np.linalg.norm(v) > 0}
    expected = []
    for w in unit:
        cands = sorted(((-round(float(unit[w] @ unit[o]), 9), o) for o in unit if o != w))[:10]
        expected += [(w, p + 1, o) for p, (_, o) in enumerate(cands)]
    assert sorted((r.word, r.pos, r.neighbour) for r in got) == sorted(expected)
    assert "w07" not in {r.word for r in got} | {r.neighbour for r in got}
    assert len(words) == 60


def test_nearest_neighbours_ties_break_by_word(spark):
    # Repeated directions make exact cosine ties; blocks of two words force the
    # per-block candidates to be merged across many blocks.
    rows = [
        ("b", [1.0, 0.0]), ("a", [2.0, 0.0]), ("c", [1.0, 0.0]), ("d", [0.0, 3.0]),
        ("e", [1.0, 1.0]), ("f", [-1.0, 0.0]), ("g", [0.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "word string, vector array<double>")
    got = nearest_neighbours(df, 3, block_size=2).collect()
    by_word = {}
    for r in sorted(got, key=lambda r: (r.word, r.pos)):
        by_word.setdefault(r.word, []).append(r.neighbour)
    assert by_word["a"] == ["b", "c", "e"]
    assert by_word["e"] == ["a", "b", "c"]
    assert by_word["d"] == ["e", "a", "b"]
    assert by_word["f"] == ["d", "e", "a"]
    assert "g" not in by_word


def test_word_vectors_have_unit_columns(spark, small):
    vectors = J.word_vector_job(spark, small)
    mat = np.array([r.vector for r in vectors.collect()])
    assert np.allclose(np.linalg.norm(mat, axis=0), 1.0, atol=1e-8)
    lines = J.vector_text(spark, small).collect()
    parsed = {r.word: [float(x) for x in r.line.split(",")[1:]] for r in lines}
    ref = {r.word: r.vector for r in vectors.collect()}
    assert set(parsed) == set(ref)
    for w, v in ref.items():
        assert np.allclose(parsed[w], v, rtol=1e-6, atol=1e-12)
    assert vectors.where(F.size("vector") != mat.shape[1]).count() == 0


def test_per_corpus_vectors_match_single_corpus_runs(spark, small):
    from corpusvec.operators import deliveries
    from corpusvec.plans.jobs import VectorSettings, word_vectors
    from corpusvec.sources import tables as T

    got = {(r.corpus, r.word): (r.rank, r.vector) for r in J.vector_job_per_corpus(spark, small).collect()}
    vocabs = J.vocabulary_per_corpus(spark, small)
    five = deliveries.rows_with_corpus(T.fivegram_rows(spark, small), T.ngram_files(spark, small))
    sw = J._stopwords(spark, small)
    expected = {}
    for c in [r.corpus for r in vocabs.groupBy("corpus").count().where("count >= 16").collect()]:
        vocab = vocabs.where(F.col("corpus") == c).drop("corpus")
        vectors, _ = word_vectors(spark, five.where(F.col("corpus") == c), vocab, sw, VectorSettings("year > 1990", 16))
        expected.update({(c, r.word): (r.rank, r.vector) for r in vectors.collect()})
    assert set(got) == set(expected)
    for key, (rank, vec) in expected.items():
        assert got[key][0] == rank
        assert np.allclose(got[key][1], vec, atol=1e-8)


def _diagonal(spark, values, at=None):
    places = range(len(values)) if at is None else at
    return materialize(spark.createDataFrame([(int(i), int(i), float(v)) for i, v in zip(places, values)], "i bigint, j bigint, value double"))


def test_small_components_are_kept(spark):
    values = [1.0, 0.5, 1e-7, 1e-8]
    u, sigma = truncated_svd(spark, _diagonal(spark, values), 4, 4)
    assert np.allclose(sigma, values, rtol=1e-6)
    assert np.allclose([r.u for r in u.orderBy("i").collect()], np.eye(4), atol=1e-7)
    assert len(truncated_svd(spark, _diagonal(spark, [*values, 1e-10]), 5, 5)[1]) == 4
    # The same in a matrix of three blocks.
    u, sigma = truncated_svd(spark, _diagonal(spark, values, [3, 1100, 1101, 2400]), 2500, 6)
    assert np.allclose(sigma, values, rtol=1e-6)
    assert np.allclose([r.u for r in u.orderBy("i").collect()], np.eye(4), atol=1e-6)


def test_equal_components_give_a_result(spark):
    u, sigma = truncated_svd(spark, _diagonal(spark, [2.0] * 1300), 1300, 3)
    assert np.allclose(sigma, [2.0] * 3)
    got = np.array([r.u for r in u.collect()])
    assert np.allclose(got.T @ got, np.eye(3), atol=1e-8)
