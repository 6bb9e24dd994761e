"""Bursts, phrases, senses, fits to seen pairs and the stored vector index, against brute force and planted cases."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpusvec.operators.bursts import best_spans, word_bursts
from corpusvec.operators.phrases import with_phrases
from corpusvec.operators.senses import word_senses
from corpusvec.operators.vector_index import _best_of, _nearest_cells, build_index, neighbours
from corpusvec.operators.weighted_factors import fit_seen_cells


def test_best_spans_against_every_choice():
    rng = np.random.default_rng(2)
    # Whole gains make many ties.
    gains = rng.integers(-3, 6, (300, 8)).astype(float)
    choices = np.array(list(product([0, 1], repeat=8)))
    spans = (np.diff(np.pad(choices, ((0, 0), (1, 0))), axis=1) == 1).sum(1)
    sums = gains @ choices.T - 3.0 * spans
    got = best_spans(gains)
    for row, values in zip(got, sums):
        best = values.max()
        assert values[(choices == row).all(1)][0] == best
        assert row.sum() == choices[values == best].sum(1).min()


def test_planted_bursts(spark):
    rows = [("calm", y, 1000) for y in range(1990, 2010)]
    rows += [("fad", y, 100 if y in (1995, 1996, 2004) else 1) for y in range(1990, 2010)]
    rows += [("rare", 2000, 5), ("fad", 1700, 9000), ("fad", 2001, None), ("debt", 2000, -50), ("calm", 1850, -5)]
    table = spark.createDataFrame(rows, "word string, year int, occurrences bigint")
    got = {(r.word, r.first_year, r.last_year): r.strength for r in word_bursts(table).collect()}
    assert set(got) == {("fad", 1995, 1996), ("fad", 2004, 2004)}
    shares = np.array([(100 if y in (1995, 1996, 2004) else 1) for y in range(1990, 2010)])
    shares = shares / (1000 + shares + np.where(np.arange(1990, 2010) == 2000, 5, 0))
    gain = shares / shares.mean() * np.log(2) - 1
    assert got["fad", 1995, 1996] == pytest.approx(gain[5] + gain[6] - 3)
    doubled = word_bursts(table.withColumn("occurrences", F.col("occurrences") * 2).where("word <> 'rare'")).count()
    assert doubled == 2 and word_bursts(table.limit(0)).count() == 0


def test_phrases_grow_round_by_round(spark):
    lists = [(["new", "york", "city", "is", "big"], 30), (["the", "new", "york", "times"], 20), (["new", "york", "new", "york"], 5)]
    lists += [([w], 500) for w in ("is", "big", "the", "times")] + [(["city"], 20)] + [(["is", "the", "big"], 1), ([], 9), (["lone"], 0)]
    table = spark.createDataFrame(lists, "tokens array<string>, occurrences bigint")
    got = {tuple(r.tokens) for r in with_phrases(table, 1).collect()}
    assert {("new_york", "city", "is", "big"), ("the", "new_york", "times"), ("new_york", "new_york")} <= got
    # A phrase of the first round can be the start of a longer one.
    assert ("new_york_city", "is", "big") in {tuple(r.tokens) for r in with_phrases(table, 2).collect()}
    assert with_phrases(table.limit(0)).count() == 0


def test_two_planted_senses(spark):
    # Word 0 keeps company with 1-4 and 5-8, which do not know each other.
    pairs = {(0, j): 1.0 + j / 10 for j in range(1, 9)}
    pairs |= {(a, b): 2.0 for group in (range(1, 5), range(5, 9)) for a in group for b in group if a < b}
    cells = spark.createDataFrame([(i, j, v) for (a, b), v in pairs.items() for i, j in ((a, b), (b, a))] + [(0, 0, 1.0)], "i bigint, j bigint, value double")
    got = {r.j: (r.sense, r.value) for r in word_senses(cells, 9).where("i = 0").collect()}
    assert got == {j: (1 if j > 4 else 2, pairs[0, j]) for j in range(1, 9)}


def test_fit_to_seen_cells(spark):
    rng = np.random.default_rng(4)
    n, k = 12, 3
    weight = np.triu(rng.random((n, n)) * (rng.random((n, n)) < 0.5))
    weight += weight.T + np.eye(n)
    value = rng.normal(size=(n, n))
    value += value.T
    i, j = np.nonzero(weight)
    cells = spark.createDataFrame(pd.DataFrame({"i": i, "j": j, "value": value[i, j], "weight": weight[i, j]}))
    start = spark.createDataFrame(pd.DataFrame({"i": np.arange(n), "x": rng.normal(size=(n, k)).tolist()}))
    results = []
    for block in (1024, 0):  # in one task, and row by row
        fitted, errors = fit_seen_cells(cells, start, block)
        rows = fitted.orderBy("i").collect()
        a, b = np.array([r.a for r in rows]), np.array([r.b for r in rows])
        error = lambda a, b: (weight * (value - a @ b.T) ** 2).sum() + (a**2).sum() + (b**2).sum()
        assert errors == sorted(errors, reverse=True) and errors[-1] == pytest.approx(error(a, b))
        solve = lambda y: np.array([np.linalg.solve((y.T * weight[r]) @ y + np.eye(k), (y.T * weight[r]) @ value[r]) for r in range(n)])
        assert error(solve(b), b) > 0.999 * error(a, b) and error(a, solve(a)) > 0.999 * error(a, b)
        results.append(a @ b.T)
    assert np.allclose(*results)


def test_index_finds_most_neighbours(spark, scratch):
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(40, 8))
    x = middles[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 8))
    x[100:400] = x[99]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 8), (5002, (2 * x[99]).tolist())]
    build_index(spark.createDataFrame(rows, "doc_id bigint, vector array<double>"), f"{scratch}/index", cell_size=60)
    ids = np.array([*range(3000), 5002])
    unit = np.concatenate([x, x[99:100]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -2)
    tenth = dict(zip(ids.tolist(), np.sort(cosines, axis=1)[:, -10]))
    got = neighbours(spark, f"{scratch}/index", 10).toPandas()
    assert len(got) == 10 * 3001 and (got["id"] != got["neighbour"]).all()
    at = {i: n for n, i in enumerate(ids.tolist())}
    true = cosines[[at[i] for i in got["id"]], [at[i] for i in got["neighbour"]]]
    assert np.allclose(got["cosine"], true, atol=1e-9)
    assert (got["cosine"] >= got["id"].map(tenth) - 1e-6).mean() >= 0.9
    assert got[got["id"] == 5002].sort_values("pos")["neighbour"].tolist() == list(range(99, 109))
    exact = neighbours(spark, f"{scratch}/index", 10, probes=0, of=spark.createDataFrame([(3,), (150,)], "id bigint")).toPandas()
    for i in (3, 150):
        order = np.lexsort((ids, -cosines[i].round(9)))[:10]
        assert exact[exact["id"] == i].sort_values("pos")["neighbour"].tolist() == ids[order].tolist()


def test_each_cell_answers_a_query_in_one_row(spark, scratch):
    x = np.random.default_rng(7).normal(size=(400, 4))
    build_index(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "doc_id bigint, vector array<double>"), f"{scratch}/index", cell_size=100)
    stored = spark.read.parquet(f"{scratch}/index/cells")
    centres = np.stack([r.centre for r in spark.read.parquet(f"{scratch}/index/centres").orderBy("cell").collect()])
    asked = _nearest_cells(stored.drop("ids", "cell"), centres, 2)
    assert asked.count() == 800 and _best_of(asked, stored, 5).count() == 800
