"""Jobs on files and documents, vector alignment and year ranges, on small made-up tables."""

import json

import numpy as np
import pytest

from conftest import ngram_df, words_df
from corpusvec.operators.alignment import align_vectors
from corpusvec.operators.document_ngrams import count_ngrams, mean_vectors
from corpusvec.operators.pairs import count_pairs, near_pair_frequencies, pair_counts, pair_vocab_encode, skipgram_records
from corpusvec.plans.file_jobs import run_vector_file, run_vocabulary_file


def _documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_ngrams_stay_within_lines(spark):
    docs = _documents(spark, ["a b  c\nd e", "a b", None, "", " \n\n "])
    got = {r.ngram: r.occurrences for r in count_ngrams(docs, 2).collect()}
    assert got == {"a b": 2, "b c": 1, "d e": 1}
    assert {r.ngram: r.occurrences for r in count_ngrams(docs, 1).collect()} == {"a": 2, "b": 2, "c": 1, "d": 1, "e": 1}
    assert count_ngrams(docs, 5).count() == 0


def test_document_vectors_are_means(spark):
    vectors = spark.createDataFrame([("oak", [1.0, 0.0]), ("elm", [0.0, 3.0])], "word string, vector array<double>")
    docs = _documents(spark, ["Oak, oak\nELM! birch", "birch", None, ""])
    got = {r.doc_id: (r.tokens, r.vector) for r in mean_vectors(docs, vectors).collect()}
    assert got[0][0] == 3 and got[0][1] == pytest.approx([2 / 3, 1.0])
    assert [got[i] for i in (1, 2, 3)] == [(0, None)] * 3
    assert {r.tokens for r in mean_vectors(docs, vectors.limit(0)).collect()} == {0}


def test_alignment_undoes_a_turn(spark):
    rng = np.random.default_rng(3)
    old = rng.normal(size=(30, 4))
    turn, _ = np.linalg.qr(rng.normal(size=(4, 4)))
    frame = lambda m: spark.createDataFrame([(f"w{i}", [float(x) for x in v]) for i, v in enumerate(m)], "word string, vector array<double>")
    new = np.vstack([old @ turn, rng.normal(size=(1, 4)), np.zeros((1, 4))])
    got = {r.word: r for r in align_vectors(frame(new), frame(old), 4).collect()}
    for i in range(30):
        assert got[f"w{i}"].vector == pytest.approx(old[i].tolist()) and got[f"w{i}"].similarity == pytest.approx(1.0)
    assert got["w30"].similarity is None and got["w31"].similarity is None
    assert np.linalg.norm(got["w30"].vector) == pytest.approx(np.linalg.norm(new[30]))


@pytest.mark.parametrize("literal_limit", [100, 0])
def test_near_pairs_skip_stopwords_and_count_unknown_words(spark, literal_limit):
    vocab = spark.createDataFrame([("a", 0, 0.5), ("c", 1, 0.2), ("d", 2, 0.1)], "word string, rank bigint, frequency double")
    rows = ngram_df(spark, [("a the b c d", 2000, 6), ("a d", 2000, None)])
    got = {(r.w1, r.w2): (r.cnt, r.near_cnt) for r in near_pair_frequencies(rows, vocab, words_df(spark, ["the"]), None, 3, 2, literal_limit).collect()}
    assert got == {("a", "c"): (6, 3.0), ("a", "d"): (6, None), ("c", "d"): (6, 6.0)}


@pytest.mark.parametrize("far", [3, 5_000])
def test_pairs_counted_in_batches_equal_joined_ones(spark, far):
    # Made-up n-grams: letters that turn plain in lower case, tabs, repeats, empty and missing texts, null and negative weights.
    texts = [("Oak elm, \u0130vy oa\tk oak", 2), ("\u212aale  oak", 3), ("elm oak", None), ("elm oak", -4), ("", 1), (None, 1), ("birch", 1), ("\u00e9elm ivy kale elm", 2**40)]
    rows = ngram_df(spark, [(t, 2000, n) for t, n in texts])
    ranks = {"oak": 0, "elm": 1, "ivy": 2, "kale": far}
    vocab = spark.createDataFrame([(w, r, 0.1) for w, r in ranks.items()], "word string, rank bigint, frequency double")
    joined = pair_counts(pair_vocab_encode(skipgram_records(rows), vocab, 4)).collect()
    assert sorted(map(tuple, count_pairs(rows, ranks).collect())) == sorted(map(tuple, joined)) and len(joined) > 5


def test_tokens_are_paired_as_they_are(spark):
    lists = spark.createDataFrame([(["new_york", "new", "new_york"], 2), ([], 1), (["new"], 5)], "tokens array<string>, occurrences bigint")
    got = {(r.r1, r.r2): r.cnt for r in count_pairs(lists, {"new_york": 0, "new": 1}, "tokens").collect()}
    assert got == {(0, 1): 2, (0, 0): 2, (1, 0): 2}


def test_jobs_run_from_config_files(spark, scratch):
    # Delivered files with a header line, a byte-order mark and a compressed part.
    ones = [("moss", 9), ("fern", 8), ("wall", 7), ("the", 99)]
    lines = [f"{w}\t2000\t{n}\t1\t1" for w, n in ones]
    text = lambda rows: spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.mode("append")
    text(["ngram\tyear\toccurrences\tpages\tbooks"] + lines[:2]).text(f"{scratch}/1gram")
    text(lines[2:]).option("compression", "gzip").text(f"{scratch}/1gram")
    text(["\ufeff"]).text(f"{scratch}/1gram")
    text(["moss the fern wall moss\t2000\t3\t1\t1\r", "fern wall\t1980\t3\t1\t1"]).text(f"{scratch}/5gram")
    text(["The"]).text(f"{scratch}/stop.txt")
    common = {"filter": "year > 1990", "stopwordsList": f"{scratch}/stop.txt"}
    vocabulary = common | {"inputLoc": f"{scratch}/1gram", "maxWords": 9, "unigramdb": f"{scratch}/vocabulary"}
    vectors = common | {"inputLoc": f"{scratch}/5gram", "frequencyDBLoc": f"{scratch}/vocabulary", "dimension": 2, "outputLoc": f"{scratch}/vectors"}

    def config(name, settings):
        text([json.dumps(settings)]).text(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_vector_file(spark, config("early", vectors))
    got = run_vocabulary_file(spark, config("vocabulary.json", vocabulary))
    assert [(r.word, r.cnt, r.rank) for r in got.orderBy("rank").collect()] == [("moss", 9, 0), ("fern", 8, 1), ("wall", 7, 2)]
    assert {r.word for r in run_vector_file(spark, config("vectors.json", vectors)).collect()} == {"moss", "fern", "wall"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_vocabulary_file(spark, config("lost", vocabulary | {"stopwordsList": f"{scratch}/none.txt"}))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run_vocabulary_file(spark, f"{scratch}/vocabulary.json")
    with pytest.raises(ValueError, match="missing_key"):
        run_vocabulary_file(spark, config("short", common))
