import os

import pytest
from pyspark.sql import functions as F

from corpusvec.operators.matrix import sparse_concat
from corpusvec.sources.stopwords import (
    read_stopword_file,
    stopword_table,
    stopword_table_trim_only,
    stopwords_for,
)
from corpusvec.sources.vocab_store import read_vocabulary, write_vocabulary

# Delivery lines made up for the test, deliberately broken in the ways real files can be.
UNTIDY = [
    "four\t1991\t7\t2", "six\t1991\t1\t1\t1\t9", '" hi there\t1991\t3\t1\t1', "bad\tx\t4\t1\t1",
    "big\t1991\t3000000000\t1\t1", "\t1991\t5\t1\t1", "", "cr\t1991\t1\t1\t1\r", "dec\t1991\t40.0\t1\t1",
    "pad\t 1991\t1\t1\t1", "huge\t1991\t99999999999999999999\t1\t1", "neg\t1991\t-3\t-1\t0",
]


def _lines(spark):
    return spark.createDataFrame([(7, i + 1, l) for i, l in enumerate(UNTIDY)], "file_id bigint, line_no bigint, line string")


def test_stopword_loaders(spark, scratch):
    path = os.path.join(scratch, "english.txt")
    with open(path, "w") as fh:
        fh.write("The\n  a \t\nDon't\n\n123\nthe\n")
    lines = read_stopword_file(spark, path)
    assert sorted(r.word for r in stopword_table(lines).collect()) == ["a", "dont", "the"]
    assert sorted(r.word for r in stopword_table_trim_only(lines).collect()) == ["", "123", "Don't", "The", "a", "the"]
    assert sorted(r.word for r in stopwords_for(lines, "english").collect()) == ["a", "dont", "the"]
    with pytest.raises(ValueError):
        stopwords_for(lines, "klingon")
    with pytest.raises(Exception):
        read_stopword_file(spark, os.path.join(scratch, "missing.txt")).collect()


def test_sparse_concat(spark):
    vec = "struct<size:int,indices:array<int>,values:array<double>>"
    df = spark.createDataFrame(
        [((3, [0, 2], [1.0, 2.0]), (2, [1], [5.0])), ((3, [], []), (2, [1], [5.0])), ((3, [], []), (2, [], []))],
        f"l {vec}, r {vec}",
    )
    got = [r.v for r in df.select(sparse_concat(F.col("l"), F.col("r")).alias("v")).collect()]
    assert (got[0].size, got[0].indices, got[0].values) == (5, [0, 2, 4], [1.0, 2.0, 5.0])
    assert (got[1].size, got[1].indices, got[1].values) == (5, [4], [5.0])
    assert got[2] is None


def test_vocabulary_store_round_trip(spark, scratch):
    vocab = spark.createDataFrame([("a", 5, 0.5, 0), ("b", 3, 0.3, 1)], "word string, cnt bigint, frequency double, rank bigint")
    path = os.path.join(scratch, "vocab")
    write_vocabulary(vocab, path)
    assert sorted(read_vocabulary(spark, path).collect()) == sorted(vocab.collect())
    empty = os.path.join(scratch, "empty")
    write_vocabulary(vocab.limit(0), empty)
    assert read_vocabulary(spark, empty).count() == 0
    with pytest.raises(Exception):
        read_vocabulary(spark, os.path.join(scratch, "nothing-here"))
