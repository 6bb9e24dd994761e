"""Every text operator and every stage of the pipeline on rows without values, repeated rows, empty tables and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpusvec.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from corpusvec.llm.credentials import credentials_by_document, redact_live_credentials
from corpusvec.llm.decontamination import find_leaks
from corpusvec.llm.language_id import fit_filter, identify_language
from corpusvec.llm.near_copies import near_copy_groups
from corpusvec.llm.page_text import extract_page_text
from corpusvec.llm.personal_data import personal_data_by_document
from corpusvec.llm.piece_counts import count_pieces
from corpusvec.llm.repeated_text import remove_repeated, repeated_spans
from corpusvec.llm.vector_search import top_by_inner_product

#: Columns that the operators use themselves.
CLASHING = ["row", "kind", "start", "end", "fp", "rep", "label", "value", "component_id", "component", "ids", "id", "_id", "_live", "kept", "html", "g", "key", "owner", "matches"]
PASSAGE = "seven grey herons waited beside the frozen weir until noon came round again"
# All texts and the password are made up for the test.
ROWS = [
    (None, "a row without an id, password=hunter2hunter2", "en", "s"), (None, None, None, None), (1, None, "en", None), (2, "", None, "s"),
    (3, "the same row twice, with ordinary words", "en", "s"), (3, "the same row twice, with ordinary words", "en", "s"),
    (4, "the same row twice, with ordinary words", "en", None), (5, "long words and more " * 20_000, "en", "s"), (6, "12 34 !?", None, "s"),
    (7, f"before it {PASSAGE} and after it", "en", "s"), (8, "another text: token = 'abcd1234efgh' it says", "en", "s"),
]


@pytest.fixture(scope="module")
def docs(spark):
    table = spark.createDataFrame(ROWS, "doc_id bigint, text string, lang string, source string")
    return table.select("*", *[F.lit("clash").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, PASSAGE), (1, PASSAGE), (2, None), (None, "")], "item_id bigint, text string")


@pytest.fixture(scope="module")
def pieces():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_operators_give_every_row_a_result(spark, docs, pieces):
    operators = [
        personal_data_by_document, credentials_by_document, redact_live_credentials, near_copy_groups,
        lambda d: extract_page_text(d, "doc_id", "text"),
        lambda d: decode_documents(encode_documents(d, pieces), pieces), lambda d: count_pieces(d, pieces),
        lambda d: identify_language(d, fit_filter(d)),
    ]
    for number, operator in enumerate(operators):
        assert operator(docs).count() == len(ROWS), number
        assert operator(docs.limit(0)).count() == 0, number


def test_near_copies_without_an_id_have_no_group(docs):
    groups = {(r.doc_id, r.component_id) for r in near_copy_groups(docs).collect()}
    assert {(1, 1), (2, 1), (3, 3), (4, 3), (None, None)} <= groups


def test_repeated_text_leaks_and_vectors(spark, docs, benchmark):
    named = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    left = {r.doc_id: r.n_removed for r in remove_repeated(named, repeated_spans(named)).collect()}
    assert len(left) == 8 and left[5] > 300_000 and left[7] == 0
    assert remove_repeated(named.limit(0), repeated_spans(named.limit(0))).count() == 0
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()] == [(7, 1)]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None)], "vec_id bigint, embedding array<double>").withColumn("score", F.lit("clash"))
    assert [r.vec_id for r in top_by_inner_product(vectors, vectors.where("vec_id = 1"), 5).orderBy("rank").collect()] == [2, 2]
    assert top_by_inner_product(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_pipeline_stages(spark, docs, benchmark, scratch):
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    language, near, leaks, credentials, tokens = [stage for _, stage in corpus_pipeline.STAGES]
    ids = lambda table: sorted(r.doc_id for r in table.where("doc_id is not null").collect())
    assert ids(language(spark, docs, scratch)) == [3, 3, 4, 5, 7, 8]
    assert ids(near(spark, docs, scratch)) == [1, 3, 5, 6, 7, 8]
    assert ids(leaks(spark, docs, scratch)) == [1, 2, 3, 3, 4, 5, 6, 8]
    redacted = credentials(spark, docs, scratch).where("text like '%REDACTED%'").orderBy("doc_id").collect()
    assert [r.text for r in redacted] == ["a row without an id, password=[REDACTED]", "another text: token = '[REDACTED]' it says"]
    for stage in (language, near, leaks, credentials):
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
    assert tokens(spark, docs, scratch).count() == len(ROWS)


def test_whole_pipeline(spark, docs, benchmark, scratch):
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert sorted((r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()), key=str) == [3, 5, 8, None]


def test_filters_keep_clean_rows_that_share_an_id_or_have_none(spark, benchmark, scratch):
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    clean = ["a kettle sang while the baker counted loaves", "two surveyors measured the old harbour wall at dawn", "rain fell on the quiet orchard all week"]
    rows = [(1, clean[0]), (1, clean[1]), (None, clean[2]), (None, clean[2]), (2, clean[1]), (1, "12 34"), (None, "56 !?"), (1, PASSAGE), (None, f"so {PASSAGE}")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    language, near, leaks = [stage for _, stage in corpus_pipeline.STAGES[:3]]
    left = lambda table: sorted(((r.doc_id, r.text) for r in table.collect()), key=str)
    assert left(language(spark, docs, scratch)) == sorted([r for r in rows if r[1] not in ("12 34", "56 !?")], key=str)
    assert left(near(spark, docs.where(F.col("text").isin(clean)), scratch)) == sorted([(1, clean[0]), (1, clean[1]), (None, clean[2])], key=str)
    assert left(leaks(spark, docs, scratch)) == sorted([r for r in rows if PASSAGE not in r[1]], key=str)
