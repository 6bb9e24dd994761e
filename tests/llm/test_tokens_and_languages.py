import os
import random

import pytest
import tiktoken

from corpusvec.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents, read_ranks
from corpusvec.llm.language_id import fit_filter, held_out, identify_language
from corpusvec.llm.piece_counts import LongestMatchCounter, count_pieces


@pytest.fixture(scope="module")
def pieces():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def odd_texts(n):
    rng = random.Random(1)
    pool = [chr(c) for c in [*range(0x250), *range(0x2000, 0x2070), 0x85, 0x3000, 0xFEFF, 0x2581, 0x1F600, 0x4E2D, 0x661, 0x300]]
    return ["".join(rng.choices(pool, k=rng.randint(1, 40))) for _ in range(n)]


def test_ids_equal_those_of_another_encoder(pieces):
    ours = ByteBpe(pieces)
    other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    for text in [*odd_texts(3000), "a" * 20_000, "<|endoftext|> don't"]:
        ids = ours.encode(text).tolist()
        assert ids == other.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_documents_survive_the_round_trip(spark, pieces):
    texts = [None, "", "same", "same", "word " * 50_000, *odd_texts(20)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, ids int")
    got = {r.doc_id: bytes(r.decoded) for r in decode_documents(encode_documents(docs, pieces), pieces).collect()}
    assert got == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert encode_documents(docs.limit(0), pieces).count() == 0


def test_piece_counts_equal_greedy_search(spark, pieces):
    vocabulary, longest, counter = set(pieces), max(map(len, pieces)), LongestMatchCounter(pieces)

    def greedy(word):
        at = n = 0
        while at < len(word):
            at += next(k for k in range(min(longest, len(word) - at), 0, -1) if word[at : at + k] in vocabulary)
            n += 1
        return n

    for text in odd_texts(2000) + ["internationalisation", " strawberries", ""]:
        assert counter.count(text.encode()) == greedy(text.encode())
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b"), (3, "a b")], "doc_id bigint, text string")
    assert sorted(map(tuple, count_pieces(docs, pieces).collect())) == [(1, 0, 0), (2, 0, 0), (3, 2, 2), (3, 2, 2)]
    with pytest.raises(ValueError):
        LongestMatchCounter([b"a"])


def test_held_out_languages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = fit_filter(docs.where(~held_out(docs["doc_id"])))
    tested = docs.where(held_out(docs["doc_id"]) & docs["lang"].isNotNull() & (docs["n_chars"] > 40)).select("doc_id", "lang")
    rows = identify_language(docs, model).join(tested, "doc_id").collect()
    assert len(rows) > 30 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "42 !? \n"), (4, "a")], "doc_id bigint, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] in model.languages
    nothing = fit_filter(docs.limit(0))
    assert {r.lang_pred for r in identify_language(odd, nothing).collect()} == {"und"}


def test_more_languages_than_bits_in_a_mask(spark):
    rng = random.Random(2)
    # Made-up languages: each has words of its own.
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for i in range(70)}
    docs = spark.createDataFrame([(i, " ".join(w * 3), lang) for i, (lang, w) in enumerate(words.items())], "doc_id bigint, text string, lang string")
    model = fit_filter(docs)
    assert len(model.languages) == 70
    assert [r.lang_pred for r in identify_language(docs, model).orderBy("doc_id").collect()] == list(words)
