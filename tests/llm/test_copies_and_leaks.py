"""Near copies, repeated passages, benchmark leaks and vector search against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from corpusvec.llm.decontamination import find_leaks
from corpusvec.llm.near_copies import allocate, bit_statistics, fingerprints, near_copy_groups, near_links
from corpusvec.llm.components import connected_components
from corpusvec.llm.repeated_text import remove_repeated, repeated_spans
from corpusvec.llm.vector_search import top_by_inner_product


def components(ids, prints, bits):
    ids, prints = np.array(ids), np.array(prints, np.int64).view(np.uint64)
    near, label = np.bitwise_count(prints[:, None] ^ prints[None]) <= bits, ids
    while (new := np.where(near, label[None], 2**62).min(1)).tolist() != label.tolist():
        label = new
    return dict(zip(ids.tolist(), label.tolist()))


def test_near_copy_groups(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs = docs.unionAll(spark.createDataFrame([(9001, None), (9002, ""), (9003, "One"), (9004, "one")], docs.schema))
    rows = near_copy_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == components([r.doc_id for r in rows], [r.fp for r in rows], 3)
    assert {r.doc_id: r.fp for r in rows if r.doc_id in (9001, 9002)} == {9001: 0, 9002: 0}
    assert near_copy_groups(docs.limit(0)).count() == 0


def test_hot_keys_lose_no_link(spark):
    rng = random.Random(4)
    # Many fingerprints around one centre share every key.
    values = sorted({sum(1 << b for b in rng.sample(range(0, 64, 3), rng.randint(0, 7))) for _ in range(300)})
    values = [v - (v >> 63 << 64) for v in values]
    prints = spark.createDataFrame(list(enumerate(values)), "rep bigint, fp bigint")
    want = components(range(len(values)), values, 3)
    for block in (7, 1000):
        got = dict(map(tuple, connected_components(near_links(prints, 3, block)).collect()))
        assert {i: got.get(i, i) for i in want} == want


@pytest.mark.parametrize("n", [10**3, 10**7, 10**10])
def test_limits_add_up(spark, small, n):
    prints = fingerprints(spark.read.parquet(f"{small}/documents.parquet"))
    count, both = bit_statistics(prints)
    plan = allocate(n, both * n / count, 3)
    # With m groups, limits of 3 - m + 1 in all leave no pair out; groups without limit count -1.
    assert sum(t + 1 for _, t in plan) == 4


def cut(rows, length, keep_first):
    places, texts = defaultdict(list), {i: (t or "").encode() for i, t in rows}
    for i, b in sorted(texts.items()):
        for p in range(len(b) - length + 1):
            places[b[p : p + length]].append((i, p))
    gone = {i: bytearray(len(b)) for i, b in texts.items()}
    for at in places.values():
        for i, p in at[1:] if keep_first else at if len(at) > 1 else []:
            gone[i][p : p + length] = b"\1" * length
    return {i: bytes(c for c, g in zip(b, gone[i]) if not g) for i, b in texts.items()}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("sorted_stretches", [1, 1000])
def test_repeated_text(spark, keep_first, sorted_stretches):
    rng = random.Random(3)
    parts = ["".join(rng.choices("abé ", k=rng.randint(0, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 5))) + rng.choice(["", "x"])) for i in range(100)] + [(900, None), (901, "a" * 500), (902, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = remove_repeated(docs, repeated_spans(docs, 24, keep_first, short=10, sorted_stretches=sorted_stretches))
    assert {r.doc_id: bytes(r.kept) for r in kept.collect()} == cut(rows, 24, keep_first)


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_text_in_rows_that_share_an_id_or_have_none(spark, keep_first):
    rng = random.Random(5)
    one, two, three, four = ("".join(rng.choices("abcdefgh ", k=90)) for _ in range(4))
    # Each text with the number of the text it counts as: equal rows with one id are one text.
    rows = [(1, one + two, 0), (1, one + two, 0), (1, three, 1), (2, two + "x" + four, 2), (None, four, 3), (None, three + one[:40], 4), (None, "z" + four, 5), (None, "z" + four, 6), (3, None, 7)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in remove_repeated(docs, repeated_spans(docs, 24, keep_first, short=10)).collect()]
    assert len(got) == len(rows)
    if keep_first:
        assert got.count((1, 180, (one + two).encode())) == 2 and (1, 90, three.encode()) in got
        assert b"".join(k for _, _, k in got).count(four.encode()) == 1
        assert sorted(k for i, n, k in got if i is None and n != 91) == [b"", b""]
    else:
        want = cut([(key, text) for _, text, key in rows], 24, False)
        assert sorted(k for _, _, k in got) == sorted(want[key] for _, _, key in rows)


def test_benchmark_leaks_are_found_despite_edits(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("aeioubdlnrst", k=rng.randint(2, 7)))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 60)))) for i in range(60)] + [(98, "two words"), (99, None)]
    docs = []
    for i, text in items[:60]:
        words = text.split()
        for _ in range(len(words) // 8):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, " ".join([*(word() for _ in range(50)), *words, *(word() for _ in range(50))])))
    docs += [(1000 + i, " ".join(word() for _ in range(300))) for i in range(50)] + [(2000, None), (2001, ""), (2002, "two words")]
    schema = "bigint, text string"
    found = find_leaks(spark.createDataFrame(docs, f"doc_id {schema}"), spark.createDataFrame(items, f"item_id {schema}")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert (2002, 98) in pairs
    pairs.remove((2002, 98))
    assert len(pairs) >= 0.95 * 60 and all(d == i for d, i in pairs)
    assert all(r.similarity >= 0.8 for r in found)


def test_benchmark_leaks_in_scripts_without_spaces(spark):
    items = [(1, "长江上的旧渡船每天早晨六点出发"), (2, "古い橋のそばで三人の漁師が朝まで待っていた")]
    docs = [(1, f"他说，{items[0][1]}，然后回家。"), (2, f"昨日、{items[1][1][:12]}、{items[1][1][12:]}そうだ。"), (3, "今天的天气很好，我们去公园散步。")]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0)]


def test_vector_search_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(0, 0.3, (300, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [float("nan")] * 6), (1002, [None] * 6), (1003, []), (1004, [9.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, top_by_inner_product(table, table.where("vec_id % 50 = 0"), 5).collect()))
    whole = np.floor(256 * vectors).astype(np.int64)
    want = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want += [(q, r, int(i), int(scores[i])) for r, i in enumerate(best, 1)]
    assert got == want


def test_short_benchmark_items_match_word_for_word(spark):
    items = [(1, "Is water wet?"), (2, "yes"), (3, "is WATER wet"), (4, "?!"), (5, None), (6, "no such words here")]
    docs = [(1, "He asked: is water, wet. Is water wet"), (2, "Yes, water is wet."), (3, "is water not wet"), (4, ""), (5, None), (6, "yes " * 3000)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 2, 5, 0, 1.0), (1, 3, 2, 5, 0, 1.0), (2, 2, 0, 1, 0, 1.0), (6, 2, 0, 1, 0, 1.0)]


def test_benchmark_leaks_against_every_stretch(spark):
    rng = np.random.default_rng(12)
    draw = lambda n: [f"v{x}" for x in rng.integers(0, 400, n)]
    items = {i: draw(rng.integers(8, 40)) for i in range(60)}
    docs = {}
    for d in range(150):
        passage = list(items[d % 60])
        for _ in range(rng.integers(0, max(len(passage) // 6, 1) + 2)):  # one edit too many for some
            at = rng.integers(0, len(passage))
            passage[at : at + rng.integers(0, 2)] = draw(rng.integers(0, 2))
        docs[d] = draw(30) + passage + draw(20)

    def fewest_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, word in enumerate(item, 1):
            above, row = row, [i]
            for j, other in enumerate(text, 1):
                row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
        return min(row)

    expected = {(d, i): e for d, text in docs.items() for i, item in items.items() if i == d % 60 and (e := fewest_edits(item, text)) <= len(item) // 5}
    tables = [spark.createDataFrame([(k, " ".join(w)) for k, w in t.items()], f"{name} bigint, text string") for t, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(*tables).collect()}
    assert set(found) <= set(expected) and len(found) >= 0.95 * len(expected) > 50
    assert all(found[k] >= expected[k] for k in found) and sum(found[k] == expected[k] for k in found) >= 0.95 * len(found)
