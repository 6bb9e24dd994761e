"""N-gram overlap groups, hard negatives and conversation repair against brute force, odd rows included."""

import hashlib
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpusvec.llm.conversation_repair import RepairTables, cheapest_repairs, conversation_report, repaired_turns, turn_faults
from corpusvec.llm.hard_negatives import exact_scores, mine_hard_negatives, primes_for, residues
from corpusvec.llm.ngram_overlap import ngram_overlap_groups


def overlap_groups(rows):
    sets = {}
    for i, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(len(words) - 3, 1))} if words else set()
    label = {i: i for i in sets}
    similar = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in similar:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_overlap_groups(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split())
    line = [word() + str(rng.randrange(40)) for _ in range(60)]
    rows = [(1, None), (2, ""), (3, " \t"), (4, "Oak elm"), (5, "oak ELM"), (6, "oak"), (7, "É a b c d"), (8, "é a b c d"), (9, "x " * 50_000)]
    for i in range(10, 130):  # near copies of near copies, some just below the limit
        new = list(line) if i % 3 else [word() for _ in range(rng.randrange(1, 90))]
        for _ in range(rng.randrange(4)):
            new[rng.randrange(len(new))] = word()
        rows.append((i, " ".join(new)))
        line = new if i % 20 == 0 else line
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").select("*", *[F.lit("clash").alias(c) for c in ("n", "key", "gram", "id", "component")])
    got = ngram_overlap_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == overlap_groups(rows)
    assert ngram_overlap_groups(docs.limit(0)).count() == 0


def test_overlap_of_repeated_rows_and_rows_without_id(spark):
    rows = [(3, "one two three four five")] * 2 + [(None, "one two three four five"), (None, "alone"), (4, "ONE two three four five"), (4, "another text")]
    got = ngram_overlap_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(((r.doc_id, r.component_id) for r in got), key=str) == sorted([(3, 3), (3, 3), (None, 3), (None, None), (4, 3), (4, 4)], key=str)


@pytest.mark.parametrize("largest", [1, 300, 10**7])
def test_scores_from_residues_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest, (n, 96), endpoint=True) for n in (7, 11))
    a[0], b[0], b[1] = largest, largest, -largest
    primes = primes_for(96, largest)
    assert (exact_scores(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()


def hard_negatives(rows, every):
    rows = [(i, [int(np.floor(256 * x)) for x in v], y) for i, v, y in rows if None not in (i, v, y) and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for i, v, y in rows:
        if i % every:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), j, z) for j, w, z in rows if j != i and len(v) == len(w))
        for s, j, _ in [r for r in scored if r[2] == y][:5]:
            window = [(t, k) for t, k, z in scored if z != y and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out += [(i, j, n + 1, k, -s, -t) for n, (t, k) in enumerate(window)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(8)
    # Coarse values give many equal scores.
    rows = [(i, (rng.integers(-3, 4, 6) / 4).tolist(), int(rng.integers(3))) for i in range(200)]
    rows += [(200, None, 1), (201, [], 1), (202, [0.5, None] * 3, 1), (203, [float("nan")] * 6, 1), (205, [0.5] * 6, None), (210, [0.25, 1.0], 1), (211, [0.5, 1.0], 1), (212, [0.25, 0.5], 2), (None, [0.5] * 6, 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").withColumn("rows", F.lit("clash"))
    got = mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == hard_negatives(rows, 10)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def best_edits(symbols):
    """The least (cost, edits) over all edits with at most two insertions in a row; a symbol is (role initial, cut off) or None."""
    after, state = {"": "u", "s": "u", "u": "a", "a": "u"}, {"": (0, "")}

    def insert(state):
        for _ in range(2):
            for s, (cost, edits) in list(state.items()):
                new = after[s]
                state[new] = min(state.get(new, (10**9, "")), (cost + 5, edits + "I"))
        return state

    state = insert(state)
    for symbol in symbols:
        now = {}
        for s, (cost, edits) in state.items():
            options = [(s, cost + 2, "D")]
            if symbol:
                role, more = symbol[0], 5 * symbol[1]
                options.append((after[s], cost + 1 + more, "R"))
                if role == after[s] or (role == "s" and s == ""):
                    options.append((role, cost + more, "K"))
            for to, c, e in options:
                now[to] = min(now.get(to, (10**9, "")), (c, edits + e))
        state = insert(now)
    cost, edits = min(state[s] for s in ("", "a") if s in state)
    return edits, cost


def test_cheapest_edits():
    kinds = [*product("sua?", (0, 1)), None]
    number = lambda k: 8 if k is None else "sua?".index(k[0]) + 4 * k[1]
    tables, rng = RepairTables(), random.Random(3)
    cases = [list(c) for n in range(4) for c in product(kinds, repeat=n)] + [rng.choices(kinds, k=rng.randrange(4, 30)) for _ in range(500)]
    for case in cases:
        assert tables.cheapest_edits(np.array([number(k) for k in case], np.int64)) == best_edits(case), case


def test_conversation_report(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Good day."), (1, 2, "assistant", "Good day."), (1, 5, "user", " \t"),
        (2, None, "assistant", "No number."), (2, 3, "tool", "Is that so?"), (3, None, None, None), (4, 7, "user", "Cut off in the"), (None, 1, "user", "Lost."),
        (5, 1, "user", "Long. " * 100_000), (5, 2, "assistant", "Yes."),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("kind", F.lit("clash"))
    everyone = table.select("conv_id").unionAll(spark.createDataFrame([(6,)], "conv_id bigint"))
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(table, everyone).collect()}
    assert got == {
        1: (2, 1, 1, 0, 1 + 0, 4, "KKKDD", sha("system:Be brief.", "user:Hello there!", "assistant:Good day.")),
        2: (0, 0, 0, 0, 1, 2, "RR", sha("user:No number.", "assistant:Is that so?")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 1, 0, 2, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "Long. " * 100_000, "assistant:Yes.")),
        6: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    repaired = repaired_turns(table, cheapest_repairs(turn_faults(table))).where("conv_id = 2").orderBy("place").collect()
    assert [(r.place, r.role, r.text) for r in repaired] == [(1, "user", "No number."), (2, "assistant", "Is that so?")]
    assert conversation_report(table.limit(0), table.limit(0)).count() == 0
