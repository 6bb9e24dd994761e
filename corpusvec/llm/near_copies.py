"""Near copies by SimHash: 64-bit fingerprints that differ in few bits.

The bits are put into groups, correlated ones together. Two fingerprints within
``max_bits`` are within a group's own limit in at least one group, if the limits
add up to ``max_bits`` less the number of groups plus one. A dynamic programme
gives each group the limit that keeps the expected number of candidates low,
and only fingerprints that meet in a group are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices
from corpusvec.llm.components import connected_components
from corpusvec.operators.sizing import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Fingerprints that are compared in one piece of work; more that share a key are split into blocks.
BLOCK = 2_000


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: bit i is 1 if it is 1 in over half of the shingles' hashes; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()  # on bytes, both know ASCII alone
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = len(words) - k + 1
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[k - 1 :].tolist())), np.uint64, n)
    # Counting byte values first makes the cost per bit independent of the length.
    octets = hashes.view(np.uint8).reshape(n, 8)
    counts = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BITS_OF_BYTE for i in range(8)])
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)``, the fingerprint as a signed long. Null counts as empty; equal rows stay separate."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = np.array([fingerprint(t or "", words_per_shingle) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return id_and_text(docs, id_col, text_col).mapInArrow(compute, "doc_id bigint, fp bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, how many have both."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((64, 64), np.int64)
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n, both = n + len(bits), both + (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *range(4096)]), pa.array([n, *both.ravel()])], ["cell", "n"])

    cells = dict(prints.select("fp").mapInArrow(add, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect())
    return cells.get(-1, 0), np.array([cells.get(i, 0) for i in range(4096)], np.float64).reshape(64, 64)


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Groups of nearly equal size: each starts with the first free bit and takes the free bits most correlated with its own."""
    share = both.diagonal() / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    tie = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(64)), []
    for g in range(groups):
        own = [free.pop(0)]
        while len(own) < (64 + g) // groups:
            own.append(free.pop(int(np.argmax([tie[b, own].sum() for b in free]))))
        out.append(own)
    return out


def allocate(n: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """Bit groups with their limits, by the least expected work; a group without limit is never probed.

    Work is the number of keys written plus the pairs expected to meet, from
    how often two fingerprints differ in each bit.
    """
    share = both.diagonal() / max(n, 1)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for m in range(1, max_bits + 2):
        groups = group_bits(n, both, m)
        total = max_bits - m + 1
        # plans[s]: the least work of the groups so far whose limits add up to s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for bits in groups:
            near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the group
            for b in bits:
                differ = 2 * share[b] * (1 - share[b])
                near = np.convolve(near, [1 - differ, differ])
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (work, limits) in plans.items():
                for t in range(-1, max_bits + 1):
                    more = 0.0 if t < 0 else n * sum(comb(len(bits), i) for i in range(t + 1)) + n * n / 2 * near[: t + 1].sum()
                    if work + more < step.get(s + t, (float("inf"),))[0]:
                        step[s + t] = (work + more, [*limits, t])
            plans = step
        work, limits = plans[total]
        if work < best[0]:
            best = (work, [(g, t) for g, t in zip(groups, limits, strict=True) if t >= 0])
    return best[1]


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def keys(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """For each fingerprint and group, its own key and those within the group's limit (``probe``)."""

    def within(g: int, bits: list[int], limit: int) -> Column:
        own = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [_signed(sum(1 << b for b in some)) for t in range(limit + 1) for some in combinations(bits, t)]
        flipped = F.array(*[F.lit(x).cast("bigint") for x in flips])
        return F.transform(flipped, lambda x: F.struct(F.lit(g).alias("g"), own.bitwiseXOR(x).alias("key"), (x != 0).alias("probe")))

    rows = [within(g, bits, limit) for g, (bits, limit) in enumerate(plan)]
    return prints.select("fp", "rep", F.explode(F.concat(*rows)).alias("k")).select("fp", "rep", "k.*")


def _link_runs(fp: np.ndarray, rep: np.ndarray, probe: np.ndarray, run: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints of each run of equal ``run`` values; one link for each id that is not its component's root."""
    root = np.arange(len(fp))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    at, apart = np.arange(len(fp)), 1
    while len(at := at[at + apart < len(fp)]) and len(at := at[run[at] == run[at + apart]]):
        other = at + apart
        near = (np.bitwise_count(fp[at] ^ fp[other]) <= max_bits) & ~(probe[at] & probe[other]) & (root[at] != root[other])
        for a, b in zip(at[near].tolist(), other[near].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        if near.any():
            while (up := root[root]).tolist() != root.tolist():
                root[:] = up
        apart += 1
    tied = np.flatnonzero(root != np.arange(len(fp)))
    return rep[tied], rep[root[tied]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that join all of ``prints(fp, rep)`` within ``max_bits``, directly or over others.

    A key shared by more than ``block`` fingerprints is split into blocks, and
    each pair of blocks is work of its own, so no task holds a whole hot key.
    Within such work only the links that hold it together are kept.
    """
    plan = allocate(*bit_statistics(prints), max_bits)
    rows = keys(prints, plan)
    hot = materialize(rows.groupBy("g", "key").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).where("blocks > 1"), "hot-keys")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j))
    units = rows.join(hot, ["g", "key"], "left").withColumn("part", F.explode(F.coalesce(F.when(F.col("blocks").isNotNull(), pairs), F.array(F.lit(0)))))
    units = units.select(F.xxhash64("g", "key", "part").alias("unit"), "fp", "rep", "probe").repartition("unit").sortWithinPartitions("unit")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(columns: list[np.ndarray]) -> pa.RecordBatch:
            unit, fp, rep, probe = columns
            a, b = _link_runs(fp.view(np.uint64), rep, probe, unit, max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held: list[list[np.ndarray]] = []  # rows of the unit that may go on in the next batch
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if not batch.num_rows:
                continue
            if held and held[-1][0][-1] == columns[0][-1]:
                held.append(columns)
                continue
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            held.append([c[:cut] for c in columns])
            yield out([np.concatenate(c) for c in zip(*held)])
            held = [[c[cut:] for c in columns]]
        if held:
            yield out([np.concatenate(c) for c in zip(*held)])

    return units.mapInArrow(link, "a bigint, b bigint")


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints that differ in at most ``max_bits`` bits, the document's own
    included. Texts without words share fingerprint 0 and are linked like others.
    A row without an id links nothing; it has the component of equal fingerprints, or null.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct.where("rep is not null"), max_bits))
    groups = materialize(
        distinct.join(linked, distinct["rep"] == linked["id"], "left").select("fp", F.coalesce("component", "rep").alias("component_id")), "near-copy-groups"
    )
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")
