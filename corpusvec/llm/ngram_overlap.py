"""Groups of documents that share most of their n-grams, by a similarity join on Jaccard similarity.

A document is the set of its distinct runs of four words. Exact copies are one
set. All n-grams stand in one global order, rare ones first, so two similar sets
share one of their first n-grams. The order is cut into fragments of about equal
weight. Sets that met are compared fragment by fragment: each fragment's overlap
is counted on its own, and the counts of a pair are added up.

Sets that are known to hang together are not compared again, so a large group of
near copies costs about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices
from corpusvec.llm.components import connected_components
from corpusvec.operators.sizing import broadcast_if_bounded, materialize

NGRAM_WORDS = 4
#: Similar means: the overlap is at least this many hundredths of the union.
PERCENT = 85
#: Pieces of the global order.
FRAGMENTS = 8
SEED = 42
#: Words whose hashes a task remembers.
KNOWN_WORDS = 1_000_000
#: Sets that share an n-gram and are met in one piece of work; more of them are split.
BLOCK = 2_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word, SEED)
        return value


def ngram_set(text: str | None, hashes: dict[bytes, int], words_per_ngram: int = NGRAM_WORDS) -> np.ndarray:
    """Ascending hashes of a text's distinct n-grams; a shorter text is one n-gram, a text without words has none."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII alone
    if not words:
        return np.empty(0, np.int64)
    each = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(words_per_ngram, len(words))
    grams = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        grams = (grams ^ each[i : i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams.view(np.int64))


def _least(n, percent: int):
    """The overlap that a set of ``n`` n-grams has with any similar set at least; numbers and columns alike."""
    return -(-n * percent // 100)


def _sets(docs: DataFrame, words_per_ngram: int, percent: int) -> DataFrame:
    """``(doc_id, n, key, first)``: the size of each document's set, a hash that equal sets share, and about a quarter of the n-grams.

    ``first`` has those with the smallest hashes; a task gives it once for equal
    sets. Of two similar sets, each lacks at most ``n - least(n)`` of the other's
    n-grams. So the first ``n / 8`` n-grams that they share are within that many
    places more, in both.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        hashes, seen = _WordHashes(), set()
        for batch in batches:
            for part in slices(batch):
                sizes, keys, first = [], [], []
                for text in part.column(1).to_pylist():
                    own = ngram_set(text, hashes, words_per_ngram)
                    n, key = len(own), xxh64_intdigest(own.tobytes())
                    sizes.append(n)
                    keys.append(key)
                    first.append(own[: n - _least(n, percent) + 1 + n // 8] if n and key not in seen else None)
                    seen.add(key)
                columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(first, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "key", "first"])

    return docs.mapInArrow(compute, "doc_id bigint, n bigint, key bigint, first array<bigint>")


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """``(n, key)`` of the sets that share enough of their first n-grams with others to be similar to one."""
    rows = sets.select("n", "key", F.explode("first").alias("gram"))
    # The first sums are made before the shuffle, so a frequent n-gram is a few rows by then.
    shared = rows.groupBy("gram").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a <> b").select("gram")
    counts = rows.join(shared, "gram", "left_semi").groupBy("n", "key").agg(F.countDistinct("gram").alias("shared"))
    least = _least_column(F.col("n"), percent)
    return counts.where(F.col("shared") >= F.floor(least / 8) + 1).select("n", "key")


def _least_column(n: Column, percent: int) -> Column:
    return F.ceil(n * percent / 100)


def _ordered_sets(docs: DataFrame, chosen: DataFrame, words_per_ngram: int, percent: int) -> DataFrame:
    """``(id, n, grams)``: the n-grams that a chosen set shares with others, in the global order; ``id`` is its smallest document.

    An n-gram's place in the order is a number: how many sets have it, up to
    2^15, then its hash.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        hashes = _WordHashes()
        for batch in batches:
            for part in slices(batch):
                sets = [ngram_set(t, hashes, words_per_ngram) for t in part.column(1).to_pylist()]
                keys = np.array([xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(keys), pa.array(sets, pa.list_(pa.int64()))], ["id", "key", "grams"])

    number = chosen.count()
    texts = docs.join(broadcast_if_bounded(chosen.select(F.col("id").alias("doc_id")), number), "doc_id", "left_semi")
    sets = texts.mapInArrow(compute, "id bigint, key bigint, grams array<bigint>").join(broadcast_if_bounded(chosen, number), ["id", "key"], "left_semi")
    sets = materialize(sets.dropDuplicates(["id"]), "ngram-sets")
    rows = sets.select("id", F.size("grams").cast("bigint").alias("n"), F.explode("grams").alias("gram"))
    common = rows.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    place = F.shiftleft(F.least("sets", F.lit(32767)), 48).bitwiseOR(F.shiftrightunsigned("gram", 16))
    placed = rows.join(common, "gram").groupBy("id", "n").agg(F.sort_array(F.collect_list(place)).alias("grams"))
    return materialize(placed.where(F.size("grams") >= _least_column(F.col("n"), percent)), "ordered-ngram-sets")


def _fragments(sets: DataFrame) -> DataFrame:
    """``(id, fragment, part)``: each set cut at the same places of the global order, so that fragments weigh about the same."""
    rows = sets.select(F.explode("grams").alias("gram"))
    cuts = rows.agg(F.percentile_approx("gram", [i / FRAGMENTS for i in range(1, FRAGMENTS)], 1_000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    within = lambda low, high: F.filter(
        "grams", lambda g: (F.lit(True) if low is None else g > F.lit(low)) & (F.lit(True) if high is None else g <= F.lit(high))
    )
    parts = [F.struct(F.lit(i).alias("fragment"), within(a, b).alias("part")) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    return materialize(sets.select("id", F.inline(F.array(*parts))).where(F.size("part") > 0), "ngram-fragments")


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, na, b, nb)`` that are similar, as ``(a, b)``: overlaps are counted by fragment, then summed."""
    left, right = (fragments.select(F.col("id").alias(x), "fragment", F.col("part").alias(f"part_{x}")) for x in ("a", "b"))
    met = pairs.join(left, "a").join(right, ["b", "fragment"])
    overlap = met.select("a", "na", "b", "nb", F.size(F.array_intersect("part_a", "part_b")).alias("shared"))
    total = overlap.groupBy("a", "na", "b", "nb").agg(F.sum("shared").alias("shared"))
    return total.where(F.col("shared") * 100 >= percent * (F.col("na") + F.col("nb") - F.col("shared"))).select("a", "b")


def _labelled(heads: DataFrame, links: DataFrame) -> DataFrame:
    """``heads`` with the component that the links so far put each set into."""
    groups = connected_components(links)
    return heads.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _pairs(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs in different components that may be similar, going by their first common n-gram.

    ``at`` is the n-gram's place in a set, from 0. What stands before the first
    common one is missing in the other set, so it is at most the set's size less
    the overlap that similar sets of these sizes have. An n-gram with many
    members is split into blocks, each met with all of ``others``.
    """
    hot = members.groupBy("gram").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    hot = materialize(hot, "frequent-ngrams")
    salt = F.coalesce(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.lit(0))
    every = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("blocks") - 1, F.lit(0))))
    side = lambda df, block, x: df.join(hot, "gram", "left").select("gram", block.alias("block"), *[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "at", "component")])
    overlap = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100 + percent))
    near = (F.col("at_a") <= F.col("n_a") - overlap) & (F.col("at_b") <= F.col("n_b") - overlap)
    met = side(members, salt, "a").join(side(others, every, "b"), ["gram", "block"]).where((F.col("component_a") != F.col("component_b")) & near)
    return met.select(F.col("id_a").alias("a"), F.col("n_a").alias("na"), F.col("id_b").alias("b"), F.col("n_b").alias("nb")).distinct()


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between similar sets that join all sets which hang together.

    First each set is compared with the smallest set at each of its first
    n-grams; then, where an n-gram still has several components, the members
    outside its largest one with one member of that, and at last with all.
    """
    fragments = _fragments(sets)
    missing = F.col("n") - F.size("grams")  # n-grams that no other set has come first in the order
    first = F.slice("grams", 1, (F.col("n") - _least_column(F.col("n"), percent) + 1 - missing).cast("int"))
    heads = sets.select("id", "n", missing.alias("missing"), F.posexplode(first).alias("at", "gram")).withColumn("at", F.col("at") + F.col("missing")).drop("missing")
    heads = materialize(heads, "first-ngrams")
    labelled = heads.withColumn("component", F.col("id"))
    smallest = labelled.groupBy("gram").agg(F.min(F.struct("id", "n", "at", "component")).alias("s"), F.count("*").alias("m")).where("m > 1").select("gram", "s.*")
    links = materialize(_similar(_pairs(labelled, smallest, percent), fragments, percent), "similar-sets")
    for last in (False, True):
        labelled = materialize(_labelled(heads, links), "labelled-ngrams")
        some = F.min_by(F.struct("id", "n", "at"), F.xxhash64("id", "gram")).alias("some")
        by_component = labelled.groupBy("gram", "component").agg(F.count("*").alias("m"), some)
        largest = by_component.groupBy("gram").agg(F.max(F.struct("m", "component", "some")).alias("l"), F.count("*").alias("components")).where("components > 1")
        largest = materialize(largest.select("gram", "l.component", "l.some.*"), "split-ngrams")
        outside = labelled.join(largest.select("gram", F.col("component").alias("main")), "gram").where("component <> main").drop("main")
        if last:  # two sets outside the largest component meet from both sides
            both = F.array_sort(F.array(*[F.struct(F.col(x).alias("id"), F.col(f"n{x}").alias("n")) for x in "ab"]))
            met = _pairs(labelled.join(largest, "gram", "left_semi"), outside, percent).select(both.alias("p"))
            met = met.select(F.col("p")[0]["id"].alias("a"), F.col("p")[0]["n"].alias("na"), F.col("p")[1]["id"].alias("b"), F.col("p")[1]["n"].alias("nb")).distinct()
        else:
            met = _pairs(outside, largest, percent)
        links = materialize(links.unionAll(_similar(met, fragments, percent)), "similar-sets")
    return links


def ngram_overlap_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_ngram: int = NGRAM_WORDS, percent: int = PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when ``100 * intersection >= percent * union`` of
    their sets of distinct n-grams; words are lower-cased in A-Z alone.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included. A text with fewer words is one n-gram as a whole. Null, empty
    and blank texts have no n-gram and are linked with nothing. Long texts are
    read whole, one at a time. Equal rows each get a row. Of different texts
    that share an id, one is compared with others. A row without an id has the
    component of equal texts, or null.
    """
    rows = id_and_text(docs, id_col, text_col)
    sets = materialize(_sets(rows, words_per_ngram, percent), "document-sets")
    distinct = materialize(sets.where("n > 0").groupBy("n", "key").agg(F.min("doc_id").alias("id")), "distinct-sets")
    chosen = _with_partners(sets, percent).join(distinct.where("id is not null"), ["n", "key"])
    chosen = materialize(chosen.groupBy("id").agg(F.max("key").alias("key")), "sets-with-partners")
    linked = connected_components(_links(_ordered_sets(rows, chosen, words_per_ngram, percent), percent))
    groups = distinct.join(linked, "id", "left").select("n", "key", F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component"))
    return sets.join(groups, ["n", "key"], "left").select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))
