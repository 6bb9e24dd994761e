"""Benchmark passages inside documents, copied exactly or with edits.

Edit distance is hard to index, so windows of an item's size take a random walk
that turns them into sequences of equal length: at each step the current word
is written down, and a random bit of it says whether to move on. Sequences of
similar windows agree in many places. Places are sampled again and again, and a
window that agrees with an item on one sample is verified by its exact edit
distance, counted in words. Items of a few words have no room for edits and are
looked up as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices

#: Least similarity of a passage to an item: 1 less edits per word of the item.
SIMILARITY = 0.8
#: Shorter items allow no edit, so they match word for word.
LEAST_WORDS = 5
#: Random walks, samples of each, and places in a sample. Chosen for a recall above 0.9 at one edit in ten words.
WALKS, SAMPLES, PLACES = 3, 8, 3
#: Slots in which the benchmark's pairs of neighbouring words are marked.
NEIGHBOUR_SLOTS = 1 << 22
#: Characters of benchmark text that are sent to the executors at once; a larger benchmark is worked off in parts.
PART_CHARS = 20_000_000

WORDS = re.compile(r"\w+")
#: Scripts without spaces between words: Thai, Lao, Burmese, Khmer, Tai, kana and Han.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua9e0-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
MIXED_WORDS = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")


def word_list(text: str) -> list[str]:
    """Runs of letters, digits and underscores in lower case; each character of an unspaced script is a word."""
    return (WORDS if text.isascii() else MIXED_WORDS).findall(text.lower())


class ItemIndex:
    """Benchmark items as arrays of word numbers, with the samples of their walks."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        rng = np.random.default_rng(1)
        split = sorted(((i, w) for i, t in items if (w := word_list(t))), key=lambda x: len(x[1]))
        self.ids = [i for i, _ in split]
        self.number = {w: k for k, w in enumerate(dict.fromkeys(w for _, words in split for w in words))}
        self.words = [np.array([self.number[w] for w in words], np.int32) for _, words in split]
        self.unknown = len(self.number)
        self.edits = [int(len(w) * (1 - similarity) + 1e-9) for w in self.words]
        self.reach = max((len(w) + 4 * e + 1 for w, e in zip(self.words, self.edits)), default=0)
        self.neighbours = np.zeros(NEIGHBOUR_SLOTS, bool)
        for w in self.words:
            self.neighbours[self.pair_slots(w)] = True
        self.distinct = [np.unique(w) for w in self.words]
        steps = 2 * max(map(len, self.words), default=1)
        # The top bit of factor * word + shift is the random bit of a word at a step.
        self.factor, self.shift = rng.integers(0, 2**64, (2, WALKS, steps), np.uint64)
        self.factor |= np.uint64(1)
        first = sum(len(w) < LEAST_WORDS for w in self.words)
        self.short = []
        for size in sorted({len(w) for w in self.words[:first]}):
            same = np.array([k for k in range(first) if len(self.words[k]) == size])
            keys = np.concatenate([self.sequence_keys(self.words[k], size) for k in same])
            order = np.argsort(keys, kind="stable")
            self.short.append((size, keys[order], same[order]))
        # Items of nearly equal length share a window size: that of the shortest.
        self.classes = []
        while first < len(self.words):
            size = len(self.words[first])
            last = first
            while last < len(self.words) and len(self.words[last]) <= size * 1.1:
                last += 1
            members = np.arange(first, last)
            # Every stride-th place of a text is looked up, so items are entered from each of their first places.
            stride = max(size // 4, 1)
            window = size - stride + 1
            row = np.concatenate([np.append(self.words[k], [self.unknown] * size) for k in members])
            starts = np.cumsum([0, *[len(self.words[k]) + size for k in members[:-1]]])
            starts, entered = (starts[:, None] + np.arange(stride)).ravel(), np.repeat(members, stride)
            places = [np.sort(rng.permutation(max(int(1.5 * window), PLACES))[:PLACES]) for _ in range(SAMPLES * WALKS)]
            tables = []
            for keys in self.samples(row, starts, window, places):
                order = np.argsort(keys, kind="stable")
                tables.append((keys[order], entered[order], np.tile(np.arange(stride), len(members))[order]))
            self.classes.append((stride, window, members, places, tables))
            first = last

    def pair_slots(self, words: np.ndarray) -> np.ndarray:
        return (words[:-1].astype(np.int64) * (self.unknown + 1) + words[1:]) % NEIGHBOUR_SLOTS

    @staticmethod
    def sequence_keys(words: np.ndarray, size: int) -> np.ndarray:
        """A 64-bit key of the ``size`` words from each place on."""
        keys = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            keys = (keys ^ words[i : i + len(keys)].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys

    def short_matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Places where an item of less than :data:`LEAST_WORDS` words stands word for word."""
        for size, own, items in self.short:
            keys = self.sequence_keys(words, size)
            at = np.searchsorted(own, keys)
            here = np.flatnonzero(at < len(own))
            while len(here := here[own[at[here]] == keys[here]]):
                for start, item in zip(here.tolist(), items[at[here]].tolist()):
                    if (words[start : start + size] == self.words[item]).all():
                        yield item, start, start + size, 0
                at[here] += 1
                here = here[at[here] < len(own)]

    def samples(self, words: np.ndarray, starts: np.ndarray, size: int, places: list[np.ndarray]) -> Iterator[np.ndarray]:
        """One key for each start and sample; -1 where a sampled place holds an unknown word or lies past the window."""
        for walk in range(WALKS):
            own = places[walk * SAMPLES : (walk + 1) * SAMPLES]
            at, seen = starts.copy(), []
            for step in range(max(int(p[-1]) for p in own) + 1):
                word = np.where(at < starts + size, words[at], self.unknown)
                seen.append(word)
                at += (word.astype(np.uint64) * self.factor[walk, step] + self.shift[walk, step] >> np.uint64(63)).astype(np.int64)
            for p in own:
                key, known = np.zeros(len(starts), np.int64), np.ones(len(starts), bool)
                for place in p:
                    key = key * (self.unknown + 1) + seen[place]
                    known &= seen[place] < self.unknown
                yield np.where(known, key, -1)

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts in ``words`` and the items that a sample suggests there. ``words`` ends with ``reach`` unknown ones."""
        pairs = np.concatenate([[0], np.cumsum(self.neighbours[self.pair_slots(words)] & (words[:-1] < self.unknown) & (words[1:] < self.unknown))])
        last = len(words) - self.reach
        found = []
        for stride, window, members, places, tables in self.classes:
            # An edit breaks two pairs of neighbours at most; a match keeps the others, around the place looked up.
            ahead = len(self.words[members[-1]]) + self.edits[members[-1]] - 1
            least = min(len(self.words[k]) - 1 - 2 * self.edits[k] for k in members)
            starts = np.arange(0, last, stride)
            starts = starts[pairs[starts + ahead] - pairs[np.maximum(starts - stride + 1, 0)] >= least]
            if not len(starts):
                continue
            for keys, (own, items, offsets) in zip(self.samples(words, starts, window, places), tables, strict=True):
                at = np.searchsorted(own, keys)
                here = np.flatnonzero((keys >= 0) & (at < len(own)))
                while len(here := here[own[at[here]] == keys[here]]):
                    found.append(np.stack([np.maximum(starts[here] - offsets[at[here]], 0), items[at[here]]]))
                    at[here] += 1
                    here = here[at[here] < len(own)]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """``(item, start, end, edits)`` of verified passages."""
        yield from self.short_matches(words)
        starts, items = self.candidates(words)
        for k in np.unique(items):
            item, edits = self.words[k], self.edits[k]
            # Starts close together are verified at once.
            near = np.unique(starts[items == k] // (edits + 1))
            first = np.maximum(near * (edits + 1) - edits, 0)
            regions = words[first[:, None] + np.arange(len(item) + 4 * edits + 1)]
            own = self.distinct[k]
            shared = (own[np.minimum(np.searchsorted(own, regions), len(own) - 1)] == regions).sum(1) >= len(item) - edits
            first, regions = first[shared], regions[shared]
            if not len(first):
                continue
            distances = edit_distances(item, regions, anywhere=True)
            ends = distances.argmin(1)
            for i in np.flatnonzero(distances.min(1) <= edits):
                back = edit_distances(item[::-1], regions[i : i + 1, : ends[i]][:, ::-1], anywhere=False)[0]
                yield int(k), int(first[i] + ends[i] - back.argmin()), int(first[i] + ends[i]), int(back.min())


def edit_distances(item: np.ndarray, regions: np.ndarray, anywhere: bool) -> np.ndarray:
    """Edit distance of ``item`` to the stretches of each region that end at each place.

    The stretches begin at the region's start, or with ``anywhere`` where it suits best.
    """
    places = np.arange(regions.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(regions), len(places)), np.int32) + (np.int32(0) if anywhere else places)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[:, 0] = i
        new[:, 1:] = np.minimum(row[:, :-1] + (regions != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - places, axis=1) + places
    return row


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id, item_id, start_word, end_word, edits, similarity``.

    Words are those of :func:`word_list`; positions count them. Of several passages for an item the one with the fewest edits
    counts, then the first. Documents without a match have no row, nor have null
    and empty texts; items without a word never match. Items of fewer than five
    words match word for word, so a common phrase among them is found in many
    documents. Equal documents each keep their rows. A very long text is searched
    whole, in memory of about its own size.
    """
    items = benchmark.select(benchmark[item_col].cast("bigint").alias("item_id"), benchmark[item_text_col].alias("text")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        leaks = _find(id_and_text(docs, id_col, text_col), [tuple(r) for r in own], similarity)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def _find(docs: DataFrame, items: list[tuple[int, str]], similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(shared.value, similarity)
        number, unknown = index.number.get, index.unknown
        gap = [unknown] * index.reach
        for batch in batches:
            for part in slices(batch) if index.ids else ():
                rows, begins = [], []
                for text in part.column(1).to_pylist():
                    begins.append(len(rows))
                    rows.extend(map(number, word_list(text or ""), repeat(unknown)))
                    rows += gap
                begins = np.array(begins)
                best: dict[tuple[int, int], tuple[int, int, int]] = {}
                for item, start, end, edits in index.matches(np.array(rows, np.int32)):
                    doc = int(np.searchsorted(begins, start, side="right")) - 1
                    key, value = (doc, index.ids[item]), (edits, start - int(begins[doc]), end - int(begins[doc]), len(index.words[item]))
                    best[key] = min(best.get(key, value), value)
                ids = part.column(0).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [
                        {"doc_id": ids[d], "item_id": i, "start_word": s, "end_word": t, "edits": e, "similarity": 1 - e / n}
                        for (d, i), (e, s, t, n) in sorted(best.items())
                    ],
                    pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64())]),
                )

    return docs.mapInArrow(search, "doc_id bigint, item_id bigint, start_word bigint, end_word bigint, edits bigint, similarity double")
