"""Passages that repeat anywhere in a corpus, found with suffix order, byte by byte.

A stretch of windows (strings of ``length`` bytes) is filed under the smallest
hash of the short strings in them, so equal windows are filed together wherever
they stand. Most stretches are alone, or equal as a whole. Where a file
holds different ones, their suffixes are ranked by their first ``length`` bytes:
equal ranks are equal windows, and the first of them in the order of the corpus
is the one that comes earlier than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices
from corpusvec.operators.sizing import materialize

LENGTH = 200
#: Bytes of the short strings whose hashes file a window.
SHORT = 50
#: Bytes that are hashed or sorted in one go.
PIECE = 1_500_000
#: Different stretches in one file that a task sorts, as many as a piece holds; beyond, their windows are matched through the shuffle.
SORTED_STRETCHES = 4_000

_BASE = 0x9E3779B97F4A7C15
#: Stands for a missing id, so that rows without one come last.
_NO_ID = 2**63 - 1


class RollingHash:
    """64-bit hashes of all substrings of a given length."""

    def __init__(self, size: int):
        self.bytes = np.random.default_rng(5).integers(0, 2**64, 256, dtype=np.uint64)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[data] * self.up[: len(data)], dtype=np.uint64)])

    def between(self, prefixes: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        h = (prefixes[end] - prefixes[start]) * self.down[start]
        h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def stretches(data: np.ndarray, last: np.ndarray, length: int, short: int, hashes: RollingHash) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows whose smallest hash stands at the same place: ``file, content, start, windows``.

    ``last`` is false where a window would run past its text.
    """
    n = len(data) - length + 1
    sums = hashes.prefixes(data)
    least = each = hashes.between(sums, slice(0, len(data) - short + 1), slice(short, len(data) + 1))
    width, span = length - short + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[width - span :][:n])
    inside = last[:n]
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | (each[: n - 1] == least[:-1]) | ~inside[:-1]
    start = np.flatnonzero(begins)
    stops = np.flatnonzero(np.append(begins | ~inside, True))
    windows = stops[np.searchsorted(stops, start, side="right")] - start
    content = hashes.between(sums, start, start + windows + length - 1) ^ windows.astype(np.uint64)
    return least[start].view(np.int64), content.view(np.int64), start, windows


def _told_apart(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, twin, text)``: ``twin`` tells apart texts that share an id, and all rows without an id.

    Rows with equal id and text are one text. Equal rows without an id are
    numbered, which gives the same keys each time.
    """
    rows = id_and_text(docs, id_col, text_col)
    named = rows.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("twin"), "text")
    number = F.row_number().over(Window.partitionBy("twin").orderBy("twin"))
    others = rows.where("doc_id is null").select(F.xxhash64("text").alias("twin"), "text")
    return named.unionAll(others.select(F.lit(_NO_ID).alias("doc_id"), F.xxhash64("twin", number).alias("twin"), "text"))


def _elsewhere() -> Column:
    """The place of a row is not the first one."""
    return F.struct("doc_id", "twin", "start") != F.struct("first.doc_id", "first.twin", "first.start")


def _file_stretches(length: int, short: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = RollingHash(PIECE + 4 * length)
        for batch in batches:
            for part in slices(batch, limit=PIECE // 2):
                pieces, docs, offsets, size = [], [], [], 0
                for *doc, text in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), part.column(1).cast(pa.binary()).to_pylist()):
                    # A long text comes in pieces that share length - 1 bytes, so that each window is in one piece.
                    for at in range(0, max(len(text or b"") - length + 1, 0), PIECE // 2):
                        piece = text[at : at + PIECE // 2 + length - 1]
                        if size + len(piece) > PIECE:
                            yield emit(hashes, pieces, docs, offsets)
                            pieces, docs, offsets, size = [], [], [], 0
                        pieces.append(piece)
                        docs.append(doc)
                        offsets.append(at)
                        size += len(piece)
                if pieces:
                    yield emit(hashes, pieces, docs, offsets)

    def emit(hashes: RollingHash, pieces: list[bytes], docs: list[list[int]], offsets: list[int]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        inside = np.arange(len(data)) + length <= ends[owner]
        file, content, start, windows = stretches(data, inside, length, short, hashes)
        own = owner[start]
        begins = ends - [len(p) for p in pieces]
        columns = [file, content, *np.array(docs, np.int64)[own].T, start - begins[own] + np.array(offsets)[own], windows]
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["file", "content", "doc_id", "twin", "start", "windows"])

    return file


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """The place of each suffix among all, by its first ``length`` bytes; equal ones have equal places.

    Places by 8 bytes come first; places by 2n bytes follow from two places by n.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    known = min(8, length)
    first = sum((padded[i : i + n] << np.uint64(56 - 8 * i) for i in range(1, known)), padded[:n] << np.uint64(56))
    rank = np.unique(first, return_inverse=True)[1]
    while known < length:
        step = min(known, length - known)
        later = np.concatenate([rank[step:] + 1, np.zeros(min(step, n), np.int64)])
        rank = np.unique(rank * (n + 1) + later, return_inverse=True)[1]
        known += step
    return rank


def _sort_suffixes(length: int, keep_first: bool):
    """Repeated runs of windows in stretches that are sorted by file; stretches of hot files give their windows' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = RollingHash(PIECE + 4 * length), [], 0
        for batch in batches:
            columns = batch.to_pydict()
            for row in zip(*(columns[c] for c in ("file", "hot", "copies", "doc_id", "start", "bytes", "twin"))):
                if held and size > PIECE // 2 and (row[0] != held[-1][0] or row[1]):
                    yield from emit(hashes, held)
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield from emit(hashes, held)

    def emit(hashes: RollingHash, held: list[tuple]) -> Iterator[pa.RecordBatch]:
        for hot in (False, True):
            rows = [r for r in held if r[1] == hot]
            if not rows:
                continue
            data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
            sizes = np.array([len(r[5]) for r in rows])
            owner = np.repeat(np.arange(len(rows)), sizes - length + 1)
            begins = np.cumsum(sizes) - sizes
            windows = sizes - length + 1
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)  # of the window in its stretch
            doc, twin, copies = (np.array([r[i] for r in rows])[owner] for i in (3, 6, 2))
            start = np.array([r[4] for r in rows])[owner] + place
            at = begins[owner] + place
            if hot:
                sums = hashes.prefixes(data) if len(data) < len(hashes.up) else None
                key = hashes.between(sums, at, at + length).view(np.int64)
                yield table(key, doc, twin, start, start + length, copies)
                continue
            rank = suffix_ranks(data, length)[at]
            order = np.lexsort((start, twin, doc, rank))
            same = rank[order][1:] == rank[order][:-1]
            # Equal windows stand side by side, the first in the corpus leftmost.
            repeated = np.zeros(len(order), bool)
            repeated[order[1:]] = same
            if not keep_first:
                repeated[order[:-1]] |= same
                repeated |= copies > 1
            edge = np.diff(np.concatenate([[0], repeated, [0]]).astype(np.int8))
            new = np.flatnonzero(repeated & np.append(True, owner[1:] != owner[:-1]))
            first = np.union1d(np.flatnonzero(edge[:-1] == 1), new)
            last = np.union1d(np.flatnonzero(edge[1:] == -1), new[new > 0] - 1)
            last = last[repeated[last]]
            if len(first):
                yield table(None, doc[first], twin[first], start[first], start[last] + length, copies[first])

    def table(key: np.ndarray | None, doc: np.ndarray, twin: np.ndarray, start: np.ndarray, end: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
        keys = pa.nulls(len(doc), pa.int64()) if key is None else pa.array(key)
        return pa.RecordBatch.from_arrays([keys, *[pa.array(c.astype(np.int64)) for c in (doc, twin, start, end, copies)]], ["window", "doc_id", "twin", "start", "end", "copies"])

    return run


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text", short: int = SHORT, sorted_stretches: int = SORTED_STRETCHES
) -> DataFrame:
    """Byte ranges ``(doc_id, twin, start, end)`` that strings of ``length`` bytes cover which also start elsewhere.

    With ``keep_first`` the first place of each string stays out, in the order of
    ``doc_id`` and position, rows without an id last. Ranges of one document may
    touch or overlap. ``twin`` tells apart different texts that share an id and
    rows without an id; rows with equal id and text count as one text.
    """
    if not 8 <= short < length:
        raise ValueError("short must be 8 at least and less than length")
    docs, text_key = _told_apart(docs, id_col, text_col), ["doc_id", "twin"]
    again = materialize(docs.groupBy(text_key).agg(F.count("*").alias("n")).where("n > 1").select(text_key), "equal-rows")
    if not again.isEmpty():
        docs = docs.join(again, text_key, "left_anti").unionByName(docs.join(again, text_key, "left_semi").dropDuplicates(text_key))
    filed = docs.select("doc_id", "text", "twin").mapInArrow(
        _file_stretches(length, short), "file bigint, content bigint, doc_id bigint, twin bigint, start bigint, windows bigint"
    )
    shared = filed.groupBy("file").agg(F.count("*").alias("n")).where("n > 1").select("file")
    filed = materialize(filed.join(shared, "file", "left_semi"), "shared-stretches")
    place = F.struct("doc_id", "twin", "start", "windows")
    kinds = materialize(filed.groupBy("file", "content").agg(F.count("*").alias("copies"), F.min(place).alias("first")), "stretch-kinds")

    # Copies of whole stretches.
    copied = filed.join(kinds.where("copies > 1"), ["file", "content"])
    if keep_first:
        copied = copied.where(_elsewhere())
    whole = copied.select("doc_id", "twin", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # Files with different stretches: only their first places are open.
    mixed = kinds.groupBy("file").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(mixed, "file").select("file", "copies", "first.*", (F.col("kinds") > sorted_stretches).alias("hot"))
    text = F.substring(F.col("text").cast("binary"), (F.col("start") + 1).cast("int"), (F.col("windows") + length - 1).cast("int"))
    open_ = open_.join(docs, text_key).select("file", "hot", "copies", "doc_id", "twin", "start", text.alias("bytes"))
    spread = F.when(F.col("hot"), F.xxhash64("doc_id", "twin", "start")).otherwise(F.col("file"))
    found = open_.repartition(spread).sortWithinPartitions("hot", "file").mapInArrow(
        _sort_suffixes(length, keep_first), "window bigint, doc_id bigint, twin bigint, start bigint, end bigint, copies bigint"
    )
    found = materialize(found, "sorted-stretches")
    hot = found.where("window is not null")
    again = hot.groupBy("window").agg(F.sum("copies").alias("all"), F.min(F.struct("doc_id", "twin", "start")).alias("first")).where("all > 1")
    hot = hot.join(again, "window")
    if keep_first:
        hot = hot.where(_elsewhere())
    ranges = ["doc_id", "twin", "start", "end"]
    return whole.unionAll(found.where("window is null").select(*ranges)).unionAll(hot.select(*ranges))


def remove_repeated(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row: its text as UTF-8 bytes without the ranges ``spans``.

    ``n_spans`` counts the removed runs after joining ranges that touch or
    overlap. A null text counts as empty.
    """
    ranges = spans.groupBy("doc_id", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    rows = _told_apart(docs, id_col, text_col).join(ranges, ["doc_id", "twin"], "left")
    rows = rows.select(F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", "starts", "ends")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc, text, starts, ends in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist(), part.column(3).to_pylist()):
                    text = text or b""
                    kept, at, runs = [], 0, 0
                    for start, end in sorted(zip(starts or (), ends or ())):
                        if start > at or not runs:
                            kept.append(text[at:start])
                            runs += 1
                        at = max(at, end)
                    kept.append(text[at:])
                    rest = b"".join(kept)
                    out.append((doc, len(text), len(text) - len(rest), runs, rest))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, pa.int64()) for c in list(zip(*out))[:4]], pa.array([r[4] for r in out], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return rows.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
