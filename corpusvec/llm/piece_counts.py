"""Token counts by greedy longest match, in time linear in the text.

The vocabulary becomes a trie whose nodes know two things: how many pieces are
certain once no edge fits the next byte, and the node that holds the rest of
the bytes read so far. A word is then counted in one pass, without backtracking
and without building its pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from corpusvec.llm.batches import id_and_text, slices
from corpusvec.llm.byte_bpe import SPLIT_PATTERN

#: Counted words a task remembers before it starts over.
REMEMBERED = 500_000


class LongestMatchCounter:
    """Counts the pieces that greedy longest match cuts a byte string into.

    Every single byte must be a piece, so that no word is without a cut.
    """

    def __init__(self, pieces: Iterable[bytes]):
        edges: dict[int, int] = {}
        ends, parents = {0: False}, [(0, 0)]
        for piece in pieces:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in edges:
                    edges[key] = len(parents)
                    ends[len(parents)] = False
                    parents.append((node, byte))
                node = edges[key]
            ends[node] = node > 0
        if missing := [b for b in range(256) if not ends.get(edges.get(b, 0))]:
            raise ValueError(f"{len(missing)} single bytes are not in the vocabulary")
        children: dict[int, list[int]] = {}
        for node, (parent, _) in enumerate(parents[1:], 1):
            children.setdefault(parent, []).append(node)
        popped, rest = [0] * len(parents), [0] * len(parents)
        queue = deque(children.get(0, []))
        while queue:
            node = queue.popleft()
            queue.extend(children.get(node, ()))
            parent, byte = parents[node]
            if ends[node]:
                popped[node] = 1
                continue
            count, state = popped[parent], rest[parent]
            while (state << 8 | byte) not in edges:
                count, state = count + popped[state], rest[state]
            popped[node], rest[node] = count, edges[state << 8 | byte]
        self._edges, self._popped, self._rest = edges, popped, rest

    def count(self, word: bytes) -> int:
        edges, popped, rest = self._edges, self._popped, self._rest
        total = state = 0
        for byte in word:
            while (after := edges.get(state << 8 | byte)) is None:
                total += popped[state]
                state = rest[state]
            state = after
        while state:
            total += popped[state]
            state = rest[state]
        return total


def count_pieces(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_pieces)`` for every row of ``docs``.

    Words are the matches of the vocabulary's split pattern, a leading space
    included, so pieces that begin with a space start a word and the others
    continue one. Null and empty texts have 0 of both. Equal rows stay separate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split, counter = regex.compile(SPLIT_PATTERN).findall, LongestMatchCounter(shared.value)
        known: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch):
                words = [split(t or "") for t in part.column(1).to_pylist()]
                if len(known) > REMEMBERED:
                    known.clear()
                for text in words:
                    known.update((w, counter.count(w.encode())) for w in set(text).difference(known))
                totals = [sum(map(known.__getitem__, text)) for text in words]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(map(len, words), pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_words", "n_pieces"]
                )

    return id_and_text(docs, id_col, text_col).mapInArrow(count, "doc_id bigint, n_words bigint, n_pieces bigint")
