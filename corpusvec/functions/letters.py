"""The normalisation of :mod:`corpusvec.functions.text` for whole Arrow batches, and the lookup of words in them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def plain_letters(texts: pa.Array, kept: bytes = b" ") -> pa.Array:
    """Lower-case texts without null, then delete every byte but ``a``-``z`` and those in ``kept``."""
    lower = pc.ascii_lower(texts).cast(pa.large_binary())
    # The Kelvin sign and the dotted capital I are the only other characters with a plain letter in lower case.
    for letter, plain in (("\u212a", b"k"), ("\u0130", b"i")):
        lower = pc.replace_substring(lower, letter.encode(), plain)
    if not len(lower):
        return lower
    _, offsets, data = lower.buffers()
    ends = np.frombuffer(offsets, "int64")[lower.offset : lower.offset + len(lower) + 1]
    data = np.frombuffer(data, "uint8")[: ends[-1]] if ends[-1] else np.zeros(0, "uint8")
    wanted = np.zeros(256, bool)
    wanted[list(range(ord("a"), ord("z") + 1)) + list(kept)] = True
    stays = wanted[data]
    moved = np.concatenate([[0], np.cumsum(stays)])[ends]
    return pa.Array.from_buffers(pa.large_binary(), len(lower), [None, pa.py_buffer(moved), pa.py_buffer(data[stays])])


def word_finder(numbers: dict[str, int]) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives the number of each word of an Arrow array, -1 for those that have none."""
    words = pa.array([w.encode() for w in numbers], pa.large_binary())
    number = np.array([*numbers.values(), -1], "int64")
    return lambda tokens: number[pc.index_in(tokens.cast(pa.large_binary()), value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)]
