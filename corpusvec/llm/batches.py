"""Helpers for operators that work on whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Characters of text an operator handles at a time; a longer text is a slice of its own.
SLICE_CHARS = 2_000_000


def slices(batch: pa.RecordBatch, column: int = 1, limit: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of ``column``, one row at least."""
    start = size = 0
    lengths = pa.compute.binary_length(batch.column(column)).to_pylist()
    for i, length in enumerate(lengths):
        if size and size + (length or 0) > limit:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names; other columns never reach it."""
    return docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].cast("string").alias("text"))
