"""N-gram counts and vectors of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusvec.functions.letters import plain_letters, word_finder
from corpusvec.operators.sizing import broadcast_if_bounded
from corpusvec.sources.stopwords import LITERAL_LIST_LIMIT

#: Bytes of text that a task cuts into n-grams at once.
TEXT_AT_ONCE = 8_000_000


def _parts(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about :data:`TEXT_AT_ONCE` bytes, with the place of their first."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype="int64")
    cuts = [0, *(np.flatnonzero(np.diff(ends // TEXT_AT_ONCE)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield start, texts.slice(start, end - start)


def count_ngrams(docs: DataFrame, n: int, text_col: str = "text") -> DataFrame:
    """Count the runs of ``n`` pieces within the lines of all texts, in the five-column n-gram layout.

    Pieces are what stands between spaces; runs overlap and never cross a line
    feed. ``year``, ``pages`` and ``books`` are null, since documents have none.
    Each batch of texts sends an n-gram once, with its count, so that frequent
    ones make no partition large.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _parts(batch.column(0)):
                lines = pc.split_pattern(pc.list_flatten(pc.split_pattern(texts, "\n")), " ")
                pieces, line = pc.list_flatten(lines), pc.list_parent_indices(lines)
                filled = pc.not_equal(pieces, "")
                pieces, line = pieces.filter(filled), line.filter(filled).to_numpy()
                if (runs := len(pieces) - n + 1) < 1:
                    continue
                joined = pc.binary_join_element_wise(*(pieces.slice(i, runs) for i in range(n)), " ")
                ngrams = joined.filter(pa.array(line[:runs] == line[n - 1 :]))
                sums = pa.table({"ngram": ngrams}).group_by("ngram", use_threads=False).aggregate([([], "count_all")])
                yield from sums.select(["ngram", "count_all"]).rename_columns(["ngram", "occurrences"]).to_batches(max_chunksize=100_000)

    runs = docs.where(F.col(text_col).isNotNull()).select(text_col).mapInArrow(count, "ngram string, occurrences bigint")
    # The batches are summed up already; a second sum before the shuffle would cost more than it saves.
    return runs.repartition("ngram").groupBy("ngram").agg(F.sum("occurrences").alias("occurrences")).select(
        "ngram", F.lit(None).cast("int").alias("year"), "occurrences",
        F.lit(None).cast("bigint").alias("pages"), F.lit(None).cast("bigint").alias("books"),
    )


def _sums_by_text(docs: DataFrame, vectors: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n, s0, s1, ...)``: how many words of each text have a vector, and the sums of these vectors."""
    rows = vectors.where("word is not null and vector is not null").select("word", "vector").collect()
    numbers = {r["word"]: i for i, r in enumerate(rows)}
    matrix = np.array([r["vector"] for r in rows], float).reshape(len(rows), size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = word_finder(numbers)
        for batch in batches:
            for start, texts in _parts(batch.column(1)):
                lists = pc.split_pattern(pc.replace_substring(plain_letters(texts.fill_null(""), b" \n"), b"\n", b" "), " ")
                word = number_of(pc.list_flatten(lists))
                row = pc.list_parent_indices(lists).to_numpy()[word >= 0]
                word = word[word >= 0]
                sums = [np.bincount(row, matrix[word, c], len(texts)).astype(float) for c in range(size)]  # without words, bincount gives integers
                columns = [batch.column(0).slice(start, len(texts)), pa.array(np.bincount(row, minlength=len(texts))), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", *(f"s{c}" for c in range(size))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(add, ", ".join([f"doc_id {kind}", "n bigint", *(f"s{c} double" for c in range(size))]))


def mean_vectors(docs: DataFrame, vectors: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, tokens, vector)``: the mean of the vectors of a document's words, each repeat counted.

    ``vectors`` is ``(word, vector)``, one row per word. ``tokens`` counts the
    words that have a vector; without any, ``vector`` is null. Documents are
    summed up where they lie, so only one partial sum each is shuffled.
    """
    size = vectors.agg(F.count("*").alias("n"), F.countDistinct("word").alias("words"), F.max(F.size("vector")).alias("k"), F.min(F.size("vector")).alias("least")).first()
    k = size["k"] or 0
    if size["n"] == size["words"] <= LITERAL_LIST_LIMIT and k == (size["least"] or 0):
        texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
        sums = _sums_by_text(texts, vectors, k)
        totals = sums.groupBy("doc_id").agg(F.sum("n").alias("tokens"), *[F.sum(f"s{c}").alias(f"s{c}") for c in range(k)])
    else:
        cleaned = F.regexp_replace(F.lower(text_col), "[^a-z \n]", "")
        words = docs.select(F.col(id_col).alias("doc_id"), F.explode_outer(F.split(cleaned, "[ \n]")).alias("word"))
        known = words.join(broadcast_if_bounded(vectors.select("word", "vector"), size["n"]), "word", "left")
        totals = known.groupBy("doc_id").agg(F.count("vector").alias("tokens"), *[F.sum(F.get("vector", c)).alias(f"s{c}") for c in range(k)])
    mean = F.array(*[F.col(f"s{c}") / F.col("tokens") for c in range(k)]).cast("array<double>")
    return totals.select("doc_id", "tokens", F.when(F.col("tokens") > 0, mean).alias("vector"))
