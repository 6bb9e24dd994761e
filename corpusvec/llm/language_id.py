"""Language identification with one Bloom filter for all languages.

The filter is bit-sliced: each slot holds a bitmask with one bit per language,
and the AND of an n-gram's slots gives every language that contains the n-gram.
A text goes to the language with the largest share of its n-grams, after the
share that chance alone would give is taken off.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices
from corpusvec.operators.sizing import materialize

UNDETERMINED = "und"
GRAM = 4
#: Documents of each language that the filter is fitted on, about; more are left out by a hash of their id.
FIT_DOCS_PER_LANGUAGE = 2_000
#: N-grams that each language keeps, the most frequent first.
GRAMS_PER_LANGUAGE = 50_000
#: Slots of the filter (a power of two) and probes per n-gram.
SLOTS, PROBES = 1 << 20, 2


@dataclass
class LanguageFilter:
    """``masks[i // 64, slot]`` has bit i % 64 set for language ``languages[i]``; ``usual[i]`` is the share of n-grams its own texts find."""

    languages: list[str]
    masks: np.ndarray
    usual: np.ndarray

    def chance(self) -> np.ndarray:
        """For each language, how likely an n-gram it lacks is reported all the same."""
        return np.array([np.mean(self.masks[i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** PROBES for i in range(len(self.languages))])


def letter_codes() -> np.ndarray:
    """For each code point, its lower-case form if it is a letter, else 0."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for c in map(chr, range(sys.maxunicode + 1)):
        if c.isalpha():
            codes[ord(c)] = ord(c.lower()[0])
    return codes


def grams(texts: list[str], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, the text each belongs to, and each text's number of letters.

    Whatever lies between two words counts as one gap, and each text begins and
    ends with a gap.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    low = codes[np.frombuffer(f"\0{'\0\0'.join(texts)}\0".encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.repeat(np.arange(len(texts)), sizes)
    letters = np.bincount(owner[low > 0], minlength=len(texts))
    keep = low > 0
    keep[1:] |= low[:-1] > 0
    keep[np.cumsum(sizes) - sizes] = True
    low, owner = low[keep].astype(np.uint64), owner[keep]
    n = max(len(low) - GRAM + 1, 0)
    h = np.zeros(n, np.uint64)
    for i in range(GRAM):
        h = (h ^ low[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    inside = owner[:n] == owner[GRAM - 1 :][:n]
    return h[inside], owner[:n][inside], letters


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [(hashes >> np.uint64(20 * i)) % np.uint64(SLOTS) for i in range(PROBES)]


def fit_filter(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn the filter from labelled rows; rows without label or text teach nothing.

    Each language is fitted on about :data:`FIT_DOCS_PER_LANGUAGE` documents, picked by a hash of their
    id. Spark counts the n-grams; only the kept ones reach the driver.
    """
    rows = labelled.select(
        labelled[id_col].alias("doc_id"), labelled[text_col].alias("text"), labelled[lang_col].alias("lang")
    ).where("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint64), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, FIT_DOCS_PER_LANGUAGE / sizes[k]))])
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).select("lang", "text")

    shared = labelled.sparkSession.sparkContext.broadcast(letter_codes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        for batch in batches:
            for part in slices(batch):
                langs = part.column(0).to_pylist()
                h, owner, _ = grams(part.column(1).to_pylist(), codes)
                which = np.array([languages.index(x) for x in langs])[owner]
                for i in np.unique(which):
                    found, n = np.unique(h[which == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([int(i)] * len(found), pa.int32()), pa.array(found.view(np.int64)), pa.array(n)], ["i", "gram", "n"])

    counts = sample.mapInArrow(count, "i int, gram bigint, n bigint").groupBy("gram").agg(
        *[F.coalesce(F.sum(F.when(F.col("i") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in range(len(languages))]
    )
    counts = materialize(counts, "language-grams")
    totals = counts.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))]).first()
    rates = [F.col(f"n{i}") / F.lit(max(totals[i] or 0, 1)) for i in range(len(languages))]
    best = F.greatest(*rates) if len(rates) > 1 else rates[0]
    masks, usual = np.zeros(((len(languages) + 63) // 64, SLOTS), np.uint64), np.zeros(len(languages))
    for i, rate in enumerate(rates):
        # An n-gram belongs to each language that uses it at least half as often as the one that uses it most.
        own = counts.where((rate * 2 >= best) & (F.col(f"n{i}") > 1)).select("gram", F.col(f"n{i}").alias("n"))
        top = own.orderBy(F.desc("n"), "gram").limit(GRAMS_PER_LANGUAGE).toPandas()
        for s in slots(top["gram"].to_numpy(np.int64).view(np.uint64)):
            masks[i // 64, s] |= np.uint64(1 << i % 64)
        usual[i] = top["n"].sum() / max(totals[i] or 0, 1)
    return LanguageFilter(languages, masks, usual)


def identify_language(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text alone.

    ``score`` (0 to 1) is the share of the text's n-grams that the language
    contains, beyond chance. Null texts and texts without a letter are ``und``
    with score 0, as is everything when nothing was learned; ties go to the
    first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.masks, np.maximum(model.usual, 1e-9), model.chance(), letter_codes()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, masks, usual, chance, codes = shared.value
        for batch in batches:
            for part in slices(batch):
                h, owner, letters = grams([t or "" for t in part.column(1).to_pylist()], codes)
                first, *more = slots(h)
                n = np.maximum(np.bincount(owner, minlength=part.num_rows), 1)
                shares = np.zeros((part.num_rows, max(len(languages), 1)))
                for i in range(len(languages)):
                    if i % 64 == 0:
                        found = masks[i // 64][first]
                        for s in more:
                            found &= masks[i // 64][s]
                    hits = np.bincount(owner, (found >> np.uint64(i % 64) & np.uint64(1)).astype(np.float64), part.num_rows)
                    shares[:, i] = np.clip((hits / n - chance[i]) / max(1 - chance[i], 1e-9), 0, 1)
                best = np.argmax(shares / usual if languages else shares, axis=1)
                known = (letters > 0) & bool(languages)
                names = [languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
                score = np.where(known, shares[np.arange(part.num_rows), best], 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is kept out of fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1
