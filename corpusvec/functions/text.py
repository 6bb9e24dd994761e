"""Text normalisation, tokenisation and skip-gram expansion as Column expressions.

Everything here compiles to built-in Spark SQL expressions (regexp_replace,
split, higher-order array functions), so it runs inside the JVM next to the scan
and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Everything that is not an ASCII lower-case letter is deleted after lower-casing.
_NON_WORD = "[^a-z]"
_NON_WORD_OR_SPACE = "[^a-z ]"
# Leading/trailing characters at or below U+0020 (Java's String.trim rule).
_CONTROL_EDGES = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_token(c: ColumnOrName) -> Column:
    """Lower-case, then delete every character outside ``a``-``z``.

    Nothing splits: spaces, tabs, digits, punctuation and non-ASCII letters are
    all deleted, so ``New York`` becomes ``newyork`` and ``café`` becomes
    ``caf``. An empty result (or a null input) gives null.
    """
    cleaned = F.regexp_replace(F.lower(_col(c)), _NON_WORD, "")
    return F.nullif(cleaned, F.lit(""))


def tokenize(c: ColumnOrName) -> Column:
    """Split on the space character only, normalise each piece, drop empty pieces.

    Order and repeats are kept. Tabs do not split, so their neighbours are glued
    together by :func:`normalize_token`. A null input gives null; an input with no
    surviving piece gives an empty array.
    """
    # Lower-casing never creates or removes a space, so cleaning the whole string
    # once (keeping spaces) and then splitting gives exactly the normalised pieces,
    # with one regex pass per n-gram instead of one per piece.
    cleaned = F.regexp_replace(F.lower(_col(c)), _NON_WORD_OR_SPACE, "")
    return F.filter(F.split(cleaned, " ", -1), lambda t: t != "")


def remove_stopwords(tokens: ColumnOrName, stopwords: Sequence[str]) -> Column:
    """Drop tokens found in ``stopwords`` from a token array, keeping order and repeats.

    ``stopwords`` is a small, already normalised word list (see
    :func:`corpusvec.sources.stopwords.stopword_list`, which checks its size);
    Catalyst turns the ``isin`` into a hash-set probe.
    """
    words = sorted(set(stopwords))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def trim_control(c: ColumnOrName) -> Column:
    """Strip leading and trailing characters at or below U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(_col(c), _CONTROL_EDGES, "")
