"""Column-level building blocks (pure Spark SQL expressions, codegen friendly)."""

from corpusvec.functions.text import (
    normalize_token,
    tokenize,
    remove_stopwords,
    trim_control,
)
from corpusvec.functions.association import pmi, shifted_pmi, resolve_score

__all__ = [
    "normalize_token",
    "tokenize",
    "remove_stopwords",
    "trim_control",
    "pmi",
    "shifted_pmi",
    "resolve_score",
]
