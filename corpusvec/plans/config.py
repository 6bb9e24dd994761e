"""Job configs: parse and validate submitted JSON settings.

Each ``run_configs`` row carries a job name and a JSON body with camel-case
keys. Validation runs as a vectorised pandas UDF (the JSON grammar, repeated
keys and type rules are simplest in Python) and yields typed setting columns
for valid rows and the first broken rule for the others.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {
    "vocabulary": ["inputLoc", "filter", "stopwordsList", "minCount", "maxCount", "maxWords", "unigramdb"],
    "vectorize": [
        "inputLoc", "filter", "stopwordsList", "frequencyDBLoc", "vocabSize", "dimension", "outputLoc", "pmiStrategy",
    ],
}
REQUIRED = {
    "vocabulary": ["inputLoc", "stopwordsList", "maxWords", "unigramdb"],
    "vectorize": ["inputLoc", "stopwordsList", "frequencyDBLoc", "dimension", "outputLoc"],
}
INTEGER_KEYS = {"vocabulary": ["minCount", "maxCount", "maxWords"], "vectorize": ["vocabSize", "dimension"]}
SCORES = ["PMI"]

SETTINGS_SCHEMA = (
    "valid boolean, error string, input_loc string, filter string, stopwords_list string, "
    "min_count bigint, max_count bigint, max_words bigint, dimension bigint, vocab_loc string, "
    "output_loc string, score string"
)
_DIGITS = re.compile(r"[0-9]+")
_EMPTY = {
    "input_loc": None, "filter": None, "stopwords_list": None, "min_count": None, "max_count": None,
    "max_words": None, "dimension": None, "vocab_loc": None, "output_loc": None, "score": None,
}


def _reject(_constant: str) -> None:
    raise ValueError("not a JSON constant")


def _parse_int(digits: str) -> int:
    """A JSON integer; one of more than 20 characters only has to stay beyond 64 bits."""
    return int(digits) if len(digits) <= 20 else 2**64


def _as_int(value) -> int | None:
    """The value of a JSON integer or a string of digits; None for anything else and beyond 64 bits."""
    if isinstance(value, bool):
        return None
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        # A 64-bit number has 19 digits at most; int() refuses texts of thousands.
        value = int(value.lstrip("0")[:20] or "0")
    return value if isinstance(value, int) and -(2**63) <= value < 2**63 else None


def _text(value) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value)


def validate_config(job: str | None, body: str | None) -> dict:
    """Validate one config; returns the settings columns of :data:`SETTINGS_SCHEMA`."""
    out = {"valid": False, "error": None, **_EMPTY}
    try:
        parsed = json.loads(body, parse_constant=_reject, parse_int=_parse_int) if body is not None else None
        if body is None:
            raise ValueError("empty")
    except (ValueError, TypeError):
        return {**out, "error": "not_json"}
    if not isinstance(parsed, dict):
        return {**out, "error": "not_object"}
    if job not in KEYS:
        return {**out, "error": "unknown_job"}
    if any(k not in KEYS[job] for k in parsed):
        return {**out, "error": "unknown_key"}
    if any(parsed.get(k) is None for k in REQUIRED[job]):
        return {**out, "error": "missing_key"}
    ints = {}
    for k in INTEGER_KEYS[job]:
        if parsed.get(k) is None:
            continue
        ints[k] = _as_int(parsed[k])
        if ints[k] is None:
            return {**out, "error": "bad_type"}
    if job == "vocabulary" and ints["maxWords"] < 1:
        return {**out, "error": "bad_value"}
    if job == "vectorize" and ints["dimension"] < 1:
        return {**out, "error": "bad_value"}
    score = parsed.get("pmiStrategy")
    if job == "vectorize" and score is not None and score not in SCORES:
        return {**out, "error": "bad_value"}
    settings = {
        "input_loc": _text(parsed.get("inputLoc")),
        "filter": _text(parsed.get("filter")),
        "stopwords_list": _text(parsed.get("stopwordsList")),
    }
    if job == "vocabulary":
        settings.update(
            min_count=ints.get("minCount", 0) if ints.get("minCount") is not None else 0,
            max_count=ints.get("maxCount"),
            max_words=ints["maxWords"],
            output_loc=_text(parsed.get("unigramdb")),
        )
    else:
        settings.update(
            dimension=ints["dimension"],
            vocab_loc=_text(parsed.get("frequencyDBLoc")),
            output_loc=_text(parsed.get("outputLoc")),
            score=score if score is not None else "PMI",
        )
    return {**out, **settings, "valid": True}


def read_config(job: str, body: str) -> dict:
    """The settings of one config; a config that breaks a rule raises with the rule's name."""
    settings = validate_config(job, body)
    if not settings["valid"]:
        raise ValueError(f"{job} config refused: {settings['error']}")
    return settings


def _validate_batch(job: pd.Series, body: pd.Series) -> pd.DataFrame:
    rows = [validate_config(j, b) for j, b in zip(job, body)]
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in SETTINGS_SCHEMA.split(", ")])
    for c in ("min_count", "max_count", "max_words", "dimension"):
        frame[c] = frame[c].astype("Int64")
    return frame


def run_config_validate(configs: DataFrame) -> DataFrame:
    """One row per config: ``config_id, job, valid, error`` and the typed settings."""
    validate = F.pandas_udf(_validate_batch, SETTINGS_SCHEMA)
    checked = configs.select("config_id", "job", validate(F.col("job"), F.col("body")).alias("s"))
    return checked.select("config_id", "job", "s.*")
