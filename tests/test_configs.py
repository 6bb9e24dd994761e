import json
import os

from corpusvec.plans.config import run_config_validate, validate_config

# Made-up job configs for the test, covering each rule.
GOOD_VOCAB = json.dumps({"inputLoc": "in/", "stopwordsList": "sw.txt", "maxWords": "500", "unigramdb": "out"})
GOOD_VEC = json.dumps(
    {"inputLoc": "in/", "stopwordsList": "sw.txt", "frequencyDBLoc": "db", "dimension": 16, "outputLoc": "vec"}
)


def test_rules_in_order():
    assert validate_config("vocabulary", '{"inputLoc": "a"')["error"] == "not_json"
    assert validate_config("vocabulary", "")["error"] == "not_json"
    assert validate_config("vocabulary", "NaN")["error"] == "not_json"
    assert validate_config("vocabulary", "[1, 2]")["error"] == "not_object"
    assert validate_config("train", GOOD_VOCAB)["error"] == "unknown_job"
    assert validate_config("vocabulary", GOOD_VOCAB[:-1] + ', "colour": 1}')["error"] == "unknown_key"
    assert validate_config("vocabulary", '{"inputLoc": "a", "stopwordsList": "s", "maxWords": 5}')["error"] == "missing_key"
    assert validate_config("vocabulary", GOOD_VOCAB.replace('"500"', "5.0"))["error"] == "bad_type"
    assert validate_config("vocabulary", GOOD_VOCAB.replace('"500"', "true"))["error"] == "bad_type"
    for huge in ("99999999999999999999", '"99999999999999999999"', "9" * 6000):
        assert validate_config("vocabulary", GOOD_VOCAB.replace('"500"', huge))["error"] == "bad_type"
    assert validate_config("vocabulary", GOOD_VOCAB.replace('"500"', "0"))["error"] == "bad_value"
    assert validate_config("vectorize", GOOD_VEC.replace("16", "-2"))["error"] == "bad_value"
    assert validate_config("vectorize", GOOD_VEC[:-1] + ', "pmiStrategy": "PPMI"}')["error"] == "bad_value"


def test_defaults_and_repeated_keys():
    v = validate_config("vocabulary", GOOD_VOCAB)
    assert v["valid"] and v["max_words"] == 500 and v["min_count"] == 0 and v["max_count"] is None
    assert v["output_loc"] == "out" and v["score"] is None
    w = validate_config("vectorize", GOOD_VEC[:-1] + ', "dimension": 8}')
    assert w["valid"] and w["dimension"] == 8 and w["score"] == "PMI" and w["vocab_loc"] == "db"


def test_run_config_validate_dataframe(spark):
    df = spark.createDataFrame(
        [(1, "vocabulary", GOOD_VOCAB), (2, "vectorize", GOOD_VEC), (3, "vectorize", "{")],
        "config_id bigint, job string, body string",
    )
    got = {r.config_id: (r.valid, r.error, r.max_words, r.dimension) for r in run_config_validate(df).collect()}
    assert got == {1: (True, None, 500, None), 2: (True, None, None, 16), 3: (False, "not_json", None, None)}
