"""Personal data and credentials against plain regular expressions. All values are made up for the test."""

import hashlib
import re

import pytest

from corpusvec.llm.credentials import credential_spans, credentials_by_document, redact_live_credentials
from corpusvec.llm.personal_data import personal_data_by_document, personal_spans
from corpusvec.llm.spans import match_rows

TEXTS = [
    None, "", "nothing here", "a.b@c.d%e@f.g.h x@y 1.2.3.4.5.6.7.8 1.2.3.999", "4111 1111 1111 1111-2 4111 1111 1111 1111 é 4111-1111-1111-1112",
    "+1 (2 555 1212 99-) +12-3 😀 mail a@b.co.", "Token = \"token=abcdefgh\" token: secret: abcdefghij API_KEY=\"zzzzzzzzz\"",
    "AKIAAKIA1234567890 " + "0a" * 16 + "g" + "f" * 31, "x" * 100_000 + "1" * 50_000 + " " * 10 + "a@" * 20_000, "+1 (2 555 1212 99-) +12-3 😀 mail a@b.co.",
]


def luhn(match):
    digits = [int(c) for c in re.sub(r"\D", "", match[0])[::-1]]
    return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m[0])) <= 15),
}
SECRET = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def plain(kinds, text):
    found = [(m.start(), i, m.end(), k) for i, (k, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text) if valid(m)]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


@pytest.mark.parametrize("scan, kinds", [(personal_data_by_document, PERSONAL), (credentials_by_document, SECRET)])
def test_base_spans_equal_plain_patterns(spark, scan, kinds):
    # The quadratic cost of the plain e-mail pattern rules out the longest text there.
    texts = [t for t in TEXTS if len(t or "") < 1000 or kinds is SECRET]
    docs = spark.createDataFrame([(i, t, "s", "clash") for i, t in enumerate(texts)], "doc_id bigint, text string, source string, kind string")
    got = {r.doc_id: r.base_sha256 for r in scan(docs).collect()}
    assert got == {i: hashlib.sha256(plain(kinds, t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert scan(docs.limit(0)).count() == 0


def test_long_runs_take_linear_time(spark):
    docs = spark.createDataFrame([(1, TEXTS[8])], "doc_id bigint, text string")
    assert personal_data_by_document(docs).first().spans == ""


def test_texts_without_a_sign_are_not_searched(spark):
    docs = spark.createDataFrame([(1, "ab b"), (2, "b b"), (2, "b b"), (None, "b a"), (3, None)], "doc_id bigint, text string")
    found = match_rows(docs, {"letter": "[ab]", "other": "b"}, "doc_id", "text", signs={"letter": ("a", "x")})
    rows = sorted((r.doc_id or 0, r.kind or "", r.start or 0) for r in found.collect())
    assert rows == sorted(
        [(0, "letter", 0), (0, "letter", 2), (0, "other", 0), (1, "letter", 0), (1, "letter", 1), (1, "letter", 3), (1, "other", 1), (1, "other", 3)]
        + [(2, "other", 0), (2, "other", 2)] * 2 + [(3, "", 0)]
    )


def test_short_numbers_make_no_rows(spark):
    docs = spark.createDataFrame([(1, "page 12 of 2024, 10 000 copies"), (1, "page 12 of 2024, 10 000 copies"), (None, "7 4111 1111 1111 1111"), (2, "41 4111-1111-1111-1111 22")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.kind or "") for r in personal_spans(docs).collect()) == [(0, ""), (1, ""), (1, ""), (2, "")]


def test_reliable_labels_give_away_other_values(spark):
    text = "tel: +1 555 123 4567, tel: +1 555 123 4568, tel: +1 555 123 4569, page: 12345 and tel: 0555-77."
    docs = spark.createDataFrame([(1, text), (2, "page: 777777")], "doc_id bigint, text string")
    got = {r.doc_id: r for r in personal_data_by_document(docs).collect()}
    at = text.index("0555-77")
    assert got[1].n_phone == 3 and got[1].spans.endswith(f",phone:{at}:{at + 7}")
    assert got[2].spans == ""


def test_values_in_groups_and_labels_learned_from_other_labels(spark):
    local = ["0171 2345678", "030 1234567", "(040) 765-4321"]
    seeds = "".join(f"tel: +1 555 123 {n}; " for n in range(4560, 4569))
    texts = [seeds + "".join(f"tel: {v}; " for v in local), "".join(f"fon: {v}, " for v in local), "fon: 089 7654321 or so", "page: 12 2024"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.spans for r in personal_data_by_document(docs).collect()}
    places = lambda text, values: ",".join(f"phone:{text.index(v)}:{text.index(v) + len(v)}" for v in values)
    assert got[0].endswith(places(texts[0], local)) and got[1] == places(texts[1], local)
    assert got[2] == places(texts[2], ["089 7654321"]) and got[3] == ""


def test_copied_examples_and_live_credentials(spark):
    rows = [(i, "password=copied0example1", f"owner{i}") for i in range(6)]
    rows += [(10, "before token = 'mine1234567890' after", "a"), (11, "pasted mine1234567890 there", "b"), (12, "unknown1234567890", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    spans = {(r.doc_id, r.kind, r.example, r.owners) for r in credential_spans(docs).where("kind is not null").collect()}
    assert spans == {(i, "assign", True, 6) for i in range(6)} | {(10, "assign", False, 2), (11, "bare", False, 2)}
    texts = {r.doc_id: r.text for r in redact_live_credentials(docs).collect()}
    assert texts[0] == "password=copied0example1"
    assert texts[10] == "before token = '[REDACTED]' after" and texts[11] == "pasted [REDACTED] there" and texts[12] == "unknown1234567890"


def test_known_credentials_are_found_in_sentences_and_paths(spark):
    rows = [
        (1, "password=hunter22 token: Zk38fjW2kLmQ9 secret=ab/cd12345= api_key: stop4321.", "a"), (2, "it was hunter22, then Zk38fjW2kLmQ9.", "b"),
        (3, "see host/Zk38fjW2kLmQ9/x?k=hunter22 or ab/cd12345=. and stop4321", "b"), (4, "hunter223 and xhunter22 stay", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    texts = {r.doc_id: r.text for r in redact_live_credentials(docs).collect()}
    assert texts[2] == "it was [REDACTED], then [REDACTED]."
    assert texts[3] == "see host/[REDACTED]/x?k=[REDACTED] or [REDACTED]. and [REDACTED]"
    assert texts[4] == rows[3][1]
    assert {r.doc_id: r.n_live for r in credentials_by_document(docs).collect()} == {1: 4, 2: 2, 3: 4, 4: 0}


def test_a_run_without_parts_is_one_row_and_parts_keep_their_places(spark):
    known = "password=hunter22 token: Zk38fjW2kLmQ9"
    path = "é a//b=hunter22.x1/Zk38fjW2kLmQ9/hunter22=. end"
    rows = [(1, known, "a"), (None, path, "b"), (None, path, None), (3, "unknown1234567890", "b"), (3, "unknown1234567890", "b"), (4, None, "b"), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = credential_spans(docs).collect()
    assert [r.kind for r in found if r.doc_id in (3, 4, 5)] == [None] * 4
    places = sorted((r.start, r.end) for r in found if r.doc_id is None and r.kind)
    assert places == sorted([(m.start(), m.end()) for m in re.finditer("hunter22|Zk38fjW2kLmQ9", path)] * 2)
