"""Credentials in texts, told apart by who has them.

Passwords, tokens and keys are found by pattern. Their hashes are then counted
over the whole corpus by distinct repositories and owners: one that many owners
have is an example that people copy, one that a single owner has is likely in
use. A known credential that stands somewhere without its label is found too.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.llm.spans import match_rows, spans_by_document
from corpusvec.operators.sizing import materialize

#: The first letters are tested alone, which rules out most of a text faster than the words do.
ASSIGN = r"(?=[APSTapst])((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}
MIN_VALUE = 8
#: Text without a label that may be a known credential: a whole run with a digit ...
BARE = rf"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*+[0-9])[A-Za-z0-9+/_.=-]{{{MIN_VALUE},}}+"
#: ... and, unless they are the whole run, its parts between "/", "=" and ".".
PART = rf"(?<![A-Za-z0-9+_-])(?!\A[A-Za-z0-9+_-]++\z)(?=[A-Za-z+_-]*+[0-9])[A-Za-z0-9+_-]{{{MIN_VALUE},}}+"
#: Strings of which every match of a kind holds one; a text without them is not searched for that kind.
SIGNS = {"assign": ":=", "access": ["AKIA"], "bare": string.digits}

#: A credential that at least so many owners have is an example.
EXAMPLE_OWNERS = 5


def ownership(values: DataFrame) -> DataFrame:
    """``(value, repositories, owners)``: how many different ones have each value.

    ``values`` has ``value``, ``repository`` and ``owner``; a null repository or
    owner does not count. Repeats are summed up before the shuffle, so one value
    in a third of all rows does no harm.
    """
    links = values.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    repositories = links.where("repository is not null").groupBy("value", "repository").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("*").alias("repositories"))
    owners = links.groupBy("value", "owner").agg(F.lit(1).alias("one")).groupBy("value").agg(F.count("owner").alias("owners"))
    return owners.join(repositories, "value", "left").withColumn("repositories", F.coalesce("repositories", F.lit(0)))


def credential_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """One row per credential: ``row``, ``doc_id``, ``kind``, ``start``, ``end``, ``labelled``, ``value_at``, ``repositories``, ``owners``, ``example``.

    ``value_at`` is where the secret part starts. ``labelled`` is false for
    known credentials found without label, of kind ``bare``. Documents without
    credentials, null and empty texts have one row with a null ``kind``. Equal
    documents keep rows of their own.
    """
    named = docs.select(
        docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[repository_col].cast("string").alias("repository"), docs[owner_col].cast("string").alias("owner")
    )
    found = match_rows(named, PATTERNS | {"bare": BARE}, "doc_id", "text", "repository", "owner", signs=SIGNS, parts={"bare": PART})
    secret = F.when(F.col("kind") == "assign", F.regexp_extract("match", ASSIGN, 2)).otherwise(F.col("match"))
    found = found.withColumn("secret", secret).withColumn("kind", F.when(F.char_length("secret") >= MIN_VALUE, F.col("kind")))
    # A full stop after a credential is not part of it.
    plain = F.rtrim(F.col("secret"), F.lit("."))
    labelled = F.coalesce(F.col("kind") != "bare", F.lit(False))
    before = Window.partitionBy("row").orderBy("start", ~labelled).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumn("taken_to", F.max(F.when(labelled, F.col("end"))).over(before)).select(
        "row", "doc_id", "repository", "owner", "start", "kind", labelled.alias("labelled"),
        F.when(labelled, F.col("end")).otherwise(F.col("end") - F.char_length("secret") + F.char_length(plain)).alias("end"),
        (F.col("end") - F.char_length("secret")).alias("value_at"),
        F.when(F.col("kind").isNotNull(), F.sha2(plain.cast("binary"), 256)).alias("value"),
        (~labelled & (F.coalesce("taken_to", F.lit(0)) > F.col("start"))).alias("covered"),
    )
    found = materialize(found, "credentials")
    counted = found.where("value is not null and not covered")
    known = counted.where("labelled").select("value").distinct()
    owners = materialize(ownership(counted.join(known, "value", "left_semi")), "credential-owners")
    found = found.join(owners, "value", "left")
    known_bare = ~F.col("labelled") & F.col("owners").isNotNull() & ~F.col("covered")
    # Of a known run and its known parts only the run counts.
    wider = Window.partitionBy("row").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("inside", F.coalesce(F.max(F.when(known_bare, F.col("end"))).over(wider) >= F.col("end"), F.lit(False)))
    kept = F.col("labelled") | (known_bare & ~F.col("inside"))
    return found.select(
        "row", "doc_id", "start", "end", F.when(kept, F.col("kind")).alias("kind"), "labelled", "value_at", "repositories", "owners",
        (kept & F.coalesce(F.col("owners") >= EXAMPLE_OWNERS, F.lit(False))).alias("example"),
    )


def credentials_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """Counts and positions of the credentials in each document; see :func:`corpusvec.llm.spans.spans_by_document`.

    ``n_live`` counts those that few owners have, ``n_example`` the copied ones.
    """
    found = credential_spans(docs, id_col, text_col, repository_col, owner_col)
    return spans_by_document(
        found, {k: k for k in (*PATTERNS, "bare")}, F.col("labelled"),
        F.count_if(F.col("kind").isNotNull() & ~F.col("example")).alias("n_live"), F.count_if("example").alias("n_example"),
    ).drop("n_bare")


def redact_live_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source") -> DataFrame:
    """``docs`` with every credential that is not a copied example replaced by ``[REDACTED]``.

    All rows and columns stay, whatever the columns are called; so do null and
    empty texts. Only texts with credentials are shuffled.
    """
    others = [c for c in docs.columns if c != text_col]
    # Texts are told apart by id and hash, so rows without an id and rows that share one are redacted, too.
    rows = docs.select(
        F.concat_ws(":", docs[id_col].cast("string"), F.xxhash64(docs[text_col])).alias("key"), docs[text_col].alias("text"),
        docs[repository_col].alias("repository"), docs[owner_col].alias("owner"), F.struct(*[docs[c] for c in others]).alias("others"),
    )
    found = credential_spans(rows, "key", "text", "repository", "owner").where("kind is not null and not example")
    spans = found.groupBy(F.col("doc_id").alias("key")).agg(F.sort_array(F.collect_set(F.struct("value_at", "end"))).alias("live"))
    redacted = rows.join(materialize(spans, "live-credentials"), "key", "left").withColumn("text", F.when(F.col("live").isNull(), F.col("text")).otherwise(cut_spans(F.col("text"), F.col("live"))))
    return redacted.select(*[F.col("text").alias(c) if c == text_col else F.col("others")[c].alias(c) for c in docs.columns])


def cut_spans(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """Replace the spans (sorted structs of ``value_at`` and ``end``) of a text by ``mark``."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, (done["at"] + 1).cast("int"), (span["value_at"] - done["at"]).cast("int"))
        # A span that begins inside the one before lengthens it and needs no mark of its own.
        out = F.concat(done["out"], F.when(span["value_at"] < done["at"], "").otherwise(F.concat(between, F.lit(mark))))
        return F.when(span["end"] <= done["at"], done).otherwise(F.struct(span["end"].cast("bigint").alias("at"), out.alias("out")))

    done = F.aggregate(spans, start, step)
    return F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))
