"""Personal data in texts: fixed patterns, and identifiers that their labels give away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
These seeds show which labels ("tel:", "mail =") introduce which kind of data.
Labels and the values they introduce form a graph, scored in rounds: a label is
as reliable as its values, a value as good as its best label. Values that
reliable labels introduce are reported too, though no pattern fits them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusvec.llm.spans import match_rows, spans_by_document
from corpusvec.operators.sizing import materialize

#: A run starts after the last match or where no character of its own kind precedes, so long runs are read once.
#: Shorter numbers than cards have are no matches at all, as every match is shuffled.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Groups of digits joined by spaces, brackets, hyphens, slashes or dots, up to the end of a word.
GROUPS = r"[+(]*+[0-9]++(?:(?:\x20?[/-]\x20?|\x20?\(|\)[\x20-]?|\x20|\.)[0-9]++(?![^\s\"',;.!?)\]/(-]))*+(?![^\s\"',;.!?)\]])"
#: A label, a separator and a value: groups of digits, or all up to a space.
FIELD = rf"(?<!\p{{L}})\p{{L}}{{2,}}+\x20?[:=#]\x20?[\"']?(?:{GROUPS}|[^\s\"',;]++)"
FIELD_HEAD = r"^\p{L}+\x20?[:=#]\x20?[\"']?"
#: Characters of which every match of a kind holds one; a text without them is not searched for that kind.
SIGNS = {"email": "@", "ip": string.digits, "card": string.digits, "phone": "+", "field": ":=#"}

#: A label counts once it has introduced so many different seeds of a kind, or identifiers found through other labels ...
MIN_SEEDS = 3
#: ... and so large a share of its different values is of that kind.
MIN_CONFIDENCE = 0.7
#: Labels are scored in so many rounds at least, and on as long as reliable labels are added.
ROUNDS = 3


def _luhn(digits: Column) -> Column:
    """The check digit of a number of at most 19 digits fits."""
    padded = F.lpad(digits, 20, "0")
    single = [F.substring(padded, i, 1).cast("int") for i in range(2, 21, 2)]
    double = [F.substring(F.translate(padded, "0123456789", "0246813579"), i, 1).cast("int") for i in range(1, 20, 2)]
    return sum(single + double, F.lit(0)) % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Checks beyond the pattern; matches that fail are dropped."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"\A{octet}(?:\.{octet}){{3}}\z"))
        .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def score_labels(fields: DataFrame) -> DataFrame:
    """Labels that reliably introduce one kind of data: ``(label, kind)``.

    ``fields`` has one row per labelled value: ``label``, ``value``, ``seed``,
    the kind of the seed that the value is, or null, and ``unseen``, true for
    other values that look like identifiers. Repeats of a label with a value
    count once, so copies of a text prove nothing. Among kinds equally likely
    for a label, the first by name wins.
    """
    links = materialize(fields.groupBy("label", "value").agg(F.min("seed").alias("seed"), F.max("unseen").alias("unseen")), "label-links")
    sizes = links.groupBy("label").agg(F.count("*").alias("n"))
    seeds = links.where("seed is not null").groupBy("label", F.col("seed").alias("kind")).agg(F.count("*").alias("seeds"))
    labels = seeds.where(F.col("seeds") >= MIN_SEEDS).join(sizes, "label").withColumn("confidence", F.col("seeds") / F.col("n"))
    others, reliable, before, done = links.where("seed is null"), F.col("confidence") >= MIN_CONFIDENCE, -1, 1
    while done < ROUNDS or (now := labels.where(reliable).count()) > before:
        if done >= ROUNDS:
            before = now
        # Values without a seed's shape are as good as the best label that introduces them, and speak for their other labels.
        values = others.join(labels.where(reliable).select("label", "kind", "confidence"), "label").groupBy("value", "kind").agg(F.max("confidence").alias("good"))
        gained = others.join(values, "value").groupBy("label", "kind").agg(F.sum("good").alias("gained"), F.count_if("unseen").alias("found"))
        scored = seeds.join(gained, ["label", "kind"], "full").join(sizes, "label").na.fill(0, ["seeds", "gained", "found"])
        scored = scored.where(F.col("seeds") + F.col("found") >= MIN_SEEDS)
        labels = materialize(scored.select("label", "kind", ((F.col("seeds") + F.col("gained")) / F.col("n")).alias("confidence")), "label-scores")
        done += 1
    best = labels.where(F.col("confidence") >= MIN_CONFIDENCE).groupBy("label")
    return best.agg(F.min(F.struct(-F.col("confidence"), "kind"))["kind"].alias("kind"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of personal data: ``row``, ``doc_id``, ``kind``, ``start``, ``end``, ``seed``.

    ``seed`` is true for what the patterns find, false for what labels give
    away. Documents without any have one row with a null ``kind``; so do null
    and empty texts. Equal documents keep rows of their own.
    """
    found = match_rows(docs, PATTERNS | {"field": FIELD}, id_col, text_col, signs=SIGNS)
    is_field = F.col("kind") == "field"
    head = F.regexp_extract("match", FIELD_HEAD, 0)
    value = F.rtrim(F.substring(F.col("match"), F.char_length(head) + 1, F.char_length("match")), F.lit(".!?)]"))
    found = (
        found.withColumn("label", F.when(is_field, F.lower(F.regexp_extract("match", r"^\p{L}+", 0))))
        .withColumn("value", F.when(is_field, value))
        .withColumn("like_id", is_field & F.col("value").rlike("[0-9]") & (F.char_length("value") >= 4))
        .withColumn("start", F.when(is_field, F.col("start") + F.char_length(head)).otherwise(F.col("start")))
        .withColumn("end", F.when(is_field, F.col("start") + F.char_length("value")).otherwise(F.col("end")))
        # A match that fails its check leaves a row without kind, so that its document stays.
        .withColumn("seed", F.when(~is_field & _valid(F.col("kind"), F.col("match")), F.col("kind")))
        .withColumn("value", F.xxhash64(F.when(is_field, F.col("value")).otherwise(F.col("match"))))
        .drop("match", "kind")
    )
    is_field, is_seed = F.col("label").isNotNull(), F.col("seed").isNotNull()
    up_to_here = Window.partitionBy("row").orderBy("start", is_field).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy("row").orderBy(F.desc("start"), is_field.desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        found.withColumn("last", F.last(F.when(is_seed, F.struct("start", "seed", "value")), ignorenulls=True).over(up_to_here))
        .withColumn("taken_to", F.max(F.when(is_seed, F.col("end"))).over(up_to_here))
        .withColumn("taken_from", F.min(F.when(is_seed, F.col("start"))).over(from_here))
    )
    clear = (F.coalesce("taken_to", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("taken_from") >= F.col("end"), F.lit(True))
    introduced = is_field & (F.col("last.start") == F.col("start"))
    found = found.select(
        "row", "doc_id", "start", "end", "seed", "label",
        F.when(introduced, F.col("last.value")).otherwise(F.col("value")).alias("value"),
        F.when(introduced, F.col("last.seed")).alias("field_seed"),
        (is_field & clear).alias("free"), (clear & F.col("like_id")).alias("unseen"),
    )
    found = materialize(found, "personal-data")
    fields = found.where("label is not null and (free or field_seed is not null)").select("label", "value", F.col("field_seed").alias("seed"), "unseen")
    labels = score_labels(fields).select("label", F.col("kind").alias("told"))
    return found.join(labels, "label", "left").select(
        "row", "doc_id", "start", "end", F.coalesce("seed", F.when(F.col("unseen"), F.col("told"))).alias("kind"), F.coalesce(F.col("seed").isNotNull(), F.lit(False)).alias("seed")
    )


def personal_data_by_document(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and positions of the personal data in each document; see :func:`corpusvec.llm.spans.spans_by_document`."""
    return spans_by_document(personal_spans(docs, id_col, text_col), PATTERNS, F.col("seed"))
