"""Find what patterns match in whole texts, with positions, by built-in functions alone."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _positioned(text: Column, kind: str, pattern: str, matches: Column) -> Column:
    """Each of the matches with its number and the length of the text since the match before; a text without any is not split."""
    none = F.array().cast("array<string>")
    found = F.zip_with(
        matches,
        F.when(F.size(matches) > 0, F.split(text, pattern, -1)).otherwise(none),
        lambda match, gap: F.struct(F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"), match.alias("match")),
    )
    return F.transform(F.filter(found, lambda x: x["match"].isNotNull()), lambda x, i: F.struct(i.alias("i"), x["kind"].alias("kind"), x["gap"].alias("gap"), x["match"].alias("match")))


def _matches(text: Column, pattern: str, signs: Sequence[str]) -> Column:
    """The matches in order. Plain string search for the signs comes first, as it costs a small part of a pattern's time."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if not signs:
        return matches
    return F.when(reduce(or_, [F.contains(text, F.lit(s)) for s in signs]), matches).otherwise(F.array().cast("array<string>"))


def _with_parts(kind: str, pattern: str) -> Column:
    """For a match of this kind what the pattern finds in it, then the match itself, each with its ``step``, how much further in the text it ends."""
    found = F.concat(F.regexp_extract_all("match", F.lit(pattern), F.lit(0)), F.array(F.lit("")))
    return F.when(
        F.col("kind") == kind,
        F.zip_with(
            F.split("match", pattern, -1),
            found,
            lambda gap, part: F.struct((F.char_length(gap) + F.char_length(part)).alias("step"), F.when(part == "", F.col("match")).otherwise(part).alias("match")),
        ),
    )


def match_rows(
    docs: DataFrame, patterns: Mapping[str, str], id_col: str, text_col: str, *keep: str, signs: Mapping[str, Sequence[str]] | None = None, parts: Mapping[str, str] | None = None
) -> DataFrame:
    """One row per match: ``row``, ``doc_id``, ``kind``, ``start``, ``end`` (code points, end exclusive), ``match``.

    A row of ``docs`` without a match gives one row with a null ``kind``, and
    ``row`` tells equal documents apart. Patterns must not match an empty
    string. Matches are the leftmost ones that do not overlap, for each kind.
    ``signs`` may name strings for a kind, of which every match holds at least
    one; texts without them are not searched for that kind. ``parts`` may name
    a second pattern for a kind: what it finds within the matches gives rows of
    that kind, too, without another search of the texts.
    """
    docs = docs.select(
        F.monotonically_increasing_id().alias("row"), docs[id_col].alias("doc_id"), F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"), *[docs[k].alias(k) for k in keep]
    )
    # Columns of their own, so that each pattern runs once for both the count and the rows of its matches.
    searched = docs.select("*", *[_matches(F.col("text"), pattern, (signs or {}).get(kind, ())).alias(f"{kind} matches") for kind, pattern in patterns.items()])
    found = F.concat(*[_positioned(F.col("text"), kind, pattern, F.col(f"{kind} matches")) for kind, pattern in patterns.items()])
    rows = searched.select("row", "doc_id", *keep, F.explode_outer(found).alias("m"))
    rows = rows.select("row", "doc_id", *keep, "m.*").repartition("row")
    order, step = ["i"], F.col("gap") + F.char_length("match")
    if parts:
        whole = F.array(F.struct(F.char_length("match").alias("step"), "match"))
        rows = rows.select("row", "doc_id", *keep, "kind", "i", "gap", F.posexplode(F.coalesce(*[_with_parts(*x) for x in parts.items()], whole)).alias("n", "part")).select("*", "part.*").drop("part")
        order, step = ["i", "n"], F.col("step") + F.when(F.col("n") == 0, F.col("gap")).otherwise(0)
    so_far = Window.partitionBy("row", "kind").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum(step).over(so_far)).withColumn("start", F.col("end") - F.char_length("match"))
    return rows.select("row", "doc_id", *keep, "kind", "match", "end", "start")


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; ``spans`` holds structs that begin with start and the kind's place."""
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_by_document(rows: DataFrame, kinds: Mapping[str, str], base: Column, *more: Column) -> DataFrame:
    """Gather the span rows of each document.

    Gives ``doc_id``, a count ``n_<kind>`` for each key of ``kinds`` over the
    rows where ``base`` holds, ``base_sha256`` (SHA-256 of those rows' joined
    spans), ``spans``, all spans joined, and the aggregates ``more``. Documents without a span are there
    with zeros and an empty string.
    """
    place = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    span = F.struct("start", place.alias("place"), "end", "kind")
    return (
        rows.groupBy("row", "doc_id")
        .agg(
            *[F.count(F.when(base & (F.col("kind") == k), 1)).alias(f"n_{k}") for k in kinds],
            F.sha2(joined(F.collect_list(F.when(base, span))).cast("binary"), 256).alias("base_sha256"),
            joined(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"),
            *more,
        )
        .drop("row")
    )
