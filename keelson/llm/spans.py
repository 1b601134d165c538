"""Spans of text found by regular expressions, as column expressions.

A span is a struct (start, end, value) in code points, end exclusive.  All
expressions run in the JVM; a document's spans stay in one array column, so
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NONE = "array<struct<start:int,end:int,value:string>>"
_BLOCK = 256


def with_matches(docs: DataFrame, text: str, patterns: dict[str, str], needs: dict[str, str]) -> DataFrame:
    """Add one array column of spans per pattern: its leftmost matches that don't overlap.

    ``needs`` names for each pattern a cheap expression that any text with a
    match also matches; other texts skip the search.

    Spark returns matches without their places.  They follow from the pieces
    between the matches, which ``split`` returns: every match starts where
    the lengths of all pieces and matches before it end.
    """
    found = docs.withColumns(
        {
            f"_{name}": F.when(F.col(text).rlike(needs[name]), F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)))
            for name, p in patterns.items()
        }
    )
    columns = {}
    for name, pattern in patterns.items():
        values = F.col(f"_{name}")
        pieces = F.zip_with(
            F.slice(F.split(F.col(text), pattern, -1), 1, F.size(values)),
            values,
            lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")),
        )
        placed = _placed(pieces)
        columns[name] = F.when(F.size(values) > 0, placed).otherwise(F.array().cast(_NONE))
    return found.withColumns(columns).drop(*[f"_{name}" for name in patterns])


def _placed(pieces: Column) -> Column:
    """The spans of all pieces.

    Adding to an array copies it, so spans are gathered in blocks of 256 and a
    text with very many matches copies blocks, not spans.
    """
    none = F.array().cast(_NONE)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / _BLOCK).cast("int")), lambda b: F.slice(pieces, b * _BLOCK + 1, _BLOCK))

    def add_block(done: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("spans")), _append)
        return F.transform(
            F.array(inner), lambda new: F.struct(new["at"].alias("at"), F.concat(done["blocks"], F.array(new["spans"])).alias("blocks"))
        )[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_NONE}>").alias("blocks"))
    return F.aggregate(blocks, start, add_block, lambda done: F.flatten(done["blocks"]))


def _append(done: Column, piece: Column) -> Column:
    start = done["at"] + piece["gap"]
    end = start + F.length(piece["value"])
    span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
    return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))


def in_order(kinds: Sequence[str], columns: Sequence[Column]) -> Column:
    """One array of (start, rank, end, kind) of all kinds' spans, by start, then by the kinds' order."""
    marked = [F.transform(spans, partial(_marked, i, kinds[i])) for i, spans in enumerate(columns)]
    return F.array_sort(F.array_distinct(F.concat(*marked)))


def _marked(rank: int, kind: str, span: Column) -> Column:
    return F.struct(
        span["start"].alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind")
    )


def listed(spans: Column) -> Column:
    """Ordered spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every ordered span replaced by its kind in brackets; overlapping spans become one gap."""
    result = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                s["start"] >= done["at"],
                F.concat(
                    done["parts"],
                    F.array(
                        F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                        F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")),
                    ),
                ),
            )
            .otherwise(done["parts"])
            .alias("parts"),
        ),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, result).otherwise(text)
