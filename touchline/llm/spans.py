"""Where patterns match in a text, in DataFrame functions only.

Spark's regular expressions return matches but not their places. A place
follows from what lies between the matches: splitting a text by a pattern gives
the gaps, and the lengths of gaps and matches add up to positions. Positions
count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string,before:string>>"
#: The last two words of a text, or the only one, with the white space after them.
_LAST_WORDS = r"(?<!\S)(?:\S++\s++)?\S++\s*+\z"


def find(text: Column, pattern: str, kind: str, likely: Column) -> Column:
    """All matches of a pattern, leftmost first and without overlap.

    ``likely`` is a cheap condition that every text with a match meets. ``before``
    holds the last two words between the match and the one before it.
    """
    none = F.array().cast(SPANS)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.regexp_extract(pair["gap"], _LAST_WORDS, 0).alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    matched = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.when(likely, F.aggregate(matched, start, add, lambda done: done["spans"])).otherwise(none)


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans have this kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def joined(spans: Column, kinds: tuple[str, ...], kind_first: bool) -> Column:
    """The spans as text, ``kind:start:end`` joined by commas, by start and kind or by kind and start."""
    def key(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span["kind"]).alias("rank")
        order = [rank, span["start"].alias("start")] if kind_first else [span["start"].alias("start"), rank]
        return F.struct(*order, span["end"].alias("end"), span["kind"].alias("kind"))

    ordered = F.array_sort(F.transform(spans, key))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
