"""Checks of JSON held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # No limits on depth and length: they are no fault of the text.
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value, white space around it allowed.

    The text is put in two places, as a field's value and as an array's only
    element, each followed by a marker field. Text after the first value
    would have to go on with a field name in one place and must not in the
    other, so the marker is found in both only when nothing follows. Spark's
    parser skips the value without building it, at any depth.
    """
    def marked(before: str, after: str) -> Column:
        return F.from_json(F.concat(F.lit(before), text, F.lit(after)), "marker int", STRICT_JSON)["marker"]

    return F.coalesce((marked('{"v":', ',"marker":1}') == 1) & (marked('{"v":[0,', '],"marker":1}') == 1), F.lit(False))
