"""Text normalisation for names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _nfc_series(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(col: Column) -> Column:
    """Unicode NFC form (composed characters). Arrow-batched; the JVM has no built-in."""
    from pyspark.sql import SparkSession

    from touchline.session import ship_library

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_library(active)
    return pandas_udf(_nfc_series, "string")(col)


def collapse_spaces(col: Column) -> Column:
    """Trim outer white space and collapse each inner run of it to one space."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def normalise_name(col: Column) -> Column:
    """Name as shown in dimension tables: NFC, trimmed, single spaces, case kept."""
    return collapse_spaces(nfc(col))


def trim_outer(col: Column) -> Column:
    """Remove outer white space (spaces, tabs, line breaks) only."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
