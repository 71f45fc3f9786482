"""Column expressions: lenient casts, kick-off timestamps, match clock, paths, hashes."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from touchline.functions import (
    clock_ms,
    match_datetime,
    match_id_from_path,
    parent_folder,
    period_offset_ms,
    target_path,
    to_boolean,
    to_float,
    to_int,
)
from touchline.functions.casts import lenient_cast_sql
from touchline.functions.paths import source_url


def test_lenient_casts_from_text(spark):
    df = spark.createDataFrame(
        [("7",), ("1.9",), ("-1.9",), ("e-2",), ("3f",), ("12d",), ("2147483648",), (None,)], "v string")
    got = [r[0] for r in df.select(to_int(F.col("v"))).collect()]
    assert got == [7, 1, -1, None, None, None, None, None]


def test_float_and_boolean_casts(spark):
    df = spark.createDataFrame([("0.1", "true"), ("x", "yes"), (None, "x")], "f string, b string")
    rows = df.select(to_float(F.col("f")).cast("double"), to_boolean(F.col("b"))).collect()
    assert abs(rows[0][0] - 0.10000000149011612) < 1e-15
    assert rows[1][0] is None and rows[2][0] is None
    assert [r[1] for r in rows] == [True, True, None]


def test_sql_casts_agree_with_column_casts(spark):
    df = spark.createDataFrame([("7",), ("1.9",), ("3f",), (None,)], "v string")
    a = [r[0] for r in df.select(to_int(F.col("v"))).collect()]
    b = [r[0] for r in df.selectExpr(lenient_cast_sql("v", "int")).collect()]
    assert a == b


def test_match_datetime_cases(spark):
    rows = [
        ("2021-03-04", "20:45:00.000"), ("2021-03-04", "20:45:00.123"), ("2021-03-04", "20:45"),
        ("2021-03-04", None), (None, "20:45:00"), ("2021-02-30", "20:45:00"), ("30/8/2021", "20:45:00"),
        ("", "20:45"), ("2020-13-01", "10:00:00.000"),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(match_datetime(F.col("d"), F.col("t"))).collect()]
    expect = [dt.datetime(2021, 3, 4, 20, 45), dt.datetime(2021, 3, 4, 20, 45, 0, 123000),
              dt.datetime(2021, 3, 4, 20, 45), None, None, None, None, None, None]
    assert [g.replace(tzinfo=None) if g else None for g in got] == expect


def test_match_datetime_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("2021-03-04", "20:45:00.000")], "d string, t string")
        micros = df.select(F.unix_micros(match_datetime(F.col("d"), F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    expect = int(dt.datetime(2021, 3, 4, 20, 45, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == expect


def test_strict_match_datetime_raises(spark):
    import pytest

    df = spark.createDataFrame([("2021-02-30", "20:45:00")], "d string, t string")
    with pytest.raises(Exception):
        df.select(match_datetime(F.col("d"), F.col("t"), strict=True)).collect()


def test_clock_and_period_offset(spark):
    df = spark.createDataFrame([("00:01:02.345", 1), ("00:47:29.715", 2), ("1:02:03.000", 3), (None, 5)],
                               "t string, p bigint")
    rows = df.select(clock_ms(F.col("t")), period_offset_ms(F.col("p"))).collect()
    assert [r[0] for r in rows] == [62_345, 47 * 60_000 + 29_715, None, None]
    assert [r[1] for r in rows] == [0, 45 * 60_000, 90 * 60_000, 120 * 60_000]


def test_paths(spark):
    df = spark.createDataFrame(
        [("data/events/2.json",), ("data/metadata/x.json",), ("database/x.json",), ("README.md",)], "p string")
    rows = df.select(target_path(F.col("p")), match_id_from_path(F.col("p")), parent_folder(F.col("p"))).collect()
    assert [r[0] for r in rows] == ["raw/events/2.json", "raw/metadata/x.json", "raw/database/x.json",
                                    "raw/README.md"]
    assert [r[1] for r in rows] == [2, None, None, None]
    assert [r[2] for r in rows] == ["data/events", "data/metadata", "database", ""]


def test_source_url(spark):
    df = spark.createDataFrame([("data/events/1.json",), ("data/a b.json",), (None,)], "path string")
    for base in ("https://source.example/main", "https://source.example/main/"):
        assert [r[0] for r in df.select(source_url(F.col("path"), base)).collect()] == [
            "https://source.example/main/data/events/1.json", "https://source.example/main/data/a b.json", None]
