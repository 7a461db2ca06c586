"""Coercion and typing rules on small literal values (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import coerce as C


def one(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_numbers(spark):
    assert one(spark, ["123", "3.7", "3.9", "", "abc", "-2.5", "1.2345e+02", None], C.to_long) == \
        [123, 3, 3, None, None, -2, 123, None]
    assert one(spark, ["1.5e-3", "12.50", "x", " 7 "], C.to_double) == [0.0015, 12.5, None, 7.0]
    assert one(spark, ["3", "3.0", "3.5", "n/a"], C.to_whole_long) == [3, 3, None, None]


def test_booleans(spark):
    assert one(spark, ["T", "Yes", "1", "42", "word", "F", "No", "0", "", " y ", None], C.to_boolean) == \
        [True, True, True, True, True, False, False, False, False, True, None]


def test_dates(spark):
    got = one(spark, ["2024-01-15", "01/15/2024", "15-01-2024", "2024/01/15", "2024-01-15T10:00:00Z",
                      "20240115", "2024-02-30", "soon"], C.to_date_any)
    day = dt.date(2024, 1, 15)
    assert got == [day] * 6 + [None, None]


def test_timestamps(spark):
    got = one(spark, ["2024-01-20T06:32:07+05:00", "2024-01-20T01:32:07Z", "2024-01-20 01:32:07",
                      "2024-01-20T01:32:07.500Z", "1705714327", "1705714327.5", "nope"], C.to_timestamp_any)
    base = dt.datetime(2024, 1, 20, 1, 32, 7)
    half = base + dt.timedelta(milliseconds=500)
    assert got == [base, base, base, half, base, half, None]
    assert one(spark, ["1705714327000", "1705714327"], lambda c: C.to_timestamp_any(c, "auto")) == [base, base]


def test_answer_lists(spark):
    df = spark.createDataFrame([('[1,"2",2.9]',), ("3",), ("null",), ('["x"]',)], "t string")
    out = [r[0] for r in df.select(C.to_long_array(F.try_parse_json("t"))).collect()]
    assert out == [[1, 2, 2], [3], None, [None]]
