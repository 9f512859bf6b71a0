"""Column expressions and the user-function surface on rows written here."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from starforge.functions import (
    date_key,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    is_weekend,
    split_field,
    strict_int,
    strip_quotes,
    weekday_number,
    whole_number_text,
)
from starforge.functions.udfs import map_rows, udf_map, udf_scalar, udf_sql
from starforge.operators.relational import lookup_by_key, sort_numeric_text


def test_text_helpers(spark):
    df = spark.createDataFrame([("\t ''Cote D''Ivoire'' ",), ("  'X'",), (None,)], "v string")
    assert [r[0] for r in df.select(strip_quotes("v")).collect()] == ["Cote D''Ivoire", "X", None]
    df = spark.createDataFrame([("A , B, C",), ("none",)], "v string")
    assert [r[0] for r in df.select(split_field("v", ",", 2)).collect()] == ["B", None]


def test_number_helpers(spark):
    df = spark.createDataFrame([(582.0, "42"), (None, " 42"), (3.0, "x"), (7.0, "99999999999")], "d double, t string")
    got = df.select(whole_number_text("d"), strict_int("t")).collect()
    assert [tuple(r) for r in got] == [("582", 42), (None, None), ("3", None), ("7", None)]


def test_time_helpers(spark):
    df = spark.createDataFrame([(1546214400999,)], "ts long")
    r = df.select(epoch_ms_to_timestamp("ts").alias("a"), epoch_ms_to_second("ts").alias("b")).first()
    assert r["a"] == dt.datetime(2018, 12, 31, 0, 0, 0, 999000) and r["b"] == dt.datetime(2018, 12, 31)
    d = spark.createDataFrame([(dt.date(2017, 2, 12),), (dt.date(2017, 2, 14),), (None,)], "d date")
    got = d.select(date_key("d"), weekday_number("d", "spark"), weekday_number("d", "iso"),
                   weekday_number("d", "pandas"), weekday_number("d", "sql"), is_weekend("d")).collect()
    assert tuple(got[0]) == (20170212, 1, 7, 6, 0, True)
    assert tuple(got[1]) == (20170214, 3, 2, 1, 2, False)
    assert got[2][5] is False


def test_user_functions(spark):
    df = spark.createDataFrame([("GET /a HTTP/1.0",), ("bad",)], "line string")
    first_word = udf_scalar(lambda s: s.split(" ")[0])
    as_map = udf_map(lambda s: {"method": s.split(" ")[0]} if " " in s else {})
    got = df.select(first_word("line"), as_map("line")["method"]).collect()
    assert [tuple(r) for r in got] == [("GET", "GET"), ("bad", None)]
    udf_sql(spark, "shout", lambda s: s.upper())
    df.createOrReplaceTempView("lines_for_udf")
    assert spark.sql("SELECT shout(line) FROM lines_for_udf").first()[0] == "GET /A HTTP/1.0"
    doubled = map_rows(df, lambda b: pd.DataFrame({"n": b["line"].str.len() * 2}), "n long")
    assert sorted(r[0] for r in doubled.collect()) == [6, 30]


def test_lookup_and_numeric_sort(spark):
    df = spark.createDataFrame([(1965, "A", "x"), (1970, "A", "y"), (1965, "B", "z")], "year int, artist string, a string")
    assert [r["year"] for r in lookup_by_key(df, ["year"], artist="A").collect()] == [1965, 1970]
    sizes = spark.createDataFrame([("10",), ("9",), ("-",)], "s string")
    assert [r[0] for r in sort_numeric_text(sizes, "s", descending=True).collect()] == ["10", "9", "-"]


def test_remaining_column_helpers(spark):
    from starforge.functions import (
        concat_text,
        date_parts,
        extract_pattern,
        first_non_null,
        lowercase,
        replace_pattern,
        split_tokens,
    )

    df = spark.createDataFrame([("Ab  C", None, dt.datetime(2018, 12, 31, 23, 5))], "t string, n string, ts timestamp_ntz")
    r = df.select(lowercase("t"), split_tokens("t"), concat_text("t", "n"), first_non_null("n", "t"),
                  replace_pattern("t", r"\s+", "_"), extract_pattern("t", r"^(\w+)", 1),
                  extract_pattern("t", r"^(\d+)", 1), *[c.alias(k) for k, c in date_parts("ts").items()]).first()
    assert tuple(r)[:7] == ("ab  c", ["Ab", "", "C"], None, "Ab  C", "Ab_C", "Ab", None)
    assert tuple(r)[7:] == (23, 31, 1, 12, 4, 2018)
