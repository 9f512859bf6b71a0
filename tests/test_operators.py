"""Keys, keyed loads, running sums and checks, each against a brute-force
version on rows written here (odd rows included: NULLs, ties, repeats)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.functions import flag_when
from starforge.operators.loads import (
    first_per_key,
    insert_ignore,
    insert_missing,
    upsert_columns,
    upsert_last_write,
)
from starforge.operators.relational import running_sum_rows_desc, suffix_sum, top_with_ties
from tests.helpers import rows


def test_insert_ignore_first_wins_and_rerun_changes_nothing(spark):
    incoming = spark.createDataFrame(
        [("s1", 3, "late"), ("s1", 1, "early"), ("s2", 2, "only"), (None, 0, "no key")],
        "id string, o int, v string")
    first = insert_ignore(None, incoming, ["id"], ["o"])
    assert rows(first) == [("s1", 1, "early"), ("s2", 2, "only")]
    again = insert_ignore(first, incoming, ["id"], ["o"])
    assert rows(again) == rows(first)


def test_upsert_columns_batches_equal_one_load(spark):
    data = [("u1", "Ann", "free", 1), ("u1", "Anna", "paid", 2), ("u2", "Bo", "free", 1),
            ("u1", "A.", "free", 3), ("u2", "Bob", "paid", 5)]
    df = spark.createDataFrame(data, "id string, name string, level string, o int")
    whole = upsert_columns(None, df, ["id"], ["level"], ["o"])
    part1 = upsert_columns(None, df.where("o <= 2"), ["id"], ["level"], ["o"])
    merged = upsert_columns(part1.withColumn("o", F.lit(None).cast("int")), df.where("o > 2"),
                            ["id"], ["level"], ["o"])
    assert [r[:3] for r in rows(whole)] == [("u1", "Ann", "free"), ("u2", "Bo", "paid")]
    assert [r[:3] for r in rows(merged)] == [r[:3] for r in rows(whole)]


def test_insert_missing_null_safety(spark):
    incoming = spark.createDataFrame([("a1", "x", None), ("a1", "x", None), ("a2", "y", 1.5), (None, "z", 1.0)],
                                     "artist_id string, name string, lat double")
    safe = insert_missing(insert_missing(None, incoming, ["artist_id"]), incoming, ["artist_id"])
    assert rows(safe) == [("a1", "x", None), ("a2", "y", 1.5)]
    unsafe_first = insert_missing(None, incoming, ["artist_id"], null_safe=False)
    unsafe = insert_missing(unsafe_first, incoming, ["artist_id"], null_safe=False)
    assert rows(unsafe) == [("a1", "x", None), ("a1", "x", None), ("a2", "y", 1.5)]


def test_upsert_last_write_keeps_last(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 1)], "k int, v string, o int")
    assert rows(upsert_last_write(None, df, ["k"], ["o"]).drop("o")) == [(1, "b"), (2, "c")]
    assert rows(first_per_key(df, ["k"], ["o"], ["v"], last=True)) == [(1, "b"), (2, "c")]


def _brute_suffix(data):
    out = []
    for user, ts, flag in data:
        n = 0 if ts is None else sum(1 for u, t, f in data if u == user and f and t is not None and t >= ts)
        out.append((user, ts, flag, n))
    return sorted(out, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2]))


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_suffix_sum_matches_brute_force(spark, bucket):
    rnd = random.Random(bucket)
    # user "hot" holds most rows; timestamps repeat on purpose
    data = [("hot" if rnd.random() < 0.6 else f"u{rnd.randint(0, 4)}", rnd.randint(0, 60), rnd.random() < 0.2)
            for _ in range(300)]
    data += [("hot", None, True), ("u1", None, False), (None, 5, True), (None, 3, False)]
    df = spark.createDataFrame(data, "user string, ts long, flag boolean")
    got = suffix_sum(df, ["user"], "ts", flag_when(F.col("flag")), "phase", bucket=bucket)
    got = sorted((tuple(r) for r in got.select("user", "ts", "flag", "phase").collect()),
                 key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2]))
    want = _brute_suffix(data)
    assert sorted(got, key=str) == sorted(want, key=str)


def test_row_frame_running_sum_matches_plain_window(spark):
    rnd = random.Random(3)
    data = [(f"u{rnd.randint(0, 2)}", rnd.randint(0, 40), rnd.randint(0, 1000), rnd.choice(["Home", "NextSong"]))
            for _ in range(300)]
    df = spark.createDataFrame(data, "user string, ts long, item int, page string")
    ties = [F.col("item").desc(), F.col("page").asc()]
    got = running_sum_rows_desc(df, ["user"], "ts", ties, flag_when(F.col("page") == "Home"), "p", bucket=9)
    w = Window.partitionBy("user").orderBy(F.col("ts").desc(), *ties).rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("p", F.sum(flag_when(F.col("page") == "Home")).over(w).cast("bigint"))
    assert rows(got.select("user", "ts", "item", "page", "p")) == rows(want)


def test_top_with_ties(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "artist string, plays long")
    assert rows(top_with_ties(df, "plays")) == [("a", 3), ("b", 3)]


def test_batched_loads_equal_one_load(spark):
    rnd = random.Random(11)
    data = [(f"k{rnd.randint(0, 30)}", rnd.randint(0, 1000), f"v{i}") for i in range(400)]
    df = spark.createDataFrame(data, "k string, o int, v string")
    whole = rows(insert_ignore(None, df, ["k"], ["o", "v"]))
    first = insert_ignore(None, df.where("o < 500"), ["k"], ["o", "v"])
    batched = insert_ignore(first, df.where("o >= 500"), ["k"], ["o", "v"])
    assert rows(batched) == whole
    assert rows(insert_ignore(batched, df, ["k"], ["o", "v"])) == whole
    last_whole = rows(upsert_last_write(None, df, ["k"], ["o"]).drop("o"))
    early = upsert_last_write(None, df.where("o < 500"), ["k"], ["o"])
    late = upsert_last_write(early, df.where("o >= 500"), ["k"], ["o"])
    assert rows(late.drop("o")) == last_whole
