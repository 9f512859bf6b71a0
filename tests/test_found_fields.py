"""Fields found in the data: types of raw files, keys of maps, checks of trips and visits."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

import pytest
from starforge.operators.relational import map_to_columns
from starforge.plans.bikes import trips_checked_load
from starforge.plans.visits import web_visits
from starforge.sources.field_types import csv_field_types, json_field_types, raw_field_types
from tests.helpers import rows


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def test_types_of_raw_files(spark, out):
    values = {"39": "bigint", 39: "bigint", "-0": "bigint", "9223372036854775808": "double", 5.0: "double", "1e3": "double",
              "NaN": "double", "2018-06-01 10:00:00": "timestamp", "2018-06-01T10:00:00.5Z": "timestamp",
              "2018-13-01 10:00:00": "string", " 7": "string", "7\n": "string", True: "string", "-": "string"}
    for i, value in enumerate(values):
        _write(f"{out}/json/a b+{i}.json", "\n".join(map(json.dumps, [
            {"n": {"value": value}, "gone": None}, {"n": {"value": ""}}, {"n": {"value": "12" if i < 3 else value}}])))
    found = {r.file.rsplit("b+", 1)[-1].rsplit("B", 1)[-1]: (r.field, r.type) for r in json_field_types(spark, f"{out}/json").collect()}
    assert found == {f"{i}.json": ("n.value", kind) for i, kind in enumerate(values.values())}

    _write(f"{out}/csv/x/1.csv", 'id,"name",at\n1,"a ""b"", c",2018-06-01 10:00:00\n2,,\n')
    _write(f"{out}/csv/2.csv", "at,id\n2018-06-01,x\n,7\n")
    types = {"trips": csv_field_types(spark, f"{out}/csv"), "events": json_field_types(spark, f"{out}/json")}
    report = raw_field_types(types, f"{out}/types")
    assert [r for r in rows(report) if r[0] == "trips"] == [
        ("trips", "at", "string", 1), ("trips", "at", "timestamp", 1), ("trips", "id", "bigint", 1),
        ("trips", "id", "string", 1), ("trips", "name", "string", 1)]
    changes = spark.read.parquet(f"{out}/types/changes").where("source = 'trips'").collect()
    assert {(r.field, r.type, os.path.basename(r.file)) for r in changes} == {
        ("at", "timestamp", "1.csv"), ("at", "string", "2.csv"), ("id", "bigint", "1.csv"), ("id", "string", "2.csv")}


def test_most_used_keys_become_columns(spark):
    held = [{"a": "1", "b c": "2"}, {"a": "3", "A": "4"}, {"id": "5", "a": None}, {}, None, {"A": "6"}, {"b c": "7"}]
    df = spark.createDataFrame(list(enumerate(held)), "id int, m map<string,string>")
    wide = map_to_columns(df, "m", 4)
    assert wide.columns == ["id", "a", "A_2", "b c", "id_2"]
    assert {r[0]: tuple(r)[1:] for r in wide.collect()} == {
        i: tuple((m or {}).get(key) for key in ("a", "A", "b c", "id")) for i, m in enumerate(held)}
    assert map_to_columns(df, "m", 1).columns == ["id", "a"] and map_to_columns(df.limit(0), "m", 4).columns == ["id"]


def test_visits_equal_a_plain_loop(spark):
    chance, zero = random.Random(6), dt.datetime(1998, 3, 1)
    times = [("busy", 60 * chance.randrange(3000)) for _ in range(900)] + [("slow", 1700 * i) for i in range(60)]
    times += [("gap", 0), ("gap", 1800), ("gap", 3601), ("gap", 3601), ("long", 0), *(("long", 900 * i) for i in range(40))]
    requests = [(host, at, f"/{chance.randrange(4)}", chance.choice([None, 10])) for host, at in times]
    parsed = spark.createDataFrame(
        [(host, f"{zero + dt.timedelta(seconds=at):%d/%b/%Y:%H:%M:%S} +0000", page, size, True) for host, at, page, size in requests]
        + [(None, None, None, None, False), ("busy", "31/Feb/1998:00:00:00 +0000", "/", 5, True)],
        "host string, date_time string, endpoint string, content_size long, parsed boolean")
    visits, last, start = defaultdict(list), {}, {}
    for request in sorted(requests, key=lambda r: r[:2]):
        host, at = request[:2]
        if host not in last or at - last[host] > 1800 or at - start[host] > 14400:
            start[host] = at
        last[host] = at
        visits[host, start[host]].append(request)
    expected = {(host, zero + dt.timedelta(seconds=at), zero + dt.timedelta(seconds=held[-1][1]), len(held),
                 len({r[2] for r in held}), sum(r[3] or 0 for r in held)) for (host, at), held in visits.items()}
    found = web_visits(parsed).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
