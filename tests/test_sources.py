"""Readers and sinks on small files written here."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starforge.sources import (
    scan_json_tree,
    stage_csv,
    stage_json,
    stage_json_paths,
)
from tests.helpers import rows

SCHEMA = "userId int, ts bigint, length double, song string"


def _write_json(path, records):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")


def test_stage_json_maps_exact_names_and_nulls_misfits(spark, out):
    # invented events, made up for the test
    _write_json(f"{out}/log/2018/11/a.json", [
        {"userId": "39", "ts": 1541030400000, "length": 1.5, "song": "A"},
        {"userId": "", "ts": "x", "length": "2", "song": None},
        {"userID": "7", "ts": 12.5, "length": None, "song": "B"},
    ])
    _write_json(f"{out}/log/2018/12/b.json", [{"userId": " 5", "ts": 3, "length": 1e300, "song": "C"}])
    got = rows(stage_json(spark, f"{out}/log", SCHEMA))
    assert got == [(39, 1541030400000, 1.5, "A"), (None, 3, 1e300, "C"), (None, None, 2.0, None),
                   (None, None, None, "B")]


def test_compressed_json_is_staged_too(spark, out):
    _write_json(f"{out}/plain/a.json", [{"userId": "1", "ts": 2, "length": 1.5, "song": "A"}])
    spark.read.text(f"{out}/plain").write.text(f"{out}/parts", compression="gzip")
    (part,) = (name for name in os.listdir(f"{out}/parts") if name.endswith(".gz") and name[0] != ".")
    os.makedirs(f"{out}/log/2018")
    os.rename(f"{out}/parts/{part}", f"{out}/log/2018/a.json.gz")
    assert rows(stage_json(spark, f"{out}/log", SCHEMA)) == rows(stage_json(spark, f"{out}/plain", SCHEMA)) != []


def test_json_tree_reads_every_level_with_file_names(spark, out):
    _write_json(f"{out}/songs/A/B/C/one.json", [{"song_id": "S1"}])
    _write_json(f"{out}/songs/A/two.json", [{"song_id": "S2"}])
    df = scan_json_tree(spark, f"{out}/songs", "song_id string", with_file="file")
    got = {r["song_id"]: r["file"] for r in df.collect()}
    assert set(got) == {"S1", "S2"} and got["S1"].endswith("one.json")


def test_stage_csv_skips_several_header_lines(spark, out):
    os.makedirs(f"{out}/csv")
    for name, body in [("a.csv", "title\nunit\n1,x\n2,y\n"), ("b.csv", "title\nunit\n3,z\n")]:
        with open(f"{out}/csv/{name}", "w") as fh:
            fh.write(body)
    got = rows(stage_csv(spark, f"{out}/csv", "id int, v string", ignore_headers=2))
    assert got == [(1, "x"), (2, "y"), (3, "z")]


def test_stage_json_paths_fills_columns_by_position(spark, out):
    _write_json(f"{out}/jp/a.json", [{"a": {"b": "12"}, "c": "q"}])
    got = rows(stage_json_paths(spark, f"{out}/jp", "n int, s string", ["$.a.b", "$.c"]))
    assert got == [(12, "q")]
