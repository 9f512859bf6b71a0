"""Tables that change while others read them: merges by bucket, replacement and erasure."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

from pyspark.sql import functions as F

from starforge.operators.stored import BucketedTable
from starforge.plans.bikes import TRIP_SCHEMA
from starforge.plans.catalog import look_up, newest_requests, store_catalog_by_key
from starforge.plans.erasure import ListenerTables
from starforge.streaming.last_docks import dock_table, load_new_trips
from tests.helpers import rows

SCHEMA = "id int, seen int, name string"


def _files(folder):
    return set(glob.glob(f"{folder}/rows/**/*.parquet", recursive=True))


def test_merge_rewrites_only_buckets_with_new_keys(spark, out):
    table = BucketedTable(spark, out, SCHEMA, ["id"], ["seen"], buckets=8)
    assert table.read().collect() == [] and table.merge(spark.createDataFrame([], SCHEMA)) == []
    everyone = [(i, 5, f"first {i}") for i in range(100)]
    assert len(table.merge(spark.createDataFrame(everyone, SCHEMA))) == 8
    before, files = table.current(), _files(out)

    late_and_new = [(3, 9, "newer"), (3, 7, "between"), (3, 9, "newer"), (None, 9, "no key")]
    (bucket,) = table.merge(spark.createDataFrame(late_and_new, SCHEMA))
    after = table.current()
    assert {b for b in after if after[b] != before[b]} == {bucket}
    assert files < _files(out)                                 # the earlier files are still there, unchanged
    expected = sorted([x for x in everyone if x[0] != 3] + [(3, 9, "newer")])
    assert sorted(map(tuple, table.read().collect())) == expected

    table.merge(spark.createDataFrame([(3, 1, "late"), (4, 5, "a tie")], SCHEMA))
    assert sorted(map(tuple, table.read().collect())) == expected


def test_a_merge_that_did_not_end_is_not_seen(spark, out):
    table = BucketedTable(spark, out, SCHEMA, ["id"], ["seen"], buckets=2)
    table.merge(spark.createDataFrame([(1, 1, "a")], SCHEMA))
    os.makedirs(f"{out}/lists/2")                              # begun, without its mark of success
    assert rows(table.read()) == [(1, 1, "a")]


def test_last_dock_of_each_bike_whatever_the_order_of_files(spark, out):
    chance, start = random.Random(2), dt.datetime(2018, 6, 1)
    trips = [(i, start, start + dt.timedelta(minutes=chance.randrange(200)), chance.randrange(9), None, 1, "a",
              chance.randrange(5), f'Dock "{i}", new', None, None, None) for i in range(120)]
    names = TRIP_SCHEMA.fieldNames()
    for part in (2, 0, 1):                                     # a later run finds the earlier files again
        batch = spark.createDataFrame(trips[part::3] + trips[:9], TRIP_SCHEMA)
        batch.write.csv(f"{out}/trips/{part}", header=True, escape='"')
        found = load_new_trips(f"{out}/trips", dock_table(spark, f"{out}/docks", 4), f"{out}/checkpoint", 1)
    last = {}
    for trip in trips:
        t = dict(zip(names, trip, strict=True))
        last[t["bikeid"]] = max(last.get(t["bikeid"], (dt.datetime.min,)), (t["end_time"], t["trip_id"], t["to_station_id"],
                                                                           t["to_station_name"]))
    assert {(r.bikeid, r.docked_at, r.trip_id, r.station_id, r.station_name) for r in found.collect()} == {
        (bike, *values) for bike, values in last.items()}


def test_catalog_lookups_equal_filters_of_the_catalog(spark, out):
    chance = random.Random(4)
    songs = [(chance.choice([0, 1999, 2001]), f"artist {chance.randrange(6)}", f"song {chance.randrange(9)}", f"S{i:03}",
              float(i % 7)) for i in range(300)]
    songs += [(2001, "artist 1", None, "S900", 1.0), (None, "artist 1", "song 1", "S901", 1.0), songs[0]]
    catalog = spark.createDataFrame(songs, "year int, artist_name string, title string, song_id string, duration double")
    stored = store_catalog_by_key(catalog, f"{out}/keyed")
    best = {}
    for song in songs:
        best[song[:3]] = max(best.get(song[:3], song), song, key=lambda s: s[3:])
    requests = [(2001, None, None), (1999, "artist 3", None), (0, "artist 2", "song 4"), (2001, None, None), (1900, None, None),
                (2001, "ARTIST 1", None)]
    expected = sorted(str((i, *song)) for i, request in enumerate(requests, 1) for key, song in best.items()
                      if all(want is None or want == has for want, has in zip(request, key, strict=True)))
    found = look_up(stored, requests).collect()
    assert sorted(str(tuple(r)) for r in found) == expected
    assert [r.request for r in found] == sorted(r.request for r in found)
    assert newest_requests(stored) == [(2001, None, None), (2001, "artist 0", None),
                                       (2001, "artist 0", min(k[2] for k in best if k[:2] == (2001, "artist 0")))]
    assert newest_requests(stored.limit(0)) == []


def test_catalog_files_have_filters_for_artists_and_titles(spark, out):
    many = spark.range(5000).selectExpr("2001 AS year", "md5('a' || id) AS artist_name", "md5('t' || id) AS title",
                                        "'S' || id AS song_id", "1.5D AS duration")
    store_catalog_by_key(many, f"{out}/keyed")
    parquet = spark._jvm.org.apache.parquet.hadoop
    path = spark._jvm.org.apache.hadoop.fs.Path(glob.glob(f"{out}/keyed/*.parquet")[0])
    file = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, spark._jsc.hadoopConfiguration()))
    columns = file.getFooter().getBlocks()[0].getColumns()
    assert {c.getPath().toDotString() for c in columns if c.getBloomFilterOffset() > 0} == {"artist_name", "title"}
    file.close()


def test_erased_listeners_leave_no_file(spark, out):
    # made-up listeners; "42 " and "" are other ids than "42"
    people = spark.createDataFrame([("42", 1), ("42", 1), ("42 ", 2), (None, 3), ("", 4), ("7", 5)], "user string, n int")
    tables = ListenerTables(spark, "erasure_test", {"plays": "user", "empty": "user"})
    tables.store("plays", people)
    tables.store("empty", people.limit(0))
    reader = spark.table(tables.name("plays"))
    assert rows(tables.erase(["42", "42", "unknown"])) == [("empty", 0, 0, 0), ("plays", 6, 2, 4)]
    left = spark.table(tables.name("plays"))
    assert rows(left) == rows(people.where("n > 1")) and reader.schema == left.schema
    held = spark.read.parquet(*glob.glob(f"{tables.folders['plays']}/*"))
    assert held.where(F.col("user") == "42").count() == 0
    assert rows(tables.erase(["42"])) == [("empty", 0, 0, 0), ("plays", 4, 0, 4)]
    assert rows(tables.erase([])) == [("empty", 0, 0, 0), ("plays", 4, 0, 4)]
