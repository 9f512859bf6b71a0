"""Physical plans: filters reach the Parquet scan, only needed columns are
read, and no job has a Cartesian product or per-row Python evaluation."""

from __future__ import annotations

import os
import re

import pytest

from starforge.plans import arrivals, bikes, clickstream, music, weblog
from starforge.session import read_table


def plan_text(df) -> str:
    name = "plan_under_test"
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(f"EXPLAIN FORMATTED SELECT * FROM {name}").collect()[0][0]


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_session_lookup_pushes_key_filters(spark, base):
    text = plan_text(music.song_at_session_item(music.read_log(spark, base), 23, 2))
    assert "PushedFilters" in text and "EqualTo(sessionId,23)" in text and "EqualTo(itemInSession,2)" in text


def test_month_load_reads_only_its_file_and_columns(spark, base):
    trips = read_table(spark, base, "bike_trips")
    rows = trips.where(trips["source_file"] == bikes.trip_file(2018, 6))
    text = plan_text(rows.select("trip_id"))
    assert "EqualTo(source_file,trips/2018/6/trips.csv)" in text
    assert "ReadSchema: struct<trip_id:bigint,source_file:string>" in text


JOBS = {
    "fact_plays": lambda s, b: music.fact_plays(music.read_log(s, b), music.read_catalog(s, b)),
    "fact_plays_by_title": lambda s, b: music.title_pairs(music.plays(music.read_log(s, b)), music.read_catalog(s, b)),
    "dim_users": lambda s, b: music.dim_users(music.read_log(s, b)),
    "downgrade_phases": lambda s, b: clickstream.downgrade_phases(music.read_log(s, b)),
    "songs_between_last_home_visits": lambda s, b: clickstream.songs_between_last_home_visits(music.read_log(s, b)),
    "top_hosts": lambda s, b: weblog.top_hosts(weblog.parse_access_log(read_table(s, b, "access_lines"))),
    "code_tables": lambda s, b: arrivals.code_tables(read_table(s, b, "label_lines")),
    "station_traffic": lambda s, b: bikes.station_traffic(read_table(s, b, "bike_trips")),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_product_or_python_rows(spark, base, name):
    text = plan_text(JOBS[name](spark, base))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name}: {bad}"


def test_hot_user_running_count_is_split_by_bucket(spark, base):
    text = plan_text(clickstream.downgrade_phases(music.read_log(spark, base)))
    assert re.search(r"windowspecdefinition\(userId#\d+, _sx_b#\d+L?, ", text), text


def test_clustered_plays_group_by_user_without_shuffle(spark, base, out):
    table = "plays_clustered_shape_test"
    stored = music.plays_clustered_write(music.read_log(spark, base), music.read_catalog(spark, base),
                                         table, os.path.join(out, "clustered"))
    text = plan_text(stored.groupBy("user_id").count())
    assert "Exchange" not in text, text


def test_songplays_scan_the_log_once(spark, base):
    text = plan_text(music.fact_plays(music.read_log(spark, base), music.read_catalog(spark, base)))
    assert text.count("- Scan parquet") == 2, text          # the log and the catalog


def test_station_traffic_scans_trips_once(spark, base):
    text = plan_text(bikes.station_traffic(read_table(spark, base, "bike_trips")))
    assert text.count("- Scan parquet") == 1, text


def test_songplays_scan_reads_only_needed_log_columns(spark, base):
    text = plan_text(music.fact_plays(music.read_log(spark, base), music.read_catalog(spark, base)))
    log_schema = re.search(r"ReadSchema: (struct<artist:string,[^\n]*)", text).group(1)
    for unused in ("registration", "method", "status", "auth", "firstName", "log_file"):
        assert f"{unused}:" not in log_schema, log_schema
    assert "EqualTo(page,NextSong)" in text


def test_songplays_by_title_are_neither_shuffled_nor_stored(spark, base):
    """Only plays are: a common title gives each of its many plays all of its many songs."""
    text = plan_text(music.fact_plays_by_title(music.read_log(spark, base), music.read_catalog(spark, base)))
    assert "Generate" in text and text.index("Generate") < text.index("Exchange")


def test_plays_of_a_common_title_are_dealt_to_slots(spark):
    # Titles, artists and ids are made up for the test.
    catalog = spark.createDataFrame([(f"S{i}", "Same", 2000, 100.0 + i, 1, f"A{i}", f"Artist {i}") for i in range(5)],
                                    "song_id string, title string, year int, duration double, num_songs int, "
                                    "artist_id string, artist_name string")
    log = spark.createDataFrame([("NextSong", i, "7", "free", i, None, None, song, f"Artist {i % 5}", 100.0 + i % 5)
                                 for i, song in enumerate(["Same"] * 40 + ["Other", None])],
                                "page string, ts bigint, userId string, level string, sessionId int, location string, "
                                "userAgent string, song string, artist string, length double")
    got = music.fact_plays_by_title(log, catalog, rows_per_slot=30).collect()
    assert sorted(r["songplay_id"] for r in got) == list(range(1, 203))
    assert len({(r["start_time"], r["song_id"]) for r in got}) == 202
    assert {r["start_time"] for r in got if r["song_id"] is None} == {40, 41}
