"""Loads, reports and counts on rows made up for the tests."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from starforge.operators.relational import join_hot_key, suffix_sum
from starforge.plans import arrivals, music, rentals, star_loads, summaries, text, weblog
from starforge.session import read_table
from tests.helpers import rows
from tests.sas_files import xport_bytes


def test_running_count_of_one_busy_hour(spark):
    """A frame that Spark computes anew for every row would not end within minutes."""
    events = spark.range(100_000).select(F.lit("u").alias("user"), (F.col("id") % 50_000).alias("ts"))
    found = suffix_sum(events, ["user"], "ts", F.lit(1), "n")
    assert found.where("n != 2 * (50000 - ts)").count() == 0


def test_busy_key_is_joined_in_several_tasks(spark):
    plays = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id")).alias("user"), "id")
    users = spark.range(3000).select(F.col("id").alias("user"), F.lit("x").alias("name"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_hot_key(plays, users, "user", ["id"])
        tasks = joined.where("user = 42").select(F.spark_partition_id()).distinct().count()
        assert joined.count() == 3000 and tasks > 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_numeric_state_codes_stay_text(spark, out):
    fact = spark.createDataFrame([(2016, 1, "1", "1", "99", "P", "1", "1")], ", ".join(
        f"{c} {'int' if c.endswith('entry') else 'string'}" for c in arrivals.FACT_COLUMNS))
    written = arrivals.write_snowflake({"fact_arrivals": fact}, out)["fact_arrivals"]
    assert dict(written.dtypes)["us_address_state_code"] == "string" and rows(written) == rows(fact)


def test_tags_of_written_posts(spark):
    posts = spark.createDataFrame([("p", ("Hello Anna", "Yesterday Bob walked. Then the Smiths came")), ("q", (None, None)),
                                   ("r", (None, "In Paris"))], "post_id string, data struct<title:string,selftext:string>")
    tagged = text.tag_tokens(posts)
    found = {(r.post_id, r.pos): (r.token, r.tag) for r in tagged.collect()}
    assert [found["p", i] for i in range(10)] == [
        ("Hello", "UH"), ("Anna", "NNP"), ("Yesterday", "NN"), ("Bob", "NNP"), ("walked", "VBD"), (".", "."),
        ("Then", "RB"), ("the", "DT"), ("Smiths", "NNPS"), ("came", "NN")]
    assert rows(text.proper_noun_counts(tagged)) == [("Anna", 1), ("Bob", 1), ("Paris", 1), ("Smiths", 1)]


def test_users_loaded_in_batches_equal_one_load(spark, data_dir, out):
    log = music.read_log(spark, f"{data_dir}/sf0.001")
    assert rows(music.load_user_batches(log, out, 3)) == rows(music.users_level_upsert(None, log))
    assert len(os.listdir(out)) == 3


def test_sas_files(spark, out):
    frame = pd.DataFrame({f.name: ["ab", None] if f.dataType.simpleString() == "string" else [1.5, None]
                          for f in arrivals.ARRIVAL_SCHEMA.fields})
    for i in range(2):
        with open(f"{out}/part{i}.xpt", "wb") as file:
            file.write(xport_bytes(frame, arrivals.ARRIVAL_SCHEMA, {}))
    found = arrivals.read_arrival_records(spark, f"{out}/*.xpt", fmt="sas").collect()
    assert Counter((r.cicid, r.i94port) for r in found) == {(1.5, "a"): 2, (None, None): 2}




STAR = {"songplays": "star_plays", "users": "star_users", "songs": "star_songs", "artists": "star_artists",
        "time": "star_times"}


def test_loads_into_a_stored_star(spark, data_dir, out):
    base = f"{data_dir}/sf0.001"
    star = {name: read_table(spark, base, table) for name, table in STAR.items()}
    log, catalog = music.read_log(spark, base), music.read_catalog(spark, base)
    report = star_loads.append_and_replace(star, log, catalog, "star_load_test", f"{out}/tables").collect()
    stored = {name: table.count() for name, table in star.items()}
    for r in report:
        assert r.rows_before == stored[r.table_name]
        assert r.rows_after == r.rows_loaded + (r.rows_before if r.load == 2 or r.table_name == "songplays" else 0)
        stored[r.table_name] = r.rows_after
    once = star_loads.update_star(star, log, catalog, f"{out}/once")
    twice = star_loads.update_star(once, log, catalog, f"{out}/twice")
    for name in ("users", "songs", "artists", "time"):
        assert rows(twice[name]) == rows(once[name])
    assert once["songplays"].count() == star["songplays"].count() + music.plays(log).count()


def test_orphans_of_a_rental_star(spark):
    star = {"fact_sales": spark.createDataFrame([(1, 1, 1, 1), (1, 2, None, 1), (1, 2, 1, 3)],
                                                "date_key int, customer_key int, movie_key int, store_key int")}
    star |= {f"dim_{d}": spark.createDataFrame([(1,)], f"{d}_key int") for d in ("date", "customer", "movie", "store")}
    assert rows(rentals.star_orphans(star)) == [("customer_key", 2, 2), ("movie_key", None, 1), ("store_key", 3, 1)]


def test_column_facts(spark, out):
    table = spark.createDataFrame([(1.0, 5), (1.0, None), (None, 2), (2.0, None)], "k double, v int")
    found = summaries.group_column_facts({"t": table}, [("t", "k", "v")], out)
    assert rows(found.select("group_value", "max_value", "min_value", "average_value")) == [
        ("1", 5.0, 5.0, 5.0), ("2", None, None, None), (None, 2.0, 2.0, 2.0)]


def test_access_log_by_day(spark, out):
    # invented log lines, made up for the test
    lines = ['h - - [28/Feb/1998:23:30:00 -0500] "GET /a HTTP/1.0" 404 5', 'h - - [01/Mar/1998:10:00:00 -0500] "GET /a HTTP/1.0" 200 -',
             'h - - [31/Feb/1998:10:00:00 -0500] "GET /a HTTP/1.0" 200 7', "broken", None]
    found = weblog.access_log_load(spark.createDataFrame([(x,) for x in lines], "value string"), out)
    assert {(str(r[0]), *r[1:]) for r in found.collect()} == {("1998-03-01", 2, 1, 1, 5), ("None", 3, None, None, None)}
    assert rows(spark.read.parquet(f"{out}/rejected")) == rows(spark.createDataFrame([(x,) for x in lines[2:]], "value string"))
