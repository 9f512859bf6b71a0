"""Loads into a music star that already holds rows.

The star is given as five tables by name: ``songplays``, ``users``, ``songs``,
``artists`` and ``time``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import epoch_ms_to_timestamp
from starforge.plans import music
from starforge.sources.sinks import reset_tables


def _start_times(plays: DataFrame) -> DataFrame:
    times = plays.where(F.col("start_time").isNotNull()).select("start_time").distinct()
    return times.select("start_time", *music.time_parts(F.col("start_time")))


def append_and_replace(star: Mapping[str, DataFrame], log: DataFrame, catalog: DataFrame, namespace: str,
                       location: str) -> DataFrame:
    """Fill a fresh namespace with the star, load it twice and report the row counts.

    Songplays are always appended. The first load replaces the dimensions, the
    second appends to them.
    """
    spark = log.sparkSession
    reset_tables(spark, namespace, {name: table.schema for name, table in star.items()}, location)
    for name, table in star.items():
        table.write.insertInto(f"`{namespace}`.`{name}`")
    users = music.plays(log).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()
    report = []
    for load, append_only in ((1, False), (2, True)):
        incoming = {
            "songplays": lambda: music.fact_plays_hashed(log, catalog),
            "users": lambda: users,
            "songs": lambda: music.dim_songs(catalog),
            "artists": lambda: music.dim_artists(catalog),
            "time": lambda: _start_times(spark.table(f"`{namespace}`.`songplays`")),
        }
        for name, rows in incoming.items():
            table, keep = f"`{namespace}`.`{name}`", append_only or name == "songplays"
            before = spark.table(table).count()
            rows().select(*star[name].columns).write.insertInto(table, overwrite=not keep)
            after = spark.table(table).count()
            report.append((load, name, before, after - before if keep else after, after))
    return spark.createDataFrame(report, "load int, table_name string, rows_before bigint, rows_loaded bigint, "
                                         "rows_after bigint")


def update_star(star: Mapping[str, DataFrame], log: DataFrame, catalog: DataFrame, out: str) -> dict[str, DataFrame]:
    """Load new plays and catalog records into the star; return its tables as written below ``out``.

    Stored users keep their names and take the level of their last play; new
    users, songs, artists and start times are added; every play of a known user
    adds a songplay.
    """
    log = log.where("userId != ''")
    latest = music.users_level_upsert(None, log)
    levels = latest.select("user_id", F.col("level").alias("_level"))
    users = (star["users"].join(levels, "user_id", "left")
             .withColumn("level", F.coalesce("_level", "level")).drop("_level"))
    plays = music.fact_plays_lookup(log, catalog).withColumn("start_time", epoch_ms_to_timestamp("start_time"))
    updated = {
        "users": users.unionByName(latest.join(star["users"], "user_id", "left_anti")),
        "songs": music.songs_insert_ignore(star["songs"], catalog),
        "artists": music.artists_insert_ignore(star["artists"], catalog),
        "time": star["time"].unionByName(_start_times(plays).join(star["time"], "start_time", "left_anti")),
        "songplays": star["songplays"].unionByName(plays),
    }
    for name, table in updated.items():
        table.select(*star[name].columns).write.parquet(f"{out}/{name}")
    return {name: log.sparkSession.read.parquet(f"{out}/{name}") for name in updated}


def quality_of_stars(stars: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """The quality report of each star, with the star's name."""
    reports = [music.music_quality_report(dict(star)).select(F.lit(name).alias("star"), "*")
               for name, star in stars.items()]
    whole = reports[0]
    for report in reports[1:]:
        whole = whole.unionByName(report)
    return whole
