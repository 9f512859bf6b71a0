"""Plays that miss their catalog song by spelling or by a fraction of a second."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.udfs import udf_scalar
from starforge.plans.music import plays


def _plain(text: str | None) -> str | None:
    """Text in lower case and composed form, with single spaces and none outside."""
    return None if text is None else " ".join(unicodedata.normalize("NFC", text.lower()).split())


def play_catalog_repair(log: DataFrame, catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """The catalog song of each distinct song, artist and length that was played.

    ``match`` is ``exact`` if a record has the same three values, else ``near`` if one
    has the same title and artist apart from case, white space and Unicode form, and a
    duration at most ``tolerance`` seconds away, else ``none``. Of several such records
    the one with the closest duration is taken, then the smallest ``song_id``. Spark has
    no function for Unicode forms, so a Python one runs over Arrow batches, and only on
    what has no exact match.
    """
    key = ["song", "artist", "length"]
    played = plays(log).groupBy(*key).agg(F.count(F.lit(1)).alias("plays"))
    records = (catalog.where(~F.isnan("duration"))
               .groupBy(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length"))
               .agg(F.min("song_id").alias("song_id")))
    known = played.join(records, key, "left")
    exact = known.where("song_id is not null").select(*key, "plays", F.lit("exact").alias("match"), "song_id")

    plain = udf_scalar(_plain)
    others = known.where("song_id is null").select(*key, "plays", plain("song").alias("t"), plain("artist").alias("a"))
    spelt = (records.select(plain("song").alias("t"), plain("artist").alias("a"), F.col("length").alias("duration"), "song_id")
             .groupBy("t", "a", "duration").agg(F.min("song_id").alias("song_id")))
    off = F.abs(F.col("duration") - F.col("length"))
    near = (others.join(spelt, (others.t == spelt.t) & (others.a == spelt.a) & (off <= tolerance), "left")
            .groupBy(*key, "plays").agg(F.min(F.when(F.col("song_id").isNotNull(), F.struct(off, "song_id"))).alias("best"))
            .select(*key, "plays", F.when(F.col("best").isNotNull(), "near").otherwise("none").alias("match"),
                    F.col("best.song_id").alias("song_id")))
    return exact.union(near)
