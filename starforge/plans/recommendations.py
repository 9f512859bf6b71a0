"""Songs recommended to listeners, from songs played together in sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import with_sequence_key
from starforge.plans.music import plays


def title_plays(log: DataFrame) -> DataFrame:
    """Distinct titles (``artist``, ``song``) of each known listener's sessions."""
    known = F.col("userId").isNotNull() & (F.col("userId") != "")
    return (plays(log).where(known & F.col("artist").isNotNull() & F.col("song").isNotNull())
            .select(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"), "artist", "song")
            .distinct())


def _top(rows: DataFrame, group: str, by: str, title: str, n: int) -> DataFrame:
    """``rank`` 1 to ``n`` in each group by the highest value, ties to the smaller title."""
    order = Window.partitionBy(group).orderBy(F.desc(by), title)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def title_neighbours(heard: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles that share most sessions with each ``title_id``, with their ``strength``.

    A session pairs its titles once; the pairs are counted before they are mirrored.
    """
    other = heard.select(F.col("user_id").alias("_user"), F.col("session_id").alias("_session"),
                         F.col("title_id").alias("neighbour_id"))
    together = ((F.col("user_id") == F.col("_user")) & F.col("session_id").eqNullSafe(F.col("_session"))
                & (F.col("title_id") < F.col("neighbour_id")))
    pairs = (heard.join(other, together).groupBy("title_id", "neighbour_id")
             .agg(F.count(F.lit(1)).alias("strength")))
    mirrored = pairs.select(F.col("neighbour_id").alias("title_id"), F.col("title_id").alias("neighbour_id"), "strength")
    return _top(pairs.union(mirrored), "title_id", "strength", "neighbour_id", n).drop("rank")


def song_recommendations(log: DataFrame, out: str, k: int = 10, neighbours: int = 10) -> DataFrame:
    """The ``k`` titles most related to what each listener plays, without those already played.

    A title's score is the sum of its strengths with the listener's titles that
    have it among their ``neighbours``. Writes the tables ``titles``, ``heard``
    (titles of each session) and ``neighbours`` below ``out``. Titles are numbered
    in the order of artist and song, so a smaller number wins ties.
    """
    spark = log.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    played = title_plays(log)
    titles = stored(with_sequence_key(played.select("artist", "song").distinct(), "title_id", ["artist", "song"]),
                    "titles")
    heard = stored(played.join(titles, ["artist", "song"]).select("user_id", "session_id", "title_id"), "heard")
    related = stored(title_neighbours(heard, neighbours), "neighbours")

    own = heard.select("user_id", "title_id").distinct()
    scores = (own.join(related, "title_id").groupBy("user_id", F.col("neighbour_id").alias("title_id"))
              .agg(F.sum("strength").alias("score")))
    best = _top(scores.join(own, ["user_id", "title_id"], "left_anti"), "user_id", "score", "title_id", k)
    return best.join(titles, "title_id").select("user_id", "rank", "artist", "song", "score")
