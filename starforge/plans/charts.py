"""Weekly charts of the most played songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import epoch_ms_to_timestamp
from starforge.plans.music import plays


def weekly_song_chart(log: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most played titles of each week from Monday, with their history on the chart.

    ``last_rank`` is the rank in the chart of the week before, NULL if the title was not
    in it; ``weeks_on_chart`` counts the charts with the title up to this one. Titles
    with equal plays rank by artist, then song.
    """
    titled = plays(log).where("song is not null and artist is not null")
    week = F.trunc(epoch_ms_to_timestamp("ts").cast("date"), "week").alias("week")
    counted = titled.groupBy(week, "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    place = F.row_number().over(Window.partitionBy("week").orderBy(F.col("plays").desc(), "artist", "song"))
    chart = counted.withColumn("rank", place).where(F.col("rank") <= k)
    history = Window.partitionBy("artist", "song").orderBy("week")
    last_week = F.lag("week").over(history) == F.date_sub("week", 7)
    return chart.select("week", "rank", "artist", "song", "plays",
                        F.when(last_week, F.lag("rank").over(history)).alias("last_rank"),
                        F.row_number().over(history).alias("weeks_on_chart"))
