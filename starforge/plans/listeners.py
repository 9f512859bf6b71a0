"""How listeners change over time: retention by week and history of levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import epoch_ms_to_timestamp
from starforge.plans.music import plays

_DAY_MS = 86_400_000


def _known(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull())


def listener_retention(log: DataFrame) -> DataFrame:
    """Per week of first play: the listeners who play again in each later week.

    The log is reduced to one row per listener and week before anything else,
    so a listener with very many plays costs no more than others.
    """
    week = F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
    active = _known(plays(log)).select("userId", week.alias("week")).distinct()
    first = active.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    size = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    weeks = (F.datediff("week", "cohort_week") / 7).cast("int")
    later = (active.join(first, "userId").groupBy("cohort_week", weeks.alias("weeks_since"))
             .agg(F.count(F.lit(1)).alias("listeners")))
    return later.join(size, "cohort_week").select("cohort_week", "weeks_since", "cohort_size", "listeners")


def user_level_history(log: DataFrame) -> DataFrame:
    """One row per listener and unbroken stretch on one level, with start and end.

    Each day of a listener is compared on its own, and its first event with the
    last level of the day before it, so no task holds a listener's whole history.
    """
    level = F.max_by("level", F.struct("sessionId", "itemInSession", "level"))
    at = (_known(log).groupBy(F.col("userId").alias("user_id"), "ts").agg(level.alias("level"))
          .withColumn("_day", F.floor(F.col("ts") / _DAY_MS)))
    days = at.groupBy("user_id", "_day").agg(F.max_by("level", "ts").alias("_last"))
    days = days.select("user_id", "_day", F.lag("_last").over(Window.partitionBy("user_id").orderBy("_day"))
                       .alias("_before"))
    earlier = F.lag("level").over(Window.partitionBy("user_id", "_day").orderBy("ts"))
    changes = (at.withColumn("_earlier", earlier).join(days, ["user_id", "_day"])
               .where(~F.col("level").eqNullSafe(F.coalesce("_earlier", "_before")))
               .select("user_id", "level", "ts"))
    end = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return changes.select("user_id", "level", "ts", end.alias("_end")).select(
        "user_id", "level", epoch_ms_to_timestamp("ts").alias("start_date"),
        epoch_ms_to_timestamp("_end").alias("end_date"))
