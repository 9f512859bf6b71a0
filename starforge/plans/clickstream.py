"""Clickstream questions over the raw activity log.

Per-user running counts ("phases" between downgrades or home-page visits)
would normally be one window over each user's whole history.  One user can
hold a large share of the log, so the counts are computed per (user, hour)
bucket and completed with the totals of the later buckets (see
:func:`starforge.operators.relational.suffix_sum`): no task ever holds a whole
user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import epoch_ms_to_timestamp, flag_when
from starforge.operators.relational import running_sum_rows_desc, suffix_sum, top_with_ties


def plays_by_hour(log: DataFrame) -> DataFrame:
    """Plays per UTC hour of the day; hours without plays are absent."""
    p = log.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
    hours = p.select(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"))
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("plays")).orderBy("hour")


def user_activity(log: DataFrame, user: str = "42") -> DataFrame:
    """One user's events: pages visited and songs played."""
    return log.where(F.col("userId") == user).select("userId", "firstName", "page", "song")


def downgrade_phases(log: DataFrame) -> DataFrame:
    """For each event of a known user, the number of that user's downgrades at
    or after it (events with equal timestamps share a phase)."""
    valid = log.where(F.col("userId").isNotNull() & (F.col("userId") != "")
                      & F.col("sessionId").isNotNull())
    phased = suffix_sum(valid, ["userId"], "ts", flag_when(F.col("page") == "Submit Downgrade"), "phase")
    return phased.select("userId", "firstName", "ts", "page", "level", "phase")


def pages_not_visited(log: DataFrame, user: str = "") -> DataFrame:
    """Pages that ``user`` (by default the anonymous one) never opened.

    One pass: each page is grouped once, with a flag for whether ``user``
    opened it, instead of an anti join of two scans.
    """
    opened = F.coalesce(F.col("userId") == F.lit(user), F.lit(False))
    pages = log.where(F.col("page").isNotNull()).groupBy("page").agg(F.max(opened).alias("_opened"))
    return pages.where(~F.col("_opened")).select("page")


def logged_out_with_id(log: DataFrame) -> DataFrame:
    """Guest or logged-out events that still carry a user id."""
    cond = (F.col("auth").isin("Guest", "Logged Out") & F.col("userId").isNotNull()
            & (F.col("userId") != ""))
    return log.agg(F.count_if(cond).cast("bigint").alias("n"))


def users_by_gender(log: DataFrame, gender: str = "F") -> DataFrame:
    """Distinct users of one gender (the empty id counts as one user)."""
    return log.where(F.col("gender") == gender).agg(F.count_distinct("userId").alias("users"))


def artist_play_counts(log: DataFrame) -> DataFrame:
    return (log.where(F.col("artist").isNotNull()).groupBy("artist")
            .agg(F.count(F.lit(1)).alias("plays")))


def most_played_artist(log: DataFrame) -> DataFrame:
    """The artist with the most rows; ties go to the smallest name."""
    return artist_play_counts(log).orderBy(F.col("plays").desc(), F.col("artist").asc()).limit(1)


def most_played_artist_ties(log: DataFrame) -> DataFrame:
    """Every artist whose play count equals the maximum."""
    return top_with_ties(artist_play_counts(log), "plays")


def _home_and_plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page").isin("NextSong", "Home"))


def _mean_songs_per_period(phased: DataFrame) -> DataFrame:
    songs = phased.where(F.col("page") == "NextSong")
    counts = songs.groupBy("userId", "period").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.avg("_n").cast("double").alias("avg_songs"))


def songs_between_home_visits(log: DataFrame) -> DataFrame:
    """Mean songs per stretch between home-page visits; stretches without songs
    do not exist, the open-ended first and last ones count."""
    phased = suffix_sum(_home_and_plays(log), ["userId"], "ts", flag_when(F.col("page") == "Home"), "period")
    return _mean_songs_per_period(phased)


def songs_between_home_visits_rows(log: DataFrame) -> DataFrame:
    """As :func:`songs_between_home_visits` with a row frame: equal timestamps
    no longer share a running count (ties broken by item, session, page)."""
    ties = [F.col("itemInSession").desc(), F.col("sessionId").desc(), F.col("page").asc()]
    phased = running_sum_rows_desc(_home_and_plays(log), ["userId"], "ts", ties,
                                   flag_when(F.col("page") == "Home"), "period")
    return _mean_songs_per_period(phased)


def songs_between_last_home_visits(log: DataFrame) -> DataFrame:
    """Mean songs played between each user's last two home-page visits, over
    the users that reached a second-to-last visit and played any.

    One grouped aggregation per user (partially combined before the shuffle)
    gives both the qualification and the count, so no join is needed.
    """
    phased = suffix_sum(log, ["userId"], "ts", flag_when(F.col("page") == "Home"), "phase")
    per_user = phased.groupBy("userId").agg(
        F.max(F.col("phase") == 2).alias("_reached"),
        F.count_if((F.col("page") == "NextSong") & (F.col("phase") == 1)).alias("_n"),
    )
    kept = per_user.where(F.col("_reached") & (F.col("_n") > 0))
    return kept.agg(F.avg("_n").cast("double").alias("avg_songs"))


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per UTC day: distinct known users with any event, and those on the paid level."""
    known = log.where(F.col("userId").isNotNull() & (F.col("userId") != "") & F.col("ts").isNotNull())
    day = F.to_date(epoch_ms_to_timestamp("ts")).alias("day")
    return (known.groupBy(day)
            .agg(F.count_distinct("userId").alias("active_users"),
                 F.count_distinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"))
            .orderBy("day"))


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): first and last event time, events and plays.

    One grouped aggregation, combined before the shuffle, so a user with a
    large share of the log costs one partial row per task and session.
    """
    return log.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("page") == "NextSong").alias("plays"),
    )
