"""The music-play star: songplays fact, song, artist, user and time dimensions,
its four load styles (lake, warehouse, scheduled, row store), keyed lookup
tables and the quality report.

Inputs are the raw activity log (one row per app event, ``ts`` in epoch
milliseconds) and the song catalog (one record per song).  A *play* is a log
row whose ``page`` is exactly ``NextSong``.  The catalog is joined without a
broadcast hint: it grows with the data, so the join strategy is left to
adaptive execution, which broadcasts it at run time only when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import (
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    md5_text,
    round_half_away,
    strict_int,
)
from starforge.operators.keys import with_sequence_key, with_sequence_ranges
from starforge.operators.loads import (
    first_per_key,
    insert_ignore,
    insert_missing,
    upsert_columns,
)
from starforge.operators.quality import (
    ForeignKey,
    check_foreign_keys,
    check_has_rows,
    check_not_empty,
    check_not_null,
    check_unique_key,
    raise_on_failure,
    union_reports,
)
from starforge.operators.relational import describe_stats, join_hot_key
from starforge.session import checkpoint_root
from starforge.sources.readers import stage_json
from starforge.sources.sinks import describe_columns, reset_tables, write_csv, write_partitioned

PLAY_LOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.LongType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.ShortType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("log_file", T.StringType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
])

# The staging table of the warehouse load: every field by its exact name,
# text kept, numbers typed, unparsable values as NULL.
STAGED_EVENTS_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.LongType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.IntegerType()),
])

# Arrival order of log rows, for loads that replay the log as it came in.
ARRIVAL_ORDER = ("log_file", "ts", "sessionId", "itemInSession")

SONGPLAY_COLUMNS = ["songplay_id", "start_time", "year", "month", "user_id", "level", "song_id",
                    "artist_id", "session_id", "location", "user_agent"]


def read_log(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(PLAY_LOG_SCHEMA).parquet(f"{base.rstrip('/')}/play_log.parquet")


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(f"{base.rstrip('/')}/song_catalog.parquet")


def plays(log: DataFrame) -> DataFrame:
    return log.where(F.col("page") == "NextSong")


def has_artist(log: DataFrame) -> DataFrame:
    return log.where(F.col("artist").isNotNull() & (F.col("artist") != ""))


# ---------------------------------------------------------------- dimensions

def dim_songs(catalog: DataFrame) -> DataFrame:
    """The distinct (song_id, title, artist_id, year, duration) rows."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def dim_artists(catalog: DataFrame) -> DataFrame:
    """The distinct artist rows; an id spelt two ways gives two rows."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def dim_users(log: DataFrame) -> DataFrame:
    """One row per listener with the names, gender and level of their latest play."""
    listeners = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    latest = first_per_key(listeners, ["userId"], ["ts", "sessionId", "itemInSession"],
                           ["firstName", "lastName", "gender", "level"], last=True)
    return latest.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
    )


def time_parts(start_time: Column) -> list[Column]:
    return [
        F.hour(start_time).alias("hour"),
        F.dayofmonth(start_time).alias("day"),
        F.weekofyear(start_time).alias("week"),
        F.month(start_time).alias("month"),
        F.year(start_time).alias("year"),
        F.dayofweek(start_time).alias("weekday"),
    ]


def dim_time(log: DataFrame) -> DataFrame:
    """One row per distinct play start time with its calendar parts (UTC;
    ISO weeks; weekday 1 for Sunday to 7 for Saturday)."""
    stamps = plays(log).where(F.col("ts").isNotNull()).select("ts").distinct()
    start = epoch_ms_to_timestamp("ts")
    return stamps.select(start.alias("start_time"), *time_parts(start))


# ---------------------------------------------------------------- facts

def _play_columns(start_time: Column, user_id: Column | None = None) -> list[Column]:
    return [
        start_time.alias("start_time"),
        (user_id if user_id is not None else F.col("userId")).alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def match_exact(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events left-joined to the distinct catalog songs on title, artist name
    and exact duration; several matches give one row each.

    An event that lacks one of the three matches nothing. It gets a join slot
    from a hash, so that a shuffle spreads such events instead of sending all to
    the task of the NULL key; the songs and all other events are in slot 0.
    """
    songs = catalog.select("song_id", "artist_id", "title", "artist_name", "duration").distinct()
    songs = songs.select("song_id", "artist_id", F.col("title").alias("_title"),
                         F.col("artist_name").alias("_artist"), F.col("duration").alias("_duration"),
                         F.lit(0).cast("bigint").alias("_song_slot"))
    keyed = F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull()
    events = events.withColumn("_slot", F.when(keyed, F.lit(0)).otherwise(F.xxhash64("ts", "sessionId")))
    cond = ((events["_slot"] == songs["_song_slot"]) & (events["song"] == songs["_title"])
            & (events["artist"] == songs["_artist"]) & (events["length"] == songs["_duration"]))
    return events.join(songs, cond, "left").drop("_title", "_artist", "_duration", "_slot", "_song_slot")


def fact_plays(log: DataFrame, catalog: DataFrame, plays_only: bool = True) -> DataFrame:
    """Songplays: plays matched to the catalog on title, artist and exact
    duration, with a random play id and the year and month of the play."""
    events = plays(log) if plays_only else log
    start = epoch_ms_to_timestamp("ts")
    joined = match_exact(events, catalog)
    return joined.select(
        F.expr("uuid()").alias("songplay_id"),
        start.alias("start_time"),
        F.year(start).alias("year"),
        F.month(start).alias("month"),
        *_play_columns(start)[1:],
    )


def fact_plays_lookup(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Exactly one row per play, with the smallest matching song id (and the
    smallest artist id among the records of that song)."""
    keyed = (catalog.where(F.col("song_id").isNotNull())
             .groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                      F.col("duration").alias("_duration"))
             .agg(F.min(F.struct("song_id", "artist_id")).alias("_m")))
    events = plays(log)
    cond = ((events["song"] == keyed["_title"]) & (events["artist"] == keyed["_artist"])
            & (events["length"] == keyed["_duration"]))
    joined = events.join(keyed, cond, "left").withColumn("song_id", F.col("_m.song_id")) \
        .withColumn("artist_id", F.col("_m.artist_id"))
    return joined.select(F.expr("uuid()").alias("songplay_id"), *_play_columns(F.col("ts")))


def match_rounded(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events left-joined to the distinct (song_id, artist_id) of catalog
    records with equal title and artist name and equal duration once both
    are rounded half away from zero to whole seconds."""
    songs = (catalog.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                            round_half_away("duration").alias("_secs"), "song_id", "artist_id")
             .distinct())
    ev = events.withColumn("_play_secs", round_half_away("length"))
    cond = ((ev["song"] == songs["_title"]) & (ev["artist"] == songs["_artist"])
            & (ev["_play_secs"] == songs["_secs"]))
    return ev.join(songs, cond, "left")


def play_key(session: Column, start_time: Column) -> Column:
    """MD5 of the session id followed by the second of the play."""
    return md5_text(session, F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"))


def fact_plays_hashed(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songplays to the second, matched on whole-second durations and keyed by
    the MD5 of session and second (two plays in one second share a key)."""
    start = epoch_ms_to_second("ts")
    joined = match_rounded(plays(log), catalog)
    return joined.select(play_key(F.col("sessionId"), start).alias("songplay_id"),
                         *_play_columns(start))


def title_pairs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct (title, song_id, artist_id) pairs that some play of the
    title matched: title, rounded duration and an artist name the artist id
    carries in any catalog record."""
    keys = (events.select(F.col("song").alias("title"), F.col("artist").alias("_artist"),
                          round_half_away("length").alias("_secs"))
            .where(F.col("title").isNotNull()).distinct())
    songs = (catalog.select("title", round_half_away("duration").alias("_secs"), "song_id", "artist_id")
             .distinct())
    names = catalog.select(F.col("artist_id").alias("_aid"), F.col("artist_name").alias("_name")).distinct()
    hits = keys.join(songs, ["title", "_secs"])
    hits = hits.join(names, (hits["artist_id"] == names["_aid"]) & (hits["_artist"] == names["_name"]))
    return hits.select("title", "song_id", "artist_id").distinct()


def fact_plays_by_title(log: DataFrame, catalog: DataFrame, rows_per_slot: int = 1_000_000) -> DataFrame:
    """Each play takes every song any play of its title matched (each pair
    once), keyed by a dense 1..N sequence.

    A common title has many plays and many songs, so there are far more songplays
    than plays.  Plays are therefore numbered before they meet their songs, each with
    room for all of them.  The plays of a title are dealt to slots that give about
    ``rows_per_slot`` songplays each.
    """
    spark, events = log.sparkSession, plays(log)
    checkpoint_root(spark)
    pairs = title_pairs(events, catalog).groupBy(F.col("title").alias("_title")).agg(
        F.collect_list(F.struct("song_id", "artist_id")).alias("_pairs")).checkpoint()
    per_title = events.groupBy(F.col("song").alias("_title")).agg(F.count(F.lit(1)).alias("_plays"))
    sizes = pairs.select("_title", F.size("_pairs").cast("bigint").alias("_size")).join(per_title, "_title").select(
        "_title", "_size", F.ceil(F.col("_plays") * F.col("_size") / rows_per_slot).alias("_slots"))

    sized = (events.select("song", F.col("ts").alias("start_time"), strict_int(F.col("userId")).alias("user_id"), "level",
                           F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
             .join(sizes, F.col("song") == F.col("_title"), "left").drop("_title")
             .withColumn("_size", F.coalesce("_size", F.lit(1))))
    numbered = with_sequence_ranges(sized, "_start", "_size")
    # A title without songs matches nothing, so its plays may go anywhere.
    numbered = numbered.withColumn("_slot", F.pmod(F.xxhash64("_start"), F.coalesce("_slots", F.lit(1 << 20))))
    slots = pairs.join(sizes.select("_title", "_slots"), "_title").select(
        F.col("_title").alias("song"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_slots") - 1)).alias("_slot"),
        "_pairs")
    # A fixed number of partitions: by their size before the songs are added, too many would be put together.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    joined = numbered.repartition(n, "song", "_slot").join(slots, ["song", "_slot"], "left")
    return (joined.select("*", F.posexplode_outer("_pairs").alias("_place", "_pair"))
            .select((F.col("_start") + F.coalesce("_place", F.lit(0))).alias("songplay_id"), "start_time", "user_id",
                    "level", "_pair.song_id", "_pair.artist_id", "session_id", "location", "user_agent"))


def play_sequence_keys(log: DataFrame) -> DataFrame:
    """Every play numbered 1..N in a fixed total order, without gaps."""
    order = ["ts", "sessionId", "itemInSession", "userId", "song", "artist", "length", "log_file"]
    keyed = with_sequence_key(plays(log), "songplay_id", order)
    return keyed.select("songplay_id", "ts", F.col("sessionId").alias("session_id"),
                        F.col("itemInSession").alias("item_in_session"),
                        F.col("userId").alias("user_id"), "song")


def play_key_duplicates(log: DataFrame) -> DataFrame:
    """Hashed play keys carried by more than one play."""
    p = plays(log).where(F.col("ts").isNotNull() & F.col("sessionId").isNotNull())
    keyed = p.select(play_key(F.col("sessionId"), epoch_ms_to_second("ts")).alias("songplay_id"))
    counts = keyed.groupBy("songplay_id").agg(F.count(F.lit(1)).alias("plays"))
    return counts.where(F.col("plays") > 1)


# ---------------------------------------------------------------- keyed loads

def users_level_upsert(target: DataFrame | None, log: DataFrame) -> DataFrame:
    """Upsert listeners: on a key conflict only the level changes."""
    listeners = plays(log).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    incoming = listeners.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", *ARRIVAL_ORDER)
    if target is not None:
        target = target.select("user_id", "first_name", "last_name", "gender", "level",
                               *[F.lit(None).cast(incoming.schema[c].dataType).alias(c)
                                 for c in ARRIVAL_ORDER])
    merged = upsert_columns(target, incoming, ["user_id"], ["level"], list(ARRIVAL_ORDER))
    return merged.select("user_id", "first_name", "last_name", "gender", "level")


def load_user_batches(log: DataFrame, out: str, batches: int = 2) -> DataFrame:
    """Merge the log into a stored users table, some files at a time.

    The files arrive in the order of their names. Each merge reads the table as
    it stands and writes the next version of it to a path of its own.
    """
    files = [r[0] for r in log.select("log_file").distinct().orderBy("log_file").collect()]
    table = None
    for i in range(batches):
        part = files[len(files) * i // batches:len(files) * (i + 1) // batches]
        if part or table is None:
            batch = log.where(F.col("log_file").isin(part)) if part else log.limit(0)
            users_level_upsert(table, batch).write.parquet(f"{out}/version_{i}")
            table = log.sparkSession.read.parquet(f"{out}/version_{i}")
    return table


SONG_LOAD_ORDER = ("duration", "title", "artist_id", "year")
ARTIST_LOAD_ORDER = ("name", "location", "latitude", "longitude")


def songs_insert_ignore(target: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """First record per song id wins; later records of a known id are ignored."""
    incoming = catalog.select("song_id", "title", "artist_id", "year", "duration")
    return insert_ignore(target, incoming, ["song_id"], list(SONG_LOAD_ORDER))


def artists_insert_ignore(target: DataFrame | None, catalog: DataFrame) -> DataFrame:
    """First record per artist id wins, ordered by name, place and coordinates."""
    incoming = catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"))
    return insert_ignore(target, incoming, ["artist_id"], list(ARTIST_LOAD_ORDER))


def artists_insert_missing(target: DataFrame | None, catalog: DataFrame,
                           null_safe: bool = True) -> DataFrame:
    """Insert the distinct artist rows equal to no existing row."""
    return insert_missing(target, dim_artists(catalog), ["artist_id"], null_safe=null_safe)


# ---------------------------------------------------------------- lookups

def _arrival_struct() -> list[str]:
    return list(ARRIVAL_ORDER)


def session_item_table(log: DataFrame) -> DataFrame:
    """Artist, song and length at each (session, item); the last write wins."""
    rows = has_artist(log).select(
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "artist", "song", F.col("length").cast("decimal(18,5)").alias("length"), *ARRIVAL_ORDER)
    return first_per_key(rows, ["session_id", "item_in_session"], _arrival_struct(),
                         ["artist", "song", "length"], last=True)


def user_session_table(log: DataFrame) -> DataFrame:
    rows = has_artist(log).withColumn("user_id", strict_int(F.col("userId"))).where(
        F.col("user_id").isNotNull()).select(
        "user_id", F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"), "artist", "song",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), *ARRIVAL_ORDER)
    return first_per_key(rows, ["user_id", "session_id", "item_in_session"], _arrival_struct(),
                         ["artist", "song", "first_name", "last_name"], last=True)


def song_listener_table(log: DataFrame) -> DataFrame:
    rows = has_artist(log).withColumn("user_id", strict_int(F.col("userId"))).where(
        F.col("user_id").isNotNull()).select(
        "song", "user_id", F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), *ARRIVAL_ORDER)
    return first_per_key(rows, ["song", "user_id"], _arrival_struct(),
                         ["first_name", "last_name"], last=True)


def song_at_session_item(log: DataFrame, session_id: int = 23, item_in_session: int = 2) -> DataFrame:
    """The artist, song and length played at one position of one session."""
    hit = log.where((F.col("sessionId") == session_id) & (F.col("itemInSession") == item_in_session))
    return session_item_table(hit).select("artist", "song", "length")


def session_playlist(log: DataFrame, user_id: int = 42, session_id: int | None = None) -> DataFrame:
    """The songs of one user's session in item order, with the user's name."""
    mine = has_artist(log).where(strict_int(F.col("userId")) == F.lit(user_id))
    if session_id is None:
        first = mine.agg(F.min("sessionId").alias("_s"))
        mine = mine.join(F.broadcast(first), F.col("sessionId") == F.col("_s")).drop("_s")
    else:
        mine = mine.where(F.col("sessionId") == session_id)
    table = user_session_table(mine)
    return table.select("item_in_session", "artist", "song", "first_name", "last_name") \
        .orderBy("item_in_session")


def song_listeners(log: DataFrame, song: str | None = None) -> DataFrame:
    """Every user who played a song, once, named from their last such play."""
    rows = has_artist(log)
    if song is None:
        top = (rows.where(F.col("song").isNotNull()).groupBy("song")
               .agg(F.count(F.lit(1)).alias("_n"))
               .orderBy(F.col("_n").desc(), F.col("song").asc()).limit(1)
               .select(F.col("song").alias("_song")))
        rows = rows.join(F.broadcast(top), F.col("song") == F.col("_song")).drop("_song")
    else:
        rows = rows.where(F.col("song") == song)
    return song_listener_table(rows).select("user_id", "first_name", "last_name")


def build_session_tables(log: DataFrame, out: str) -> dict[str, str]:
    """Write the merged rows as one CSV and the three keyed lookup tables."""
    merged = has_artist(log)
    consolidate_csv = f"{out}/event_datafile_new"
    write_csv(consolidated_events(merged), consolidate_csv, quote_all=True)
    paths = {
        "session_items": f"{out}/session_items",
        "user_sessions": f"{out}/user_sessions",
        "song_listeners": f"{out}/song_listeners",
    }
    _write_keyed(session_item_table(log), ["session_id"], ["item_in_session"], paths["session_items"])
    _write_keyed(user_session_table(log), ["user_id"], ["session_id", "item_in_session"],
                 paths["user_sessions"])
    _write_keyed(song_listener_table(log), ["song"], ["user_id"], paths["song_listeners"])
    paths["events_csv"] = consolidate_csv
    return paths


def _write_keyed(table: DataFrame, partition_key: Sequence[str], clustering: Sequence[str], path: str) -> None:
    """Store a lookup table in the order of its full key. A range of keys is one
    file, so a lookup reads little, and a busy partition key covers several."""
    n = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (table.repartitionByRange(n, *partition_key, *clustering)
     .sortWithinPartitions(*partition_key, *clustering)
     .write.mode("overwrite").parquet(path))


CONSOLIDATED_COLUMNS = ["artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                        "location", "sessionId", "song", "userId"]
CONSOLIDATED_SCHEMA = ("artist string, firstName string, gender string, itemInSession int, "
                       "lastName string, length double, level string, location string, "
                       "sessionId int, song string, userId string")


def consolidated_events(log: DataFrame) -> DataFrame:
    """The eleven columns of the rows that carry an artist."""
    return has_artist(log).select(*CONSOLIDATED_COLUMNS)


def consolidate_play_events(log: DataFrame, path: str) -> DataFrame:
    """Write the rows with an artist as one CSV dataset, every field quoted.

    The dataset is written in parallel; each part file carries the header
    line, so reading the folder with ``header=True`` gives back these rows.
    """
    rows = consolidated_events(log)
    write_csv(rows, path, quote_all=True)
    return rows


def session_query_tables(log: DataFrame, out: str) -> DataFrame:
    """Build the CSV and three lookup tables; return the session table as written."""
    paths = build_session_tables(log, out)
    spark = log.sparkSession
    return spark.read.parquet(paths["session_items"]).select(
        "session_id", "item_in_session", "artist", "song", "length")


# ---------------------------------------------------------------- reports

def user_playlist(fact: DataFrame, users: DataFrame, songs: DataFrame) -> DataFrame:
    """Listener name and song title per play matched to the catalog.

    The plays of a busy listener are spread over several tasks.
    """
    f = fact.where(F.col("song_id").isNotNull()).select("user_id", "song_id", "start_time")
    return (join_hot_key(f, users.select("user_id", "first_name", "last_name"), "user_id", ["song_id", "start_time"])
            .join(songs.select("song_id", "title"), "song_id")
            .select("first_name", "last_name", "title"))


def song_popularity(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched plays per song title, least played first.

    Plays are counted per song id before the join, so a hot song costs one
    row in the join instead of one per play.
    """
    per_song = (fact.where(F.col("song_id").isNotNull()).groupBy("song_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    joined = per_song.join(songs.select("song_id", "title"), "song_id")
    return (joined.groupBy("title").agg(F.sum("_n").cast("bigint").alias("plays"))
            .orderBy(F.col("plays").asc(), F.col("title").asc()))


def song_title_counts(log: DataFrame) -> DataFrame:
    """Identical song values counted like lines in a map-reduce job."""
    return (log.where(F.col("song").isNotNull()).groupBy("song")
            .agg(F.count(F.lit(1)).alias("n")))


def play_length_stats(log: DataFrame) -> DataFrame:
    return describe_stats(log, "length")


def staged_play_events(log: DataFrame) -> DataFrame:
    """The log typed by field name; values that do not fit become NULL."""
    cols = []
    for field in STAGED_EVENTS_SCHEMA.fields:
        src = F.col(field.name)
        if field.name == "userId":
            cols.append(strict_int(src).alias(field.name))
        elif isinstance(field.dataType, T.StringType):
            cols.append(src.cast("string").alias(field.name))
        else:
            cols.append(src.cast("string").try_cast(field.dataType).alias(field.name))
    return log.select(cols)


def stage_log_files(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Load every JSON file below ``folder`` into the emptied staging table at ``path``."""
    spark.createDataFrame([], STAGED_EVENTS_SCHEMA).write.mode("overwrite").parquet(path)
    stage_json(spark, folder, STAGED_EVENTS_SCHEMA).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def staged_log_columns(staged: DataFrame) -> DataFrame:
    return describe_columns(staged)


# ---------------------------------------------------------------- pipelines

# Directory layout of each lake table.  Songs by year and artist give one
# directory per artist-year, which suits lookups by artist but writes many
# small files; pass a coarser layout (such as year only) for large catalogs.
LAKE_LAYOUT = {
    "songs": ["year", "artist_id"],
    "artists": [],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}


def build_lake_star(log: DataFrame, catalog: DataFrame, out: str,
                    layout: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write the star as Parquet and return its tables as read back, unchecked.

    Reruns overwrite every table, so they add no rows.  ``layout`` overrides
    the partition columns of any table (see ``LAKE_LAYOUT``).
    """
    spark = log.sparkSession
    by = {**LAKE_LAYOUT, **(layout or {})}
    tables = {
        "songs": (dim_songs(catalog), by["songs"]),
        "artists": (dim_artists(catalog), by["artists"]),
        "users": (dim_users(log), by["users"]),
        "time": (dim_time(log), by["time"]),
        "songplays": (fact_plays(log, catalog), by["songplays"]),
    }
    for name, (df, by) in tables.items():
        path = f"{out}/{name}"
        if by:
            write_partitioned(df, path, by, random=["songplay_id"])
        else:
            df.write.mode("overwrite").parquet(path)
    return read_lake_star(spark, out)


def music_lake_etl(log: DataFrame, catalog: DataFrame, out: str,
                   layout: dict[str, list[str]] | None = None) -> DataFrame:
    """Build the star, check that every table has rows and return songplays."""
    written = build_lake_star(log, catalog, out, layout)
    raise_on_failure(check_not_empty(written))
    return written["songplays"]


LAKE_SCHEMAS = {
    "songs": ("song_id string, title string, artist_id string, year int, duration double",
              ["song_id", "title", "artist_id", "year", "duration"]),
    "artists": ("artist_id string, name string, location string, latitude double, longitude double",
                ["artist_id", "name", "location", "latitude", "longitude"]),
    "users": ("user_id string, first_name string, last_name string, gender string, level string",
              ["user_id", "first_name", "last_name", "gender", "level"]),
    "time": ("start_time timestamp_ntz, hour int, day int, week int, weekday int, year int, month int",
             ["start_time", "hour", "day", "week", "month", "year", "weekday"]),
    "songplays": ("songplay_id string, start_time timestamp_ntz, user_id string, level string, "
                  "song_id string, artist_id string, session_id int, location string, "
                  "user_agent string, year int, month int", SONGPLAY_COLUMNS),
}


def read_lake_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Read the five star tables back with their declared schemas."""
    return {name: spark.read.schema(ddl).parquet(f"{out}/{name}").select(*cols)
            for name, (ddl, cols) in LAKE_SCHEMAS.items()}


def music_quality_report(star: dict[str, DataFrame]) -> DataFrame:
    """Empty tables, NULL keys, repeated keys and orphan foreign keys."""
    plays_t, users, songs, artists, time_t = (star["songplays"], star["users"], star["songs"],
                                              star["artists"], star["time"])
    return union_reports([
        check_has_rows(star),
        check_not_null(plays_t, "songplays", ["start_time"]),
        check_not_null(users, "users", ["user_id"]),
        check_not_null(songs, "songs", ["song_id"]),
        check_not_null(artists, "artists", ["artist_id"]),
        check_unique_key(users, "users", "user_id"),
        check_unique_key(songs, "songs", "song_id"),
        check_unique_key(artists, "artists", "artist_id"),
        check_unique_key(time_t, "time", "start_time"),
        check_foreign_keys(plays_t, "songplays", [
            ForeignKey("user_id", users, "user_id", nullable=True),
            ForeignKey("song_id", songs, "song_id", nullable=True),
            ForeignKey("artist_id", artists, "artist_id", nullable=True),
            ForeignKey("start_time", time_t, "start_time", nullable=True),
        ]),
    ])


def warehouse_dimension_rows(staged: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """Incoming rows of the four warehouse dimensions."""
    users = staged.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")
    songs = staged_songs.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration")
    artists = dim_artists(staged_songs)
    start = epoch_ms_to_second("ts")
    times = staged.where(F.col("ts").isNotNull()).select(
        F.col("ts").alias("start_time"), *time_parts(start))
    return {"users": users, "songs": songs, "artists": artists, "time": times}


def load_dimensions_twice(log: DataFrame, catalog: DataFrame,
                          out: str) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Load users, songs, artists and play times twice by insert-if-missing.

    Whole rows are compared, NULLs as equal, so the second load adds nothing.
    Returns all rows, with the table's name and NULL for columns it lacks, and
    the number of rows that each load added to each table.
    """
    spark = log.sparkSession
    user = strict_int(F.col("userId"))
    start = epoch_ms_to_timestamp("ts")
    incoming = {
        "users": log.where(user.isNotNull()).select(
            user.alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
            "gender", "level"),
        "songs": dim_songs(catalog),
        "artists": dim_artists(catalog),
        "time": plays(log).select(
            F.col("ts").alias("start_time"), F.hour(start).alias("hour"), F.dayofmonth(start).alias("day"),
            F.weekofyear(start).alias("week"), F.month(start).alias("month"), F.year(start).alias("year"),
            (F.dayofweek(start) - 1).alias("weekday")),
    }
    tables, added = None, {}
    for name, rows in incoming.items():
        stored, sizes = None, [0]
        for load in range(2):
            path = f"{out}/{name}_{load}"
            insert_missing(stored, rows, []).write.parquet(path)       # no keys: rows with a NULL are loaded too
            stored = spark.read.parquet(path)
            sizes.append(stored.count())
        added[name] = (sizes[1], sizes[2] - sizes[1])
        stored = stored.select(F.lit(name).alias("table_name"), "*")
        tables = stored if tables is None else tables.unionByName(stored, allowMissingColumns=True)
    order = ["table_name", "user_id", "first_name", "last_name", "gender", "level", "song_id", "title", "artist_id",
             "year", "duration", "name", "location", "latitude", "longitude", "start_time", "hour", "day", "week",
             "month", "weekday"]
    return tables.select(*order), added


WAREHOUSE_KEYS = {"users": ["user_id"], "songs": ["song_id"], "artists": ["artist_id"],
                  "time": ["start_time"]}


def music_warehouse_etl(log: DataFrame, catalog: DataFrame, out: str,
                        previous: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Stage, load the dimensions by insert-if-missing and the songplays by
    title-level matching with a dense key.

    ``previous`` holds the dimension tables of an earlier run; the merged
    tables are written to fresh folders below ``out``, never over a table
    being read.  Returns every table read back.
    """
    spark = log.sparkSession
    staged = staged_play_events(log)
    staged.write.mode("overwrite").parquet(f"{out}/staging_events")
    catalog.write.mode("overwrite").parquet(f"{out}/staging_songs")
    staged = spark.read.parquet(f"{out}/staging_events")
    staged_songs = spark.read.parquet(f"{out}/staging_songs")
    result = {}
    for name, incoming in warehouse_dimension_rows(staged, staged_songs).items():
        target = (previous or {}).get(name)
        merged = insert_missing(target, incoming, WAREHOUSE_KEYS[name])
        merged.write.mode("overwrite").parquet(f"{out}/{name}")
        result[name] = spark.read.parquet(f"{out}/{name}")
    songplays = fact_plays_by_title(staged.withColumn("userId", F.col("userId").cast("string")),
                                    staged_songs)
    songplays.write.mode("overwrite").parquet(f"{out}/songplays")
    result["songplays"] = spark.read.parquet(f"{out}/songplays")
    return result


def plays_clustered_write(log: DataFrame, catalog: DataFrame, table: str, path: str,
                          buckets: int | None = None) -> DataFrame:
    """Store songplays bucketed by user and sorted by start time, so joins on
    the user and time-range reads need no shuffle; return the stored table.

    ``buckets`` should grow with the table; by default there are as many as
    shuffle partitions.
    """
    from starforge.operators.loads import write_clustered

    rows = fact_plays(log, catalog).drop("songplay_id", "year", "month")
    write_clustered(rows, table, ["user_id"], ["start_time"], buckets=buckets, path=path)
    return log.sparkSession.table(table)


def log_file_of_day(day: str, template: str = "log_data/{year}/{month}/{date}-events.json") -> str:
    """The name of the daily log file of ``day`` (``YYYY-MM-DD``)."""
    year, month, _ = day.split("-")
    return template.format(year=year, month=month, date=day)


DAY_SONGPLAYS_SCHEMA = ("songplay_id string, start_time timestamp_ntz, user_id string, level string, "
                        "song_id string, artist_id string, session_id int, location string, "
                        "user_agent string, load_day string")


def music_scheduled_load(log: DataFrame, catalog: DataFrame, day: str, out: str) -> DataFrame:
    """Load one day: stage that day's file, replace the day's hashed songplays,
    reload the dimensions and check row counts."""
    spark = log.sparkSession
    staged = log.where(F.col("log_file") == log_file_of_day(day))
    staged.write.mode("overwrite").parquet(f"{out}/staging_events")
    catalog.write.mode("overwrite").parquet(f"{out}/staging_songs")
    staged = spark.read.schema(PLAY_LOG_SCHEMA).parquet(f"{out}/staging_events")
    songs_staged = spark.read.schema(CATALOG_SCHEMA).parquet(f"{out}/staging_songs")
    day_plays = fact_plays_hashed(staged, songs_staged).withColumn("load_day", F.lit(day))
    (day_plays.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_day").parquet(f"{out}/songplays"))
    dims = {
        "users": plays(staged).where(F.col("userId") != "").select(
            F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"), "gender", "level").distinct(),
        "songs": dim_songs(songs_staged),
        "artists": dim_artists(songs_staged),
    }
    for name, df in dims.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    loaded = (spark.read.schema(DAY_SONGPLAYS_SCHEMA).parquet(f"{out}/songplays")
              .where(F.col("load_day") == day).drop("load_day"))
    times = loaded.select("start_time").distinct().select("start_time", *time_parts(F.col("start_time")))
    times.write.mode("overwrite").parquet(f"{out}/time")
    written = {name: spark.read.schema(df.schema).parquet(f"{out}/{name}") for name, df in dims.items()}
    written["time"] = spark.read.schema(times.schema).parquet(f"{out}/time")
    raise_on_failure(check_has_rows({"staging_events": staged, "staging_songs": songs_staged,
                                     "songplays": loaded, **written}))
    return loaded.select("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                         "session_id", "location", "user_agent")


ROWSTORE_TABLES = {
    "songplays": "songplay_id string, start_time bigint, user_id string, level string, "
                 "song_id string, artist_id string, session_id int, location string, user_agent string",
    "users": "user_id string, first_name string, last_name string, gender string, level string",
    "songs": "song_id string, title string, artist_id string, year int, duration double",
    "artists": "artist_id string, name string, location string, latitude double, longitude double",
}


def music_rowstore_load(log: DataFrame, catalog: DataFrame, namespace: str,
                        location: str) -> dict[str, DataFrame]:
    """Recreate the namespace with its keyed tables empty (stored below ``location``), then load
    songs and artists first-wins, users by level upsert and one songplay per
    play."""
    spark = log.sparkSession
    reset_tables(spark, namespace, ROWSTORE_TABLES, location)
    loads = {
        "songs": songs_insert_ignore(None, catalog),
        "artists": artists_insert_ignore(None, catalog),
        "users": users_level_upsert(None, log),
        "songplays": fact_plays_lookup(log, catalog),
    }
    for name, df in loads.items():
        cols = [c.strip().split(" ")[0] for c in ROWSTORE_TABLES[name].split(",")]
        df.select(*cols).write.insertInto(f"`{namespace}`.`{name}`", overwrite=True)
    return {name: spark.table(f"`{namespace}`.`{name}`") for name in ROWSTORE_TABLES}

