"""Keep a songplays fact current as daily log files arrive.

The log folder is read as a file stream: Structured Streaming records every
file it has taken in the checkpoint, so each file is loaded exactly once, a
restart resumes where the last run stopped, and a file that arrives late is
simply taken by the next run (no watermark is needed, because nothing waits
on event time).  Each micro-batch is joined to the static song catalog and
appended to a Parquet table partitioned by year and month.  With the
``availableNow`` trigger a run takes every file present, in batches, then
stops, which suits an hourly scheduled run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions import epoch_ms_to_timestamp
from starforge.session import checkpoint_root

STREAM_COLUMNS = ["start_time", "year", "month", "user_id", "level", "song_id", "artist_id", "session_id",
                  "location", "user_agent", "log_file"]


def catalog_songs(catalog: DataFrame) -> DataFrame:
    """The distinct songs of the catalog, stored, since every batch of a stream reads them again."""
    checkpoint_root(catalog.sparkSession)
    return (catalog.select("song_id", "artist_id", F.col("title").alias("_title"),
                           F.col("artist_name").alias("_artist"), F.col("duration").alias("_duration"))
            .distinct().checkpoint())


def songplays_from_events(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays joined to the catalog's ``songs`` on title, artist and exact
    duration (a stream-static left join)."""
    plays = events.where(F.col("page") == "NextSong")
    cond = ((plays["song"] == songs["_title"]) & (plays["artist"] == songs["_artist"])
            & (plays["length"] == songs["_duration"]))
    joined = plays.join(songs, cond, "left")
    start = epoch_ms_to_timestamp("ts")
    return joined.select(
        start.alias("start_time"), F.year(start).alias("year"), F.month(start).alias("month"),
        F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        "log_file")


def load_new_files(spark: SparkSession, source: str, schema: T.StructType, catalog: DataFrame,
                   table: str, checkpoint: str, fmt: str = "json",
                   max_files_per_trigger: int | None = None) -> None:
    """Take every log file under ``source`` not taken before and append its
    songplays to ``table``; returns when all available files are loaded.

    ``schema`` is declared (no inference).  When the records do not carry a
    ``log_file`` field, the name of the file each row came in is used.
    """
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.load(source)
    if "log_file" not in schema.fieldNames():
        events = events.withColumn("log_file", F.col("_metadata.file_path"))
    plays = songplays_from_events(events, catalog_songs(catalog))
    query = (plays.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .partitionBy("year", "month")
             .outputMode("append")
             .trigger(availableNow=True)
             .start(table))
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream load failed: {error}")


def read_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded table with its partition columns typed and in column order."""
    schema = ("start_time timestamp_ntz, user_id string, level string, song_id string, artist_id string, "
              "session_id int, location string, user_agent string, log_file string, year int, month int")
    return spark.read.schema(schema).parquet(table).select(*STREAM_COLUMNS)
