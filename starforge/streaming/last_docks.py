"""Where each bike was last docked, kept current as trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.stored import BucketedTable
from starforge.plans.bikes import TRIP_SCHEMA

DOCK_SCHEMA = "bikeid int, station_id int, station_name string, docked_at timestamp_ntz, trip_id bigint"


def dock_table(spark: SparkSession, folder: str, buckets: int = 64) -> BucketedTable:
    """The stored table: per bike its trip with the latest end, the highest ``trip_id`` on ties."""
    return BucketedTable(spark, folder, DOCK_SCHEMA, ["bikeid"], ["docked_at", "trip_id"], buckets)


def docks_of(trips: DataFrame) -> DataFrame:
    """Where and when each trip ended."""
    return trips.select("bikeid", F.col("to_station_id").alias("station_id"),
                        F.col("to_station_name").alias("station_name"), F.col("end_time").alias("docked_at"), "trip_id")


def load_new_trips(source: str, table: BucketedTable, checkpoint: str, files_at_once: int = 4) -> DataFrame:
    """Merge every trip file below ``source`` that was not taken before; return the table.

    The stream's checkpoint remembers the files, so a run that stops goes on where it
    stopped. A batch that runs again, a late file or a repeated one changes nothing:
    the table keeps the latest trip whatever the order.
    """
    trips = (table.spark.readStream.schema(TRIP_SCHEMA).option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(files_at_once))
             .csv(source, header=True, escape='"', multiLine=True))
    query = (docks_of(trips).writeStream.foreachBatch(lambda batch, _: table.merge(batch) and None)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read()
