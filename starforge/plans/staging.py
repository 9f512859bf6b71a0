"""Raw event and trip files loaded into staging tables, with a report of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.bikes import TRIP_SCHEMA
from starforge.plans.music import STAGED_EVENTS_SCHEMA
from starforge.sources.readers import stage_csv, stage_json_paths

#: Where each column of the staged events stands in a record.
EVENT_PATHS = [f"$.{name}" for name in STAGED_EVENTS_SCHEMA.fieldNames()]

_FILE, _USER = "_file", "_user_text"


def stage_raw_files(spark: SparkSession, events: str, trips: str, out: str) -> DataFrame:
    """Load all JSON files below ``events`` and delimited files below ``trips``.

    Both staging tables, ``{out}/staging_events`` and ``{out}/staging_trips``, are
    emptied first.  Returns a row per table and file, named by its path below its
    folder: ``n_rows`` loaded from it and ``n_unfit``, events whose user id is text
    that is no whole number and is therefore staged as NULL.
    """
    trip_schema = T.StructType([f for f in TRIP_SCHEMA.fields if f.name != "source_file"])
    event_schema = T.StructType([*STAGED_EVENTS_SCHEMA.fields, T.StructField(_USER, T.StringType())])
    loads = {
        "staging_events": stage_json_paths(spark, events, event_schema, [*EVENT_PATHS, "$.userId"], with_file=_FILE),
        "staging_trips": stage_csv(spark, trips, trip_schema, multi_line=True, with_file=_FILE),
    }
    reports = []
    for table, rows in loads.items():
        staged = rows.drop(_FILE, _USER)
        staged.limit(0).write.mode("overwrite").parquet(f"{out}/{table}")
        staged.write.mode("append").parquet(f"{out}/{table}")
        unfit = F.count_if(F.col(_USER).isNotNull() & F.col("userId").isNull()) if _USER in rows.columns else F.lit(0)
        reports.append(rows.groupBy(F.col(_FILE).alias("file"))
                       .agg(F.count(F.lit(1)).alias("n_rows"), unfit.cast("bigint").alias("n_unfit"))
                       .select(F.lit(table).alias("table_name"), "file", "n_rows", "n_unfit"))
    return reports[0].unionByName(reports[1])
