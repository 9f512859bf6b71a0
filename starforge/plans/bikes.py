"""Bike-share trips and stations: loads by period, summaries and traffic.

Monthly trip files are named ``trips/{year}/{month}/trips.csv`` (month not
zero-padded).  A period load reads only the files of its period and replaces
only its own partitions (dynamic partition overwrite), so reruns add nothing
and other periods stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.operators.quality import check_has_rows, raise_on_failure, stored_report, write_checked
from starforge.sources.sinks import write_partitioned

TRIP_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("bikeid", T.IntegerType()),
    T.StructField("tripduration", T.DecimalType(16, 2)),
    T.StructField("from_station_id", T.IntegerType()),
    T.StructField("from_station_name", T.StringType()),
    T.StructField("to_station_id", T.IntegerType()),
    T.StructField("to_station_name", T.StringType()),
    T.StructField("usertype", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthyear", T.IntegerType()),
])

STATION_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DecimalType(9, 6)),
    T.StructField("longitude", T.DecimalType(9, 6)),
    T.StructField("dpcapacity", T.IntegerType()),
    T.StructField("online_date", T.TimestampNTZType()),
])

TRIP_FILE_TEMPLATE = "trips/{year}/{month}/trips.csv"


def station_traffic(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per station id and name; stations lacking
    either are left out.  Counts are per id, whatever name a trip carries.

    One scan: each trip gives a departure entry (start id and name) and an
    arrival entry (end id), counted in one aggregation that is combined
    before the shuffle; a window per station then totals its few rows.
    """
    ends = F.explode(F.array(
        F.struct(F.col("from_station_id").alias("station_id"), F.col("from_station_name").alias("station_name"),
                 F.lit(False).alias("arrival")),
        F.struct(F.col("to_station_id").alias("station_id"), F.lit(None).cast("string").alias("station_name"),
                 F.lit(True).alias("arrival")),
    )).alias("e")
    counts = (trips.select(ends).select("e.*")
              .groupBy("station_id", "station_name", "arrival").agg(F.count(F.lit(1)).alias("n")))
    station = Window.partitionBy("station_id")
    totals = counts.select(
        "station_id", "station_name", "arrival",
        F.sum(F.when(~F.col("arrival"), F.col("n"))).over(station).cast("bigint").alias("num_departures"),
        F.sum(F.when(F.col("arrival"), F.col("n"))).over(station).cast("bigint").alias("num_arrivals"),
    )
    kept = totals.where(~F.col("arrival") & F.col("station_id").isNotNull()
                        & F.col("num_departures").isNotNull() & F.col("num_arrivals").isNotNull())
    return kept.select("station_id", "station_name", "num_departures", "num_arrivals")


def younger_riders(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("birthyear") > 2000)


def older_riders(trips: DataFrame) -> DataFrame:
    return trips.where((F.col("birthyear") > 0) & (F.col("birthyear") <= 1945))


def store_riders(riders: DataFrame, path: str, latest: bool) -> tuple[DataFrame, int | None]:
    """Replace a rider table and report its latest (or earliest) birth year."""
    riders.write.mode("overwrite").parquet(path)
    stored = riders.sparkSession.read.parquet(path)
    pick = F.max if latest else F.min
    year = stored.agg(pick("birthyear")).first()[0]
    return stored, year


def lifetime_rides(trips: DataFrame) -> DataFrame:
    """Trips per bike; a NULL bike id forms a group counted as 0."""
    return trips.groupBy("bikeid").agg(F.count("bikeid").alias("rides"))


def city_station_counts(stations: DataFrame) -> DataFrame:
    """Stations per city; a NULL city forms a group counted as 0."""
    return stations.groupBy("city").agg(F.count("city").alias("stations"))


def trip_duration_facts(trips: DataFrame) -> DataFrame:
    """Longest, shortest and mean trip duration per bike."""
    return trips.groupBy("bikeid").agg(
        F.max("tripduration").alias("max_tripduration"),
        F.min("tripduration").alias("min_tripduration"),
        F.avg("tripduration").cast("double").alias("average_tripduration"),
    )


def replace_summary(df: DataFrame, path: str) -> DataFrame:
    """Drop and recreate a summary table from its query; return it as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def trip_file(year: int, month: int) -> str:
    return TRIP_FILE_TEMPLATE.format(year=year, month=month)


def months_between(start: str, end: str) -> list[tuple[int, int]]:
    """Every (year, month) from ``start`` to ``end`` (``YYYY-MM``), inclusive."""
    y, m = (int(x) for x in start.split("-"))
    ey, em = (int(x) for x in end.split("-"))
    out = []
    while (y, m) <= (ey, em):
        out.append((y, m))
        m += 1
        if m == 13:
            y, m = y + 1, 1
    return out


PERIOD_COLUMNS = [f.name for f in TRIP_SCHEMA.fields] + ["year", "month"]


def _load_periods(trips: DataFrame, periods: list[tuple[int, int]], out: str) -> DataFrame:
    files = {trip_file(y, m): (y, m) for y, m in periods}
    rows = trips.where(F.col("source_file").isin(list(files)))
    parts = F.regexp_extract("source_file", r"^trips/(\d+)/(\d+)/", 1)
    month = F.regexp_extract("source_file", r"^trips/(\d+)/(\d+)/", 2)
    rows = rows.withColumn("year", parts.try_cast("int")).withColumn("month", month.try_cast("int"))
    write_partitioned(rows.select(*PERIOD_COLUMNS), out, ["year", "month"], dynamic=True)
    stored = trips.sparkSession.read.schema(
        T.StructType(TRIP_SCHEMA.fields + [T.StructField("year", T.IntegerType()),
                                           T.StructField("month", T.IntegerType())])).parquet(out)
    cond = F.lit(False)
    for y, m in periods:
        cond = cond | ((F.col("year") == y) & (F.col("month") == m))
    return stored.where(cond).select(*PERIOD_COLUMNS)


def trips_month_load(trips: DataFrame, year: int, month: int, out: str) -> DataFrame:
    """Load one month's file, replacing only that month's partition."""
    return _load_periods(trips, [(year, month)], out)


def trips_backfill(trips: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """Load every monthly file of a range in one job, replacing those months."""
    return _load_periods(trips, months_between(start, end), out)


def read_trip_source(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Trips or stations from delimited files with a header line, or Parquet.

    Quoted values may hold doubled quotes and line breaks.
    """
    if fmt == "csv":
        return spark.read.csv(path, schema=schema, header=True, enforceSchema=True, escape='"', multiLine=True)
    return spark.read.parquet(path).select(*[f.name for f in schema.fields])


def trips_etl(spark: SparkSession, trips_path: str, stations_path: str, out: str,
              fmt: str = "csv") -> DataFrame:
    """Create and load both tables, check they have rows, then replace the
    station traffic summary and return it as stored."""
    tables = {"trips": (trips_path, TRIP_SCHEMA), "stations": (stations_path, STATION_SCHEMA)}
    loaded = {}
    for name, (path, schema) in tables.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{out}/{name}")
        read_trip_source(spark, path, fmt, schema).write.mode("overwrite").parquet(f"{out}/{name}")
        loaded[name] = spark.read.parquet(f"{out}/{name}")
    raise_on_failure(check_has_rows(loaded))
    return replace_summary(station_traffic(loaded["trips"]), f"{out}/station_traffic")


def trips_checked_load(trips: DataFrame, stations: DataFrame, out: str) -> DataFrame:
    """Load the trips that pass their checks, set the others aside, and report every check.

    A trip fails if an earlier row has its ``trip_id``, if one of its stations is not in
    ``stations``, or if it ends before it starts. ``{out}/trips`` holds the trips in
    ``faulty=false`` and the rows set aside, with their reasons, in ``faulty=true``. The
    report is stored whether or not checks fail; ``raise_on_failure`` is the gate
    for jobs that must stop.

    Equal rows are counted before one row of each ``trip_id`` is chosen, so a trip that
    came very many times costs a task one row.
    """
    columns, same = trips.columns, "_copies"
    counted = trips.groupBy(*columns).agg(F.count(F.lit(1)).alias(same))
    first = F.row_number().over(Window.partitionBy("trip_id").orderBy(*columns)) == 1
    each = counted.withColumn("_first", first).select(
        *columns, F.explode(F.transform(F.sequence(F.lit(1), same), lambda i: ~F.col("_first") | (i > 1))).alias("_again"))
    for end in ("from", "to"):
        known = stations.select(F.col("id").alias(f"{end}_station_id")).distinct().withColumn(f"_{end}_known", F.lit(True))
        each = each.join(known, f"{end}_station_id", "left")
    faults = {
        ("unique", "trip_id"): F.col("_again"),
        ("foreign_key", "from_station_id"): F.col("_from_known").isNull(),
        ("foreign_key", "to_station_id"): F.col("_to_known").isNull(),
        ("order", "end_time"): F.col("end_time") < F.col("start_time"),
    }
    report = write_checked(each, "trips", faults, f"{out}/trips", columns)
    return stored_report(report, f"{out}/report").select("check", "column_name", "observed", "expected", "passed")


def bike_rebalancing(trips: DataFrame) -> DataFrame:
    """Bikes taken away from and brought to each station between rides.

    A bike was moved if a trip starts elsewhere than its previous trip ended. Copies of
    a trip count once; trips follow each other by start, then ``trip_id``.
    """
    once = trips.select("trip_id", "bikeid", "start_time", "from_station_id", "to_station_id").dropDuplicates(["trip_id"])
    before = F.lag("to_station_id").over(Window.partitionBy("bikeid").orderBy("start_time", "trip_id"))
    moves = once.select(before.alias("taken"), F.col("from_station_id").alias("brought")).where("taken != brought")
    ends = moves.select(F.explode(F.array(F.struct(F.col("taken").alias("station_id"), F.lit(1).alias("taken")),
                                          F.struct(F.col("brought").alias("station_id"), F.lit(0).alias("taken")))).alias("e"))
    return ends.groupBy("e.station_id").agg(F.sum("e.taken").alias("taken_away"),
                                            F.sum(1 - F.col("e.taken")).alias("brought_in"))
