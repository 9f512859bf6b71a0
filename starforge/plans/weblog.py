"""Web-server access logs read with schema on read.

Lines stay raw text until a query needs fields; parsing is one guarded set of
``regexp_extract`` expressions, evaluated in the JVM inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.sinks import write_partitioned

# Common Log Format: host ident user [date] "method endpoint protocol" status size
ACCESS_LOG_PATTERN = (r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" '
                      r'(\d{3}) (\S+)')
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_TEXT_FIELDS = ["host", "client_identd", "user_id", "date_time", "method", "endpoint", "protocol"]


# The same pattern with the date's inner whitespace captured on its own, so a
# single replace can emit every field, newline-separated.  Only that one
# whitespace character can itself be a newline; it is emitted last.
_SPLIT_PATTERN = (r'(?s)^(\S+) (\S+) (\S+) \[([\w:/]+)(\s)([+\-]\d{4})\] "(\S+) (\S+)\s*(\S*)" '
                  r'(\d{3}) (\S+).*')
_SPLIT_FIELDS = "$1\n$2\n$3\n$4\n$6\n$7\n$8\n$9\n$10\n$11\n$5"


def parse_access_log(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Nine typed fields per line; a line that does not parse gets NULL fields
    and ``parsed`` false.  A size of ``-`` becomes 0.  Columns of ``lines`` named
    in ``keep`` are carried along.

    Each line is matched twice (a test, then one replace that lays the fields
    out separated by newlines) instead of once per field.  The split fields
    are computed in their own projection, so every field reads the same
    array instead of repeating the replace.
    """
    v = F.col(col)
    ok = F.coalesce(v.rlike(ACCESS_LOG_PATTERN), F.lit(False))
    parts = F.when(ok, F.split(F.regexp_replace(v, _SPLIT_PATTERN, _SPLIT_FIELDS), "\n", -1))
    staged = lines.select(*keep, ok.alias("_ok"), parts.alias("_parts"))
    p = F.col("_parts")
    space = F.when(F.size(p) == 12, F.lit("\n")).otherwise(F.get(p, 10))
    date_time = F.concat(F.get(p, 3), space, F.get(p, 4))
    fields = [F.get(p, 0), F.get(p, 1), F.get(p, 2), date_time, F.get(p, 5), F.get(p, 6), F.get(p, 7)]
    cols = [f.alias(name) for f, name in zip(fields, _TEXT_FIELDS)]
    status = F.get(p, 8).cast("int").alias("response_code")
    size_text = F.get(p, 9)
    size = (F.when(size_text == "-", F.lit(0).cast("bigint"))
            .when(size_text.rlike(r"^[+-]?[0-9]+$"), size_text.try_cast("bigint"))).alias("content_size")
    return staged.select(*keep, *cols, status, size, F.col("_ok").alias("parsed"))


def access_log_timestamps(parsed: DataFrame) -> DataFrame:
    """The request time of parsed lines as a UTC timestamp (NULL if unreadable).

    The offset in the text is applied, and the session zone (UTC) gives the
    wall-clock value of the zone-less result.
    """
    ts = F.try_to_timestamp(F.col("date_time"), F.lit(ACCESS_LOG_TIME_FORMAT))
    return parsed.where(F.col("parsed")).select(
        "host", "date_time", ts.cast("timestamp_ntz").alias("ts"))


def top_by_requests(parsed: DataFrame, column: str, k: int = 10) -> DataFrame:
    counts = (parsed.where(F.col("parsed")).groupBy(column)
              .agg(F.count(F.lit(1)).alias("requests")))
    return counts.orderBy(F.col("requests").desc(), F.col(column).asc()).limit(k)


def top_hosts(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Hosts sending the most requests; ties by host."""
    return top_by_requests(parsed, "host", k)


def top_endpoints(parsed: DataFrame, k: int = 10) -> DataFrame:
    """Most requested endpoints (query strings included); ties by endpoint."""
    return top_by_requests(parsed, "endpoint", k)


def largest_responses(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` requests with the largest size; an endpoint may repeat."""
    rows = parsed.where(F.col("parsed") & F.col("content_size").isNotNull())
    return (rows.select("endpoint", "content_size")
            .orderBy(F.col("content_size").desc(), F.col("endpoint").asc()).limit(k))


def access_log_load(lines: DataFrame, out: str) -> DataFrame:
    """Store readable lines by UTC day and the others unchanged; report each day's traffic.

    A line is readable if it parses and its time is a real one. The lines are
    parsed once: both tables are written from one stored pass.
    """
    spark = lines.sparkSession
    found = parse_access_log(lines.select("value"), keep=["value"])
    time = F.try_to_timestamp(F.col("date_time"), F.lit(ACCESS_LOG_TIME_FORMAT)).cast("timestamp_ntz")
    found = found.withColumn("ts", F.when(F.col("parsed"), time)).withColumn("day", F.to_date("ts"))
    write_partitioned(found.withColumn("readable", F.col("day").isNotNull()), f"{out}/lines", ["readable", "day"])
    stored = spark.read.schema(T.StructType([*found.schema.fields, T.StructField("readable", T.BooleanType())])) \
        .parquet(f"{out}/lines")
    stored.where(~F.col("readable")).select("value").write.mode("overwrite").parquet(f"{out}/rejected")
    good = F.col("readable")
    return stored.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.when(F.max(good), F.count_distinct("host")).alias("hosts"),
        F.when(F.max(good), F.count_if(F.col("response_code") >= 400)).alias("failed"),
        F.when(F.max(good), F.coalesce(F.sum("content_size"), F.lit(0))).alias("bytes_sent"))
