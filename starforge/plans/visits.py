"""Visits to the web server: the requests of a host, cut at idle time and at a maximum length.

Where a visit ends for being too long depends on where it began, and that on the end
of the visit before it. Window functions cannot follow such a chain, so a table
function in Python does, called from SQL. It gets no more than one row for each host
and second, and a busy host is first cut at its idle gaps.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.plans.weblog import ACCESS_LOG_TIME_FORMAT
from starforge.session import checkpoint_root


def _visit_starts():
    """The table function, made here so that it travels to the tasks by value."""

    class VisitStarts:
        """For each row of a partition in order of ``at``, the start of its visit."""

        def __init__(self):
            self.start = None

        def eval(self, row, longest: int):
            if self.start is None or row["at"] - self.start > longest:
                self.start = row["at"]
            yield row["host"], row["at"], self.start

    return F.udtf(VisitStarts, returnType="host string, at bigint, visit bigint")


def idle_cuts(times: DataFrame, idle: int) -> DataFrame:
    """Number the stretches of each ``host`` in ``times`` that no gap above ``idle`` interrupts.

    ``at`` and ``idle`` count the same units. Times less than ``idle`` apart can be in
    one slot of that width, never a gap: so a host's gaps lie between its slots, and only
    the first and last time of each slot are put in order.
    """
    slot = F.floor(F.col("at") / F.lit(max(idle, 1))).alias("slot")
    slots = times.groupBy("host", slot).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    in_order = Window.partitionBy("host").orderBy("slot")
    gap = F.col("first") - F.lag("last").over(in_order) > idle
    stretches = (slots.withColumn("new", F.coalesce(gap, F.lit(False)).cast("int"))
                 .select("host", "slot", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
                         .alias("stretch")))
    return times.select("host", "at", slot).join(stretches, ["host", "slot"]).select("host", "at", "stretch")


def web_visits(parsed: DataFrame, idle: timedelta = timedelta(minutes=30),
               longest: timedelta = timedelta(hours=4)) -> DataFrame:
    """Group parsed log lines into visits, a row each.

    A request begins a visit if it comes more than ``idle`` after the host's previous
    one, or more than ``longest`` after the first one of the current visit. Lines that
    did not parse or have no real time are left out. ``bytes_sent`` is 0 if no size is
    known.
    """
    spark = parsed.sparkSession
    checkpoint_root(spark)
    idle_s, longest_s = int(idle.total_seconds()), int(longest.total_seconds())
    time = F.unix_seconds(F.try_to_timestamp("date_time", F.lit(ACCESS_LOG_TIME_FORMAT)))
    requests = (parsed.where("parsed").select("host", time.alias("at"), "endpoint", "content_size")
                .where("at is not null").groupBy("host", "at", "endpoint")
                .agg(F.count(F.lit(1)).alias("requests"), F.sum("content_size").alias("bytes")).checkpoint())

    spark.udtf.register("visit_starts", _visit_starts())
    visits = spark.sql("SELECT * FROM visit_starts(TABLE({times}) PARTITION BY (host, stretch) ORDER BY (at), {longest})",
                       times=idle_cuts(requests.select("host", "at").distinct(), idle_s), longest=longest_s)

    def clock(seconds):
        return F.timestamp_seconds(seconds).cast("timestamp_ntz")

    return (requests.join(visits, ["host", "at"]).groupBy("host", "visit")
            .agg(F.max("at").alias("end"), F.sum("requests").alias("requests"),
                 F.count_distinct("endpoint").alias("endpoints"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes_sent"))
            .select("host", clock("visit").alias("visit_start"), clock("end").alias("visit_end"),
                    "requests", "endpoints", "bytes_sent"))
