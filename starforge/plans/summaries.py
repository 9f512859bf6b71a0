"""Summary tables of one column by another, for any table."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import whole_number_text

#: Table, column to group by, column to summarise.
COLUMN_FACTS = [
    ("bike_trips", "usertype", "tripduration"),
    ("shop_transactions", "store_id", "amount_spent"),
    ("arrival_records", "i94port", "i94bir"),
    ("airport_codes", "type", "elevation_ft"),
]


def column_facts(table: DataFrame, by: str, fact: str) -> DataFrame:
    """Largest, smallest and mean ``fact`` per value of ``by``; NULL is a group too."""
    return table.groupBy(by).agg(
        F.max(fact).alias(f"max_{fact}"), F.min(fact).alias(f"min_{fact}"),
        F.avg(F.col(fact).cast("double")).alias(f"average_{fact}"))


def group_column_facts(tables: Mapping[str, DataFrame], cases: Sequence[tuple[str, str, str]], out: str) -> DataFrame:
    """Replace one summary table per case below ``out`` and return all of them as one."""
    parts = []
    for origin, by, fact in cases:
        path = f"{out}/{origin}_{by}_{fact}"
        column_facts(tables[origin], by, fact).write.mode("overwrite").parquet(path)
        stored = tables[origin].sparkSession.read.parquet(path)
        number = dict(stored.dtypes)[by] in ("double", "float")
        parts.append(stored.select(
            F.lit(origin).alias("origin_table"), F.lit(by).alias("groupby_column"), F.lit(fact).alias("fact_column"),
            (whole_number_text(by) if number else F.col(by).cast("string")).alias("group_value"),
            *[F.col(f"{n}_{fact}").cast("double").alias(f"{n}_value") for n in ("max", "min", "average")]))
    return functools.reduce(DataFrame.unionAll, parts)
