"""Joins, running sums, top-k, OLAP slices and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the time buckets that split a hot key's running sum, in the units
# of the ordering column (one hour for epoch milliseconds).
HOUR_MS = 3_600_000


def suffix_sum(df: DataFrame, by: Sequence[str], ts: str, value: Column, out: str,
               bucket: int = HOUR_MS) -> DataFrame:
    """``out`` = sum of ``value`` over the rows of the same ``by`` group whose
    ``ts`` is greater than or equal to this row's ``ts`` (equal ``ts`` share it).

    A window over the whole group would put a hot group into one task.  The
    group is split into ``ts`` buckets: a window inside each (group, bucket)
    gives the part from the row's own bucket, and the totals of the later
    buckets (a table with one row per group and bucket) give the rest.  Rows
    whose ``ts`` is NULL compare with nothing and get 0.
    """
    b, v, within, later = "_sx_b", "_sx_v", "_sx_within", "_sx_later"
    d = df.withColumn(b, F.floor(F.col(ts) / F.lit(bucket))).withColumn(
        v, F.when(F.col(ts).isNotNull(), value).otherwise(F.lit(0)))
    totals = d.where(F.col(ts).isNotNull()).groupBy(*by, b).agg(F.sum(v).alias("_sx_t"))
    after = Window.partitionBy(*by).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, b, F.coalesce(F.sum("_sx_t").over(after), F.lit(0)).alias(later))
    frame = Window.partitionBy(*by, b).orderBy(F.col(ts).desc()).rangeBetween(Window.unboundedPreceding, 0)
    d = d.withColumn(within, F.sum(v).over(frame))
    t = totals.select(*[F.col(c).alias(f"_sx_k_{c}") for c in (*by, b)], later)
    cond = None
    for c in (*by, b):
        term = d[c].eqNullSafe(t[f"_sx_k_{c}"])
        cond = term if cond is None else cond & term
    joined = d.join(t, cond, "left")
    result = F.when(F.col(ts).isNull(), F.lit(0)).otherwise(
        F.col(within) + F.coalesce(F.col(later), F.lit(0)))
    return (joined.withColumn(out, result.cast("bigint"))
            .drop(b, v, within, later, *[f"_sx_k_{c}" for c in (*by, b)]))


def running_sum_rows_desc(df: DataFrame, by: Sequence[str], ts: str, tie_breakers: Sequence[Column],
                          value: Column, out: str, bucket: int = HOUR_MS) -> DataFrame:
    """``out`` = sum of ``value`` over the group's rows from its first row, in
    ``ts`` descending then ``tie_breakers`` order, up to and including this row.

    Split into ``ts`` buckets like :func:`suffix_sum`; NULL ``ts`` sorts last.
    """
    b, v, within, later = "_rx_b", "_rx_v", "_rx_within", "_rx_later"
    low = F.lit(-(2 ** 62)).cast("bigint")
    d = df.withColumn(b, F.coalesce(F.floor(F.col(ts) / F.lit(bucket)), low)).withColumn(v, value)
    totals = d.groupBy(*by, b).agg(F.sum(v).alias("_rx_t"))
    after = Window.partitionBy(*by).orderBy(F.col(b).desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*by, b, F.coalesce(F.sum("_rx_t").over(after), F.lit(0)).alias(later))
    frame = (Window.partitionBy(*by, b).orderBy(F.col(ts).desc_nulls_last(), *tie_breakers)
             .rowsBetween(Window.unboundedPreceding, 0))
    d = d.withColumn(within, F.sum(v).over(frame))
    t = totals.select(*[F.col(c).alias(f"_rx_k_{c}") for c in (*by, b)], later)
    cond = None
    for c in (*by, b):
        term = d[c].eqNullSafe(t[f"_rx_k_{c}"])
        cond = term if cond is None else cond & term
    joined = d.join(t, cond, "left")
    result = F.col(within) + F.coalesce(F.col(later), F.lit(0))
    return (joined.withColumn(out, result.cast("bigint"))
            .drop(b, v, within, later, *[f"_rx_k_{c}" for c in (*by, b)]))


def top_with_ties(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals the maximum; the one-row maximum is broadcast."""
    peak = df.agg(F.max(col).alias("_peak"))
    return df.join(F.broadcast(peak), F.col(col) == F.col("_peak")).drop("_peak")


def olap_cube(star: DataFrame, dims: Sequence[str], measure: str, out: str = "revenue") -> DataFrame:
    """Sum ``measure`` per combination of dimension attributes (no subtotals)."""
    return star.groupBy(*dims).agg(F.sum(measure).alias(out))


def olap_slice(star: DataFrame, dims: Sequence[str], measure: str, dim: str, value,
               out: str = "revenue") -> DataFrame:
    """Fix one dimension to one value, keep its column, then aggregate."""
    return olap_cube(star.where(F.col(dim) == F.lit(value)), dims, measure, out)


def olap_dice(star: DataFrame, dims: Sequence[str], measure: str, members: Mapping[str, Sequence],
              out: str = "revenue") -> DataFrame:
    """Restrict several dimensions to lists of values, then aggregate."""
    cond = F.lit(True)
    for dim, values in members.items():
        cond = cond & F.col(dim).isin(list(values))
    return olap_cube(star.where(cond), dims, measure, out)


def describe_stats(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of ``col``."""
    c = F.col(col)
    return df.where(c.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("stddev"),
        F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"),
    )


def lookup_by_key(table: DataFrame, clustering: Sequence[str] = (), **equals) -> DataFrame:
    """Rows of a keyed table matching ``equals`` (a partition, a clustering
    prefix or one row), in clustering order.  The equality filters are pushed
    into the Parquet scan, where row-group statistics skip the rest."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    hit = table.where(cond)
    return hit.orderBy(*clustering) if clustering else hit


def sort_numeric_text(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Order by the numeric value of a text column; unreadable values sort last."""
    value = F.col(col).try_cast("long")
    return df.orderBy(value.desc_nulls_last() if descending else value.asc_nulls_last())


def join_hot_key(rows: DataFrame, keyed: DataFrame, on: str, spread: Sequence[str], salts: int = 16) -> DataFrame:
    """Inner join of many ``rows`` to a table with few rows per key.

    Each row gets a salt from a hash of its ``spread`` columns, and each keyed row
    is repeated for all salts, so the rows of one key go to up to ``salts`` tasks.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    copies = keyed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [on, "_salt"]).drop("_salt")


def map_to_columns(df: DataFrame, entries: str, limit: int, weight: str | None = None) -> DataFrame:
    """Turn the map column ``entries`` into a column for each of its ``limit`` most used keys.

    The keys come from the data: counted over all rows, or summed over the column
    ``weight``, with ties going to the smaller key. A row without a key has NULL in
    its column. Column names do not tell upper from lower case, so a key that another
    one differs from by case alone, or that is a column already, gets a number after it.
    """
    uses = F.sum(weight) if weight else F.count(F.lit(1))
    keys = (df.select(F.explode(F.map_keys(entries)).alias("_key"), *([weight] if weight else []))
            .groupBy("_key").agg(uses.alias("_uses")).orderBy(F.col("_uses").desc(), "_key").limit(limit).collect())
    others = [c for c in df.columns if c != entries]
    taken, columns = {c.lower() for c in others}, []
    for row in keys:
        name, n = row["_key"], 1
        while name.lower() in taken:
            n += 1
            name = f"{row['_key']}_{n}"
        taken.add(name.lower())
        columns.append(F.try_element_at(entries, F.lit(row["_key"])).alias(name))
    return df.select(*[F.col(f"`{c}`") for c in others], *columns)
