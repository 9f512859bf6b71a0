"""Keyed loads and merges expressed as set operations.

Row-at-a-time loads depend on arrival order, so every merge here takes an
explicit total ``order``.  Winners per key are chosen with ``min_by`` /
``max_by`` over structs inside a grouped aggregation: Spark combines partial
results before the shuffle, so a key that holds a third of all rows costs one
partial row per task rather than one task holding the whole group.

Plain Parquet cannot merge in place, so the merges return the merged
DataFrame; the caller writes it to a fresh location and repoints readers, never
overwriting a path that is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def _order_struct(order: Sequence, rank: int | None = None) -> Column:
    parts = []
    if rank is not None:
        parts.append(F.lit(rank).alias("_rank"))
    for i, item in enumerate(order):
        c = F.col(f"`{item}`") if isinstance(item, str) else item
        parts.append(c.alias(f"_o{i}"))
    return F.struct(*parts)


def _null_order_struct(order: Sequence, df: DataFrame, rank: int) -> Column:
    parts = [F.lit(rank).alias("_rank")]
    for i, item in enumerate(order):
        if isinstance(item, str):
            dtype = df.schema[item].dataType
            parts.append(F.lit(None).cast(dtype).alias(f"_o{i}"))
        else:
            raise TypeError("merges that include a target table take column names as order")
    return F.struct(*parts)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence,
                  values: Sequence[str] | None = None, last: bool = False) -> DataFrame:
    """One row per key: the first (or last) row in ``order``.

    Ordering structs compare field by field with NULLs first, so string column
    names order ascending, NULLs first.  Rows tied on ``order`` are decided by
    their values (smallest for the first row, largest for the last), so the
    winner never depends on how the rows were partitioned.
    """
    values = [c for c in (values or df.columns) if c not in key]
    pick = F.max_by if last else F.min_by
    row = F.struct(*_cols(values))
    agg = pick(row, F.struct(_order_struct(order).alias("o"), row.alias("v"))).alias("_row")
    return df.groupBy(*_cols(key)).agg(agg).select(*_cols(key), "_row.*")


def insert_ignore(target: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                  order: Sequence) -> DataFrame:
    """Keep every existing row; add the first incoming row of each new key.

    Incoming rows with a NULL key are skipped, as a keyed table rejects them.
    """
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(f"`{k}`").isNotNull()
    firsts = first_per_key(incoming.where(has_key), key, order)
    if target is None:
        return firsts
    new = firsts.join(target.select(*_cols(key)), list(key), "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_columns(target: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                   update: Sequence[str], order: Sequence[str]) -> DataFrame:
    """On a key conflict only ``update`` columns change; the others keep their first value.

    Target rows rank before every incoming row; incoming rows follow ``order``.
    """
    keep = [c for c in incoming.columns if c not in key and c not in update]
    inc = incoming.select(*_cols(key), *_cols(keep), *_cols(update),
                          _order_struct(order, rank=1).alias("_ord"))
    frames = inc
    if target is not None:
        tgt = target.select(*_cols(key), *_cols(keep), *_cols(update),
                            _null_order_struct(order, incoming, rank=0).alias("_ord"))
        frames = tgt.unionByName(inc)
    first, latest = F.struct(*_cols(keep)), F.struct(*_cols(update))
    out = frames.groupBy(*_cols(key)).agg(
        F.min_by(first, F.struct(F.col("_ord"), first)).alias("_first"),
        F.max_by(latest, F.struct(F.col("_ord"), latest)).alias("_last"),
    )
    return out.select(*_cols(key), "_first.*", "_last.*").select(*incoming.columns)


def insert_missing(target: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                   compare: Sequence[str] | None = None, null_safe: bool = True) -> DataFrame:
    """Add distinct incoming rows with a non-NULL key that equal no target row.

    Rows compare on ``compare`` (default: every column).  With ``null_safe``
    NULL equals NULL, so a rerun adds nothing; without it a row holding a NULL
    never equals anything and is inserted again on every load.
    """
    compare = list(compare or incoming.columns)
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(f"`{k}`").isNotNull()
    fresh = incoming.where(has_key).distinct()
    if target is None:
        return fresh
    t = target.select(*[F.col(f"`{c}`").alias(f"_t_{c}") for c in compare])
    cond = None
    for c in compare:
        left, right = fresh[f"`{c}`"], t[f"`_t_{c}`"]
        term = left.eqNullSafe(right) if null_safe else (left == right)
        cond = term if cond is None else cond & term
    new = fresh.join(t, cond, "left_anti")
    return target.unionByName(new.select(*target.columns))


def upsert_last_write(target: DataFrame | None, incoming: DataFrame, key: Sequence[str],
                      order: Sequence[str]) -> DataFrame:
    """The last row written for a key replaces earlier ones."""
    values = [c for c in incoming.columns if c not in key]
    inc = incoming.select(*_cols(key), *_cols(values), _order_struct(order, rank=1).alias("_ord"))
    frames = inc
    if target is not None:
        tgt = target.select(*_cols(key), *_cols(values),
                            _null_order_struct(order, incoming, rank=0).alias("_ord"))
        frames = tgt.unionByName(inc)
    row = F.struct(*_cols(values))
    out = frames.groupBy(*_cols(key)).agg(F.max_by(row, F.struct(F.col("_ord"), row)).alias("_row"))
    return out.select(*_cols(key), "_row.*")


def write_clustered(df: DataFrame, table: str, dist_key: Sequence[str], sort_key: Sequence[str],
                    buckets: int | None = None, path: str | None = None) -> str:
    """Store a table bucketed on ``dist_key`` and sorted on ``sort_key`` per bucket.

    Rows are dealt out by bucket before writing, so a bucket is one file and not
    one for each task.  Without ``buckets`` there are as many as shuffle partitions.

    Joins and aggregations on the bucket key read the table without a shuffle.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = (df.repartition(buckets, *dist_key).write.mode("overwrite").format("parquet")
              .bucketBy(buckets, *dist_key).sortBy(*sort_key))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return table
