"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive k-gram hashes the smallest is kept. Two texts
that share a span of ``window + k - 1`` words therefore keep a common hash from
it, so joining the kept hashes finds every shared span of that length. Each hit
is then extended word by word in both directions, which also removes hits that
are only equal hashes or shorter spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starforge.llm.blocks import ALNUM, LOWER, Block, hash_runs, hash_spans, map_blocks, settle, spans
from starforge.llm.filters import key_filter, may_hold

_SEED = pa.struct([("gram", pa.int64()), ("at", pa.int64()), ("size", pa.int32()),
                   ("before", pa.list_(pa.int64())), ("held", pa.list_(pa.int64())),
                   ("after", pa.list_(pa.int64()))])
_SEED_SQL = ("seeds array<struct<gram:bigint,at:bigint,size:int,before:array<bigint>,"
             "held:array<bigint>,after:array<bigint>>>")


def _winnow(grams: np.ndarray, doc: np.ndarray, window: int, span: int) -> np.ndarray:
    """Places of the smallest hash in every window inside one document, the last on ties."""
    n = len(doc) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    least, at = grams[:n].copy(), np.arange(n)
    for i in range(1, window):
        lower = grams[i:n + i] <= least
        np.copyto(least, grams[i:n + i], where=lower)
        at[lower] = np.flatnonzero(lower) + i
    at = at[doc[:n] == doc[span - 1:]]
    return at[np.diff(at, prepend=-1) != 0]


def _fingerprinted(df: DataFrame, span: int, k: int, short: tuple[int, ...] | None,
                   marks: np.ndarray | None) -> DataFrame:
    """Columns ``id``, ``n_words`` and ``seeds`` for each row of ``df`` (``id`` and ``text``).

    A seed is a k-gram with the words around it. ``short`` are the lengths below
    ``span`` to look for as well, each as one gram at every place; None stands
    for the text's own length. Only hashes that ``marks`` may hold are returned.
    """
    shared = None if marks is None else df.sparkSession.sparkContext.broadcast(marks)

    def marked(grams: np.ndarray, at: np.ndarray) -> list[int]:
        return (at if shared is None else at[may_hold(shared.value, grams[at])]).tolist()

    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            data = LOWER[block.data]
            starts, ends = spans(ALNUM[data], block.bounds)
            words = hash_spans(data, starts, ends)
            signed = words.view(np.int64)
            bounds = np.searchsorted(starts, block.bounds)
            counts = np.diff(bounds)
            doc = np.repeat(np.arange(block.n), counts)
            seeds: list[list[dict]] = [[] for _ in range(block.n)]

            def add(grams: np.ndarray, at: np.ndarray, size: int, reach: int) -> None:
                for i in marked(grams, at):
                    first, last = bounds[doc[i]], bounds[doc[i] + 1]
                    seeds[doc[i]].append({
                        "gram": grams[i].astype(np.int64), "at": i - first, "size": size,
                        "before": signed[max(first, i - reach):i][::-1], "held": signed[i:i + size],
                        "after": signed[i + size:min(last, i + size + reach)]})

            grams = hash_runs(words, k)
            add(grams, _winnow(grams, doc, span - k + 1, span), k, span - k)
            for size in short if short is not None else range(1, span):
                grams = hash_runs(words, size)
                inside = np.flatnonzero(doc[:len(grams)] == doc[size - 1:])
                add(grams, inside if short is not None else inside[counts[doc[inside]] == size], size, 0)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("id"), pa.array(counts), pa.array(seeds, pa.list_(_SEED))],
                ["id", "n_words", "seeds"])

    return map_blocks(df, work, f"id {df.schema['id'].dataType.simpleString()}, n_words long, {_SEED_SQL}")


def _alike(a: str, b: str) -> F.Column:
    """How many leading values two arrays have in common."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b)))


def find_contamination(docs: DataFrame, items: DataFrame, span: int = 10, k: int = 5) -> DataFrame:
    """Mark the words of ``docs`` that lie in a passage of ``items``.

    A passage is ``span`` consecutive words of an item, or the whole item if it
    has fewer. Words are runs of letters, digits and non-ASCII characters with
    A-Z in lower case; a null text has none. ``docs`` has ``doc_id`` and
    ``text``, ``items`` has ``item_id`` and ``text``. Returns a row per document
    row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any passage),
    ``n_items``, ``items`` (ids with a passage in the document, as sorted
    strings) and ``contaminated``. Rows that repeat a ``doc_id`` or have none are
    documents of their own. Items with a null id still mark
    words; empty items mark none.
    """
    docs = docs.select(F.col("doc_id").alias("id"), "text")
    items = items.select(F.col("item_id").cast("string").alias("id"), "text")
    item_seeds = settle(_fingerprinted(items, span, k, None, None)
                        .select("id", F.inline("seeds")))
    # Equal surroundings give equal hits: one row for all items that share a passage.
    passages = item_seeds.groupBy("gram", "size", "before", "held", "after").agg(
        F.collect_set("id").alias("ids"))
    short = tuple(r[0] for r in item_seeds.where(F.size("before") + F.size("after") == 0)
                  .select("size").distinct().orderBy("size").collect())
    marks = key_filter(item_seeds.select("gram"), "gram")
    # Numbered as they are stored, so every later step sees the same numbers.
    found = settle(_fingerprinted(docs, span, k, short, marks).withColumnRenamed("id", "doc_id")
                   .withColumn("id", F.monotonically_increasing_id()))

    d, p = found.select("id", F.inline("seeds")).alias("d"), passages.alias("p")
    left, right = _alike("d.before", "p.before"), _alike("d.after", "p.after")
    hits = (d.join(p, (F.col("d.gram") == F.col("p.gram")) & (F.col("d.size") == F.col("p.size"))
                   & (F.col("d.held") == F.col("p.held")))
            .select("d.id", (F.col("d.at") - left).alias("start"),
                    (F.col("d.at") + F.col("d.size") + right).alias("end"), "p.ids", "d.size",
                    (F.size("p.before") + F.size("p.after") == 0).alias("whole"))
            .where(F.col("whole") | (F.col("end") - F.col("start") >= span)))
    hits = settle(hits.select("id", "start", "end", "ids"))

    order = Window.partitionBy("id").orderBy("start", "end")
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = (hits.select("id", "start", "end").distinct()
             .select("id", F.greatest(F.lit(0), F.col("end") - F.greatest("start", reached)).alias("new"))
             .groupBy("id").agg(F.sum("new").alias("n_hit")))
    named = (hits.select("id", F.explode("ids").alias("item")).distinct()
             .groupBy("id").agg(F.array_sort(F.collect_list("item")).alias("items")))
    return (found.join(words, "id", "left").join(named, "id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))
