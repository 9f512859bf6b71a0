"""Ranked search for the best documents of each query, by the Best Position Algorithm.

Documents are dealt to tasks in parts of bounded size. A part has a list for each
query term, its documents in order of the term's impact on their score. For a
query, its lists are read side by side from the top. A document met in one list is
looked up in the others directly, and its places there count as seen. In every
list the best position is the last one before which all places are seen. No
document that is still unseen can score more than the impacts that follow the best
positions, so reading stops as soon as their sum lies below the score of the last
document to return.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import ALNUM, LOWER, Block, hash_spans, map_blocks, send_package, settle, spans

_NO_ID = np.iinfo(np.int64).max


def _hashed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block as hashes, and the bounds of its documents among them."""
    data = LOWER[block.data]
    starts, ends = spans(ALNUM[data], block.bounds)
    return hash_spans(data, starts, ends).view(np.int64), np.searchsorted(starts, block.bounds)


def _query_terms(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        words, bounds = _hashed_words(block)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("item_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words))],
            ["item_id", "terms"])


def _count_terms(blocks: Iterator[Block], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Words of each document and how often each of the sorted ``terms`` occurs in it."""
    for block in blocks:
        words, bounds = _hashed_words(block)
        place = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        held = np.flatnonzero(terms[place] == words)
        doc = np.repeat(np.arange(block.n), np.diff(bounds))
        pairs, times = np.unique(doc[held] * len(terms) + place[held], return_counts=True)
        offsets = pa.array(np.searchsorted(pairs, np.arange(block.n + 1) * len(terms)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(np.diff(bounds)),
             pa.ListArray.from_arrays(offsets, pa.array((pairs % len(terms)).astype(np.int32))),
             pa.ListArray.from_arrays(offsets, pa.array(times))], ["doc_id", "n", "terms", "times"])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class ImpactLists:
    """Documents by term in order of impact, with direct access by document."""

    def __init__(self, bounds: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        """Document ``i`` has the ``terms`` from ``bounds[i]`` to ``bounds[i + 1]``, each with its impact."""
        self.bounds, self.terms, self.impacts = bounds, terms, impacts
        order = np.lexsort((-impacts, terms))
        self.docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]
        self.falling = impacts[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.start = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.wanted = np.zeros(n_terms, bool)
        self.met = np.zeros(len(bounds) - 1, bool)
        self.seen = np.zeros(len(order) + 1, bool)

    def best(self, query: np.ndarray, k: int, ids: np.ndarray, scores: np.ndarray,
             names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of these documents and of those found before (``ids`` and ``scores``).

        ``names`` has the id of each document; of equal scores the smaller id is better.
        """
        best, ends = self.start[query].copy(), self.start[query + 1]
        read, depth, met, seen = best.copy(), 8, [], []
        self.wanted[query] = True
        while (read < ends).any():
            taken = np.minimum(depth, ends - read)
            docs = np.unique(self.docs[_ranges(read, taken)])
            docs = docs[~self.met[docs]]
            read, depth = read + taken, depth * 2
            if len(docs):
                self.met[docs] = True
                sizes = self.bounds[docs + 1] - self.bounds[docs]
                held = _ranges(self.bounds[docs], sizes)
                mine = self.wanted[self.terms[held]]
                total = np.r_[0, np.cumsum(np.where(mine, self.impacts[held], 0))]
                last = np.cumsum(sizes)
                score, places = total[last] - total[last - sizes], self.place[held[mine]]
                self.seen[places] = True
                met.append(docs)
                seen.append(places)
                good = score > 0
                ids, scores = np.r_[ids, names[docs[good]]], np.r_[scores, score[good]]
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            for i, (at, end) in enumerate(zip(best, ends, strict=True)):
                if at < end:
                    gap = int(np.argmin(self.seen[at:end]))
                    best[i] = at + gap if not self.seen[at + gap] else end
            open_lists = best < ends
            if len(scores) == k and self.falling[best[open_lists]].sum() < scores[-1]:
                break
        self.wanted[query] = False
        for docs, places in zip(met, seen, strict=True):
            self.met[docs] = self.seen[places] = False
        return ids, scores


def _parts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches together until they have ``size`` values in ``terms``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch.column("terms").flatten())
        if n >= size:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _numbers(column: pa.ChunkedArray, missing: int = 0) -> np.ndarray:
    return column.combine_chunks().fill_null(missing).to_numpy()


def _search(docs: DataFrame, queries: pa.Table, k: int, part: int) -> DataFrame:
    """The best documents of the queries, ``item`` by place in ``queries``, in any order."""
    session = docs.sparkSession
    lists = queries.column("terms").combine_chunks()
    terms, numbers = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    wanted = session.sparkContext.broadcast(terms)
    counted = settle(map_blocks(docs, lambda b: _count_terms(b, wanted.value),
                                "doc_id long, n long, terms array<int>, times array<long>"))
    n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(terms), np.int64)
    for term, df in zip(*(holding.column(c).to_pylist() for c in ("term", "count")), strict=True):
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    each = np.split(numbers, lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
    known = session.sparkContext.broadcast((weights, each))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, each = known.value
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(each)
        for rows in _parts(batches, part):
            names, n = _numbers(rows.column("doc_id"), _NO_ID), _numbers(rows.column("n"))
            held, times = (rows.column(c).combine_chunks() for c in ("terms", "times"))
            bounds = held.offsets.to_numpy().astype(np.int64) - held.offsets[0].as_py()
            held, times = held.flatten().to_numpy(), times.flatten().to_numpy()
            length = np.repeat(50 + 50 * n * n_docs // max(1, n_words), np.diff(bounds))
            impacts = weights[held] * (10**9 * times // (1000 * times + 20 * length))
            index = ImpactLists(bounds, held, impacts, len(weights))
            found = [index.best(query, k, *before, names) for query, before in zip(each, found, strict=True)]
        sizes = [len(ids) for ids, _ in found]
        ids = np.concatenate([none, *(ids for ids, _ in found)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(each)), sizes)), pa.array(ids, mask=ids == _NO_ID),
             pa.array(np.concatenate([none, *(scores for _, scores in found)]))], ["item", "doc_id", "score"])

    return counted.where("n > 0").mapInArrow(find, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, part: int = 2_000_000,
                   block_terms: int = 2_000_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of letters, digits and non-ASCII characters with A-Z in lower
    case. A document's score sums over the item's different terms

        w * (10**9 * tf // (1000 * tf + 20 * m)),   w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))

    where ``tf`` counts the term in the document, ``df`` the documents that hold it,
    ``N`` the documents with any term, and ``m`` is 50 plus 50 times the document's
    length over the mean length, rounded down.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores above 0;
    equal scores rank by ``doc_id``, a null one last. Rows that repeat a ``doc_id``
    are documents of their own; rows that repeat an ``item_id`` are one item with all
    their terms. Null and empty texts have no terms and are never found or searched for.

    ``part`` bounds the entries of the lists a task holds. The items are searched for
    in blocks of about ``block_terms`` terms, each with a pass over the documents.
    """
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = items.schema["item_id"].dataType.simpleString()
    asked = settle(map_blocks(items.select("item_id", "text"), _query_terms, f"item_id {kind}, terms array<long>")
                   .select("item_id", F.explode("terms").alias("term")).distinct()
                   .groupBy("item_id").agg(F.collect_list("term").alias("terms")))
    n_terms = asked.agg(F.sum(F.size("terms"))).first()[0]
    if not n_terms:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).limit(0)
    blocks, found = math.ceil(n_terms / block_terms), []
    for i in range(blocks):
        queries = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        if queries.num_rows:
            names = docs.sparkSession.createDataFrame(
                pa.table({"item": np.arange(queries.num_rows), "item_id": queries.column("item_id")}))
            found.append(_search(docs, queries, k, part).join(F.broadcast(names), "item").drop("item"))
    best = functools.reduce(DataFrame.union, found)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Tasks send up to k rows for an item each; a first round in groups keeps the last one small.
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(256))], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")
