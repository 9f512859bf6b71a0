"""Near copies among texts: a chosen-path join on the Jaccard similarity of shingles.

A text is its set of five-word shingles, and a sketch of it is a row of minhash
values. Starting from a few roots, texts are split again and again: a node of
the tree samples places of the sketch, and texts with the same value there go
to the same child. Similar texts stay together with a high probability, others
part, also where very many texts have some passage in common. Small buckets are
compared by brute force. Several roots repeat the whole until the recall is high.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import (ALNUM, LOWER, Block, hash_runs, hash_spans, map_blocks, mix, runs_of,
                                  send_package, settle, spans)
from starforge.llm.components import connected_components
from starforge.llm.filters import key_filter, may_hold

#: Words of a shingle. A shorter text is one shingle.
SHINGLE = 5

#: Minhash values of a sketch.
PLACES = 64

_FACTORS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes and their documents, then the hash and number of each document's words."""
    data = LOWER[block.data]
    starts, ends = spans(ALNUM[data], block.bounds)
    words = hash_spans(data, starts, ends)
    bounds = np.searchsorted(starts, block.bounds)
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(block.n), counts)
    keys = hash_spans(words, bounds[:-1], bounds[1:])
    grams = hash_runs(words, SHINGLE)
    inside = np.flatnonzero(doc[:len(grams)] == doc[SHINGLE - 1:])
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    grams, doc = np.concatenate([grams[inside], keys[few]]), np.concatenate([doc[inside], few])
    if len(few):
        order = np.argsort(doc, kind="stable")
        grams, doc = grams[order], doc[order]
    return grams, doc, keys, counts


def _sketched(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        grams, doc, keys, counts = _shingles(block)
        sketches = np.zeros((block.n, PLACES), np.int32)
        if len(grams):
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            for i, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(grams * factor, first)
                sketches[doc[first], i] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
        flat = pa.ListArray.from_arrays(np.arange(0, block.n * PLACES + 1, PLACES, dtype=np.int32),
                                        pa.array(sketches.ravel()))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(keys.view(np.int64)), pa.array(counts), flat],
            ["doc_id", "key", "n_words", "sketch"])


def _leaves(texts: DataFrame, roots: int, splits: int, limit: int, depth: int) -> DataFrame:
    """Buckets of at least two texts, ``path`` and ``n``, for each ``key``.

    A bucket is split further while it has more than ``limit`` texts and
    splitting makes it clearly smaller; what then stays large are texts that
    resemble each other.
    """
    def child(path: F.Column, place: F.Column) -> F.Column:
        return F.xxhash64(path, place, F.get("sketch", place))

    def sampled(path: F.Column) -> list[F.Column]:
        start = F.pmod(F.xxhash64(path), F.lit(PLACES)).cast("int")
        return [(start + i * (PLACES // splits)) % PLACES for i in range(splits)]

    # The roots sample places of their own, so that their splits are independent.
    first = [child(F.lit(r), F.lit(r * splits + i)) for r in range(roots) for i in range(splits)]
    split = texts.select("key", F.lit(None).cast("long").alias("above"), F.explode(F.array(*first)).alias("path"))
    found = []
    for level in range(depth):
        sizes = split.groupBy("path").agg(F.count("*").alias("n")).where("n > 1")
        split = settle(split.join(sizes, "path"))
        done = (F.col("n") <= limit) | F.coalesce(F.col("n") > 0.7 * F.col("above"), F.lit(False))
        if level == depth - 1:
            done = F.lit(True)
        found.append(split.where(done).select("key", "path", "n"))
        rest = split.where(~done)
        if rest.isEmpty():
            break
        split = (rest.join(texts.select("key", "sketch"), "key")
                 .select("key", F.col("n").alias("above"), F.explode(F.array(*[child(F.col("path"), at) for at in sampled(F.col("path"))]))
                         .alias("path")))
    return functools.reduce(DataFrame.union, found)


def _first_met(rows: pa.Table) -> np.ndarray:
    """Pairs of a cell that belong to it: no earlier leaf holds both, no other cell compares them."""
    n, path = len(rows), rows.column("path")[0].as_py()
    part = rows.column("part").to_numpy()
    pairs = ~np.eye(n, dtype=bool)
    if rows.column("across")[0].as_py():
        pairs &= part[:, None] != part
    leaves = rows.column("leaves").combine_chunks()
    of = np.repeat(np.arange(n), np.diff(leaves.offsets.to_numpy()))
    paths = leaves.flatten().to_numpy()
    earlier = paths < path
    order = np.argsort(paths[earlier], kind="stable")
    of, paths = of[earlier][order], paths[earlier][order]
    for group in np.split(of, np.flatnonzero(np.diff(paths)) + 1):
        if len(group) > 1:
            pairs[np.ix_(group, group)] = False
    return pairs


def _likely(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The rows of each cell that have a partner with at least ``least`` equal minhash values."""
    for rows in runs_of(batches, "cell"):
        if len(rows) < 2:
            continue
        pairs = _first_met(rows)
        if not pairs.any():
            continue
        sketch = rows.column("sketch").combine_chunks().flatten().to_numpy().reshape(len(rows), PLACES)
        for i in range(0, len(rows), 32):
            pairs[i:i + 32] &= (sketch[i:i + 32, None] == sketch).sum(axis=2) >= least
        some = pairs.any(axis=1) | pairs.any(axis=0)
        if some.any():
            yield from rows.filter(pa.array(some)).drop_columns(["sketch"]).combine_chunks().to_batches()


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of the texts in each cell by their whole shingle sets."""
    for rows in runs_of(batches, "cell"):
        n = len(rows)
        sets = rows.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        _, shingle, seen = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
        of, kept = np.repeat(np.arange(n), sizes), seen[shingle] > 1
        rank = np.cumsum(seen > 1) - 1
        of, shingle = of[kept], rank[shingle[kept]]
        common = np.zeros((n, n), np.float32)
        order = np.argsort(shingle, kind="stable")
        of, shingle = of[order], shingle[order]
        for first in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, 4096):
            a, b = np.searchsorted(shingle, [first, first + 4096])
            held = np.zeros((n, 4096), np.float32)
            held[of[a:b], shingle[a:b] - first] = 1
            common += held @ held.T
        both = sizes[:, None] + sizes
        linked = (common * (1 + similarity) + 1e-3 >= similarity * both) & _first_met(rows)
        key, label = rows.column("key").to_numpy(), np.arange(n)
        while True:
            least = np.minimum(label, np.where(linked, label, n).min(axis=1))
            if (least == label).all():
                break
            label = least[least]
        order = linked.any(axis=1)
        links = linked @ rows.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(key[order]), pa.array(key[label][order]),
                                          pa.array(links[order])], ["key", "root", "links"])


def near_copies(docs: DataFrame, similarity: float = 0.8, roots: int = 4, splits: int = 2,
                limit: int = 128, depth: int = 8) -> DataFrame:
    """Put near copies of ``docs`` (``doc_id`` and ``text``) into classes.

    Two texts are linked if the Jaccard similarity of their shingle sets is at
    least ``similarity``; words are runs of letters, digits and non-ASCII
    characters, with A-Z in lower case. Returns a row per input row: ``doc_id``,
    ``class_id`` (the smallest ``doc_id`` that links lead to) and ``n_links``
    (other rows linked to this one, copies with the same words included).

    With the defaults a pair at exactly 0.8 is missed about once in 10,000
    cases, a closer one more seldom. Texts without a word, null ones included,
    and rows with a null ``doc_id`` have no links; their class is their own id.
    A bucket that splitting cannot reduce is compared in parts, pair by pair.
    """
    docs = docs.select("doc_id", "text")
    send_package(docs.sparkSession)
    rows = settle(map_blocks(docs, _sketched, "doc_id long, key long, n_words long, sketch array<int>"))
    useful = F.col("doc_id").isNotNull() & (F.col("n_words") > 0)
    texts = settle(rows.where(useful).groupBy("key")
                   .agg(F.min_by("sketch", "doc_id").alias("sketch"), F.min("doc_id").alias("first_id"),
                        F.count("*").alias("copies")))

    leaves = settle(_leaves(texts, roots, splits, limit, depth))
    parts = F.ceil(F.col("leaf.n") / (2.0 * limit)).cast("int")
    other = F.col("other")
    cells = (leaves.groupBy("key").agg(F.collect_list(F.struct("path", "n")).alias("held"))
             .join(texts, "key")
             .select("key", "copies", "sketch", F.col("held.path").alias("leaves"), F.explode("held").alias("leaf"))
             .select("*", F.col("leaf.path").alias("path"), parts.alias("parts"),
                     F.pmod(F.xxhash64("key", "leaf.path"), parts).cast("int").alias("part"))
             .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select(F.xxhash64("path", F.least("part", other), F.greatest("part", other)).alias("cell"),
                     "path", "part", (F.col("part") != other).alias("across"), "key", "copies", "leaves", "sketch"))
    kind = "cell long, path long, part int, across boolean, key long, copies long, leaves array<long>"
    # An estimate from the sketch is off by more than a fifth about once in 10,000 cases.
    least = int(PLACES * (similarity - 0.2))
    likely = settle(cells.repartition("cell").sortWithinPartitions("cell")
                    .mapInArrow(lambda b: _likely(b, least), kind))

    wanted = likely.select("key").distinct().join(texts.select("key", "first_id"), "key")
    marks = docs.sparkSession.sparkContext.broadcast(
        key_filter(wanted.select(F.col("key").bitwiseXOR(F.col("first_id")).alias("k")), "k"))

    def whole_sets(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            grams, doc, keys, counts = _shingles(block)
            ids = block.rows.column("doc_id").fill_null(0).to_numpy()
            at = np.flatnonzero(may_hold(marks.value, keys ^ ids.view(np.uint64)) & (counts > 0))
            if len(at):
                first, last = np.searchsorted(doc, at), np.searchsorted(doc, at, "right")
                sets = [np.unique(grams[a:b]).view(np.int64) for a, b in zip(first, last, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[at].view(np.int64)),
                                                  pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    sets = map_blocks(docs, whole_sets, "key long, shingles array<long>").dropDuplicates(["key"])
    found = settle(likely.join(sets, "key").repartition("cell").sortWithinPartitions("cell")
                   .mapInArrow(lambda b: _compared(b, similarity), "key long, root long, links long"))

    classes = (connected_components(found, "key", "root").withColumnRenamed("node", "key")
               .join(texts.select("key", "first_id"), "key"))
    named = classes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = (classes.join(named, "component").select("key", "class_id")
              .join(found.groupBy("key").agg(F.sum("links").alias("links")), "key"))
    known = texts.where("copies > 1").select("key", "first_id", "copies").join(linked, "key", "full").select(
        "key", F.coalesce("class_id", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
    return (rows.select("doc_id", F.when(useful, F.col("key")).alias("key"))
            .join(settle(known), "key", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
