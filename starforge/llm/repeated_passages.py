"""Removal of passages that repeat across documents, by hashing runs of words.

A passage repeats if all its words occur elsewhere in the same order. Hashing every
window of ``min_words`` words would show this, but gives a row per word. So windows
are put together first: each has an *anchor*, the half as long run of words inside it
whose hash is smallest, and the windows of a document that follow each other and have
the same anchor are one *stretch*. Equal windows have equal anchors wherever they are.

Most anchors occur once. A first pass over the texts finds those that recur; the second
one returns only stretches with such an anchor. Stretches of equal words are copies.
Different ones with the same anchor share some of their windows at most: only there, and
only for the earliest of equal stretches, does a third pass return single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import ALNUM, LOWER, NOT_SPACE, Block, hash_spans, map_blocks, settle, spans
from starforge.llm.filters import key_filter, may_hold

_PLACE = "doc_id long, text_id long, start long"


@dataclass
class _Stretches:
    """The stretches of a block: document, first window there and in the block, number of windows, hashes."""

    words: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    window: np.ndarray
    n: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    again: np.ndarray       # whether the anchor is there more than once, so that windows may be equal


def _stretches(block: Block, min_words: int) -> _Stretches:
    data = LOWER[block.data]
    starts, ends = spans(ALNUM[data], block.bounds)
    words = hash_spans(data, starts, ends)
    doc = np.searchsorted(block.bounds, starts, "right") - 1
    size = max(1, min_words // 2)
    at = np.arange(max(0, len(words) - size + 1))
    runs = hash_spans(words, at, at + size)
    width, wanted = 1, min_words - size + 1
    while width < wanted:                                   # the smallest of ever more runs
        step = min(width, wanted - width)
        at = np.where(runs[at[step:]] < runs[at[:-step]], at[step:], at[:-step])
        width += step
    window = np.flatnonzero(doc[:len(at)] == doc[min_words - 1:])
    at, of = at[window], doc[window]
    anchor = runs[at]
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    last = np.append(first, len(window))[1:] - 1
    return _Stretches(words, of[first], window[first] - np.searchsorted(doc, of[first]), window[first], last - first + 1,
                      anchor[first], hash_spans(words, window[first], window[last] + min_words), at[first] != at[last])


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``n`` consecutive numbers from each of ``first`` on."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _ids(block: Block, name: str, doc: np.ndarray) -> np.ndarray:
    return block.rows.column(name).to_numpy()[doc]


def _without(text: str, removed: list[tuple[int, int]]) -> str:
    """``text`` without the spans, each with the space or line break after it."""
    kept, at = [], 0
    for start, end in removed:
        kept.append(text[at:start])
        at = end + text.startswith(("\n", " "), end)
    return "".join(kept) + text[at:]


def _earliest_here(words: np.ndarray, doc: np.ndarray, windows: np.ndarray, min_words: int) -> np.ndarray:
    """For each of ``windows``, the first one of its document with the same words."""
    every = np.flatnonzero(np.isin(doc[:len(doc) - min_words + 1], doc[windows]))
    hashes = hash_spans(words, every, every + min_words)
    order = np.lexsort((every, hashes, doc[every]))
    new = np.ones(len(every), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[every][order][1:] != doc[every][order][:-1])
    first = np.empty_like(every)
    first[order] = every[order[np.maximum.accumulate(np.where(new, np.arange(len(every)), 0))]]
    return first[np.searchsorted(every, windows)]


def _repeated_words(block: Block, doc: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a block go, and the document that keeps each."""
    found = block.rows.column("found")
    rows, n_rows = found.flatten(), found.value_lengths().fill_null(0).to_numpy()
    start, n, first_id, earlier = rows.flatten()
    window = np.searchsorted(doc, np.repeat(np.arange(block.n), n_rows)) + start.to_numpy()
    copied = first_id.is_valid().to_numpy(zero_copy_only=False)
    repeated, source = np.zeros(len(doc), bool), np.zeros(len(doc), np.int64)
    single, single_id = earlier.flatten().flatten()
    for at, ids in (
            (_ranges(window[copied], n.to_numpy()[copied]),
             np.repeat(first_id.drop_null().to_numpy(), n.to_numpy()[copied])),
            (np.repeat(window, earlier.value_lengths().fill_null(0).to_numpy()) + single.to_numpy(), single_id.to_numpy())):
        repeated[at], source[at] = True, ids
    at = np.flatnonzero(repeated)
    begin, here = at.copy(), source[at] == block.rows.column("doc_id").fill_null(0).to_numpy()[doc[at]]
    if here.any():
        begin[here] = np.maximum(at[here], _earliest_here(words, doc, at[here], min_words) + min_words)
    size = len(doc) + 1
    gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(at + min_words, minlength=size))[:-1] > 0
    return gone, source[np.maximum.accumulate(np.where(repeated, np.arange(len(doc)), 0))]


def _cut(blocks: Iterator[Block], min_words: int) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated words; marks next to a word go with it."""
    for block in blocks:
        data = LOWER[block.data]
        starts, ends = spans(ALNUM[data], block.bounds)
        doc = np.searchsorted(block.bounds, starts, "right") - 1
        gone, source = _repeated_words(block, doc, hash_spans(data, starts, ends), min_words)
        joined = gone[1:] & gone[:-1] & (doc[1:] == doc[:-1]) & (source[1:] == source[:-1])
        first, last = np.flatnonzero(gone & ~np.append(False, joined)[:len(gone)]), np.flatnonzero(
            gone & ~np.append(joined, False)[:len(gone)])
        of = doc[first]

        stops = np.append(np.flatnonzero(ALNUM[data] | ~NOT_SPACE[data]), len(data))
        solid = np.append(np.flatnonzero(NOT_SPACE[data]), len(data))

        def reach(word: np.ndarray) -> np.ndarray:
            return np.minimum(stops[np.searchsorted(stops, ends[word])], block.bounds[doc[word] + 1])

        begin = np.maximum(reach(first - 1) * (first > 0), block.bounds[of])
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        begin = points[solid[np.searchsorted(solid, begin)]] - points[block.bounds[of]]
        end = points[reach(last)] - points[block.bounds[of]]

        bounds = np.searchsorted(of, np.arange(block.n + 1))
        texts = block.rows.column("text").to_pylist()
        for i in np.unique(of):
            here = slice(bounds[i], bounds[i + 1])
            texts[i] = _without(texts[i], list(zip(begin[here].tolist(), end[here].tolist(), strict=True)))
        removed = pa.StructArray.from_arrays([pa.array(begin), pa.array(end), pa.array(source[first])],
                                             ["start", "end", "first_id"])
        total = np.append(0, np.cumsum(end - begin))
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(texts, pa.string()),
             pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), removed), pa.array(np.diff(total[bounds]))],
            ["doc_id", "text", "removed", "n_removed"])


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of ``docs`` (``doc_id`` and ``text``) that an earlier document has.

    A passage is at least ``min_words`` words that follow each other, wherever it begins
    and ends. Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case; what stands between them does not count. Of equal passages the earliest stays:
    the one in the document with the smallest id, and there the first. Text that shares
    fewer words in a row stays whole, also if it shares several such pieces.

    Returns a row per input row: ``doc_id``, the remaining ``text`` (null stays
    null), ``removed`` and ``n_removed``, the number of removed characters
    without the white space between passages. ``removed`` lists the parts taken out:
    ``start`` and ``end`` in characters of the original text and ``first_id``, the
    earliest document that has the passage. Rows with a null ``doc_id`` keep their text.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_id"))
    named, context = docs.where("doc_id is not null"), docs.sparkSession.sparkContext

    def anchors(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            x = _stretches(block, min_words)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(x.anchor, 1 + x.again).view(np.int64))], ["anchor"])

    recurring = settle(map_blocks(named, anchors, "anchor long").groupBy("anchor").agg(F.count("*").alias("times"))
                       .where("times > 1").select("anchor"))
    marks = context.broadcast(key_filter(recurring, "anchor"))

    def stretches(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            x = _stretches(block, min_words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_ids(block, "doc_id", x.doc)), pa.array(_ids(block, "text_id", x.doc)), pa.array(x.start),
                 pa.array(x.n), pa.array(x.anchor.view(np.int64)), pa.array(x.content.view(np.int64)), pa.array(x.again)],
                ["doc_id", "text_id", "start", "n", "anchor", "content", "again"],
            ).filter(pa.array(may_hold(marks.value, x.anchor)))

    found = map_blocks(named, stretches, f"{_PLACE}, n long, anchor long, content long, again boolean")
    same, place = ["anchor", "content", "n", "again"], F.struct("doc_id", "text_id", "start")
    different = settle(found.groupBy(*same).agg(F.min(place).alias("first")))
    mixed = different.groupBy("anchor").agg(F.count("*").alias("times"), F.max("again").alias("any")).where("times > 1 or any")
    leading = settle(different.join(mixed, "anchor")
                     .select(F.col("first.text_id").bitwiseXOR(F.col("first.start")).alias("place")))
    places = context.broadcast(key_filter(leading, "place"))

    def windows(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            x = _stretches(block, min_words)
            text_id = _ids(block, "text_id", x.doc)
            asked = np.flatnonzero(may_hold(marks.value, x.anchor) & may_hold(places.value, text_id ^ x.start))
            n, at = x.n[asked], _ranges(x.window[asked], x.n[asked])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(_ids(block, "doc_id", x.doc[asked]), n)), pa.array(np.repeat(text_id[asked], n)),
                 pa.array(np.repeat(x.start[asked], n)), pa.array(_ranges(np.zeros_like(n), n)),
                 pa.array(hash_spans(x.words, at, at + min_words).view(np.int64))],
                ["doc_id", "text_id", "start", "window", "hash"])

    single = map_blocks(named, windows, f"{_PLACE}, window long, hash long")
    own = F.struct("doc_id", "text_id", (F.col("start") + F.col("window")).alias("at"))
    earlier = (single.join(single.groupBy("hash").agg(F.min(own).alias("held")), "hash").where(own != F.col("held"))
               .groupBy(place.alias("first"))
               .agg(F.collect_list(F.struct("window", F.col("held.doc_id").alias("first_id"))).alias("earlier")))
    repeated = (found.join(different.join(earlier, "first", "left"), same)
                .withColumn("first_id", F.when(place != F.col("first"), F.col("first.doc_id")))
                .where("first_id is not null or earlier is not null")
                .groupBy("doc_id", "text_id")
                .agg(F.collect_list(F.struct("start", "n", "first_id", "earlier")).alias("found")))
    return map_blocks(docs.join(repeated, ["doc_id", "text_id"], "left"), lambda blocks: _cut(blocks, min_words),
                      "doc_id long, text string, removed array<struct<start:bigint,end:bigint,first_id:bigint>>, "
                      "n_removed long")
