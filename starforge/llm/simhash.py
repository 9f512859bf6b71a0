"""Near copies among texts whose 64-bit SimHash fingerprints differ in few bits.

Two fingerprints that differ in at most two bits have at least six of their
eight bytes in common, each at its own position. An inverted index lists the
fingerprints by the bytes they have at some positions. Within a list the shared
positional bytes of each pair are counted, pairs with fewer than six are dropped,
and the others are verified bit by bit.

One byte alone would list every 256th fingerprint, so a list names the bytes at
four positions. Six choices of four positions are enough: of four pairs of
positions, two differing bytes touch two at most. Lists that are still long, as a
group of very many near copies makes them, are dealt out again by six positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import LOWER, Block, map_blocks, pieces, send_package, settle, whole_runs
from starforge.llm.components import connected_components

#: Words of a shingle. A shorter text is one shingle.
SHINGLE = 3

#: Bits in which two linked fingerprints may differ, and the bytes they then share at least.
BITS = 2
SHARED = 8 - BITS

_SIX = list(combinations(range(8), SHARED))
_FOUR = [a + b for a, b in combinations([(0, 1), (2, 3), (4, 5), (6, 7)], 2)]

#: All ways to change one or two of the 16 bits that six known bytes leave open.
_CHANGES = np.array([m for m in range(1, 1 << 16) if m.bit_count() <= BITS])


def fingerprint(text: bytes) -> int:
    """The SimHash of a lower-cased text: a bit is set if it is set in over half of the shingle hashes."""
    ones, n, before = np.zeros(64, np.int64), 0, []
    for part in pieces(text):
        words = before + part.split()
        if len(words) >= SHINGLE:
            runs = zip(*(words[i:] for i in range(SHINGLE)), strict=False)
            hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
            ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
            n += len(hashes)
        before = words[1 - SHINGLE:]
    if not n and before:
        return int.from_bytes(xxhash.xxh64_digest(b" ".join(before), 42), "big", signed=True)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        lower = Block(block.rows, LOWER[block.data], block.bounds)
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array([fingerprint(lower.text(i)) for i in range(block.n)], pa.int64())],
            ["doc_id", "print"])


def _list_key(number: int, positions: tuple[int, ...]) -> F.Column:
    """The list of a fingerprint for these positions: the number of the choice, then the bytes."""
    key = F.lit(number).cast("long")
    for i in positions:
        key = F.shiftleft(key, 8).bitwiseOR(F.shiftright("print", 8 * i).bitwiseAND(F.lit(255)))
    return key


def _close(prints: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few bits."""
    differs = prints[a] ^ prints[b]
    close = (differs.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= SHARED
    close[close] = np.bitwise_count(differs[close].view(np.uint64)) <= BITS
    return close


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the pairs ``a``, ``b`` lead to."""
    root = np.arange(n)
    while len(a):
        least, after = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return root


def _linked(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with the first one that links lead to inside a list."""
    for rows in whole_runs(batches, "list"):
        lists, prints = rows.column("list").to_numpy(), rows.column("print").to_numpy()
        starts = np.flatnonzero(np.diff(lists, prepend=lists[0] - 1))
        sizes = np.diff(starts, append=len(lists))
        first, second = [], []
        at = np.flatnonzero(np.repeat(sizes <= limit, sizes))
        for step in range(1, limit):
            at = at[at + step < len(lists)]
            at = at[lists[at] == lists[at + step]]
            if not len(at):
                break
            close = at[_close(prints, at, at + step)]
            first.append(close)
            second.append(close + step)
        for start, size in zip(starts[sizes > limit], sizes[sizes > limit], strict=True):
            own = prints[start:start + size]
            bytes_of = own.view(np.uint8).reshape(-1, 8)
            free = np.argsort((bytes_of == bytes_of[0]).all(axis=0), kind="stable")[:2]
            value = bytes_of[:, free[0]].astype(np.int64) << 8 | bytes_of[:, free[1]]
            place = np.full(1 << 16, -1)
            place[value] = np.arange(size)
            for change in _CHANGES:
                other = place[value ^ change]
                found = np.flatnonzero(other > np.arange(size))
                first.append(start + found)
                second.append(start + other[found])
        if not first:
            continue
        root = _roots(len(lists), np.concatenate(first), np.concatenate(second))
        some = np.flatnonzero(root != np.arange(len(lists)))
        yield pa.RecordBatch.from_arrays([pa.array(prints[some]), pa.array(prints[root[some]])], ["print", "root"])


def similar_fingerprints(docs: DataFrame, limit: int = 256) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id`` and ``text``) by linked fingerprints.

    The fingerprint sums the hashes (XXH64, seed 42) of all three-word shingles,
    repeats included; words end at ASCII white space and A-Z count as lower case.
    Two texts are linked if their fingerprints differ in at most two bits; no link
    is missed. Texts without a word, null ones included, have the fingerprint zero
    and are linked like any other.

    Returns a row per input row: ``doc_id``, ``fingerprint`` as 16 hexadecimal
    digits and ``component_id``, the smallest ``doc_id`` that links lead to. Rows
    with a null ``doc_id`` take part and never name a component, unless it has no
    other row: then ``component_id`` is null. Equal fingerprints are compared once,
    however many texts have them; ``limit`` is the size above which a list is split.
    """
    rows = settle(map_blocks(docs.select("doc_id", "text"), _fingerprints, "doc_id long, print long"))
    prints = settle(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))

    entries = prints.select("print", F.explode(F.array(*[_list_key(i, at) for i, at in enumerate(_FOUR)])).alias("list"))
    sizes = entries.groupBy("list").agg(F.count("*").alias("n")).where("n > 1")
    shared = settle(entries.join(sizes, "list"))
    choices = F.array(*[F.array(*[_list_key(i, six) for i, six in enumerate(_SIX) if set(four) <= set(six)])
                        for four in _FOUR])
    longer = (shared.where(F.col("n") > limit)
              .select("print", F.explode(F.get(choices, F.shiftright("list", 32).cast("int"))).alias("list")).distinct())
    lists = shared.where(F.col("n") <= limit).select("print", "list").union(
        longer.select("print", F.col("list").bitwiseXOR(F.lit(-1))))         # apart from the lists of four positions
    send_package(docs.sparkSession)
    links = (lists.repartition("list").sortWithinPartitions("list")
             .mapInArrow(lambda b: _linked(b, limit), "print long, root long"))

    found = (connected_components(links, "print", "root").withColumnRenamed("node", "print").join(prints, "print"))
    named = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = found.join(named, "component").select("print", "component_id")
    known = settle(prints.join(linked, "print", "left")
                   .select("print", F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
