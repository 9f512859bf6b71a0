"""Exact duplicates among texts, found by exchanging compressed fingerprints.

1. Each partition sends the sorted fingerprints of its texts, Golomb-coded, to
   the owners of the fingerprint ranges.
2. An owner finds the fingerprints that came more than once. They are marked in
   a bitmap that all partitions receive.
3. Only texts whose fingerprint is marked are shuffled, and grouped by their
   bytes, so a clash of fingerprints never joins different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import Block, map_blocks, send_package, settle
from starforge.llm.filters import golomb_decode, golomb_encode, key_filter, may_hold

#: Characters that do not count when texts are compared.
IGNORED = b" \t\n\x0b\x0c\r"

#: Bits of a fingerprint. Fewer make the messages smaller and more texts suspect.
FINGERPRINT_BITS = 48


def _fingerprints(digests: list[bytes]) -> np.ndarray:
    head = np.frombuffer(b"".join(d[:8] for d in digests), ">u8")
    return (head >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)


def _digest_texts(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        digests = [hashlib.sha256(block.text(i).translate(None, IGNORED)).digest() for i in range(block.n)]
        points = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
        yield pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(digests, pa.binary()),
             pa.array(points[block.bounds[1:]] - points[block.bounds[:-1]])],
            ["doc_id", "digest", "n_chars"])


def _repeated_fingerprints(digests: DataFrame, per_owner: int) -> DataFrame:
    """The fingerprints that more than one row of ``digests`` has."""
    owner_bits = max(5, int(np.ceil(np.log2(max(1, digests.count() / per_owner)))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_fingerprints(b.column("digest").to_pylist()) for b in batches if b.num_rows]
        if not held:
            return
        values, times = np.unique(np.concatenate(held), return_counts=True)
        values = np.repeat(values, np.minimum(times, 2))      # twice is enough to be a copy
        owners = values >> (FINGERPRINT_BITS - owner_bits)
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners[starts]), pa.array([TaskContext.get().partitionId()] * len(starts), pa.int64()),
             pa.array([golomb_encode(x) for x in np.split(values, starts[1:])], pa.binary())],
            ["owner", "sender", "code"])

    def compare(messages: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([golomb_decode(c) for c in messages["code"]]))
        return pd.DataFrame({"fingerprint": np.unique(values[1:][values[1:] == values[:-1]])})

    send_package(digests.sparkSession)
    sent = digests.select("digest").mapInArrow(send, "owner long, sender long, code binary")
    return sent.groupBy("owner").applyInPandas(compare, "fingerprint long")


def exact_copies(docs: DataFrame, per_owner: int = 1_000_000) -> DataFrame:
    """Group equal texts of ``docs`` (``doc_id`` and ``text``) and choose one of each.

    Texts are equal if they are identical without white space; a null text is
    an empty one. The text with the most characters stays, of those the one
    with the smallest ``doc_id``. Returns a row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. Rows that repeat
    a ``doc_id`` and its text count as copies, and stay or go together. A null
    ``doc_id`` stays only where its group has no other.
    """
    docs = docs.select("doc_id", "text")
    digests = settle(map_blocks(docs, _digest_texts, "doc_id long, digest binary, n_chars long"))
    repeated = settle(_repeated_fingerprints(digests, per_owner))
    marks = docs.sparkSession.sparkContext.broadcast(key_filter(repeated, "fingerprint"))

    def suspects(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            found = next(_digest_texts(iter([block])))
            at = np.flatnonzero(may_hold(marks.value, _fingerprints(found.column("digest").to_pylist())))
            if len(at):
                texts = [block.text(i).translate(None, IGNORED) for i in at]
                taken = found.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "digest", "n_chars", "content"])

    groups = (map_blocks(docs, suspects, "doc_id long, digest binary, n_chars long, content binary")
              .groupBy("digest", "content")
              .agg(F.max_by("doc_id", F.struct("n_chars", -F.col("doc_id"))).alias("keep_id"),
                   F.count("*").alias("group_size"))
              .where("group_size > 1").drop("content"))
    return (digests.join(groups, "digest", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    F.coalesce(F.col("keep_id") == F.col("doc_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
