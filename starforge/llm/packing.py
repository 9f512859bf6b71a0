"""Packing tokenised documents into training sequences of several lengths.

A document goes to the tier of the smallest sequence that holds it whole;
longer ones first give whole sequences of the longest tier. Each tier is packed
on its own, gaps that its documents leave are filled from shorter tiers, and
sequences are dealt into steps that all hold the same number of tokens. All of
this happens where the documents are read: no token is shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starforge.llm.blocks import Block, map_blocks

#: How byte-level BPE cuts text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, tier int, step_id long")


class Vocabulary(NamedTuple):
    """Ids of a tokenizer's tokens by their bytes, and of its special tokens by their text."""

    tokens: dict[bytes, int]
    special: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """The tokens of a byte-level BPE file of the ``tokenizers`` library.

    Without a path, ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names. The file writes each byte as a printable
    character: itself, or the next free one from U+0100 on.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        held = json.load(file)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in held.get("added_tokens", [])}
    return Vocabulary({bytes(byte_of[c] for c in token): i
                       for token, i in held["model"]["vocab"].items() if token not in special}, special)


class _Packer:
    """Packs the documents of one partition; keeps only what has no full sequence yet."""

    def __init__(self, tiers: tuple[int, ...], step_tokens: int, partition: int):
        self.tiers = sorted(tiers, reverse=True)
        self.waiting: dict[int, deque] = {t: deque() for t in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.made = dict.fromkeys(self.tiers, 0)
        self.step_tokens, self.first = step_tokens, partition << 36
        self.sequences = 0
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start, longest = 0, self.tiers[0]
        while len(ids) - start >= longest:
            self._write(longest, [(doc, ids, start, start + longest)])
            start += longest
        if start < len(ids):
            self._wait((doc, ids, start, len(ids)))

    def _wait(self, piece: tuple) -> None:
        size = piece[3] - piece[2]
        tier = min(t for t in self.tiers if t >= size)
        self.waiting[tier].append(piece)
        self.tokens[tier] += size

    def pack(self) -> None:
        """Make full sequences of every tier while its documents last."""
        for k, tier in enumerate(self.tiers):
            while self.tokens[tier] >= tier:
                self._write(tier, self._fill(tier, self.tiers[k:]))

    def finish(self) -> None:
        """Pack what is left: full sequences while there can be any, then one with padding."""
        self.pack()
        for tier in self.tiers:
            while sum(self.tokens.values()) >= tier:
                self._write(tier, self._fill(tier, self.tiers))
        if sum(self.tokens.values()):
            self._write(self.tiers[0], self._fill(sum(self.tokens.values()), self.tiers))

    def _fill(self, room: int, tiers: list[int]) -> list[tuple]:
        """Pieces of exactly ``room`` tokens, whole documents first, the last one cut to fit."""
        taken: list[tuple] = []
        for whole in (True, False):
            for tier in tiers:
                queue = self.waiting[tier]
                while room and queue and (not whole or queue[0][3] - queue[0][2] <= room):
                    doc, ids, start, end = queue.popleft()
                    self.tokens[tier] -= end - start
                    cut = min(end, start + room)
                    taken.append((doc, ids, start, cut))
                    room -= cut - start
                    if cut < end:
                        self._wait((doc, ids, cut, end))
        return taken

    def _write(self, tier: int, pieces: list[tuple]) -> None:
        steps = self.made[tier] * tier // self.step_tokens
        step = self.first + steps * len(self.tiers) + self.tiers.index(tier)
        offset = 0
        for doc, ids, start, end in pieces:
            self.rows.append((doc, start, end - start, zlib.crc32(ids[start:end].tobytes()), len(ids),
                              self.first + self.sequences, offset, tier, step))
            offset += end - start
        self.sequences += 1
        self.made[tier] += 1

    def taken_rows(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * 9
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.int32() if n == "tier" else pa.int64() for n in names]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(docs: DataFrame, vocabulary: Vocabulary,
                   tiers: tuple[int, ...] = (1024, 512, 256, 128), step_tokens: int = 1 << 19) -> DataFrame:
    """Pack ``docs`` (``doc_id`` and ``text``) into sequences; one row per piece.

    A document is its token ids and the end id 0; a null text is empty. Where a text holds
    a special token of the vocabulary, it gets that token's id. A piece
    says which ids of which document (``start``, ``length``, of ``doc_tokens``)
    stand where (``sequence_id``, ``offset``); ``ids_crc32`` is the checksum of
    the ids as little-endian 32-bit numbers. Every sequence is full but for the
    last of a partition, which a loader pads to the longest tier. The sequences
    of a ``step_id`` have one length and ``step_tokens`` tokens in all; the last
    step of a tier in a partition can have fewer. Repeated rows are packed again.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        tokens, special = shared.value
        encoding = tiktoken.Encoding("byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens=special)
        packer = _Packer(tiers, step_tokens, TaskContext.get().partitionId())
        for block in blocks:
            for i, doc in enumerate(block.rows.column("doc_id").to_pylist()):
                ids = encoding.encode_to_numpy(block.text(i).decode("utf-8", "replace"), allowed_special="all")
                packer.add(doc, np.append(ids, END).astype("<u4"))
            packer.pack()
            yield packer.taken_rows()
        packer.finish()
        yield packer.taken_rows()

    return map_blocks(docs.select("doc_id", "text"), work, PIECES)
