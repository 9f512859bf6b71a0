"""Spelling variants among the words of a corpus, found by probing generated edits.

For every word all edits by one character are generated and looked up in Bloom
filters of the vocabulary, one filter for each word length. A filter is blocked:
the bits of a word lie in one 64-bit block. Only edits that pass, true ones and a
few false ones, are shuffled and joined with the vocabulary, which decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import LOWER, Block, map_blocks, mix, pieces, send_package, settle

#: Characters of words, with A-Z already in lower case.
LETTERS = np.r_[ord("a"):ord("z") + 1, 0xC0:0x100].astype(np.uint32)

#: Lengths from this one on share a filter.
LONGEST = 48

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _count_words(blocks: Iterator[Block], least: int) -> Iterator[pa.RecordBatch]:
    run = re.compile(f"[a-zÀ-ÿ]{{{least},}}")
    for block in blocks:
        lower, found = Block(block.rows, LOWER[block.data], block.bounds), Counter()
        for i in range(block.n):
            for part in pieces(lower.text(i)):
                found.update(run.findall(part.decode()))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                         ["word", "n"])


def count_words(docs: DataFrame, least: int = 6) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of at least ``least`` letters in the column ``text``."""
    counted = map_blocks(docs.select("text"), lambda b: _count_words(b, least), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(batches: Iterator[pa.RecordBatch], cells: int = 1 << 16) -> Iterator[np.ndarray]:
    """The words of each batch as rows of character codes, a table for each length."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for part in np.array_split(at, -(-len(at) * int(length) // cells)):
                codes = "".join(words[i] for i in part).encode("utf-32-le")
                yield np.frombuffer(codes, "<u4").reshape(len(part), length)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, _BASE)])


class VocabularyFilter:
    """Blocked Bloom filters for words by length. It may hold other words as well, but misses none."""

    def __init__(self, sizes: dict[int, int], bits_per_word: int = 24, max_blocks: int = 1 << 22):
        """Room for ``sizes`` words of each length, in at most ``max_blocks`` blocks of 8 bytes."""
        total = sum(sizes.values())
        blocks = min(1.0, max_blocks / max(1, total * bits_per_word / 64)) * bits_per_word / 64
        self.room = np.ones(LONGEST + 1, np.uint64)
        for length, n in sizes.items():
            self.room[length] = max(1, int(n * blocks))
        self.start = np.cumsum(np.r_[np.uint64(0), self.room[:-1]])
        self.blocks = np.zeros(int(self.room.sum()), np.uint64)

    def slots(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each word hash and the four bits it has there."""
        mixed, length = mix(hashes), min(length, LONGEST)
        bits = np.zeros_like(mixed)
        for i in range(4):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return self.start[length] + (mixed >> np.uint64(24)) % self.room[length], bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        at, bits = self.slots(length, hashes)
        return self.blocks[at] & bits == bits


def _build_filter(vocabulary: DataFrame) -> VocabularyFilter:
    length = F.least(F.length("word"), F.lit(LONGEST)).alias("length")
    made = VocabularyFilter({r[0]: r[1] for r in vocabulary.groupBy(length).count().collect()})
    empty = VocabularyFilter({})
    empty.room, empty.start = made.room, made.start

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _by_length(batches):
            at, bits = empty.slots(codes.shape[1], (codes * _powers(codes.shape[1])).sum(axis=1, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(bits.view(np.int64))],
                                             ["block", "bits"])

    held = (vocabulary.select("word").mapInArrow(mark, "block long, bits long")
            .groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow())
    made.blocks[held.column("block").to_numpy()] = held.column("bits").to_numpy().view(np.uint64)
    return made


def _edits(codes: np.ndarray, known: VocabularyFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``codes`` and their edits that ``known`` may hold.

    Every pair of words is met from one side: the longer word loses a character,
    or one character is replaced by a higher one.
    """
    n, length = codes.shape
    powers = _powers(length)
    terms = codes * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    before = np.zeros(n, np.uint64)
    for i in range(length):
        change = (LETTERS.astype(np.uint64) - codes[:, i, None]) * powers[i]
        row, letter = np.nonzero((LETTERS > codes[:, i, None]) & known.may_hold(length, whole[:, None] + change))
        edited = codes[row]
        edited[:, i] = LETTERS[letter]
        yield row, edited
        after = whole - before - terms[:, i]
        shorter = known.may_hold(length - 1, before + after * _INVERSE)
        if i:
            shorter &= codes[:, i] != codes[:, i - 1]        # of equal neighbours, one deletion is enough
        row = np.flatnonzero(shorter)
        yield row, np.delete(codes[row], i, axis=1)
        before = before + terms[:, i]


def _texts(codes: np.ndarray) -> list[str]:
    text, length = codes.astype("<u4").tobytes().decode("utf-32-le"), codes.shape[1]
    return [text[i:i + length] for i in range(0, len(text), length)] if length else [""] * len(codes)


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs ``word``, ``near`` that are one edit apart, with the count of ``near``."""
    known = vocabulary.sparkSession.sparkContext.broadcast(_build_filter(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _by_length(batches):
            words, near = [], []
            for row, edited in _edits(codes, known.value):
                if len(row):
                    words += _texts(codes[row])
                    near += _texts(edited)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string())],
                                             ["word", "near"])

    probed = vocabulary.select("word").mapInArrow(probe, "word string, near string")
    ends = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    true = settle(probed.join(ends, "near"))
    return (true.join(vocabulary, "word")
            .select(F.inline(F.array(F.struct("word", "near", "near_n"),
                                     F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                                              F.col("n").alias("near_n"))))))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each pass doubles the length of the steps."""
    steps = settle(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = settle(steps.join(further, "root", "left").select("word", "root", "next"))
        if longer.where("next is not null").isEmpty():
            return steps
        steps = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Find the usual form of each word in the column ``text`` of ``docs``.

    Words are runs of a-z and U+00C0 to U+00FF, with A-Z in lower case, of at least
    ``least_letters`` letters and ``least_count`` occurrences. Two are near if one
    inserted, deleted or replaced letter turns one into the other. A word's
    ``form`` is its most frequent near word (the first in code-point order on
    ties), if that is at least ``ratio`` times as frequent; else null.

    Returns a row per word: ``word``, ``form``, ``root`` (the last of the forms that
    lead on from it, or the word itself), ``n`` (occurrences), ``n_near`` (near
    words) and ``form_n``. Null and empty texts have no words, a repeated row counts
    again. The filters take 32 MB at most; a larger vocabulary lets more false
    edits pass, and the join removes them.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, else forms could lead in a circle")
    send_package(docs.sparkSession)
    vocabulary = settle(count_words(docs, least_letters).where(F.col("n") >= least_count))
    near = (_near_words(vocabulary).groupBy("word")
            .agg(F.count("*").alias("n_near"),
                 F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")))
    counted = vocabulary.join(near, "word", "left")
    usual = -F.col("best.less") >= ratio * F.col("n")
    found = settle(counted.select("word", F.when(usual, F.col("best.form")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
