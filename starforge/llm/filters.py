"""Bit filters of bounded size and Golomb codes for sets of 64-bit keys."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits held by one value of Spark's bitmap functions.
_PAGE = 32768


def key_filter(keys: DataFrame, column: str, per_key: int = 64,
               min_bits: int = 20, max_bits: int = 28) -> np.ndarray:
    """A bit array in which every 64-bit key of ``column`` is marked.

    It has ``per_key`` bits for each row, but at most ``2**max_bits`` (32 MB by
    default), so it can be sent to every task whatever the number of keys. With
    more keys it lets more other values through and never loses a key: use it
    in front of an exact test.
    """
    rows = keys.count()
    bits = min(max(math.ceil(math.log2(max(1, rows * per_key))), min_bits), max_bits)
    slot = F.pmod(F.col(column), F.lit(1 << bits)) + 1
    pages = (keys.where(F.col(column).isNotNull())
             .groupBy(F.bitmap_bucket_number(slot).alias("page"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    marks = np.zeros((1 << bits) // 8, np.uint8)
    for page, held in pages.toLocalIterator():
        marks[(page - 1) * _PAGE // 8:page * _PAGE // 8] = np.frombuffer(held, np.uint8)
    return marks


def may_hold(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, false if it is surely not in the filter."""
    slot = (keys.astype(np.uint64) & np.uint64(len(marks) * 8 - 1)).astype(np.int64)
    return (marks[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def golomb_encode(values: np.ndarray) -> bytes:
    """Code sorted non-negative integers by their gaps.

    Each gap is a quotient in unary and a remainder of fixed width, the width
    chosen from the mean gap (Golomb's code with a power of two). All quotients
    stand first, then all remainders, so that both can be read at once.
    """
    gaps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    mean = int(gaps.sum()) / max(1, len(gaps))
    width = max(0, math.floor(math.log2(max(1.0, 0.69 * mean))))
    quotients = gaps >> width
    unary = np.ones(int(quotients.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 0
    rests = ((gaps[:, None] >> np.arange(width - 1, -1, -1)) & 1).astype(np.uint8)
    return (np.array([len(gaps), len(unary), width], "<i8").tobytes()
            + np.packbits(unary).tobytes() + np.packbits(rests).tobytes())


def golomb_decode(code: bytes) -> np.ndarray:
    """The integers that :func:`golomb_encode` was given."""
    n, unary_bits, width = (int(x) for x in np.frombuffer(code, "<i8", 3))
    body = np.frombuffer(code, np.uint8, offset=24)
    unary = np.unpackbits(body[:(unary_bits + 7) // 8], count=unary_bits)
    quotients = np.diff(np.flatnonzero(unary == 0), prepend=-1) - 1
    rests = np.zeros(n, np.int64)
    if width and n:
        bits = np.unpackbits(body[(unary_bits + 7) // 8:], count=n * width).reshape(n, width)
        for i in range(width):
            rests = (rests << 1) | bits[:, i]
    return np.cumsum((quotients << width) | rests)
