"""Texts as byte arrays: slicing Arrow batches, finding words and hashing them.

The functions here work on a *block*, a run of whole documents whose bytes lie
back to back. They treat all documents of a block at once, so that the cost
per document is a few array operations on its bytes.
"""

from __future__ import annotations

import re
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.session import checkpoint_root

#: Bytes of text worked on at once. A longer document is a block of its own.
BLOCK_BYTES = 2 << 20

#: Documents worked on at once, so that arrays with a row per document stay small.
BLOCK_ROWS = 1024

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of letters, digits and non-ASCII characters.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[48:58] = ALNUM[97:123] = ALNUM[65:91] = ALNUM[128:] = True

#: Bytes of words that end only at ASCII white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


class Block:
    """Whole documents: rows of an Arrow batch, their bytes and bounds."""

    def __init__(self, rows: pa.RecordBatch, data: np.ndarray, bounds: np.ndarray):
        self.rows = rows
        self.data = data
        self.bounds = bounds
        self.n = len(bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut batches into blocks of about ``size`` bytes; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_string()).cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = texts.buffers()[2]
        data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
            last = min(max(last, first + 1), first + BLOCK_ROWS, len(texts))
            yield Block(batch.slice(first, last - first), data[bounds[first]:bounds[last]],
                        bounds[first:last + 1] - bounds[first])
            first = last


_sent_to: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, so that tasks can import it. Once per application."""
    context, folder = spark.sparkContext, Path(__file__).resolve().parents[1]
    if context.applicationId in _sent_to or not folder.is_dir():
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{folder.name}", "zip",
                                  folder.parent, folder.name)
    context.addPyFile(archive)
    _sent_to.add(context.applicationId)


def map_blocks(df: DataFrame, work: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
               schema: StructType | str, column: str = "text") -> DataFrame:
    """Run ``work`` over the blocks of each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return work(text_blocks(batches, column))

    send_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def spans(member: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses a document's bound."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    before = np.empty_like(member)
    before[0] = False
    before[1:] = member[:-1]
    before[bounds[:-1][bounds[:-1] < len(member)]] = False
    after = np.empty_like(member)
    after[-1] = False
    after[:-1] = member[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1


_powers: list[np.ndarray] = []


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        with np.errstate(over="ignore"):
            up, down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]))
                        for b in (_BASE, _BASE_INVERSE))
        _powers[:] = [up, down]
    return _powers[0], _powers[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal wherever the bytes are equal."""
    up, down = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * down[starts])


def hash_runs(values: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every ``k`` consecutive values; empty if there are fewer."""
    n = len(values) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out = np.full(n, k, np.uint64)
        for i in range(k):
            out = out * _BASE + values[i:i + n]
        return mix(out)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def unlearned(doc_id: str = "doc_id", remainder: int = 0, folds: int = 5) -> F.Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == remainder, F.lit(False))


def labelled_sample(df: DataFrame, label: str, per_label: int, doc_id: str = "doc_id",
                    max_labels: int = 1000) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of the id.

    The share to take follows from a count of each label, so the sample is as
    large however many rows there are. More than ``max_labels`` labels are an
    error: such a column holds no labels.
    """
    counts = (df.where(F.col(label).isNotNull()).groupBy(label).count()
              .limit(max_labels + 1).collect())
    if len(counts) > max_labels:
        raise ValueError(f"column {label} has more than {max_labels} different values")
    if not counts:
        return df.limit(0)
    share = F.create_map(*[F.lit(x) for row in counts for x in (row[0], per_label / row[1])])
    part = F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) / float(1 << 30)
    return df.where(part < share[F.col(label)])


def runs_of(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of ``column``, where equal values follow each other."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        if held and held[0].column(column)[0].as_py() != values[0]:
            yield pa.concat_tables(held)
            held = []
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            held.append(pa.Table.from_batches([batch.slice(first, last - first)]))
            if last < len(values):
                yield pa.concat_tables(held)
                held = []
    if held:
        yield pa.concat_tables(held)


_PIECE = re.compile(rb"(?s).{1,1048576}[^ \t-\r]*")


def pieces(text: bytes) -> Iterator[bytes]:
    """A long text in parts of about a megabyte, none of which ends inside a word."""
    return (part[0] for part in _PIECE.finditer(text))


def whole_runs(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Tables of many rows each that never part equal values of ``column``, where these follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(column)[-1].as_py()
        cut = int(np.searchsorted(batch.column(column).to_numpy(), last))
        if cut or (held and held[-1].column(column)[-1].as_py() != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
