"""A hierarchical Pitman-Yor language model over whole corpora.

The context of a word is the last word before it that is a context. The most
used words are: as many as the square root of the number of training tokens, so
contexts grow with the corpus while their totals still fit in one small table.

Every pair of context and word belongs to an owner: partitions send the owners
which documents have it, and an owner seats, and later scores, all uses of its
pairs. A rare word's pairs have the same owner; those of a context word are
spread over all owners. Pairs of two of the very most used words are counted in a
table instead. Only totals by context word pass between owners.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import (LOWER, NOT_SPACE, Block, hash_spans, map_blocks, mix, runs_of, send_package, settle,
                                  spans)
from starforge.llm.filters import golomb_decode, golomb_encode
from starforge.llm.restaurants import Hierarchy, Seating, Totals, draw_tables

#: Bits of a word's hash.
WORD_BITS = 62

#: Pairs of two of so many most used words are counted in a table.
TOP = 512

#: ``chunk`` names the documents that a message is about. Its words are places of contexts, which come up
#: in the messages to every owner, and hashes of ``rare`` words. A chunk also sends one
#: message with the ids and marks of its documents, and the counts of top pairs, under a negative owner.
_MESSAGE = "owner long, chunk long, words binary, rare binary, uses binary, docs array<long>, marks array<long>"
_MESSAGE_ARROW = pa.schema([("owner", pa.int64()), ("chunk", pa.int64()), ("words", pa.binary()), ("rare", pa.binary()),
                            ("uses", pa.binary()), ("docs", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block with an end (-1) after each document, and the document of each token."""
    data = LOWER[block.data]
    starts, ends = spans(NOT_SPACE[data], block.bounds)
    words = (hash_spans(data, starts, ends) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    last = np.searchsorted(starts, block.bounds[1:])
    counts = np.diff(last, prepend=0)
    return np.insert(words, last, -1), np.repeat(np.arange(block.n), counts + 1)


@dataclass(frozen=True)
class Contexts:
    """The words that are contexts, most used first after the end of a text, and counts of all tokens."""

    words: np.ndarray
    counts: np.ndarray
    types: int                  # different words
    tokens: int

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the contexts, or -1."""
        order = np.argsort(self.words)
        at = np.minimum(np.searchsorted(self.words, words, sorter=order), len(order) - 1)
        return np.where(self.words[order[at]] == words, order[at], -1)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place and context of each token; the end is also the context at a text's start."""
        place = self.places(words)
        last = np.maximum.accumulate(np.where(place >= 0, np.arange(len(words)), -1))
        before = np.concatenate([[-1], last[:-1]])
        return place, np.where(before >= 0, place[before], 0)


def context_words(docs: DataFrame, most: int = 2_000_000) -> Contexts:
    """The contexts that ``docs`` call for, by counts over all their tokens.

    A task adds up its counts until it holds about ``most`` of them.
    """
    def added(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words, times = (np.concatenate(x) for x in zip(*held, strict=True))
        words, at = np.unique(words, return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bincount(at, times).astype(np.int64))],
                                          ["word", "n"])

    def count(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for block in blocks:
            held.append(np.unique(_tokens(block)[0], return_counts=True))
            size += len(held[-1][0])
            if size > most:
                yield added(held)
                held, size = [], 0
        if held:
            yield added(held)

    counts = settle(map_blocks(docs, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    types, tokens = counts.agg(F.count("word"), F.coalesce(F.sum("n"), F.lit(0))).first()
    used = (counts.orderBy(F.col("word") != -1, F.desc("n"), "word").limit(math.isqrt(tokens) + 1).toArrow()
            if tokens else pa.table({"word": [-1], "n": [0]}))
    return Contexts(used.column("word").to_numpy(), used.column("n").to_numpy(), types, tokens)


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers below 2**32, equal bytes of the values side by side, compressed."""
    return zlib.compress(np.concatenate(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(held: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(held), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _messages(docs: DataFrame, contexts: Contexts, owners: int, most: int) -> DataFrame:
    """Uses of words for their owners, from chunks of documents with about ``most`` of them."""
    top = min(TOP, len(contexts.words))

    def sent(chunk: int, held: list[tuple], ids: list, marks: list, table: np.ndarray) -> pa.RecordBatch:
        word, place, context, doc, owner = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(word)
        order = order[np.argsort(owner[order], kind="stable")]
        word, place, context, doc, owner = word[order], place[order], context[order], doc[order], owner[order]
        cells, rows = np.flatnonzero(table), []
        rows.append({"owner": -1 - chunk % owners, "chunk": chunk, "words": golomb_encode(cells), "rare": None,
                     "uses": zlib.compress(table[cells].astype("<i8").tobytes(), 1), "docs": ids, "marks": marks})
        cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(word)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b > a:
                first = np.flatnonzero(np.diff(word[a:b], prepend=-2))
                mine, known = word[a:b][first], place[a:b][first]
                rows.append({"owner": int(owner[a]), "chunk": chunk, "words": golomb_encode(np.sort(known[known >= 0])),
                             "rare": golomb_encode(mine[known < 0]),
                             "uses": _packed(np.diff(first, append=b - a), context[a:b], doc[a:b]), "docs": None, "marks": None})
        return pa.RecordBatch.from_pylist(rows, _MESSAGE_ARROW)

    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 24
        table, held, ids, marks, size = np.zeros(top * top, np.int64), [], [], [], 0
        for block in blocks:
            words, doc = _tokens(block)
            place, context = contexts.of(words)
            away = np.array(block.rows.column("held").to_pylist(), dtype=bool)
            counted = (place >= 0) & (place < top) & (context < top)
            seen, sent_on = counted & ~away[doc], ~counted
            table += np.bincount(context[seen] * top + place[seen], minlength=len(table))
            words, place, context, doc = words[sent_on], place[sent_on], context[sent_on], doc[sent_on]
            pair = mix((place * len(contexts.words) + context).astype(np.uint64)) >> np.uint64(64 - WORD_BITS)
            owner = (np.where(place < 0, words, pair.astype(np.int64)) >> (WORD_BITS - 31)) * owners >> 31
            held.append((words, place.astype(np.int32), context.astype(np.int32),
                         ((doc + len(ids)) * 2 + away[doc]).astype(np.int32), owner.astype(np.int32)))
            ids += block.rows.column("doc_id").to_pylist()
            marks += block.rows.column("mark").to_pylist()
            size += len(words)
            if size > most:
                yield sent(chunk, held, ids, marks, table)
                chunk, table, held, ids, marks, size = chunk + 1, np.zeros_like(table), [], [], [], 0
        if held:
            yield sent(chunk, held, ids, marks, table)

    return map_blocks(docs, work, _MESSAGE)


class _Owned:
    """All uses of an owner's pairs of word and context, and the documents that have them."""

    def __init__(self, rows: pa.Table, contexts: Contexts):
        n = len(contexts.words)
        words = [np.sort(np.concatenate([contexts.words[golomb_decode(places)], golomb_decode(rare)])) for places, rare in
                 zip(rows.column("words").to_pylist(), rows.column("rare").to_pylist(), strict=True)]
        known = np.unique(np.concatenate(words))
        keys, docs = [], []
        for mine, packed in zip(words, rows.column("uses").to_pylist(), strict=True):
            uses = _unpacked(packed)
            times, context, doc = np.split(uses, [len(mine), (len(uses) + len(mine)) // 2])
            keys.append(np.repeat(np.searchsorted(known, mine), times) * n + context)
            docs.append(doc)
        self.chunks = rows.column("chunk").to_pylist()
        self.bounds = np.cumsum([0, *[len(d) for d in docs]])
        self.doc = np.concatenate(docs)
        pairs, pair = np.unique(np.concatenate(keys), return_inverse=True)
        del keys
        self.pair = pair.astype(np.int32)
        counts = np.bincount(self.pair[self.doc & 1 == 0], minlength=len(pairs))
        self.seating = Seating(counts, pairs % n, pairs // n, contexts.places(known))


def _statistics(part: Seating, contexts: int) -> np.ndarray:
    """Customers by context; then pairs used once and twice, and rare words in one and two contexts."""
    spread = np.bincount(part.word, np.minimum(part.counts, 1), len(part.shared))[part.shared < 0]
    return np.concatenate([np.bincount(part.context, part.counts, contexts),
                           [(part.counts == 1).sum(), (part.counts == 2).sum(),
                            (spread == 1).sum(), (spread == 2).sum()]])


def _discount(once: float, twice: float) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.05, 0.95))


def score_texts(docs: DataFrame, held_out: str = "held_out", sweeps: int = 3,
                burn_in: int = 1, per_owner: int = 2_000_000, seed: int = 7) -> DataFrame:
    """Train on ``docs`` (``doc_id``, ``text``) without those marked ``held_out`` and score all of them.

    Tokens are runs without white space, A-Z in lower case, then one end per
    text; a null text is only its end. Every word unseen in training counts as
    one further word. Each sweep draws the seating of all restaurants by Gibbs
    sampling, given the totals of the sweep before; the probabilities after the
    first ``burn_in`` sweeps are averaged.

    Returns one row per row of ``docs``, also where ids are null or shared:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens whose word is in the training
    texts), ``train_tokens``, ``base_score`` (log10 of the text's probability under
    single words with half a count added to each), ``score`` (under the model) and
    ``perplexity`` (per token). With no training text at all every word is the
    unseen one and has probability 1.
    """
    send_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held"))
    docs = docs.withColumn("mark", F.xxhash64("text", "held"))
    contexts = context_words(docs.where("not held"))
    size, top = len(contexts.words), min(TOP, len(contexts.words))
    owners = max(12, math.ceil(docs.count() * contexts.tokens / max(int(contexts.counts[0]), 1) / per_owner))
    messages = settle(_messages(docs, contexts, owners, per_owner).repartition(owners, "owner")
                      .sortWithinPartitions("owner"))
    owned = messages.where("owner >= 0")

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(top * top, np.int64)
        for batch in batches:
            for cell, n in zip(batch.column("words").to_pylist(), batch.column("uses").to_pylist(), strict=True):
                table[golomb_decode(cell)] += np.frombuffer(zlib.decompress(n), "<i8")
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["place", "n"])

    table = np.zeros(top * top, np.int64)
    counted = (messages.where("owner < 0").mapInArrow(cells, "place long, n long")
               .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    table[counted.column("place").to_numpy()] = counted.column("n").to_numpy()

    def gathered(measure: Callable[[Seating, int], np.ndarray]) -> np.ndarray:
        """The sum of a vector over the pairs of all owners and the top ones."""
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in runs_of(batches, "owner"):
                n = measure(_Owned(part, contexts).seating, part.column("owner")[0].as_py())
                at = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at].astype(float))], ["place", "n"])

        total = measure(top_seating(), -1).astype(float)
        found = owned.mapInArrow(work, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
        total[found.column("place").to_numpy()] += found.column("n").to_numpy()
        return total

    def top_seating() -> Seating:
        every = np.arange(len(table))
        return Seating(table, every // top, every % top, np.arange(top))

    def totals(n: np.ndarray, shared_tables: np.ndarray) -> Totals:
        return Totals(n[:size], n[2 * size], n[2 * size + 1] + shared_tables.sum(), n[size:2 * size], shared_tables)

    first = gathered(lambda part, _: np.concatenate([part.totals(size), _statistics(part, size)]))
    customers, seen = first[2 * size + 2:-4], first[-4:]
    hierarchy = Hierarchy(customers, contexts.types, _discount(*seen[:2]), _discount(*seen[2:]))
    history = [totals(first, np.minimum(first[size:2 * size], 1))]
    for sweep in range(sweeps):
        def seated(part: Seating, owner: int, before: tuple = tuple(history)) -> np.ndarray:
            for _ in part.sweeps(hierarchy, before, np.random.default_rng([seed, owner + 1])):
                pass
            return part.totals(size)

        now = gathered(seated)
        history.append(totals(now, draw_tables(now[size:2 * size].astype(np.int64),
                                               hierarchy.unseen(history[-1].root_tables), hierarchy.root_discount,
                                               np.random.default_rng([seed, 0, sweep]))))

    n, types = contexts.tokens, contexts.types

    def logs(part: Seating, owner: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair: its score, and for rare words whether the word is known and its base score."""
        total = np.zeros(len(part.counts))
        draws = part.sweeps(hierarchy, history[:-1], np.random.default_rng([seed, owner + 1]))
        for now, _ in zip(history[1:], draws, strict=True):      # the same draws as before
            if not any(now is early for early in history[1:burn_in + 1]):
                total += part.chances(hierarchy, now)
        rare = part.shared[part.word] < 0
        used = part.whole(part.counts, contexts.counts)[part.word]
        return rare & (used > 0), rare * alone(used), np.log10(total / (sweeps - burn_in))

    def alone(used: np.ndarray) -> np.ndarray:
        """The base score of words used so many times."""
        return np.log10((used + 0.5) / (n + 0.5 * (types + 1)))

    # Owners answer each chunk with sums by document; the chunk's own message has the ids.
    # A score in an answer keeps 16 bits of precision, much more than the sampling gives it.
    answer = pa.schema([("chunk", pa.int64()), ("docs", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64())),
                        ("sums", pa.binary())])

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs_of(batches, "owner"):
            if part.column("owner")[0].as_py() < 0:
                yield pa.RecordBatch.from_pylist(part.select(["chunk", "docs", "marks"]).to_pylist(), answer)
                continue
            mine = _Owned(part, contexts)
            scores = logs(mine.seating, part.column("owner")[0].as_py())
            for chunk, a, b in zip(mine.chunks, mine.bounds[:-1], mine.bounds[1:], strict=True):
                doc, at = np.unique(mine.doc[a:b] >> 1, return_inverse=True)
                known, base, score = (np.bincount(at, x[mine.pair[a:b]], len(doc)) for x in scores)
                base, score = (x.astype("<f4").view("<u4").astype(np.int64) for x in (base, score))
                sums = _packed(np.diff(doc, prepend=doc.dtype.type(0)), known.astype(np.int64), base, (score + 128) & ~255)
                yield pa.RecordBatch.from_pylist([{"chunk": chunk, "docs": None, "marks": None, "sums": sums}], answer)

    names = ["doc_id", "mark", "copies", "held_out", "n_tokens", "n_known", "base_score", "score"]
    kinds = "doc_id long, mark long, copies long, held_out boolean, n_tokens long, n_known long, base_score double, score double"

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in runs_of(batches, "chunk"):
            ids, marks = next((d, m) for d, m in zip(part.column("docs").to_pylist(), part.column("marks").to_pylist(),
                                                     strict=True) if d is not None)
            none = pa.array(np.zeros(len(ids), np.int64))
            sums = [_unpacked(x).reshape(4, -1) for x in part.column("sums").to_pylist() if x is not None]
            doc, known, base, score = np.concatenate([np.zeros((4, 0), "<u4"), *[
                np.vstack([np.cumsum(x[:1], dtype="<u4"), x[1:]]) for x in sums]], axis=1)
            base, score = base.view("<f4"), score.view("<f4")
            known, base, score = (np.bincount(doc, x, len(ids)) for x in (known, base, score))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(marks, pa.int64()), none, pa.nulls(len(ids), pa.bool_()), none,
                 pa.array(known.astype(np.int64)), pa.array(base, pa.float64()), pa.array(score, pa.float64())], names)

    shared = docs.sparkSession.sparkContext.broadcast((alone(contexts.counts), logs(top_seating(), -1)[2]))

    def score_top(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            words, doc = _tokens(block)
            place, context = contexts.of(words)
            common, at = place >= 0, (place >= 0) & (place < top) & (context < top)
            base, chances = shared.value
            known = np.bincount(doc[common], contexts.counts[place[common]] > 0, block.n)
            base = np.bincount(doc[common], base[place[common]], block.n)
            score = np.bincount(doc[at], chances[context[at] * top + place[at]], block.n)
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), block.rows.column("mark"), pa.array(np.ones(block.n, np.int64)),
                 block.rows.column("held"),
                 pa.array(np.bincount(doc, minlength=block.n)), pa.array(known.astype(np.int64)),
                 pa.array(base, pa.float64()), pa.array(score, pa.float64())], names)

    others = (messages.mapInArrow(answers, "chunk long, docs array<long>, marks array<long>, sums binary")
              .repartition("chunk").sortWithinPartitions("chunk").mapInArrow(added, kinds))
    # Rows equal in id and text are scored as one and parted again.
    return (map_blocks(docs, score_top, kinds).union(others).groupBy("doc_id", "mark")
            .agg(F.max("held_out").alias("held_out"), F.sum("copies").alias("copies"),
                 *[F.sum(c).alias(c) for c in names[4:]])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "held_out", *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in names[4:6]],
                    F.lit(n).cast("long").alias("train_tokens"),
                    *[(F.col(c) / F.col("copies")).alias(c) for c in names[6:]])
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
