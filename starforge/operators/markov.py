"""Hidden Markov models over sequences: learning by expectation-maximisation, and the likeliest states.

A model has a start chance for each state, a chance for each move between two
states, and for each state the chance of each symbol. Sequences are given as one
array of symbols and the lengths of the sequences in it. All sequences of a call
advance together, so a step costs a few matrix operations for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Model(NamedTuple):
    start: np.ndarray       # by state
    move: np.ndarray        # by state and next state
    symbol: np.ndarray      # by symbol and state


class Steps:
    """The places of the first, second, ... symbol of each sequence, longest sequences first."""

    def __init__(self, lengths: np.ndarray):
        order = np.argsort(-lengths, kind="stable")
        self.first = (np.cumsum(lengths) - lengths)[order]
        self.running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.first[:n] + i for i, n in enumerate(self.running))


def estimate(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The chance of each state at each place, expected moves, and the log-probability of the sequences."""
    steps = list(Steps(lengths))
    state = np.zeros((len(symbols), len(model.start)))
    scale = np.ones(len(symbols))
    for i, at in enumerate(steps):
        reached = state[steps[i - 1][:len(at)]] @ model.move if i else model.start
        state[at] = reached * model.symbol[symbols[at]]
        scale[at] = state[at].sum(axis=1)
        state[at] /= scale[at, None]
    moves, after = np.zeros_like(model.move), np.ones_like(state)
    for before, at in zip(steps[-2::-1], steps[:0:-1], strict=True):
        before = before[:len(at)]
        ahead = model.symbol[symbols[at]] * after[at] / scale[at, None]
        moves += state[before].T @ ahead
        after[before] = ahead @ model.move.T
    return state * after, moves * model.move, float(np.log(scale).sum())


def likeliest(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The states of the likeliest path through each sequence (Viterbi's algorithm)."""
    with np.errstate(divide="ignore"):
        start, move, symbol = (np.log(x) for x in model)
    steps = list(Steps(lengths))
    origin = np.zeros((len(symbols), len(start)), np.uint8)
    path = np.zeros(len(symbols), np.int64)
    best = np.zeros((0, len(start)))
    for i, at in enumerate(steps):
        if i:
            path[steps[i - 1][len(at):]] = best[len(at):].argmax(axis=1)
            ways = best[:len(at), :, None] + move
            origin[at] = ways.argmax(axis=1)
            best = ways.max(axis=1) + symbol[symbols[at]]
        else:
            best = start + symbol[symbols[at]]
    if steps:
        path[steps[-1]] = best.argmax(axis=1)
    for before, at in zip(steps[-2::-1], steps[:0:-1], strict=True):
        path[before[:len(at)]] = origin[at, path[at]]
    return path


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, since a row's tables are many times as large as the row."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def _share(counts: np.ndarray, axis: int) -> np.ndarray:
    total = counts.sum(axis=axis, keepdims=True)
    return np.divide(counts, total, out=np.zeros_like(counts), where=total > 0)


def model_of(start: np.ndarray, move: np.ndarray, symbol: np.ndarray) -> Model:
    """The model in which chances are shares of the counts."""
    return Model(_share(start, 0), _share(move, 1), _share(symbol, 0))


def improve(sequences: DataFrame, model: Model, prior: Model, weight: float) -> tuple[Model, float]:
    """One round of expectation-maximisation over all rows of ``sequences``.

    ``sequences`` has the arrays ``symbols`` and ``lengths``. ``prior`` counts like
    ``weight`` further observations of each state, so a state keeps its meaning and
    rare symbols keep a chance. Returns the better model and the log-probability of
    the sequences under the one given. Tasks send sums, one row for each cell of the
    model's tables, which are as large as the model and not as the data.
    """
    n_states, n_moves = len(model.start), len(model.start) ** 2
    sent = sequences.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        total, found = np.zeros(1 + n_states + n_moves), np.zeros_like(model.symbol)
        for batch in small_batches(batches):
            symbols, lengths = (batch.column(c).flatten().to_numpy() for c in ("symbols", "lengths"))
            if not len(symbols):
                continue
            state, moves, chance = estimate(model, symbols, lengths)
            total += np.concatenate([[chance], state[np.cumsum(lengths) - lengths].sum(axis=0), moves.ravel()])
            for i in range(n_states):
                found[:, i] += np.bincount(symbols, state[:, i], len(found))
        values = np.concatenate([total, found.ravel()])
        cells = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(values[cells])], ["cell", "value"])

    sums = sequences.select("symbols", "lengths").mapInArrow(count, "cell long, value double")
    sums = sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(1 + n_states + n_moves + model.symbol.size)
    values[sums.column("cell").to_numpy()] = sums.column("value").to_numpy()
    start, move, symbol = np.split(values[1:], [n_states, n_states + n_moves])
    better = model_of(start + weight * prior.start, move.reshape(n_states, -1) + weight * prior.move,
                      symbol.reshape(-1, n_states) + weight * prior.symbol)
    return better, float(values[0])
