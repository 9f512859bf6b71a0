"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad. Its
features describe the line and its neighbours; its transitions make runs of bad
lines likelier than single ones. The probability that a line is good, from the
forward-backward algorithm, is averaged over the document by line length, and a
logistic curve turns the average into the probability of a good document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import (NOT_SPACE, Block, hash_spans, labelled_sample, map_blocks, mix, spans)

_NOT_BREAK = np.ones(256, dtype=bool)
_NOT_BREAK[10] = False


def _bytes_in(*codes: int) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(codes)] = True
    return table


_UPPER, _DIGIT = _bytes_in(*range(65, 91)), _bytes_in(*range(48, 58))
_LETTER = _bytes_in(*range(65, 91), *range(97, 123), *range(128, 256))
_PROSE_MARK, _FINAL = _bytes_in(*b".,;:'\"?!()-"), _bytes_in(*b".?!:\"")

#: What is known of a line; see :func:`line_features`.
FEATURES = ("log words", "word length", "upper case", "digits", "prose marks", "other marks", "distinct words",
            "word repeats the last", "short words", "final mark", "starts with a capital", "line repeats",
            "first line", "last line")


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the features, weights of line and neighbours, transitions, and the final curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    curve: tuple[float, float]


def line_features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A row of features for each line that has a word, line lengths, and each document's first line."""
    data = block.data
    starts, ends = spans(_NOT_BREAK[data], block.bounds)
    word_starts, word_ends = spans(NOT_SPACE[data], block.bounds)
    first, last = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = last > first
    starts, ends, first, last = starts[full], ends[full], first[full], last[full]
    n = len(starts)
    bounds = np.searchsorted(starts, block.bounds)
    if not n:
        return np.zeros((0, len(FEATURES))), np.zeros(0), bounds
    words, size = last - first, word_ends - word_starts
    line = np.repeat(np.arange(n), words)
    doc = np.repeat(np.arange(block.n), np.diff(bounds))
    hashes = hash_spans(data, word_starts, word_ends)

    def share(table: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(table[data])])
        return (seen[ends] - seen[starts]) / np.maximum(chars, 1)

    chars = np.bincount(line, size, n)
    upper, digits, marks = share(_UPPER), share(_DIGIT), share(_PROSE_MARK)
    other = 1 - share(_LETTER) - digits - marks
    with np.errstate(over="ignore"):
        own = np.unique(mix(hashes + np.uint64(0x9E37) * line.astype(np.uint64)), return_index=True)[1]
        content = hash_spans(hashes, first, last) + mix(doc.astype(np.uint64))
    _, same, times = np.unique(content, return_inverse=True, return_counts=True)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])])
    edge = np.zeros((2, n))
    edge[0, bounds[:-1][np.diff(bounds) > 0]] = 1
    edge[1, bounds[1:][np.diff(bounds) > 0] - 1] = 1
    opening = data[word_starts[first]]
    return np.column_stack([
        np.log1p(words), np.minimum(chars / words, 40), upper, digits, marks, other,
        np.bincount(line[own], minlength=n) / words, np.bincount(line, again, n) / words,
        np.bincount(line, size <= 3, n) / words, _FINAL[data[word_ends[last - 1] - 1]],
        _UPPER[opening] | (opening >= 128), times[same] > 1, edge[0], edge[1]]), chars, bounds


def _with_neighbours(features: np.ndarray, bounds: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Scaled features of each line, the line before and the line after (zeros outside), and a constant."""
    own = np.clip((features - mean) / spread, -4, 4)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    held = np.diff(bounds) > 0
    before[bounds[:-1][held]] = 0
    after[bounds[1:][held] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))])


def forward_backward(unary: np.ndarray, transitions: np.ndarray,
                     bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected counts of the four transitions.

    ``unary`` is each line's own log-odds of being good, ``bounds`` cuts the lines
    into documents. All documents advance together, a line at a time.
    """
    good = 1 / (1 + np.exp(-np.clip(unary, -30, 30)))
    own, step = np.column_stack([1 - good, good]), np.exp(transitions)
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    ahead, back = own.copy(), np.ones_like(own)
    for t, k in enumerate(active):
        at = starts[:k] + t
        if t:
            ahead[at] = (ahead[at - 1] @ step) * own[at]
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = starts[:active[t + 1]] + t
        back[at] = (own[at + 1] * back[at + 1]) @ step.T
        back[at] /= back[at].sum(axis=1, keepdims=True)
    both = ahead * back
    inner = np.ones(len(own), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step * (own[at] * back[at])[:, None, :]
    pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def _fit_field(x: np.ndarray, good: np.ndarray, bounds: np.ndarray, weights: np.ndarray, transitions: np.ndarray,
               steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Raise the likelihood of the labels by gradient steps of adapted size (Adam)."""
    inner = np.ones(len(good), dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    seen = np.bincount(good[at - 1] * 2 + good[at], minlength=4).reshape(2, 2)
    at_once = np.concatenate([weights, transitions.ravel()])
    mean, square = np.zeros_like(at_once), np.zeros_like(at_once)
    for i in range(1, steps + 1):
        chance, pairs = forward_backward(x @ at_once[:-4], at_once[-4:].reshape(2, 2), bounds)
        slope = np.concatenate([x.T @ (good - chance), (seen - pairs).ravel()]) / len(good) - 1e-4 * at_once
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        at_once = at_once + 0.1 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    return at_once[:-4], at_once[-4:].reshape(2, 2)


def _average(chance: np.ndarray, chars: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean chance of each document's lines by their length; 0 where there is no line."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    total = np.bincount(doc, chars, len(bounds) - 1)
    return np.bincount(doc, chance * chars, len(bounds) - 1) / np.maximum(total, 1)


def _log_odds(average: np.ndarray) -> np.ndarray:
    average = np.clip(average, 0.001, 0.999)
    return np.log(average / (1 - average))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000, max_lines: int = 200, rounds: int = 3,
                steps: int = 60) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and their ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad).

    The field is fitted on about ``sample`` documents of at most ``max_lines``
    lines. Lines have no labels of their own: those of good documents count as
    good, those of bad ones first as bad, then as the last fit sees them, with
    at least one bad line each. Rows without a label are left out. Without any
    labelled document every text scores 0.5.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality", F.lit(0).alias("_all"))

    def described(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            features, chars, bounds = line_features(block)
            cut = [(features[a:b].ravel(), chars[a:b]) if b - a <= max_lines else None
                   for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            held = [i for i, c in enumerate(cut) if c is not None]
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("quality").take(pa.array(held)).cast(pa.int32()),
                 pa.array([cut[i][0] for i in held], pa.list_(pa.float64())),
                 pa.array([cut[i][1] for i in held], pa.list_(pa.float64()))], ["quality", "features", "chars"])

    chosen = docs.where("text is not null").join(F.broadcast(labelled_sample(labels, "_all", sample)), "doc_id")
    rows = map_blocks(chosen, described, "quality int, features array<double>, chars array<double>").toArrow()
    if not len(rows):
        n = len(FEATURES)
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(3 * n + 1), np.zeros((2, 2)), (0.0, 0.0))
    quality = rows.column("quality").to_numpy()
    chars = rows.column("chars").combine_chunks()
    bounds = np.concatenate([[0], np.cumsum([len(c) for c in chars])])
    chars = np.concatenate([c.values.to_numpy() for c in chars]) if len(chars) else np.zeros(0)
    features = np.concatenate([np.asarray(f.values) for f in rows.column("features")]).reshape(-1, len(FEATURES))

    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = _with_neighbours(features, bounds, mean, spread)
    of = np.repeat(quality, np.diff(bounds))
    good = of.copy()
    weights, transitions = np.zeros(x.shape[1]), np.zeros((2, 2))
    for _ in range(rounds):
        weights, transitions = _fit_field(x, good, bounds, weights, transitions, steps)
        chance, _ = forward_backward(x @ weights, transitions, bounds)
        good = np.where(of == 1, 1, chance > 0.5).astype(of.dtype)
        for a, b in zip(bounds[:-1][quality == 0], bounds[1:][quality == 0], strict=True):
            if b > a:
                good[a + chance[a:b].argmin()] = 0

    odds, curve = _log_odds(_average(chance, chars, bounds)), np.array([1.0, 0.0])
    line = np.column_stack([odds, np.ones(len(odds))])
    for _ in range(30):                                     # Newton steps of a logistic fit with a light prior
        p = 1 / (1 + np.exp(-np.clip(line @ curve, -30, 30)))
        bend = (line * (p * (1 - p))[:, None]).T @ line + 0.1 * np.eye(2)
        curve = curve + np.linalg.solve(bend, line.T @ (quality - p) - 0.1 * (curve - [1, 0]))
    return QualityModel(mean, spread, weights, transitions, (float(curve[0]), float(curve[1])))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score``, ``predicted``, ``bad_lines`` and ``lines`` for each row of ``docs``.

    ``score`` is the probability that the document is good; ``predicted`` is 1 from
    ``threshold`` on. ``bad_lines`` counts lines that are likelier bad than good.
    A text without any line, empty or null, scores as one whose lines are all bad.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for block in blocks:
            features, chars, bounds = line_features(block)
            chance, _ = forward_backward(_with_neighbours(features, bounds, m.mean, m.spread) @ m.weights,
                                         m.transitions, bounds)
            odds = _log_odds(_average(chance, chars, bounds))
            score = 1 / (1 + np.exp(-(m.curve[0] * odds + m.curve[1])))
            bad = np.concatenate([[0], np.cumsum(chance < 0.5)])
            yield pa.RecordBatch.from_arrays(
                [block.rows.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                 pa.array(bad[bounds[1:]] - bad[bounds[:-1]]), pa.array(np.diff(bounds))],
                ["doc_id", "score", "predicted", "bad_lines", "lines"])

    return map_blocks(docs.select("doc_id", "text"), work,
                      "doc_id long, score double, predicted int, bad_lines long, lines long")
