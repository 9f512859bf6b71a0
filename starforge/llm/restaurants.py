"""Seating in a hierarchy of Pitman-Yor restaurants, for many dishes at once.

Every context is a restaurant and every token a customer who eats its word. The
customers of a word sit at one or more tables, and each table is one customer of
the root restaurant that all contexts share. Given the seating, the probability
of a word follows from the numbers of customers and tables alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

@dataclass(frozen=True)
class Hierarchy:
    """What stays the same while seatings are drawn."""

    customers: np.ndarray       # by context
    types: int                  # different words in the training texts
    discount: float             # of the contexts
    root_discount: float
    strength: float = 1.0

    def unseen(self, root_tables: float) -> float:
        """Weight of a new table of one word in the root restaurant."""
        return (self.strength + self.root_discount * root_tables) / (self.types + 1)


@dataclass(frozen=True)
class Totals:
    """Tables of each context, and customers and tables of the root, after one sweep."""

    tables: np.ndarray
    root_customers: float
    root_tables: float
    shared_customers: np.ndarray    # of the root, by shared word
    shared_tables: np.ndarray


def _growth(z: np.ndarray, discount: float) -> np.ndarray:
    """The ratio of gamma functions of ``z`` and ``z - discount``, for ``z`` above ``discount``."""
    return ((z - discount) * (z + 1 - discount) / (z * (z + 1))) * (z + (3 - discount) / 2) ** discount


def draw_tables(customers: np.ndarray, weight: np.ndarray | float, discount: float,
                chance: np.random.Generator) -> np.ndarray:
    """Draw how many tables the customers of each dish take, given everyone else.

    ``weight`` is the weight of a new table: that of any new table times the
    probability of the dish one level up. The customers of a dish sit down one
    after another, in batches that grow with those seated, so that a billion of
    them take a few hundred steps. How many there will be is known: a new table
    leaves fewer ways to seat those who follow, so its weight is multiplied by
    ``later``, the share of these ways that is left. This is exact for up to
    three customers. For more, the mean is within a hundredth of the exact one in
    most cases; it falls short by a tenth or more where a dish has very many
    tables for its customers.
    """
    weight = np.broadcast_to(np.asarray(weight, float), customers.shape)
    tables = np.minimum(customers, 1).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    last, new, taken = customers[left].astype(float), weight[left], np.ones(len(left))
    later, seated = np.ones(len(left)), 1
    while len(left):
        batch = np.minimum(last - seated, max(1, seated // 8))
        here = seated + (batch - 1) / 2                       # seated halfway through the batch
        end = _growth(last + new - discount * taken, discount)
        step = ((here + 2) / (here + 1)) ** discount
        for _ in range(2):
            following = np.minimum(later * step, 1)
            later = np.minimum(_growth(here + 1 + new * following - discount * taken, discount) / end, 1)
        taken += chance.binomial(batch.astype(np.int64), new * later / (new * later + here - discount * taken))
        seated += max(1, seated // 8)
        done = last <= seated
        if done.any():
            tables[left[done]] = taken[done]
            left, last, new, taken, later = (x[~done] for x in (left, last, new, taken, later))
    return tables


class Seating:
    """A part of all pairs of context and word.

    ``shared`` is the place of each word among those that other parts have too,
    or -1: what the root holds of these is known from the totals alone.
    """

    def __init__(self, counts: np.ndarray, context: np.ndarray, word: np.ndarray, shared: np.ndarray):
        self.counts, self.context, self.word, self.shared = counts, context, word, shared
        self.tables = np.minimum(counts, 1)
        self.root_tables = np.where(shared < 0, np.minimum(self._by_word(self.tables), 1), 0)

    def _by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.shared)).astype(np.int64)

    def whole(self, values: np.ndarray, of_shared: np.ndarray) -> np.ndarray:
        """The sum of ``values`` by word, and ``of_shared`` for shared words."""
        return np.where(self.shared < 0, self._by_word(values), of_shared[self.shared])

    def totals(self, contexts: int) -> np.ndarray:
        """Tables by context, root customers by shared word, then all root customers and own root tables."""
        mine = self.shared >= 0
        return np.concatenate([np.bincount(self.context, self.tables, contexts),
                               np.bincount(self.shared[mine], self._by_word(self.tables)[mine], contexts),
                               [self.tables.sum(), self.root_tables.sum()]])

    def parent(self, h: Hierarchy, now: Totals) -> np.ndarray:
        """Probability of each word in the root restaurant."""
        taken = (self.whole(self.tables, now.shared_customers)
                 - h.root_discount * np.where(self.shared < 0, self.root_tables, now.shared_tables[self.shared]))
        return (taken + h.unseen(now.root_tables)) / (h.strength + now.root_customers)

    def chances(self, h: Hierarchy, now: Totals) -> np.ndarray:
        """Probability of each pair's word in its context; these add up to 1 over all words."""
        new = h.strength + h.discount * now.tables[self.context]
        return ((self.counts - h.discount * self.tables + new * self.parent(h, now)[self.word])
                / (h.strength + h.customers[self.context]))

    def sweeps(self, h: Hierarchy, history: list[Totals], chance: np.random.Generator) -> Iterator[None]:
        """Draw all seatings anew for each entry of ``history``, the totals before that sweep."""
        for now in history:
            new = (h.strength + h.discount * now.tables[self.context]) * self.parent(h, now)[self.word]
            self.tables = draw_tables(self.counts, new, h.discount, chance)
            root = np.where(self.shared < 0, self._by_word(self.tables), 0)
            self.root_tables = draw_tables(root, h.unseen(now.root_tables), h.root_discount, chance)
            yield
