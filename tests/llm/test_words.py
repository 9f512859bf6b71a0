"""SimHash components, spelling variants and ranked search against brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from starforge.llm.search import ImpactLists, rank_documents
from starforge.llm.simhash import similar_fingerprints
from starforge.llm.spelling import spelling_variants
from tests.llm.texts import LOWER, ODD, documents, sentences, words


def _simhash(text):
    held = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(held[i:i + 3]) for i in range(max(1, len(held) - 2))] if held else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, prints, bits=2):
    """The smallest id that each row is connected to, by comparing all pairs."""
    above = list(range(len(ids)))

    def top(i):
        while above[i] != i:
            i = above[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                above[top(i)] = top(j)
    least = defaultdict(list)
    for i, doc in enumerate(ids):
        least[top(i)].append(doc)
    return [min((x for x in least[top(i)] if x is not None), default=None) for i in range(len(ids))]


@pytest.mark.parametrize("limit", [256, 4])
def test_similar_fingerprints(spark, limit):
    chance, rows = random.Random(3), []
    for i, text in enumerate(sentences(1, 12, 300)):
        for copy in range(20):                               # copies with up to four changed words
            changed = text.split()
            for _ in range(copy % 5):
                changed[chance.randrange(len(changed))] = f"new{chance.random()}"
            rows.append((1000 - i * 20 - copy, " ".join(changed)))
    rows += [*ODD, (None, rows[0][1]), (1001, "two words"), (1002, "Two words three four")]
    prints = [_simhash(text) for _, text in rows]
    expected = zip((i for i, _ in rows), (f"{p:016x}" for p in prints), _components([i for i, _ in rows], prints),
                   strict=True)
    found = similar_fingerprints(documents(spark, rows), limit).collect()
    assert len(set(prints)) > 30
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_spelling_variants(spark):
    chance, letters, counts = random.Random(8), "abcdeéßÿ×", Counter()
    for word in ["balcony", "abcdefgh", "aabbccdd", "ébauche", "longword" * 12]:
        for step in range(40):                               # chains of edits, more and more seldom
            counts[word] += chance.choice([3, 5, 6, 30, 200]) if step else 900
            at, kind = chance.randrange(len(word)), chance.randrange(3)
            word = word[:at] + (chance.choice(letters) if kind else "") + word[at + (kind < 2):]
            if chance.random() < 0.5:
                word = chance.choice(list(counts))
    held = [w for w, n in counts.items() for _ in range(n)]
    chance.shuffle(held)
    rows = [(i, " 1,".join(held[i::300]).title() if i % 2 else "-".join(held[i::300])) for i in range(300)] + ODD

    seen = Counter(w for _, text in rows for w in re.findall("[A-Za-zÀ-ÿ]+", text or "")
                   for w in [w.translate(LOWER)])
    vocabulary = {w: n for w, n in seen.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in vocabulary if _one_edit(w, v)] for w in vocabulary}
    form = {w: min(held, key=lambda v: (-vocabulary[v], v)) for w, held in near.items() if held}
    form = {w: v for w, v in form.items() if vocabulary[v] >= 5 * vocabulary[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = {w: (form.get(w), root(w), n, len(near[w]), vocabulary.get(form.get(w))) for w, n in vocabulary.items()}
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
             for r in spelling_variants(documents(spark, rows)).collect()}
    assert found == expected
    assert len(form) > 20 and any(form.get(v) for v in form.values())


def _ranking(rows, items, k):
    texts = [(i, Counter(words(text))) for i, text in rows if words(text)]
    n_docs, n_words = len(texts), sum(sum(c.values()) for _, c in texts)
    df = Counter(w for _, c in texts for w in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(words(text))
    out = []
    for item, asked in terms.items():
        scores = []
        for doc, c in texts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in asked if w in c)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("part,block_terms", [(2_000_000, 2_000_000), (300, 40)])
def test_ranked_documents(spark, part, block_terms):
    chance, vocabulary = random.Random(4), sentences(5, 1, 300)[0].split()
    texts = [" ".join(chance.choices(vocabulary, [1 / (i + 1) for i in range(300)], k=chance.randrange(1, 80)))
             for _ in range(400)]
    rows = [*enumerate(texts), *((1000 - i, texts[0]) for i in range(30)), *ODD]     # ties, also at the last rank
    items = [(i, " ".join(chance.choices(vocabulary, k=12))) for i in range(8)]
    items += [(20, texts[0]), (21, None), (22, ""), (23, "unheardof"), (24, "Tie LONG"), (24, "one"), (25, "tie")]
    found = rank_documents(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"), 10,
                           part, block_terms)
    assert sorted(map(tuple, found.collect())) == _ranking(rows, items, 10)


def test_search_stops_before_the_end_of_its_lists():
    impacts = np.r_[np.arange(5000, 0, -1), np.arange(5000, 0, -1)]
    docs, terms = np.tile(np.arange(5000), 2), np.repeat([0, 1], 5000)
    order = np.lexsort((terms, docs))
    index = ImpactLists(np.arange(0, 10001, 2), terms[order], impacts[order], 2)
    looked_up = []
    index.bounds = type("Bounds", (np.ndarray,), {
        "__getitem__": lambda self, at: looked_up.append(np.size(at)) or np.asarray(self)[at]})((5001,), np.int64)
    index.bounds[:] = np.arange(0, 10001, 2)
    none = np.zeros(0, np.int64)
    ids, scores = index.best(np.array([0, 1]), 5, none, none, np.arange(5000))
    assert ids.tolist() == [0, 1, 2, 3, 4] and scores.tolist() == [10000 - 2 * i for i in range(5)]
    assert sum(looked_up) < 200


@pytest.mark.parametrize("rows", [[], ODD[:4]])
def test_no_words(spark, rows):
    docs, items = documents(spark, rows), spark.createDataFrame([(1, "tie")], "item_id long, text string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs).collect()}
    assert found == {i: (f"{_simhash(text):016x}", 900 if i < 903 else i) for i, text in rows}
    assert spelling_variants(docs).collect() == []
    assert rank_documents(docs, items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
