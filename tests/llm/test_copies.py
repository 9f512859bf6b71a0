"""Exact copies, near copies and repeated lines against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm.components import connected_components
from starforge.llm.exact_copies import exact_copies
from starforge.llm.filters import golomb_decode, golomb_encode
from starforge.llm.near_copies import near_copies
from starforge.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import ODD, documents, sentences, words


@given(st.lists(st.integers(0, 2**62)))
def test_golomb_code_round_trip(values):
    values = np.array(sorted(values), np.int64)
    assert (golomb_decode(golomb_encode(values)) == values).all()


def test_exact_copies(spark):
    texts = sentences(1, 40)
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, texts[3].replace(" ", "  " if i % 2 else "\n")) for i in range(50)] + ODD
    found = exact_copies(documents(spark, rows)).collect()
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = []
    for content, members in groups.items():
        keep = min((m for m in members if m[1] is not None), default=(0, None))[1]
        expected += [(i, keep, len(members), i == keep, hashlib.sha256(content.encode()).hexdigest())
                     for _, i in members]
    key = lambda r: (str(r[0]), str(r))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def _links(rows, similarity=0.8):
    """Class and number of links of each row with an id, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = words(text)
        if w and i is not None:
            sets[i] = {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4))}
    above, links = {i: i for i, _ in rows}, Counter()
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = above[a], above[b]
                above = {i: min(x, y) if c in (x, y) else c for i, c in above.items()}
    return {i: (above[i], links[i]) for i, _ in rows}


def test_near_copies(spark):
    chance = random.Random(5)
    texts = sentences(2, 30, 120)
    rows = list(enumerate(texts))
    for i in range(60):                                   # one to six changed words: on both sides of the limit
        changed = texts[i % 3].split()
        for _ in range(1 + i % 6):
            changed[chance.randrange(len(changed))] = f"new{i}"
        rows.append((100 + i, " ".join(changed)))
    rows += [(300 + i, f"{texts[5][:60]} {t}") for i, t in enumerate(sentences(3, 40, 50))]   # a common start only
    rows += [(400, texts[7]), (401, texts[7].upper() + "!")]
    rows += [r for r in ODD if r[0] != 908]
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies(documents(spark, rows)).collect()}
    assert found == _links(rows)


def test_large_group_of_near_copies_is_compared_in_parts(spark):
    base = sentences(4, 1, 150)[0].split()
    rows = [(i, " ".join([*base[:i % 150], f"own{i}", *base[i % 150:]])) for i in range(700)]
    found = near_copies(documents(spark, rows), limit=32).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 699)}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (900, 900)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(201), 0), 500: 500, 501: 500, 900: 900}


@pytest.mark.parametrize("least", [1, 12, 30])
def test_repeated_lines(spark, least):
    lines = sentences(6, 12, 8)
    chance = random.Random(7)
    rows = [(i, "\n".join(chance.choice(lines) if chance.random() < 0.5 else sentences(100 * i + j, 1, 8)[0]
                          for j in range(6))) for i in range(40)] + ODD
    held = {i: words(text) for i, text in rows if i is not None}
    first = {}
    for i in sorted(held):
        for n in range(len(held[i]) - least + 1):
            first.setdefault(tuple(held[i][n:n + least]), (i, n))
    found = remove_repeated_passages(documents(spark, rows), least).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for row in found:
        if row.doc_id is None or row.text is None:
            assert row.text == texts[row.doc_id] and not row.removed
            continue
        own, gone = held[row.doc_id], {}
        for n in range(len(own) - least + 1):
            i, at = first[tuple(own[n:n + least])]
            if (i, at) != (row.doc_id, n):                    # the earliest one stays whole where both overlap
                for place in range(max(n, at + least) if i == row.doc_id else n, n + least):
                    gone.setdefault(place, set()).add(i)
        assert words(row.text) == [x for n, x in enumerate(own) if n not in gone]
        text, ids = texts[row.doc_id], []
        for span in row.removed:
            ids += [span.first_id] * len(words(text[span.start:span.end]))
        assert len(ids) == len(gone) and all(i in gone[n] for i, n in zip(ids, sorted(gone), strict=True))
        assert row.n_removed == sum(span.end - span.start for span in row.removed)


def test_repeated_passages_that_lines_do_not_show(spark):
    def clauses(seed, n):
        return [f"{t.capitalize()}{'.,;'[i % 3]}" for i, t in enumerate(sentences(seed, n, 7))]

    passage, own = " ".join(clauses(1, 9)), [" ".join(clauses(i, 12)) for i in range(10, 20)]
    inside = f"{own[1][:200]} {passage} {own[1][200:]}"        # begins and ends in the middle of a clause
    lines = passage.split(". ")
    changed = f"{own[2]}\n{'. '.join(lines[:2])}.\nAn own line, which nobody else has.\n{'. '.join(lines[2:])}\n{own[3]}"
    short = f"{own[4]} {' '.join(clauses(1, 3))} {own[5]}"     # 21 words in common
    rows = [(1, f"{own[0]} {passage}"), (2, inside), (3, changed), (4, short), (5, own[6])]
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert found[1].text == rows[0][1] and found[4].text == short and found[5].text == own[6]
    assert not {r.first_id for r in found.values() for r in r.removed} - {1}
    assert [inside[s.start:s.end] for s in found[2].removed] == [passage]
    assert found[2].text == f"{own[1][:200]} {own[1][200:]}"
    assert found[3].text == changed and not found[3].removed   # 28 and 35 words in a row


def test_repeated_passages_without_marks(spark):
    passage, own = sentences(1, 1, 50)[0], sentences(2, 8, 70)
    fewer = passage.split(" ", 1)[1]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} ({passage.upper()}), {own[3]}"),
            (3, f"{own[4]} {fewer} {own[5]}"), (4, f"{own[6]} {passage}")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: f"{own[2]} {own[3]}", 3: rows[2][1], 4: f"{own[6]} "}


@pytest.mark.parametrize("work", [exact_copies, near_copies, remove_repeated_passages])
def test_no_documents(spark, work):
    assert work(documents(spark, [])).collect() == []
