"""The hidden Markov tagger: exact paths and chances, and what it learns from posts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from starforge.operators.markov import estimate, improve, likeliest, model_of
from starforge.plans import text
from starforge.session import read_table


@pytest.mark.parametrize("seed", range(5))
def test_paths_and_chances_equal_all_paths_tried(seed):
    chance = np.random.default_rng(seed)
    model = model_of(chance.random(3), chance.random((3, 3)) ** 4, chance.random((6, 3)) ** 4)
    lengths = np.array([3, 1, 5, 2, 5])
    symbols = chance.integers(0, 6, lengths.sum())
    state, moves, total = estimate(model, symbols, lengths)
    path = likeliest(model, symbols, lengths)
    expected_moves, expected_total = np.zeros((3, 3)), 0.0
    for end, n in zip(np.cumsum(lengths), lengths, strict=True):
        seen, chances = symbols[end - n:end], {}
        for way in product(range(3), repeat=n):
            p = model.start[way[0]] * np.prod([model.symbol[s, w] for s, w in zip(seen, way, strict=True)])
            chances[way] = p * np.prod([model.move[a, b] for a, b in zip(way, way[1:], strict=False)])
        whole = sum(chances.values())
        expected_total += np.log(whole)
        assert tuple(path[end - n:end]) == max(chances, key=chances.get)
        for i in range(n):
            by_state = [sum(p for way, p in chances.items() if way[i] == s) / whole for s in range(3)]
            assert np.allclose(state[end - n + i], by_state)
        for way, p in chances.items():
            for a, b in zip(way, way[1:], strict=False):
                expected_moves[a, b] += p / whole
    assert np.allclose(moves, expected_moves) and np.isclose(total, expected_total)


def test_unseen_posts_are_likelier_than_under_the_rules(spark, data_dir):
    posts = read_table(spark, f"{data_dir}/sf0.001", "forum_posts").union(
        read_table(spark, f"{data_dir}/sf0.01", "forum_posts"))
    tokens = text.tokenize_posts(posts).withColumn("part", text.F.crc32("post_id") % 4).checkpoint()
    rules = text.starting_tagger(tokens.where("part > 0"), 2000)
    learned = text.learn_tagger(tokens.where("part > 0"), vocabulary=2000)
    assert learned.words == rules.words
    unseen = text.numbered_sentences(tokens.where("part = 0"), rules)
    before, after = (improve(unseen, t.model, t.model, 0.0)[1] for t in (rules, learned))
    assert before < after < 0


def test_tags_follow_from_the_neighbours(spark):
    # Invented posts in which the same words are nouns after an article and verbs after "to".
    lines = ["We want to plan the walk.", "They have to walk.", "The plan was good.", "She had a plan to walk there!",
             "He will plan it.", "I saw the walk, the plan and the old bridge of Arden."] * 20
    posts = spark.createDataFrame([(str(i), (line, None if i % 2 else "")) for i, line in enumerate(lines)]
                                  + [("none", (None, None))],
                                  "post_id string, data struct<title:string,selftext:string>")
    tagged = text.tag_tokens(posts).where("post_id < '6' and length(post_id) = 1").collect()
    tags = {(r.post_id, r.pos): (r.token, r.tag) for r in tagged}
    assert tags["0", 3] == ("plan", "VB") and tags["0", 5] == ("walk", "NN")
    assert tags["2", 1] == ("plan", "NN") and tags["4", 2] == ("plan", "VB")
    assert tags["5", 12] == ("Arden", "NNP") and tags["5", 13] == (".", ".")
    assert text.proper_noun_counts(text.tag_tokens(posts)).collect() == [("Arden", 20)]


def test_posts_become_python_objects_few_at_a_time():
    batch = pa.RecordBatch.from_pylist([{"tokens": [{"token": f"w{i % 9}", "first": True, "tag": "NN"}]} for i in range(5000)])
    got = list(text.numbered_batches(iter([batch]), text.Tagger({"w3": 0}, None)))
    assert max(b.num_rows for b in got) <= 512 and sum(b.num_rows for b in got) == 5000
    assert pa.Table.from_batches(got).column("symbols").to_pylist()[3] == [0]


def test_tagging_takes_one_python_process_for_each_task(spark):
    posts = spark.createDataFrame([("1", ("An invented post.", None))],
                                  "post_id string, data struct<title:string,selftext:string>")
    tagger = text.starting_tagger(text.tokenize_posts(posts))
    plan = text.tag_tokens(posts, tagger)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
