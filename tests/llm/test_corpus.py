"""Language, quality, contamination, packing, archives, page texts and the language model."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from starforge.llm import language, line_quality, packing
from starforge.llm.contamination import find_contamination
from starforge.llm.filters import golomb_decode
from starforge.llm.language_model import _messages, context_words, score_texts
from starforge.llm.page_text import extract_text
from starforge.llm.restaurants import Hierarchy, Seating, Totals, draw_tables
from starforge.llm.web_archives import open_folder, read_archives, read_seek_table, write_archives
from starforge.session import read_table
from tests.llm.texts import ODD, documents, sentences, words


def test_contamination(spark):
    items = [(1, sentences(1, 1, 30)[0]), (2, sentences(2, 1, 12)[0]), (3, "short item of six words here"), (4, "one"),
             (5, None), (6, ""), (7, sentences(1, 1, 30)[0]), (8, "a b c d e")]
    own = sentences(9, 30, 40)
    rows = [(i, f"{t} {' '.join(items[i % 2][1].split()[i % 5:i % 5 + 7 + i % 9])} {t[:30]}") for i, t in enumerate(own)]
    rows += [(50, "x Short ITEM of six, words here y"), (51, "one"), (52, "a b c d e f"), *ODD[:8]]
    passages = defaultdict(set)
    for item, text in items:
        w = words(text)
        for a in range(len(w) - min(10, len(w)) + 1 if w else 0):
            passages[tuple(w[a:a + 10])].add(str(item))
    expected = {}
    for doc, text in rows:
        w, hit, named = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for a in range(min(len(w) - size + 1, 2000)):
                if tuple(w[a:a + size]) in passages:
                    hit |= set(range(a, a + size))
                    named |= passages[tuple(w[a:a + size])]
        expected[doc] = (len(w), len(hit), len(named), sorted(named), bool(hit))
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(documents(spark, rows), bench)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert not any(r.contaminated for r in find_contamination(documents(spark, rows), bench.limit(0)).collect())

    alike = [(None, rows[5][1]), (None, own[3]), (7, rows[6][1]), (7, own[4]), (7, own[4])]
    found = find_contamination(documents(spark, alike), bench).collect()
    assert sorted((str(r.doc_id), r.n_words, r.contaminated) for r in found) == sorted(
        (str(i), len(words(t)), t in (rows[5][1], rows[6][1])) for i, t in alike)


def test_packing_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, " ".join(sentences(i, 1, random.Random(i).randrange(1, 900)))) for i in range(60)]
    rows += [r for r in ODD if r[0] not in (None, 908)] + [(950, "ends <|endoftext|> here<|endoftext|><|endof")]
    found = packing.pack_documents(documents(spark, rows), packing.read_vocabulary(path), step_tokens=4096).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces.pop(doc), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert not pieces
    lengths = []
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        lengths.append((at, held[0].tier))
    assert sum(n < tier for n, tier in lengths) <= 4 and all(n <= tier for n, tier in lengths)   # one for each task
    steps = Counter()
    for r in found:
        steps[r.step_id] += r.length
    assert max(steps.values()) <= 4096


def test_languages(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    model = language.fit_languages(docs.where("doc_id % 3 != 0"))
    found = language.identify_languages(docs.where("doc_id % 3 = 0"), model).where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    assert not any(r.rejected for r in found)
    rows = [*ODD, (1, "Совсем другой язык, которого нет среди изученных.")]
    odd = {r.doc_id: r for r in language.identify_languages(documents(spark, rows), model).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {900, 901, 902, 903}
    assert odd[1].rejected and odd[903].score == 0 and odd[904].key == "x"
    unknown = language.fit_languages(docs.limit(0))
    assert {r.rejected for r in language.identify_languages(docs.limit(9), unknown).collect()} == {False}


#: Texts made up for the test, in languages that the tables do not have.
UNLEARNED = {
    "italian": (
        "La mattina il fornaio apre la bottega prima dell'alba e prepara il pane per tutto il quartiere. Gli "
        "operai passano presto, comprano una pagnotta ancora calda e raccontano le notizie del giorno. Quando "
        "piove, qualcuno rimane sotto la tettoia e aspetta che smetta, mentre i bambini corrono verso la scuola "
        "con gli ombrelli aperti."),
    "finnish": (
        "Aamulla leipuri avaa kauppansa ennen auringonnousua ja leipoo leipää koko kaupunginosalle. Työläiset "
        "kulkevat ohi varhain, ostavat vielä lämpimän leivän ja kertovat päivän uutiset. Kun sataa, joku jää "
        "katoksen alle odottamaan sateen loppumista, ja lapset juoksevat kouluun sateenvarjot auki."),
    "polish": (
        "Rano piekarz otwiera sklep przed wschodem słońca i piecze chleb dla całej dzielnicy. Robotnicy przechodzą "
        "wcześnie, kupują jeszcze ciepły bochenek i opowiadają wiadomości dnia. Kiedy pada deszcz, ktoś zostaje "
        "pod daszkiem i czeka, aż przestanie, a dzieci biegną do szkoły z otwartymi parasolami."),
    "turkish": (
        "Sabahları fırıncı dükkânını gün doğmadan açar ve bütün mahalle için ekmek pişirir. İşçiler erkenden "
        "geçer, hâlâ sıcak olan ekmeği alır ve günün haberlerini anlatırlar. Yağmur yağdığında biri saçağın "
        "altında kalıp dinmesini bekler, çocuklar ise açık şemsiyelerle okula koşar."),
    "portuguese": (
        "De manhã o padeiro abre a loja antes do nascer do sol e faz pão para todo o bairro. Os operários passam "
        "cedo, compram um pão ainda quente e contam as notícias do dia. Quando chove, alguém fica debaixo do "
        "telhado à espera de que pare, enquanto as crianças correm para a escola com os guarda-chuvas abertos."),
    "chinese": (
        "早上，面包师在日出之前打开店门，为整个街区烤面包。工人们很早就经过这里，买一个还热着的面包，讲述当天的新闻。下雨的时候，有人留在屋檐下等雨停，孩子们撑着伞跑向学校。"),
}


def test_texts_in_unlearned_languages_are_rejected_and_clean_ones_stay(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.1", "documents")
    model = language.fit_languages(docs.where("doc_id % 5 != 0"))
    rows = [(name, part) for name, text in UNLEARNED.items() for part in (text, text * 20)]
    found = language.identify_languages(spark.createDataFrame(rows, "name string, text string"), model).collect()
    assert [r.name for r in found if not r.rejected] == []
    clean = language.identify_languages(docs.where("doc_id % 5 = 0 and lang is not null"), model)
    assert clean.where("rejected").select("doc_id", "score", "text").collect() == []


def test_quality(spark, data_dir):
    docs, labels = (read_table(spark, f"{data_dir}/sf0.01", t) for t in ("documents", "labels"))
    model = line_quality.fit_quality(docs, labels.where("doc_id % 3 != 0"))
    found = line_quality.score_quality(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.95 * len(found)
    odd = line_quality.score_quality(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    nothing = line_quality.fit_quality(docs, labels.limit(0))
    assert {r.score for r in line_quality.score_quality(docs.limit(5), nothing).collect()} == {0.5}


def test_forward_backward_equals_enumeration():
    chance = np.random.default_rng(1)
    unary, step = chance.normal(size=7), chance.normal(size=(2, 2))
    bounds = np.array([0, 4, 4, 7])
    good, pairs = line_quality.forward_backward(unary, step, bounds)
    expected, moves = np.zeros(7), np.zeros((2, 2))
    for a, b in ((0, 4), (4, 7)):
        total = 0
        each, each_moves = np.zeros(b - a), np.zeros((2, 2))
        for code in range(2 ** (b - a)):
            y = [code >> i & 1 for i in range(b - a)]
            weight = np.exp(sum(u * v for u, v in zip(unary[a:b], y)) + sum(step[i, j] for i, j in zip(y, y[1:])))
            total += weight
            each += weight * np.array(y)
            for i, j in zip(y, y[1:]):
                each_moves[i, j] += weight
        expected[a:b], moves = each / total, moves + each_moves / total
    assert np.allclose(good, expected) and np.allclose(pairs, moves)


def test_restaurant_chances_add_up_to_one():
    chance = np.random.default_rng(2)
    counts = chance.zipf(1.6, 4 * 50).clip(0, 500) * (chance.random(200) < 0.5)
    types = int((np.bincount(np.tile(np.arange(50), 4), counts) > 0).sum())
    h = Hierarchy(counts.reshape(4, 50).sum(axis=1), types, 0.6, 0.4)
    part = Seating(counts, np.repeat(np.arange(4), 50), np.tile(np.arange(50), 4), np.full(50, -1))

    def totals():
        tables, shared, (customers, root) = np.split(part.totals(4), [4, 8])
        return Totals(tables, customers, root, shared, shared)

    now = totals()
    for _ in range(3):
        next(part.sweeps(h, [now], chance))
        now = totals()
    unseen = (h.strength + h.discount * now.tables) / (h.strength + h.customers) * (
        (h.strength + h.root_discount * now.root_tables) / (types + 1) / (h.strength + now.root_customers))
    known = np.bincount(part.word, counts)[part.word] > 0
    assert np.allclose(np.bincount(part.context, part.chances(h, now) * known) + unseen, 1)


def test_tables_are_drawn_from_their_distribution():
    drawn = draw_tables(np.full(200_000, 3), 0.7, 0.5, np.random.default_rng(3))
    weight = np.array([0.5 * 1.5 * 0.7, (0.5 + 1.0) * 0.7 ** 2, 0.7 ** 3])      # ways to seat three customers
    assert np.allclose(np.bincount(drawn)[1:] / len(drawn), weight / weight.sum(), atol=0.005)
    many = draw_tables(np.array([0, 1, 10_000]), 0.7, 0.5, np.random.default_rng(4))
    assert many[:2].tolist() == [0, 1] and 1 <= many[2] <= 10_000


def test_many_tables_are_drawn_as_few_are():
    ways = np.array([1.0])                                   # to seat n customers at m tables, m from 1
    for n in range(1, 60):
        ways = np.append(ways * (n - 0.6 * np.arange(1, n + 1)), 0) + np.append(0, ways)
        ways /= ways.max()
        if n + 1 in (4, 12, 24, 25, 60):
            for weight in (0.05, 0.5, 4.0):
                odds = ways * weight ** np.arange(1, n + 2)
                drawn = draw_tables(np.full(40_000, n + 1), weight, 0.6, np.random.default_rng(n))
                assert abs(drawn.mean() / (odds @ np.arange(1, n + 2) / odds.sum()) - 1) < 0.04


def test_language_model(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents").selectExpr("doc_id", "text", "doc_id % 5 = 1 as held_out")
    odd = documents(spark, ODD).selectExpr("doc_id + 10000", "text", "null")
    shared = spark.createDataFrame([(1, "one text", None), (1, "of two", None), (1, "of two", None)], docs.schema)
    rows = docs.union(odd).union(shared).collect()
    found = score_texts(docs.union(odd).union(shared), per_owner=20_000).collect()
    ascii_ids = {r.doc_id for r in rows} - {r.doc_id for r in rows if not (r.text or "").isascii()}
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in rows)
    assert (Counter((r.doc_id, r.n_tokens) for r in found if r.doc_id in ascii_ids)
            == Counter((r.doc_id, len((r.text or "").split()) + 1) for r in rows if r.doc_id in ascii_ids))
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert {r.train_tokens for r in held} == {sum(r.n_tokens for r in found if not r.held_out)}
    assert score_texts(docs.limit(0)).collect() == []


def plain_scores(texts, held, sweeps, chance):
    """The same model with every customer seated singly, by Gibbs sampling one at a time."""
    tokens = [[*t.split(), ""] for t in texts]
    seen = Counter(w for t, h in zip(tokens, held, strict=True) if not h for w in t)
    keep = {"", *[w for w, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0])) if w][:math.isqrt(sum(seen.values()))]}
    uses = []
    for t in tokens:
        last, mine = "", []
        for w in t:
            mine.append((last, w))
            last = w if w in keep else last
        uses.append(mine)
    learned = [u for mine, h in zip(uses, held, strict=True) if not h for u in mine]
    pairs, spread = Counter(learned), Counter(w for _, w in set(learned))

    def discount(values):
        once, twice = (list(values).count(n) for n in (1, 2))
        return min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)

    d, top = discount(pairs.values()), discount(n for w, n in spread.items() if w not in keep)
    rooms, root = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    size, tables = Counter(), Counter()                      # customers and tables of each context, and of the root (None)

    def above(w):
        return ((sum(root[w]) - top * len(root[w]) + (1 + top * tables[None]) / (len(seen) + 1)) / (1 + size[None]))

    def sit(room, key, w, cut, new):
        odds = [n - cut for n in room[w]] + [new]
        at = chance.choices(range(len(odds)), odds)[0]
        size[key] += 1
        if at < len(room[w]):
            room[w][at] += 1
            return False
        room[w].append(1)
        tables[key] += 1
        return True

    def leave(room, key, w):
        at = chance.choices(range(len(room[w])), room[w])[0]
        size[key] -= 1
        room[w][at] -= 1
        if room[w][at]:
            return False
        del room[w][at]
        tables[key] -= 1
        return True

    total = [[0.0] * len(mine) for mine in uses]
    for sweep in range(sweeps):
        for c, w in learned:
            if sweep and leave(rooms[c], c, w):
                leave(root, None, w)
            if sit(rooms[c], c, w, d, (1 + d * tables[c]) * above(w)):
                sit(root, None, w, top, (1 + top * tables[None]) / (len(seen) + 1))
        if sweep >= sweeps // 2:
            for mine, sums in zip(uses, total, strict=True):
                for i, (c, w) in enumerate(mine):
                    held_by = rooms[c][w]
                    sums[i] += (sum(held_by) - d * len(held_by) + (1 + d * tables[c]) * above(w)) / (1 + size[c])
    return [sum(math.log10(x / (sweeps - sweeps // 2)) for x in sums) for sums in total]


def test_scores_agree_with_a_plain_sampler(spark):
    chance = random.Random(11)
    texts = [" ".join(f"often{chance.randrange(44)}" if chance.random() < 0.8 else f"rare{chance.randrange(200)}"
                      for _ in range(24)) for _ in range(50)] * 2 + ["new words only", ""]
    held = [i % 5 == 1 for i in range(len(texts))]
    rows = [(i, t, h) for i, (t, h) in enumerate(zip(texts, held, strict=True))]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), sweeps=6, burn_in=3)
    expected = plain_scores(texts, held, 30, random.Random(5))
    used = Counter(w for t, h in zip(texts, held, strict=True) if not h for w in [*t.split(), ""])
    for r in found.collect():
        assert abs(r.score - expected[r.doc_id]) < 0.05 * abs(expected[r.doc_id]) + 0.1
        tokens = [*texts[r.doc_id].split(), ""]
        assert r.n_known == sum(w in used for w in tokens)
        alone = sum(math.log10((used[w] + 0.5) / (used.total() + 0.5 * (len(used) + 1))) for w in tokens)
        assert r.base_score == pytest.approx(alone, rel=1e-6)


def test_contexts_are_the_most_used_words_and_grow_with_the_texts(spark):
    rows = [(i, f"{'often ' * 5}now Now {t}") for i, t in enumerate(sentences(6, 40))]
    few, many = context_words(documents(spark, rows[:4])), context_words(documents(spark, rows).repartition(3), most=50)
    assert many.words[:3].tolist() == few.words[:3].tolist() and many.counts[:3].tolist() == [40, 200, 80]
    assert [len(x.words) for x in (few, many)] == [math.isqrt(x.tokens) + 1 for x in (few, many)]


def test_words_that_every_owner_gets_cost_little(spark):
    draw = random.Random(5)
    texts = [(i, " ".join(f"w{int(3000 * draw.random() ** 3)}" for _ in range(400)), False, i) for i in range(1500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, held boolean, mark long").coalesce(1)
    sent = _messages(docs, context_words(docs), 20, 2_000_000).where("owner >= 0").toArrow()
    held = [column for name in ("words", "rare") for column in sent.column(name).to_pylist()]
    assert sum(map(len, held)) < 3 * sum(len(golomb_decode(x)) for x in held)


def test_held_out_texts_do_not_change_the_model(spark):
    learned = [(i, t, False) for i, t in enumerate(sentences(7, 30))]
    kind = "doc_id long, text string, held_out boolean"
    alone = score_texts(spark.createDataFrame(learned, kind)).collect()
    beside = score_texts(spark.createDataFrame([*learned, (99, "quite new " * 500, True)], kind)).collect()
    assert {(r.doc_id, round(r.score, 6)) for r in alone} == {(r.doc_id, round(r.score, 6)) for r in beside
                                                            if r.doc_id != 99}


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>
<div>Join our {site} club today</div><nav><ul><li><a href=/>Home</a></ul></nav><script>if (a < b) "</p>"</script>
<article><h1>Head &amp; more</h1><p>First <b>par</b>t {n}.<br>Next&nbsp;line<p>Second   &lt;one&gt;
<aside>Buy</aside><p class="related notes">Notes<p class="ad">Ad<div class="comments">Nice!</div></article><div>Only here {n}</div><footer>&copy;</footer></body></html>"""


def test_page_text(spark):
    rows = [(i, f"https://{'a' if i % 2 else 'b'}.example.com/{i}", PAGE.format(site="ab"[i % 2], n=i)) for i in range(20)]
    rows += [(50, None, "<p>lone"), (51, "x", None), (52, "https://c.example.com", ""), (53, "https://a.example.com", "<<>&")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(20):
        assert found[i].text == f"Head & more First part {i}. Next line Second <one> Notes"
        assert found[i].n_chars == len(found[i].text)
    assert [found[i].text for i in (50, 51, 52)] == ["lone", "", ""]
    assert len(found) == len(rows)


@pytest.mark.parametrize("most", [0, 1000])
def test_a_notice_is_template_however_large_its_host_is(spark, most):
    rows = [(i, f"https://a.example.com/{i}", f"<body>{'<div>Sale on <p>now</div>' if i < 6 else ''}<p>Story {i}")
            for i in range(100)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), max_broadcast=most)
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Story {i}" for i in range(100)}


def test_copied_pages_without_an_article_element_keep_their_text(spark):
    page = "<html><body><div>Our club</div><nav>Home</nav><div><h1>Story {0}</h1><p>Part {0}</div></body></html>"
    rows = [(i, f"https://a.example.com/{i}", page.format(max(i, 20))) for i in range(40)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {max(i, 20)} Part {max(i, 20)}" for i in range(40)}


def test_archives(spark, out):
    rows = [(i, f"http://example.com/{i}", f"<p>{sentences(i % 30, 1)[0]}") for i in range(50)]
    rows += [(60, None, None), (61, "http://example.com/a b", ""), (None, "u", ""), (62, "u", "x" * 400_000)]
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{out}/warc",
                           "2020-01-01T00:00:00Z", frame_size=4000)
    found = {r.page_id: r for r in read_archives(index).collect()}
    first = {}
    for i, _, html in rows:
        if i is not None:
            first.setdefault(html or "", i)
    for i, _, html in rows:
        payload = (html or "").encode()
        refers = first[html or ""] if first[html or ""] != i else None
        assert (found[i].payload_bytes, found[i].refers_to) == (len(payload), refers)
        assert found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[i].record_type == ("response" if refers is None else "revisit")
    for path in {r.path for r in index.collect()}:
        system, inner = open_folder(path)
        with system.open_input_file(inner) as file:
            whole = zstandard.ZstdDecompressor().stream_reader(file.read(), read_across_frames=True).read()
        assert len(whole) == sum(size for _, size in read_seek_table(path))


@pytest.mark.parametrize("rows", [[], [*ODD, *enumerate(sentences(1, 20)), (30, sentences(1, 1)[0] + " more")]])
def test_pipeline_on_odd_rows(spark, out, rows):
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(1, "tie one"), (None, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, out).collect()}
    assert left - {0, 30} == ({906, 907, None, 908, *range(1, 20)} if rows else set())
    assert len(left & {0, 30}) == bool(rows)                   # near copies of each other: one stays


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    texts = sentences(3, 6)
    near = [(1, texts[0]), (1, texts[1]), (None, texts[1] + " more"), (None, texts[2])]
    left = [r.text for r in corpus_pipeline.one_of_near_copies(spark, documents(spark, near), "").collect()]
    assert len(left) == 3 and {texts[0], texts[2]} < set(left)


def test_a_language_of_one_copied_text_is_learned(spark):
    copied, others = sentences(40, 1)[0], sentences(41, 60)
    rows = [(copied, "copied")] * 3000 + [(t.replace("a", "ö").replace("e", "ü"), "other") for t in others]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == ["copied", "other"]


def test_equal_texts_go_also_where_rows_share_an_id(spark):
    rows = [(1, "a b c"), (2, "ab c"), (2, "own text"), (None, "abc"), (3, "x  y"), (3, "xy"), (4, "same row"), (4, "same row"),
            (None, "no id"), (None, "no  id"), (5, None), (6, "")]
    left = corpus_pipeline.one_of_equal_texts(spark, documents(spark, rows), "")
    assert left.columns == ["doc_id", "text", "key", "score", "n"]
    assert sorted(((r.doc_id or 0, r.text) for r in left.collect()), key=str) == [
        (0, "no  id"), (1, "a b c"), (2, "own text"), (3, "x  y"), (4, "same row"), (5, None)]
