"""Near copies, repeated lines and benchmark passages against plain versions."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute
from vitrine.llm import decontaminate, lines, near_copies
from vitrine.llm.components import connected_components
from vitrine.llm.scan import pieces

TEXT = "doc_id long, text string, id string, size int"


def _variants(rng, sizes, copies, vocabulary=200):
    words = [f"w{i}" for i in range(vocabulary)]
    for base in [rng.choices(words, k=n) for n in sizes]:
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 8])):
                text[rng.randrange(len(text))] = rng.choice(words)
            yield " ".join(text)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(frame, size, percent):
    texts = [None, "", " ", "a", "A b", "a  b", "a", "a b c", *_variants(random.Random(2), (12, 25, 60, 148, 400), 50)]
    rows = list(enumerate(texts))
    found = near_copies.group(frame([(i, t, "x", 1) for i, t in rows], TEXT), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute.near_copies(rows, size, percent)
    assert len(found) == len(rows)


def test_memory_for_n_gram_sets_does_not_follow_the_batch():
    rng = np.random.default_rng(1)
    texts = pa.array([" ".join(map(str, rng.integers(0, 99999, 300))) for _ in range(5000)])
    tracemalloc.start()
    for piece in pieces(texts):
        near_copies._blocks(*near_copies._shingles(piece.data, piece.bounds, 5), 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 8 << 20 and peak < 50 << 20


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_an_index_key_and_others_hardly_ever(percent):
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        common = int(rng.integers(1, 120))
        other = common * (100 - percent) // percent
        items = rng.integers(0, 1 << 64, common + other, dtype=np.uint64)
        cut = common + int(rng.integers(0, other + 1))
        pair = [np.unique(items[:cut]), np.unique(np.concatenate([items[:common], items[cut:]]))]
        keys, owner = near_copies._blocks(np.concatenate(pair), np.cumsum([0, *map(len, pair)]), percent)
        assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size
    sets = np.sort(rng.integers(0, 1 << 64, (1000, 300), dtype=np.uint64))
    keys = near_copies._blocks(sets.ravel(), np.arange(1001) * 300, percent)[0]
    assert len(keys) - len(np.unique(keys)) < 1000


def test_long_chains_become_one_component(frame):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (7, 7), (3, 4)]
    found = {r.id: r.component for r in connected_components(frame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 3: 3, 4: 3, 5: 3}


@pytest.mark.parametrize("min_words, percent", [(5, 80), (1, 60)])
def test_repeated_lines_match_all_pairs(frame, min_words, percent):
    rng = random.Random(4)
    pool = [*_variants(rng, (5, 6, 9, 12, 25, 60, 148), 30), "", "a b c d e", "é é é é é"]
    texts = [None, "", "a\n\n\n", "a b c d e\na b c d e\n x",
             *("\n".join(rng.choices(pool, k=rng.randint(0, 6))) for _ in range(120))]
    rows = list(enumerate(texts))
    docs = frame([(i, t, "x", 1) for i, t in rows], TEXT)
    repeated = lines.repeated_lines(docs, min_words, percent)
    expected = brute.repeated_lines(rows, min_words, percent)
    assert {tuple(r) for r in repeated.collect()} == expected
    for row in lines.remove_lines(docs, repeated).collect():
        text = texts[row.doc_id]
        kept = None if text is None else "\n".join(
            x for n, x in enumerate(text.split("\n")) if (row.doc_id, n) not in expected)
        assert row.text == kept and row.id == "x"


def test_exact_repeats_go_however_short_they_are(frame):
    page = "Home\n\nAll rights reserved.\nthis line has more than five words\n天気がいいから散歩しましょう"
    texts = [page, page, "x\nHome\nhome\n Home\n\n \n \nx", "", "All rights reserved"]
    docs = frame([(i, t, "x", 1) for i, t in enumerate(texts)], TEXT)
    found = {r.doc_id: r.text for r in lines.remove_lines(docs, lines.repeated_lines(docs)).collect()}
    assert found == {0: page, 1: "", 2: "x\nhome\n Home\n\n \n ", 3: "", 4: "All rights reserved"}


@pytest.mark.parametrize("min_match,coverage", [(2, 0.6), (5, 0.3)])
def test_tiles_match_greedy_tiling_by_hand(frame, min_match, coverage):
    rng = random.Random(min_match)
    text = lambda most, pool: " ".join(rng.choices(pool, k=rng.randint(0, most)))
    pools = ["a", "aB", "abcdefgh"]
    items = [(i, text(14, pools[i % 3])) for i in range(12)] + [(12, None), (13, "a b c d e f g h")]
    texts = [(i, text(40, pools[i % 3])) for i in range(30)] + [(30, None), (31, "d e f g h x A b c d e")]
    texts += [(100 + i, f"x {t[len(t) // 2:]} y {t}") for i, t in items if t]
    found = decontaminate.find_passages(frame(texts, "doc_id bigint, text string"), frame(items, "item_id bigint, text string"),
                                        min_match, coverage).collect()
    expected = {}
    for d, t in texts:
        for i, item in items:
            tiles = brute.tiling(t or "", item or "", min_match)
            if tiles and sum(n for *_, n in tiles) >= coverage * len(brute.words(item)):
                expected[d, i] = tiles
    assert {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in found} == expected
    assert len(found) == len(expected) > 20


def test_reordered_benchmark_passages_are_found(frame):
    rng = random.Random(6)
    item = [f"q{i}" for i in range(40)]
    noise = lambda n: [f"n{rng.randrange(500)}" for _ in range(n)]
    docs = {
        1: noise(300) + item + noise(300),
        2: item[20:] + noise(50) + [w.upper() for w in item[:20]],
        3: noise(100) + item[:15] + noise(100),
        4: noise(400),
        5: item[:5] * 30,
    }
    benchmark = frame([(1, " ".join(item), 0), (2, None, 0), (3, "only four words here", 0)], "item_id long, text string, doc_id int")
    rows = frame([*((i, " ".join(w), "x", 1) for i, w in docs.items()), (6, None, "x", 1), (7, "", "x", 1)], TEXT)
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(rows, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1)}
    assert found[1, 1].coverage == 1 and [tuple(t) for t in found[1, 1].tiles] == [(300, 0, 40)]
    assert sorted(tuple(t) for t in found[2, 1].tiles) == [(0, 20, 20), (70, 0, 20)]


def test_texts_that_repeat_one_word_have_few_matches(frame):
    texts = [(1, "a " * 40_000), (2, "a b " * 3_000), (3, "b " * 900)]
    items = [(1, "a " * 2_000), (2, "a b " * 500)]
    found = decontaminate.find_passages(frame(texts, "doc_id bigint, text string"), frame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id): [tuple(t) for t in r.tiles] for r in found.collect()} == {
        (1, 1): [(0, 0, 2_000)], (2, 2): [(0, 0, 1_000)]}


def test_empty_tables(frame):
    empty = frame([], TEXT)
    assert near_copies.group(empty).count() == 0
    assert lines.remove_lines(empty, lines.repeated_lines(empty)).count() == 0
    assert decontaminate.find_passages(empty, frame([], "item_id long, text string")).count() == 0
