import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from ledger_aging.llm import near_duplicates as near
from ledger_aging.llm import repeated_phrases as phrases
from ledger_aging.llm.components import connected_components
from ledger_aging.llm.decontamination import find_benchmark_items
from tests.llm.texts import BLANK_WORD, corpus, documents, words


@pytest.mark.parametrize("block_bytes", [12 << 20, 3_000])
def test_repeated_phrases_match_a_plain_search(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(phrases, "SHARD_BYTES", block_bytes // 3)
    last = 2**63 - 1
    first, expected = {}, []
    for doc_id, text in sorted(corpus(), key=lambda r: last if r[0] is None else r[0]):
        found, gone = re.findall(BLANK_WORD, text or ""), set()
        for i in range(len(found) - 12):
            if first.setdefault(tuple(found[i : i + 13]), doc_id or 0 if doc_id is not None else last) < (last if doc_id is None else doc_id):
                gone.update(range(i, i + 13))
        expected.append((doc_id, len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone)))
    got = [tuple(r) for r in phrases.remove_repeated_phrases(documents(spark)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_near_duplicate_groups_match_a_plain_comparison(spark):
    texts = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for i, (_, t) in enumerate(corpus())}
    bags = {i: Counter(tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))) for i, w in texts.items() if w}
    group = {i: i for i in texts}
    for a, b in combinations(bags, 2):
        if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total():
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    rows = [(i, t) for i, (_, t) in enumerate(corpus())]
    got = near.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in got} == group
    assert all(r.class_size == Counter(group.values())[r.class_id] for r in got)
    assert sum(r.kept for r in got) == len(set(group.values()))
    assert near.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_large_groups_of_near_copies_stay_whole(spark):
    base = words(5, 200)
    rows = [(i, " ".join([*base[: i % 190], f"x{i}", *base[i % 190 + 1 :]])) for i in range(300)]
    assert {(r.class_id, r.class_size) for r in near.near_duplicates(documents(spark, rows)).collect()} == {(0, 300)}


def test_links_beside_the_central_text_are_found(spark):
    """Texts around one base: pairs that are alike, though neither is like the most central text."""
    base = words(6, 300, 10_000)
    rows = [(i, " ".join(base[:i] + [f"y{i}"] + base[i + 1 :])) for i in range(100, 140)]
    for i in range(20):
        far = [*base[: 200], *words(900 + i, 100, 10_000)]
        rows += [(500 + 2 * i, " ".join(far)), (501 + 2 * i, " ".join([*far[:290], "z", *far[291:]]))]
    got = {r.doc_id: r.class_id for r in near.near_duplicates(documents(spark, rows)).collect()}
    assert got == {i: 100 for i in range(100, 140)} | {500 + i: 500 + i // 2 * 2 for i in range(40)}


def test_darts_agree_as_often_as_texts_are_similar():
    draw = np.random.default_rng(3)
    agreed, similar = [], []
    for i in range(80):
        a = draw.integers(1, 6, 200)
        b = np.where(draw.random(200) < 0.3, draw.integers(1, 6, 200), a)
        values = np.tile(draw.integers(1, 2**63, 200, dtype=np.uint64), 2)
        one, other = near._signatures(np.repeat([0, 1], 200), values, np.concatenate([a, b]), 2)
        agreed.append((one == other).mean())
        similar.append(np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.02


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_benchmark_items_match_a_plain_search(spark):
    passage, held = words(2, 30), words(3, 12)
    items = [(1, " ".join(passage)), (2, " ".join(passage[5:20]).upper()), (3, "One, two"), (4, None), (5, ""), (6, "never seen " * 8), (1, " ".join(passage)), (None, " ".join(held))]
    rows = [*corpus(), (80, "x " + " ".join(held) + " one two one two"), (81, "-".join(passage[3:13])), (82, " ".join(passage[3:12]))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        found = word.findall((text or "").lower())
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i : i + n])].add(item)
    expected = []
    for doc_id, text in rows:
        found, hit, ids = word.findall((text or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if (w := tuple(found[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[w]
        expected.append((doc_id, len(found), len(hit), sorted(str(i) for i in ids if i is not None)))
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, words int")
    got = [tuple(r) for r in find_benchmark_items(documents(spark, rows), benchmark).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert {r.n_hit for r in find_benchmark_items(documents(spark, rows), benchmark.limit(0)).collect()} == {0}
