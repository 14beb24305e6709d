"""Decontamination, near duplicates and the quality classifier against brute force and held-out rows."""

import random
from itertools import combinations

import numpy as np
import pytest

from tickframe.llm import near_duplicates
from tickframe.llm.components import connected_components
from tickframe.llm.decontamination import drop_contaminated, find_benchmark_windows
from tickframe.llm.near_duplicates import drop_near_duplicates, link_near_duplicates
from tickframe.llm.quality import classify_quality


def made_up_text(draw, n, vocabulary=300):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def test_windows_are_found_wherever_they_occur(spark):
    draw = random.Random(1)
    passage, short = made_up_text(draw, 14), "Only Three Words"
    items = [(1, passage), (1, passage), (20, short), (3, None), (4, ""), (None, "lonely")]
    texts = {
        1: f"x {passage.upper().replace(' ', ', ')} y",
        2: " ".join(passage.split()[:9]),
        3: f"{short} only three words",
        4: None,
        5: "",
        6: "lonely " * 3,
        7: " ".join(passage.split()[2:12]),
    }
    docs = spark.createDataFrame([(i, text, "old") for i, text in texts.items()], "doc_id long, text string, N_WORDS string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for pass_bytes in (32_000_000, 40):  # one pass, and several
        found = {r["doc_id"]: ([tuple(x) for x in r["hit_spans"]], r["item_ids"]) for r in find_benchmark_windows(docs, benchmark, pass_bytes=pass_bytes).collect()}
        assert found == {1: ([(1, 15)], ["1"]), 2: ([], []), 3: ([(0, 6)], ["20"]), 4: ([], []), 5: ([], []), 6: ([(0, 3)], []), 7: ([(0, 10)], ["1"])}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark, least_words=1).collect()} == {2, 4, 5}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {2, 3, 4, 5, 6}
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def near_copies(draw, base, n):
    for _ in range(n):
        words = base.split()
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        yield " ".join(words)


def brute_components(texts, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[a : a + size]) for a in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two three"]
    for n in (30, 80, 200):
        base = made_up_text(draw, n)
        texts += [base, base, *near_copies(draw, base, 25), made_up_text(draw, n)]
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame([(i, text, i) for i, text in texts.items()], "doc_id long, text string, component_id long")
    for size, percent in ((3, 90), (5, 80)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in link_near_duplicates(docs, shingle_words=size, percent=percent).collect()}
        assert found == brute_components(texts, size, percent)
    kept = {i for i, (_, component) in brute_components(texts, 5, 80).items() if i == component}
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == kept
    assert link_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_rows_link_no_other_documents(spark):
    draw = random.Random(6)
    base = made_up_text(draw, 100, 10**6).split()
    half = " ".join(base[:62] + made_up_text(draw, 38, 10**6).split())  # shares under half of the shingles
    texts = {1: " ".join(base), 2: half, 3: made_up_text(draw, 80), 4: " ".join(base[:-1])}
    rows = [(i, text) for i, text in texts.items() for _ in range(3 if i in (1, 2) else 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_components(texts, 5, 80)
    found = [(r["doc_id"], (r["n_shingles"], r["component_id"])) for r in link_near_duplicates(docs, shingle_words=5, percent=80).collect()]
    assert sorted(found) == sorted((i, expected[i]) for i, _ in rows)
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == [1, 2, 3]


def test_connected_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 100), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0) | {100: 50}


def test_classifier_rejects_junk_and_keeps_clean_text_it_has_not_seen(spark):
    draw = random.Random(3)
    parts = ["the", "an", "er", "in", "on", "ing", "ed", "th", "re", "st"]
    clean = lambda: " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(120)) + "."
    junk = lambda: " ".join(f"{word.upper()}$$#" for word in clean().split())
    rows = [(i, clean(), "en") for i in range(200)] + [(i, junk(), "en") for i in range(200, 240)] + [(300, None, "en"), (301, "", None), (302, clean(), None)]
    docs = spark.createDataFrame([(*row, "old") for row in rows], "doc_id long, text string, lang string, accepted string")
    labels = spark.createDataFrame([(i, 1, 0 if i % 10 else None) for i in range(100)] + [(i, 0, 0) for i in range(200, 220)], "doc_id long, quality int, toxic int")
    accepted = {r["doc_id"]: r["accepted"] for r in classify_quality(docs, labels).collect()}
    assert all(accepted[i] for i in accepted if i < 200 or i >= 300)
    assert not any(accepted[i] for i in range(200, 240))
    assert all(r["accepted"] for r in classify_quality(docs, labels.limit(0)).collect())
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_classifier_rejects_ordinary_words_repeated_over_and_over(spark):
    draw = random.Random(4)
    rows = [(i, made_up_text(draw, 150), "en") for i in range(120)]
    rows += [(i, " ".join(f"w{draw.randrange(300)} " * 20 for _ in range(6)), "en") for i in range(200, 220)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    accepted = {r["doc_id"]: r["accepted"] for r in classify_quality(docs, labels).collect()}
    assert accepted == {i: i < 200 for i, _, _ in rows}


def test_each_of_many_languages_has_its_own_threshold(spark):
    draw = random.Random(5)
    languages = [f"l{i}" for i in range(40)]
    text = lambda language: " ".join(f"{language}{draw.randrange(50)}" for _ in range(60))
    rows = [(100 * at + i, text(language), language) for at, language in enumerate(languages) for i in range(25)]
    rows += [(10_000 + at, text(languages[at - 1]), language) for at, language in enumerate(languages)]  # in another language than they say
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i, _, _ in rows if i < 10_000 and i % 100 < 22], "doc_id long, quality int, toxic int")
    judged = classify_quality(docs, labels).collect()
    assert {r["doc_id"]: r["accepted"] for r in judged} == {i: i < 10_000 for i, _, _ in rows}
    assert len({r["highest"] for r in judged}) == len(languages)


def _linked(n, links):
    """The least position that links lead to, per position."""
    found = list(range(n))
    for _ in range(n):
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_every_order_filters_pairs_and_no_link_is_lost(percent):
    draw = np.random.default_rng(percent)
    sets = []
    for _ in range(40):  # made-up sets: families of near copies, and some that are too short for any link
        base = draw.choice(400, draw.integers(1, 60), replace=False)
        sets += [np.unique(np.concatenate([draw.permutation(base)[: max(1, len(base) - draw.integers(0, 6))], draw.choice(400, draw.integers(0, 4))])) for _ in range(4)]
    sets += sets[:20]
    sets = [sets[i] for i in draw.permutation(len(sets))]
    frequency = np.bincount(np.concatenate(sets), minlength=400)
    rarest_first = [x[np.lexsort((x, frequency[x]))] for x in sets]
    sizes, bounds = np.array([len(x) for x in sets]), np.cumsum([0, *map(len, sets)])
    for blocks in (np.zeros(len(sets), int), np.repeat([0, 1], len(sets) // 2)):
        near = [
            (a, b) for a in range(len(sets)) for b in range(a + 1, len(sets))
            if (blocks[a] != blocks[b] or not blocks.any()) and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
        ]
        found = near_duplicates.find_links(sizes, bounds, np.concatenate(rarest_first), blocks, percent)
        assert set(found) <= set(near) and near
        assert _linked(len(sets), found) == _linked(len(sets), near)


def test_a_chain_of_loosely_related_sets_is_not_compared_pair_by_pair(monkeypatch):
    compared = []
    count = near_duplicates._common
    monkeypatch.setattr(near_duplicates, "_common", lambda *given: compared.append(len(given[-1])) or count(*given))
    n, hashes = 1000, np.random.default_rng(3).permutation(100_000)
    chain = np.concatenate([hashes[30 * i : 30 * i + 100] for i in range(n)])  # neighbours share 70 of 100 elements
    bounds = np.arange(n + 1) * 100
    assert near_duplicates.find_links(np.full(n, 100), bounds, chain, np.zeros(n, int), 80) == []
    assert sum(compared) < 2 * n
