"""Runs against a search of every period at every word."""

import random

import numpy as np

from tidyhouse.llm import periodic_runs
from tidyhouse.llm.periodic_runs import Grammar, find_runs, runs_of


def all_runs(words, least_words=24, least_periods=3):
    """(start, length, period) by looking at each period in turn."""
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping(chance, letters, size):
    """Made-up words with loops of all sizes, some inside others."""
    words = []
    while len(words) < size:
        part = [chance.choice(letters) for _ in range(chance.randint(1, 12))]
        words += part * chance.choice([1, 1, 2, 3, 5, 9]) + part[:chance.randint(0, len(part))]
        if chance.random() < 0.2:
            words += words[-chance.randint(1, 40):] * 3
    return words


def test_matches_extend_as_far_as_words_are_equal():
    chance = random.Random(1)
    for _ in range(30):
        text = np.array([98, *(chance.randint(0, 2) for _ in range(chance.randint(5, 200))), 99])
        pairs = [(x, y) for x, y in (sorted(chance.sample(range(1, len(text) - 1), 2)) for _ in range(200))]
        x, y = np.array(pairs).T
        for step in (1, -1):
            expected = []
            for a, b in pairs:
                n = 0
                while text[a + step * n] == text[b + step * n]:
                    n += 1
                expected.append(n)
            assert Grammar(text).matching(x, y, step).tolist() == expected


def test_runs_equal_a_search_of_every_period(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK_CANDIDATES", 50)
    chance = random.Random(2)
    for round_ in range(40):
        texts = [looping(chance, "ab" if round_ % 2 else "abcdefghij", chance.randint(0, 300)) for _ in range(chance.randint(1, 6))]
        texts += [[], list("a"), list("z" * 24), list("z" * 23)]
        chance.shuffle(texts)
        words = np.array([ord(w) for t in texts for w in t], np.int64)
        found = runs_of(words, np.array([len(t) for t in texts])).tolist()
        assert found == [[i, *run] for i, t in enumerate(texts) for run in all_runs(t)]


def test_found_runs_are_cut_to_one_period(spark):
    chance = random.Random(3)
    texts = [None, "", " \n", "one", "\tla " * 60_000, " A  b\x0bc\x0c" * 8 + "A\xa0b é"]
    texts += [chance.choice(" \n\t").join(looping(chance, ["é", "e", "E", "x1", "日本"], 150)) for _ in range(60)]
    rows = [(None if i == 7 else i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[-1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(4)
    expected = []
    for doc_id, text, _ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 60_000, 1)] if text and text.startswith("\tla") else all_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=order) == sorted(expected, key=order)
    assert find_runs(docs.limit(0)).count() == 0
