"""Fingerprints and embeddings against comparisons of all pairs; components against a plain search."""

import random

import numpy as np
import xxhash

from tidyhouse.llm.common import connected_components
from tidyhouse.llm.embedding_dedup import embedding_groups
from tidyhouse.llm.simhash import fingerprint, simhash_groups


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200 + i, 200 + (i + 1) % 7) for i in range(7)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(13)).collect()
    expected = components({x for link in links for x in link}, links)
    assert {r.node: r.root for r in found} == {k: v for k, v in expected.items() if k != v}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_by_hand():
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n\t") == 0
    assert fingerprint("One tWO") == xxhash.xxh64_intdigest(b"one two", 42)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b É", "b É b", "É b c")]
    assert fingerprint("A b\tÉ\nb c") == sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)


def test_simhash_groups_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " ", "w1", "W1", "x" * 100_000] + [" ".join(chance.choices(words, k=200)) for _ in range(15)]
    texts += [" ".join(chance.choice(words) if chance.random() < 0.004 else w for w in t.split()) for t in texts[6:] for _ in range(12)]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits string, component_id string").repartition(5)
    prints = [fingerprint(t) for t in texts]
    expected = components(range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2])
    assert len(set(expected.values())) < len(texts) - 20  # near copies do link
    assert {r.doc_id: r.component_id for r in simhash_groups(df).collect()} == expected
    assert simhash_groups(df.limit(0)).count() == 0


def test_embedding_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tidyhouse.llm.embedding_dedup.CELL_ROWS", 60)
    monkeypatch.setattr("tidyhouse.llm.embedding_dedup.BLOCK_ROWS", 32)
    chance = np.random.default_rng(3)
    base = chance.normal(size=(60, 8))
    vectors = [(base[i % 60] + chance.normal(size=8) * 0.1).tolist() for i in range(300)]
    vectors += vectors[:20] + [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0], [float("inf")] * 8]
    rows = [(i, v, None if i % 50 == 7 else i % 3) for i, v in enumerate(vectors)]
    usable = lambda v, l: l is not None and v and None not in v and np.isfinite(v).all() and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i, a, k in rows for j, b, l in rows[:i] if k == l and usable(a, k) and usable(b, l) and len(a) == len(b) and cosine(a, b) >= 0.98]
    expected = components(range(len(rows)), links)
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in found} == expected
    assert {r.vec_id: r.n_links for r in found} == {i: sum(i in link for link in links) for i in range(len(rows))}


def test_embeddings_without_an_id_of_their_own(spark):
    a, b = [1.0, 0.0], [0.0, 1.0]
    rows = [(7, a, 1), (7, b, 1), (None, a, 1), (3, [1.0, 0.01], 1), (5, b, 1), (None, [-1.0, 0.0], 1), (9, a, None)]
    found = embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    expected = [(7, 2, 3), (7, 1, 5), (None, 2, 3), (3, 2, 3), (5, 1, 5), (None, 0, None), (9, 0, 9)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
