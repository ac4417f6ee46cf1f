"""Null ids, repeated rows and two texts under one id: every row is judged by its own text."""

import random
from collections import Counter

import corpus_pipeline
from tidyhouse.llm.simhash import simhash_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts(n):
    chance = random.Random(5)
    return [" ".join(chance.choices([f"w{i}" for i in range(300)], k=50)) for _ in range(n)]


def test_groups_of_rows_with_null_and_repeated_ids(spark):
    a, b, c, d, e, f = made_up_texts(6)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, d), (None, d), (3, d), (4, e), (4, f)]
    found = simhash_groups(spark.createDataFrame(rows, "doc_id long, text string"), keep=("text",)).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    of_text = {r.text: r.component_id for r in found}
    assert len({(r.text, r.component_id) for r in found}) == len(of_text) == len(set(of_text.values()))
    assert (of_text[a], of_text[b], of_text[d]) == (1, 2, 3) and None not in of_text.values()


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c, d = made_up_texts(4)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (None, c), (None, d)])


def test_mixing_copies_each_row_by_its_own_count(spark):
    # One source of two takes five sevenths of the words, so rows under one id get different numbers of copies.
    rows = [(None if i % 3 else 7, f"{i} " + "w " * (i % 5), "en", "ab"[i % 2], 1) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = Counter()
    for r in corpus_pipeline.mix_to_weights(spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    total = sum(len(r[1].split()) for r in rows)
    assert abs(words["a"] - total * 5 / 7) <= 5 and abs(words["b"] - total * 2 / 7) <= 5
