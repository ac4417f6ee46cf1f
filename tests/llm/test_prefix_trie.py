"""The trie against one built beginning by beginning."""

import hashlib
import random
from collections import defaultdict

from tidyhouse.llm import prefix_trie as trie


def nodes_of(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
        ends[path].append(conv_id)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    smallest = lambda path: min((i for i in members[path] if i is not None), default=None)
    sums, rows = {}, []
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        below = [sums[child] for child in children[path]]
        sums[path] = (sum(n for n, _ in below) or 1, own + sum(s for _, s in below))
        ids = ",".join(str(i) for i in sorted(i for i in ends[path] if i is not None))
        rows.append((smallest(path), len(path), smallest(path[:-1]) if path else None, len(members[path]), len(children[path]), *sums[path],
                     hashlib.sha256(ids.encode()).hexdigest()))
    return rows


def found(spark, conversations, tasks=5):
    rows = spark.createDataFrame(conversations, "conv_id long, turns array<struct<role: string, text: string>>").repartition(tasks)
    return [(*r[:-1], r.ends.hex()) for r in trie.prefix_trie(rows).collect()]


def ordered(rows):
    return sorted(rows, key=lambda row: [(x is None, x or 0) for x in row[:-1]] + [row[-1]])


def test_nodes_equal_those_of_a_plain_trie(spark, monkeypatch):
    # Made-up turns; few words, so that many conversations begin alike.
    chance = random.Random(6)
    say = lambda: (chance.choice(["user", "assistant", None]), chance.choice(["a", "", None, "é" * 9, "日本 語", "a\nb"]))
    conversations = [(i, [say() for _ in range(chance.randint(0, 6))]) for i in range(400)]
    conversations += [(1000 + i, [("user", "hello")] * 3) for i in range(300)]  # many copies
    conversations += [(2000 + i, [("user", "hello"), ("assistant", str(i % 150))]) for i in range(300)]  # a common first turn
    conversations += [(5, [("user", "hello")]), (None, [("user", "alone")]), (7, None), (3000, [("user", "on")] * 70), (3001, [("user", "on")] * 69)]
    expected = ordered(nodes_of(conversations))
    assert ordered(found(spark, conversations)) == expected
    monkeypatch.setattr(trie, "PATHS_A_TASK", 4)  # several rounds
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ordered(found(spark, conversations)) == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tries_of_little_or_nothing(spark):
    assert found(spark, []) == []
    for conversations in ([(4, None)], [(4, []), (2, [])], [(4, [("", "ab")]), (3, [(None, "ab")])]):
        assert ordered(found(spark, conversations)) == ordered(nodes_of(conversations))
