"""Toxicity, benchmark passages, licences and repeated lines on small made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from tidyhouse.llm.common import alphanumeric_words
from tidyhouse.llm.decontamination import contamination, decontaminate
from tidyhouse.llm.licenses import LicenceScanner, BASE_PHRASES, NOTICE_PHRASES, evaluate, scan_licences
from tidyhouse.llm.line_dedup import drop_repeated_lines
from tidyhouse.llm.reference_sql import LINE_DEDUP
from tidyhouse.llm.toxicity import FuzzyTrie, Lexicon, fit_toxicity


def test_trie_finds_exact_misspelled_and_continued_terms():
    trie = FuzzyTrie({"villain", "rat"}, {"grmb"})
    for word in ("villain", "rat", "grmbling"):
        assert trie.edits(word) == 0
    for word in ("vilain", "villlain", "vilaain", "villaim", "xvillain"):
        assert trie.edits(word) == 1
    for word in ("vlian", "cat", "villainous", "grm", ""):
        assert trie.edits(word) is None


def test_reported_speech_counts_less():
    count = Lexicon({"villain"}, set(), set()).counter()
    assert count("you villain")[0] == 1.0
    assert count('the word "villain" is old')[0] < 1.0 and count("she called him villain")[0] < 1.0
    assert count(None) == count("") == (0.0, 0.0)


def test_learned_scores_part_unseen_toxic_and_clean_texts(spark):
    # Made-up insults in made-up prose.
    chance = random.Random(4)
    prose = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(600):
        words = chance.choices(prose, k=60)
        if i % 5 == 0:
            for insult in chance.sample(["villain", "scoundrel", "rascal"], 2):
                words.insert(chance.randrange(60), insult)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(df, df.where("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in df.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows)
    odd = spark.createDataFrame([("you scoundral and vilain",), (None,), ("",)], "text string").select(model.score(F.col("text"))).collect()
    assert odd[0][0] > odd[1][0] == odd[2][0]
    empty = fit_toxicity(df, df.limit(0).select("doc_id", "toxic"))
    assert 0 <= df.limit(1).select(empty.score(F.col("text"))).first()[0] <= 1


def windows(words, size=10):
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) > size else {tuple(words)} - {()}


@pytest.mark.parametrize("block_words", [100_000, 12])  # one pass, and several
def test_contamination_equals_a_search_for_every_window(spark, block_words):
    chance = random.Random(5)
    letters = ["a", "b", "É", "9"]
    items = [(i, " ".join(chance.choices(letters, k=k))) for i, k in enumerate([3, 9, 10, 11, 12, 14, 30, 40, 5, 0])] + [(11, None), (2, "a b a b")]
    texts = [None, "", "...", items[6][1].upper(), items[0][1]] + ["-".join(chance.choices(letters, k=chance.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination(docs, bench, block_words=block_words).collect():
        words, hit, found = alphanumeric_words(texts[r.doc_id]), set(), set()
        for item, text in items:
            for w in windows(alphanumeric_words(text)):
                for at in range(len(words) - len(w) + 1):
                    if tuple(words[at:at + len(w)]) == w:
                        hit.update(range(at, at + len(w)))
                        found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(found))


@pytest.mark.parametrize("block_words", [100_000, 10])
def test_passages_are_cut_and_mostly_copied_texts_dropped(spark, block_words):
    passage = "one two three four five six seven eight nine ten eleven"
    filler = " ".join(f"x{i}" for i in range(30))
    hidden = f"{filler} one two three four five {passage} six seven eight nine ten {filler}"  # a cut that forms a new window
    docs = spark.createDataFrame([(1, f"{filler}, {passage.upper()}. End", "k"), (2, passage, "k"), (3, None, "k"), (4, "Clean,  text ", None), (5, hidden, "k")],
                                 "doc_id long, text string, cleaned string")
    items = [(1, passage)] + [(n, " ".join(f"item{n}word{i}" for i in range(20))) for n in range(2, 12)]
    out = {r.doc_id: r for r in decontaminate(docs, spark.createDataFrame(items, "item_id long, text string"), block_words=block_words).collect()}
    assert out.keys() == {1, 3, 4, 5} and out[1].text == f"{filler}, . End" and out[3].text is None
    assert out[4].text == "Clean,  text " and out[4].cleaned is None and out[5].text == f"{filler} {filler}"


@pytest.mark.parametrize("expression, labels, score", [
    ("MIT", {"mit"}, 0.95), ("GPL-2.0 OR MIT", {"gpl-2.0", "mit"}, 0.95), ("GPL-2.0 AND (MIT OR Apache-2.0)", {"gpl-2.0", "mit", "apache-2.0"}, 0.4),
    ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", {"mit", "gpl-3.0", "cc-by-nc-4.0"}, 0.95), ("GPL-2.0 WITH Classpath-exception-2.0", {"gpl-2.0"}, 0.5)])
def test_licence_expressions(expression, labels, score):
    found = evaluate(expression)
    assert found[0] == labels and found[1] == pytest.approx(score)


@pytest.mark.parametrize("malformed", ["", "AND", "MIT OR", "(MIT", "()"])
def test_malformed_licence_expressions(malformed):
    assert evaluate(malformed) is None


def test_licence_places(spark):
    text = "CC-BY; cc by nc. All rights\nreserved, all rights. SPDX-License-Identifier: (ISC OR MIT)"
    words, n, first, last, base, labels, _ = LicenceScanner(BASE_PHRASES, NOTICE_PHRASES).scan(text)
    assert (words, n, first, last, base) == (16, 3, 0, 5, "cc-by,reserved") and labels == "cc-by,cc-by-nc,isc,mit,reserved"
    rows = scan_licences(spark.createDataFrame([(1, None), (2, ""), (2, "")], "doc_id long, text string")).collect()
    assert [(r.n_words, r.first_word, r.labels, r.score) for r in rows] == [(0, None, "", 0.5)] * 3


def test_line_dedup_equals_sql(spark, tmp_path):
    import duckdb
    line = "This notice stands in many documents."
    texts = [None, "", f"{line}\nown text of one", f"  {line.upper()}\t\nx", f"{line}\n{line}\nshort\nshort", "short\nshort", "short", f"a\n{line}\n",
             "Twice in one document only.\nTwice in one document only.", "Twice in one document only.", "\n\n"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tmp_path}/documents/*.parquet'")
    found = drop_repeated_lines(docs.repartition(4)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256)).collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(LINE_DEDUP).fetchall())
    assert sum(r.n_dropped for r in found) == 4
