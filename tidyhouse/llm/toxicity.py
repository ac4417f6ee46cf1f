"""Score texts for toxicity with a learned lexicon that also catches misspellings.

Terms that toxic labelled texts use and clean ones avoid form a trie: whole words, and stems with many
endings. A Levenshtein automaton runs over the trie, so a word with one wrong, missing or added letter
still finds its term. Each place then counts by its surroundings: a term inside quotation marks or after
a verb of saying is reported speech rather than abuse and counts less. A logistic fit turns the counts
into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, saved

_TOKEN = re.compile(r"[^\W\d_]+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")
#: Verbs of saying that announce reported speech.
REPORTING = frozenset("said says called calls wrote writes quoted quote sagte nannte schrieb dit appelé écrit dijo llamó escribió".split())
#: Words on either side that decide whether a place is reported speech, and what such a place counts.
CONTEXT_WORDS, QUOTED_COUNTS = 6, 0.3
#: Fewest letters of a term that a misspelling may stand for.
FUZZY_LETTERS = 5
#: Letters of a stem, and fewest words that must begin with it.
STEM_LETTERS, LEAST_ENDINGS = range(4, 9), 5
#: Largest number of labelled texts of each class to learn from, and of terms to learn.
SAMPLE_TEXTS, MOST_TERMS = 4_000, 2_000
#: A term's share of toxic texts, at least, and how many times its share of clean texts that must be.
LEAST_SHARE, LEAST_RATIO = 0.01, 20.0
_CACHED_WORDS = 200_000


class FuzzyTrie:
    """The Levenshtein automaton of one edit over a trie of terms, made deterministic as words need it."""

    def __init__(self, words: set[str], stems: set[str]):
        self.children: list[dict[str, int]] = [{}]
        self.word, self.stem, self.depth = [False], [False], [0]
        for terms, ends in ((words, self.word), (stems, self.stem)):
            for term in terms:
                node = 0
                for letter in term:
                    if letter not in self.children[node]:
                        self.children[node][letter] = len(self.children)
                        self.children.append({})
                        self.word.append(False)
                        self.stem.append(False)
                        self.depth.append(self.depth[node] + 1)
                    node = self.children[node][letter]
                ends[node] = True
        self.states: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.found: list[int | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        # A missing letter: a term's next letter may be passed over, at the price of the one edit.
        key = frozenset(places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()})
        if key not in self.states:
            self.states[key] = len(self.places)
            self.places.append(key)
            self.moves.append({})
            exact = any(not edits and (self.word[node] or self.stem[node]) for node, edits in key)
            near = any(edits and self.word[node] and self.depth[node] >= FUZZY_LETTERS for node, edits in key)
            self.found.append(0 if exact else 1 if near else None)
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.places[state]:
            if self.stem[node] and not edits:
                places.add((node, 0))
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        return self._state(places)

    def edits(self, word: str) -> int | None:
        """0 for a term, 1 for a misspelled one, else null."""
        state = self.start
        for letter in word:
            if (after := self.moves[state].get(letter)) is None:
                after = self.moves[state][letter] = self._move(state, letter)
            if not self.places[after]:
                return None
            state = after
        return self.found[state]


@dataclass
class Lexicon:
    """Learned terms, and near misses that clean texts use as ordinary words."""

    words: set[str]
    stems: set[str]
    ordinary: set[str]

    def counter(self):
        """A function from a text to its (exact, misspelled) places, weighted by their surroundings."""
        trie, known = FuzzyTrie(self.words, self.stems), {}

        def edits(word: str) -> int | None:
            if word not in known:
                if len(known) >= _CACHED_WORDS:
                    known.clear()
                found = trie.edits(word)
                known[word] = None if found and word in self.ordinary else found
            return known[word]

        def count(text: str | None) -> tuple[float, float]:
            tokens = _TOKEN.findall((text or "").lower())
            if not (hits := [(i, e) for i, e in enumerate(map(edits, tokens)) if e is not None]):
                return 0.0, 0.0
            sums = [0.0, 0.0]
            for i, e in hits:
                before, after = tokens[max(0, i - CONTEXT_WORDS):i], tokens[i + 1:i + 1 + CONTEXT_WORDS]
                reported = not REPORTING.isdisjoint(before) or not (_QUOTES.isdisjoint(before) or _QUOTES.isdisjoint(after))
                sums[e] += QUOTED_COUNTS if reported else 1.0
            return sums[0], sums[1]
        return count


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    #: Of a logistic function: constant, and factors of the logarithms of 1 + exact and 1 + misspelled places.
    weights: tuple[float, float, float]

    def score(self, text: Column) -> Column:
        """0 to 1 for any text; null and empty ones get the score of a text without terms."""
        lexicon, weights = self.lexicon, self.weights

        @F.arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            count = lexicon.counter()
            for texts in batches:
                x = np.array([count(t.as_py()) for t in texts], float).reshape(-1, 2)
                yield pa.array(1 / (1 + np.exp(-(weights[0] + np.log1p(x) @ np.array(weights[1:])))))
        return scores(text)


def _term_counts(kind: str):
    """Texts of each class that use a whole word, or words with a stem."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = {w for w in _TOKEN.findall((text or "").lower()) if len(w) > 2}
                seen[toxic].update(words if kind == "words" else {w[:n] for w in words for n in STEM_LETTERS if n < len(w)})
        terms = [*(seen[0].keys() | seen[1].keys())]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *(pa.array([seen[c][t] for t in terms], pa.int64()) for c in (1, 0))],
                                         ["term", "toxic", "clean"])
    return count


def _surroundings(kind: str, terms: set[str]):
    """(term, the word it begins, the words around) for each place of one of ``terms``."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = set()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                tokens = ["", *_TOKEN.findall((text or "").lower()), ""]
                for i, word in enumerate(tokens[1:-1], 1):
                    for term in {word} if kind == "words" else {word[:n] for n in STEM_LETTERS if n < len(word)}:
                        if term in terms:
                            found.add((term, word, f"{tokens[i - 1]} {tokens[i + 1]}"))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in range(3)], ["term", "word", "around"])
    return places


def _telling_terms(sample: DataFrame, kind: str, n_toxic: int, n_clean: int) -> dict[str, int]:
    """Terms that toxic texts use far more often than clean ones, with their number of toxic texts.

    A term must also stand among many different neighbours. Copies of one toxic text share all of its
    rare words, but always among the same neighbours.
    """
    ratio = (F.col("toxic") / n_toxic) / ((F.col("clean") + 0.5) / (n_clean + 1))
    least = max(3, math.ceil(LEAST_SHARE * n_toxic))
    found = {r.term: r.toxic for r in sample.mapInArrow(_term_counts(kind), "term string, toxic long, clean long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where((F.col("toxic") >= least) & (ratio >= LEAST_RATIO)).orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect()}
    varied = (sample.where("toxic = 1").select("text").mapInArrow(_surroundings(kind, set(found)), "term string, word string, around string")
              .groupBy("term").agg(F.countDistinct("around").alias("n"), F.countDistinct("word").alias("endings"))
              .where((F.col("n") >= least) & (F.col("endings") >= (1 if kind == "words" else LEAST_ENDINGS))).collect())
    return {r.term: found[r.term] for r in varied}


def _true_stems(stems: dict[str, int], words: dict[str, int]) -> set[str]:
    """Of stems that begin alike, the longest that loses few texts, and no longer ones beside it.

    A stem that owes half of its texts to one learned word tells no more than that word.
    """
    stems = {s: n for s, n in stems.items() if 2 * max((m for w, m in words.items() if w.startswith(s)), default=0) < n}
    kept: set[str] = set()
    for stem in sorted(stems, key=len):
        longer = [s for s in stems if len(s) == len(stem) + 1 and s.startswith(stem)]
        if not any(stem.startswith(s) for s in kept) and max((stems[s] for s in longer), default=0) < 0.9 * stems[stem]:
            kept.add(stem)
    return kept


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled texts (``labels``: id, toxic 0 or 1).

    At most ``sample_texts`` texts of each class are used, chosen by a hash of the id. A repeated id is
    toxic if any of its labels says so; null labels are left out. Without toxic or clean texts to learn
    from, every text gets the share of toxic labels as its score.
    """
    of_id = labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull()).groupBy(
        F.col(id_column).alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in of_id.groupBy("toxic").count().collect()}
    chosen = None
    for toxic in (0, 1):
        part = of_id.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(sample_texts)
        chosen = part if chosen is None else chosen.unionAll(part)
    # The chosen ids are at most twice sample_texts, so they fit any executor.
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sample = saved(texts.join(F.broadcast(chosen), "id").select(
        "text", "toxic", (F.pmod(F.xxhash64("id", F.lit("part")), F.lit(2)) == 0).alias("for_fit")), "labelled")
    used = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    prior = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    constant = (math.log(prior / (1 - prior)), 0.0, 0.0)
    if not (used.get(0) and used.get(1)):
        return ToxicityModel(Lexicon(set(), set(), set()), constant)

    pairs = sample.select("text", "toxic")
    counts = _telling_terms(pairs, "words", used[1], used[0])
    words, stems = set(counts), _true_stems(_telling_terms(pairs, "stems", used[1], used[0]), counts)
    trie_terms = (words, stems)

    def near_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(*trie_terms)
        seen = {w for batch in batches for text in batch.column(0).to_pylist() for w in _TOKEN.findall((text or "").lower())}
        yield pa.RecordBatch.from_arrays([pa.array([w for w in seen if trie.edits(w) == 1], pa.string())], ["word"])

    ordinary = {r.word for r in sample.where("toxic = 0 and not for_fit").select("text").mapInArrow(near_misses, "word string")
                .distinct().collect()}
    lexicon = Lexicon(words, stems, ordinary)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = lexicon.counter()
        for batch in batches:
            x = np.array([count(t) for t in batch.column(0).to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), batch.column(1)], ["exact", "near", "toxic"])

    rows = sample.where("for_fit").select("text", "toxic").mapInArrow(features, "exact double, near double, toxic int").collect()
    if not rows:
        return ToxicityModel(lexicon, constant)
    x, y = np.log1p(np.array([r[:2] for r in rows], float)), np.array([r.toxic for r in rows], float)
    # Each class weighs as much as it does among all labels.
    weight = np.where(y == 1, totals[1] / max(1, y.sum()), totals[0] / max(1, (1 - y).sum()))
    return ToxicityModel(lexicon, _logistic(x, y, weight * len(y) / weight.sum()))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression by damped Newton steps. Factors are drawn toward 3, so that a kind of place that
    the sample hardly shows still counts as toxic."""
    x = np.column_stack([np.ones(len(x)), x])
    toward, penalty = np.array([0.0, 3.0, 3.0]), np.array([1e-4, ridge, ridge])
    w = np.array([0.0, 3.0, 3.0])
    loss = lambda w: (weight * (np.logaddexp(0, x @ w) - y * (x @ w))).sum() + (penalty * (w - toward) ** 2).sum() / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        gradient = x.T @ (weight * (p - y)) + penalty * (w - toward)
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + np.diag(penalty), gradient)
        size = 1.0
        while size > 1e-6 and loss(w - size * step) > loss(w):
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(w[0]), max(0.0, float(w[1])), max(0.0, float(w[2]))


#: Score from which a text counts as toxic.
THRESHOLD = 0.7


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the labels of the held-out third."""
    documents = read_table(spark, base_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, base_dir, "labels").where(~is_held_out()))
    scored = documents.select("doc_id", is_held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
