"""Find passages that repeat themselves over and over, such as loops of a broken crawler or generator.

A run is a stretch of words that keeps one period. Points that lie one period apart are compared over a grid
for each period, as every run covers two neighbouring points of its grid. How far a match extends to both sides
is answered exactly by a grammar of the texts, built by recompression: by turns, blocks of one symbol and pairs
of symbols become symbols of the next level. Equal passages are compressed alike but for their edges, so two
positions are compared by a few symbols on each level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: A run has at least so many words and repeats its period at least so many times.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Text that is searched at once, in bytes, and candidates that are extended at once.
BLOCK_BYTES = 8_000_000
BLOCK_CANDIDATES = 500_000

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Level(NamedTuple):
    """A sequence of symbols, and how it is compressed: ``parent`` of each symbol, ``first`` symbol of each parent."""
    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


class Grammar:
    """Levels over ``text``, an array of numbers whose first and last value occur nowhere else.

    A level is built when a comparison first reaches it. Symbols are named exactly, so equal ones always
    stand for equal passages.
    """

    def __init__(self, text: np.ndarray):
        self.levels: list[Level] = []
        self._top, self._named = text.astype(np.int64), int(text.max()) + 1

    def level(self, n: int) -> Level:
        while len(self.levels) <= n:
            self._compress(blocks=len(self.levels) % 2 == 0)
        return self.levels[n]

    def _compress(self, blocks: bool) -> None:
        symbols = self._top
        if blocks:
            joined = symbols[1:] == symbols[:-1]
        else:  # each symbol is a left or a right one by chance; a left one joins a right one after it
            factor = np.uint64(0x9E3779B97F4A7C15 * (2 * len(self.levels) + 1) % 2**64)
            left = symbols.astype(np.uint64) * factor >> np.uint64(63) == 1
            joined = left[:-1] & ~left[1:]
        starts = np.concatenate([[True], ~joined])
        first = np.append(np.flatnonzero(starts), len(symbols))
        sizes = np.diff(first)
        above = symbols[first[:-1]]
        new = np.flatnonzero(sizes > 1)
        if len(new):
            second = sizes[new] if blocks else symbols[first[new] + 1]
            names, name = np.unique(above[new] << 32 | second, return_inverse=True)
            above[new] = self._named + name
            self._named += len(names)
        self.levels.append(Level(symbols, np.cumsum(starts) - 1, first, blocks))
        self._top = above

    def matching(self, x: np.ndarray, y: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from ``x`` and ``y`` on, forwards (``step`` 1) or backwards (-1); x differs from y."""
        def begins(level, at):  # the symbol is the one of its parent that is met first
            return level.first[level.parent[at]] == at if step > 0 else level.first[level.parent[at] + 1] - 1 == at

        def rest(level, at):
            return level.first[level.parent[at] + 1] - at if step > 0 else at - level.first[level.parent[at]] + 1

        matched = np.zeros(len(x), np.int64)
        stopped, query, a, b, n = [], np.arange(len(x)), x, y, 0
        while len(query):  # upwards, for as long as symbols are equal
            level = self.level(n)
            equal = level.symbols[a] == level.symbols[b]
            whole = begins(level, a) & begins(level, b)
            move = step * np.where(equal & ~whole, np.minimum(rest(level, a), rest(level, b)), 0)
            a, b = a + move, b + move
            equal = level.symbols[a] == level.symbols[b]
            stopped.append((query[~equal], a[~equal], b[~equal]))
            query, a, b, n = query[equal], level.parent[a[equal]], level.parent[b[equal]], n + 1
        query = a = b = np.empty(0, np.int64)
        for n in range(len(stopped) - 1, -1, -1):  # downwards, to the first words that differ
            query, a, b = (np.concatenate(part) for part in zip((query, a, b), stopped[n]))
            if n:
                level = self.levels[n - 1]
                edge = (lambda at: level.first[at]) if step > 0 else (lambda at: level.first[at + 1] - 1)
                sizes = np.minimum(level.first[a + 1] - level.first[a], level.first[b + 1] - level.first[b]) if level.blocks else 1
                a, b = edge(a), edge(b)
                move = step * np.where(level.symbols[a] == level.symbols[b], sizes, 0)
                a, b = a + move, b + move
        matched[query] = np.abs(a - x[query])
        return matched


def _candidates(text: np.ndarray, lengths: np.ndarray, least_words: int, least_periods: int) -> Iterator[tuple[np.ndarray, int]]:
    """(positions, period) where two words at a point of the grid equal those one period later.

    ``text`` holds texts of falling ``lengths``, each after a mark of its own, so long periods look at its start only.
    """
    ends = np.cumsum(lengths + 1)
    for period in range(1, int(lengths.max(initial=0)) // least_periods + 1):
        fit = np.searchsorted(-lengths, -max(least_words, least_periods * period), "right")
        if fit:
            end = int(ends[fit - 1])
            at = np.flatnonzero(text[:end - period:period] == text[period:end:period]) * period
            at = at[text[at + 1] == text[at + 1 + period]]
            if len(at):
                yield at, period


def runs_of(words: np.ndarray, lengths: np.ndarray, least_words: int = LEAST_WORDS,
            least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs of several texts as rows (text, start, length, period), sorted.

    ``words`` numbers the words of all texts in a row, equal words alike. A run is as long as its period allows,
    and its period is the smallest it has.
    """
    order = np.argsort(-lengths, kind="stable")
    falling = lengths[order]
    marks = np.concatenate([[0], np.cumsum(falling + 1)])  # where each text's mark lies, and one at the end
    source = (np.cumsum(lengths) - lengths)[order]
    of_text = np.arange(len(words)) - np.repeat(np.cumsum(falling) - falling, falling)
    text = np.empty(marks[-1] + 1, np.int64)
    text[np.repeat(marks[:-1] + 1, falling) + of_text] = words[np.repeat(source, falling) + of_text]
    text[marks] = int(words.max(initial=-1)) + 1 + np.arange(len(marks))
    found, grammar = [np.empty((0, 4), np.int64)], Grammar(text)

    def extend(held: list[tuple[np.ndarray, int]]) -> None:
        at = np.concatenate([a for a, _ in held])
        period = np.repeat([p for _, p in held], [len(a) for a, _ in held])
        after = grammar.matching(at, at + period, 1)
        near = after > np.maximum(least_words - 2 * period, period * (least_periods - 2))  # or the run has an earlier point
        at, period, after = at[near], period[near], after[near]
        before = grammar.matching(at - 1, at - 1 + period, -1)
        length = before + after + period
        long = length >= np.maximum(least_words, least_periods * period)
        start = (at - before)[long]
        doc = np.searchsorted(marks, start, "right") - 1
        rows = np.stack([order[doc], start - marks[doc] - 1, length[long], period[long]], axis=1)
        found.append(np.unique(rows, axis=0))

    held, waiting = [], 0
    for at, period in _candidates(text, falling, least_words, least_periods):
        for part in np.array_split(at, len(at) // BLOCK_CANDIDATES + 1):
            held.append((part, period))
            waiting += len(part)
            if waiting >= BLOCK_CANDIDATES:
                extend(held)
                held, waiting = [], 0
    if held:
        extend(held)
    rows = np.unique(np.concatenate(found), axis=0)  # multiples of a period come after it
    same = np.concatenate([[False], (rows[1:, :3] == rows[:-1, :3]).all(axis=1)])
    rows = rows[~same]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _search(ids: pa.Array, texts: pa.Array, least_words: int, least_periods: int) -> pa.RecordBatch:
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)  # white space at an end gives an empty part
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())])
    bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
    words = words.filter(pa.array(real))
    runs = runs_of(words.dictionary_encode().indices.to_numpy().astype(np.int64), np.diff(bounds), least_words, least_periods)
    doc, start, length, period = runs.T
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, bounds[doc] + start + period, 1)
    np.add.at(change, bounds[doc] + start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    kept_bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    run_bounds = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)), pa.int32())
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(_RUN))
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(run_bounds, rows), collapsed],
                                      ["doc_id", "n_words", "runs", "collapsed"])


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The runs of each text of ``docs`` (doc_id, text) by start and period, and the text with each run cut to one period.

    Words are what ASCII white space separates; in ``collapsed`` single spaces do. A run has at least
    ``least_words`` words and ``least_periods`` (3 or more) periods. A null or empty text has no words and an
    empty ``collapsed``. Ids may be null or repeat, and other columns are ignored.
    """
    if least_periods < 3:
        raise ValueError("least_periods must be at least 3")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1 if len(sizes) else []
            for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
                block = batch.slice(first, last - first)
                yield _search(block.column(0), block.column(1), least_words, least_periods)
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(search, FOUND)
