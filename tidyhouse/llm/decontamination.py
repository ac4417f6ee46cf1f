"""Remove benchmark passages from training texts with a suffix automaton of the benchmark.

A generalised suffix automaton of the items' words knows every run of consecutive item words. A text's
words stream through it while it tracks the longest run that ends at each word; runs of at least the
window length, and whole items shorter than a window, are hits.

Tasks build the automata, one per block of the benchmark. Texts are searched in passes that hold a few blocks
each, so memory doesn't grow with the benchmark; a benchmark of one pass needs no intermediate tables.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidyhouse.llm.common import alphanumeric_words, read_table, saved, with_row_keys

#: The words that alphanumeric_words finds, in a text whose letters still have their case.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WINDOW_WORDS = 10
#: About so many item words go into an automaton (some 60 MB), and so many automata into a pass over the texts.
BLOCK_WORDS = 100_000
PASS_BLOCKS = 4


class SuffixAutomaton:
    """All runs of consecutive words of ``items`` (id, words), for finding windows in other texts."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        numbered = [(item, [self.number.setdefault(w, len(self.number)) for w in words]) for item, words in items]
        ends = []
        for _, words in numbered:
            last = 0
            for word in words:
                last = self._extend(last, word)
            ends.append(last)
        #: state -> items that hold the window ending there; state -> (length, item) of whole short items.
        self.windows: dict[int, set] = {}
        self.short: dict[int, list] = {}
        for (item, words), end in zip(numbered, ends):
            if 0 < len(words) < window:
                self.short.setdefault(end, []).append((len(words), item))
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= window:
                    self.windows.setdefault(self._window_state(state), set()).add(item)
        self.above_short = [self._short_states(s) for s in range(len(self.next))] if self.short else []

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            self.link[new] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return new

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, last: int, word: int, target: int) -> int:
        """Part the runs of ``target`` that fit after ``last`` from its longer ones."""
        part = self._state(dict(self.next[target]), self.length[last] + 1, self.link[target])
        self.link[target] = part
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = part
            last = self.link[last]
        return part

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _short_states(self, state: int) -> tuple[int, ...]:
        found = []
        while state > 0:
            if state in self.short:
                found.append(state)
            state = self.link[state]
        return tuple(found)

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit runs as (first word, word after the last), merged and in order, and the ids of items found."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        following, link, length, window, above = self.next, self.link, self.length, self.window, self.above_short
        for end, word in enumerate(map(self.number.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            state = following[state].get(word, 0)
            matched = matched + 1 if state else 0
            run = 0
            if matched >= window:
                run = window
                items |= self.windows[self._window_state(state)]
            if above and above[state]:
                for size, item in (x for s in above[state] for x in self.short[s]):
                    if size <= matched:
                        run = max(run, size)
                        items.add(item)
            if run:
                start = end - run
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them; one space joins the rest."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return " ".join(part for part in (x.strip(" ") for x in [*kept, text[at:]]) if part)


def benchmark_blocks(items: DataFrame, window_words: int, block_words: int, id_column: str = "item_id",
                     text_column: str = "text") -> DataFrame:
    """A written table (block, automaton), each built by one task from about ``block_words`` item words.

    A longer item is cut into pieces that overlap by a window less one word, so that no window is lost.
    """
    step = block_words - window_words + 1
    if step < 1:
        raise ValueError("A block must hold a window")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = alphanumeric_words(text)
                starts = range(0, max(len(words) - window_words, 0) + 1, step) if words else ()
                pieces = [words[at:at + block_words] for at in starts]
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(pieces), pa.string()), pa.array([b" ".join(p) for p in pieces], pa.binary()),
                                                  pa.array([len(p) for p in pieces], pa.int64())], ["item", "words", "n_words"])

    def build(block: pa.Table) -> pa.Table:
        pieces = zip(block["item"].to_pylist(), block["words"].to_pylist())
        automaton = SuffixAutomaton([(item, words.split()) for item, words in pieces], window_words)
        return pa.table({"block": block["block"][:1], "automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    texts = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    pieces = saved(texts.mapInArrow(cut, "item string, words binary, n_words long"), "benchmark_pieces")
    blocks = math.ceil((pieces.agg(F.sum("n_words")).first()[0] or 0) / block_words)
    numbered = pieces.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(max(blocks, 1))))
    return saved(numbered.groupBy("block").applyInArrow(build, "block long, automaton binary"), "benchmark_blocks")


def _search_all(spark: SparkSession, automata: list[SuffixAutomaton]):
    """A function from words to merged hit spans and item ids, over all automata."""
    shared = [spark.sparkContext.broadcast(a) for a in automata]

    def search(words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        found = [a.value.search(words) for a in shared]
        return (found[0] if len(found) == 1 else
                (merged([s for spans, _ in found for s in spans]), set().union(*(items for _, items in found))))
    return search


def _passes(blocks: DataFrame) -> list[list[int]]:
    numbers = sorted(r.block for r in blocks.select("block").collect())
    return [numbers[at:at + PASS_BLOCKS] for at in range(0, len(numbers), PASS_BLOCKS)] or [[]]


def _pass_search(blocks: DataFrame, numbers: list[int]):
    held = blocks.where(F.col("block").isin(numbers)).select("automaton").toLocalIterator() if numbers else ()
    return _search_all(blocks.sparkSession, [pickle.loads(row.automaton) for row in held])


SPANS = T.ArrayType(T.StructType().add("start", T.LongType()).add("end", T.LongType()))
HITS = T.StructType().add("n_words", T.LongType()).add("spans", SPANS).add("items", T.ArrayType(T.StringType()))


def _as_structs(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    return [{"start": start, "end": end} for start, end in spans]


def _as_pairs(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    return [(s["start"], s["end"]) for s in spans]


def _hits(search, text: Column) -> Column:
    @F.arrow_udf(HITS)
    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = alphanumeric_words(value.as_py())
            spans, ids = search(words)
            rows.append({"n_words": len(words), "spans": _as_structs(spans), "items": sorted(x for x in ids if x is not None)})
        return pa.array(rows, to_arrow_type(HITS))
    return found(text)


def _n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])


@F.arrow_udf(returnType=SPANS)
def _merged_spans(lists: pa.Array) -> pa.Array:
    return pa.array([_as_structs(merged(_as_pairs(spans))) for spans in lists.to_pylist()], to_arrow_type(SPANS))


def _hits_of_all_passes(rows: DataFrame, key: str, text_column: str, blocks: DataFrame) -> DataFrame:
    """``key``, n_words, spans and items of every row; each pass writes what it finds, and the findings meet by key."""
    found = [saved(rows.select(key, _hits(_pass_search(blocks, numbers), F.col(text_column)).alias("found")).select(key, "found.*"), "benchmark_hits")
             for numbers in _passes(blocks)]
    together = reduce(DataFrame.unionAll, found).groupBy(key).agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return together.withColumn("spans", _merged_spans("spans"))


def contamination(documents: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``id_column``, n_words, n_hit and items (ids found, sorted as text) for every row.

    Null and empty texts have no words and no hits; so has everything when the benchmark is empty. Items
    with a null id mark words but are not listed; an id that several items share is listed once.
    """
    blocks = benchmark_blocks(items, window_words, block_words)
    passes = _passes(blocks)
    if len(passes) == 1:
        hits = documents.select(F.col(id_column), _hits(_pass_search(blocks, passes[0]), F.col(text_column)).alias("found")).select(id_column, "found.*")
    else:
        rows, key = with_row_keys(documents.select(id_column, text_column), "documents")
        hits = rows.select(key, id_column).join(_hits_of_all_passes(rows, key, text_column, blocks), key)
    return hits.select(id_column, "n_words", _n_hit().alias("n_hit"), "items")


def decontaminate(documents: DataFrame, items: DataFrame, text_column: str = "text", max_coverage: float = 0.5,
                  window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``documents`` with benchmark passages cut from ``text_column``, all other columns as they are.

    Cutting repeats until no window is left, since the parts around a cut can form one. A text of which
    more than ``max_coverage`` of the words are benchmark words is dropped whole. Texts without a hit,
    nulls among them, stay exactly as they were.
    """
    blocks = benchmark_blocks(items, window_words, block_words)
    passes = _passes(blocks)
    if len(passes) > 1:
        return _decontaminated_in_rounds(documents, blocks, text_column, max_coverage)
    search = _pass_search(blocks, passes[0])

    def cleaned(text: str | None) -> str | None:
        words = alphanumeric_words(text)
        spans, _ = search(words)
        if spans and sum(b - a for a, b in spans) > max_coverage * len(words):
            return None
        while spans:
            text = without_spans(text, spans)
            spans, _ = search(alphanumeric_words(text))
        return text

    @F.arrow_udf("struct<text: string, dropped: boolean>")
    def clean(texts: pa.Array) -> pa.Array:
        before = texts.to_pylist()
        after = [cleaned(t) for t in before]
        return pa.StructArray.from_arrays(
            [pa.array(after, pa.string()), pa.array([b is not None and a is None for a, b in zip(after, before)], pa.bool_())],
            ["text", "dropped"])

    # Marked as nondeterministic so that the filter does not run the search a second time.
    result = "cleaned"
    while result in documents.columns:
        result += "_"
    return (documents.withColumn(result, clean.asNondeterministic()(F.col(text_column))).where(~F.col(f"{result}.dropped"))
            .withColumn(text_column, F.col(f"{result}.text")).drop(result))


@F.arrow_udf(returnType=T.StringType())
def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([without_spans(t, _as_pairs(found)) for t, found in zip(texts.to_pylist(), spans.to_pylist())], pa.string())


def _decontaminated_in_rounds(documents: DataFrame, blocks: DataFrame, text_column: str, max_coverage: float) -> DataFrame:
    """Every round searches all blocks and cuts; only texts that were cut take part in the next one."""
    rows, key = with_row_keys(documents, "documents")
    clean, most = [], max_coverage
    while True:
        found = saved(_hits_of_all_passes(rows, key, text_column, blocks).where("size(spans) > 0"), "benchmark_hits")
        clean.append(rows.join(found.select(key), key, "left_anti").select(documents.columns))
        to_cut = found.where(_n_hit() <= most * F.col("n_words")).select(F.col(key).alias("cut_key"), F.struct("spans").alias("cut_spans"))
        if to_cut.isEmpty():
            return reduce(DataFrame.unionAll, clean)
        cut = _cut(rows[text_column], to_cut["cut_spans.spans"])
        rows = saved(rows.join(to_cut, rows[key] == to_cut["cut_key"]).select(
            *(cut.alias(c) if c == text_column else rows[c] for c in rows.columns)), "cut_documents")
        most = 1.0  # coverage is judged once, on the text as it came


def contamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    return contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
