"""Pack tokenized documents into training sequences of one length with next to no padding.

A document longer than a sequence fills whole ones, and what remains of it is an item to pack. Items are chosen
by minimum bin slack: the longest one opens a sequence, and a subset-sum table over the lengths in stock, held as
the bits of one integer, tells which others fill it closest to its capacity. A choice is repeated for as long as
the stock holds the lengths it takes.

Every task packs the documents that it reads and keeps a bounded stock, so nothing is shuffled or gathered.
"""

from __future__ import annotations

import itertools
import os
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, record_batches

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Text of a batch that is tokenized at once, in bytes.
BLOCK_BYTES = 16_000_000
#: Tokens that a task holds back, so that it has lengths to choose from.
STOCK_TOKENS = 2_000_000
#: A gap of fewer tokens is padded; into a larger one goes the start of another item.
SHORTEST_CUT = 16

#: A character that is a token of its own, and how many words it parts in one text.
MARK, WORDS_A_TEXT = "\0", 100

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _word_ids(words: list[str], tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``words`` in a row, and where each word begins and ends in it.

    Many words make one text, with a mark between them, as the tokenizer takes long over each text. If a word
    holds the mark itself, every word is a text of its own.
    """
    encode = lambda texts: [text.ids for text in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if any(MARK in word for word in words):
        found = encode(words)
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.cumsum([0, *map(len, found)])
    mark, = tokenizer.encode(MARK, add_special_tokens=False).ids
    found = encode([f" {MARK} ".join([*words[i:i + WORDS_A_TEXT], ""]) for i in range(0, len(words), WORDS_A_TEXT)])
    ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
    marks = np.flatnonzero(ids == mark)
    return np.delete(ids, marks), np.concatenate([[0], marks - np.arange(len(marks))])


def token_ids(texts: pa.Array, tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, and where each text begins and ends in it.

    The tokenizer must drop white space and join nothing across it. Each distinct word is then tokenized once.
    """
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = words.flatten().dictionary_encode()
    ids, ends = _word_ids(coded.dictionary.to_pylist(), tokenizer)
    found = pa.LargeListArray.from_arrays(ends, ids).take(coded.indices)
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
    return found.flatten().to_numpy(), found.offsets.to_numpy()[bounds]


def closest_fill(stock: np.ndarray, capacity: int) -> dict[int, int]:
    """How many items of each length to take so that their sum comes closest to ``capacity`` from below.

    ``stock`` counts the items of each length. Bit n of ``reachable`` says that some choice has the sum n; the
    table before each step is kept, from which the counts are read backwards.
    """
    reachable, within, steps = 1, (1 << capacity + 1) - 1, []
    for length in np.flatnonzero(stock[:capacity + 1])[::-1].tolist():
        left, copies = min(int(stock[length]), capacity // length), 1
        while left and not reachable >> capacity:
            copies = min(copies, left)
            steps.append((length, copies, reachable))
            reachable |= reachable << length * copies & within
            left, copies = left - copies, copies * 2
        if reachable >> capacity:
            break
    total, taken = reachable.bit_length() - 1, defaultdict(int)
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += copies
            total -= length * copies
    return dict(taken)


class Packer:
    """Takes documents one by one and hands out rows of PIECE for every sequence it closes."""

    def __init__(self, first_sequence: int, window: int = SEQUENCE_TOKENS, shortest_cut: int = SHORTEST_CUT):
        self.window, self.shortest_cut, self.next_sequence = window, shortest_cut, first_sequence
        self.items: dict[int, list[tuple]] = defaultdict(list)
        self.stock = np.zeros(window, np.int64)  # items of each length
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        """``ids`` has the document's end mark. Whole sequences leave at once."""
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            yield from self._sequence([(doc_id, start, ids[start:start + self.window].tobytes(), len(ids))])
        if whole < len(ids):
            self._keep((doc_id, whole, ids[whole:].tobytes(), len(ids)))

    def _keep(self, item: tuple) -> None:
        length = len(item[2]) // 4
        self.items[length].append(item)
        self.stock[length] += 1
        self.tokens += length

    def _take(self, length: int) -> tuple:
        self.stock[length] -= 1
        self.tokens -= length
        return self.items[length].pop()

    def _longest(self) -> int:
        return int(np.flatnonzero(self.stock)[-1])

    def _sequence(self, items: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in items:
            yield doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_sequence, offset
            offset += len(ids) // 4
        self.next_sequence += 1

    def pack(self, keep: int = 0) -> Iterator[tuple]:
        """Close sequences until at most ``keep`` tokens are left in stock."""
        while self.tokens > keep:
            longest = self._longest()
            self.stock[longest] -= 1
            taken = closest_fill(self.stock, self.window - longest)
            self.stock[longest] += 1
            taken[longest] = taken.get(longest, 0) + 1
            gap = self.window - sum(length * n for length, n in taken.items())
            for _ in range(min(int(self.stock[length]) // n for length, n in taken.items())):
                chosen = [self._take(length) for length, n in taken.items() for _ in range(n)]
                if gap >= self.shortest_cut and self.tokens:  # no choice fits well, so a longer item gives its start
                    doc_id, start, ids, doc_tokens = self._take(self._longest())
                    chosen.append((doc_id, start, ids[:4 * gap], doc_tokens))
                    self._keep((doc_id, start + gap, ids[4 * gap:], doc_tokens))
                yield from self._sequence(chosen)
                if gap >= self.shortest_cut:
                    break  # the cut has changed the stock


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of the documents of ``docs`` (doc_id, text), as PIECE: each says which sequence it lies in, and where.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers. Every document ends with
    ``end_id``, so a null or empty text has one token. Every token lies in exactly one piece. Within a task all
    sequences but the last are full or lack fewer than SHORTEST_CUT tokens. Ids may be null or repeat; rows
    are packed as they come, and other columns are ignored. ``tokenizer_path`` names a file of the
    ``tokenizers`` library that only the driver reads.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))  # one vocabulary

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given this task one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(model.value)
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        packer = Packer(TaskContext.get().partitionId() << 33, window)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // BLOCK_BYTES)) + 1 if len(sizes) else []
            for first, last in zip([0, *cuts], [*cuts, len(sizes)]):
                ids, bounds = token_ids(batch.column(1).slice(first, last - first), tokenizer)
                for doc_id, start, end in zip(batch.column(0).slice(first, last - first).to_pylist(), bounds, bounds[1:]):
                    yield from packer.add(doc_id, np.append(ids[start:end], np.uint32(end_id)))
                if packer.tokens > STOCK_TOKENS:
                    yield from packer.pack(keep=STOCK_TOKENS // 2)
        yield from packer.pack()

    names = [field.split()[0] for field in PIECE.split(", ")]
    schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in names])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        lambda batches: record_batches(packed(batches), schema), PIECE)


def packing_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens, each piece with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, base_dir, "documents"), f"{folder}/word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
