"""Remove lines that repeat across documents, such as menus and notices, but for one copy of each.

Only eight bytes of each line travel at first: line hashes meet by value, and two Bloom filters, for
hashes seen once and seen twice, tell which may occur in enough documents. A third filter of these
suspects goes back over the texts, so that only suspected lines are shuffled and counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, saved

MIN_CHARS = 20
_SPACE = " \t\n\v\f\r"
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Bits of one Bloom filter layer; a layer takes an eighth as many hashes before the next one starts.
LAYER_BITS = 1 << 24
#: Most bits of the filter of suspects that every task holds. Beyond this it lets more lines through to the exact count.
SUSPECT_BITS = 1 << 28


def line_key(line: str) -> str:
    return line.strip(_SPACE).translate(_LOWER)


class BloomFilter:
    """Hashes seen so far. It grows by layers, so it stays sharp however many hashes come."""

    def __init__(self, bits: int = LAYER_BITS):
        self.bits, self.layers, self.room = bits, [], 0

    def _places(self, hashes: np.ndarray) -> list[np.ndarray]:
        odd = (hashes >> np.uint64(32)) | np.uint64(1)
        return [((hashes + np.uint64(i) * odd) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(self.bits) for i in range(4)]

    def has(self, hashes: np.ndarray) -> np.ndarray:
        places, found = self._places(hashes), np.zeros(len(hashes), bool)
        for layer in self.layers:
            inside = np.ones(len(hashes), bool)
            for p in places:
                inside &= (layer[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
            found |= inside
        return found

    def add(self, hashes: np.ndarray) -> None:
        if self.room < len(hashes):
            self.layers.append(np.zeros(self.bits // 8, np.uint8))
            self.room = max(len(hashes), self.bits // 8)
        self.room -= len(hashes)
        for p in self._places(hashes):
            np.bitwise_or.at(self.layers[-1], p >> np.uint64(3), np.uint8(1) << (p & np.uint64(7)).astype(np.uint8))


def _hashes(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k.encode("utf-8", "surrogatepass")) for k in keys), np.uint64)


def _keys(text: str | None, min_chars: int) -> set[str]:
    """Distinct keys of a text's lines that are long enough to judge."""
    return {k for line in (text or "").split("\n") if len(line) >= min_chars and len(k := line_key(line)) >= min_chars}


def _line_hashes(min_chars: int):
    """(hash, documents) of the lines of each batch of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashes(_keys(t.as_py(), min_chars)) for t in batch.column(0)]
            hashes, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())], ["hash", "n"])
    return count


def _suspects(min_documents: int):
    """Hashes that may occur in ``min_documents`` (three or more): every one that does is among them."""
    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = BloomFilter(), BloomFilter()
        for batch in batches:
            hashes, at = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64), return_inverse=True)
            n = np.bincount(at, batch.column(1).to_numpy(zero_copy_only=False), len(hashes))
            seen = once.has(hashes)
            often = twice.has(hashes)
            n = n + seen + often
            # From the third sight on, a hash is suspected whatever number is asked for: the exact count decides.
            yield pa.RecordBatch.from_arrays([pa.array(hashes[n >= min(3, min_documents)].view(np.int64))], ["hash"])
            once.add(hashes[~seen])
            twice.add(hashes[(n >= 2) & ~often])
    return filtered


def _suspect_filter(suspects: DataFrame) -> BloomFilter:
    """One filter of all suspects, at most SUSPECT_BITS large, merged from the filters of a few tasks."""
    bits = min(SUSPECT_BITS, max(1 << 16, 1 << (16 * suspects.count()).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = BloomFilter(bits)
        part.layers, part.room = [np.zeros(bits // 8, np.uint8)], 1 << 62
        for batch in batches:
            part.add(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array([part.layers[0].tobytes()], pa.binary())], ["bits"])

    merged = BloomFilter(bits)
    merged.layers = [np.zeros(bits // 8, np.uint8)]
    for row in suspects.coalesce(4).mapInArrow(fill, "bits binary").toLocalIterator():
        merged.layers[0] |= np.frombuffer(row.bits, np.uint8)
    return merged


def drop_repeated_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_chars: int = MIN_CHARS, min_documents: int = 3) -> DataFrame:
    """``id_column``, text, n_lines and n_dropped for every row.

    A line's key is the line without white space at its ends and with A-Z lower-cased. Lines whose key has
    ``min_chars`` characters and occurs in ``min_documents`` documents stay only in the document with the
    largest id. A null or empty text is one empty line and comes back as empty text. Ids must be unique.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # A common line sends one row for each batch of texts, and the filters count it as the rows stream by.
    suspects = saved(texts.select("text").mapInArrow(_line_hashes(min_chars), "hash long, n long")
                     .repartition("hash").mapInArrow(_suspects(min_documents), "hash long"), "suspects")
    shared = documents.sparkSession.sparkContext.broadcast(_suspect_filter(suspects))

    def suspected_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, text in zip(*(c.to_pylist() for c in batch.columns)):
                own = [*_keys(text, min_chars)]
                keys += (hit := [k for k, inside in zip(own, shared.value.has(_hashes(own))) if inside] if own else [])
                ids += [i] * len(hit)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.string())], ["id", "key"])

    lines = saved(texts.mapInArrow(suspected_lines, "id long, key string"), "lines")
    repeated = saved(lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                     .where(F.col("n") >= min_documents).select("key", "keeper"), "repeated")
    dropped = saved(lines.join(repeated, "key").where("id < keeper").select("id", "key"), "dropped")
    of_document = dropped.groupBy("id").agg(F.collect_list("key").alias("dropped"))

    @F.arrow_udf("struct<text: string, n_lines: bigint, n_dropped: bigint>")
    def kept(texts: pa.Array, keys: pa.Array) -> pa.Array:
        out: list[str] = []
        n_lines, n_dropped = [], []
        for text, gone in zip(texts.to_pylist(), keys.to_pylist()):
            lines = (text or "").split("\n")
            gone = set(gone or ())
            stay = [x for x in lines if line_key(x) not in gone] if gone else lines
            out.append("\n".join(stay))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                          ["text", "n_lines", "n_dropped"])

    return (texts.join(of_document, "id", "left").select(F.col("id").alias(id_column), kept("text", "dropped").alias("kept"))
            .select(id_column, "kept.*"))


def line_dedup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines of every document repeat elsewhere, and a digest of what is left."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
