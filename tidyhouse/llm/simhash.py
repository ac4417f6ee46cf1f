"""Near-duplicate texts by SimHash fingerprints.

A fingerprint keeps, for each of 64 bits, what most of a text's word shingles say. Two fingerprints that
differ in few bits have nearly the same number of set bits in each of their 32 two-bit segments: the
Manhattan distance between these bit counts never exceeds the number of differing bits. So every
fingerprint is placed on the grid of bit counts, in its own cell and the cells one step away; two
fingerprints at distance two or less always meet in a cell, where their bits are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import connected_components, forest, read_table, saved

SEED = 42
#: A pair of fingerprints this close always shares a cell one step from both.
MOST_BITS = 2
_ODD_BITS = np.uint64(0x5555555555555555)
_BLOCK = 1 << 15
def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint as an unsigned number; a text without words has zero.

    Words are split at ASCII white space with A-Z lower-cased; fewer words than a shingle form one shingle.
    A bit is set where more than half of the shingle hashes (XXH64), repeats included, have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        part = words[start:min(start + _BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(len(part), shingle_words)))))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8)
        counts += np.unpackbits(hashes.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes())


def fingerprint_column(text_column: str, shingle_words: int):
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))
    return compute(F.col(text_column))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, bits): the grid cell of each fingerprint's bit counts and the cells one step away."""
    step = np.uint64(1) << np.arange(0, 64, 2, dtype=np.uint64)
    shift = np.arange(0, 64, 2, dtype=np.uint64)
    for batch in batches:
        for part in (batch.slice(i, 2048) for i in range(0, batch.num_rows, 2048)):
            bits = part.column(0).to_numpy(zero_copy_only=False)
            counts = bits.view(np.uint64) - ((bits.view(np.uint64) >> np.uint64(1)) & _ODD_BITS)
            of_segment = (counts[:, None] >> shift) & np.uint64(3)
            down, up = np.nonzero(of_segment > 0), np.nonzero(of_segment < 2)
            cells = np.concatenate([counts, counts[down[0]] - step[down[1]], counts[up[0]] + step[up[1]]])
            row = np.concatenate([np.arange(len(bits)), down[0], up[0]])
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(bits[row])], ["cell", "bits"])


def _close_pairs(max_bits: int):
    """Compare the fingerprints of each cell; rows come sorted by cell, so a cell is a run of rows."""
    def compare(cell, bits):
        found, at, ahead = [], np.arange(len(cell)), 1
        while len(at := at[at + ahead < len(cell)]) and len(at := at[cell[at] == cell[at + ahead]]):
            close = at[np.bitwise_count((bits[at] ^ bits[at + ahead]).view(np.uint64)) <= max_bits]
            found.append((bits[close], bits[close + ahead]))
            ahead += 1
        return forest(*map(np.concatenate, zip(*found))) if found else None

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        out = lambda found: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])
        for batch in batches:
            if not batch.num_rows:
                continue
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)]
            first_of_last = int(np.searchsorted(new[0], new[0][-1]))
            if not held or first_of_last or held[-1][0][-1] != new[0][0]:
                whole = [np.concatenate(x) for x in zip(*held, [x[:first_of_last] for x in new])]
                if found := compare(*whole):
                    yield out(found)
                held = []
            held.append([x[first_of_last:] for x in new])
        if held:
            whole = [np.concatenate(x) for x in zip(*held)]
            if found := compare(*whole):
                yield out(found)
    return links


def simhash_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 3, max_bits: int = 2, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id_column``, bits (the fingerprint as a signed long), component_id and the ``keep`` columns for every row.

    component_id is the smallest id reachable over links of ``max_bits`` or fewer differing bits, the
    row's own included. Ids may be null or repeated: a group without an id, or whose smallest id is also
    that of another group, is named by a hash of its smallest fingerprint, so no two groups share a name.
    Null, empty and blank texts share fingerprint zero and are linked like any other; repeated rows come
    back repeated; an empty table gives an empty result.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    rows = saved(documents.select(F.col(id_column).cast("long").alias("id"),
                                  fingerprint_column(text_column, shingle_words).alias("bits"),
                                  *(F.col(c).alias(f"keep{i}") for i, c in enumerate(keep))), "fingerprints")
    distinct = saved(rows.groupBy("bits").agg(F.min("id").alias("id")), "fingerprints")
    pairs = (distinct.select("bits").mapInArrow(_cells, "cell long, bits long")
             .repartition("cell").sortWithinPartitions("cell").mapInArrow(_close_pairs(max_bits), "a long, b long"))
    groups = connected_components(pairs).select(F.col("node").alias("bits"), "root")
    rooted = saved(distinct.join(groups, "bits", "left").select("bits", "id", F.coalesce("root", "bits").alias("root")), "fingerprints")
    first = saved(rooted.groupBy("root").agg(F.min("id").alias("id")), "groups")
    shared = first.where("id is not null").groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared"))
    names = saved(first.join(shared, "id", "left").select("root", F.when(
        F.col("id").isNull() | F.col("shared").isNotNull(), F.xxhash64("root")).otherwise(F.col("id")).alias("component_id")), "groups")
    named = saved(rooted.select("bits", "root").join(names, "root").select("bits", "component_id"), "fingerprints")
    return rows.join(named, "bits").select(F.col("id").alias(id_column), "bits", "component_id",
                                           *(F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)))


def simhash_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
