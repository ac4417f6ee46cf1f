"""Cut a corpus into shards of equal bytes that hold similar texts, by a k-d tree over text metadata.

Every split takes the metadata dimension that is widest within the node and cuts it at the weighted
median. Medians come from histograms that Spark fills and the driver refines, so the driver sees bins,
never rows. Equal texts share all metadata and the tie-breaking hash, so no split parts them. Texts whose
copies fill a good part of a shard would make splits uneven: they get their shards first, and the tree
fills the room that is left. Only copies that together exceed a whole shard are spread.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, saved

#: A split's position: 10 bits of the dimension, then 38 bits of the hash that parts ties, found 12 bits at a time.
DIMENSION_BITS, HASH_BITS, STEP_BITS = 10, 38, 12
#: Texts whose copies fill more than this part of a shard are placed before all others.
LARGE_PART = 1 / 16
#: Rows of a shard are numbered within so many parts at once.
PARTS = 1024


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for the separator that follows it."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_dimensions(text: Column) -> list[Column]:
    """Length, line length and share of non-ASCII letters (a mark of the language), each from 0 to 1."""
    text = F.coalesce(text, F.lit(""))
    size, chars = F.octet_length(text), F.char_length(text)
    lines = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return [F.log2(size + 1.0) / 31, F.log2(size / lines + 1) / 31, (size - chars) / F.greatest(size, F.lit(1))]


@dataclass
class Split:
    dimension: int
    position: int
    low: Split | int
    high: Split | int

    def side(self) -> Column:
        return F.col(f"at{self.dimension}") <= self.position


def leaf_of(node: Split | int) -> Column:
    """The leaf that a row falls into, from its ``at0``, ``at1``, ... columns."""
    return F.lit(node) if isinstance(node, int) else F.when(node.side(), leaf_of(node.low)).otherwise(leaf_of(node.high))


def _open_nodes(rows: DataFrame, leaves: dict[int, list[float]], tree: Split | int) -> dict[int, tuple[int, int]]:
    """(dimension, position) that splits each node with more than one shard to come, all nodes at once.

    ``leaves`` lists the room in each shard of a node, in proportion to which its rows are split.
    """
    dimensions = [c for c in rows.columns if c.startswith("at")]
    placed = rows.withColumn("node", leaf_of(tree)).where(F.col("node").isin([k for k, room in leaves.items() if len(room) > 1]))
    ranges = placed.groupBy("node").agg(F.sum("size").alias("size"), *(
        (F.max(F.shiftright(d, HASH_BITS)) - F.min(F.shiftright(d, HASH_BITS))).alias(d) for d in dimensions)).collect()
    widest = {r.node: max(range(len(dimensions)), key=lambda i: r[dimensions[i]]) for r in ranges}
    wanted = {r.node: r["size"] * sum(leaves[r.node][:len(leaves[r.node]) // 2]) / sum(leaves[r.node]) for r in ranges}
    before, prefix = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0)
    if not widest:
        return {}
    pick = lambda of: F.element_at(F.create_map(*(F.lit(x) for k, v in of.items() for x in (k, v))), F.col("node"))
    position = F.element_at(F.array(*dimensions), pick(widest) + 1)
    for shift in range(DIMENSION_BITS + HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        bins = (placed.select("node", "size", F.shiftright(position, shift).alias("bin"))
                .where(F.shiftright("bin", STEP_BITS) == pick(prefix)).groupBy("node", "bin").agg(F.sum("size").alias("size")))
        for node in wanted:
            prefix[node] <<= STEP_BITS
        of_node: dict[int, list] = {node: [] for node in wanted}
        for r in bins.collect():
            of_node[r.node].append((r.bin, r["size"]))
        for node, found in of_node.items():
            for at, size in sorted(found):
                prefix[node] = at
                if before[node] + size >= wanted[node]:
                    # The last step decides to which side the median's own rows go.
                    if not shift and wanted[node] - before[node] < size / 2:
                        prefix[node] = at - 1
                    break
                before[node] += size
    return {node: (widest[node], prefix[node]) for node in wanted}


def _grown(node: Split | int, splits: dict[int, tuple[int, int]], leaves: dict[int, list[float]]) -> Split | int:
    """``node`` with its open leaves split. A leaf is named after the first of its shards."""
    if isinstance(node, Split):
        return Split(node.dimension, node.position, _grown(node.low, splits, leaves), _grown(node.high, splits, leaves))
    if node not in splits:
        return node
    room, half = leaves[node], len(leaves[node]) // 2
    leaves[node], leaves[node + half] = room[:half], room[half:]
    return Split(*splits[node], node, node + half)


def _placed_first(large: dict[int, int], shards: int, room: float) -> tuple[dict[int, int], list[float]]:
    """The shard of each of the ``large`` texts (hash: size), and the room left in all shards of ``room`` bytes."""
    left, shard_of = [room] * shards, {}
    for text, size in sorted(large.items(), key=lambda item: (-item[1], item[0])):
        shard_of[text] = max(range(shards), key=lambda shard: (left[shard], -shard))
        left[shard_of[text]] -= size
    return shard_of, [max(bytes_left, 1e-6 * room) for bytes_left in left]


def _measured(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``rows`` as one column with what the tree needs beside it: id, size, hash and binned dimensions."""
    text = F.col(text_column).cast("string")
    return rows.select(
        F.struct(*rows.columns).alias("row"), F.col(id_column).alias("id"), text_bytes(text).alias("size"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("hash"),
        *(F.least(F.lit((1 << DIMENSION_BITS) - 1), F.floor(d * (1 << DIMENSION_BITS))).cast("long").alias(f"at{i}")
          for i, d in enumerate(text_dimensions(text))))


def _positioned(rows: DataFrame, spread: list[int]) -> DataFrame:
    """Positions on all dimensions: the bin, then a hash of the text, or of the id for texts to ``spread``."""
    tie = F.when(F.col("hash").isin(spread), F.xxhash64("hash", "id")).otherwise(F.col("hash")) if spread else F.col("hash")
    tie = F.shiftrightunsigned(tie, 64 - HASH_BITS)
    return rows.withColumns({c: F.shiftleft(c, HASH_BITS).bitwiseOR(tie) for c in rows.columns if c.startswith("at")})


def shard_by_metadata(documents: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Every row's ``keep`` columns (default: all) with size, shard and slot, its gapless place in the shard from 0.

    Give the number of ``shards``, or the ``target_bytes`` of one. Equal texts lie in one shard, unless all
    copies of a text are larger than a shard. Sizes are bytes plus one, so null and empty texts have size 1. Shards may stay empty when there are fewer texts than shards. Repeated rows
    are separate rows. Columns of ``documents`` named like a result are replaced by it.
    """
    sizes = saved(_measured(documents.select(id_column, text_column), id_column, text_column).drop("row"), "sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(total / target_bytes))
    # No more than shards / LARGE_PART texts can be this large.
    large = {r.hash: r["size"] for r in sizes.groupBy("hash").agg(F.sum("size").alias("size"))
             .where(F.col("size") > total / shards * LARGE_PART).collect()}
    spread = [text for text, size in large.items() if size > total / shards]
    shard_of, room = _placed_first({text: size for text, size in large.items() if text not in spread}, shards, total / shards)
    placed = _positioned(sizes, spread)
    others = placed.where(~F.col("hash").isin(list(shard_of))) if shard_of else placed
    tree: Split | int = 0
    leaves = {0: room}
    while max(map(len, leaves.values())) > 1 and (splits := _open_nodes(others, leaves, tree)):
        tree = _grown(tree, splits, leaves)
    shard = leaf_of(tree)
    if shard_of:
        first_placed = F.create_map(*(F.lit(x) for item in shard_of.items() for x in item))
        shard = F.coalesce(F.try_element_at(first_placed, F.col("hash")), shard)

    part = F.pmod(F.xxhash64("id", "hash", F.lit("part")), F.lit(PARTS)).cast("int")
    first: dict[int, int] = {}
    starts = []
    for number, of, rows in sorted(placed.select(shard.alias("shard"), part.alias("part")).groupBy("shard", "part").count().collect()):
        starts.append((number, of, first.get(number, 0)))
        first[number] = first.get(number, 0) + rows
    start = documents.sparkSession.createDataFrame(starts, "shard int, part int, start long")

    keep = [c for c in (keep or documents.columns) if c not in ("size", "shard", "slot")]
    wanted = list(dict.fromkeys([*keep, id_column, text_column]))
    rows = _positioned(_measured(documents.select(*wanted), id_column, text_column), spread).select(
        *(F.col("row")[c].alias(f"keep{i}") for i, c in enumerate(keep)), "id", "hash", "size",
        shard.alias("shard"), part.alias("part"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "hash"))
    # One row per shard and part, so at most shards * PARTS.
    return (rows.withColumn("place", place).join(F.broadcast(start), ["shard", "part"])
            .select(*(F.col(f"keep{i}").alias(c) for i, c in enumerate(keep)), "size", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot")))


def sharding_job(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with shards of nearly equal bytes."""
    documents = read_table(spark, base_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return shard_by_metadata(documents, shards, keep=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
