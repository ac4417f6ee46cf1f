"""The trie of conversations that begin alike: what a cache of shared beginnings would hold and save.

Nodes are found from the deepest turn upwards. At each depth, conversations that end there meet the nodes that
are left from below; equal ones merge, their figures are complete, and cutting off the last turn makes them
meet again one turn higher. So one pass finds every node and sums up its subtree.

Conversations are sorted by their turns, and each task peels its own stretch down to the root. Only the
beginnings of its first and last conversation can go on in other tasks. These two paths go to a further round,
which peels them in the same way, until one task holds all that are left.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.llm.common import record_batches, saved

#: A turn in a path: 16 bytes that tell its role and text, and 4 for the number of characters of its text.
TURN_BYTES = 20
#: Ids of equal conversations that travel in one row.
IDS_A_ROW = 50_000
#: Open paths that one task of a further round peels.
PATHS_A_TASK = 2_000

NOBODY = np.iinfo(np.int64).max
PART = "depth: long, convs: long, least: long, children: long, leaves: long, saved: long, ends: binary"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, "
        "ends binary, node binary, parent binary")
_NUMBERS = ["convs", "children", "leaves", "saved"]
_PART_TYPE = pa.struct([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in (f.split(": ") for f in PART.split(", "))])
_NODE_FIELDS = [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, NODE.split(", "))]
_PATH_FIELDS = [("path", pa.binary()), ("parts", pa.list_(_PART_TYPE))]
_SCHEMA = pa.schema([*_NODE_FIELDS, *_PATH_FIELDS])
PATH = f"path binary, parts array<struct<{PART}>>"


def _paths(conversations: DataFrame) -> DataFrame:
    def turn(t):
        role, text = (F.coalesce(t[name].cast("string"), F.lit("")) for name in ("role", "text"))
        return F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                        F.lpad(F.hex(F.char_length(text)), 8, "0"))
    turns = F.coalesce("turns", F.array())
    return conversations.select(F.unhex(F.array_join(F.transform(turns, turn), "")).alias("path"), F.col("conv_id").cast("long"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _gather_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of equal paths, sorted by id, as few rows that list the ids."""
    def gathered() -> Iterator[tuple]:
        for path, same in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            while part := list(itertools.islice(same, IDS_A_ROW)):
                ids = [conv_id for _, conv_id in part if conv_id is not None]
                yield path, ids[0] if ids else NOBODY, len(part), ",".join(map(str, ids))
    return record_batches(gathered(), pa.schema([("path", pa.binary()), ("least", pa.int64()), ("convs", pa.int64()), ("ids", pa.string())]), 256)


def _ended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation, with a digest of the ids that it has. Ids pass through one by one."""
    def ended() -> Iterator[tuple]:
        for path, same in itertools.groupby(_rows(batches), key=lambda row: row[0]):
            digest, convs, least, comma = hashlib.sha256(), 0, NOBODY, b""
            for _, first, count, ids in same:
                convs, least = convs + count, min(least, first)
                if ids:
                    digest.update(comma + ids.encode())
                    comma = b","
            yield path, [(len(path) // TURN_BYTES, convs, least, 0, 0, 0, digest.digest())]
    return record_batches(ended(), pa.schema(_PATH_FIELDS))


def _beginnings(path: bytes) -> list[bytes]:
    """A name for each node on a path, from the root down."""
    digest, names = hashlib.md5(), []
    for end in range(0, len(path) + 1, TURN_BYTES):
        digest.update(path[max(0, end - TURN_BYTES):end])
        names.append(digest.digest())
    return names


def _shared_turns(turns: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each path has in common with the one before it; -1 for the first."""
    common = np.minimum(lengths[1:], lengths[:-1])
    nth = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
    equal = (turns[np.repeat(offsets[1:], common) + nth] == turns[np.repeat(offsets[:-1], common) + nth]).all(axis=1)
    shared, path = common.copy(), np.repeat(np.arange(len(common)), common)
    np.minimum.at(shared, path[~equal], nth[~equal])
    return np.concatenate([[-1], shared])


def _peel(table: pa.Table, last: bool, named: bool) -> Iterator[pa.RecordBatch]:
    """Complete nodes of sorted paths, and the two paths whose nodes other tasks may hold too (none in the ``last`` round).

    ``named``: nodes tell their names, as children in earlier rounds look for them.
    """
    paths = table.column("path").to_pylist()
    turns = np.frombuffer(b"".join(paths), ">u4").reshape(-1, TURN_BYTES // 4)
    lengths = np.array([len(path) // TURN_BYTES for path in paths])
    offsets = np.cumsum(lengths) - lengths
    shared = _shared_turns(turns, offsets, lengths)
    parts = table.column("parts").combine_chunks()
    given = {name: column for name, column in zip([f.name for f in _PART_TYPE], parts.flatten().flatten())}
    ends, owner = given.pop("ends").to_pylist(), np.repeat(np.arange(len(paths)), parts.value_lengths().to_numpy())
    given = {name: column.to_numpy() for name, column in given.items()} | {"end": np.array([-1 if e is None else i for i, e in enumerate(ends)])}
    by_depth = np.argsort(-given["depth"], kind="stable")
    levels = np.searchsorted(-given["depth"][by_depth], -np.arange(lengths.max(), -2, -1))
    open_paths = [] if last else [0, len(paths) - 1]
    names = {i: _beginnings(paths[i]) for i in (range(len(paths)) if named else open_paths)}
    open_parts = {i: [] for i in open_paths}

    below, at = None, np.empty(0, np.int64)
    figures = {name: np.empty(0, np.int64) for name in [*_NUMBERS, "least", "end"]}
    for n, depth in enumerate(range(lengths.max(), -1, -1)):
        new = by_depth[levels[n]:levels[n + 1]]
        at = np.concatenate([at, owner[new]])
        order = np.argsort(at, kind="stable")
        starts = np.flatnonzero((shared[at[order]] < depth) & (np.diff(at[order], prepend=-1) > 0))
        group = np.empty(len(at), np.int64)
        group[order] = np.searchsorted(starts, np.arange(len(at)), "right") - 1
        merge = lambda name, how: how.reduceat(np.concatenate([figures[name], given[name][new]])[order], starts)
        figures = {name: merge(name, np.add) for name in _NUMBERS} | {"least": merge("least", np.minimum), "end": merge("end", np.maximum)}
        at = at[order][starts]

        is_open = np.zeros(len(at), bool)
        open_here = {}
        for i in dict.fromkeys(open_paths):
            if lengths[i] >= depth:
                node = 0 if i == 0 else len(at) - 1
                fresh = not is_open[node]  # else the first path has its figures
                is_open[node], open_here[node] = True, open_here.get(node, names[i][depth])
                end = figures["end"][node]
                open_parts[i].append({"depth": depth, "least": int(figures["least"][node]) if fresh else NOBODY,
                                      "ends": ends[end] if fresh and end >= 0 else None} | {k: int(figures[k][node]) if fresh else 0 for k in _NUMBERS})
        if below is not None:
            parent = group[:len(below["depth"])]
            yield _nodes(below, ~below["open"], np.where(is_open[parent], NOBODY, figures["least"][parent]),
                         [open_here.get(p) for p in parent] if is_open.any() else None)
        chars = turns[offsets[at] + depth - 1, -1].astype(np.int64) if depth else 0
        figures["saved"] = figures["saved"] + (figures["convs"] - 1) * chars
        below = figures | {"open": is_open, "depth": np.full(len(at), depth), "leaves": np.where(figures["children"] == 0, 1, figures["leaves"]),
                           "node": [names[i][depth] for i in at] if named else None, "ends": ends}
        figures = {name: np.where(is_open, 0, below[name]) for name in _NUMBERS} | {
            "children": np.where(is_open, 0, 1), "least": np.where(is_open, NOBODY, below["least"]), "end": np.full(len(at), -1)}
    if last:
        yield _nodes(below, np.array([True]), np.array([NOBODY]), None)
    rows = [{"path": paths[i], "parts": found} for i, found in open_parts.items()]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _nodes(level: dict, chosen: np.ndarray, parent_conv: np.ndarray, parent: list | None) -> pa.RecordBatch:
    which = np.flatnonzero(chosen)
    known = lambda ids: pa.array(ids, pa.int64(), mask=ids == NOBODY)
    none = pa.nulls(len(which), pa.binary())
    nobody = hashlib.sha256().digest()
    columns = [known(level["least"][which]), level["depth"][which], known(parent_conv[which]),
               *(level[name][which] for name in _NUMBERS),
               pa.array([level["ends"][e] or nobody if e >= 0 else nobody for e in level["end"][which]], pa.binary()),
               pa.array([level["node"][i] for i in which], pa.binary()) if level["node"] else none,
               pa.array([parent[i] for i in which], pa.binary()) if parent else none, none,
               pa.nulls(len(which), _SCHEMA.field("parts").type)]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=_SCHEMA)


def _peeled(items: DataFrame, last: bool, named: bool) -> DataFrame:
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(map(len, held)):
            yield from _peel(pa.Table.from_batches(held), last, named)
    return saved(items.select("path", "parts").mapInArrow(peel, f"{NODE}, {PATH}"), "trie_nodes")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (conv_id, turns: an array of role and text) as a node.

    conv_id: the smallest id of a conversation that begins so. depth: its turns; the root has none. n_convs: how
    many conversations begin so. n_children: how many ways they go on. n_leaves: nodes without children in the
    subtree, itself included. saved_chars: characters of text, over the subtree, that need not be read again
    because an earlier conversation began alike. ends: SHA-256 of the ids of conversations that end here, in
    ascending order and comma-joined.

    Null roles and texts are empty, and null turns are none. Each row is a conversation, whether or not its id
    repeats; one without an id counts, but is in no list of ids. Without conversations there is no root.
    """
    rows = saved(_paths(conversations), "conversation_paths")
    ids = saved(rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                .mapInArrow(_gather_ids, "path binary, least long, convs long, ids string"), "conversation_ids")
    items = ids.repartitionByRange("path").sortWithinPartitions("path", "least").mapInArrow(_ended, PATH)
    found = _peeled(items, last=False, named=False)
    nodes, named = found.where("path is null"), None
    while True:
        open_paths = found.where("path is not null").select("path", "parts")
        tasks = -(-open_paths.count() // PATHS_A_TASK)
        spread = open_paths.repartitionByRange(tasks, "path") if tasks > 1 else open_paths.repartition(1)
        found = _peeled(spread.sortWithinPartitions("path"), last=tasks <= 1, named=True)
        level = found.where("path is null")
        named = level if named is None else named.unionAll(level)
        if tasks <= 1:
            break
    nodes = nodes.unionAll(named)
    parents = named.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends"]
    waiting = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent is null").select(result).unionAll(waiting.select(result))
