"""Groups of nearly equal embeddings: spherical k-means cells, compared in blocks.

Vectors are compared with the residents of their own cell and of every cell across whose border a partner
could lie, so no link is lost at borders. Equal vectors are compared once, by a representative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import connected_components, forest, read_table, saved

MIN_COSINE = 0.98
#: Vectors per cell on average, vectors to fit the cells on, most cells, and rows of one block.
CELL_ROWS, SAMPLE_ROWS, MOST_CELLS, BLOCK_ROWS = 4_096, 20_000, 1_024, 512


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows of length one."""
    lists = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), 1e-300)  # else squares of tiny numbers vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centres(x: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Spherical k-means over unit rows; a cell that loses all rows keeps its centre."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(rounds):
        of = (x @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def _visits(centres: dict[int, np.ndarray], min_cosine: float):
    """(id, width, label, n, vector, cell, home) for the home cell of each vector and each cell near enough for a partner."""
    reach = math.sqrt(2 - 2 * min_cosine) + 1e-9
    between = {width: np.sqrt(np.maximum(2 - 2 * np.clip(c @ c.T, -1, 1), 0)) for width, c in centres.items()}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy(zero_copy_only=False)
            for width in np.unique(widths):
                rows = batch.filter(pa.array(widths == width))
                c = centres.get(int(width), np.zeros((1, width)))
                near = unit_rows(rows.column("vector")) @ c.T
                home = near.argmax(axis=1)
                # A partner on the other side of the border between two centres is no farther than the border.
                apart = between[int(width)][home] if int(width) in between else 0.0
                at, cell = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart)
                out = rows.take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell, pa.int32()), pa.array(home[at] == cell)],
                                                 [*out.schema.names, "cell", "home"])
    return assign


def _linked(min_cosine: float):
    """Links of a block of visitors to a block of residents: their number for each visitor, and a forest of them."""
    def compare(block: pa.Table) -> pa.Table:
        resident = block["resident"].to_numpy()
        ids, n, x = block["id"].to_numpy(), block["n"].to_numpy(), unit_rows(block["vector"])
        visitors = np.nonzero(~resident)[0]
        close = x[visitors] @ x[resident].T >= min_cosine
        a, b = np.nonzero(close)
        node, root = forest(ids[visitors][a], ids[resident][b]) if len(a) else (ids[:0], ids[:0])
        links = close @ n[resident]
        return pa.table({"id": np.concatenate([ids[visitors], node]), "links": np.concatenate([links, np.zeros(len(node), np.int64)]),
                         "root": pa.array([None] * len(visitors) + root.tolist(), pa.int64())})
    return compare


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                     min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id_column``, n_links (other rows linked directly) and component_id (smallest id reachable) for every row.

    Rows link when their labels are equal and the cosine of their vectors is ``min_cosine`` or more.
    Vectors that are null, empty, zero or hold null or non-finite numbers, and rows without a label, link
    with nothing. Vectors of different length never link. Every row counts, also where ids are null or repeat; a
    group whose rows have no id has no component_id.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    key = F.when(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)),
                 F.sha2(F.concat_ws(",", F.col("label"), F.col("vector").cast("array<string>")), 256))
    keyed = saved(rows.select("id", "label", "vector", key.alias("key")), "vectors")
    distinct = saved(keyed.where("key is not null").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumns({"width": F.size("vector"), "node": F.monotonically_increasing_id()}), "distinct")

    centres = {}
    for r in distinct.groupBy("width").count().collect():
        if (k := min(MOST_CELLS, r["count"] // CELL_ROWS)) > 1:
            sample = distinct.where(F.col("width") == r.width).orderBy(F.xxhash64("key")).limit(SAMPLE_ROWS).select("vector").toArrow()
            centres[r.width] = fit_centres(unit_rows(sample["vector"]), k)
    visits = saved(distinct.select(F.col("node").alias("id"), "width", "label", "n", "vector").mapInArrow(
        _visits(centres, min_cosine), "id long, width int, label string, n long, vector array<double>, cell int, home boolean"), "visits")

    # Every block of visitors meets every block of its cell's residents.
    cell = ["width", "label", "cell"]
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    sizes = saved(visits.groupBy(*cell).agg(blocks(F.count("*")).alias("visitor_blocks"), blocks(F.count_if("home")).alias("resident_blocks"))
                  .where("resident_blocks > 0"), "cells")
    placed = visits.join(sizes, cell)
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["id", "n", "vector"]
    visitors = placed.select(*cell, *columns, own("visitor_blocks").alias("a"), each("resident_blocks").alias("b"), F.lit(False).alias("resident"))
    residents = placed.where("home").select(*cell, *columns, each("visitor_blocks").alias("a"), own("resident_blocks").alias("b"),
                                            F.lit(True).alias("resident"))
    found = saved(visitors.unionAll(residents).groupBy(*cell, "a", "b").applyInArrow(_linked(min_cosine), "id long, links long, root long"), "links")

    groups = connected_components(found.where("root is not null").select("id", "root"))
    links = found.groupBy(F.col("id").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    named = saved(distinct.select("key", "id", "node").join(links, "node").join(groups, "node", "left")
                  .select("key", "id", "n_links", F.coalesce("root", "node").alias("root")), "groups")
    smallest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    of_vector = named.join(smallest, "root").select("key", "n_links", "component_id")
    return keyed.select("id", "key").join(of_vector, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; the smallest id of a group is kept."""
    return embedding_groups(read_table(spark, base_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
