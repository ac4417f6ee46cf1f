"""Helpers shared by the corpus operators: written intermediate tables and connected components."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.session import new_run_dir

#: Bytes that separate words when only ASCII white space does.
WORD = r"[^\x20\x09-\x0D]+"

_LOWER_ALNUM = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, so lost executors cost no recomputation."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` written with a column that tells its rows apart, whatever their ids are, and that column's name."""
    key = "row_key"
    while key in map(str.lower, df.columns):
        key += "_"
    return saved(df.withColumn(key, F.monotonically_increasing_id()), name), key


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    while held := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), schema.types)], schema=schema)


def alphanumeric_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ASCII letters (lower-cased), digits and non-ASCII characters; null has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_ALNUM).split()


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The groups that the links ``a``-``b`` form, as (member, smallest member) without the smallest itself."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], least)
        np.minimum.at(new, root[right], least)
        new = np.minimum(new, new[new])
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, root = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        node, root = forest(np.concatenate([node, batch.column(0).to_numpy(zero_copy_only=False)]),
                            np.concatenate([root, batch.column(1).to_numpy(zero_copy_only=False)]))
    yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(root, pa.int64())], ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the smallest of its component; ``links`` has two long columns.

    Each partition first reduces its links to a forest. Then rounds of two joins follow: a node with
    several parents links them to its smallest, and every node moves up to its parent's parent.
    Both join inputs are written tables, so adaptive execution can split a root with many members.
    """
    a, b = links.columns
    links = saved(links.select(F.col(a).alias("node"), F.col(b).alias("root")).where("node is not null and root is not null")
                  .mapInArrow(_forests, "node long, root long"), "links")
    while True:
        parent = saved(links.groupBy("node").agg(F.min("root").alias("root")), "parents")
        above = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
        jumped = parent.join(above, "root", "left").select(
            "node", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved"))
        hooked = links.join(parent.withColumnRenamed("root", "least"), "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"), F.lit(True).alias("moved"))
        links = saved(jumped.unionAll(hooked), "links")
        if links.where("moved").isEmpty():
            return links.select("node", "root")
        links = links.select("node", "root")
