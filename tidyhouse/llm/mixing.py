"""Mix sources to target weights by entropy balancing.

Every document gets a rate: the expected number of its copies in the mix. Among all rates that give each
group its target number of words, entropy balancing takes those closest to one copy each. They are
exponentials of one multiplier per target, which Newton steps on the convex dual find. Rates are then
rounded to whole copies so that each group's words still meet its target.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import WORD, read_table, saved

#: Copies of a document, at most, and the weights that sources take in turn.
MOST_COPIES, WEIGHTS = 3, (5, 2, 1)
#: About so many documents of a group are rounded together.
ROUNDED_TOGETHER = 2_000


def capped_shares(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Targets in proportion to ``weights`` that share all of ``sizes`` but never exceed ``most`` times a size."""
    targets, left, free = {}, float(sum(sizes.values())), set(sizes)
    while free:
        unit = left / sum(weights[k] for k in free)
        if not (full := {k for k in free if weights[k] * unit >= most * sizes[k]}):
            return targets | {k: weights[k] * unit for k in free}
        targets |= {k: float(most * sizes[k]) for k in full}
        left -= sum(targets[k] for k in full)
        free -= full
    return targets


def _constraint(column: str, of: dict) -> Column:
    """The number of the target that a row's ``column`` falls under; null where there is none."""
    known = [F.lit(x) for value, number in of.items() if value is not None for x in (value, number)]
    number = F.element_at(F.create_map(*known), F.col(column)) if known else F.lit(None).cast("int")
    return F.when(F.col(column).isNull(), F.lit(of.get(None)).cast("int")).otherwise(number)


def balancing_multipliers(cells: DataFrame, targets: dict[str, dict], steps: int = 100) -> dict[str, dict]:
    """The multiplier of each target, by Newton steps on the dual: sum of size * exp(multipliers) - targets * multipliers.

    ``cells`` has the constrained columns and the size of each combination of their values. ``targets``
    maps a column to the words that each of its values gets; a target of zero has no multiplier. Spark
    sums each step's gradient and Hessian over the cells; the driver solves for one number per target.
    """
    numbers, wanted = {}, []
    for column, of in targets.items():
        numbers[column] = {value: len(wanted) + i for i, value in enumerate(v for v, t in of.items() if t > 0)}
        wanted += [t for t in of.values() if t > 0]
    target, multiplier = np.array(wanted, float), np.zeros(len(wanted))
    own = cells.where(F.col("size") > 0).select("size", F.array_compact(F.array(*(_constraint(c, of) for c, of in numbers.items()))).alias("of"))
    for _ in range(steps if len(target) else 0):
        tilt = F.aggregate("of", F.lit(0.0), lambda x, i: x + F.element_at(F.array(*map(F.lit, multiplier.tolist())), i + 1))
        sums = (own.select("of", F.explode("of").alias("a"), (F.col("size") * F.exp(tilt)).alias("words"))
                .select("a", F.explode("of").alias("b"), "words").groupBy("a", "b").agg(F.sum("words").alias("words")).collect())
        hessian = np.zeros((len(target), len(target)))
        for r in sums:
            hessian[r.a, r.b] = r.words
        # Targets of several columns share one total, so the Hessian can be singular.
        step = np.linalg.lstsq(hessian, target - hessian.diagonal(), rcond=1e-12)[0]
        multiplier += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return {column: {value: float(multiplier[i]) for value, i in of.items()} for column, of in numbers.items()}


def _whole_copies(part: pa.Table) -> pa.Table:
    """Whole copies for the rows of one part, longest first. The words taken follow the words due as closely
    as they can, so the part's error is no more than its shortest documents."""
    size, rate = part["size"].to_numpy(), part["rate"].to_numpy()
    copies, due = np.floor(rate + 1e-9).astype(np.int64), 0.0
    for i in np.lexsort((part["tie"].to_numpy(), -size)):
        due += size[i] * (rate[i] - copies[i])
        if 2 * due >= size[i] and rate[i] - copies[i] > 1e-9:
            copies[i] += 1
            due -= size[i]
    return part.select(["id", "group", "size"]).append_column("copies", pa.array(copies))


def mix_sources(documents: DataFrame, targets: dict, id_column: str = "doc_id", text_column: str = "text",
                group_column: str = "source", most: int = MOST_COPIES, tie_columns: tuple[str, ...] | None = None) -> DataFrame:
    """id, group, size (words) and copies (0 to ``most``) for every row, so that each group's copies meet its target.

    ``targets`` maps each group, null for rows without one, to its words. Null and empty texts have size
    0. Repeated rows are separate rows. Groups without a target keep one copy of every document. A hash
    of ``tie_columns`` (default: id and text) decides between texts of the same size.
    """
    rows = saved(documents.select(F.col(id_column).cast("long").alias("id"), F.col(group_column).cast("string").alias("group"),
                                  word_count(F.col(text_column)).alias("size"),
                                  F.xxhash64(*(tie_columns or (id_column, text_column))).alias("hash")), "sizes")
    cells = saved(rows.groupBy("group").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "cells")
    tilts = balancing_multipliers(cells, {"group": targets})["group"]
    rates = {k: min(float(most), math.exp(tilts[k])) if k in tilts else 0.0 for k in targets}
    of_group = documents.sparkSession.createDataFrame(
        [(r.group, rates.get(r.group, 1.0), -(-r.n // ROUNDED_TOGETHER)) for r in cells.collect()], "g string, rate double, parts long")
    return (rows.join(F.broadcast(of_group), F.col("group").eqNullSafe(F.col("g")))
            .select("id", "group", "size", "rate", F.xxhash64("hash", F.lit("tie")).alias("tie"), F.pmod("hash", "parts").alias("part"))
            .groupBy("group", "part").applyInArrow(_whole_copies, "id long, group string, size long, copies long"))


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def weighted_targets(documents: DataFrame, text_column: str = "text", group_column: str = "source",
                     weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> tuple[dict, dict]:
    """(words, target words) of each group: in code point order, null last, groups take ``weights`` in turn.

    There is one number per source, and sources are few beside documents.
    """
    sizes = {r[0]: r[1] for r in documents.groupBy(F.col(group_column).cast("string")).agg(F.sum(word_count(F.col(text_column)))).collect()}
    order = sorted(sizes, key=lambda k: (k is None, k or ""))
    return sizes, capped_shares(sizes, {k: weights[i % len(weights)] for i, k in enumerate(order)}, most)


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents = read_table(spark, base_dir, "documents")
    sizes, targets = weighted_targets(documents)
    if not sizes:
        return spark.createDataFrame([], "doc_id long, size long, source_size long, target double, taken long")
    of_source = spark.createDataFrame([(k, v, float(targets[k])) for k, v in sizes.items()], "s string, source_size long, target double")
    return (mix_sources(documents, targets).join(F.broadcast(of_source), F.col("group").eqNullSafe(F.col("s")))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mixed(documents: DataFrame, copies: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``documents`` with each row as often as ``copies`` (id, copies) says for its id, which must be its own."""
    rows = documents.select(F.col(id_column).alias("id"), F.struct(*documents.columns).alias("row"))
    return (rows.join(copies.where("copies > 0").select("id", "copies"), "id")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
