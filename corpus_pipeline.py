"""From raw documents to training shards.

Drops toxic documents, keeps one document of each group of near duplicates, cuts out benchmark passages,
mixes the sources to their target weights and lays the result out in shards of equal bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.llm.common import read_table, saved, with_row_keys
from tidyhouse.llm.decontamination import decontaminate
from tidyhouse.llm.mixing import mix_sources, mixed, weighted_targets
from tidyhouse.llm.sharding import shard_by_metadata
from tidyhouse.llm.simhash import simhash_groups
from tidyhouse.llm.toxicity import THRESHOLD, fit_toxicity, is_held_out

SHARDS = 16


def few_texts_at_once(spark: SparkSession) -> None:
    """Python workers get rows in batches, and thousands of long texts would fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1_000)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds clean. Null and empty texts stay, and so do repeated rows."""
    few_texts_at_once(spark)
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~is_held_out()))
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest id stays; rows without an id come last."""
    few_texts_at_once(spark)
    rows, key = with_row_keys(docs, "documents")
    groups = saved(simhash_groups(rows, shingle_words=3, max_bits=2, keep=(key,)), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "bits", key))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    dropped = saved(groups.select(key).join(kept, key, "left_anti"), "duplicates")
    return rows.join(dropped, key, "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without passages of the benchmark; ``n_chars`` follows the text where it was known."""
    few_texts_at_once(spark)
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark")).withColumn(
        "n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text").cast("long")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each row up to three times or not at all, so that sources meet their weights. Repeated rows are rows of their own."""
    rows, key = with_row_keys(docs, "documents")
    _, targets = weighted_targets(rows)
    return mixed(rows, mix_sources(rows, targets, key, tie_columns=("doc_id", "text")), key).select(docs.columns)


def lay_out_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its size, its shard and its slot there. Columns of these names are replaced."""
    return shard_by_metadata(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", lay_out_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
