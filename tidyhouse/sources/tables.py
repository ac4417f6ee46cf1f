"""Readers for the landing tables, the file manifest and the stored warehouse tables.

Every table is read with its declared schema, never inferred. Landing tables are kept as text: all
typing happens in the staging expressions, so a bad value becomes null instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyhouse.sources.schemas import FEED_FILES, LANDING_SCHEMAS, LANDING_TABLES, WAREHOUSE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, base_dir: str, feed: str) -> DataFrame:
    """Landing lines of one feed (``customers``, ``orders`` or ``events``), all values as text."""
    return spark.read.schema(LANDING_SCHEMAS[feed]).parquet(table_path(base_dir, LANDING_TABLES[feed]))


def spread(lines: DataFrame, *keys: str) -> DataFrame:
    """Deal landing lines over all tasks, by ``keys`` if given, before their text is parsed.

    Text compresses so well that a file of few splits holds millions of lines, and parsing costs far more than this exchange.
    """
    spark = lines.sparkSession
    return lines.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def read_feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(FEED_FILES).parquet(table_path(base_dir, "feed_files"))


def read_warehouse(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored warehouse table: ``wh_customer``, ``wh_order``, ``wh_event`` or ``wh_daily_sales``."""
    return spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(table_path(base_dir, name))
