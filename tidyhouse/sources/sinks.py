"""Writers. Every job writes to a folder of its own run and reads the result back.

Reading the written table back cuts the lineage, so a lost executor later on re-reads files instead
of recomputing the whole cleaning plan. Parquet has no row-level merge, so a merged table is written
whole to a new folder; on a table format with MERGE the same DataFrames feed ``mergeInto``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def write_sorted(df: DataFrame, path: str, sort_cols: Sequence[str]) -> DataFrame:
    """Write rows globally sorted by ``sort_cols``.

    A range-partitioned sort gives ordered part files (part-00000 holds the smallest keys), so
    reading the folder back file by file yields the same sequence. The read-back is ordered again,
    which costs no shuffle beyond the writer's.
    """
    df.orderBy(*sort_cols).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).orderBy(*sort_cols)
