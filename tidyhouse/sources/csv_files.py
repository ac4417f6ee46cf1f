"""Land delivered CSV extracts: headered files become all-text landing lines, each file once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyhouse.functions.text import MISSING_TOKENS
from tidyhouse.sources.schemas import FEED_COLUMNS


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Each file has a folder of its own; Spark would start a task for each of them to list it."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, 4 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def read_csv_extracts(spark: SparkSession, path: str, feed: str, most_columns: int = 40) -> DataFrame:
    """The records of one feed's files, ``<path>/file_id=<id>/*.csv``, as delivered text in file order.

    Each file's own header says where its columns stand, so files may order them differently or hold others
    besides; one that a file lacks is null, and so are missing tokens and empty values. Quoted values may hold
    line breaks, so each file is read by one task, and ``line_no`` is the record's place in it from 1. A header
    of ``most_columns`` names or more is refused.
    """
    columns = FEED_COLUMNS[feed]
    places = [f"_{n}" for n in range(most_columns)]
    with _few_listing_tasks(spark):
        files = (spark.read.schema(", ".join(f"{p} string" for p in places) + ", file_id long").option("multiLine", True).option("escape", '"')
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    values = (files.select("file_id", F.col("_metadata.file_path").alias("file"), F.array(*places).alias("values"), F.monotonically_increasing_id().alias("at")))
    in_order = Window.partitionBy("file_id").orderBy("at")
    records = (values.withColumn("is_header", ~F.col("file").eqNullSafe(F.lag("file").over(in_order)))
               .withColumn("header", F.last(F.when(F.col("is_header"), F.col("values")), ignorenulls=True).over(in_order))
               .withColumn("line_no", F.count_if(~F.col("is_header")).over(in_order).cast("int")).where("not is_header"))
    too_wide = F.get("header", F.lit(most_columns - 1)).isNotNull()
    header = F.when(too_wide, F.raise_error(F.concat(F.lit("Too many columns in "), "file"))).otherwise(F.col("header"))
    text = {c: F.get("values", (F.array_position(header, c) - 1).cast("int")) for c in columns}
    return records.select("file_id", "line_no", *(F.when(~v.isin(*MISSING_TOKENS), v).alias(c) for c, v in text.items()))


def append_new_files(lines: DataFrame, table_path: str) -> DataFrame:
    """Append the files of ``lines`` that the landing table does not hold yet; return the whole table.

    Rows already in the table stay as they are, and landing a file again adds nothing. Files that have landed are named
    in the filter, so that where each file has its own partition they are not even opened.
    """
    spark = lines.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        landed = spark.read.schema(lines.schema).parquet(table_path).where("file_id is not null").select("file_id").distinct().collect()
        if landed:
            lines = lines.where(f"file_id is null or file_id not in ({', '.join(str(r.file_id) for r in landed)})")
    lines.write.mode("append").parquet(table_path)
    return spark.read.schema(lines.schema).parquet(table_path)
