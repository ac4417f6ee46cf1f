"""What streams keep between micro-batches, in the shared folder.

* ``follow_keys`` runs a stream that gathers what Spark keeps by key in aggregates, and logs what a micro-batch
  changes. Its log can be the source of the next such stream. All work stays in Spark's own functions.
* ``changed`` tells what a key no longer is and what it is now.
* ``BatchLog`` is an append-only table of ``foreachBatch`` streams, with one folder per micro-batch. A batch
  replayed after a failure writes its own folder again.

Spark's checkpoint records which files each batch covered, so a restart neither skips nor repeats lines.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidyhouse.operators.rules import REASON

KEYED_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def committed_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers n of sub-folders ``<prefix>n`` of ``folder`` whose write finished (``_SUCCESS``)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _batch_paths(self, keep: Callable[[int], bool]) -> list[str]:
        return [f"{self.path}/batch={b}" for b in committed_ids(self.spark, self.path, "batch=") if keep(b)]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def before(self, batch_id: int) -> DataFrame:
        return self._read(self._batch_paths(lambda b: b < batch_id))

    def unseen(self, df: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        """Rows of ``df`` whose ``keys`` no earlier batch logged.

        The history is first cut to the keys of ``df``, so the batch is what gets broadcast and the
        history is only scanned.
        """
        known = self.before(batch_id).select(*keys).join(df.select(*keys), keys, "left_semi").distinct()
        return df.join(known, keys, "left_anti")

    def has(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.path}/batch={batch_id}/_SUCCESS")

    def stream(self) -> DataFrame:
        """The log as the source of another stream."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.path}/batch=*")

    def between(self, first: int, last: int) -> DataFrame:
        return self._read(self._batch_paths(lambda b: first <= b <= last))

    def of(self, batch_id: int) -> DataFrame:
        return self.between(batch_id, batch_id)

    def all(self) -> DataFrame:
        return self._read(self._batch_paths(lambda b: True))

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


@contextmanager
def _keyed_state(spark: SparkSession):
    """Keyed states may outgrow the memory of the executors, and some have several values; this store holds them on disk."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, KEYED_STATE)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def follow_keys(stream: DataFrame, tell: Callable[[DataFrame], DataFrame], log: BatchLog, checkpoint: str, number: str,
                then: Callable[[], object] | None = None) -> DataFrame:
    """Run a stream of aggregates by key until it has caught up, and return its log.

    ``tell`` turns the keys that a micro-batch touched into rows of the log, which get the batch's number as ``number``.
    It must read its frame once. ``then`` runs after each batch, such as the stream that reads this log. A batch that
    is replayed after a failure leaves a finished folder as it is, since others may have read it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            batch.write.format("noop").mode("overwrite").save()  # the states still have to take in the batch
        else:
            log.write(tell(batch).withColumn(number, F.lit(batch_id).cast("bigint")), batch_id)
        if then:
            then()
    with _keyed_state(log.spark):
        query = (stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return log.all()


def changed(told: DataFrame, values: str) -> DataFrame:
    """Rows for what keys no longer are (``holds`` is false) and what they are now, from the structs ``was`` and ``is`` of each key.

    Nothing is told where ``values``, a struct within both, stay the same. What fails a rule is told once, with its reason.
    """
    row = lambda line, holds: F.struct(F.lit(holds).alias("holds"), F.col(line).alias("line"))
    valid = F.col("is")[REASON].isNull()
    news = (F.when(F.col("was").isNull(), F.when(valid, F.array(row("is", True))).otherwise(F.array(row("is", False))))
            .when(valid & ~F.col(f"is.{values}").eqNullSafe(F.col(f"was.{values}")), F.array(row("was", False), row("is", True))))
    others = [c for c in told.columns if c not in ("is", "was")]
    return told.select(*others, F.explode(news).alias("n")).select(*others, "n.holds", "n.line.*").select("*", f"{values}.*").drop(values)
