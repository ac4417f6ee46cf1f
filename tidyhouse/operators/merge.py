"""Keyed merges of a batch (source) into a stored table (target).

Two rules exist:

* ``upsert_overwrite``: every source row replaces the stored row of its key, or is inserted; the
  stored ``loaded_at`` survives an overwrite, new keys get the run's load time.
* ``upsert_if_newer``: a source row is taken only for a new key, or when both versions are non-null
  and the source's is strictly later; taken rows get the run's load time.

Both are written as ``target minus replaced keys`` union ``taken source rows``. The large target
is only anti-joined against the batch's keys and semi-joined to fetch the stored columns the rule
needs; with a small batch, adaptive execution broadcasts the key side at runtime and the target
is never shuffled. Each result row carries a ``_change`` tag (inserted, updated, unchanged) that
reports can count; ``drop_change`` removes it before a write.

``overwrites_in_turn`` and ``newer_in_turn`` apply the same rules to the batches of many days at once, each merged into
what the day before left. They return every row that the table held on any of these days, with the day on which it came
(``held_from``, null for a row from before) and the day on which it left (``held_until``, null for one that is still there).
So the work grows with the batches, not with the days times the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANGE = "_change"
INSERTED, UPDATED, UNCHANGED = "inserted", "updated", "unchanged"

FROM, UNTIL = "held_from", "held_until"


class SourceKeyError(ValueError):
    """The batch has a null or repeated key; nothing may be written."""


def key_violations(source: DataFrame, key: str, *batch: str) -> DataFrame:
    """Source keys that are null or repeated, with how often they occur. ``batch`` tells several batches apart."""
    return source.groupBy(key, *batch).count().filter(F.col(key).isNull() | (F.col("count") > 1))


def require_unique_key(source: DataFrame, key: str, *batch: str) -> None:
    """Raise ``SourceKeyError`` when a key is null or repeated (an action over the batch only)."""
    bad = key_violations(source, key, *batch).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} x{r['count']}" for r in bad)
        raise SourceKeyError(f"source key {key} is null or repeated: {shown}")


def drop_change(df: DataFrame) -> DataFrame:
    return df.drop(CHANGE)


def upsert_overwrite(target: DataFrame, source: DataFrame, key: str, run_ts,
                     loaded_at: str = "loaded_at") -> DataFrame:
    """Insert new keys, overwrite stored ones with every source value (nulls included)."""
    columns = target.columns
    batch_keys = source.select(key)
    stored = (target.select(key, F.col(loaded_at).alias("__stored_loaded_at"), F.lit(True).alias("__stored"))
              .join(batch_keys, key, "left_semi"))
    incoming = (
        source.join(stored, key, "left")
        .withColumn(CHANGE, F.when(F.col("__stored").isNull(), F.lit(INSERTED)).otherwise(F.lit(UPDATED)))
        .withColumn(loaded_at, F.when(F.col("__stored").isNull(), F.lit(run_ts).cast("timestamp"))
                    .otherwise(F.col("__stored_loaded_at")))
        .select(*columns, CHANGE)
    )
    kept = target.join(batch_keys, key, "left_anti").withColumn(CHANGE, F.lit(UNCHANGED))
    return kept.unionByName(incoming)


def newer_version_outcome(stored_present, stored_version, source_version):
    """Outcome of offering a source version for a key: taken or why it was ignored."""
    return (
        F.when(~stored_present, F.lit("inserted"))
        .when(stored_version.isNull(), F.lit("stored_null_ignored"))
        .when(source_version > stored_version, F.lit("applied"))
        .when(source_version == stored_version, F.lit("equal_ignored"))
        .when(source_version < stored_version, F.lit("older_ignored"))
        .otherwise(F.lit("source_null_ignored"))
    )


def offer_versions(target: DataFrame, source: DataFrame, key: str, version: str) -> DataFrame:
    """Source rows with the stored version of their key and the merge outcome (``_outcome``)."""
    stored = (target.select(key, F.col(version).alias("__stored_version"), F.lit(True).alias("__stored"))
              .join(source.select(key), key, "left_semi"))
    return (
        source.join(stored, key, "left")
        .withColumn("__stored", F.coalesce(F.col("__stored"), F.lit(False)))
        .withColumn("_outcome", newer_version_outcome(F.col("__stored"), F.col("__stored_version"),
                                                      F.col(version)))
    )


def upsert_if_newer(target: DataFrame, source: DataFrame, key: str, version: str, run_ts,
                    loaded_at: str = "loaded_at") -> DataFrame:
    """Insert new keys; replace a stored row only with a strictly newer non-null version."""
    columns = target.columns
    offered = offer_versions(target, source, key, version)
    taken = (
        offered.filter(F.col("_outcome").isin("inserted", "applied"))
        .withColumn(CHANGE, F.when(F.col("_outcome") == "inserted", F.lit(INSERTED)).otherwise(F.lit(UPDATED)))
        .withColumn(loaded_at, F.lit(run_ts).cast("timestamp"))
        .select(*columns, CHANGE)
    )
    kept = target.join(taken.select(key), key, "left_anti").withColumn(CHANGE, F.lit(UNCHANGED))
    return kept.unionByName(taken)


def midnight_after(day: Column | str) -> Column:
    """The load time of a day's batch."""
    return F.date_add(day, 1).cast("timestamp")


def _held_in_turn(target: DataFrame, sources: DataFrame, loaded_at: str) -> DataFrame:
    """Stored rows and the rows of every day's batch, which is stamped with its load time."""
    batches = sources.withColumn(loaded_at, midnight_after(FROM))
    return target.withColumn(FROM, F.lit(None).cast("date")).unionByName(batches.select(*target.columns, FROM))


def _until_the_next(rows: DataFrame, key: str) -> DataFrame:
    """Rows of a key replace each other; the first one is an insert unless it was stored before."""
    in_turn = Window.partitionBy(key).orderBy(FROM)
    change = F.when(F.col(FROM).isNull(), UNCHANGED).when(F.row_number().over(in_turn) == 1, INSERTED).otherwise(UPDATED)
    return rows.withColumns({UNTIL: F.lead(FROM).over(in_turn), CHANGE: change})


def overwrites_in_turn(target: DataFrame, sources: DataFrame, key: str, loaded_at: str = "loaded_at") -> DataFrame:
    """``upsert_overwrite`` for one batch a day; ``sources`` names each row's day in ``held_from``."""
    first = F.first(loaded_at).over(Window.partitionBy(key).orderBy(FROM))
    return _until_the_next(_held_in_turn(target, sources, loaded_at), key).withColumn(loaded_at, first)


def newer_in_turn(target: DataFrame, sources: DataFrame, key: str, version: str, loaded_at: str = "loaded_at") -> DataFrame:
    """``upsert_if_newer`` for one batch a day; ``sources`` names each row's day in ``held_from``.

    A row that was refused has no newer version than the one held, so the newest version so far is always the held one.
    """
    in_turn = Window.partitionBy(key).orderBy(FROM)
    newest = F.max(version).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    replaceable = F.first(version).over(in_turn).isNotNull()  # a row without a version is never replaced
    taken = F.col(FROM).isNull() | (F.row_number().over(in_turn) == 1) | (replaceable & (F.col(version) > newest))
    return _until_the_next(_held_in_turn(target, sources, loaded_at).withColumn("__taken", taken).filter("__taken").drop("__taken"), key)
