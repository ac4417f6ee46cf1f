"""Customers who may be the same person: addresses that differ by one typing error, and addresses in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyhouse.operators import merge as M
from tidyhouse.operators.rules import passed
from tidyhouse.plans import cleaning as C
from tidyhouse.plans.warehouse import merged_customers
from tidyhouse.session import new_run_dir, use_utc
from tidyhouse.sources.sinks import write_table
from tidyhouse.sources.tables import read_landing, read_warehouse


def without_each(text: Column) -> Column:
    """Hashes of what is left of ``text`` without each one of its characters, in their order."""
    without = lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))
    return F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.xxhash64(without(i)))


def one_edit_apart(texts: DataFrame) -> DataFrame:
    """Pairs (a, b), a before b, of the distinct values of ``text`` that one insertion, deletion or replacement turns into each other.

    Texts that differ by a replaced character are equal without it, and stand it at the same place. An inserted
    character's text without it is the other text. So only texts meet that are one edit apart, each pair once, and the
    exact comparison is there for equal hashes of different texts. Hashes far outnumber texts, however small the table
    looks on disk, so both sides are sorted and merged, never held whole. Texts must not be empty.
    """
    places = texts.select("text", F.posexplode(without_each(F.col("text"))).alias("place", "key"))
    side = lambda name: places.withColumnRenamed("text", name)
    replaced = side("a").join(side("b").hint("merge"), ["place", "key"]).filter("a < b").select("a", "b")
    shorter = texts.select(F.col("text").alias("short"), F.xxhash64("text").alias("key"))
    longer = texts.select(F.col("text").alias("long"), F.explode(F.array_distinct(without_each(F.col("text")))).alias("key"))
    inserted = shorter.join(longer.hint("merge"), "key").select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b"))
    return replaced.unionByName(inserted).filter(F.levenshtein("a", "b", 1) == 1)


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Links (node, other), node above other, with each neighbour tied to the smallest one it can see through a shared neighbour.

    ``upwards``: the larger neighbours of a node are tied to its smallest one; else the smaller ones are, and the node itself.
    """
    seen = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))) if upwards else links
    least = seen.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    tied = seen.join(least, "node")
    if upwards:
        return tied.filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
    own = least.select("node", F.col("least").alias("other"))
    return tied.filter("other > least").select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(own).distinct()


def linked_groups(links: DataFrame, folder: str) -> DataFrame:
    """(node, group): each linked node but the smallest of its group, with that smallest one.

    Rounds of stars shorten all chains at once until every node hangs on its group's smallest. Each round is
    written to ``folder``, so lost executors cost one round. A node with many links is a join key, never a list.
    """
    links, before, round_ = write_table(links.filter("node > other").distinct(), f"{folder}/round=0"), None, 0
    while True:
        print_of = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())
        if print_of == before:
            return links.select("node", F.col("other").alias("group"))
        before, round_ = print_of, round_ + 1
        links = write_table(_stars(_stars(links, upwards=True), upwards=False), f"{folder}/round={round_}")


def identity_groups(addresses: DataFrame, folder: str) -> DataFrame:
    """Customers connected by common addresses: ``addresses`` has a row per customer_id and email that it held at any time."""
    held = write_table(addresses.filter("customer_id is not null and email <> ''").select("customer_id", "email").distinct(), f"{folder}/held")
    first = held.groupBy("email").agg(F.min("customer_id").alias("other"))
    groups = linked_groups(held.join(first, "email").select(F.col("customer_id").alias("node"), "other"), f"{folder}/links")
    members = groups.select(F.col("node").alias("customer_id"), F.col("group").alias("group_id")).unionByName(
        groups.select(F.col("group").alias("customer_id"), F.col("group").alias("group_id")).distinct())
    return members.join(members.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select("customer_id", "group_id", "group_size")


def customer_identity_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that belong together because they share email addresses, now or earlier."""
    use_utc(spark)
    lines = C.tag_customers(read_landing(spark, base_dir, "customers")).filter(passed())
    columns = ["customer_id", "email"]
    return identity_groups(lines.select(columns).unionByName(read_warehouse(spark, base_dir, "wh_customer").select(columns)),
                           new_run_dir(spark, "customer_identity_groups"))


def similar_emails(customers: DataFrame) -> DataFrame:
    """Pairs of addresses one edit apart, each with the ids of the customers who have it."""
    folder = new_run_dir(customers.sparkSession, "similar_customer_emails")
    holders = write_table(customers.filter(F.col("email").isNotNull() & (F.col("email") != "")).groupBy(F.col("email").alias("text"))
                          .agg(F.array_sort(F.collect_set("customer_id")).alias("ids")), f"{folder}/holders")
    side = lambda name: holders.select(F.col("text").alias(name), F.col("ids").alias(f"customer_ids_{name}"))
    pairs = write_table(one_edit_apart(holders.select("text")), f"{folder}/pairs")
    return pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").select(
        F.col("a").alias("email_a"), F.col("b").alias("email_b"), "customer_ids_a", "customer_ids_b")


def similar_customer_emails_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded customers who may have been entered twice under slightly different addresses."""
    return similar_emails(M.drop_change(merged_customers(spark, base_dir)))
