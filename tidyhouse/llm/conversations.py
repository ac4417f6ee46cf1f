"""Turn reply trees into training conversations.

Messages answer one another and so form trees. Every path from a first message to one without replies is a
possible conversation. Self-joins that double their reach each time find each message's place, the score
of the path to it, and later all messages of the chosen paths. The best paths of each tree are written
with marked turns, and the characters to learn from are kept as spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.llm.common import saved

TURN, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """``text`` without control strings: each ``<|`` gets a backslash inside, and one more if it had some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _role_in(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role_out(role: Column) -> Column:
    return unescaped(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def chosen_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """(leaf, id, depth): the messages of the ``best`` root-to-leaf paths of each tree, depth from 1 at the root.

    ``messages`` has id, parent (null for a first message) and score. A path's score is the mean of its
    messages' scores; nulls count as 0, and ties go to the longer path, then to the smaller leaf id. A
    message whose parent does not exist is a first message. Messages that answer each other in a circle
    have no first message and are left out. Ids must be unique and not null.
    """
    rows = messages.select("id", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    parents = rows.select(F.col("id").alias("parent"), F.lit(True).alias("exists"))
    state = saved(rows.join(parents, "parent", "left").select(
        "id", F.when(F.col("exists"), F.col("parent")).alias("up"), F.col("id").alias("top"), F.col("score").alias("total"),
        F.lit(1).alias("depth")), "paths")
    # ups[k] holds the message 2**k steps above each message. Messages whose root is found drop out of the
    # rounds, so only the longest paths take part in the later ones.
    ups, placed = [], state.where("up is null")
    climbing = state.where("up is not null")
    reach, most = 1, rows.count()
    while reach <= most and not climbing.isEmpty():
        ups.append(climbing.select("id", "up"))
        above = placed.unionAll(climbing).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("top").alias("above_top"),
                                                 F.col("total").alias("above_total"), F.col("depth").alias("above_depth"))
        state = saved(climbing.join(above, "up").select(
            "id", F.col("next").alias("up"), F.col("above_top").alias("top"), (F.col("total") + F.col("above_total")).alias("total"),
            (F.col("depth") + F.col("above_depth")).alias("depth")), "paths")
        placed, climbing = placed.unionAll(state.where("up is null")), state.where("up is not null")
        reach *= 2
    answered = rows.where("parent is not null").select(F.col("parent").alias("id")).distinct()
    order = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("depth")), F.desc("depth"), "id")
    leaves = (placed.join(answered, "id", "left_anti").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= best))
    path = saved(leaves.select(F.col("id").alias("leaf"), "id"), "members")
    for up in reversed(ups):  # long steps first, while there are few rows
        path = saved(path.unionAll(path.join(up, "id").select("leaf", "up")), "members")
    return path.join(placed.select("id", "depth"), "id").select("leaf", "id", "depth")


def format_conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """leaf, formatted and learned for the ``best`` paths of each tree of ``messages`` (id, parent, role, text, score).

    ``learned`` lists (start, length) in characters of the texts of assistants. Null roles and texts are
    empty. Control strings inside roles and texts are escaped, so the format can be read back exactly.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    turns = (chosen_paths(messages, best).join(messages.select("id", role.alias("role"), text.alias("text")), "id")
             .select("leaf", "depth", "role", F.concat(F.lit(TURN), _role_in(F.col("role")), F.lit("\n")).alias("head"), escaped(F.col("text")).alias("body")))
    length = F.char_length("head") + F.char_length("body") + len(END)
    before = F.coalesce(F.sum(length).over(Window.partitionBy("leaf").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turn = F.struct("depth", F.concat("head", "body", F.lit(END)).alias("turn"), (F.col("role") == LEARNED_ROLE).alias("learn"),
                    F.struct((before + F.char_length("head")).alias("start"), F.char_length("body").cast("long").alias("length")).alias("span"))
    parts = turns.select("leaf", turn.alias("part")).groupBy("leaf").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return parts.select("leaf", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("formatted"),
                        F.transform(F.filter("parts", lambda p: p["learn"]), lambda p: p["span"]).alias("learned"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")

    def turn(part: Column) -> Column:
        end = F.instr(part, "\n")
        role = F.substring(part, F.lit(len(TURN) + 1), end - len(TURN) - 1)
        return F.struct(_role_out(role).alias("role"), unescaped(F.substring(part, end + 1, F.char_length(part))).alias("text"))
    return F.transform(parts, turn)


def learned_text(formatted: Column, learned: Column) -> Column:
    """All text that a model learns from, unescaped and joined without anything between."""
    return F.array_join(F.transform(learned, lambda s: unescaped(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
