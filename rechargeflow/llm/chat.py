"""Chat formatting: pick the best branches of reply trees and write each as one conversation.

A conversation is the path from a tree's first message to a message that nobody replied
to. Paths are found with self-joins that double their reach in each round, so a thread of
a million replies takes twenty rounds. Only keys and scores take part; texts
join the chosen paths at the end. Everything runs on built-in Spark functions.

Turns are written as ``<s>role``, a line break, the text and ``</s>``. A control string inside a
text gets a backslash after its first character (one more if it has some), so it never
acts as a control string and can be restored exactly.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.llm.storage import stored

TURN_START, TURN_END = "<s>", "</s>"
#: Strings that tokenizers of chat models read as commands. Each starts with a character that it doesn't repeat.
CONTROL_STRINGS = (TURN_START, TURN_END, "[INST]", "[/INST]", "<unk>", "<pad>")
TRAINED_ROLES = ("assistant",)

_FIRST = "[" + "".join(re.escape(c) for c in sorted({s[0] for s in CONTROL_STRINGS})) + "]"
_REST = "(?=" + "|".join(re.escape(s[1:]) for s in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST}\\*){_REST}", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"({_FIRST}\\*)\\{_REST}", "$1")


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as messages for :func:`format_branches`.

    Each row replies to the one before it in order of turn, role and text, nulls first, so rows
    with equal turns and repeated rows all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    return rows.select(
        F.col("conv_id").alias("tree"), F.struct("conv_id", "n").alias("message_id"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
        F.lit(0.0).alias("score"), "role", "text",
    )


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Write the best ``branches`` paths of each reply tree as conversations.

    ``messages`` has tree, message_id, parent_id, score, role and text. A path's score is the sum of
    its replies' scores (null: 0); the first message counts for none. Of equal scores the
    longer path comes first, then the one with the smaller last message_id. A message
    whose parent is null or missing starts a tree. Rows that share a message_id become turns one
    after another, by role and text; the smallest parent_id and the highest score count for all. Messages that
    reply to each other in a circle have no first one and give no conversation. A null
    role or text reads as empty; an empty table gives no rows; other columns are ignored.

    Returns tree, branch (the last message_id), rank, score, formatted and segments. The segments'
    texts joined are the formatted text, and ``trained`` marks those to learn from.
    """
    paths = _best_paths(messages, branches)
    texts = messages.select("message_id", "role", "text")
    turn = F.struct((-F.col("back")).alias("n"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = paths.join(texts, "message_id").groupBy("tree", "branch", "rank", "score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = whole.withColumn("segments", F.flatten(F.transform("turns", _segments)))
    return written.select("tree", "branch", "rank", "score", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")


def _segments(turn: Column) -> Column:
    segment = lambda text, trained: F.struct(text.alias("text"), F.lit(trained).alias("trained"))
    head, text = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n")), escape(turn["text"])
    return F.when(
        turn["role"].isin(*TRAINED_ROLES), F.array(segment(head, False), segment(text, True), segment(F.lit(TURN_END), False))
    ).otherwise(F.array(segment(F.concat(head, text, F.lit(TURN_END)), False)))


def read_turns(formatted: Column) -> Column:
    """The role and text of each turn of a formatted conversation."""

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        start = F.char_length(role) + 2
        text = F.substr(part, start, F.char_length(part) - start + 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, TURN_START)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def read_trained(segments: Column) -> Column:
    """All text to learn from, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def _links_up(messages: DataFrame) -> tuple[list[DataFrame], bool]:
    """Tables of links, and whether some replies form a circle.

    The n-th table leads from a message 2**n replies up, with the scores on the way.
    """
    replies = messages.where("parent_id is not null").groupBy("message_id").agg(
        F.min("parent_id").alias("to"), F.coalesce(F.max("score"), F.lit(0)).cast("double").alias("passed")
    )
    known = messages.select(F.col("message_id").alias("to")).distinct()
    links = [stored(replies.join(known, "to", "left_semi"))]
    size = links[0].count()
    while not links[-1].isEmpty():
        if 2 ** len(links) > 2 * size:
            return links, True
        lower = links[-1]
        upper = lower.select(F.col("message_id").alias("to"), F.col("to").alias("top"), F.col("passed").alias("more"))
        links.append(stored(lower.join(upper, "to").select("message_id", F.col("top").alias("to"), (F.col("passed") + F.col("more")).alias("passed"))))
    return links[:-1], False


def _best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """The messages on each tree's best paths; ``back`` is their distance from the path's end."""
    links, circles = _links_up(messages)
    ends = messages.select("tree", F.col("message_id").alias("branch")).distinct()
    if links:
        ends = ends.join(links[0].select(F.col("to").alias("branch")).distinct(), "branch", "left_anti")
    if circles:
        ends = _climb(ends, links).join(links[0].select(F.col("message_id").alias("at")), "at", "left_anti").select("tree", "branch")
    ends = stored(ends)
    # Only trees with more branches than wanted need a choice before paths are written out.
    crowds = ends.groupBy("tree").count().where(F.col("count") > branches).select(F.col("tree").alias("crowd"))
    if not crowds.isEmpty():
        crowded = F.col("tree").eqNullSafe(F.col("crowd"))
        best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "branch")
        chosen = _climb(ends.join(crowds, crowded, "left_semi"), links).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
        ends = stored(ends.join(crowds, crowded, "left_anti").unionByName(chosen.select("tree", "branch")))

    # The n-th round finds the messages 2**n to 2**(n+1) - 1 replies up; ``score`` is that of the replies passed so far.
    parts = [ends.select("tree", "branch", F.col("branch").alias("at"), F.lit(0).cast("long").alias("back"), F.lit(0.0).alias("score"))]
    for n, table in enumerate(links):
        found = reduce(DataFrame.unionByName, parts).join(_from(table), "at")
        parts.append(stored(found.select("tree", "branch", F.col("to").alias("at"), (F.col("back") + 2**n).alias("back"), (F.col("score") + F.col("passed")).alias("score"))))
    path = Window.partitionBy("tree", "branch")
    paths = reduce(DataFrame.unionByName, parts).withColumns({"score": F.max_by("score", "back").over(path), "length": F.max("back").over(path)})
    rank = F.dense_rank().over(Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("length"), "branch"))
    return paths.select("tree", "branch", rank.alias("rank"), "score", F.col("at").alias("message_id"), "back")


def _from(links: DataFrame) -> DataFrame:
    return links.select(F.col("message_id").alias("at"), "to", "passed")


def _climb(ends: DataFrame, links: list[DataFrame]) -> DataFrame:
    """Go up from the ends of paths as far as possible, with the largest steps first: adds at, score and length."""
    ends = ends.select("tree", "branch", F.col("branch").alias("at"), F.lit(0.0).alias("score"), F.lit(1).cast("long").alias("length"))
    for n, table in reversed(list(enumerate(links))):
        step = F.when(F.col("passed").isNotNull(), F.lit(2**n)).otherwise(0)
        ends = ends.join(_from(table), "at", "left").select(
            "tree", "branch", F.coalesce("to", "at").alias("at"), (F.col("score") + F.coalesce("passed", F.lit(0.0))).alias("score"),
            (F.col("length") + step).alias("length"),
        )
    return ends
