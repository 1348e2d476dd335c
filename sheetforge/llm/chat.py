"""Reply trees formatted as conversations for training.

Messages that answer each other form trees: one message may have several
replies. Every path from the root to a leaf is one possible conversation.
Paths are followed by self-joins that double their reach each time, so a
thread of n messages takes about log n joins. Branches are ranked by their
mean score, and each chosen path becomes one text in a turn template, with
the spans of assistant text to train on.

Control strings inside messages, those of other templates included, get a
backslash after their first character (one more, if they have some already),
which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sheetforge.session import stored

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control string.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role takes one line, so its line breaks are written out."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    parts = F.split(unescape(role), r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(p, F.lit("\\n"), F.lit("\n"))), "\\")


def threads(conversations: DataFrame) -> DataFrame:
    """Linear conversations ``conv_id, turn, role, text`` as reply trees, each message answering the one before.

    Turns with equal numbers follow each other by role and text, nulls first.
    """
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select("conv_id", "role", "text", place.alias("message_id"))
    return rows.select(
        F.col("conv_id").alias("tree_id"), "message_id", (F.col("message_id") - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``tree_id, leaf_id, place, role, text``: the messages of the best root-to-leaf paths, ``place`` from 1.

    Branches rank by mean score (null counts as 0), then by length, then by
    smallest leaf. A message whose parent is null or missing is a root.
    Messages that answer each other in a circle have no root; they and their
    replies are on no path. Of rows that repeat a message id one counts.
    """
    key = F.struct("tree_id", "message_id")
    rows = stored(messages.select(
        key.alias("id"), F.struct("tree_id", F.col("parent_id").alias("message_id")).alias("up"),
        "role", "text", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"),
    ).groupBy("id").agg(F.min(F.struct("up", "role", "text", "total")).alias("first")).select("id", "first.*"), "messages")
    known = rows.select(F.col("id").alias("up"), F.lit(True).alias("known")).distinct()
    hop = rows.select("id", "up", "total", F.lit(1).cast("long").alias("length")).join(known, "up", "left")
    hop = stored(hop.select("id", F.when(F.col("known"), F.col("up")).alias("up"), "total", "length"), "hops")
    leaves = rows.select("id").join(rows.select(F.col("up").alias("id")), "id", "left_anti")
    n, hops = rows.count(), [hop]
    while 2 ** len(hops) <= 2 * n and not hop.filter("up is not null").isEmpty():
        on = hop.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("length").alias("_length"))
        # Messages whose path has reached the root are done; only the others go on.
        further = hop.filter("up is not null").join(on, "up").select(
            "id", F.col("_up").alias("up"), F.col("total") + F.col("_total"), F.col("length") + F.col("_length")
        )
        hop = stored(hop.filter("up is null").union(further), "hops")
        hops.append(hop)
    ranked = leaves.join(hop.filter("up is null"), "id").withColumn("rank", F.row_number().over(
        W.partitionBy("id.tree_id").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "id.message_id")
    ))
    path = ranked.filter(F.col("rank") <= per_tree).select("id", F.col("id").alias("leaf"), F.col("length").alias("place"))
    for k in range(len(hops) - 2, -1, -1):
        step = path.join(hops[k].filter("up is not null").select("id", "up"), "id")
        # Stored, as each round reads the last one twice.
        path = stored(path.union(step.select(F.col("up").alias("id"), "leaf", F.col("place") - 2**k)), "paths")
    return path.join(rows.select("id", "role", "text"), "id").select(
        F.col("id.tree_id").alias("tree_id"), F.col("leaf.message_id").alias("leaf_id"), "place", "role", "text"
    )


def format_paths(paths: DataFrame) -> DataFrame:
    """``tree_id, leaf_id, formatted, loss_spans``: one text per path.

    ``loss_spans`` holds ``start, end`` (code points, end exclusive) of every
    assistant text in it. Null roles and texts count as empty.
    """
    head = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape(F.coalesce("text", F.lit("")))
    turns = paths.select("tree_id", "leaf_id", "place", head.alias("head"), body.alias("body"), (F.col("role") == "assistant").alias("learn"))
    size = F.length("head") + F.length("body") + len(END)
    ends = F.sum(size).over(W.partitionBy("tree_id", "leaf_id").orderBy("place")) - len(END)
    turns = turns.withColumn("end", ends).withColumn("start", F.col("end") - F.length("body"))
    whole = turns.groupBy("tree_id", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "start", "end", "learn", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns")
    )
    learned = F.filter("turns", lambda t: t["learn"])
    return whole.select(
        "tree_id", "leaf_id", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("formatted"),
        F.transform(learned, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"))).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (``array<role, text>``) and ``loss_text``, both unescaped, read from the formatted text alone."""
    pieces = F.split("formatted", r"<\|im_end\|>\n", -1)
    pieces = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(p: Column) -> Column:
        role = F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)
        return F.struct(unescape_role(role).alias("role"), unescape(F.substr(p, F.length(role) + len(START) + 2)).alias("text"))

    learned = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return formatted.withColumns({"turns": F.transform(pieces, turn), "loss_text": F.array_join(learned, "")})


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats whole conversations and describes what their formatted texts say.

    One row per conv_id (null is one too): number of turns, digest of roles
    and texts, length and digest of the text to train on, and length of the
    formatted text. Repeated rows are turns of their own; other columns are
    ignored; an empty table gives an empty result.
    """
    back = read_back(format_paths(best_paths(threads(conversations))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
