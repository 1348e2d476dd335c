"""Repairing the order of turns in conversations at the least cost.

A training conversation may start with a system turn, then user and assistant
take turns, and the assistant speaks last. Real ones break this: turns are
lost, empty, sent twice or cut off. Every turn can be kept, given the other
role, deleted, or a missing one inserted before it, each at its price.

Only roles and faults decide what is best, so a conversation becomes a short
signature with one letter per turn. What is best from some turn on depends on
the rest of the signature alone. Conversations that end alike therefore share
the nodes of an automaton that is minimised from the end: sorted by reversed
signature, each one keeps the nodes that it shares with the one before and
adds the others. A node holds, for every state of the grammar, the least cost
to the end and the edit that starts the best way there.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetforge.session import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
REROLE, REMOVE, ADD, CUT_OFF = 2, 3, 2, 1  # prices; keeping is free
# States: nothing said yet, then the last speaker: system, user, assistant.
# For each: the state after every role that may speak next, and the one a new or changed turn gets.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
WANTED = ["u", "u", "a", "u"]
ROLES = {"u": "user", "a": "assistant"}
MAY_END = [True, False, False, True]

Node = list[tuple[float, str]]  # least cost and first edit per state


def node(symbol: str, rest: Node | None) -> Node:
    """The node for a turn before ``rest``; that of the end if there is no turn.

    Of edits that cost the same in the end, the first in the alphabet counts:
    Delete, Insert, Keep, Rerole.
    """
    ways: list[dict[str, float]] = []
    for state in range(4):
        way = {}
        if rest is None:
            way[""] = 0 if MAY_END[state] else float("inf")
        else:
            way["D"] = REMOVE + rest[state][0]
            if symbol != "x":
                extra = CUT_OFF if symbol.isupper() else 0
                if symbol.lower() in NEXT[state]:
                    way["K"] = extra + rest[NEXT[state][symbol.lower()]][0]
                way["R"] = REROLE + extra + rest[NEXT[state][WANTED[state]]][0]
        ways.append(way)
    # Inserting stays at this turn, so costs settle over the states; more than three in a row never pay.
    for _ in range(3):
        for state, way in enumerate(ways):
            way["I"] = ADD + min(ways[NEXT[state][WANTED[state]]].values())
    return [min((cost, edit) for edit, cost in way.items()) for way in ways]


def best_edits(signature: str, path: list[Node]) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits' initials, and the repaired turns as place in the original (null: new) and new role (null: as it was)."""
    state, left, edits, turns = 0, len(signature), [], []
    while edit := path[left][state][1]:
        edits.append(edit)
        place = None if edit == "I" else len(signature) - left
        if edit != "D":
            role = signature[left - 1].lower() if edit == "K" else WANTED[state]
            turns.append((place, None if edit == "K" else ROLES[role]))
            state = NEXT[state][role]
        left -= edit != "I"
    return int(path[-1][0][0]), "".join(edits), turns


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, last = [node("", None)], ""
    for b in batches:
        found = []
        for signature in b.column(1).to_pylist():
            shared = len(commonprefix([last, signature]))
            del path[shared + 1:]
            for symbol in signature[shared:]:
                path.append(node(symbol, path[-1]))
            last = signature
            cost, edits, turns = best_edits(signature, path)
            found.append({"cost": cost, "audit": edits, "plan": [{"place": p, "role": r} for p, r in turns]})
        kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("plan", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))])
        yield pa.RecordBatch.from_arrays([b.column(0), *pa.array(found, kind).flatten()], ["conv_id", "cost", "audit", "plan"])


def examined(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, what is wrong with them, and its signature.

    A turn's first fault counts: ``blank`` (white space only), ``duplicate``
    (role and text seen before) or ``truncated`` (does not end in ``.``, ``!``
    or ``?``). ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    that may not follow each other.
    """
    rows = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    said = F.rtrim("text", F.lit(WHITE_SPACE))
    repeated = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(said == "", "blank").when(repeated, "duplicate").when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated")
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    speaker = F.substring("role", 1, 1)
    rows = rows.withColumn("fault", fault).withColumns({
        "place": F.row_number().over(order), "pair": F.concat(F.lag(speaker).over(order), speaker), "before": F.lag("turn").over(order),
    })
    known = F.when(speaker.isin("s", "u", "a"), speaker).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    count = lambda what: F.count(F.when(what, 1))
    other = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before"))
    whole = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(other), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("place", symbol.alias("symbol"), "role", "text"))).alias("turns"),
    )
    return whole.withColumn("signature", F.array_join("turns.symbol", ""))


def repair(conversations: DataFrame) -> DataFrame:
    """Repairs ``conversations(conv_id, turn, role, text)`` at the least cost.

    Per conversation: the counts of :func:`examined`, ``cost``, ``audit`` (one
    initial per edit, in order) and ``repaired`` (``array<role, text>``).
    Turns are taken by number, nulls first, equal numbers by role and text.
    Null roles and texts count as empty, a null conv_id is one conversation,
    other columns are ignored, and an empty table gives an empty result.
    """
    found = stored(examined(conversations), "conversations")
    # A common signature may belong to very many conversations; their ids spread them.
    plans = found.select("conv_id", F.reverse("signature").alias("ending")).repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    schema = T.StructType([found.schema["conv_id"], *T.StructType.fromDDL("cost long, audit string, plan array<struct<place: int, role: string>>")])
    plans = plans.mapInArrow(_repair, schema).withColumnRenamed("conv_id", "of")
    turn = lambda p: F.get("turns", p["place"])
    repaired = F.transform("plan", lambda p: F.struct(
        F.coalesce(p["role"], turn(p)["role"]).alias("role"), F.coalesce(turn(p)["text"], F.lit("")).alias("text")
    ))
    return found.join(plans, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("repaired")
    )


def repair_digests(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conv_id of ``ids``: counts, cost and edits of its repair, and a digest of what it says then.

    A conversation that has no turns left gives zeros and the digest of an empty text.
    """
    fixed = repair(conversations).withColumnRenamed("conv_id", "of")
    said = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    rows = ids.select("conv_id").distinct().join(fixed, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return rows.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce(said, F.lit("")), 256).alias("repaired_sha256"))
