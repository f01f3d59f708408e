"""Repairs conversations whose turns were lost, cut, repeated or given to the wrong speaker.

A conversation is well formed if nobody speaks, or if users and assistants take turns, users first and
assistants last, after at most one turn of the system.  The cheapest edits that get there are found on a
signature with one sign per turn: who speaks, and what is wrong.

Signatures are sorted from their ends, so conversations that end alike stand together.  They form an automaton
that shares every common ending: a node is an ending, and knows for each state of the grammar what the rest
costs and which edit comes first.  A task keeps the nodes of the latest signature only and computes each node
once for all conversations that share it.  A common signature may be spread over many tasks, as conversations
break ties in the order.

Turns are taken in the order of their numbers, nulls first; turns of one number by speaker, then by text.
Nulls: a null role or text counts as one space; turns without a conversation id are one conversation.  A
repeated row is a duplicate turn.  An empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import batches_of, rows_of, with_key_type
from tillroll.llm.tables import stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States of the grammar: nothing said yet, or who spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKS_NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Signs of a signature: a speaker's initial (o for others), in capitals if the text is cut off; x for a turn that must go.
MUST_GO = "x"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
SUMMARY = ", ".join(f"{c} long" for c in COUNTS)


class Node(NamedTuple):
    """An ending of signatures: per state of the grammar the cost of the rest and its first edit."""

    cost: tuple
    edit: tuple
    sign: str
    rest: "Node | None"


def after(state: int, sign: str) -> int | None:
    """The state once the sign's speaker has spoken as is, or None if it isn't that speaker's turn."""
    speaker = BY_INITIAL.get(sign.lower())
    fits = speaker == SPEAKS_NEXT[state] or (state == START and speaker == SYSTEM)
    return speaker if fits else None


def node(sign: str, rest: Node | None) -> Node:
    """The ending that a sign and a shorter ending make; without one, the end of all conversations."""
    options: list[list[tuple]] = [[] for _ in SPEAKS_NEXT]
    for state, found in enumerate(options):
        if rest is None:
            if state in (START, ASSISTANT):
                found.append((0, ""))
            continue
        found.append((DELETE_COST + rest.cost[state], DELETE))
        if sign == MUST_GO:
            continue
        fault = TRUNCATED_COST if sign.isupper() else 0
        if (kept := after(state, sign)) is not None:
            found.append((fault + rest.cost[kept], KEEP))
        if kept != SPEAKS_NEXT[state]:
            found.append((fault + REROLE_COST + rest.cost[SPEAKS_NEXT[state]], REROLE))
    best = [min(found, default=(inf, "")) for found in options]
    for _ in range(2):  # a system's turn at the end lacks two more
        best = [min(now, (INSERT_COST + best[SPEAKS_NEXT[state]][0], INSERT)) for state, now in enumerate(best)]
    return Node(tuple(c for c, _ in best), tuple(e for _, e in best), sign, rest)


END = node("", None)


def edits_of(start: Node) -> str:
    """The cheapest edits from a node to the end; of several, those that come first in the alphabet."""
    edits, state, at = [], START, start
    while edit := at.edit[state]:
        edits.append(edit)
        if edit == KEEP:
            state = after(state, at.sign)
        elif edit != DELETE:
            state = SPEAKS_NEXT[state]
        if edit != INSERT:
            at = at.rest
    return "".join(edits)


def plan_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add cost and edits to rows whose first column is a reversed signature, sorted by it."""
    path, last, edits = [END], "", ""
    for b in batches:
        costs, audits = [], []
        for signs in b.column(0).to_pylist():
            if signs != last or not edits:
                same = next((i for i, (x, y) in enumerate(zip(signs, last)) if x != y), min(len(signs), len(last)))
                del path[same + 1:]
                for sign in signs[same:]:
                    path.append(node(sign, path[-1]))
                last, edits = signs, edits_of(path[-1])
            costs.append(path[-1].cost[START])
            audits.append(edits)
        yield pa.RecordBatch.from_arrays([*b.columns[1:], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                         [*b.schema.names[1:], "cost", "edits"])


def summary(conversation, turns: Iterator[tuple]) -> tuple:
    """The reversed signature of a conversation's turns (id, turn, initial, fault, whether it was said before), its id and counts."""
    signs, first, before, numbers, speaker, illegal = [], None, None, 0, None, 0
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, turn, initial, fault, again in turns:
        if turn is not None and turn != before:
            first = turn if first is None else first
            before, numbers = turn, numbers + 1
        illegal += speaker is not None and speaker + initial not in ("su", "ua", "au")
        speaker = initial
        fault = "duplicate" if again and fault != "blank" else fault
        if fault:
            counts[fault] += 1
        sign = initial if initial in BY_INITIAL else "o"
        signs.append(MUST_GO if fault in ("blank", "duplicate") else sign.upper() if fault else sign)
    gaps = before - first + 1 - numbers if numbers else 0
    return "".join(reversed(signs)), conversation, gaps, *counts.values(), illegal


def summary_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind, batches = with_key_type(batches)
    schema = [("signs", pa.string()), ("conversation", kind)] + [(c, pa.int64()) for c in COUNTS]
    yield from batches_of((summary(c, turns) for c, turns in groupby(rows_of(batches), key=itemgetter(0))), schema)


def plan_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, missing turn numbers (gaps), blank, duplicate, truncated and out-of-turn
    (illegal) turns, and the cheapest edits with their cost.

    A turn counts under its first fault: blank, said before in the same words, or not ended by one of .!?"""
    text = F.coalesce(text_col, F.lit(" "))
    role = F.coalesce(role_col, F.lit(" "))
    said = F.rtrim(text, F.lit(WHITE_SPACE))
    chosen = turns.select(
        F.col(conv_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(32)).alias("begin"), F.unhex(F.md5(text)).alias("digest"),
        F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(*".!?"), "truncated").alias("fault"))
    kind = dict(chosen.dtypes)["conversation"]
    # one exchange serves both orders
    first = chosen.repartition("conversation").selectExpr(
        "*", "row_number() OVER (PARTITION BY conversation, role, digest ORDER BY turn) > 1 AS again")
    ordered = (first.sortWithinPartitions("conversation", "turn", "role", "begin", "digest", "again")
               .select("conversation", "turn", F.left("role", F.lit(1)).alias("initial"), "fault", "again"))
    found = stored(ordered.mapInArrow(summary_rows, f"signs string, conversation {kind}, {SUMMARY}"), "signatures")
    return (found.repartitionByRange("signs", "conversation").sortWithinPartitions("signs", "conversation")
            .mapInArrow(plan_rows, f"conversation {kind}, {SUMMARY}, cost long, edits string")
            .withColumnRenamed("conversation", conv_col))


def apply_edits(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The repaired turns of a conversation: (role, text, edit)."""
    state = START
    for edit in edits:
        if edit == INSERT:
            role, text = ROLES[SPEAKS_NEXT[state]], ""
        else:
            role, text = next(turns)
            if edit == DELETE:
                continue
            role = role if edit == KEEP else ROLES[SPEAKS_NEXT[state]]
        state = BY_INITIAL[role[0]]
        yield role, text, edit


def repair(turns: DataFrame, plan: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> DataFrame:
    """The repaired turns: conversation id, place from 0 on, role, text, and the edit that each went through.

    plan: what plan_repairs returns for the same turns.  The turns of a conversation stand together, in order."""
    text, role = F.coalesce(text_col, F.lit(" ")), F.coalesce(role_col, F.lit(" "))
    said = turns.select(F.col(conv_col).alias("conversation"), F.lit(1).alias("part"), F.col(turn_col).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    # each conversation's edits come first, then its turns
    edits = plan.select(F.col(conv_col), F.lit(0), F.lit(None).cast("long"), F.lit(""), "edits")
    kind = dict(said.dtypes)["conversation"]

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, rows in groupby(rows_of(batches), key=itemgetter(0)):
            edits = next(rows)[2]
            for place, turn in enumerate(apply_edits(edits, (row[1:] for row in rows))):
                yield conversation, place, *turn

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, batches = with_key_type(batches)
        yield from batches_of(repaired(batches), [(conv_col, arrow), ("place", pa.int64()), ("role", pa.string()),
                                                  ("text", pa.string()), ("edit", pa.string())])

    return (said.union(edits).repartition("conversation")
            .sortWithinPartitions("conversation", "part", "turn", "role", F.left("text", F.lit(32)), F.md5("text"))
            .select("conversation", "role", "text")
            .mapInArrow(run, f"`{conv_col}` {kind}, place long, role string, text string, edit string"))
