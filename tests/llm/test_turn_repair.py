"""Cheapest repairs of conversations against trying all edits.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from tillroll.llm.turn_repair import END, START, apply_edits, edits_of, node, plan_repairs, repair

GRAMMAR = re.compile("(s?(ua)+)?")


def ending(signs: str):
    found = END
    for sign in reversed(signs):
        found = node(sign, found)
    return found


def cheapest(signs: str) -> tuple[int, str]:
    """Try every edit of every turn, with up to two added turns at every place."""
    def options(sign):
        if sign == "x":
            return [(4, "D", "")]
        cut = 3 if sign.isupper() else 0
        return [(4, "D", ""), (cut, "K", sign.lower()), (cut + 3, "R", "u"), (cut + 3, "R", "a")]

    added = [(3 * n, "I" * n, "".join(x)) for n in range(3) for x in itertools.product("ua", repeat=n)]
    steps = [added]
    for sign in signs:
        steps += [options(sign), added]
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in itertools.product(*steps)
               if GRAMMAR.fullmatch("".join(r for _, _, r in way)))


def test_edits_are_the_cheapest():
    for n in range(4):
        for signs in itertools.product("suaoUAx" if n < 3 else "suUx", repeat=n):
            start = ending("".join(signs))
            assert (start.cost[START], edits_of(start)) == cheapest("".join(signs)), signs


def plain(turns):
    """The plan of one conversation's sorted (turn, role, text), turn by turn."""
    seen, signs, faults = set(), "", dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in turns:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        sign = role[0] if role[0] in "sua" else "o"
        signs += "x" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
        if fault:
            faults[fault] += 1
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    start = ending(signs)
    return gaps, *faults.values(), illegal, start.cost[START], edits_of(start)


def test_conversations_match_a_plain_search(spark):
    rng = random.Random(3)
    turns = [(c, rng.choice([None, *range(6)]), rng.choice(["system", "user", "assistant", "tool", "user", None]),
              rng.choice(["Yes.", "No!", "", " \n", "Why", "Well. ", None, "é?"])) for c in range(80) for _ in range(rng.randrange(1, 9))]
    turns += [(None, 1, "user", "Hi."), turns[0], (500, 3, "user", "word " * 100_000 + ".")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string").select(
        "*", *[F.lit(1).alias(c) for c in ("cost", "edits", "signs", "fault", "place", "conversation")])
    plan = plan_repairs(df)
    said: dict = {}
    for c, turn, role, text in turns:
        said.setdefault(c, []).append((turn, role or " ", " " if text is None else text))
    for rows in said.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    assert {r[0]: tuple(r)[1:] for r in plan.collect()} == {c: plain(rows) for c, rows in said.items()}

    got: dict = {}
    for r in repair(df, plan).collect():
        got.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    for c, rows in said.items():
        want = [(i, role, text) for i, (role, text, _) in enumerate(apply_edits(plain(rows)[-1], iter([r[1:] for r in rows])))]
        assert sorted(got.get(c, [])) == want
        assert GRAMMAR.fullmatch("".join(role[0] for _, role, _ in want))


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    plan = plan_repairs(empty)
    assert plan.isEmpty() and repair(empty, plan).isEmpty()
