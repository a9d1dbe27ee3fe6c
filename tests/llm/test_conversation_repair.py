"""Conversation repair against a search over all edits. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from paylake.llm.conversation_repair import repair_report

TURNS = "conv_id long, turn long, role string, text string, audit string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows: tuple[tuple[str, str], ...]):
    """``cost, audit, turns`` by trying every edit; a turn is its role, or the row that gives it."""

    @lru_cache(None)
    def rest(i: int, last: str, inserted: int):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def then(cost, name, role, turn, *after):
            if role is None or role in FOLLOWS[last]:
                more = rest(*after)
                found.append((cost + more[0], name + more[1], ((turn,) if role else ()) + more[2]))

        if inserted < 3:
            for role in "ua":
                if role in FOLLOWS[last]:
                    then(5, "I", role, (role, None), i, role, inserted + 1)
        if i < len(rows):
            role, fault = rows[i]
            then(2, "D", None, None, i + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role in ("s", "u", "a") and role in FOLLOWS[last]:
                    then(extra, "K", role, (None, i), i + 1, role, 0)
                for new in "ua":
                    if new in FOLLOWS[last]:
                        then(extra + 1, "R", new, (new, i), i + 1, new, 0)
        return min(found, default=(10 ** 6, "", ()))

    return rest(0, "", 0)


def expected(turns: list[tuple]) -> tuple:
    rows = sorted(((t, *(" " if v is None else v for v in said)) for t, *said in turns), key=lambda row: (row[0] is not None, row[0]))
    seen, symbols = set(), []
    for _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        symbols.append((role[:1] or " ", fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, audit, turns = cheapest(tuple(symbols))
    lines = [f"{ {'u': 'user', 'a': 'assistant'}.get(new) or rows[i][1]}:{'' if i is None else rows[i][2]}" for new, i in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(sum(f == fault for _, f in symbols) for fault in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for (a, _), (b, _) in zip(symbols, symbols[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed: int, size: int) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(rng.choice([n, n, n, n + 3, None]), rng.choice(roles),
             rng.choice(["Yes.", "No", f"Why {n}?", f"Because {n}", f"Well {n}!\n", " \t\n", "", None, " "])) for n in range(size)]


@pytest.mark.parametrize("split", [False, True])
def test_repairs_are_the_cheapest(spark, split):
    """Also for a conversation that several partitions hold."""
    talks = {n: made_up(n, n % 9 + 1) for n in range(40)} | {None: made_up(77, 30), 500: made_up(78, 90)}
    # Runs of one role and one of a blank text; ids past the others.
    talks |= {600: [(n, "user", f"Hello {n}.") for n in range(80)], 601: [(n, "user", "") for n in range(9)]}
    rows = [(c, *row, "x") for c, turns in talks.items() for row in turns]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", not split)
    try:
        got = {r.conv_id: r[1:] for r in repair_report(spark.createDataFrame(rows, TURNS).coalesce(1)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    assert got == {c: expected(turns) for c, turns in talks.items()}


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], TURNS)).collect() == []
