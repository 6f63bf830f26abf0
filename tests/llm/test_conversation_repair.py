"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from sparkyard.llm.conversation_repair import repair_report

FIELDS = "conv_id long, turn long, role string, text string, cost string"
SPACE = " \t\n\v\f\r"


def brute_force(rows):
    """The expected report of one conversation, from every possible edit."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i, last, inserts=0):
        """(cost, initials, repaired turns) of the rest after a turn of role ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def after(cost, initial, turn, i, last, inserts=0):
            for rest in [best(i, last, inserts)]:
                found.append((cost + rest[0], initial + rest[1], turn + rest[2]))

        if inserts < 3:
            for role in ("user", "assistant"):
                if role[0] in follow[last]:
                    after(3, "I", (role + ":",), i, role[0], inserts + 1)
        if i < len(rows):
            _, role, text = rows[i]
            after(4, "D", (), i + 1, last)
            if faults[i] not in ("blank", "duplicate"):
                cut = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in follow[last]:
                    after(cut, "K", (f"{role}:{text}",), i + 1, role[0])
                for new in ("user", "assistant"):
                    if new[0] in follow[last]:
                        after(cut + 3, "R", (f"{new}:{text}",), i + 1, new[0])
        return min(found, default=(10 ** 9, "", ()))

    cost, audit, repaired = best(0, "")
    turns = {t for t, *_ in rows if t is not None}
    legal = [a[1][:1] + b[1][:1] in ("su", "ua", "au") for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")), legal.count(False),
            cost, audit, hashlib.sha256("\n".join(repaired).encode()).hexdigest())


def check(spark, conversations, **options):
    rows = [(conv, *row, "clash") for conv, turns in conversations.items() for row in turns]
    found = repair_report(spark.createDataFrame(rows, FIELDS), **options).collect()
    assert {r.conv_id: tuple(r)[1:] for r in found} == \
        {conv: brute_force(turns) for conv, turns in conversations.items()}


@pytest.mark.parametrize("chunk_turns", [1, 3, 1000])
def test_random_conversations_in_chunks(spark, chunk_turns):
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why? ", "one.", "two.", "three.", "four"]

    def turns(n):
        return [(rng.choice([None, *range(12)]), rng.choice(roles[:rng.choice([2, 3, 6])]),
                 rng.choice(texts) if rng.random() < .5 else f"text {rng.random()}.")
                for _ in range(n)]

    check(spark, {i if i else None: turns(rng.randint(1, 14)) for i in range(150)},
          chunk_turns=chunk_turns)


def test_long_runs_that_never_converge(spark):
    """Turns of unknown roles or without text keep different cost vectors apart."""
    check(spark, {1: [(i, "tool", f"{i}.") for i in range(41)],
                  2: [(i, "user", "") for i in range(40)] + [(99, "assistant", "x" * 100_000)],
                  3: [(0, "user", "Again.")] * 50}, chunk_turns=4)


def test_conversations_without_turns(spark):
    turns = spark.createDataFrame([], FIELDS)
    assert repair_report(turns).count() == 0
    listed = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    found = repair_report(turns, listed).collect()
    assert {tuple(r) for r in found} == {
        (i, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) for i in (4, None)}
