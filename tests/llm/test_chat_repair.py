"""Mended conversations against all possible edits, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import count, islice

from genehood.llm.chat_repair import repair, repair_digests, repaired_conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def all_ways(rows: list[tuple], last: str = "", inserted: int = 0):
    """Every way to mend rows (role, text, fault) after a turn of role ``last``: cost, edits, turns."""
    if not rows and last in ("", "a"):
        yield 0, "", ()
    if inserted < 2:
        for role in set(NEXT[last]) & set("ua"):
            for cost, edits, turns in all_ways(rows, role, inserted + 1):
                yield cost + 5, "I" + edits, (NAMES[role] + ":", *turns)
    if not rows:
        return
    (role, text, fault), rest = rows[0], rows[1:]
    for cost, edits, turns in all_ways(rest, last):
        yield cost + 2, "D" + edits, turns
    if fault in ("blank", "duplicate"):
        return
    for new in NEXT[last]:
        if new == role[:1] or new in "ua":
            kept = new == role[:1]
            for cost, edits, turns in all_ways(rest, new):
                yield (cost + (not kept) + 5 * (fault == "truncated"), "RK"[kept] + edits,
                       ((role if kept else NAMES[new]) + ":" + text, *turns))


def mended(rows: list[tuple]) -> tuple:
    """The digest of one conversation given as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = re.sub(r"[\x20\x09-\x0D]+$", "", text)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else
                      "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    turns = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    cost, edits, texts = min(all_ways([(r, x, f) for (_, r, x), f in zip(rows, faults)]), key=lambda way: way[:2])
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits,
            hashlib.sha256("\n".join(texts).encode()).hexdigest())


def test_edits_are_the_cheapest(spark):
    rng = random.Random(2)
    roles, texts = ["user", "assistant", "assistant", "system", "tool", None], ["Hi.", "Yes!\n", "cut of", "Ünd?", " ", None]
    chats = {i: [(rng.choice([None, 1, 2, 3, 7]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))]
             for i in range(150)}
    rows = [(i, *row, "own") for i, chat in chats.items() for row in chat]
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: mended(chat) for i, chat in chats.items()}


def test_rows_say_what_was_done(spark):
    rows = [(1, 0, "user", "Hi.", ""), (1, 1, "user", "Hello.", ""), (1, 2, "user", "Bye.", ""), (1, 2, "user", "Bye.", ""),
            (None, 5, "assistant", "alone.", "")]
    got = repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    edits = {conv: [(r.turn, r.edit, r.role, r.text) for r in got if r.conv_id == conv] for conv in (1, None)}
    assert edits[1] == [(0, "D", None, "Hi."), (1, "K", "user", "Hello."), (2, "R", "assistant", "Bye."), (2, "D", None, "Bye.")]
    assert edits[None] == [(5, "D", None, "alone.")]


def test_a_long_conversation_is_put_out_as_it_comes():
    """An endless made-up chat: rows come out although the input never ends."""
    chat = ({"old_role": ("user", "assistant")[i % 2], "fault": None, "text": "Yes.", "turn": i} for i in count())
    out = list(islice(repair(chat), 10_000))
    assert {row["edit"] for row in out} == {"K"}
    assert next(chat)["turn"] < 10_010


def test_no_messages(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
