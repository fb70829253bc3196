"""Mending conversations whose turns were lost, doubled, cut off or given the wrong role.

A sound conversation is a user turn and an assistant turn, again and again, maybe after a
system turn. Rows are kept, given another role or deleted, and empty turns are inserted,
so that the result is sound and the edits cost as little as possible.

The cheapest edits are found by the Viterbi algorithm, row by row. For each role that the
result may end with, one survivor is kept: the best edits that lead there. Survivors are
the leaves of a tree of edits that point back to the ones before them. As soon as all
survivors descend from the same edit, it is decided, put out and forgotten, so that only
undecided rows are held, however long the conversation. Among equally cheap edits, those
whose letters come first in the alphabet win; survivors keep their order in it, which
stands for comparing the whole undecided stretches letter by letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow

BLANKS = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
# Roles by their first letters; the empty string stands for a result without turns.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
MISSING_AT_END = {"": "", "s": "ua", "u": "a", "a": ""}
# What it costs at most to go on from one ending as from another: (from, as): cost.
DETOURS = {("a", ""): 2, ("s", ""): 10, ("u", ""): 7, ("a", "s"): 0, ("u", "s"): 5, ("", "s"): 0,
           ("a", "u"): 5, ("s", "u"): 5, ("", "u"): 5, ("u", "a"): 5, ("", "a"): 0, ("s", "a"): 10}
_SEND_CHARS = 1 << 20


class Step:
    """A node of the tree: the edits made at one row, and the steps that build on them."""

    __slots__ = ("before", "edits", "roles", "row", "after")

    def __init__(self, before: Step | None, edits: str, roles: str, row: dict | None) -> None:
        self.before, self.edits, self.roles, self.row = before, edits, roles, row
        self.after: set[Step] = set()
        if before:
            before.after.add(self)


def options(last: str, initial: str, must_go: bool, extra: int) -> Iterator[tuple[str, int, str, str]]:
    """What can be done with a row after a turn of role ``last``: the new last role, the cost,
    the edits and the roles of the turns they leave. ``extra`` is the price of keeping the row."""
    yield last, COSTS[DELETE], DELETE, ""
    if must_go:
        return
    for inserted in ("", *(role for role in FOLLOWS[last] if role in ROLES)):
        for role in FOLLOWS[inserted or last]:
            edit = KEEP if role == initial else REROLE if role in ROLES else None
            if edit:
                yield (role, COSTS[INSERT] * len(inserted) + COSTS[edit] + extra,
                       INSERT * len(inserted) + edit, inserted + role)


def put_out(step: Step) -> Iterator[dict]:
    """The rows of a decided step."""
    roles = iter(step.roles)
    for edit in step.edits:
        initial = None if edit == DELETE else next(roles)
        if edit == INSERT:
            yield {"edit": edit, "cost": COSTS[edit], "role": ROLES[initial], "text": ""}
            continue
        row = step.row
        kept_cut = edit != DELETE and row["fault"] == "truncated"
        yield row | {"edit": edit, "cost": COSTS[edit] + TRUNCATED_COST * kept_cut,
                     "role": None if edit == DELETE else row["old_role"] if edit == KEEP else ROLES[initial]}


def repair(rows: Iterator[dict]) -> Iterator[dict]:
    """The rows of one conversation with the cheapest edits, and inserted turns."""
    root = Step(None, "", "", None)
    survivors = {"": (0, 0, root)}  # by last role: cost, order among the survivors, last step
    for row in rows:
        best = {}
        for last, (cost, order, step) in survivors.items():
            for role, more, edits, roles in options(
                    last, row["old_role"][:1], row["fault"] in ("blank", "duplicate"),
                    TRUNCATED_COST if row["fault"] == "truncated" else 0):
                way = (cost + more, order, edits, roles, step)
                if role not in best or way[:3] < best[role][:3]:
                    best[role] = way
        # one that can't win any more, whatever follows, would keep the others undecided
        alive = {role: way for role, way in best.items() if not any(
            other[0] + DETOURS[end, role] < way[0] for end, other in best.items() if end != role)}
        ordered = sorted(alive.items(), key=lambda item: item[1][1:3])
        before = [step for _, _, step in survivors.values()]
        survivors = {role: (way[0], order, Step(way[4], way[2], way[3], row)) for order, (role, way) in enumerate(ordered)}
        for step in before:
            while step is not root and not step.after:
                step.before.after.remove(step)
                step = step.before
        while len(root.after) == 1:
            root = root.after.pop()
            root.before = None
            yield from put_out(root)
    missing = {last: MISSING_AT_END[last] for last in survivors}
    last = min(survivors, key=lambda end: (survivors[end][0] + COSTS[INSERT] * len(missing[end]), survivors[end][1]))
    way, step = [Step(None, INSERT * len(missing[last]), missing[last], None)], survivors[last][2]
    while step is not root:
        way.append(step)
        step = step.before
    for step in reversed(way):
        yield from put_out(step)


def flawed_rows(messages: DataFrame) -> DataFrame:
    """The rows (``conv_id``, ``turn``, ``old_role``, ``text``) with their first ``fault``:
    ``blank``, ``duplicate`` (role and text came before), ``truncated`` (no end of a sentence).

    A conversation's rows are in order in one partition.
    """
    rows = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("old_role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    copy = F.row_number().over(W.partitionBy("conv_id", "old_role", "text").orderBy("turn"))
    bare = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(bare == "", "blank").when(F.col("copy") > 1, "duplicate")
              .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("copy", copy).withColumn("fault", fault).repartition("conv_id")
                .sortWithinPartitions("conv_id", "turn", "old_role", "text", "copy").drop("copy"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row.get("text") or "") + 100
        if chars > _SEND_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """All rows of all conversations with the edit that mends them, and inserted turns.

    ``messages``: ``conv_id``, ``turn`` (nulls come first; equal turns are ordered by role and
    text), ``role``, ``text``; other columns are ignored, and a null role or text is an empty
    one. Returns ``conv_id``, ``turn``, ``old_role``, ``fault``, ``edit`` (``K`` keep, ``R``
    give another role, ``D`` delete, ``I`` insert), ``cost``, ``role`` and ``text``, in order
    within a partition. The turns of the mended conversation are the rows with a ``role``.
    Blank and repeated rows are always deleted.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
                        ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        yield from _batches((row | {"conv_id": conv} for conv, rows in conversations for row in repair(rows)), schema)

    ids = messages.withColumns({"conv_id": F.col("conv_id").cast("long"), "turn": F.col("turn").cast("long")})
    return flawed_rows(ids).transform(in_arrow, mend, "conv_id long, turn long, old_role string, fault string, "
                                                      "edit string, cost long, role string, text string")


def repair_digest(rows: Iterator[dict]) -> dict:
    """The numbers of one conversation, read row by row."""
    out = dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0)
    digest, audit, last_turn, last_initial, turns = hashlib.sha256(), [], None, None, 0
    for row in rows:
        audit.append(row["edit"])
        out["cost"] += row["cost"]
        if row["role"] is not None:
            digest.update(f"{chr(10) * (turns > 0)}{row['role']}:{row['text']}".encode())
            turns += 1
        if row["edit"] == INSERT:
            continue
        if row["fault"]:
            out[row["fault"]] += 1
        initial, turn = row["old_role"][:1], row["turn"]
        if last_initial is not None:
            out["illegal"] += last_initial + initial not in ("su", "ua", "au")
        if None not in (turn, last_turn):
            out["gaps"] += max(0, turn - last_turn - 1)
        last_turn, last_initial = turn, initial
    return out | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_digests(messages: DataFrame) -> DataFrame:
    """What is wrong with each conversation and how it is mended.

    Returns ``conv_id``; ``gaps`` (missing turn numbers); the rows that are ``blank``,
    ``duplicate`` or ``truncated``; ``illegal`` (neighbours whose roles can't follow each
    other); ``cost``; ``audit`` (the letters of all edits) and ``repaired_sha256`` (over
    ``role:text`` of the mended turns, one to a line).
    """
    numbers = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([*((n, pa.int64()) for n in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), itemgetter("conv_id"))
        yield from _batches(({"conv_id": conv} | repair_digest(rows) for conv, rows in conversations), schema)

    return repaired_conversations(messages).transform(
        in_arrow, digest, ", ".join(f"{n} long" for n in numbers) + ", audit string, repaired_sha256 string")
