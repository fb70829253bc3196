"""Shared lines against a plain count over documents made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

from genehood.llm.line_repeats import BLANKS, kept_line_digests, without_repeated_lines

SCHEMA = "doc_id long, text string, lines string, place int"
LINES = ["All rights reserved by nobody", "  ALL rights reserved by NOBODY\t", "Ünder twenty chars",
         "É twenty characters é", "é TWENTY characters é", "É TWENTY characters É\r", "", " ", "short", "x" * 19, "x" * 20]


def documents() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, "\n".join(rng.choice([*LINES, f"a line of document {i} alone"]) for _ in range(rng.randint(1, 9))))
            for i in range(40)]
    rows += [(40, None), (41, ""), (42, "\n"), (43, "\n".join(LINES * 2000)), (None, LINES[0]), (None, LINES[3])]
    return [(*row, "own", 5) for row in rows + rows[:5]]


def without_shared(rows: list[tuple]) -> list[tuple[str, int]]:
    """Each text's other lines, joined, and how many lines went."""
    def key(line: str) -> str:
        return line.strip(BLANKS).translate(str.maketrans(ascii_uppercase, ascii_lowercase))

    where = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            where[key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        own = -1 if doc_id is None else doc_id
        kept = [line for line in lines
                if len(key(line)) < 20 or len(where[key(line)]) < 3 or max(where[key(line)]) == own]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return out


def test_digests(spark):
    rows = documents()
    got = kept_line_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    want = [(row[0], (row[1] or "").count("\n") + 1, gone, hashlib.sha256(kept.encode()).hexdigest())
            for row, (kept, gone) in zip(rows, without_shared(rows))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert any(r.n_dropped for r in got)


def test_texts_keep_their_other_columns(spark):
    rows = documents()
    got = without_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert got.dtypes == spark.createDataFrame([], SCHEMA).dtypes
    want = [(row[0], None if row[1] is None else kept, *row[2:]) for row, (kept, _) in zip(rows, without_shared(rows))]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_no_documents(spark):
    assert kept_line_digests(spark.createDataFrame([], SCHEMA)).count() == 0
