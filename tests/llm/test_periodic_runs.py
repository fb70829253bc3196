"""Runs against a search of every period, on words made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from genehood.llm.periodic_runs import collapse_runs, find_runs, run_digests


def all_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, from comparing words at each distance."""
    found = {}
    for period in range(1, len(words) // times + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def loops(rng: random.Random) -> list[int]:
    """A few loops over few words, one after the other."""
    out = []
    for _ in range(rng.randint(0, 4)):
        loop = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, 6))]
        out += (loop * 8)[:rng.randint(1, 45)]
    return out


def test_every_run_is_found_with_its_smallest_period():
    rng = random.Random(5)
    for _ in range(500):
        texts = [loops(rng) for _ in range(rng.randint(0, 4))]
        least, times = rng.choice([(4, 2), (6, 3), (24, 3)])
        first = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        found = find_runs(np.array(sum(texts, []), np.uint64), first, least, times)
        want = [(int(f) + start, int(f) + start + length, period)
                for f, text in zip(first, texts) for start, length, period in all_runs(text, least, times)]
        assert list(zip(*(x.tolist() for x in found))) == want


def digests(doc_id, text) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(words, 24, 3)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    start, length, period = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    lines, kept = "".join(f"{a},{b},{c}\n" for a, b, c in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)
    return (doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())


def test_digests_of_odd_rows(spark):
    rng = random.Random(8)
    texts = [" ".join(f"é{w}" for w in loops(rng)) for _ in range(60)]
    texts += [None, "", " \t\n", "a " * 23, "a\n" * 24, "\x0b" + "a b c " * 8, "very long " * 20_000]
    rows = [(i, text, 7) for i, text in enumerate(texts)] + [(None, "x y " * 12, 7)] + [(3, texts[3], 7)] * 2
    got = run_digests(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    small = [row for row in rows if len(row[1] or "") < 10_000]
    by_text = sorted(map(str, (tuple(r) for r in got if r.length is None or r.length < 10_000)))
    assert by_text == sorted(str(digests(doc_id, text)) for doc_id, text, _ in small)
    long = next(r for r in got if r.length == 40_000)
    assert (long.n_runs, long.period, long.exponent_milli) == (1, 2, 20_000_000)
    assert long.collapsed_sha256 == hashlib.sha256(b"very long").hexdigest()


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
