"""Family models, new candidate families and sample likeness against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from genehood.operators import  samples

LETTERS = "ACDEFGHIKLMNPQRSTVWY"


def starts(model: str, text: str) -> range:
    return range(2 - len(text), len(model) + 1)


def laid(model: str, text: str, start: int):
    """Position of the model and letter, for all letters that lie on it."""
    return [(start + i, c) for i, c in enumerate(text) if 1 <= start + i <= len(model)]


def plain_start(model: str, text: str) -> int | None:
    equal = {s: sum(model[at - 1] == c for at, c in laid(model, text, s)) for s in starts(model, text)}
    best = max(equal, key=lambda s: (equal[s], -s))
    return best if equal[best] else None


def made_up_families() -> tuple[list[tuple[str, str]], dict[str, str]]:
    """Made-up clusters: far relatives, fragments, overhanging ends, odd letters, strays left outside."""
    rng = random.Random(3)
    seqs, members = {"nobody": "", "a0é": "ACDé" * 9}, [("big", "gone"), ("lost", "a0é")]
    for family in ("a", "b", "c"):
        root = rng.choices(LETTERS, k=rng.randint(60, 120))
        for i in range(14):
            own = [rng.choice(LETTERS) if rng.random() < rng.choice([0, 0.2, 0.5]) else c for c in root]
            name = f"{family}{i}"
            seqs[name] = "".join(rng.choices(LETTERS, k=rng.choice([0, 0, 7]))) + "".join(own[rng.choice([0, 0, 11]):])
            if i < 11:
                members += [(f"{family}0", name)] * rng.choice([1, 2])
    seqs["a1"] = "W"
    members += [("b0", "nobody"), ("b0", "a0é")]
    return members, seqs


def counts_of(members, seqs, min_size):
    families = defaultdict(set)
    for rep, member in members:
        families[rep] |= {rep, member}
    out = {}
    for rep, ids in families.items():
        if len(ids) >= min_size and seqs.get(rep):
            table = out[rep] = defaultdict(Counter)
            for i in ids:
                if seqs.get(i) and (start := plain_start(seqs[rep], seqs[i])) is not None:
                    for at, c in laid(seqs[rep], seqs[i], start):
                        table[at][c] += 1
    return families, out


@pytest.fixture(scope="module")
def made_up(spark):
    members, seqs = made_up_families()
    rows = [(i, s + "*") for i, s in seqs.items()] + [("a2", "Z" * 50)]
    return (members, seqs, spark.createDataFrame(members, "rep_id string, member_id string"),
            spark.createDataFrame(rows, "id string, sequence string"))


def test_sample_likeness_in_small_blocks(spark):
    rng = random.Random(8)
    shares = {f"s{i}": {p: rng.random() for p in rng.sample("abcdefgh", k=rng.randint(1, 4))} for i in range(12)}
    rows = [(s, p, v) for s, own in shares.items() for p, v in own.items()]
    table = spark.createDataFrame(rows, "sample string, query_name string, share double")
    for block in (2, 256):
        got = {(r.sample_a, r.sample_b): (r.shared_profiles, round(r.similarity, 9))
               for r in samples.sample_likeness(table, block).collect()}
        want = {(a, b): (len(shares[a].keys() & shares[b].keys()),
                         round(sum(min(shares[a][p], shares[b][p]) for p in shares[a].keys() & shares[b].keys()), 9))
                for a in shares for b in shares if a < b}
        assert got == want
    assert samples.sample_likeness(table.limit(0)).collect() == []
