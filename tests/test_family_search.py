"""The protein search and the jobs on top of it against brute force."""

from __future__ import annotations

import os
import random
from fractions import Fraction
from itertools import accumulate
from math import comb, isclose

import numpy as np
import pandas as pd
import pytest

from genehood.functions.statistics import draw_tail
from genehood.operators import cassettes

LETTERS = "ACDEFGHIKLMNPQRSTVWY"


def greedy(seqs: dict[str, str], pairs: dict) -> dict[str, str]:
    """Representatives chosen one by one, longer proteins first."""
    near = {i: [] for i in seqs}
    for a, b in pairs:
        near[a].append(b)
        near[b].append(a)
    rep = {}
    for i in sorted(seqs, key=lambda i: (-len(seqs[i]), i)):
        if i not in rep:
            rep[i] = i
            for other in near[i]:
                rep.setdefault(other, i)
    return rep


def relatives(rng: random.Random) -> dict[str, str]:
    """Made-up families with far relatives, fragments, copies, stops and an empty protein."""
    seqs = {"empty": "", "stop": "*", "alone": "".join(rng.choices(LETTERS, k=90))}
    for family in range(4):
        root = rng.choices(LETTERS, k=rng.randint(80, 260))
        for member in range(12):
            own = [rng.choice(LETTERS) if rng.random() < rng.choice([0, 0.004, 0.3, 0.4]) else x for x in root]
            seqs[f"f{family}m{member}"] = "".join(own[rng.choice([0, 0, 9]):rng.choice([len(own), len(own) // 3])])
        seqs[f"f{family}copy"] = seqs[f"f{family}m0"] + "*"
    return seqs


GENES = "sample_contig string, gene_id int, query_name string, score_full_seq double, eval_full_seq double, min_target_name string"


def gene_rows(contigs: dict[str, list[tuple[int, str]]]) -> list[tuple]:
    return [(contig, at, name, 1.5, None, f"{contig}_{at:05d}") for contig, genes in contigs.items() for at, name in genes]


def test_orders_read_the_same_from_both_ends(spark):
    contigs = {"A_ctg_1": [(1, "x"), (3, "b"), (8, "a"), (9, "b"), (12, "x"), (30, "a"), (31, "b"), (40, "x")],
               "A_ctg_2": [(5, "a"), (7, "b"), (11, "x")], "B_ctg_1": [(1, "x"), (2, "b"), (6, "a"), (12, "q")]}
    turned = {contig: [(50 - at, name) for at, name in reversed(genes)] for contig, genes in contigs.items()}
    for rows in (contigs, turned):
        genes = spark.createDataFrame(gene_rows(rows), GENES)
        for block in (4, 4096):  # small blocks: orders cross their borders
            got = cassettes.recurring_orders(genes, n=5, block=block).collect()
            assert [tuple(r) for r in got] == [("a", "b", "x", 4, 3, 2)]


def test_tracks_of_a_long_cassette(spark):
    rng = random.Random(2)
    kept = list(accumulate(rng.choices(range(1, 6), k=3000)))
    rows = gene_rows({"A_ctg_1": [(at, f"p{at % 7}") for at in kept]})
    got = cassettes.cassettes(spark.createDataFrame(rows, GENES), n=5, margin=2).collect()
    assert len(got) == 1
    known = {at: f"p{at % 7}" for at in kept}
    cells = [f"({known.get(at, '??')})" for at in range(max(1, kept[0] - 2), kept[-1] + 3)]
    assert got[0].architecture == "__" + "__".join(cells) + "__"
    assert got[0].member_scores == "__" + "__".join("(1.5)" if "?" not in c else c for c in cells) + "__"


def test_draws_equal_exact_fractions():
    for total in (1, 7, 40):
        for marked in range(0, total + 1, 3):
            for drawn in range(1, total + 1, 2):
                for hits in range(drawn + 1):
                    ways = sum(comb(marked, i) * comb(total - marked, drawn - i) for i in range(hits, drawn + 1))
                    assert isclose(draw_tail(total, marked, drawn, hits), Fraction(ways, comb(total, drawn)), abs_tol=1e-12)
    assert 0 <= draw_tail(10**10, 10**8, 10**5, 1500) < 1e-40
    assert draw_tail(10**10, 10**8, 10**5, 900) > 0.99
