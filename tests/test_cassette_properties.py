"""Cassette properties on random contigs, against a plain sequential chaining.

Positions are drawn on a few contigs (several sharing one contig number across
samples), so chains cross scan-block borders when blocks are small.
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from genehood.operators import cassettes as cas
from genehood.operators import hits

HIT_SCHEMA = "target_name string, query_name string, eval_full_seq double, score_full_seq double"
CONTIGS = ["S1_ctg_1", "S1_ctg_2", "S2_ctg_1"]


def _sequential(positions: dict[str, list[int]], n: int, margin: int) -> dict[str, tuple]:
    """Cassettes by walking each contig's sorted positions once."""
    out = {}
    for contig, pos in positions.items():
        chain = [pos[0]]
        for p in pos[1:] + [None]:
            if p is not None and p - chain[-1] <= n:
                chain.append(p)
                continue
            if len(chain) >= 2:
                lo, hi = max(chain[0] - margin, 1), chain[-1] + margin
                unknown = [x for x in range(lo, hi + 1) if x not in chain]
                out[f"{contig}_{chain[0]:05d}"] = (contig, chain, unknown, hi - lo + 1)
            if p is not None:
                chain = [p]
    return out


@settings(max_examples=12, deadline=None)
@given(st.dictionaries(st.sampled_from(CONTIGS),
                       st.sets(st.integers(min_value=1, max_value=120), min_size=1, max_size=40),
                       min_size=1),
       st.integers(min_value=0, max_value=7), st.integers(min_value=0, max_value=4),
       st.sampled_from([4, 16, 4096]))
def test_cassettes_match_sequential_chaining(spark, layout, n, margin, block):
    positions = {c: sorted(p) for c, p in layout.items()}
    rows = [(f"{c}_{p:05d}", f"prof{p % 3}", 1e-5, float(p)) for c, ps in positions.items() for p in ps]
    genes = hits.gene_table(hits.keyed_hits(spark.createDataFrame(rows, HIT_SCHEMA)))
    got = {r.full_id: (r.sample_contig, r.known_gene_ids, r.unknown_gene_ids, r.span)
           for r in cas.cassettes(genes, n=n, margin=margin, block=block).collect()}
    want = _sequential(positions, n, margin)
    assert got == want
    for contig, known, unknown, span in got.values():
        # known and unknown positions split [lo, hi] exactly, and gaps inside are <= n
        assert sorted(known + unknown) == list(range(min(known + unknown), max(known + unknown) + 1))
        assert len(known) + len(unknown) == span
        assert all(b - a <= n for a, b in zip(known, known[1:]))
