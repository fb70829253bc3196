"""Copies of hits are found by tasks of bounded size, and stored without a key of their own."""

from __future__ import annotations

import os

from genehood.operators import hits

# made up for the test
ROWS = [("s_ctg_1_00001", 5.0, "f", 3), ("s_ctg_1_00001", 5.0, "f", 1), ("s_ctg_1_00001", None, "f", 2),
        ("s_ctg_1_00001", None, "f", 4), ("s_ctg_1_00002", 0.0, "f", 2), ("s_ctg_1_00002", -0.0, "f", 1)]
SCHEMA = "target_name string, score_full_seq double, source_file string, loaded_at int"
FIRST = {("s_ctg_1_00001", 5.0, "f", 1), ("s_ctg_1_00001", None, "f", 2), ("s_ctg_1_00002", 0.0, "f", 1)}


def test_rows_are_dealt_out_before_they_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(hits, "DEALT_ROWS", 1)
    found = hits.deduplicate_hits(spark.createDataFrame(ROWS, SCHEMA))
    assert {tuple(r)[:4] for r in found.collect()} == FIRST
    assert {r.copies for r in found.collect()} == {2}
    plan = found._jdf.queryExecution().executedPlan().toString()
    plan = plan[plan.rindex("Initial Plan") if "Initial Plan" in plan else 0:]
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
