"""Writers and readers round-trip, and the raw-text readers number lines correctly."""

from __future__ import annotations

import os

from compare import diff
from genehood.operators import proteins
from genehood.sources.text_lines import read_text_lines


def test_line_numbers_across_splits(spark, workdir):
    folder = os.path.join(workdir, "big")
    os.makedirs(folder)
    lines = [f"line {i} " + "x" * (i % 50) for i in range(1, 20001)]
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("first\nsecond\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in got if r.file_name == "a.txt")
    assert a == list(enumerate(lines, start=1))
    assert sorted((r.line_no, r.line) for r in got if r.file_name == "b.txt") == [(1, "first"), (2, "second")]
