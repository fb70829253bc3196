"""Whole runs from folders of raw files equal the same operators over the parsed tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, spark_rows
from genehood.operators import cassettes as cas
from genehood.operators import hits
from genehood.plans import loads, neighbourhoods


def _write_files(spark, table_path: str, root: str) -> None:
    """Write a ``(file_name, line_no, line)`` table back out as the files it came from."""
    pdf = spark.read.parquet(table_path).toPandas().drop_duplicates(["file_name", "line_no"])
    for name, group in pdf.groupby("file_name"):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in group.sort_values("line_no")["line"]))


@pytest.fixture(scope="module")
def raw_folders(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    hit_dir, fasta_dir = os.path.join(root, "hits"), os.path.join(root, "fasta")
    _write_files(spark, os.path.join(sf001, "hit_lines.parquet"), hit_dir)
    _write_files(spark, os.path.join(sf001, "fasta_lines.parquet"), fasta_dir)
    return hit_dir, fasta_dir


def test_candidate_genes_from_files(spark, sf001, raw_folders, workdir):
    hit_dir, _ = raw_folders
    got = neighbourhoods.candidate_genes_from_files(spark, hit_dir, workdir)
    table = loads.load_hit_files(spark, sf001)
    details = cas.cassette_details(hits.gene_table(hits.keyed_hits(table)), n=5, margin=2)
    want = cas.candidate_genes(details).select("unknown_gene", "cassette_representing_gene")
    assert diff(spark_rows(got)[1], spark_rows(want)[1]) == ([], [])
    report = spark.read.option("header", True).csv(os.path.join(workdir, "file_report"))
    assert {r.status for r in report.collect()} <= {"loaded", "empty", "broken"}


NUMBER_FIELDS = ["eval_full_seq", "score_full_seq", "bias_full_seq", "e_val_best_dom", "score_best_dom",
                 "bias_best_dom", "exp", "reg", "clu", "ov", "env", "dom", "rep", "inc"]


def _hit_line(row) -> str:
    fields = [row.target_name, row.target_accession, row.query_name, row.query_accession]
    fields += [repr(float(getattr(row, c))) if isinstance(getattr(row, c), float) else str(getattr(row, c))
               for c in NUMBER_FIELDS]
    return "  ".join(fields) + "  " + (row.target_description or "-")
