"""Jobs that write their results: files hold what the lazy jobs return, in order."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from compare import diff, spark_rows
from genehood.plans import cluster_reports, hit_reports, neighbourhoods
from genehood.sources.fasta import load_fasta_folder


def _part_lines(folder: str) -> list[str]:
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_build_cassettes_to_writes_both_tables(spark, sf001, workdir):
    back = neighbourhoods.build_cassettes_to(spark, sf001, workdir)
    want = neighbourhoods.build_cassettes(spark, sf001)
    assert diff(spark_rows(back)[1], spark_rows(want)[1]) == ([], [])
    best = _part_lines(os.path.join(workdir, "best_hits"))
    assert best[0].startswith("sample_contig,gene_id,query_name")
    assert not best[0].startswith(",")
    csv = spark.read.option("header", True).csv(os.path.join(workdir, "best_hits"))
    assert csv.count() == hit_reports.best_hits(spark, sf001).count()


def test_best_hits_to_is_ordered(spark, sf001, workdir):
    hit_reports.best_hits_to(spark, sf001, workdir)
    rows = [line.split(",") for line in _part_lines(os.path.join(workdir, "best_hits"))[1:]]
    keys = [(r[0], int(r[1])) for r in rows]
    assert keys == sorted(keys)


def test_extract_candidate_genes_to(spark, sf001, workdir):
    cands = neighbourhoods.extract_candidate_genes_to(spark, sf001, workdir)
    want = sorted(r.unknown_gene for r in cands.collect())
    listed = _part_lines(os.path.join(workdir, "unknown_gene_ids"))
    assert listed == want
    table = spark.read.option("header", True).csv(os.path.join(workdir, "unknown_genes"))
    assert table.columns == ["unknown_gene", "cassette_representing_gene"]
    assert table.count() == len(want)


def test_pull_sequences_to_one_folder_per_list(spark, sf001, workdir):
    pulled = cluster_reports.pull_sequences_to(spark, sf001, workdir)
    root = os.path.join(workdir, "pulled_fasta")
    lists = sorted(r.list_name for r in pulled.select("list_name").distinct().collect())
    assert sorted(os.path.basename(p).split("=", 1)[1] for p in glob.glob(os.path.join(root, "list_name=*"))) \
        == lists
    for name in lists:
        back = load_fasta_folder(spark, os.path.join(root, f"list_name={name}")).select("id", "sequence")
        want = pulled.filter(F.col("list_name") == name).select("id", "sequence").distinct()
        assert diff(spark_rows(back)[1], spark_rows(want)[1]) == ([], [])
