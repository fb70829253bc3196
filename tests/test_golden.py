"""Hand-derived cases: hit files, cassettes, FASTA and a cluster profile built here."""

from __future__ import annotations

import os

import pytest

from genehood.operators import cassettes as cas
from genehood.operators import hits, proteins
from genehood.sources.fasta import load_fasta_folder
from genehood.sources.hit_text import load_hit_folder

HIT_SCHEMA = "target_name string, query_name string, eval_full_seq double, score_full_seq double"

# (gene name, profile, E-value, score): each row exercises one rule
CASSETTE_HITS = [
    ("A_ctg_1_00001", "vanA", 1e-30, 100.5),   # left margin stops at 1
    ("A_ctg_1_00001", "vanB", 1e-10, 50.0),    # loses to the better hit
    ("A_ctg_1_00003", "TetA", 2.1e-11, 45.4),  # inner gap
    ("A_ctg_1_00008", "vanA", 0.0003, 22.0),   # gap of exactly 5 joins; repeated profile
    ("A_ctg_1_00014", "ErmB", 1e-08, 35.0),    # gap of 6 on both sides: lonely
    ("A_ctg_1_00020", "ErmB", 1e-15, 60.0),    # second cassette on a contig
    ("A_ctg_1_00021", "ErmC", 1e-05, 30.0),    # two-digit exponent
    ("A_ctg_2_00005", "vanA", 1e-09, 40.0),    # wins the tie by name
    ("A_ctg_2_00005", "vanB", 1e-09, 40.0),    # two hits on one gene make no cassette
    ("A_ctg_3_00002", "TetA", 1e-09, 40.0),    # two hit genes, too far apart
    ("A_ctg_3_00009", "TetA", 1e-09, 40.0),
    ("B_ctg_1_00010", "TetA", 1e-20, 70.0),    # same contig number in another sample
    ("B_ctg_1_00011", "adeB", 1e-25, 80.0),    # upper case sorts first
]


@pytest.fixture
def genes(spark):
    df = spark.createDataFrame(CASSETTE_HITS, HIT_SCHEMA)
    return hits.gene_table(hits.keyed_hits(df))


def test_best_hit_tie_goes_to_smaller_name(genes):
    row = genes.filter("sample_contig = 'A_ctg_2' AND gene_id = 5").collect()[0]
    assert row.query_name == "vanA"


def test_cassette_table(genes):
    rows = {r.full_id: r for r in cas.cassettes(genes, n=5, margin=2).collect()}
    assert sorted(rows) == ["A_ctg_1_00001", "A_ctg_1_00020", "B_ctg_1_00010"]
    a = rows["A_ctg_1_00001"]
    assert a.n_members == 3
    assert a.known_gene_ids == [1, 3, 8]
    assert a.unknown_gene_ids == [2, 4, 5, 6, 7, 9, 10]
    assert a.span == 10
    assert a.members == "TetA,vanA,vanA"
    assert a.architecture == "__(vanA)__(??)__(TetA)__(??)__(??)__(??)__(??)__(vanA)__(??)__(??)__"
    b = rows["A_ctg_1_00020"]
    assert b.known_gene_ids == [20, 21] and b.unknown_gene_ids == [18, 19, 22, 23] and b.span == 6
    assert b.architecture == "__(??)__(??)__(ErmB)__(ErmC)__(??)__(??)__"
    assert b.member_scores == "__(??)__(??)__(60.0)__(30.0)__(??)__(??)__"
    assert b.members_evals == "__(??)__(??)__(1e-15)__(1e-05)__(??)__(??)__"
    c = rows["B_ctg_1_00010"]
    assert c.members == "TetA,adeB"
    assert c.architecture == "__(??)__(??)__(TetA)__(adeB)__(??)__(??)__"


def test_candidate_genes(genes):
    details = cas.cassette_details(genes, n=5, margin=2)
    found = {r.unknown_gene: r.cassette_representing_gene for r in cas.candidate_genes(details).collect()}
    assert len(found) == 15
    assert found["A_ctg_1_00010"] == "A_ctg_1_00001"
    assert found["B_ctg_1_00009"] == "B_ctg_1_00010"


def test_candidate_genes_stop_at_the_contig_end(spark, genes):
    details = cas.cassette_details(genes, n=5, margin=2)
    ends = spark.createDataFrame([("A_ctg_1", 22), ("B_ctg_1", 9)], "sample_contig string, last_gene int")
    every = {r.unknown_gene for r in cas.candidate_genes(details).collect()}
    kept = {r.unknown_gene for r in cas.candidate_genes(cas.clamp_margins(details, ends)).collect()}
    # the second contig's last protein lies before its hits, so only the right margin goes
    assert every - kept == {"A_ctg_1_00023", "B_ctg_1_00012", "B_ctg_1_00013"}
    assert kept < every


def test_wide_margin_shared_gene_goes_to_first_cassette(genes):
    details = cas.cassette_details(genes, n=5, margin=6)
    rows = {r.unknown_gene: r for r in cas.candidate_genes(details, with_claims=True).collect()}
    # position 14 holds a lonely hit, yet both cassettes claim it
    assert rows["A_ctg_1_00014"].cassette_representing_gene == "A_ctg_1_00001"
    assert rows["A_ctg_1_00014"].claims == 2


def test_unpadded_names_are_never_truncated(spark):
    df = spark.createDataFrame([("S_ctg_4_9", "x", 1e-5, 10.0), ("S_ctg_4_12", "y", 1e-5, 11.0)], HIT_SCHEMA)
    details = cas.cassette_details(hits.gene_table(hits.keyed_hits(df)), n=5, margin=2)
    names = sorted(r.unknown_gene for r in cas.candidate_genes(details).collect())
    assert names == ["S_ctg_4_10", "S_ctg_4_11", "S_ctg_4_13", "S_ctg_4_14", "S_ctg_4_7", "S_ctg_4_8"]


def test_chain_scan_crosses_block_borders(spark):
    # gene positions straddle blocks of 8 positions; chaining must not break there
    rows = [(f"S_ctg_1_{g:05d}", "p", 1e-5, 10.0) for g in (6, 9, 13, 19, 25, 40)]
    df = spark.createDataFrame(rows, HIT_SCHEMA)
    genes = hits.gene_table(hits.keyed_hits(df))
    small = {r.full_id: r.known_gene_ids for r in cas.cassettes(genes, n=6, block=8).collect()}
    big = {r.full_id: r.known_gene_ids for r in cas.cassettes(genes, n=6, block=4096).collect()}
    assert small == big == {"S_ctg_1_00006": [6, 9, 13, 19, 25]}


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_hit_folder_load(spark, workdir):
    folder = os.path.join(workdir, "hits")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.tbl"),
           "# target name  accession  query name  accession  E-value ...\n"
           "A_ctg_1_00003  -  TetA  RF0002  2.1e-11  45.4  0.3  6.6e-11  43.7  0.2  1.8  2  0  0  2  2  2  1  "
           "Tetracycline   resistance protein, class A  \n"
           "A_ctg_1_00008  -  vanA  RF0003  0.0003  22.0  0.0  0.0005  21.1  0.0  1.1  1  0  0  1  1  1  1  # 3 # 410 # -1\n"
           "plasmid7_00004  -  APH3''  RF0004  1e-09  40.0  0.1  2e-09  39.0  0.1  1.0  1  0  0  1  1  1  1  -\n"
           "# [ok]\n")
    _write(os.path.join(folder, "bad.tbl"),
           "B_ctg_1_00010 - TetA RF0002 1e-20 70.0 0 1e-20 70 0 1.0 1 0 0 1 1 1 1 x\n"
           "B_ctg_1_00011 - adeB RF0005 oops\n")
    _write(os.path.join(folder, "empty.tbl"), "# only comments\n#\n")
    _write(os.path.join(folder, "notes.txt"), "not a hit file\n")
    loaded, report = load_hit_folder(spark, folder, "tbl")
    rows = sorted(loaded.collect(), key=lambda r: r.line_no)
    assert [r.target_name for r in rows] == ["A_ctg_1_00003", "A_ctg_1_00008", "plasmid7_00004"]
    assert rows[0].target_description == "Tetracycline resistance protein, class A"
    assert rows[1].target_description == "# 3 # 410 # -1"
    assert rows[0].eval_full_seq == 2.1e-11 and rows[0].reg == 2
    status = {os.path.basename(r.file_name): r.status for r in report.collect()}
    assert status == {"a.tbl": "loaded", "bad.tbl": "broken", "empty.tbl": "empty"}
    assert hits.rejected_hits(loaded).select("target_name").collect()[0][0] == "plasmid7_00004"


def test_hit_folder_without_matches_fails(spark, workdir):
    folder = os.path.join(workdir, "none")
    os.makedirs(folder)
    _write(os.path.join(folder, "x.txt"), "nothing\n")
    with pytest.raises(FileNotFoundError):
        load_hit_folder(spark, folder, "tbl")


FASTA = (">A_ctg_1_00002 hypothetical protein\r\nMKTAYIAKQR\r\nQISFVK\r\n"
         "\n>A_ctg_1_00018 hypothetical protein\nMKTAYIAKQRQISFVR\n"
         ">B_ctg_1_00009 ABC_transporter permease\nMKTAYIAKQRQLSFVK\n"
         ">B_ctg_1_00012\nMWWP\n>B_ctg_1_00013 no sequence\n")


def test_fasta_parse(spark, workdir):
    folder = os.path.join(workdir, "faa")
    os.makedirs(folder)
    _write(os.path.join(folder, "p.faa"), FASTA)
    rows = {r.id: r for r in load_fasta_folder(spark, folder).collect()}
    assert [rows[i].seq_length for i in ("A_ctg_1_00002", "A_ctg_1_00018", "B_ctg_1_00009", "B_ctg_1_00012")] == [16, 16, 16, 4]
    assert rows["A_ctg_1_00002"].description == "hypothetical protein"
    assert rows["B_ctg_1_00012"].description == ""
    assert rows["B_ctg_1_00013"].sequence == ""
    ann = {r.id: r.annotation for r in proteins.fasta_annotations(
        load_fasta_folder(spark, folder).select("id", "description", "sequence")).collect()}
    assert ann["B_ctg_1_00009"] == "permease"
    assert ann["A_ctg_1_00002"] == "hypothetical protein"
