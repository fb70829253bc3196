"""Jobs from hits to cassettes and candidate genes.

``gene_hits`` → keys → best hit per gene → chains of nearby hit genes → cassettes →
unknown genes in and beside them. The per-gene table is the only wide input; every
later step works on one row per gene or per cassette.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.functions import names
from genehood.operators import cassettes as cas
from genehood.operators import contigs, hits
from genehood.session import checkpoint_dir, cut_lineage
from genehood.sources import sinks
from genehood.sources.hit_text import load_hit_folder
from genehood.sources.tables import read_table

CASSETTE_COLUMNS = ["full_id", "sample_contig", "n_members", "known_gene_ids", "unknown_gene_ids",
                    "span", "members", "architecture", "member_scores", "members_evals"]


def _genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits.gene_table(hits.keyed_hits(read_table(spark, tables_dir, "gene_hits")))


def _details(spark: SparkSession, tables_dir: str, n: int = 5, margin: int = 2) -> DataFrame:
    return cas.cassette_details(_genes(spark, tables_dir), n=n, margin=margin)


def build_cassettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cassette table at gap 5 and margin 2, with its three position tracks."""
    return cas.describe_cassettes(_details(spark, tables_dir)).select(*CASSETTE_COLUMNS)


def build_cassettes_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the best-hit table (with contig bounds) and the cassette table as CSV.

    The gene table feeds both files, so it is materialised once in the checkpoint
    folder instead of re-reading every hit. Returns the cassette table read back.
    """
    genes = cut_lineage(_genes(spark, tables_dir))
    sinks.write_best_hits(contigs.with_contig_bounds(genes).select(
        "sample_contig", "gene_id", "query_name", "score_full_seq", "eval_full_seq", "hits",
        "min_gene_for_contig", "max_gene_for_contig"), f"{out_dir}/best_hits")
    table = cas.cassettes(genes, n=5, margin=2).select(*CASSETTE_COLUMNS)
    sinks.write_cassettes(table, f"{out_dir}/cassettes")
    return sinks.read_cassettes(spark, f"{out_dir}/cassettes")


def cassettes_with_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older rule: gap 3 and margin 1 set separately."""
    return cas.describe_cassettes(_details(spark, tables_dir, n=3, margin=1)).select(
        "full_id", "sample_contig", "n_members", "known_gene_ids", "unknown_gene_ids", "span",
        "members")


def clamped_cassettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cassettes whose right margin stops at the contig's last gene in the protein database."""
    ends = contigs.contig_last_gene(read_table(spark, tables_dir, "protein_seqs"))
    return cas.clamp_to_contig_end(_details(spark, tables_dir), ends)


def clamped_candidate_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate genes that exist: none lies past the last gene of its contig.

    Covers the long contigs' hits and proteins too. The bare id list and the candidate
    table are written to the shared checkpoint folder.
    """
    found = read_table(spark, tables_dir, "gene_hits").unionByName(read_table(spark, tables_dir, "long_hits"))
    proteins = read_table(spark, tables_dir, "protein_seqs").unionByName(read_table(spark, tables_dir, "long_proteins"))
    details = cas.cassette_details(hits.gene_table(hits.keyed_hits(found)), n=5, margin=2)
    clamped = cas.clamp_margins(details, contigs.contig_last_gene(proteins))
    cands = cut_lineage(cas.candidate_genes(clamped).select("unknown_gene", "cassette_representing_gene", "gene_id"))
    target = f"{checkpoint_dir(spark).rstrip('/')}/candidates-{uuid.uuid4().hex}"
    sinks.write_unknown_genes(cands, f"{target}/unknown_gene_ids", f"{target}/unknown_genes")
    return cands


def assign_cassettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hit gene with its cassette (null when lonely) and the gap before it."""
    return cas.assign_cassettes(_genes(spark, tables_dir), n=5).select(
        "sample_contig", "gene_id", "query_name", "full_id", "gap_before")


def contig_gene_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contig, the map of hit positions to best profiles."""
    return contigs.contig_gene_map(_genes(spark, tables_dir))


def contig_last_gene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last gene of each contig according to the protein database."""
    return contigs.contig_last_gene(read_table(spark, tables_dir, "protein_seqs"))


def extract_candidate_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown genes in and beside cassettes, each credited to one cassette."""
    return cas.candidate_genes(_details(spark, tables_dir)).select(
        "unknown_gene", "cassette_representing_gene")


def extract_candidate_genes_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the cassette table, a bare list of candidate gene ids and the two-column
    candidate table; fails when there is no candidate gene. Returns the candidates."""
    details = cut_lineage(_details(spark, tables_dir))
    sinks.write_cassettes(cas.describe_cassettes(details).select(*CASSETTE_COLUMNS), f"{out_dir}/cassettes")
    cands = cas.candidate_genes(details).select("unknown_gene", "cassette_representing_gene")
    sinks.write_unknown_genes(cands, f"{out_dir}/unknown_gene_ids", f"{out_dir}/unknown_genes")
    return cands


def candidate_genes_from_files(spark: SparkSession, hit_folder: str, out_dir: str, n: int = 5,
                               suffix: str = "tbl") -> DataFrame:
    """From a folder of ``*.{suffix}`` search output files to the candidate genes.

    Writes the per-file load report, the cassette table, the bare id list and the
    candidate table into ``out_dir``; fails when no file matches or no candidate is
    found. Returns the candidates.
    """
    loaded, report = load_hit_folder(spark, hit_folder, suffix)
    sinks.write_csv(report.orderBy("file_name"), f"{out_dir}/file_report")
    details = cut_lineage(cas.cassette_details(hits.gene_table(hits.keyed_hits(loaded)), n=n, margin=n // 2))
    sinks.write_cassettes(cas.describe_cassettes(details).select(*CASSETTE_COLUMNS), f"{out_dir}/cassettes")
    cands = cas.candidate_genes(details).select("unknown_gene", "cassette_representing_gene")
    sinks.write_unknown_genes(cands, f"{out_dir}/unknown_gene_ids", f"{out_dir}/unknown_genes")
    return cands


def candidate_genes_wide_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate genes at margin 6, where cassette ranges overlap; counts the claims."""
    return cas.candidate_genes(_details(spark, tables_dir, n=5, margin=6), with_claims=True)


def candidate_flanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest known profiles on each side of every candidate gene."""
    details = _details(spark, tables_dir)
    return cas.candidate_flanks(details, cas.candidate_genes(details))


def cassette_profile_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of profiles found together in cassettes, with cassette and sample counts."""
    return cas.profile_pairs(_details(spark, tables_dir))


def architecture_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cassettes share each sorted member list."""
    table = cas.describe_cassettes(_details(spark, tables_dir))
    return cas.architecture_counts(table)


def sample_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: fitting hits, hit genes, contigs, cassettes and candidate genes."""
    keyed = hits.keyed_hits(read_table(spark, tables_dir, "gene_hits"))
    genes = hits.gene_table(keyed)
    details = cas.cassette_details(genes, n=5, margin=2)
    sample = names.sample_of_contig(F.col("sample_contig")).alias("sample")
    per_gene = genes.groupBy(sample).agg(
        F.sum("hits").alias("hits"),
        F.count(F.lit(1)).alias("hit_genes"),
        F.countDistinct("sample_contig").alias("contigs"))
    per_cassette = details.groupBy(sample).agg(F.count(F.lit(1)).alias("cassettes"))
    per_candidate = (cas.candidate_genes(details).groupBy(sample)
                     .agg(F.count(F.lit(1)).alias("unknown_genes")))
    return (per_gene.join(per_cassette, "sample", "left")
                    .join(per_candidate, "sample", "left")
                    .select("sample", "hits", "hit_genes", "contigs",
                            F.coalesce("cassettes", F.lit(0)).alias("cassettes"),
                            F.coalesce("unknown_genes", F.lit(0)).alias("unknown_genes")))


def recurring_gene_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of three neighbouring resistance genes found in several cassettes, long contigs included."""
    found = read_table(spark, tables_dir, "gene_hits").unionByName(read_table(spark, tables_dir, "long_hits"))
    return cas.recurring_orders(hits.gene_table(hits.keyed_hits(found)), n=5)
