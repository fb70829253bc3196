"""Jobs over the protein database and a clustering of its proteins.

The report jobs tie clusters back to the cassettes their members came from: the
candidate genes of the neighbourhood jobs are joined to membership by gene id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.operators import cassettes as cas
from genehood.operators import clusters, family_models, hits, proteins
from genehood.session import cut_lineage
from genehood.sources import sinks
from genehood.sources.tables import read_table

MIN_CLUSTER_SIZE = 10


def _proteins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "protein_seqs")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_members")


def _cassette_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    genes = hits.gene_table(hits.keyed_hits(read_table(spark, tables_dir, "gene_hits")))
    return cas.cassette_details(genes, n=5, margin=2)


def fasta_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report annotation of every protein header."""
    return proteins.fasta_annotations(_proteins(spark, tables_dir))


def pull_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records named in each user id list."""
    return proteins.pull_sequences(read_table(spark, tables_dir, "pick_lists"), _proteins(spark, tables_dir))


def pick_list_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List entries that name no protein."""
    return proteins.pick_list_misses(read_table(spark, tables_dir, "pick_lists"), _proteins(spark, tables_dir))


def duplicate_protein_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein ids given more than once."""
    return proteins.duplicate_ids(_proteins(spark, tables_dir))


def identical_sequence_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proteins with identical residues grouped."""
    return proteins.identical_sequence_groups(_proteins(spark, tables_dir))


def export_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The protein database as FASTA lines wrapped at 60 letters."""
    return proteins.fasta_lines(_proteins(spark, tables_dir), width=60)


def candidate_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protein records of all candidate genes, with their cassette."""
    cands = cas.candidate_genes(_cassette_details(spark, tables_dir))
    recs = _proteins(spark, tables_dir).select("id", "description", "sequence").distinct()
    return (recs.join(cands.selectExpr("unknown_gene AS id", "cassette_representing_gene"), "id")
                .selectExpr("id", "description", "sequence", "length(sequence) AS seq_length",
                            "cassette_representing_gene"))


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per cluster."""
    return clusters.cluster_sizes(_members(spark, tables_dir))


def big_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership of clusters with at least 10 members."""
    return clusters.big_clusters(_members(spark, tables_dir), MIN_CLUSTER_SIZE).select(
        "rep_id", "member_id", "cluster_size")


def cluster_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line totals of the clustering."""
    return clusters.cluster_overview(_members(spark, tables_dir), MIN_CLUSTER_SIZE)


def cluster_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters ranked largest first."""
    return clusters.cluster_ranking(_members(spark, tables_dir))


def cluster_representatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Representative records of big clusters, with sequence."""
    return clusters.cluster_representatives(
        _members(spark, tables_dir), proteins.one_per_id(_proteins(spark, tables_dir)),
        MIN_CLUSTER_SIZE, keep_sequence=True)


def annotation_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each member annotation per cluster."""
    return clusters.annotation_frequencies(
        _members(spark, tables_dir), proteins.one_per_id(_proteins(spark, tables_dir)))


def neighbour_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cluster and profile, members that came from a cassette holding the profile."""
    details = _cassette_details(spark, tables_dir)
    return clusters.neighbour_frequencies(
        _members(spark, tables_dir), cas.candidate_genes(details), details)


def member_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered candidate genes with sequence, cassette and layout."""
    details = _cassette_details(spark, tables_dir)
    return clusters.member_report(
        _members(spark, tables_dir), proteins.one_per_id(_proteins(spark, tables_dir)),
        cas.candidate_genes(details), cas.describe_cassettes(details))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of each big cluster by member annotations and cassette neighbours."""
    details = _cassette_details(spark, tables_dir)
    return clusters.cluster_profiles(
        _members(spark, tables_dir), proteins.one_per_id(_proteins(spark, tables_dir)),
        cas.candidate_genes(details), details, MIN_CLUSTER_SIZE)


def export_fasta_to(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the protein database as FASTA text files."""
    sinks.write_fasta(_proteins(spark, tables_dir), f"{out_dir}/proteins_fasta")


def pull_sequences_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the pulled records as FASTA, one ``list_name=<name>`` folder per list."""
    pulled = pull_sequences(spark, tables_dir)
    sinks.write_fasta(pulled, f"{out_dir}/pulled_fasta", by="list_name")
    return pulled


def candidate_sequences_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the candidate genes' sequences as FASTA."""
    recs = candidate_sequences(spark, tables_dir)
    sinks.write_fasta(recs, f"{out_dir}/candidates_fasta")
    return recs


def member_report_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the member report as CSV with a header, ordered by cluster and member."""
    report = member_report(spark, tables_dir)
    sinks.write_csv(report.orderBy("rep_id", "member_id"), f"{out_dir}/member_report")
    return report


def cluster_profiles_to(spark: SparkSession, tables_dir: str, membership_path: str, out_dir: str,
                        min_size: int = MIN_CLUSTER_SIZE) -> DataFrame:
    """The report job on a clustering saved as headerless tab-separated text.

    Reads the membership file, then writes the cluster profile (largest cluster
    first) and the member report as CSV; fields holding commas are quoted.
    """
    members = sinks.read_membership(spark, membership_path)
    details = cut_lineage(_cassette_details(spark, tables_dir))
    by_id = proteins.one_per_id(_proteins(spark, tables_dir))
    cands = cas.candidate_genes(details)
    profile = clusters.cluster_profiles(members, by_id, cands, details, min_size)
    sinks.write_csv(profile.orderBy(F.desc("cluster_size"), "rep_id"), f"{out_dir}/cluster_profile")
    report = clusters.member_report(members, by_id, cands, cas.describe_cassettes(details))
    sinks.write_csv(report.orderBy("rep_id", "member_id"), f"{out_dir}/member_report")
    return profile


def family_cassette_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters whose members sit in or beside cassettes more often than chance would have it."""
    cands = cas.candidate_genes(_cassette_details(spark, tables_dir))
    return clusters.cassette_enrichment(_members(spark, tables_dir), cands)


def family_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consensus letter and its support at every position of each big cluster's representative."""
    return family_models.consensus(_members(spark, tables_dir), _proteins(spark, tables_dir), MIN_CLUSTER_SIZE)


def search_family_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proteins that fit the position-by-position model of a big cluster, also those outside it."""
    return family_models.search(_members(spark, tables_dir), _proteins(spark, tables_dir), MIN_CLUSTER_SIZE)
