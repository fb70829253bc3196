"""Jobs over the hit table: keys, best hits, filters and per-profile reports.

Each job takes a session and the folder holding the tables, and returns a lazy
DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.operators import contigs, hits, samples
from genehood.sources import sinks
from genehood.sources.tables import read_table

KEY_COLUMNS = ["target_name", "query_name", "eval_full_seq", "score_full_seq", "source_file",
               "sample_contig", "contig_id", "gene_id"]


def _hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gene_hits")


def _genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits.gene_table(hits.keyed_hits(_hits(spark, tables_dir)))


def hit_gene_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose gene names fit, with contig and position keys."""
    return hits.keyed_hits(_hits(spark, tables_dir)).select(*KEY_COLUMNS)


def rejected_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits whose gene names do not fit, with the reason."""
    return hits.rejected_hits(_hits(spark, tables_dir)).select(
        "target_name", "query_name", "source_file", "reason")


def archived_sample_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older four-part split of gene names."""
    return hits.archived_sample_keys(_hits(spark, tables_dir))


def best_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One best hit per gene."""
    return hits.best_hits(_hits(spark, tables_dir))


def best_hits_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the best-hit table as CSV ordered by contig and position; returns it."""
    best = best_hits(spark, tables_dir)
    sinks.write_best_hits(best, f"{out_dir}/best_hits")
    return best


def best_hits_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile tied at its gene's top score."""
    return hits.best_hits_with_ties(_hits(spark, tables_dir))


def significant_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with E-value at or under 0.001."""
    return hits.significant_hits(_hits(spark, tables_dir)).select(
        "target_name", "query_name", "query_accession", "eval_full_seq", "score_full_seq",
        "source_file", "loaded_at")


def select_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of the profiles on the curated ``filtered`` list."""
    picks = read_table(spark, tables_dir, "profile_picks")
    return hits.select_profiles(_hits(spark, tables_dir), picks, "filtered").select(
        "target_name", "query_name", "query_accession", "eval_full_seq", "score_full_seq",
        "source_file")


def deduplicate_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits with re-delivered and re-appended copies collapsed to the first arrival."""
    return hits.deduplicate_hits(_hits(spark, tables_dir)).select(
        "target_name", "query_name", "query_accession", "eval_full_seq", "score_full_seq",
        "target_description", "source_file", "searched_at", "loaded_at", "copies")


def deduplicate_hits_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the de-duplicated hit table as parquet (a rerun replaces it) and read it back."""
    deduplicate_hits(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/hits")
    return spark.read.parquet(f"{out_dir}/hits")


def multi_hit_contigs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best hits on contigs with two or more hit genes."""
    return contigs.multi_hit_contigs(_genes(spark, tables_dir)).select(
        "sample_contig", "gene_id", "query_name", "genes_on_contig")


def drop_lonely_genes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit genes with a neighbouring hit gene within 5 positions."""
    return contigs.drop_lonely_genes(_genes(spark, tables_dir), spacing=5)


def contig_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest hit position per contig."""
    return contigs.contig_bounds(_genes(spark, tables_dir))


def with_contig_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best hits annotated with their contig's hit bounds."""
    return contigs.with_contig_bounds(_genes(spark, tables_dir)).select(
        "sample_contig", "gene_id", "query_name", "min_gene_for_contig", "max_gene_for_contig")


def profile_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per profile and share of all rows."""
    return hits.profile_frequencies(_hits(spark, tables_dir))


def profile_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share, mean and deviation of bit scores per profile."""
    return hits.profile_score_stats(_hits(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output files loaded more than two days after their search."""
    return hits.late_files(_hits(spark, tables_dir))


def approx_genes_per_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct genes per profile."""
    return hits.approx_genes_per_profile(_hits(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of bit scores per profile."""
    return hits.approx_score_quantiles(_hits(spark, tables_dir))


def top_samples_per_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three samples with most hits of each profile."""
    return hits.top_samples_per_profile(_hits(spark, tables_dir), k=3)


def sample_profile_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and profile, genes whose best hit is that profile."""
    return hits.sample_profile_matrix(_hits(spark, tables_dir))


def compare_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike every two samples are in the make-up of their resistance genes."""
    every = _hits(spark, tables_dir).unionByName(read_table(spark, tables_dir, "long_hits"))
    return samples.sample_likeness(hits.sample_profile_matrix(every))
