"""Contig-level operators: bounds, multi-hit contigs, lonely genes and gene maps.

Per-contig figures are aggregations (combined map-side) joined back to genes by
``sample_contig``; adaptive execution splits a hot contig's join partition, so no
contig has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.functions import names
from genehood.operators.cassettes import DEFAULT_BLOCK, chain_genes


def contig_bounds(genes: DataFrame) -> DataFrame:
    """Lowest and highest hit position, hit genes and hit rows per contig.

    ``genes`` is the per-gene table of :func:`genehood.operators.hits.gene_table`.
    """
    return genes.groupBy("sample_contig").agg(
        F.min("gene_id").alias("min_gene_for_contig"),
        F.max("gene_id").alias("max_gene_for_contig"),
        F.count(F.lit(1)).alias("hit_genes"),
        F.sum("hits").alias("hits"))


def with_contig_bounds(genes: DataFrame) -> DataFrame:
    """Each gene's best hit with its contig's lowest and highest hit position."""
    bounds = contig_bounds(genes).select("sample_contig", "min_gene_for_contig", "max_gene_for_contig")
    return genes.join(bounds, "sample_contig")


def multi_hit_contigs(genes: DataFrame) -> DataFrame:
    """Best hits on contigs with at least two hit genes, with that number."""
    counts = genes.groupBy("sample_contig").agg(F.count(F.lit(1)).alias("genes_on_contig"))
    return genes.join(counts.filter(F.col("genes_on_contig") >= 2), "sample_contig")


def drop_lonely_genes(genes: DataFrame, spacing: int = 5, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Hit genes with another hit gene within ``spacing`` positions, and the nearest gap."""
    chained = chain_genes(genes.select("sample_contig", "gene_id"), spacing, block)
    nearest = F.least(F.col("gap_before"), F.col("next_gene") - F.col("gene_id"))
    return (chained.withColumn("nearest_gap", nearest)
                   .filter(F.col("nearest_gap") <= spacing)
                   .select("sample_contig", "gene_id", "nearest_gap"))


def contig_gene_map(genes: DataFrame) -> DataFrame:
    """Per contig, a map from each hit position to its best profile."""
    entries = F.array_sort(F.collect_list(F.struct("gene_id", "query_name")))
    return genes.groupBy("sample_contig").agg(
        F.map_from_entries(entries).alias("gene_map"),
        F.count(F.lit(1)).alias("hit_genes"))


def contig_last_gene(proteins: DataFrame) -> DataFrame:
    """Last gene position and distinct genes of each contig in the protein database."""
    keyed = names.with_gene_keys(proteins.select("id"), "id")
    return keyed.groupBy("sample_contig").agg(
        F.max("gene_id").alias("last_gene"),
        F.countDistinct("gene_id").alias("genes"))
