"""Loading jobs: raw hit and FASTA lines to typed tables, and the saved-cassette round trip."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.operators import cassettes as cas
from genehood.operators import hits
from genehood.session import checkpoint_dir
from genehood.sources import sinks
from genehood.sources.fasta import parse_fasta_lines
from genehood.sources.hit_text import parse_hit_lines
from genehood.sources.tables import read_table


def _hit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "hit_lines")
    if lines.filter(F.col("file_name").endswith(".tbl")).limit(1).count() == 0:
        raise FileNotFoundError("no hit file ends with .tbl")
    return lines


def load_hit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed hits of every unbroken ``.tbl`` file, keyed by file and line number."""
    loaded, _ = parse_hit_lines(_hit_lines(spark, tables_dir), ".tbl")
    return loaded


def hit_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line counts and load status of a hit-folder load."""
    _, report = parse_hit_lines(read_table(spark, tables_dir, "hit_lines"), ".tbl")
    return report.select("file_name", "data_lines", "bad_lines", "comment_lines", "status")


def load_hit_files_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the typed hit table (parquet) and the per-file report (CSV); rerun replaces."""
    loaded, report = parse_hit_lines(_hit_lines(spark, tables_dir), ".tbl")
    loaded.write.mode("overwrite").parquet(f"{out_dir}/hits")
    sinks.write_csv(report.orderBy("file_name"), f"{out_dir}/file_report")
    return spark.read.parquet(f"{out_dir}/hits")


def load_fasta_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per FASTA header line, with id, description, length and sequence."""
    return parse_fasta_lines(read_table(spark, tables_dir, "fasta_lines"))


def load_fasta_files_to(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write the parsed protein table as parquet; rerun replaces."""
    load_fasta_files(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/proteins")
    return spark.read.parquet(f"{out_dir}/proteins")


def reload_cassettes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the cassette table as CSV in the shared checkpoint folder and read it back typed."""
    genes = hits.gene_table(hits.keyed_hits(read_table(spark, tables_dir, "gene_hits")))
    table = cas.cassettes(genes, n=5, margin=2)
    target = f"{checkpoint_dir(spark).rstrip('/')}/cassettes-{uuid.uuid4().hex}"
    sinks.write_cassettes(table, target)
    return sinks.read_cassettes(spark, target).select(
        "full_id", "sample_contig", "n_members", "known_gene_ids", "unknown_gene_ids", "span",
        "members", "architecture")
