"""Column expressions that split gene names into sample, contig and gene position.

Gene names look like ``{sample}_ctg_{contig}_{gene}``: the sample may itself hold
``_``, ``.`` or ``-``; the contig token has no ``_``; the gene token is 1 to 9 ASCII
digits, usually zero-padded. Only ``{sample}_ctg_{contig}`` identifies a contig,
because contig numbers repeat across samples.

Everything here is a plain JVM-side expression, so it stays inside whole-stage
codegen and is evaluated where the rows are scanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (?s) lets the sample hold any character; \z anchors at the true end of the text.
GENE_NAME_PATTERN = r"(?s)^(.+)_ctg_([^_]+)_([0-9]{1,9})\z"
# Older split: the contig token must be a number and the gene token any digit run.
ARCHIVED_NAME_PATTERN = r"(?s)^(.+)_ctg_([0-9]+)_([0-9]+)\z"


def name_fits(name: Column) -> Column:
    """True when ``name`` follows the gene-name pattern."""
    return name.rlike(GENE_NAME_PATTERN)


def sample_of(name: Column) -> Column:
    return F.regexp_extract(name, GENE_NAME_PATTERN, 1)


def contig_token(name: Column) -> Column:
    return F.regexp_extract(name, GENE_NAME_PATTERN, 2)


def gene_token(name: Column) -> Column:
    return F.regexp_extract(name, GENE_NAME_PATTERN, 3)


def sample_contig_of(name: Column) -> Column:
    """Name less its last ``_`` and gene token, e.g. ``S1_ctg_7``."""
    return F.concat(sample_of(name), F.lit("_ctg_"), contig_token(name))


def gene_id_of(name: Column) -> Column:
    """Gene token as an integer; ``00003`` and ``3`` give the same position."""
    return gene_token(name).cast("int")


def sample_of_contig(sample_contig: Column) -> Column:
    """Sample part of a ``sample_contig`` key made by :func:`with_gene_keys`.

    The key ends in ``_ctg_`` and a contig token without ``_``, so the sample is the
    key less its last ``_``-separated part and the five letters of ``_ctg_``.
    """
    tail = F.substring_index(sample_contig, "_", -1)
    return F.left(sample_contig, F.length(sample_contig) - F.length(tail) - 5)


def sample_of_gene(name: Column) -> Column:
    """Sample part of a gene name: all before its last ``_ctg_``."""
    tail = F.substring_index(name, "_ctg_", -1)
    return F.left(name, F.length(name) - F.length(tail) - 5)


def _fitting_parts(name: Column) -> tuple[Column, Column, Column]:
    """``(sample_contig, contig token, gene token)`` of a name known to fit the pattern.

    Contig and gene tokens hold no ``_``, so once the pattern has matched they are the
    last two ``_``-separated parts, and the contig key is the name less its last part.
    Plain substring cuts replace three more regular-expression matches per row.
    """
    gene = F.substring_index(name, "_", -1)
    contig = F.substring_index(F.substring_index(name, "_", -2), "_", 1)
    sample_contig = F.left(name, F.length(name) - F.length(gene) - 1)
    return sample_contig, contig, gene


def with_gene_keys(df: DataFrame, name_col: str = "target_name") -> DataFrame:
    """Keep rows whose name fits and add ``sample_contig``, ``contig_id`` and ``gene_id``."""
    name = F.col(name_col)
    sample_contig, contig, gene = _fitting_parts(name)
    return (df.filter(name_fits(name))
              .withColumn("sample_contig", sample_contig)
              .withColumn("contig_id", contig)
              .withColumn("gene_id", gene.cast("int")))


def rejection_reason(name: Column) -> Column:
    """Why a name does not fit, or null when it does.

    ``no_ctg`` when ``_ctg_`` is absent (case-sensitive), ``bad_gene`` when the text
    after the last ``_`` is not 1 to 9 digits, otherwise ``bad_contig``.
    """
    return (F.when(name_fits(name), F.lit(None).cast("string"))
             .when(~name.contains("_ctg_"), F.lit("no_ctg"))
             .when(~name.rlike(r"(?s)_[0-9]{1,9}\z"), F.lit("bad_gene"))
             .otherwise(F.lit("bad_contig")))


def gene_name(sample_contig: Column, position: Column, width: Column) -> Column:
    """Rebuild a gene name from its contig and position, zero-padded to ``width``.

    ``lpad`` truncates text longer than its width, so the width never drops below
    the number of digits of the position.
    """
    digits = position.cast("string")
    return F.concat(sample_contig, F.lit("_"),
                    F.lpad(digits, F.greatest(width, F.length(digits)), "0"))
