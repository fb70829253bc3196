"""Operators on the hit table: keys, best hits, filters, de-duplication and statistics.

Per-gene and per-profile work is written as aggregations rather than windows, so
Spark combines rows map-side before the shuffle: a hot gene, profile or group of
copies is reduced in every task before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genehood.functions import names
from genehood.functions.text import round_half_even

DEALT_ROWS = 400_000  # rows that a task compares with each other


def keyed_hits(hits: DataFrame) -> DataFrame:
    """Hits whose gene name fits, with ``sample_contig``, ``contig_id`` and ``gene_id``."""
    return names.with_gene_keys(hits, "target_name")


def rejected_hits(hits: DataFrame) -> DataFrame:
    """Hits whose gene name does not fit, with the reason (``no_ctg``, ``bad_gene``, ``bad_contig``)."""
    reason = names.rejection_reason(F.col("target_name"))
    return (hits.withColumn("reason", reason)
                .filter(F.col("reason").isNotNull()))


def archived_sample_keys(hits: DataFrame) -> DataFrame:
    """Older split on ``_``: sample names, ``ctg_NNN`` contig and integer gene."""
    pat = names.ARCHIVED_NAME_PATTERN
    name = F.col("target_name")
    return (hits.filter(name.rlike(pat))
                .select("target_name", "query_name",
                        F.regexp_extract(name, pat, 1).alias("sample_names"),
                        F.concat(F.lit("ctg_"), F.regexp_extract(name, pat, 2)).alias("contig_id"),
                        F.regexp_extract(name, pat, 3).try_cast("int").alias("gene_id")))


def hit_rank(*payload: Column) -> Column:
    """Sort key of a gene's hits, smallest first: score descending then E-value
    ascending (nulls last in both), then ``query_name``; ``payload`` rides along."""
    return F.struct(
        F.col("score_full_seq").isNull().alias("_score_null"),
        (-F.col("score_full_seq")).alias("_neg_score"),
        F.col("eval_full_seq").isNull().alias("_eval_null"),
        F.col("eval_full_seq").alias("_eval"),
        F.col("query_name").alias("_query_name"),
        *payload,
    )


def gene_table(keyed: DataFrame) -> DataFrame:
    """One row per gene ``(sample_contig, gene_id)`` with its best hit.

    Also carries ``min_target_name`` (the smallest name written for the gene, which
    names a cassette that starts there) and ``hits`` (rows of the gene).
    """
    best = hit_rank(F.col("query_name"), F.col("score_full_seq"), F.col("eval_full_seq"))
    return (keyed.groupBy("sample_contig", "gene_id")
                 .agg(F.min(best).alias("_best"),
                      F.min("target_name").alias("min_target_name"),
                      F.count(F.lit(1)).alias("hits"))
                 .select("sample_contig", "gene_id",
                         F.col("_best.query_name").alias("query_name"),
                         F.col("_best.score_full_seq").alias("score_full_seq"),
                         F.col("_best.eval_full_seq").alias("eval_full_seq"),
                         "min_target_name", "hits"))


def best_hits(hits: DataFrame) -> DataFrame:
    """One best-scoring hit per gene; names that do not fit are ignored."""
    return gene_table(keyed_hits(hits)).select(
        "sample_contig", "gene_id", "query_name", "score_full_seq", "eval_full_seq")


def best_hits_with_ties(hits: DataFrame) -> DataFrame:
    """Every distinct profile that reaches its gene's top score, with the tie count.

    Each (gene, profile) is first reduced to its own best score, so the window runs
    over at most one row per profile of a gene.
    """
    per_profile = (keyed_hits(hits).filter(F.col("score_full_seq").isNotNull())
                   .groupBy("sample_contig", "gene_id", "query_name")
                   .agg(F.max("score_full_seq").alias("score_full_seq")))
    gene = Window.partitionBy("sample_contig", "gene_id")
    top = (per_profile.withColumn("_top", F.max("score_full_seq").over(gene))
                      .filter(F.col("score_full_seq") == F.col("_top")))
    return (top.withColumn("tied", F.count(F.lit(1)).over(gene))
               .select("sample_contig", "gene_id", "query_name", "score_full_seq", "tied"))


def significant_hits(hits: DataFrame, max_evalue: float = 0.001) -> DataFrame:
    """Hits at or under an E-value threshold; the filter reaches the parquet scan."""
    return hits.filter(F.col("eval_full_seq") <= F.lit(max_evalue))


def select_profiles(hits: DataFrame, picks: DataFrame, list_name: str = "filtered",
                    keep: bool = True) -> DataFrame:
    """Hits whose accession is (``keep``) or is not on a curated list, matched exactly.

    The list is a fixed-size catalogue table; the semi join lets Spark broadcast it
    when its measured size is under the broadcast threshold.
    """
    wanted = (picks.filter(F.col("list_name") == F.lit(list_name))
                   .select("query_accession").distinct())
    return hits.join(wanted, "query_accession", "left_semi" if keep else "left_anti")


def _dealt_out(hits: DataFrame, columns: list[str]) -> DataFrame:
    """``hits`` with rows equal in ``columns`` in one partition, of about ``DEALT_ROWS`` rows at most."""
    wide = -(-hits.count() // DEALT_ROWS)
    if wide > int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return hits.repartition(wide, *columns)
    return hits.repartition(*columns)


def deduplicate_hits(hits: DataFrame) -> DataFrame:
    """One row per set of copies (rows equal in all but ``loaded_at``), earliest arrival kept.

    Most rows have no copy, so grouping them where they are read would only fill the memory of
    tasks. They are dealt out first, which bounds what a task holds, however large its files are.
    """
    keys = [c for c in hits.columns if c != "loaded_at"]
    # equal numbers may differ in their bits (0.0 and -0.0), so they don't decide where a row goes
    fixed = [c for c, kind in hits.dtypes if c in keys and kind not in ("float", "double")]
    return (_dealt_out(hits, fixed).groupBy(*keys)
                .agg(F.min("loaded_at").alias("loaded_at"),
                     F.count(F.lit(1)).alias("copies")))


def profile_frequencies(hits: DataFrame) -> DataFrame:
    """Rows per profile and their share of all rows, 4 decimals, halves to even."""
    counts = hits.groupBy("query_name").agg(F.count(F.lit(1)).alias("count"))
    total = hits.select(F.count(F.lit(1))).scalar()
    return counts.select(
        F.col("query_name").alias("gene"), "count",
        round_half_even(F.col("count") / total, 4).alias("fraction"))


def profile_score_stats(hits: DataFrame) -> DataFrame:
    """Per profile: rows, share of all rows, mean and sample deviation of bit scores."""
    stats = hits.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("n_occur"),
        F.avg("score_full_seq").alias("_mean"),
        F.stddev_samp("score_full_seq").alias("_std"),
        F.count("score_full_seq").alias("_scores"))
    total = hits.select(F.count(F.lit(1))).scalar()
    return stats.select(
        F.col("query_name").alias("gene"), "n_occur",
        round_half_even(F.col("n_occur") / total, 4).alias("fraction"),
        round_half_even(F.col("_mean"), 4).alias("pre_mean"),
        F.when(F.col("_scores") >= 2, round_half_even(F.col("_std"), 4)).alias("pre_std"))


def late_files(hits: DataFrame, max_delay_days: int = 2) -> DataFrame:
    """Output files with a row loaded more than ``max_delay_days`` after its search."""
    late = (F.unix_micros("loaded_at") - F.unix_micros("searched_at")
            > F.lit(max_delay_days * 86_400_000_000))
    per_file = hits.groupBy("source_file").agg(
        F.min("searched_at").alias("searched_at"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(F.lit(1)).alias("rows"),
        F.max(late.cast("int")).alias("_late"))
    delay = (F.unix_micros("first_loaded") - F.unix_micros("searched_at")) / F.lit(3_600_000_000)
    return (per_file.filter(F.col("_late") == 1)
                    .select("source_file", "searched_at", "first_loaded", "last_loaded", "rows",
                            delay.alias("delay_hours")))


def approx_genes_per_profile(hits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct genes per profile; sketches merge map-side."""
    return hits.groupBy("query_name").agg(
        F.approx_count_distinct("target_name", rsd).cast("double").alias("approx_genes"))


def approx_score_quantiles(hits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of bit scores per profile (mergeable sketches)."""
    scored = hits.filter(F.col("score_full_seq").isNotNull())
    return scored.groupBy("query_name").agg(
        F.count(F.lit(1)).alias("scores"),
        F.percentile_approx("score_full_seq", 0.5, accuracy).alias("median"),
        F.percentile_approx("score_full_seq", 0.9, accuracy).alias("p90"))


def top_samples_per_profile(hits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` samples where each profile was hit most often (a top-k report)."""
    keyed = keyed_hits(hits).withColumn("sample", names.sample_of_contig(F.col("sample_contig")))
    counts = keyed.groupBy("query_name", "sample").agg(F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("query_name").orderBy(F.desc("hits"), F.asc("sample"))
    return (counts.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select("query_name", "rank", "sample", "hits"))


def sample_profile_matrix(hits: DataFrame) -> DataFrame:
    """Per sample and profile: genes whose best hit is that profile, and their share."""
    genes = gene_table(keyed_hits(hits)).withColumn(
        "sample", names.sample_of_contig(F.col("sample_contig")))
    cells = genes.groupBy("sample", "query_name").agg(F.count(F.lit(1)).alias("genes"))
    # a sample's partition holds at most one row per profile
    per_sample = Window.partitionBy("sample")
    return cells.select("sample", "query_name", "genes",
                        (F.col("genes") / F.sum("genes").over(per_sample)).alias("share"))
