"""Cassettes: runs of nearby hit genes on a contig, and the genes in and around them.

A cassette is a chain of two or more hit genes on one contig in which each gene is
at most ``n`` positions after the previous one (a gap of exactly ``n`` still joins).
It spans ``lo = max(first - margin, 1)`` to ``hi = last + margin``; the positions of
that range without a hit gene of the cassette are its unknown genes.

Chaining is a gaps-and-islands scan over positions. A contig may be huge (assume one
contig could hold a third of all rows), so the scan never puts a whole contig in one
task: positions are cut into fixed-size blocks, each ``(contig, block)`` is scanned
by its own window, and a small per-block summary (one row per non-empty block)
carries the previous hit gene and the open chain across block borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genehood.functions import names
from genehood.functions.text import py_float_text

# Positions per scan block. Most contigs fit in one block; a giant contig is split
# into many blocks whose summaries are tiny.
DEFAULT_BLOCK = 4096


def chain_genes(genes: DataFrame, n: int = 5, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prev_gene``, ``next_gene``, ``gap_before`` and ``chain_start`` to each gene.

    ``genes`` holds one row per ``(sample_contig, gene_id)``. ``chain_start`` is the
    first gene of the chain the gene belongs to, chaining while gaps are ``<= n``.
    """
    if n < 0:
        raise ValueError("the largest gap n must be >= 0")
    in_block = Window.partitionBy("sample_contig", "_block").orderBy("gene_id")
    g = (genes.withColumn("_block", F.floor(F.col("gene_id") / F.lit(block)).cast("int"))
              .withColumn("_lag", F.lag("gene_id").over(in_block))
              .withColumn("_lead", F.lead("gene_id").over(in_block)))

    # Per block: first and last gene, and the last chain start found inside it
    # (a gene whose gap to the previous gene of the same block is > n).
    inner_start = F.when(F.col("gene_id") - F.col("_lag") > n, F.col("gene_id"))
    blocks = g.groupBy("sample_contig", "_block").agg(
        F.min("gene_id").alias("_first"), F.max("gene_id").alias("_last"),
        F.max(inner_start).alias("_inner_start"))
    along = Window.partitionBy("sample_contig").orderBy("_block")
    first_breaks = (F.col("_prev_last").isNull()
                    | (F.col("_first") - F.col("_prev_last") > n))
    blocks = (blocks.withColumn("_prev_last", F.lag("_last").over(along))
                    .withColumn("_next_first", F.lead("_first").over(along))
                    .withColumn("_block_start",
                                F.coalesce("_inner_start", F.when(first_breaks, F.col("_first"))))
                    .withColumn("_carry", F.max("_block_start").over(
                        along.rowsBetween(Window.unboundedPreceding, -1)))
                    .select("sample_contig", "_block", "_prev_last", "_next_first", "_carry"))

    g = (g.join(blocks, ["sample_contig", "_block"])
          .withColumn("prev_gene", F.coalesce("_lag", "_prev_last"))
          .withColumn("next_gene", F.coalesce("_lead", "_next_first"))
          .withColumn("gap_before", F.col("gene_id") - F.col("prev_gene")))
    starts = F.when(F.col("prev_gene").isNull() | (F.col("gap_before") > n), F.col("gene_id"))
    local = F.max(starts).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    return (g.withColumn("chain_start", F.coalesce(local, F.col("_carry")))
             .drop("_block", "_lag", "_lead", "_prev_last", "_next_first", "_carry"))


def assign_cassettes(genes: DataFrame, n: int = 5, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Label each hit gene with its cassette's ``full_id`` (null for a chain of one).

    ``genes`` is the per-gene best-hit table of :func:`genehood.operators.hits.gene_table`.
    """
    chained = chain_genes(genes, n, block)
    chains = chained.groupBy("sample_contig", "chain_start").agg(
        F.count(F.lit(1)).alias("_size"),
        F.max(F.when(F.col("gene_id") == F.col("chain_start"), F.col("min_target_name"))).alias("_name"))
    return (chained.join(chains, ["sample_contig", "chain_start"])
                   .withColumn("full_id", F.when(F.col("_size") >= 2, F.col("_name")))
                   .drop("_size", "_name"))


def cassette_details(genes: DataFrame, n: int = 5, margin: int | None = None,
                     block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row per cassette, keeping the per-position lookups used by later steps.

    Columns: ``sample_contig``, ``full_id``, ``first_gene``, ``last_gene``,
    ``n_members``, ``known_gene_ids``, ``member_names`` (sorted), ``slots``
    (position, best profile, score and E-value of each known gene, in order), ``lo``, ``hi``. Numbers stay
    numbers here; only the drawn tracks render them as text.
    """
    if margin is None:
        margin = n // 2
    if margin < 0:
        raise ValueError("margin must be >= 0")
    slot = F.struct("gene_id", "query_name", F.col("score_full_seq").alias("score"),
                    F.col("eval_full_seq").alias("evalue"))
    chained = chain_genes(genes, n, block)
    cas = (chained.groupBy("sample_contig", "chain_start").agg(
                F.count(F.lit(1)).alias("n_members"),
                F.max("gene_id").alias("last_gene"),
                F.max(F.when(F.col("gene_id") == F.col("chain_start"),
                             F.col("min_target_name"))).alias("full_id"),
                F.array_sort(F.collect_list("gene_id")).alias("known_gene_ids"),
                F.array_sort(F.collect_list("query_name")).alias("member_names"),
                F.array_sort(F.collect_list(slot)).alias("slots"))
           .filter(F.col("n_members") >= 2)
           .withColumnRenamed("chain_start", "first_gene"))
    return (cas.withColumn("lo", F.greatest(F.col("first_gene") - F.lit(margin), F.lit(1)))
               .withColumn("hi", F.col("last_gene") + F.lit(margin)))


def _track(cell):
    """``__(a)__(b)__`` from ``lo`` to ``hi``: ``cell`` of each known gene, ``??`` elsewhere.

    One pass over the known genes; the gap before each is filled as a whole.
    """
    def drawn(slot, i):
        before = F.when(i > 0, F.get("slots", i - 1)["gene_id"]).otherwise(F.col("lo") - 1)
        return F.concat(F.repeat(F.lit("(??)__"), slot["gene_id"] - before - 1), F.lit("("), cell(slot), F.lit(")__"))

    rest = F.repeat(F.lit("(??)__"), F.col("hi") - F.col("last_gene"))
    return F.concat(F.lit("__"), F.array_join(F.transform("slots", drawn), ""), rest)


def describe_cassettes(details: DataFrame) -> DataFrame:
    """The cassette table: ids, positions, span, members and the three tracks."""
    positions = F.sequence(F.col("lo"), F.col("hi"))
    return (details
            .withColumn("_positions", positions)
            .select("full_id", "sample_contig", "n_members", "known_gene_ids",
                    F.array_except("_positions", "known_gene_ids").alias("unknown_gene_ids"),
                    (F.col("hi") - F.col("lo") + 1).alias("span"),
                    F.array_join("member_names", ",").alias("members"),
                    _track(lambda e: e["query_name"]).alias("architecture"),
                    _track(lambda e: py_float_text(e["score"], "nan")).alias("member_scores"),
                    _track(lambda e: py_float_text(e["evalue"], "nan")).alias("members_evals")))


def cassettes(genes: DataFrame, n: int = 5, margin: int | None = None,
              block: int = DEFAULT_BLOCK) -> DataFrame:
    """Best-hit genes to the cassette table (gap ``n``, margin ``n // 2`` by default)."""
    return describe_cassettes(cassette_details(genes, n, margin, block))


def clamp_margins(details: DataFrame, last_genes: DataFrame) -> DataFrame:
    """Cassette details whose right margin stops at the contig's last gene, and ``clamped``.

    ``last_genes`` has ``sample_contig`` and ``last_gene`` (from the protein
    database). ``hi`` never drops below the highest known gene; contigs without a
    known end keep their margin.
    """
    ends = last_genes.select("sample_contig", F.col("last_gene").alias("_contig_end"))
    clamped_hi = F.greatest(F.least(F.col("hi"), F.col("_contig_end")), F.col("last_gene"))
    return (details.join(ends, "sample_contig", "left")
                   .withColumn("_new_hi", F.when(F.col("_contig_end").isNull(), F.col("hi")).otherwise(clamped_hi))
                   .withColumn("clamped", F.col("_new_hi") != F.col("hi"))
                   .withColumn("hi", F.col("_new_hi"))
                   .drop("_new_hi", "_contig_end"))


def clamp_to_contig_end(details: DataFrame, last_genes: DataFrame) -> DataFrame:
    """The positions of each cassette after :func:`clamp_margins`."""
    return clamp_margins(details, last_genes).select(
        "full_id", "sample_contig", "known_gene_ids",
        F.array_except(F.sequence(F.col("lo"), F.col("hi")), F.col("known_gene_ids")).alias("unknown_gene_ids"),
        (F.col("hi") - F.col("lo") + 1).alias("span"), "clamped")


def _gene_token_width(full_id):
    return F.length(F.regexp_extract(full_id, r"_([0-9]+)$", 1))


def unknown_gene_claims(details: DataFrame) -> DataFrame:
    """Every (cassette, unknown position) pair, with the rebuilt gene name.

    Names are padded to the width of the cassette's own gene token, never cut.
    """
    positions = F.array_except(F.sequence(F.col("lo"), F.col("hi")), F.col("known_gene_ids"))
    exploded = details.select("sample_contig", "full_id", "first_gene",
                              F.explode(positions).alias("gene_id"))
    return exploded.withColumn(
        "unknown_gene",
        names.gene_name(F.col("sample_contig"), F.col("gene_id"), _gene_token_width(F.col("full_id"))))


def candidate_genes(details: DataFrame, with_claims: bool = False) -> DataFrame:
    """One row per distinct unknown gene name and the cassette it is credited to.

    When cassettes overlap, the cassette with the smallest first known gene wins,
    then the smallest ``full_id``.
    """
    claims = unknown_gene_claims(details)
    winner = F.min(F.struct("first_gene", "full_id", "gene_id", "sample_contig"))
    aggs = [winner.alias("_w")]
    if with_claims:
        aggs.append(F.count(F.lit(1)).alias("claims"))
    out = claims.groupBy("unknown_gene").agg(*aggs)
    cols = [F.col("unknown_gene"), F.col("_w.full_id").alias("cassette_representing_gene")]
    if with_claims:
        cols.append(F.col("claims"))
    else:
        cols += [F.col("_w.gene_id").alias("gene_id"), F.col("_w.sample_contig").alias("sample_contig")]
    return out.select(*cols)


def candidate_flanks(details: DataFrame, candidates: DataFrame) -> DataFrame:
    """Nearest known profile left and right of each candidate gene within its cassette.

    A cassette is cut into the gaps between its known genes and at its ends, and each gap
    emits its positions, so the work is linear in span.
    """
    none = F.array(F.lit(None))
    gaps = F.zip_with(F.concat(none, "slots"), F.concat("slots", none),
                      lambda left, right: F.struct(left.alias("left"), right.alias("right")))
    ends = details.select("full_id", "lo", "hi", F.inline(gaps))
    first = F.coalesce(F.col("left.gene_id") + 1, F.col("lo"))
    last = F.coalesce(F.col("right.gene_id") - 1, F.col("hi"))
    flanks = ends.filter(first <= last).select("full_id", "left", "right", F.explode(F.sequence(first, last)).alias("gene_id"))
    flanks = flanks.select(
        F.col("full_id").alias("cassette_representing_gene"), "gene_id",
        F.col("left.query_name").alias("left_profile"), (F.col("gene_id") - F.col("left.gene_id")).alias("left_distance"),
        F.col("right.query_name").alias("right_profile"), (F.col("right.gene_id") - F.col("gene_id")).alias("right_distance"))
    return (candidates.select("unknown_gene", "cassette_representing_gene", "gene_id")
                      .join(flanks, ["cassette_representing_gene", "gene_id"])
                      .select("unknown_gene", "cassette_representing_gene", "gene_id",
                              "left_profile", "left_distance", "right_profile", "right_distance"))


def profile_pairs(details: DataFrame) -> DataFrame:
    """How often two profiles sit in one cassette, and in how many samples.

    Cassettes are first grouped by their set of distinct profiles and sample, so
    pairs are emitted once per distinct composition, never per cassette; a set has
    at most as many profiles as the catalogue.
    """
    sets = (details.select(F.array_distinct("member_names").alias("_set"),
                           names.sample_of_contig(F.col("sample_contig")).alias("sample"))
                   .groupBy("_set", "sample").agg(F.count(F.lit(1)).alias("_n")))
    a = sets.select("_set", "sample", "_n", F.posexplode("_set").alias("_i", "profile_a"))
    pairs = a.select("sample", "_n", "profile_a",
                     F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("profile_b"))
    return pairs.groupBy("profile_a", "profile_b").agg(
        F.sum("_n").alias("cassettes"), F.countDistinct("sample").alias("samples"))


def architecture_counts(table: DataFrame) -> DataFrame:
    """Catalogue of cassette compositions from the cassette table."""
    return table.groupBy("members").agg(
        F.count(F.lit(1)).alias("cassettes"),
        F.avg("span").alias("mean_span"),
        F.min("full_id").alias("example_id"))


def recurring_orders(genes: DataFrame, n: int = 5, least: int = 2, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Three successive hit genes of a cassette that are found in at least ``least`` cassettes.

    The strand a contig was read from is chance, so an order and its reverse are the same:
    ``gene_1`` is the end whose name comes first. Each gene tells its neighbours its profile,
    so long cassettes are never gathered. Returns also ``occurrences``, ``cassettes`` and
    ``samples``.
    """
    chained = chain_genes(genes, n, block)
    after, before = (F.when(F.abs(F.col(other) - F.col("gene_id")) <= n, F.col(other)) for other in ("next_gene", "prev_gene"))
    told = F.array(*(F.struct(at.alias("at"), F.lit(side).alias("side"))
                     for side, at in enumerate((after, F.col("gene_id"), before), 1)))
    rows = chained.select("sample_contig", "chain_start", "query_name", F.inline(told)).filter("at is not null")
    by_side = [F.max(F.when(F.col("side") == i, F.col("query_name"))).alias(f"_{i}") for i in (1, 2, 3)]
    triples = (rows.groupBy("sample_contig", "chain_start", "at").agg(F.count(F.lit(1)).alias("_n"), *by_side).filter("_n = 3")
                   .withColumns({"gene_1": F.least("_1", "_3"), "gene_2": F.col("_2"), "gene_3": F.greatest("_1", "_3")}))
    order = ["gene_1", "gene_2", "gene_3"]
    per_cassette = triples.groupBy(*order, "sample_contig", "chain_start").agg(F.count(F.lit(1)).alias("_n"))
    per_sample = per_cassette.groupBy(*order, names.sample_of_contig(F.col("sample_contig")).alias("_sample")).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_cassettes"))
    return per_sample.groupBy(*order).agg(
        F.sum("_n").alias("occurrences"), F.sum("_cassettes").alias("cassettes"),
        F.count(F.lit(1)).alias("samples")).filter(F.col("cassettes") >= least)
