"""Operators on the protein database: one record per id, annotations, pulls and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def residues(sequence: Column) -> Column:
    """The sequence without one trailing stop ``*``."""
    return F.when(sequence.endswith("*"), F.left(sequence, F.length(sequence) - 1)).otherwise(sequence)


def one_per_id(proteins: DataFrame) -> DataFrame:
    """One record per id: the one with the smallest sequence, then description."""
    pick = F.min(F.struct("sequence", "description"))
    return (proteins.groupBy("id").agg(pick.alias("_p"))
                    .select("id", F.col("_p.description").alias("description"),
                            F.col("_p.sequence").alias("sequence"),
                            F.length(F.col("_p.sequence")).alias("seq_length")))


def header(id_col: Column, description: Column) -> Column:
    """FASTA header text: the id, then a blank and the description when it is not empty."""
    return F.when(description == "", id_col).otherwise(F.concat(id_col, F.lit(" "), description))


def annotation(id_col: Column, description: Column) -> Column:
    """Annotation as the reports read it: the header after its last ``_``, less its
    first blank-separated word and that blank; empty when no blank follows.

    ``x_ctg_1_00009 ABC_transporter permease`` gives ``permease``.
    """
    tail = F.substring_index(header(id_col, description), "_", -1)
    return F.regexp_extract(tail, r"(?s)^[^ ]* (.*)\z", 1)


def fasta_annotations(proteins: DataFrame) -> DataFrame:
    """Per distinct (id, description): the stored description and the report annotation."""
    return (proteins.select("id", "description").distinct()
                    .select("id", F.col("description").alias("full_description"),
                            annotation(F.col("id"), F.col("description")).alias("annotation")))


def pull_sequences(picks: DataFrame, proteins: DataFrame) -> DataFrame:
    """Records named in each id list, matched exactly; one row per distinct match."""
    ids = picks.select("list_name", F.col("gene_name").alias("id")).distinct()
    recs = proteins.select("id", "description", "sequence").distinct()
    return (ids.join(recs, "id")
               .select("list_name", "id", "description",
                       F.length("sequence").alias("seq_length"), "sequence"))


def _squash(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def pick_list_misses(picks: DataFrame, proteins: DataFrame) -> DataFrame:
    """List entries naming no protein, flagged when a trimmed, case-blind match exists."""
    entries = picks.groupBy("list_name", "gene_name").agg(F.count(F.lit(1)).alias("entries"))
    ids = proteins.select("id").distinct()
    missing = entries.join(ids, entries["gene_name"] == ids["id"], "left_anti")
    near = proteins.select(_squash(F.col("id")).alias("_key")).distinct()
    return (missing.withColumn("_key", _squash(F.col("gene_name")))
                   .join(near.withColumn("_hit", F.lit(True)), "_key", "left")
                   .select("list_name", "gene_name",
                           F.coalesce("_hit", F.lit(False)).alias("near_match"), "entries"))


def duplicate_ids(proteins: DataFrame) -> DataFrame:
    """Ids given more than once, how many copies and whether the copies agree."""
    variants = proteins.groupBy("id", "sequence", "description").agg(F.count(F.lit(1)).alias("_rows"))
    return (variants.groupBy("id").agg(
                F.sum("_rows").alias("copies"),
                F.countDistinct("sequence").alias("distinct_sequences"),
                (F.count(F.lit(1)) == 1).alias("consistent"))
            .filter(F.col("copies") > 1))


def identical_sequence_groups(proteins: DataFrame) -> DataFrame:
    """Proteins with identical residues collapsed; the smallest id represents each group."""
    res = proteins.select("id", residues(F.col("sequence")).alias("_res")).filter(F.col("_res") != "")
    return res.groupBy("_res").agg(
        F.min("id").alias("rep_id"),
        F.countDistinct("id").alias("ids"),
    ).select("rep_id", "ids", F.length("_res").alias("seq_length"))


def fasta_lines(proteins: DataFrame, width: int = 60, keys: tuple[str, ...] = ()) -> DataFrame:
    """FASTA text lines per distinct record: the header, then the sequence in
    ``width``-letter pieces numbered from 2. ``keys`` (such as a list name) are kept
    on every line, so one table can hold the files of several lists."""
    recs = proteins.select(*keys, "id", "description", "sequence").distinct()
    head = recs.select(*keys, "id", "description", "sequence", F.lit(1).alias("line_no"),
                       F.concat(F.lit(">"), header(F.col("id"), F.col("description"))).alias("line"))
    pieces = F.regexp_extract_all(F.col("sequence"), F.lit(f"(?s).{{1,{width}}}"), F.lit(0))
    body = (recs.select(*keys, "id", "description", "sequence", F.posexplode(pieces).alias("_i", "line"))
                .select(*keys, "id", "description", "sequence", (F.col("_i") + 2).alias("line_no"), "line"))
    return head.unionByName(body)
