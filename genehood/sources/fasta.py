"""Multi-line FASTA to one row per record: id, description, length and sequence.

Each sequence line belongs to the nearest header line above it in its file. That
lookup is a running maximum over line numbers; it runs per ``(file, block of lines)``
with a small per-block carry, so one huge file is never read by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genehood.sources.text_lines import read_text_lines

LINE_BLOCK = 65536
# the characters a regular expression's \s matches: blank, tab, newline, vertical
# tab, form feed and carriage return
WHITESPACE = " \t\n\x0b\f\r"


def carry_forward_max(df: DataFrame, key: str, pos: str, value: str, out: str,
                      block: int = LINE_BLOCK) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same ``key`` with ``pos``
    at or before this row's, computed block-wise with a per-block carry."""
    blocked = df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block)))
    in_block = Window.partitionBy(key, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    blocked = blocked.withColumn("_local", F.max(value).over(in_block))
    summary = blocked.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    along = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(along)).drop("_bmax")
    return (blocked.join(summary, [key, "_blk"])
                   .withColumn(out, F.greatest("_local", "_carry"))
                   .drop("_blk", "_local", "_carry"))


def parse_fasta_lines(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``(file_name, line_no, line)`` rows to FASTA records keyed by file and header line.

    A trailing carriage return is dropped from every line; lines before a file's
    first header are ignored; a record may have no sequence lines. With
    ``deduplicate``, copies of a (file, line number) are read once; lines read from
    files are unique already.
    """
    if deduplicate:
        lines = lines.dropDuplicates(["file_name", "line_no"])
    clean = (lines.withColumn("line", F.regexp_replace("line", "\r$", ""))
                  .withColumn("_hdr", F.when(F.col("line").startswith(">"), F.col("line_no"))))
    owned = carry_forward_max(clean, "file_name", "line_no", "_hdr", "header_line")
    owned = owned.filter(F.col("header_line").isNotNull())
    headers = owned.filter(F.col("_hdr").isNotNull()).select(
        "file_name", "header_line", F.substring(F.col("line"), 2, 1 << 30).alias("_text"))
    body = (owned.filter(F.col("_hdr").isNull())
                 .groupBy("file_name", "header_line")
                 .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines")))
    seq = F.regexp_replace(F.array_join(F.transform("_lines", lambda x: x["line"]), ""), r"\s+", "")
    first_ws = F.regexp_extract(F.col("_text"), r"(?s)^(\S*)(\s(.*))?$", 3)
    return (headers.join(body, ["file_name", "header_line"], "left")
                   .select("file_name", F.col("header_line").cast("int").alias("header_line"),
                           F.regexp_extract(F.col("_text"), r"^(\S*)", 1).alias("id"),
                           F.btrim(first_ws, F.lit(WHITESPACE)).alias("description"),
                           F.coalesce(seq, F.lit("")).alias("sequence"))
                   .withColumn("seq_length", F.length("sequence"))
                   .select("file_name", "header_line", "id", "description", "seq_length", "sequence"))


def load_fasta_folder(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Parse every FASTA file under ``path`` (optionally matching ``glob``)."""
    return parse_fasta_lines(read_text_lines(spark, path, glob=glob), deduplicate=False)
