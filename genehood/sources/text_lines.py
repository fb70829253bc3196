"""Raw text files as ``(file_name, line_no, line)`` rows, numbered without whole-file tasks.

Spark's text reader splits large files across tasks and keeps each split's lines in
order. A line's number is its file split's offset (the lines of the earlier splits of
the same file, from a per-split count) plus its place in the split, so a big file is
never read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None,
                    recursive: bool = True) -> DataFrame:
    """Every line of the files under ``path`` (optionally matching ``glob``), numbered from 1.

    ``file_name`` is the path relative to ``path``. A trailing carriage return stays
    on the line; parsers strip it where the format allows one.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    root = path.rstrip("/")
    raw = (reader.text(root)
                 .select(F.col("value").alias("line"),
                         _decoded(F.col("_metadata.file_path")).alias("_path"),
                         F.col("_metadata.file_block_start").alias("_split"))
                 .withColumn("_seq", F.monotonically_increasing_id()))
    # place of a line within its split: its id less the split's first id in this task
    splits = raw.groupBy("_path", "_split").agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_lines"))
    per_file = Window.partitionBy("_path").orderBy("_split")
    # one row per file split: bounded by the number of splits, not by lines
    splits = splits.withColumn(
        "_offset", F.coalesce(F.sum("_lines").over(per_file.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # the relative name is worked out once per split, not once per line
    prefix = F.regexp_replace(F.col("_path"), r"^.*?" + _escape(root.split("://")[-1]) + "/", "")
    splits = splits.select("_path", "_split", "_first_seq", "_offset", prefix.alias("file_name"))
    return (raw.join(splits, ["_path", "_split"])
               .select("file_name",
                       (F.col("_offset") + F.col("_seq") - F.col("_first_seq") + 1).cast("int").alias("line_no"),
                       "line"))


def _decoded(uri: Column) -> Column:
    """The path that a file's URI stands for; a plus sign is one, not a blank."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
