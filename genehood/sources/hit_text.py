"""Profile-search table output (``--tblout`` text) to a typed hit table.

A file holds ``#`` comment lines and data lines of 18 blank-separated fields followed
by a free-text description that may itself hold blanks and ``#``. A file with one bad
data line is skipped whole, and every file gets a line in the load report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.sources.text_lines import read_text_lines

STRING_FIELDS = ["target_name", "target_accession", "query_name", "query_accession"]
DOUBLE_FIELDS = ["eval_full_seq", "score_full_seq", "bias_full_seq",
                 "e_val_best_dom", "score_best_dom", "bias_best_dom", "exp"]
INT_FIELDS = ["reg", "clu", "ov", "env", "dom", "rep", "inc"]
FIELDS = STRING_FIELDS + DOUBLE_FIELDS + INT_FIELDS

DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(?i:inf|infinity|nan)$"
INTEGER = r"^[+-]?[0-9]+$"

HIT_SCHEMA = ", ".join(
    [f"{c} string" for c in STRING_FIELDS] + [f"{c} double" for c in DOUBLE_FIELDS]
    + [f"{c} int" for c in INT_FIELDS] + ["target_description string"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split each line and flag it: ``kind`` is comment, blank or data; ``bad`` marks
    data lines with too few fields or a field that is not a number of its type."""
    # Only leading blanks are cut here: an unanchored trailing-blank pattern is retried
    # from every position of each padded run of blanks. Trailing blanks end up in the
    # description (trimmed there) or as an empty last token, which fails the checks.
    text = F.regexp_replace(F.col("line"), r"^\s+", "")
    parts = F.split(text, r"\s+", 19)
    kind = (F.when(F.col("line").startswith("#"), F.lit("comment"))
             .when(text == "", F.lit("blank"))
             .otherwise(F.lit("data")))
    out = lines.withColumn("kind", kind).withColumn("_parts", parts)
    checks = [F.size("_parts") < 18]
    for i, _ in enumerate(DOUBLE_FIELDS):
        checks.append(~F.coalesce(F.get("_parts", 4 + i).rlike(DECIMAL), F.lit(False)))
    for i, _ in enumerate(INT_FIELDS):
        checks.append(~F.coalesce(F.get("_parts", 11 + i).rlike(INTEGER), F.lit(False)))
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    return out.withColumn("bad", (F.col("kind") == "data") & bad)


def typed_fields(parts: Column) -> list[Column]:
    """The 19 typed columns from the split line."""
    cols = [F.get(parts, i).alias(name) for i, name in enumerate(STRING_FIELDS)]
    cols += [F.get(parts, 4 + i).try_cast("double").alias(name) for i, name in enumerate(DOUBLE_FIELDS)]
    cols += [F.get(parts, 11 + i).try_cast("int").alias(name) for i, name in enumerate(INT_FIELDS)]
    desc = F.coalesce(F.trim(F.regexp_replace(F.get(parts, 18), r"\s+", " ")), F.lit(""))
    cols.append(desc.alias("target_description"))
    return cols


def file_report(classified: DataFrame, suffix: str = ".tbl") -> DataFrame:
    """Per file: data, bad and comment lines, and status loaded, empty, broken or ignored."""
    per_file = classified.groupBy("file_name").agg(
        F.count_if(F.col("kind") == "data").alias("data_lines"),
        F.count_if(F.col("bad")).alias("bad_lines"),
        F.count_if(F.col("kind") == "comment").alias("comment_lines"))
    status = (F.when(~F.col("file_name").endswith(suffix), F.lit("ignored"))
               .when(F.col("data_lines") == 0, F.lit("empty"))
               .when(F.col("bad_lines") > 0, F.lit("broken"))
               .otherwise(F.lit("loaded")))
    return per_file.withColumn("status", status)


def parse_hit_lines(lines: DataFrame, suffix: str = ".tbl",
                    deduplicate: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed hits of the unbroken ``suffix`` files, and the per-file report.

    ``lines`` has ``file_name``, ``line_no`` and ``line``; with ``deduplicate``,
    repeated deliveries of the same (file, line number) are read once. Lines read
    from files are unique already, and skipping that step saves a shuffle of all text.
    """
    if deduplicate:
        lines = lines.dropDuplicates(["file_name", "line_no"])
    classified = classify_lines(lines)
    report = file_report(classified, suffix)
    loaded = report.filter(F.col("status") == "loaded").select("file_name")
    hits = (classified.filter(F.col("kind") == "data")
                      .join(loaded, "file_name", "left_semi")
                      .select("file_name", "line_no", *typed_fields(F.col("_parts"))))
    return hits, report


def load_hit_folder(spark: SparkSession, path: str, suffix: str = "tbl") -> tuple[DataFrame, DataFrame]:
    """Read every ``*.{suffix}`` file under ``path``; raises when none matches."""
    lines = read_text_lines(spark, path, glob=f"*.{suffix}")
    if lines.select("file_name").limit(1).count() == 0:
        raise FileNotFoundError(f"no *.{suffix} file under {path}")
    return parse_hit_lines(lines, "." + suffix, deduplicate=False)
