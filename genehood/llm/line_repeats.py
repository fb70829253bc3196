"""Dropping lines that many documents share, such as menus and licences.

Every line is reduced to a key (blanks at its ends and the case of A-Z don't matter) and
hashed. A key found in enough documents is boilerplate: its lines go, except in one
document. What is left is put together again by position.

Only hashes and numbers are shuffled to find the lines. Keys with at least a thousandth of
all such lines, a thousand at most, are broadcast, so that no task gets all their rows.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import row_key, stored

LEAST_CHARS = 20
LEAST_DOCS = 3
BLANKS = " \t\n\x0b\f\r"
MOST_COMMON = 1000
_NO_ID = -(1 << 63)


def line_key(line: Column) -> Column:
    """What equal lines have in common: no blanks at the ends, ``A-Z`` in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    is_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def keyed_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The lines whose keys are long enough: ``row_key``, ``doc``, ``place`` and the key's hash."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc")
    rows = docs.select(row_key(), doc, "text")  # before the lines, so that a text is hashed once
    lines = rows.select("row_key", "doc", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return (lines.select("row_key", "doc", "place", line_key(F.col("line")).alias("key"))
                 .filter(F.length("key") >= least_chars)
                 .select("row_key", "doc", "place", F.xxhash64("key").alias("key")))


def dropped_lines(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """The places of each document row's lines that go: ``row_key`` and ``places``, in order."""
    lines = keyed_lines(docs, least_chars)
    repeated = stored(lines.groupBy("key").agg(
        F.count_distinct("doc").alias("_docs"), F.max("doc").alias("keeper"), F.count(F.lit(1)).alias("n")).filter(
        F.col("_docs") >= least_docs).select("key", "keeper", "n"), "repeated-lines")
    total = repeated.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * MOST_COMMON >= total
    common = repeated.filter(is_common).select("key", F.col("keeper").alias("_known"))
    rare = repeated.filter(~is_common).select("key", "keeper")
    # lines with a common key need no second look, so they are spread over all tasks
    spread = F.when(F.col("_known").isNull(), F.col("key")).otherwise(F.xxhash64("row_key", "place"))
    found = (lines.join(F.broadcast(common), "key", "left").withColumn("key", spread).join(rare, "key", "left")
                  .filter(F.col("doc") != F.coalesce("_known", "keeper")))
    return found.groupBy("row_key").agg(F.array_sort(F.collect_set("place")).alias("places"))


def split_documents(docs: DataFrame, least_chars: int, least_docs: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, all lines of its text as ``lines`` and the places of
    those that go as ``gone``."""
    gone = dropped_lines(docs, least_chars, least_docs)
    rows = docs.select(F.struct("*").alias("row"), F.split("text", "\n").alias("lines"), row_key())
    return rows.join(gone, "row_key", "left").select(
        "row", "lines", F.coalesce("places", F.array().cast("array<int>")).alias("gone"))


def kept_text() -> Column:
    """The lines whose places don't go, joined again; null for a null text."""
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.array_join(F.transform(places, lambda place: F.get("lines", place)), "\n")
    return F.when(F.col("lines").isNotNull(), kept)


def kept_line_digests(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """What is left of each document without shared lines.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. A key of ``least_chars``
    characters in ``least_docs`` documents loses its lines, except in the document with the
    largest id. Rows with the same id are one document, and so are all rows without id; it
    has the smallest. Returns a row for each row: ``doc_id``, ``n_lines``, ``n_dropped`` and
    ``kept_sha256``. A null or empty text is one empty line.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return split_documents(texts, least_chars, least_docs).select(
        "row.doc_id", F.size("lines").cast("long").alias("n_lines"), F.size("gone").cast("long").alias("n_dropped"),
        F.sha2(kept_text(), 256).alias("kept_sha256"))


def without_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``docs`` without the lines that :func:`kept_line_digests` drops; other columns are kept,
    and so are null texts."""
    own = [(kept_text() if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns]
    return split_documents(docs, least_chars, least_docs).select(*own)
