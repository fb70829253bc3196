"""Corpus jobs over a folder of tables: each takes a session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genehood.llm import (decontamination, fingerprints, line_repeats, near_duplicates, packing, sharding, suffix_repeats,
                          token_files, toxicity, word_repeats)
from genehood.llm.storage import scratch_path
from genehood.llm.tokens import tokenizer_json
from genehood.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table."""
    return read_table(spark, tables_dir, "documents")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_json("byte_bpe_50k.json"), 1024)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the corpus as token files and returns the index read back from them."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(documents(spark, tables_dir), path, tokenizer_json("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, cut along a curve through language, source and length."""
    dimensions = {"lang": F.col("lang"), "source": F.col("source"), "length": F.col("n_chars")}
    placed = sharding.assign_shards(documents(spark, tables_dir), dimensions, 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents without passages of 35 words that occur more than once."""
    return word_repeats.kept_word_digests(documents(spark, tables_dir), 35)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents inside passages of 10 words that a benchmark item holds too, and
    how many more items come close, with a word added or taken out."""
    return decontamination.benchmark_hits(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), 10, 1)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word runs are at least 80% alike."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, tables_dir), 4, 80)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def phrase_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and their likeness after an edit of a third of the text."""
    return fingerprints.fingerprint_robustness(documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return toxicity.toxicity_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))


def texts_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents without strings of 200 bytes that occur more than once."""
    return suffix_repeats.kept_byte_digests(documents(spark, tables_dir), 200)


def texts_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents without lines that at least three of them hold."""
    return line_repeats.kept_line_digests(documents(spark, tables_dir), 20, 3)
