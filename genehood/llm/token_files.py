"""Token ids in files that give any single token without decoding its neighbours.

Each document's ids are stored as directly addressable codes. An id is split into
8-bit chunks, lowest first. Level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that have one, and so on. A bitmap beside each level says which ids
go on, and a rank directory counts the set bits before every 64th bit, so the place of
an id's next chunk is one directory entry and one popcount away.

Codes of a document, little-endian: the number of levels (uint32), then for each level
its length (uint32), the chunks (uint8), the bitmap (uint64 words) and the rank
directory (uint32 per word).

The files are Parquet, one row per document, in ascending ``doc_id`` order: the ranges
of ids are numbered, a range is one file, and rows are sorted within it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow, range_bounds, shuffle_width
from genehood.llm.text_arrays import slices
from genehood.llm.tokens import SLICE_BYTES, Encoder

END_ID = 2


def encode_ids(ids: np.ndarray) -> bytes:
    """The codes of one document's ids."""
    out, rest = [], ids.astype(np.uint32)
    while len(rest) or not out:
        more = rest > 0xFF
        words = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
        bits = np.packbits(more, bitorder="little")
        words[:len(bits)] = bits
        ones = np.bitwise_count(words.view(np.uint64)).astype(np.uint32)
        ranks = np.cumsum(ones, dtype=np.uint32) - ones
        out.append(np.uint32(len(rest)).tobytes() + (rest & 0xFF).astype(np.uint8).tobytes()
                   + words.tobytes() + ranks.tobytes())
        rest = rest[more] >> 8
    return np.uint32(len(out)).tobytes() + b"".join(out)


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap words and rank directory of each level."""
    at = 4
    for _ in range(int.from_bytes(codes[:4], "little")):
        n = int.from_bytes(codes[at:at + 4], "little")
        words = -(-n // 64)
        chunks = np.frombuffer(codes, np.uint8, n, at + 4)
        bitmap = np.frombuffer(codes, "<u8", words, at + 4 + n)
        ranks = np.frombuffer(codes, "<u4", words, at + 4 + n + 8 * words)
        at += 4 + n + 12 * words
        yield chunks, bitmap, ranks


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of one document."""
    ids, going = np.zeros(0, np.uint32), None
    for level, (chunks, bitmap, _) in enumerate(_levels(codes)):
        if going is None:
            ids = chunks.astype(np.uint32)
            going = np.arange(len(ids))
        else:
            ids[going] |= chunks.astype(np.uint32) << np.uint32(8 * level)
        more = np.unpackbits(bitmap.view(np.uint8), count=len(chunks), bitorder="little")
        going = going[more.astype(bool)]
    return ids


def token_at(codes: bytes, place: int) -> int:
    """The id at one place of a document, read through the bitmaps and rank directories."""
    found = 0
    for level, (chunks, bitmap, ranks) in enumerate(_levels(codes)):
        found |= int(chunks[place]) << (8 * level)
        word, bit = divmod(place, 64)
        bits = int(bitmap[word])
        if not bits >> bit & 1:
            break
        place = int(ranks[word]) + (bits & ((1 << bit) - 1)).bit_count()
    return found


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the token files.

    A null text is an empty one; each document ends with ``END_ID``. Rows without
    ``doc_id`` come first, repeated rows are all written. An empty table gives files
    without rows. Texts are encoded before the shuffle, which then moves their codes.
    """
    width = shuffle_width(docs.sparkSession)
    bounds = np.array(range_bounds(docs, "doc_id", width), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = encoder(batch.column("text"))
            names = batch.column("doc_id")
            ranges = np.searchsorted(bounds, names.fill_null(np.iinfo(np.int64).min).to_numpy(), side="left")
            codes = [encode_ids(np.append(ids[a:b], np.uint32(END_ID))) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges, pa.int32()), names, pa.array(np.diff(at) + 1), pa.array(codes, pa.binary())],
                ["id_range", "doc_id", "n_tokens", "codes"])

    coded = docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_arrow, encode, "id_range int, doc_id long, n_tokens long, codes binary")
    (coded.repartitionById(width, F.col("id_range"))
          .sortWithinPartitions("doc_id", "n_tokens", "codes")
          .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of token files: ``doc_id``, ``start`` (the ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` over its decoded ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [decode_ids(codes) for codes in batch.column("codes").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id_range"), batch.column("doc_id"), pa.array([len(x) for x in ids], pa.int64()),
                 pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())],
                ["id_range", "doc_id", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(path)
    read = files.select("id_range", "doc_id", "codes").transform(
        in_arrow, check, "id_range int, doc_id long, n_tokens long, ids_crc32 long")
    # the lengths stored beside the codes give the starts of whole ranges
    earlier = W.orderBy("id_range").rowsBetween(W.unboundedPreceding, -1)
    ranges = files.groupBy("id_range").agg(F.sum("n_tokens").alias("_n")).select(
        "id_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = W.partitionBy("id_range").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(
        W.unboundedPreceding, -1)
    return (read.withColumn("_within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
                .join(ranges, "id_range")
                .select("doc_id", (F.col("_before") + F.col("_within")).alias("start"), "n_tokens", "ids_crc32"))
