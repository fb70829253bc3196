"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the longest one seen before plus one character. Texts
that would compress well together share many phrases. The fingerprint is the
minimum-hash signature of the phrase set, so the share of equal places in two
fingerprints estimates how alike the phrase sets are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.near_duplicates import signatures
from genehood.llm.storage import in_arrow, range_bounds, row_key, shuffle_width
from genehood.llm.text_arrays import prefix_sums, range_hashes, slices

PLACES = 64
_AT_ONCE = 1 << 19


def whole_phrases(text: str, known: set[str]) -> list[int]:
    """Where the phrases of ``text`` end, given those ``known``, which it adds to.

    Characters after the last end begin a phrase that the text leaves open.
    """
    ends, phrase, add = [], "", known.add
    for at, letter in enumerate(text, 1):
        phrase += letter
        if phrase not in known:
            add(phrase)
            ends.append(at)
            phrase = ""
    return ends


def phrase_ends(text: str, common: list[int], known: set[str]) -> list[int]:
    """Phrase ends of a text whose ``common`` first phrases are parsed already."""
    start = common[-1] if common else 0
    ends = common + [start + end for end in whole_phrases(text[start:], known)]
    return ends if not text or ends and ends[-1] == len(text) else [*ends, len(text)]


def fingerprints(texts: list[str], ends: list[list[int]]) -> np.ndarray:
    """One row of ``PLACES`` 16-bit numbers per text; rows of empty texts are zero."""
    out = np.zeros((len(texts), PLACES), np.uint16)
    sizes = np.array([len(e) for e in ends], np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        hashes = []
        for i in full:
            end = np.array(ends[i])
            letters = np.frombuffer(texts[i].encode("utf-32-le", "surrogatepass"), "<u4")
            hashes.append(range_hashes(prefix_sums(letters.astype(np.uint64) + np.uint64(1)),
                                       np.concatenate([[0], end[:-1]]), end))
        starts = np.cumsum(sizes[full]) - sizes[full]
        out[full] = (signatures(np.concatenate(hashes), starts, PLACES) >> np.uint64(48)).astype(np.uint16).T
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The share of equal places of fingerprints, row by row."""
    return (one == other).mean(axis=1)


def _compare(ids: list, texts: list[str]) -> pa.RecordBatch:
    """Rows for all texts but the last, each edited with the start of the one after it."""
    n = len(texts) - 1
    edited, ends, edited_ends = [], [], []
    for text, after in zip(texts[:-1], texts[1:]):
        moved = min(len(text) // 3, len(after))
        kept = len(text) - len(text) // 3
        edited.append(text[:kept] + after[:moved])
        known: set[str] = set()
        common = whole_phrases(text[:kept], known)
        edited_ends.append(phrase_ends(edited[-1], common, set(known)))
        ends.append(phrase_ends(text, common, known))
    ends.append(phrase_ends(texts[-1], [], set()))
    own, changed = fingerprints(texts, ends), fingerprints(edited, edited_ends)
    names = [row.astype(">u2").tobytes().hex() for row in own]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[:n], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
         pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(names[:n], pa.string()),
         pa.array([row.astype(">u2").tobytes().hex() for row in changed], pa.string()),
         pa.array(likeness(own[:n], changed)), pa.array(likeness(own[:n], own[1:]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_robustness(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, and how they stand an edit of the last third.

    In descending ``doc_id`` order, the last third of each text is replaced by as many of
    the first characters of the next document (after the last comes the first). Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Null texts are empty; rows without ``doc_id`` come
    last; an only document is followed by itself.

    Ranges of ids are worked on side by side. The first document of each range is also sent
    to the range before it, where it follows the last one.
    """
    spark = docs.sparkSession
    width = shuffle_width(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), row_key())
    bounds = F.lit(range_bounds(docs, "doc_id", width)).cast("array<long>")
    place = F.coalesce(F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id"))), F.lit(0))
    rows = rows.withColumn("id_range", place)
    # one row per range
    heads = sorted(rows.groupBy("id_range").agg(F.max(F.struct("doc_id", "row_key")).alias("head")).collect(), reverse=True)
    before = [heads[i - 1]["id_range"] for i in range(len(heads))]
    guests = spark.createDataFrame([(h["head"]["row_key"], h["id_range"], b) for h, b in zip(heads, before)],
                                   "row_key long, id_range int, _to int")
    sent = rows.join(guests.hint("broadcast"), ["row_key", "id_range"], "left").select(
        "doc_id", "row_key", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("id_range"), F.lit(False).alias("guest")),
            F.when(F.col("_to").isNotNull(), F.struct(F.col("_to").alias("id_range"), F.lit(True).alias("guest")))))).alias("_at"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, ended = [], [], 0, False
        for batch in slices(batches, "text"):
            for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest"))):
                if ended:  # a repeated guest
                    continue
                ids.append(doc_id), texts.append(text)
                size, ended = size + len(text), guest
                if len(texts) > 1 and (guest or size > _AT_ONCE):
                    yield _compare(ids, texts)
                    ids, texts, size = ids[-1:], texts[-1:], len(text)

    return (sent.select("doc_id", "row_key", "text", "_at.*").repartitionById(width, F.col("id_range"))
                .sortWithinPartitions("guest", F.desc("doc_id"), F.desc("row_key")).select("doc_id", "text", "guest")
                .transform(in_arrow, follow, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double"))
