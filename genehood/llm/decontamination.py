"""Finding benchmark passages in a corpus with a positional inverted index.

The index holds, for segments of the corpus, the sorted terms of the segment and for each
term the ascending positions where it stands. A passage is looked up from its rarest
term in a segment: the term's positions, less its offset in the passage, are where the
passage may start. The lists of the other terms, rarest first, must then hold the
positions that follow from each start, exactly or within ``slack`` words.

The index is built and stored once by tasks over the documents and can be searched many
times. Benchmark items are a query set: they are sent to the tasks in blocks of bounded size,
and what one block finds is stored before the next one is read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import KEY, in_arrow, keyed, row_key, scratch_path, stored
from genehood.llm.text_arrays import ALPHANUMERIC, LOWER_CASE, Words, ranges, slices

SEGMENT_BYTES = 1 << 20
QUERY_BLOCK_CHARS = 4 << 20
FOUND = "row_key long, start long, end long, item_id string, exact boolean"


def positional_index(docs: DataFrame) -> DataFrame:
    """One row per segment of ``docs`` (``doc_id``, ``text``).

    ``row_keys``, ``doc_ids`` and ``first`` say which positions are whose. ``terms`` are the
    sorted 64-bit hashes of the lower-case words, ``ends`` where each term's list ends in
    ``positions`` (all little-endian). A null text has no words.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SEGMENT_BYTES):
            words = Words(batch.column("text"), ALPHANUMERIC, LOWER_CASE)
            positions = np.argsort(words.hash, kind="stable").astype("<u4")
            terms, counts = np.unique(words.hash[positions], return_counts=True)
            rows = [batch.column("row_key").to_pylist()], [batch.column("doc_id").to_pylist()], [words.first]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.list_(pa.int64())) for x in rows), pa.array([terms.astype("<u8").tobytes()]),
                 pa.array([np.cumsum(counts).astype("<u4").tobytes()]), pa.array([positions.tobytes()])],
                ["row_keys", "doc_ids", "first", "terms", "ends", "positions"])

    return docs.select(row_key(), F.col("doc_id").cast("long"), "text").transform(
        in_arrow, build, "row_keys array<long>, doc_ids array<long>, first array<long>, "
               "terms binary, ends binary, positions binary")


@dataclass
class Passages:
    """Passages of one length: their words' hashes, a row each, and whose they are."""

    terms: np.ndarray
    item: np.ndarray


def passages(texts: list[str], width: int) -> list[Passages]:
    """All runs of ``width`` words of each text; a shorter text is one passage."""
    words = Words(pa.array(texts, pa.string()), ALPHANUMERIC, LOWER_CASE)
    by_length: dict[int, list[tuple[int, int]]] = {}
    for item, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        length = min(width, b - a)
        if length:
            by_length.setdefault(length, []).extend((item, start) for start in range(a, b - length + 1))
    out = []
    for length, found in by_length.items():
        item, start = np.array(found).T
        out.append(Passages(words.hash[start[:, None] + np.arange(length)], item))
    return out


def find_passages(wanted: Passages, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray,
                  slack: int = 0, first: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where passages may start in a segment, and which: by intersecting position lists.

    With ``slack``, every other word may stand that many places from where it should, seen
    from the rarest one, but not in another text (``first`` says where texts begin and end).
    """
    first = np.array([0, len(positions)]) if first is None else first
    none = np.zeros(0, np.int64)
    if not len(terms):
        return none, none
    term = np.minimum(np.searchsorted(terms, wanted.terms), len(terms) - 1)
    whole = np.flatnonzero((terms[term] == wanted.terms).all(axis=1))
    term, begins = term[whole], np.concatenate([[0], ends[:-1]]).astype(np.int64)
    counts = ends.astype(np.int64)[term] - begins[term]
    order = np.argsort(counts, axis=1, kind="stable")
    # one ascending list for all terms, so that a single search intersects many lists
    shift = np.int64(32)
    listed = (np.repeat(np.arange(len(terms)), ends - begins) << shift) + positions
    row = np.arange(len(whole))
    rarest = term[row, order[:, 0]]
    size = ends.astype(np.int64)[rarest] - begins[rarest]
    start = positions[ranges(begins[rarest], size)].astype(np.int64) - np.repeat(order[:, 0], size)
    row = np.repeat(row, size)
    text = np.clip(np.searchsorted(first, start, side="right") - 1, 0, len(first) - 2)
    begin, end = first[text], first[text + 1]
    for k in range(1, wanted.terms.shape[1]):
        offset = order[row, k]
        key = term[row, offset] << shift
        at = np.searchsorted(listed, key + np.maximum(start + offset - slack, begin))
        high = key + np.minimum(start + offset + slack, end - 1)
        found = (at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] <= high)
        start, row, begin, end = start[found], row[found], begin[found], end[found]
    return start, whole[row]


def search(index: DataFrame, items: list[tuple[str, str]], width: int, slack: int = 0) -> DataFrame:
    """Occurrences of the items' passages: ``row_key``, ``start`` and ``end`` in words, ``item_id``
    and whether they are ``exact``. With ``slack``, exact ones come a second time as near ones."""
    names = np.array([name for name, _ in items], object)
    wanted = passages([text for _, text in items], width)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_pylist():
                first, keys = np.array(segment["first"]), np.array(segment["row_keys"], np.int64)
                lists = (np.frombuffer(segment["terms"], "<u8"), np.frombuffer(segment["ends"], "<u4"),
                         np.frombuffer(segment["positions"], "<u4"))
                for some, near in product(wanted, sorted({0, slack})):
                    start, which = find_passages(some, *lists, near, first)
                    width_here = some.terms.shape[1]
                    text = np.searchsorted(first, start, side="right") - 1
                    inside = (start >= 0) & (start + width_here <= first[np.clip(text + 1, 0, len(first) - 1)])
                    start, which, text = start[inside], which[inside], text[inside]
                    start = start - first[text]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[text]), pa.array(start), pa.array(start + width_here),
                         pa.array(names[some.item[which]], pa.string()), pa.array(np.full(len(start), near == 0))],
                        ["row_key", "start", "end", "item_id", "exact"])

    return index.select("row_keys", "first", "terms", "ends", "positions").transform(
        in_arrow, look_up, FOUND)


def query_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items (``item_id``, ``text``) in blocks of bounded length, at least one; those without text are left out."""
    block, size, sent = [], 0, False
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").filter(
            "text is not null and item_id is not null").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= QUERY_BLOCK_CHARS:
            yield block
            block, size, sent = [], 0, True
    if block or not sent:
        yield block


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """For each document, its words inside passages of ``width`` words of benchmark items.

    ``docs``: ``doc_id`` and ``text``; ``benchmark``: ``item_id`` and ``text``; other columns
    are ignored. An item with fewer words is one passage. Returns ``row_key``, ``doc_id``,
    ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the sorted ids, joined by
    commas) and ``contaminated``, all from exact matches, and ``n_near``: further items with a
    passage whose words stand up to ``slack`` words from their places. Repeated rows each get
    a row; null texts have no words.
    """
    index = stored(positional_index(docs), "index")
    path = scratch_path(docs.sparkSession, "passages")
    for block in query_blocks(benchmark):
        search(index, block, width, slack).write.mode("append").parquet(path)
    found = docs.sparkSession.read.schema(FOUND).parquet(path)
    total = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["upto"]))).alias("n"),
                              F.greatest(a["upto"], s["end"]).alias("upto")), lambda a: a["n"])
    exact = F.col("exact")
    hits = found.groupBy("row_key").agg(F.collect_set(F.when(exact, F.struct("start", "end"))).alias("spans"),
                                        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
                                        F.count_distinct("item_id").alias("n_all")).select(
        "row_key", total.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        (F.col("n_all") - F.size("items")).alias("n_near"),
        F.array_join("items", ",").alias("items"))
    n_words = F.transform(F.sequence(F.lit(0), F.size("row_keys") - 1),
                          lambda i: F.get("first", i + 1) - F.get("first", i))
    rows = index.select(F.inline(F.arrays_zip("row_keys", "doc_ids", n_words.alias("n_words")))).toDF(
        "row_key", "doc_id", "n_words")
    return rows.join(hits, "row_key", "left").select(
        "row_key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """``docs``, whatever its other columns, without the rows that hold a benchmark passage,
    exactly or with words up to ``slack`` words from their places."""
    found = benchmark_hits(docs, benchmark, width, slack).filter("contaminated or n_near > 0").select(F.col("row_key").alias(KEY))
    return keyed(docs).join(found, KEY, "left_anti").select(*docs.columns)
