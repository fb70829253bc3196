"""Removing long passages that occur more than once, through a compacted De Bruijn graph.

Every run of ``width`` consecutive words is an edge of the graph. An edge is repeated if
its words also start anywhere else in the corpus, and words under repeated edges go.

The graph is never spelled out edge by edge. Each text is cut into paths: neighbouring
edges that share the word k-mer with the smallest hash (their seed). A path seen more
than once is one node of the compacted graph, and all its edges are repeated. A path
whose seed is nowhere else has no repeated edge. Only where copies part, at branches of
the graph, are paths resolved to single edges, one occurrence of each different path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import KEY, in_arrow, keyed, row_key, stored
from genehood.llm.text_arrays import (Words, prefix_sums, range_hashes, ranges, slices, sliding_argmin,
                                      window_hashes)

WIDTH = 35
SEED = 10
SPANS = "__spans"


def edge_starts(first: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` units start an edge that ends in the same text."""
    lengths = np.diff(first)
    change = np.zeros(n + 1, np.int32)
    long = lengths >= width
    np.add.at(change, first[:-1][long], 1)
    np.add.at(change, first[1:][long] - width + 1, -1)
    return np.cumsum(change[:n]) > 0


def paths(hashes: np.ndarray, first: np.ndarray, width: int, seed: int) -> dict[str, np.ndarray]:
    """The paths of many texts, given the hashes of their units (words or bytes).

    ``text`` and ``start`` say where a path begins, ``edges`` how many edges it has;
    ``seed`` and ``path`` are hashes of its seed and of all its units.
    """
    if len(hashes) < width:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(["text", "start", "edges", "seed", "path"], none)
    sums = prefix_sums(hashes)
    seeds = window_hashes(sums, seed)
    smallest = sliding_argmin(seeds, width - seed + 1)
    starts = edge_starts(first, width, len(smallest))
    other = np.ones(len(smallest) + 1, bool)
    other[1:-1] = smallest[1:] != smallest[:-1]
    apart = ~np.concatenate([[False], starts, [False]])
    begin = np.flatnonzero(starts & (other[:-1] | apart[:-2]))
    end = np.flatnonzero(starts & (other[1:] | apart[2:])) + 1
    text = np.searchsorted(first, begin, side="right") - 1
    return {"text": text, "start": begin - first[text], "edges": end - begin,
            "seed": seeds[smallest[begin]].view(np.int64),
            "path": range_hashes(sums, begin, end + width - 1).view(np.int64)}


def word_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's begin (and the end)."""
    words = Words(texts)
    return words.hash, words.first


def corpus_paths(docs: DataFrame, width: int, seed: int, units: Callable = word_units) -> DataFrame:
    """The paths of all documents: ``seed``, ``path``, ``row_key``, ``start``, ``edges``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = paths(*units(batch.column("text")), width, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["seed"]), pa.array(found["path"]), batch.column("row_key").take(pa.array(found["text"])),
                 pa.array(found["start"], pa.int32()), pa.array(found["edges"], pa.int32())],
                ["seed", "path", "row_key", "start", "edges"])

    return docs.select(row_key(), "text").transform(
        in_arrow, find, "seed long, path long, row_key long, start int, edges int")


def compacted_paths(everywhere: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All paths whose seed is found elsewhere too, with the number of their ``copies``; and
    one occurrence of each different path."""
    # stored first, so that the joins below can split a seed or an edge with very many rows
    shared = stored(everywhere.groupBy("seed").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("seed"),
                    "seeds")
    near = stored(everywhere.join(shared, "seed", "left_semi"), "paths")
    # any occurrence can stand for its path: the smallest row key, then its first place there
    known = near.groupBy("path", "edges").agg(F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"))
    marked = stored(near.join(known.select("path", "copies", F.col("row_key").alias("_one")), "path"), "compacted")
    one_of_each = (marked.filter(F.col("row_key") == F.col("_one")).groupBy("seed", "path", "row_key", "edges")
                         .agg(F.min("start").alias("start"), F.first("copies").alias("copies")))
    return marked, one_of_each


def single_edges(docs: DataFrame, one_of_each: DataFrame, width: int) -> DataFrame:
    """The edges of some paths (``row_key``, ``start``, ``edges``, ``copies``): ``edge`` (the
    hash of its words), ``row_key``, ``start`` and the path's ``copies``."""
    wanted = one_of_each.groupBy("row_key").agg(F.collect_list(F.struct("start", "edges", "copies")).alias("wanted"))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            edges = window_hashes(prefix_sums(words.hash), width).view(np.int64)
            lists = batch.column("wanted")
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start, n, copies = (c.to_numpy() for c in lists.flatten().flatten())
            at = ranges(words.first[row] + start, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(edges[at]), batch.column("row_key").take(pa.array(np.repeat(row, n))),
                 pa.array(at - np.repeat(words.first[row], n), pa.int32()), pa.array(np.repeat(copies, n))],
                ["edge", "row_key", "start", "copies"])

    return docs.select(row_key(), "text").join(wanted, "row_key").transform(
        in_arrow, spell, "edge long, row_key long, start int, copies long")


def repeated_spans(docs: DataFrame, width: int = WIDTH, seed: int = SEED) -> DataFrame:
    """The words of each document row that repeated edges cover.

    Returns ``row_key`` and ``spans``, an array of ``start`` and ``end`` in words; spans may
    overlap. Rows without any are missing.
    """
    marked, one_of_each = compacted_paths(corpus_paths(docs, width, seed))
    edges = stored(single_edges(docs, one_of_each, width), "edges")
    place = F.xxhash64("row_key", "start")
    repeated = stored(edges.groupBy("edge").agg(
        F.max("copies").alias("_copies"), F.min(place).alias("_a"), F.max(place).alias("_b")).filter(
        (F.col("_copies") > 1) | (F.col("_a") != F.col("_b"))).select("edge"), "repeated")
    branching = edges.filter("copies = 1").join(repeated, "edge", "left_semi")
    spans = (marked.filter("copies > 1").select("row_key", "start", (F.col("start") + F.col("edges") + width - 1).alias("end"))
                   .unionByName(branching.select("row_key", "start", (F.col("start") + width).alias("end"))))
    return spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def covered(words: Words, lists: pa.ListArray) -> np.ndarray:
    """Which words lie in their text's spans."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    change = np.zeros(len(words.start) + 1, np.int32)
    if sizes.any():
        start, end = (c.to_numpy() for c in lists.flatten().flatten())
        base = np.repeat(words.first[:-1], sizes)
        np.add.at(change, base + start, 1)
        np.add.at(change, base + end, -1)
    return np.cumsum(change[:-1]) > 0


def kept_word_digests(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of each document without repeated passages.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. Returns one row for each:
    ``doc_id``, ``n_words``, ``n_removed``, and ``kept_sha256`` over the kept words joined
    by single spaces. Null and blank texts have no words. A repeated row is a copy.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            kept = ~covered(words, batch.column("spans"))
            start, size = words.start[kept], words.end[kept] - words.start[kept] + 1
            bytes_ = np.append(words.data, np.uint8(0x20))[ranges(start, size)]
            bytes_[np.cumsum(size) - 1] = 0x20
            before = np.concatenate([[0], np.cumsum(kept)])[words.first]
            ends = np.concatenate([[0], np.cumsum(size)])[before]
            body = bytes_.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.array(words.counts() - np.diff(before)),
                 pa.array([hashlib.sha256(body[a:max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])])],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return docs.select("doc_id", row_key(), "text").join(repeated_spans(docs, width), "row_key", "left").transform(
        in_arrow, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``.

    A passage goes with the blanks after it; all other text stays as it is, so a text
    without repeats is unchanged. Other columns are kept.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            gone = covered(words, batch.column(SPANS))
            after = np.append(words.start[1:], len(words.data))
            last = words.first[1:][words.counts() > 0] - 1  # of each text
            after[last] = words.at[1:][words.counts() > 0]
            kept = np.ones(len(words.data), bool)
            kept[ranges(words.start[gone], (after - words.start)[gone])] = False
            ends = np.concatenate([[0], np.cumsum(kept)])[words.at]
            body = words.data[kept].tobytes()
            texts = pa.array([body[a:b].decode() for a, b in zip(ends[:-1], ends[1:])], pa.string())
            texts = pa.compute.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), texts)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", texts).select(docs_columns)

    docs_columns = docs.columns
    spans = repeated_spans(docs, width).toDF(KEY, SPANS)
    return keyed(docs).join(spans, KEY, "left").transform(in_arrow, cut, docs.schema)
