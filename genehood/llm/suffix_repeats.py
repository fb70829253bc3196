"""Removing long byte strings that occur more than once, with suffix arrays.

Strings of ``width`` bytes that are equal hold the same seed, the k-mer with the smallest
hash. Texts are cut into passages around their seeds; passages found more than once are
settled at once, and those whose seed is nowhere else hold nothing repeated. The rest is
dealt out by seed, so that all strings that could be equal meet in one task, which
builds suffix arrays over blocks of passages by the difference-cover method: sort the
triples at two of every three positions, recurse on their names until all differ, then
merge in the remaining suffixes. Equal strings are neighbours in the array, so comparing
adjacent prefixes finds them.

A line that many texts hold in different surroundings gives one seed very many passages.
These are cut into pieces, and the piece's core, nearly as long as the strings that share
it, takes the seed's place; most pieces are then alone. Where copies are so many that even
a core is crowded, its pieces are dealt out to several blocks. Each block then also names
its different strings by hash, and those named by more than one are repeated too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow, row_key, stored
from genehood.llm.text_arrays import mix, prefix_sums, range_hashes, ranges, slices, text_bytes, window_hashes
from genehood.llm.word_repeats import compacted_paths, corpus_paths

WIDTH = 200
SEED = 64
CROWD = 1000  # passages with the same seed that share a block
STEP = 17  # places of the seed that share a piece, where a seed is crowded
_BLOCK = 1 << 16  # bytes; small enough for a processor's cache


def _names(key: np.ndarray) -> np.ndarray:
    """Ranks of some numbers from 1, equal for equal numbers."""
    order = np.argsort(key)
    ordered = key[order]
    names = np.empty(len(key), np.int64)
    names[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])[:len(key)])
    return names


def _packed(span: int, *columns: np.ndarray) -> np.ndarray:
    """One number for each row of columns of numbers under ``span``, in the order of the rows."""
    key, size = columns[0], span
    for column in columns[1:]:
        if size * span >= 1 << 63:
            key, size = _names(key), len(key) + 1
        key, size = key * span + column, size * span
    return key


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of the suffixes of ``text`` (numbers from 1 to 2**31) in ascending order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    span = max(n + 3, int(padded.max()) + 1)
    # with n at 1 modulo 3, an empty suffix keeps the two samples apart
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    names = _names(_packed(span, padded[sample], padded[sample + 1], padded[sample + 2]))
    if names.max() < len(sample):
        order = suffix_array(names)
    else:
        order = np.empty(len(sample), np.int64)
        order[names - 1] = np.arange(len(sample))
    sample = sample[order]
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]
    zero = np.arange(0, n, 3)
    by_one = _packed(span, padded[zero], rank[zero + 1])
    order = np.argsort(by_one)
    zero, by_one = zero[order], by_one[order]
    # a suffix of the rest meets each kind of sample at a place where both ranks are known
    one, two = sample[sample % 3 == 1], sample[sample % 3 == 2]
    before = np.searchsorted(_packed(span, padded[one], rank[one + 1]), by_one)
    both = np.concatenate([two, zero])
    by_two = _packed(span, padded[both], padded[both + 1], rank[both + 2])
    before += np.searchsorted(by_two[:len(two)], by_two[len(two):])
    out = np.empty(n, np.int64)
    at = before + np.arange(len(zero))
    rest = np.ones(n, bool)
    rest[at] = False
    out[at], out[rest] = zero, sample
    return out


def repeated_starts(data: np.ndarray, at: np.ndarray, copies: np.ndarray, width: int) -> np.ndarray:
    """Where in some passages strings start that are found elsewhere too.

    Passages lie in ``data`` from ``at[i]``; one with several ``copies`` repeats anything.
    """
    order = suffix_array(data.astype(np.int64) + 1)
    passage = np.repeat(np.arange(len(copies)), np.diff(at))
    whole = np.arange(len(data)) + width <= at[passage + 1]
    order = order[whole[order]]
    prefix = window_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), width)[order]
    same = np.concatenate([[False], prefix[1:] == prefix[:-1], [False]])
    run = np.cumsum(~same[:-1]) - 1
    found = same[:-1] | same[1:] | (np.bincount(run, copies[passage[order]] > 1)[run] > 0 if len(run) else False)
    return np.sort(order[found])


def byte_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as numbers, and where each text begins (and the end)."""
    data, at = text_bytes(texts)
    return data.astype(np.uint64) + np.uint64(1), at


def narrowed(sums: np.ndarray, seed: np.ndarray, start: np.ndarray, edges: np.ndarray, width: int,
             seed_width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paths cut into pieces whose strings hold their seed at about the same place.

    All strings of a piece share a core of nearly their whole length. Equal strings are in
    pieces with equal cores, so the hash of the core replaces the seed. Returns the number of
    the path, the core's hash, start and edges of each piece.
    """
    places = width - seed_width + 1
    inside = start[:, None] + np.arange(places)
    found = range_hashes(sums, inside, inside + seed_width).view(np.int64) == seed[:, None]
    at = start + found.argmax(axis=1)
    highest, lowest = at - start, at - start - edges + 1  # where the first and last string have the seed
    n = highest // STEP - lowest // STEP + 1
    path = np.repeat(np.arange(len(start)), n)
    step = ranges(lowest // STEP, n)
    first = at[path] - np.minimum(highest[path], step * STEP + STEP - 1)
    last = at[path] - np.maximum(lowest[path], step * STEP)
    core = at[path] - step * STEP
    key = mix(range_hashes(sums, core, core + width - STEP + 1) + step.astype(np.uint64)).view(np.int64)
    return path, key, first, last - first + 1


def passages(docs: DataFrame, different: DataFrame, width: int, seed_width: int, crowd: int) -> DataFrame:
    """The bytes of the paths that may hold a repeated string and no whole copy: ``key``,
    ``row_key``, ``start``, ``copies``, ``body``.

    Strings that are equal lie under the same key: their seed, or where more than ``crowd``
    paths have it, the core of a piece.
    """
    # a seed with one path, or with copied paths only, leaves nothing to find; stored, so
    # that the join can split a seed with very many paths
    branches = stored(different.groupBy("seed").agg(F.count(F.lit(1)).alias("_n"), F.min("copies").alias("_least")).filter(
        "_n > 1 and _least = 1").select("seed", (F.col("_n") > crowd).alias("crowded")), "branches")
    lists = different.join(branches, "seed").groupBy("row_key").agg(
        F.collect_list(F.struct("seed", "start", "edges", "copies", "crowded")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            sizes = batch.column("wanted").value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            key, start, edges, copies, crowded = (
                c.to_numpy(zero_copy_only=False) for c in batch.column("wanted").flatten().flatten())
            start = start + at[row]
            if crowded.any():
                many = np.flatnonzero(crowded)
                sums = prefix_sums(data.astype(np.uint64) + np.uint64(1))
                path, *pieces = narrowed(sums, key[many], start[many], edges[many], width, seed_width)
                which = np.concatenate([np.flatnonzero(~crowded), many[path]])
                key, start, edges = (np.concatenate([a[~crowded], b]) for a, b in zip((key, start, edges), pieces))
                row, copies = row[which], copies[which]
            size = edges + width - 1
            own = data[ranges(start, size)]
            ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
            body = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(own)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), batch.column("row_key").take(pa.array(row)), pa.array(start - at[row], pa.int32()),
                 pa.array(copies), body], ["key", "row_key", "start", "copies", "body"])

    return docs.select(row_key(), "text").join(lists, "row_key").transform(
        in_arrow, cut, "key long, row_key long, start int, copies long, body binary")


def dealt(found: DataFrame, crowd: int) -> DataFrame:
    """Passages dealt out to ``block`` by their keys; ``split`` says that other blocks have the
    same key. Those alone with their key are left out."""
    found = stored(found, "passages")
    keys = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("_n"), F.min("copies").alias("_least")).filter(
        "_n > 1 and _least = 1").select("key", F.ceil(F.col("_n") / crowd).alias("_blocks")), "keys")
    own = F.xxhash64("key", F.pmod(F.xxhash64("row_key", "start"), "_blocks"))
    return found.join(keys, "key").select(
        own.alias("block"), "row_key", "start", "copies", (F.col("_blocks") > 1).alias("split"), "body")


def branching_spans(found: DataFrame, width: int) -> DataFrame:
    """Repeated spans (``row_key``, ``start``, ``end``) of passages that have no whole copy."""

    names = ["row_key", "start", "end", "string"]

    def spans(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        data, at = text_bytes(rows.column("body"))
        copies = rows.column("copies").to_numpy()
        start = repeated_starts(data, at, copies, width)
        split = np.flatnonzero(rows.column("split").to_numpy())
        if len(split):
            yield from strings(rows, data, at, split, start)
        row = np.searchsorted(at, start, side="right") - 1
        start, row = start[copies[row] == 1], row[copies[row] == 1]
        new = np.ones(len(start) + 1, bool)  # neighbours in a passage are one span
        new[1:-1] = (start[1:] != start[:-1] + 1) | (row[1:] != row[:-1])
        first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
        base = rows.column("start").to_numpy()[row[first]] - at[row[first]]
        yield pa.RecordBatch.from_arrays(
            [rows.column("row_key").combine_chunks().take(pa.array(row[first])), pa.array(start[first] + base, pa.int32()),
             pa.array(start[last] + base + width, pa.int32()), pa.nulls(len(first), pa.int64())], names)

    def strings(rows: pa.Table, data: np.ndarray, at: np.ndarray, split: np.ndarray,
                repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The different strings of split seeds; those repeated in the block need no place."""
        n = np.diff(at)[split] - width + 1
        begin, row = ranges(at[split], n), np.repeat(split, n)
        string = window_hashes(prefix_sums(data.astype(np.uint64) + np.uint64(1)), width)[begin].view(np.int64)
        settled = np.isin(begin, repeated)
        known = np.unique(string[settled])
        none = pa.nulls(len(known), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.nulls(len(known), pa.int64()), none, none, pa.array(known)], names)
        begin, row, string = begin[~settled], row[~settled], string[~settled]
        start = rows.column("start").to_numpy()[row] + begin - at[row]
        yield pa.RecordBatch.from_arrays(
            [rows.column("row_key").combine_chunks().take(pa.array(row)), pa.array(start, pa.int32()),
             pa.array(start + width, pa.int32()), pa.array(string)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:  # sorted by block; small ones share a suffix array
            held.append(batch)
            before, last = last, batch.column("block")[-1]
            if last == before:
                continue
            table = pa.Table.from_batches(held)
            blocks = table.column("block").to_numpy()
            first = np.concatenate([[0], np.flatnonzero(blocks[1:] != blocks[:-1]) + 1])
            sizes = pc.binary_length(table.column("body")).to_numpy()
            array = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[first] // _BLOCK
            cuts = [0, *first[1:][array[1:] != array[:-1]]]
            for start, end in zip(cuts[:-1], cuts[1:]):
                yield from spans(table.slice(start, end - start))
            held = table.slice(cuts[-1]).to_batches()
        if held:
            yield from spans(pa.Table.from_batches(held))

    arrays = stored(found.repartition("block").sortWithinPartitions("block").transform(
        in_arrow, search, "row_key long, start int, end int, string long"), "arrays")
    across = stored(arrays.filter("string is not null").groupBy("string").agg(F.count(F.lit(1)).alias("_n"))
                          .filter("_n > 1").select("string"), "across")
    single = arrays.filter("row_key is not null").join(across, "string", "left_semi")
    return arrays.filter("string is null").unionByName(single.select(*arrays.columns)).drop("string")


def repeated_byte_spans(docs: DataFrame, width: int = WIDTH, seed: int = SEED, crowd: int = CROWD) -> DataFrame:
    """``row_key`` and ``spans`` (``start``, ``end`` in bytes, may overlap) of repeated strings."""
    marked, one_of_each = compacted_paths(corpus_paths(docs, width, seed, byte_units))
    different = stored(one_of_each, "different")
    branching = branching_spans(dealt(passages(docs, different, width, seed, crowd), crowd), width)
    whole = marked.filter("copies > 1").select(
        "row_key", "start", (F.col("start") + F.col("edges") + width - 1).alias("end"))
    return whole.unionByName(branching).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def kept_byte_digests(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """What is left of each document's UTF-8 bytes without repeated strings.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. Returns one row for each:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256``. A null text is empty. A repeated row is a copy.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = text_bytes(batch.column("text"))
            sizes = batch.column("spans").value_lengths().fill_null(0).to_numpy()
            change = np.zeros(len(data) + 1, np.int32)
            if sizes.any():
                start, end = (c.to_numpy() for c in batch.column("spans").flatten().flatten())
                np.add.at(change, np.repeat(at[:-1], sizes) + start, 1)
                np.add.at(change, np.repeat(at[:-1], sizes) + end, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[at[:-1][np.diff(at) > 0]] = gone[at[:-1][np.diff(at) > 0]]
            kept, runs = (np.concatenate([[0], np.cumsum(x)])[at] for x in (~gone, begins))
            body = data[~gone].tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(np.diff(at) - np.diff(kept)), pa.array(np.diff(runs)),
                 pa.array([hashlib.sha256(body[a:b]).hexdigest() for a, b in zip(kept[:-1], kept[1:])])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.select(F.col("doc_id").cast("long"), row_key(), "text").join(
        stored(repeated_byte_spans(docs, width), "spans"), "row_key", "left").transform(
        in_arrow, digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
