"""Near-duplicate documents by circulant MinHash, banding and exact verification.

A document's set holds its distinct runs of ``WORDS`` lower-case words. Two permutations
give the whole signature: the first scatters the set, the second is applied after a
shift by ``k`` for coordinate ``k``. Documents that agree in a band of the signature are
candidates, and each link is confirmed on the full sets.

Documents with equal sets are one node. Within a band, members are first compared with
one of them, the hub, which settles groups of copies without forming all their pairs.
Members that are then still in another component than most of their band meet every
member outside their own component. Parity bits of both sets give a lower bound on how
many shingles only one of them has; pairs that this bound rules out need no comparison,
and no link is lost by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import KEY, in_arrow, keyed, row_key, stored
from genehood.llm.text_arrays import LOWER_CASE, NOT_BLANK, Words, mix, prefix_sums, range_hashes, ranges, slices
from genehood.operators.graph import connected_components

WORDS = 5
# A pair at similarity 0.8 misses all bands once in 40,000 pairs.
BANDS, ROWS = 20, 4
# 64-bit words of parity bits for each set; more rule out more pairs of long documents.
PARITY = 16
_SHIFT = np.uint64(0xD1B54A32D192ED03)


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and where each text's begin (and the end)."""
    found = Words(texts, NOT_BLANK, LOWER_CASE)
    counts = found.counts()
    n = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    start = ranges(found.first[:-1], n)
    width = np.repeat(np.minimum(counts, words), n)
    hashes = range_hashes(prefix_sums(found.hash), start, start + width)
    text = np.repeat(np.arange(len(counts)), n)
    _, one = np.unique(mix(hashes + text.astype(np.uint64) * _SHIFT), return_index=True)
    one.sort()
    return hashes[one], np.searchsorted(text[one], np.arange(len(counts) + 1))


def signatures(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash signatures, one column for each (non-empty) set."""
    scattered, out = mix(hashes + _SHIFT), np.empty((size, len(starts)), np.uint64)
    for k, shift in enumerate(np.arange(size, dtype=np.uint64) * _SHIFT):
        shifted = scattered + shift
        shifted ^= shifted >> np.uint64(32)
        shifted *= np.uint64(0xFF51AFD7ED558CCD)
        out[k] = np.minimum.reduceat(shifted, starts)
    return out


def parities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its shingles falls on each of some bits."""
    sizes = np.diff(first)
    place = mix(hashes ^ _SHIFT) % np.uint64(64 * PARITY)
    word = np.repeat(np.arange(len(sizes)) * PARITY, sizes) + (place >> np.uint64(6)).astype(np.int64)
    out = np.zeros(len(sizes) * PARITY, np.uint64)
    np.bitwise_xor.at(out, word, np.uint64(1) << (place & np.uint64(63)))
    return out


def may_be_alike(n_a: str, n_b: str, parity_a: str, parity_b: str, percent: int) -> Column:
    """False only for sets that can't share ``percent`` of their union: every bit in which
    their parities differ stands for at least one shingle that only one of them has."""
    apart = reduce(add, (F.bit_count(F.col(parity_a)[i].bitwiseXOR(F.col(parity_b)[i])) for i in range(PARITY)))
    both = F.col(n_a) + F.col(n_b)
    return (both - apart) * (100 + percent) >= both * (2 * percent)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``row_key``, ``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``bands`` and
    ``parity``; for documents without words ``set_key`` is null, ``bands`` empty and ``parity`` 0."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, first = shingles(batch.column("text"), words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            keys, bands = np.zeros(len(sizes), np.int64), np.zeros((len(full), BANDS), np.uint64)
            if len(full):
                keys[full] = np.add.reduceat(mix(hashes), first[full]).view(np.int64)
                signature = signatures(hashes, first[full], BANDS * ROWS)
                for band in range(BANDS):
                    own = np.full(len(full), band, np.uint64)
                    for row in range(ROWS):
                        own = mix(own ^ signature[band * ROWS + row])
                    bands[:, band] = own
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            parity = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * PARITY,
                                              parities(hashes, first).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("doc_id"), pa.array(sizes), pa.array(keys, mask=sizes == 0),
                 pa.ListArray.from_arrays(ends, bands.ravel().view(np.int64)), parity],
                ["row_key", "doc_id", "n_shingles", "set_key", "bands", "parity"])

    return docs.select(row_key(), F.col("doc_id").cast("long"), "text").transform(
        in_arrow, sketch, "row_key long, doc_id long, n_shingles long, set_key long, bands array<long>, parity array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets share at least ``percent`` of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            one, one_at = shingles(batch.column("text_a"), words)
            other, other_at = shingles(batch.column("text_b"), words)
            both = np.array([len(np.intersect1d(one[a:b], other[c:d], assume_unique=True)) for a, b, c, d in
                             zip(one_at[:-1], one_at[1:], other_at[:-1], other_at[1:])], np.int64)
            union = np.diff(one_at) + np.diff(other_at) - both
            yield batch.filter(pa.array(100 * both >= percent * union)).select(["a", "b"])

    side = [texts.select(F.col("set_key").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"]
    return pairs.join(side[0], "a").join(side[1], "b").select("a", "b", "text_a", "text_b").transform(
        in_arrow, compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = 80) -> DataFrame:
    """The component of each document under links of at least ``percent`` similarity.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. Returns one row for each:
    ``row_key``, ``doc_id``, ``n_shingles``, ``component`` (a key of its own for each
    component, null without words), ``component_id`` (the component's smallest ``doc_id``,
    which others share if ids are null or reused) and ``kept``. Documents with fewer words
    than a shingle have one shingle; those without words are linked with nothing. Repeated
    rows are in one component.
    """
    rows = stored(sketches(docs, words), "sketches")
    sets = stored(rows.filter("set_key is not null").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("parity").alias("parity")), "sets")
    members = sets.select("set_key", "n", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = stored(members.join(stored(sizes, "sizes"), "band"), "shared")
    # the least edited of many copies meets most others, so it links most of them as a hub
    central = shared.groupBy("set_key").agg(F.sum("size").alias("meets"))
    rank = F.struct("meets", "set_key", "n")
    hubs = shared.join(central, "set_key").groupBy("band").agg(F.max(rank).alias("hub")).select(
        "band", F.col("hub.set_key").alias("hub"), F.col("hub.n").alias("hub_n"))
    crowded = stored(shared.drop("size").join(stored(hubs, "hubs"), "band"), "bands")

    def may_link(a: str, b: str) -> Column:  # the smaller set can't be too small
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    near = crowded.filter(F.col("set_key") != F.col("hub")).filter(may_link("n", "hub_n"))
    pairs = stored(near.select(F.col("hub").alias("a"), F.col("set_key").alias("b")).distinct(), "pairs")
    named = sets.join(crowded.select("set_key").distinct(), "set_key", "left_semi").select("row_key", "set_key")
    texts = stored(docs.select(row_key(), "text").join(named, "row_key").dropDuplicates(["set_key"])
                       .select("set_key", "text"), "texts")
    links = stored(confirmed(pairs, texts, words, percent), "links")
    groups = stored(connected_components(links.toDF("u", "v")), "groups")

    placed = crowded.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "band", "set_key", "n", F.coalesce("component", "set_key").alias("component"))
    mixed = stored(placed.groupBy("band").agg(F.min("component").alias("_a"), F.max("component").alias("_b"),
                                              F.mode("component", True).alias("most"))
                         .filter("_a <> _b").select("band", "most"), "mixed")
    open_ = stored(placed.join(mixed, "band").join(sets.select("set_key", "parity"), "set_key"), "open")
    one, other = (open_.filter(side).select("band", F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"),
                                            F.col("component").alias(f"in_{x}"), F.col("parity").alias(f"parity_{x}"))
                  for x, side in (("a", "component <> most"), ("b", "true")))
    rest = (one.join(other, "band").filter("in_a <> in_b").filter(may_link("n_a", "n_b"))
               .filter(may_be_alike("n_a", "n_b", "parity_a", "parity_b", percent))
               .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
               .join(pairs, ["a", "b"], "left_anti"))
    more = stored(confirmed(rest, texts, words, percent), "more")
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more).toDF("u", "v")), "groups")

    placed = rows.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "row_key", "doc_id", "n_shingles", "component",
        F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest
    ``doc_id``; of repeated rows one is kept. Ids may be null or reused.
    Documents without words all stay."""
    rows = near_duplicate_groups(docs, words, percent).groupBy("component", "row_key", "doc_id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key", "repeated")).alias("first")
    chosen = rows.filter("component is not null").groupBy("component").agg(first).select("first.row_key", "first.repeated")
    empty = rows.filter("component is null").select("row_key", F.lit(False).alias("repeated"))
    kept = stored(empty.unionByName(chosen), "kept").withColumnRenamed("row_key", KEY)
    # a key names all copies of its row; only those few keys need their rows compared
    repeated = stored(kept.filter("repeated").select(KEY), "repeated")
    once = keyed(docs).join(kept.filter("not repeated"), KEY, "left_semi")
    one_of_each = keyed(docs).join(repeated, KEY, "left_semi").dropDuplicates([KEY])
    return once.unionByName(one_of_each).select(*docs.columns)
