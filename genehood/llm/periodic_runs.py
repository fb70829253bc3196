"""Finding stretches of text that go round in circles, with enhanced suffix arrays.

A run is a stretch whose words repeat with some period and that no neighbouring word
extends. It ends in a square, two equal halves of one period each, after which the next
word breaks the pattern. So the suffixes at both halves agree on exactly one period: in
the suffix array, they lie under different children of an interval whose common prefix
has that length. For every interval, the suffixes of the smaller child are looked up one
period before and after themselves through the inverse array. Squares found so are
rotated to the left as far as they stay squares, and merged into runs.

A text is worked on by one task and needs no other text, so nothing is shuffled. Words
that a text doesn't hold often enough can't be in a run; they cut it into stretches, and
only those long enough are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow
from genehood.llm.suffix_repeats import suffix_array
from genehood.llm.text_arrays import Words, mix, prefix_sums, range_hashes, ranges, slices

LEAST_WORDS = 24
LEAST_TIMES = 3


def agreement(sums: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many units, at most ``most``, are equal from ``a`` and ``b`` on (``step`` 1) or
    before them (``step`` -1)."""
    found = np.zeros(len(a), np.int64)
    more = 1 << int(most.max(initial=0)).bit_length()
    while more:
        try_ = np.flatnonzero(found + more <= most)
        size = found[try_] + more
        x, y = (side[try_] - size * (step < 0) for side in (a, b))
        same = range_hashes(sums, x, x + size) == range_hashes(sums, y, y + size)
        found[try_[same]] = size[same]
        more >>= 1
    return found


def nearest_smaller(values: np.ndarray, or_equal: bool) -> np.ndarray:
    """For each value the last place before it with a smaller (or equal) one; -1 if none.

    All values between a place and the one it points to are too large, so many steps
    are skipped at once.
    """
    padded = np.concatenate([[np.iinfo(np.int64).min], values])
    to = np.maximum(np.arange(len(padded)) - 1, 0)
    left = np.arange(1, len(padded))
    while len(left):
        there, own = padded[to[left]], padded[left]
        left = left[there > own if or_equal else there >= own]
        to[left] = to[to[left]]
    return to[1:] - 1


def squares(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Squares that the next unit breaks: where each starts and the length of its half; and
    the text's running sums for hashes."""
    n = len(text)
    sums = prefix_sums(text.astype(np.uint64))
    order = suffix_array(text)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    # common[k] is the common prefix of the suffixes ranked k and k + 1
    a, b = order[:-1], order[1:]
    common = agreement(sums, a, b, n - np.maximum(a, b), 1)
    low = nearest_smaller(common, or_equal=False) + 1
    high = len(common) - 1 - nearest_smaller(common[::-1], or_equal=True)[::-1]
    # an interval's parts are the ranks low..k and k+1..high; the smaller one is looked up
    k = np.flatnonzero(common)
    low, high, half = low[k], high[k], common[k]
    left = k - low < high - k - 1
    size = np.where(left, k - low + 1, high - k)
    which = np.repeat(np.arange(len(k)), size)
    start = order[ranges(np.where(left, low, k + 1), size)]
    other_low, other_high = np.where(left, k + 1, low)[which], np.where(left, high, k)[which]
    half = half[which]
    starts, halves = [], []
    for other in (start + half, start - half):
        there = (other >= 0) & (other < n)
        other_rank = rank[np.where(there, other, 0)]
        hit = there & (other_rank >= other_low) & (other_rank <= other_high)
        starts.append(np.minimum(start, other)[hit])
        halves.append(half[hit])
    return np.concatenate(starts), np.concatenate(halves), sums


def frequent_stretches(units: np.ndarray, text: np.ndarray, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of units that may be in a run, and a number for each unit that is the same
    only for equal units of one stretch.

    ``text`` says whose the units are. Each unit of a run stands in it ``times`` times.
    """
    place = np.arange(len(units))
    while True:
        _, names, counts = np.unique(mix(units + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                                     return_inverse=True, return_counts=True)
        often = np.flatnonzero(counts[names] >= times)
        new = np.ones(len(often) + 1, bool)
        new[1:-1] = (place[often][1:] != place[often][:-1] + 1) | (text[often][1:] != text[often][:-1])
        edge = np.flatnonzero(new)
        size = np.diff(edge)
        long = np.repeat(size >= least, size)
        kept = often[long]
        if len(kept) == len(units):
            return place, names + 1
        place, units, text = place[kept], units[kept], np.repeat(np.arange(len(size)), size)[long]


def find_runs(units: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS,
              times: int = LEAST_TIMES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of many texts by start, then period: ``start``, ``end`` and smallest ``period``.

    ``units`` are hashes; ``first`` says where each text begins (and the end). A run has at
    least ``least`` units and ``times`` periods.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place, names = frequent_stretches(units, text, least, times)
    if not len(place):
        return place, place, place
    start, period, sums = squares(names)
    end = start + 2 * period
    start = start - agreement(sums, start, start + period, start, -1)
    long = end - start >= np.maximum(least, times * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))  # of a run's periods, the smallest comes first
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return place[start[order]], place[end[order] - 1] + 1, period[order]


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """Every document with its runs, and its text with one period left of each.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored. Returns a row for each row:
    ``doc_id``, ``runs`` (``start`` in words from 0, ``length``, ``period``; by start, then
    period) and ``text``, the kept words joined by single spaces. A null text has no words.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = Words(batch.column("text"))
            start, end, period = find_runs(words.hash, words.first, least, times)
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            kept = np.cumsum(change[:-1]) == 0
            size = (words.end - words.start + 1)[kept]  # each word with a space after it
            body = np.append(words.data, np.uint8(0x20))[ranges(words.start[kept], size)]
            body[np.cumsum(size) - 1] = 0x20
            ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(kept)])[words.first]]
            body = body.tobytes()
            texts = [body[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])]
            text = np.searchsorted(words.first, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.first[text], end - start, period)],
                                              ["start", "length", "period"])
            of_text = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(of_text, runs), pa.array(texts, pa.string())],
                ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_arrow, collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in short: ``doc_id``, ``n_runs``; ``start``, ``length``,
    ``period`` and ``exponent_milli`` of the run with most periods (null without runs);
    ``runs_sha256`` and ``collapsed_sha256``."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("few"), r["start"].alias("start"),
                                                    r["period"].alias("period"), r["length"].alias("length")))
    return collapse_runs(docs).select("doc_id", "runs", "text", F.array_min(ranked).alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
