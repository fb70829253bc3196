"""Packing documents into training sequences of fixed length by best-two-fit.

Only documents longer than a sequence are cut. A sequence is filled greedily, each time
with the longest piece that fits. If a gap is left, its shortest piece gives way to two
unpacked pieces that fit the widened gap more tightly.

Which pieces share a sequence depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made from a table of counts by
length, whatever the size of the corpus: a pattern of lengths is repeated for as many
sequences as the counts allow. Pieces are then numbered within their length by many
tasks and take the slots that the plan has for their numbers. Pieces with their ids are
numbered by the tasks that cut them, so ids are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genehood.llm.storage import in_arrow, numbered, stored
from genehood.llm.text_arrays import slices
from genehood.llm.token_files import END_ID
from genehood.llm.tokens import SLICE_BYTES, Encoder


def token_pieces(docs: DataFrame, tokenizer_json: str, most: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document (``doc_id``, ``text``): its ids with ``END_ID`` after
    them, cut into runs of ``most`` from the end, so that only the first may be shorter.

    With ``keep_ids`` there are also ``ids``, ``_task`` (which one cut the piece) and ``_in_task``
    (how many pieces of that length it had cut before)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        task, cut_before = TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, at = encoder(batch.column("text"))
            row, piece, start, length, crc, number, kept = [], [], [], [], [], [], []
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                own = np.append(ids[a:b], np.uint32(END_ID)).astype("<u4")
                first = len(own) % most or most
                edges = [0, *range(first, len(own) + 1, most)]
                for k, (x, y) in enumerate(zip(edges[:-1], edges[1:])):
                    body = own[x:y].tobytes()
                    row.append(i), piece.append(k), start.append(x), length.append(y - x)
                    crc.append(zlib.crc32(body))
                    if keep_ids:
                        kept.append(body), number.append(cut_before[y - x])
                        cut_before[y - x] += 1
            columns = [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns += [pa.array(kept, pa.binary()), pa.array([task] * len(row), pa.int32()), pa.array(number, pa.int64())]
                names += ["ids", "_task", "_in_task"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary, _task int, _in_task long" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), "text").transform(in_arrow, cut, schema)


def _tighter_pair(left: np.ndarray, over: int, room: int) -> tuple[int, int] | None:
    """Two unpacked lengths whose sum is over ``over`` and as close to ``room`` as can be."""
    some = np.flatnonzero(left[:room + 1])
    if not len(some):
        return None
    at_most = np.zeros(room + 1, np.int64)  # the longest length there is up to each length
    at_most[some] = some
    at_most = np.maximum.accumulate(at_most)
    second = at_most[room - some]
    twice = (second == some) & (left[some] < 2)
    second[twice] = at_most[some[twice] - 1]
    total = np.where(second > 0, some + second, 0)
    best = int(total.argmax())
    return (int(some[best]), int(second[best])) if total[best] > over else None


def best_two_fit(counts: np.ndarray, most: int) -> Iterator[tuple[int, dict[int, int]]]:
    """Patterns for ``counts[length]`` pieces: how many sequences take the pattern, and how
    many pieces of each length are in it."""
    left = counts.copy()
    while left.any():
        own, gap, unpacked = {}, most, left.copy()
        while gap and len(fits := np.flatnonzero(unpacked[:gap + 1])):
            length = int(fits[-1])
            take = min(gap // length, int(unpacked[length]))
            own[length] = own.get(length, 0) + take
            unpacked[length] -= take
            gap -= take * length
        if gap and len(own):
            shortest = min(own)
            if pair := _tighter_pair(unpacked, shortest, gap + shortest):
                own[shortest] -= 1
                for length in pair:
                    own[length] = own.get(length, 0) + 1
                own = {length: n for length, n in own.items() if n}
        times = min(int(left[length]) // n for length, n in own.items())
        for length, n in own.items():
            left[length] -= n * times
        yield times, own


def slots(counts: np.ndarray, most: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: length, first and last number + 1, first sequence,
    number of sequences, and the first piece's place in them."""
    out, sequence, used = [], 0, np.zeros(len(counts), np.int64)
    for times, own in best_two_fit(counts, most):
        place = 0
        for length, n in own.items():
            out.append((length, int(used[length]), int(used[length]) + n * times, sequence, times, place))
            used[length] += n * times
            place += n * length
        sequence += times
    return out


def numbered_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``_number``, gapless from 0 within each length.

    Each task's pieces follow those of earlier tasks. How many these are is one small row per
    task, which is sent to the pieces.
    """
    earlier = W.partitionBy("length").orderBy("_task").rowsBetween(W.unboundedPreceding, -1)
    before = (pieces.groupBy("_task", "length").agg(F.count(F.lit(1)).alias("_n"))
                    .select("_task", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
                    .groupBy("_task").agg(F.map_from_entries(F.collect_list(F.struct("length", "_before"))).alias("_before")))
    return pieces.join(before.hint("broadcast"), "_task").withColumn(
        "_number", F.col("_before")[F.col("length")] + F.col("_in_task")).drop("_task", "_in_task", "_before")


def pack_documents(docs: DataFrame, tokenizer_json: str, most: int = 1024, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``most`` ids.

    ``docs``: ``doc_id`` and ``text``; other columns are ignored, a null text is an empty
    one and gives a piece with the end id alone, repeated rows are all packed. Returns
    ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, with ``keep_ids`` also ``ids``
    (little-endian unsigned 32-bit); a sequence is its pieces in the order of ``offset``.
    """
    pieces = stored(token_pieces(docs, tokenizer_json, most, keep_ids), "pieces")
    counts = np.zeros(most + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    plan = docs.sparkSession.createDataFrame(
        slots(counts, most), "length long, _from long, _to long, _first long, _times long, _place long")
    ranked = numbered_pieces(pieces) if keep_ids else numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "_number")
    own = (F.col("_number") >= F.col("_from")) & (F.col("_number") < F.col("_to"))
    along = F.col("_number") - F.col("_from")
    return (ranked.join(plan.hint("broadcast"), "length").filter(own)
                  .withColumn("sequence_id", F.col("_first") + along % F.col("_times"))
                  .withColumn("offset", F.col("_place") + F.expr("(_number - _from) div _times") * F.col("length"))
                  .select(*(c for c in pieces.columns if c not in ("_task", "_in_task")), "sequence_id", "offset"))
