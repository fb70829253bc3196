"""Sharding a corpus along a Hilbert curve through several metadata columns.

Each dimension is quantised to cells with similar row counts. The curve visits all
combinations of cells so that neighbours on it are neighbours in every dimension.
Shards are runs of equal row counts along the curve, so each shard covers a small box of
the metadata space and a filter on any of the columns skips most shards by their
minimum and maximum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from genehood.llm.storage import numbered, stored, text_or_empty

BITS = 4


def text_cuts(df: DataFrame, value: Column, bits: int = BITS) -> list[str]:
    """The texts, fewer than ``2**bits``, at which ordered values are cut into cells of similar row counts.

    Whole values are compared, and rows per distinct value are counted first, so a value
    with a large share of all rows is one row here.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n")).filter("value is not null")
    ordered = stored(counts.orderBy("value").withColumn("part", F.spark_partition_id()), "values")
    # one row per partition
    parts = ordered.groupBy("part").agg(F.sum("n").alias("_n")).select(
        "part", (F.sum("_n").over(W.orderBy("part")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(W.partitionBy()).alias("_all"))
    within = F.sum("n").over(W.partitionBy("part").orderBy("value")) - F.col("n")
    cells = ordered.join(parts.hint("broadcast"), "part").select(
        "value", F.floor((F.col("_before") + within) * 2 ** bits / F.col("_all")).alias("cell"))
    return sorted(r["cut"] for r in cells.filter("cell > 0").groupBy("cell").agg(F.min("value").alias("cut")).collect())


def quantised(df: DataFrame, dimensions: dict[str, Column], bits: int = BITS) -> DataFrame:
    """``df`` with each dimension, a number or text, as a cell number below ``2**bits``; nulls go to cell 0."""
    texts = {f.name for f in df.select(*[v.alias(n) for n, v in dimensions.items()]).schema if f.dataType.typeName() == "string"}
    reached = {name: [value >= F.lit(cut) for cut in text_cuts(df, value, bits)]
               for name, value in dimensions.items() if name in texts}
    numbers = {name: value for name, value in dimensions.items() if name not in texts}
    if numbers:
        shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
        cuts = df.agg(*[F.percentile_approx(value, shares, 10_000).alias(name) for name, value in numbers.items()]).first()
        reached |= {name: [value > F.lit(cut) for cut in sorted(set(cuts[name] or []))] for name, value in numbers.items()}
    return df.withColumns({name: reduce(lambda a, b: a + b, [F.when(above, 1).otherwise(0) for above in reached[name]], F.lit(0))
                           for name in dimensions})


def hilbert_index(cells: DataFrame, names: list[str], bits: int = BITS) -> DataFrame:
    """``cells`` with ``curve``, the place of the point ``names`` on the Hilbert curve."""
    x = [f"_{n}" for n in names]
    df = cells.select("*", *[F.col(n).alias(c) for n, c in zip(names, x)])
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for c in x:  # turn the corner's own frame back to the common one
            is_set = F.col(c).bitwiseAND(1 << bit) != 0
            swap = F.col(x[0]).bitwiseXOR(F.col(c)).bitwiseAND(low)
            first = F.when(is_set, F.col(x[0]).bitwiseXOR(F.lit(low))).otherwise(F.col(x[0]).bitwiseXOR(swap))
            own = {} if c == x[0] else {c: F.when(is_set, F.col(c)).otherwise(F.col(c).bitwiseXOR(swap))}
            if c == x[0]:
                first = F.when(is_set, F.col(c).bitwiseXOR(F.lit(low))).otherwise(F.col(c))
            df = df.withColumns({x[0]: first, **own})
    for before, c in zip(x, x[1:]):  # Gray code over the dimensions
        df = df.withColumn(c, F.col(c).bitwiseXOR(F.col(before)))
    flips = [F.when(F.col(x[-1]).bitwiseAND(1 << bit) != 0, (1 << bit) - 1).otherwise(0)
             for bit in range(bits - 1, 0, -1)]
    df = df.withColumn("_flip", reduce(lambda a, b: a.bitwiseXOR(b), flips, F.lit(0)))
    digits = [F.shiftleft(F.shiftright(F.col(c).bitwiseXOR(F.col("_flip")), bit).bitwiseAND(1),
                          bit * len(x) + len(x) - 1 - i)
              for bit in range(bits) for i, c in enumerate(x)]
    return df.withColumn("curve", reduce(lambda a, b: a + b, digits)).drop("_flip", *x)


def assign_shards(docs: DataFrame, dimensions: dict[str, Column], shards: int = 40, whole: bool = False) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) without its text but with ``size``,
    ``text_crc32``, ``shard`` and ``slot``; with ``whole``, all its columns are in ``row`` too.

    ``dimensions`` gives a number or text for each name. Row counts of shards differ by one at
    most, also where many rows share all their metadata: these are cut at any of them. A
    null text counts as empty. Repeated rows each get a slot; an empty table gives none.
    """
    names = [f"cell_{n}" for n in dimensions]
    row = [F.struct(*docs.columns).alias("row")] if whole else []
    rows = docs.select("doc_id", *[value.alias(name) for name, value in zip(names, dimensions.values())],
                       (F.octet_length(text_or_empty()).cast("long") + 16).alias("size"),
                       F.crc32(text_or_empty()).alias("text_crc32"), *row)
    rows = quantised(rows, {name: F.col(name) for name in names})
    placed = numbered(rows, names, ["doc_id", "text_crc32", "size"], "_place")
    # at most 2 ** (BITS * dimensions) cells
    cells = hilbert_index(rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")), names)
    along = W.orderBy("curve")
    cells = cells.select(*names, "curve", (F.sum("_n").over(along) - F.col("_n")).alias("_before"),
                         F.sum("_n").over(W.partitionBy()).alias("_all"))
    shard = F.expr(f"(_row * {shards}) div _all")
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return (placed.join(cells.hint("broadcast"), names)
                  .withColumn("_row", F.col("_before") + F.col("_place"))
                  .withColumn("shard", shard).withColumn("slot", F.col("_row") - first)
                  .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), "slot", "curve", *(["row"] if whole else [])))


def write_shards(docs: DataFrame, dimensions: dict[str, Column], path: str, shards: int = 40) -> None:
    """Write ``docs`` as one folder per shard, each row once and in the order of its ``slot``.

    A shard may take several files, each a run along the curve, so a filter on any of the
    dimensions skips files by their minimum and maximum. Columns of ``docs`` that are named
    ``shard`` or ``slot`` are replaced.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    (assign_shards(docs, dimensions, shards, whole=True).select("shard", "slot", *own)
        .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path))
