"""Intermediate tables in the shared checkpoint folder, and order-keeping numbering."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genehood.session import checkpoint_dir

ARROW_BYTES = 4 << 20


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read again.

    Later steps start from these files, so they see the same rows however often tasks
    are repeated, and a lost executor costs no earlier work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Returns freed memory to the machine, where the C library can do that."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def in_arrow(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with batches bounded by bytes, since 10,000 texts may be very long.

    The bound is a setting of the session; one that differs from Spark's default stays.
    Python processes serve one task after another, so each task gives its memory back.
    """

    def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            give_back_memory()

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(setting) == "67108864b":
        df.sparkSession.conf.set(setting, ARROW_BYTES)
    return df.mapInArrow(tidy, schema)


def shuffle_width(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(df: DataFrame, column: str, ranges: int) -> list[int]:
    """Values that cut ``column`` into about ``ranges`` ranges of similar row counts.

    The only thing collected is one short list of numbers.
    """
    shares = [i / ranges for i in range(1, ranges)]
    if not shares:
        return []
    cuts = df.agg(F.percentile_approx(column, shares, 10_000).alias("cuts")).first()["cuts"]
    return sorted(set(cuts or []))


def numbered(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """``df`` with a gapless number from 0 within each group (columns without nulls).

    Groups are cut by a hash of the ``order`` columns, so a group with a large share of
    all rows is numbered by many tasks. Equal rows get different numbers.
    """
    parts = shuffle_width(df.sparkSession)
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    keys = [*groups, "_part"]
    earlier = W.partitionBy(*groups).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    before = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(W.partitionBy(*keys).orderBy(*order)) - 1
    return (keyed.withColumn("_in_part", place).join(before, keys)
                 .withColumn(name, F.col("_before") + F.col("_in_part"))
                 .drop("_part", "_in_part", "_before"))


def text_or_empty(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


KEY = "__row_key"


def row_key() -> Column:
    """Names a document row; only rows equal in ``doc_id`` and ``text`` share it."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with its :func:`row_key` in a column that no table has, ``KEY``."""
    return docs.withColumn(KEY, row_key())
