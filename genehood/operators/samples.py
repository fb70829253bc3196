"""Comparing samples by what their genes are.

All pairs of samples are wanted, so the work is dealt out by pairs of blocks of samples:
a task compares two blocks and holds no more than these, however many samples there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # samples that a task holds from either side


def _compare(pdf: pd.DataFrame) -> Iterator[tuple[str, str, int, float]]:
    """Every two samples of a pair of blocks: names in order, profiles in common, likeness."""
    profile = pd.factorize(pdf["query_name"], use_na_sentinel=False)[0]
    sample, names = pd.factorize(pdf["sample"])
    shares = np.zeros((len(names), profile.max() + 1))
    shares[sample, profile] = pdf["share"]
    own = np.zeros(len(names), np.int64)
    own[sample] = pdf["own"]
    low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
    there = np.flatnonzero(own == high)
    for i in np.flatnonzero(own == low):
        both = np.minimum(shares[i], shares[there])
        for j, shared, likeness in zip(there, (both > 0).sum(axis=1), both.sum(axis=1)):
            if low != high or names[i] < names[j]:
                yield min(names[i], names[j]), max(names[i], names[j]), int(shared), float(likeness)


def sample_likeness(matrix: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every two samples with their number of ``shared_profiles`` and their ``similarity``.

    ``matrix`` has one row per ``sample`` and ``query_name`` with that profile's ``share`` of
    the sample's genes. Similarity is the sum of the smaller shares: 1 for the same make-up,
    0 for nothing in common. Pairs without a common profile are returned too.
    """
    blocks = max(1, -(-matrix.select("sample").distinct().count() // block))
    own = F.pmod(F.xxhash64("sample"), F.lit(blocks)).cast("int")
    met = matrix.select("sample", "query_name", "share", own.alias("own")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = met.select("sample", "query_name", "share", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_compare(pdf), columns=["sample_a", "sample_b", "shared_profiles", "similarity"])

    return met.groupBy("low", "high").applyInPandas(
        compare, "sample_a string, sample_b string, shared_profiles long, similarity double")
