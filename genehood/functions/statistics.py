"""Probabilities worked out in logarithms, so that no factor runs out of a double's range."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_tail(total: int, marked: int, drawn: int, hits: int) -> float:
    """The chance that ``drawn`` of ``total`` items, taken at random without putting any back,
    hold at least ``hits`` of the ``marked`` ones (hypergeometric upper tail)."""
    lowest, highest = max(0, drawn + marked - total), min(drawn, marked)
    if hits <= lowest:
        return 1.0
    if hits > highest:
        return 0.0
    upper = hits > drawn * marked / total
    start = hits if upper else hits - 1  # the side without the mean is summed
    # ways to choose `start` marked items and the others, over all ways to draw
    i, j = np.arange(start), np.arange(drawn - start)
    top = np.log((marked - i) / (i + 1)).sum() + np.log((total - marked - j) / (j + 1)).sum()
    k = np.arange(drawn)
    first = top - np.log((total - k) / (k + 1)).sum()
    x = np.arange(start, highest) if upper else np.arange(start, lowest, -1)
    ratio = ((marked - x) * (drawn - x) / ((x + 1) * (total - marked - drawn + x + 1.0)) if upper else
             x * (total - marked - drawn + x) / ((marked - x + 1.0) * (drawn - x + 1)))
    side = float(np.exp(first + np.log1p(np.cumprod(ratio).sum())))
    return min(1.0, side if upper else max(0.0, 1.0 - side))


def draw_tails(total: int, marked: int, drawn: Column, hits: Column) -> Column:
    """:func:`draw_tail` for columns ``drawn`` and ``hits``, in Arrow batches."""

    @F.pandas_udf("double")
    def tails(n: pd.Series, k: pd.Series) -> pd.Series:
        tail = cache(draw_tail)  # most rows of a batch are alike
        return pd.Series([tail(total, marked, *pair) for pair in zip(n.tolist(), k.tolist())], dtype=float)

    return tails(drawn, hits)
