"""Per-group rankings and year-over-year comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total order, numbered 1..k.

    The filter on ``row_number`` lets Spark insert a partial group limit before
    the shuffle, so each map task forwards at most ``k`` rows per group and a
    hot group never gathers all its rows in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def previous_year(df: DataFrame, group_cols: Sequence[str], year: str, value: str) -> DataFrame:
    """Add ``prev_<value>``: the value of the same group at ``year - 1`` exactly
    (NULL when that year is missing).  Groups are small (one row per year)."""
    w = Window.partitionBy(*group_cols).orderBy(year)
    lag_year, lag_value = F.lag(year).over(w), F.lag(value).over(w)
    return df.withColumn(f"prev_{value}",
                         F.when(lag_year == F.col(year) - 1, lag_value))
