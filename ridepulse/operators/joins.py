"""Joins against small dimension tables.

A dimension is broadcast only after its row count has been checked against
a limit; a larger one falls back to a shuffled join, where adaptive query
execution splits the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so a large table is never
    counted in full just to learn that it is too large.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def left_join_small(
    left: DataFrame,
    right: DataFrame,
    condition: Column | str | list[str],
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left join of a large table to a dimension, broadcasting it if small enough."""
    return left.join(small_side(right, max_rows), condition, "left")
