"""Joins against dimension tables with a checked broadcast.

A dimension is broadcast only after its row count has been measured and found
under a bound; beyond the bound the join falls back to a shuffle join, which
scales with the data instead of with one executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be shipped to every executor. Dimension rows
# used here are a key and one or two short strings, so this is a few tens of MB.
BROADCAST_MAX_ROWS = 2_000_000


def small_enough(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True if `df` holds at most `max_rows` rows; stops counting early."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join `fact` to `dim`, broadcasting `dim` only if its size is proven small.

    The broadcast side keeps the fact side's partitioning, so a fact table
    already clustered by series keeps that clustering through the lookup.
    """
    side = F.broadcast(dim) if small_enough(dim, max_rows) else dim
    return fact.join(side, on=on, how=how)
