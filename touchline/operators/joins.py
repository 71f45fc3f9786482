"""Joins whose strategy depends on a checked size.

A side is broadcast only after counting it against a row bound; beyond the
bound the join is left to a shuffle join, where adaptive execution can still
split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 64 bytes per row for the small sides used here (a path and a
# timestamp, or a few ids): a million rows stays well under executor memory.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small, else leave it to the planner."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_in_place(large: DataFrame, small: DataFrame, on: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inner join that leaves the rows of ``large`` where they are read.

    For rows too heavy to shuffle, such as file contents. ``small`` is broadcast;
    if it has more than ``max_rows`` rows, block by block, and ``large`` is read once
    for each block.
    """
    blocks = 1 + small.count() // max_rows
    block = F.pmod(F.xxhash64(on), F.lit(blocks))
    parts = [small.where(block == k) if blocks > 1 else small for k in range(blocks)]
    joined = large.join(F.broadcast(parts[0]), on)
    for part in parts[1:]:
        joined = joined.unionByName(large.join(F.broadcast(part), on))
    return joined
