"""Parallelism of wide, row-by-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_if_narrow(df: DataFrame, source: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster when ``source`` is read in fewer splits than there are cores.

    A delivery table stored as one large row group is read by a single task;
    the per-row work after it (flattening 145 columns, encoding Parquet)
    would then run in that one task. A round-robin repartition spreads it.
    Inputs with at least as many splits as cores are left as they are, so
    large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
