"""Previous-row lookups over long ordered groups without a single hot task.

A plain ``lag`` window partitioned by match puts every event of a match in
one task; with one match (or one file) holding a large share of the data,
that task becomes the tail of the job. :func:`previous_value` splits each
group into fixed-size blocks of its ordering key: the lag is taken inside a
block, and the first row of a block takes the last value of the nearest
earlier non-empty block, found in a small per-block table (one row per
block). Work per task is bounded by the block size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], order: str, value: str, out: str,
                   block: int = 4096) -> DataFrame:
    """Add ``out``: ``value`` of the row with the next smaller ``order`` in the same ``keys``.

    ``order`` must be a non-NULL integer, unique within ``keys``. ``out`` is
    NULL for the first row of a group (and wherever the previous value is NULL).
    """
    b = "__block"
    blocked = df.withColumn(b, F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(*keys, b).orderBy(order)
    inner = (blocked
             .withColumn("__prev_order", F.lag(order).over(w))
             .withColumn("__prev_in_block", F.lag(value).over(w)))
    last_per_block = (blocked.groupBy(*keys, b)
                      .agg(F.max_by(F.struct(F.col(value).alias("v")), F.col(order))
                           .getField("v").alias("__last")))
    wb = Window.partitionBy(*keys).orderBy(b)
    carry = last_per_block.select(*keys, b, F.lag("__last").over(wb).alias("__carry"))
    # The windowed rows are already partitioned by these keys; only the small side moves.
    joined = inner.join(carry, [*keys, b], "left")
    result = F.when(F.col("__prev_order").isNotNull(), F.col("__prev_in_block")) \
        .otherwise(F.col("__carry"))
    return joined.withColumn(out, result).drop(b, "__prev_order", "__prev_in_block", "__carry")
