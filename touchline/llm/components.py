"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import saved


def _links(a, b) -> list:
    """Each link as (larger, smaller) vertex."""
    return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every vertex of the links (u, v) with the smallest vertex it can reach.

    Two steps alternate until nothing changes: every vertex links its larger
    neighbours to the smallest vertex around it, then its smaller neighbours and
    itself. Links only ever move to smaller vertices of the same component, and
    the number of turns grows with the logarithm of a component's size. A vertex
    with very many links is spread over tasks: only minima are aggregated by
    vertex. Returns (vertex, component) for each vertex that has a link.
    """
    now = saved(links.where("u <> v").select(*_links(F.col("u"), F.col("v"))).distinct(), "links")
    before, state = None, _state(now)
    while state != before:
        before = state
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        now = (both.where("v > u").join(least, "u")
               .select(*_links(F.col("v"), F.col("least"))).where("u <> v").distinct())
        least = now.groupBy("u").agg(F.min("v").alias("least"))
        now = saved(now.join(least, "u").select(*_links(F.col("v"), F.col("least")))
                    .union(least).where("u <> v").distinct(), "links")
        state = _state(now)
    roots = now.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(roots)
