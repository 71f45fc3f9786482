"""Graph helpers: connected components and PageRank on small per-key graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.session import ship_library


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    Min-label propagation: each round a vertex takes the smallest label among
    itself and its neighbours (one join and one partially aggregated
    ``groupBy``), until no label changes. Labels are checkpointed to the
    shared checkpoint folder each round, so lineage stays short and a lost
    executor recomputes at most one round.
    """
    und = (edges.select(F.col(src).alias("v"), F.col(dst).alias("u"))
           .unionByName(edges.select(F.col(dst).alias("v"), F.col(src).alias("u")))
           .where(F.col("v").isNotNull() & F.col("u").isNotNull())
           .distinct())
    labels = und.select("v").distinct().withColumn("label", F.col("v")).checkpoint(eager=True)
    while True:
        offers = (und.join(labels.withColumnRenamed("v", "u").withColumnRenamed("label", "offer"), "u")
                  .groupBy("v").agg(F.min("offer").alias("offer")))
        nxt = (labels.join(offers, "v", "left")
               .select("v", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                       (F.col("offer") < F.col("label")).alias("changed")))
        nxt = nxt.checkpoint(eager=True)
        changed = nxt.where(F.col("changed")).limit(1).count()
        labels = nxt.select("v", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("v", "vertex").withColumnRenamed("label", "component")


def pagerank_dense(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray, weight: np.ndarray,
                   damping: float = 0.85) -> np.ndarray:
    """Exact PageRank fixed point of one weighted graph (dangling mass spread evenly).

    Solves ``r = (1 - d) / N + d * (P^T r)``, where row ``i`` of ``P`` holds
    the out-weights of ``i`` normalised to one, or ``1/N`` everywhere when
    ``i`` has no out-edges.
    """
    n = len(nodes)
    pos = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    for s, t, w in zip(src, dst, weight):
        m[pos[s], pos[t]] += w
    out = m.sum(axis=1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1.0), 1.0 / n)
    a = np.eye(n) - damping * p.T
    r = np.linalg.solve(a, np.full(n, (1.0 - damping) / n))
    return r / r.sum()


def pagerank_groups(edges: DataFrame, keys: list[str], src: str, dst: str, weight: str,
                    damping: float = 0.85) -> DataFrame:
    """PageRank of every small graph in ``edges`` (one graph per value of ``keys``).

    Each group is one graph's aggregated edge list (a team's pass network in
    one match: a few dozen players), solved exactly with numpy inside the
    task that holds the group.
    """
    ship_library(edges.sparkSession)
    key_schema = ", ".join(f"{k} {edges.schema[k].dataType.simpleString()}" for k in keys)
    schema = f"{key_schema}, player_id {edges.schema[src].dataType.simpleString()}, pagerank double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = np.unique(np.concatenate([pdf[src].to_numpy(), pdf[dst].to_numpy()]))
        ranks = pagerank_dense(nodes, pdf[src].to_numpy(), pdf[dst].to_numpy(),
                               pdf[weight].to_numpy(dtype=float), damping)
        out = pd.DataFrame({"player_id": nodes, "pagerank": ranks})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, "player_id", "pagerank"]]

    return edges.select(*keys, src, dst, weight).groupBy(*keys).applyInPandas(solve, schema)
