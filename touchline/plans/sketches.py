"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.joins import maybe_broadcast
from touchline.operators.raw_zone import load_current_matches, load_raw_events, match_competition
from touchline.session import ship_library


def distinct_players_per_competition(events: DataFrame, matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per competition.

    Each task keeps one small register array per competition and the arrays
    merge in the shuffle; ``rsd`` is the relative standard deviation.
    """
    comp = maybe_broadcast(match_competition(matches).select("match_id", "competition_id"))
    tagged = events.select("match_id", ev.player_id().alias("player_id")).join(comp, "match_id")
    return (tagged.groupBy("competition_id")
            .agg(F.approx_count_distinct("player_id", rsd).alias("n_players")))


# Event fields the report reads.
APPROX_DISTINCT_PLAYERS_FIELDS = [
    "player.id",
]


def approx_distinct_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct players per competition."""
    # The sketch ignores repeats, so repeated rows need no shuffle to remove them.
    events = load_raw_events(spark, tables_dir, APPROX_DISTINCT_PLAYERS_FIELDS, dedupe=False)
    return distinct_players_per_competition(events, load_current_matches(spark, tables_dir))


def pass_length_percentiles(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """10th, 50th and 90th percentile of pass length per team (Greenwald-Khanna sketches).

    Each returned value is a pass length of the team whose rank is within
    ``n / accuracy`` of the exact rank; the count of passes is exact.
    """
    passes = events.where(ev.is_pass() & F.col("pass.length").isNotNull())
    q = F.percentile_approx(F.col("pass.length"), [0.1, 0.5, 0.9], accuracy)
    return (passes.groupBy(ev.team_id().alias("team_id"))
            .agg(F.count(F.lit(1)).alias("n_passes"), q.alias("q"))
            .select("team_id", "n_passes", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


# Event fields the report reads.
PASS_LENGTH_QUANTILES_FIELDS = [
    "type.name", "pass.length", "team.id",
]


def pass_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated 10th, 50th and 90th percentile of pass length for every team."""
    return pass_length_percentiles(load_raw_events(spark, tables_dir, PASS_LENGTH_QUANTILES_FIELDS))


def _local_heavy(batches: Iterator[pd.DataFrame], keep: int) -> Iterator[pd.DataFrame]:
    """Per partition: counts of its ``keep`` most frequent keys and the count below which it cut."""
    counts: dict = {}
    for batch in batches:
        vals, n = np.unique(batch["key"].dropna().to_numpy(dtype=np.int64), return_counts=True)
        for v, c in zip(vals.tolist(), n.tolist()):
            counts[v] = counts.get(v, 0) + c
    if not counts:
        yield pd.DataFrame({"key": pd.Series([], dtype="int64"), "n": pd.Series([], dtype="int64"),
                            "cut": pd.Series([], dtype="int64")})
        return
    items = sorted(counts.items(), key=lambda kv: -kv[1])
    top = items[:keep]
    # Largest count among the keys not reported: an upper bound for each of them here.
    cut = items[keep][1] if len(items) > keep else 0
    yield pd.DataFrame({"key": [k for k, _ in top], "n": [c for _, c in top], "cut": [cut] * len(top)})


def top_keys(df: DataFrame, key: str, k: int = 20, keep_per_partition: int = 1000) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` without counting every value exactly.

    Each partition reports its ``keep_per_partition`` most frequent values
    and the largest count it left out. A value's global count is at least
    the sum of its reported counts and at most that sum plus the cut of
    every partition that did not report it; only values whose upper bound
    reaches the k-th largest lower bound stay candidates. Candidates (a
    small set, broadcast after a size check) are then counted exactly. If
    an unreported value could still reach the top k, the cut is doubled and
    the summaries are rebuilt, so the result never misses a heavy value.
    """
    spark = df.sparkSession
    ship_library(spark)
    keys = df.select(F.col(key).cast("bigint").alias("key"))
    keep = keep_per_partition
    while True:
        summaries = keys.mapInPandas(lambda it: _local_heavy(it, keep), "key bigint, n bigint, cut bigint")
        summaries = summaries.checkpoint(eager=True)
        parts = summaries.groupBy(F.spark_partition_id().alias("p")).agg(F.max("cut").alias("cut"))
        total_cut = parts.agg(F.coalesce(F.sum("cut"), F.lit(0))).first()[0]
        bounds = summaries.groupBy("key").agg(F.sum("n").alias("low"), F.count(F.lit(1)).alias("parts"))
        kth = (bounds.orderBy(F.col("low").desc()).limit(k).agg(F.min("low")).first()[0]) or 0
        if total_cut < kth or total_cut == 0:
            break
        keep *= 2
    # Upper bound: reported counts plus the cut of every partition that did not report the key.
    candidates = bounds.where(F.col("low") + F.lit(total_cut) >= F.lit(kth)).select("key")
    exact = (keys.join(maybe_broadcast(candidates), "key", "left_semi")
             .groupBy("key").agg(F.count(F.lit(1)).alias("n")))
    return exact.orderBy(F.col("n").desc(), F.col("key")).limit(k).withColumnRenamed("key", key)


def top_players_by_touches(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` players with the most events."""
    return top_keys(events.select(ev.player_id().alias("player_id")), "player_id", k)


# Event fields the report reads.
APPROX_TOP_PLAYERS_BY_TOUCHES_FIELDS = [
    "player.id",
]


def approx_top_players_by_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty players with the most events, found from per-partition summaries."""
    return top_players_by_touches(load_raw_events(spark, tables_dir, APPROX_TOP_PLAYERS_BY_TOUCHES_FIELDS))
