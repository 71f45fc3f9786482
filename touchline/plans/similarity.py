"""Players who play alike, by what they do and where on the pitch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import events as ev
from touchline.operators.raw_zone import load_raw_events
from touchline.plans.sql_common import RAW_EVENTS_CTE
from touchline.session import new_work_dir, ship_library

# Players per block: two blocks of profiles and their product take some 100 MB.
BLOCK = 2048


def zone_profiles(events: DataFrame) -> DataFrame:
    """Each player's number of events of every type in every zone of a six by four grid.

    One row per player: the types and zones as sorted 64-bit hashes, and the counts beside them.
    """
    x, y = ev.location_xy(F.col("location"))
    zone = F.xxhash64(ev.type_name(), F.least(F.floor(x / 20), F.lit(5)), F.least(F.floor(y / 20), F.lit(3)))
    counts = (events.where(ev.player_id().isNotNull() & ev.on_pitch(F.col("location")))
              .groupBy(ev.player_id().alias("player_id"), zone.alias("zone")).agg(F.count("*").alias("n")))
    return (counts.groupBy("player_id").agg(F.sort_array(F.collect_list(F.struct("zone", "n"))).alias("p"))
            .select("player_id", F.col("p.zone").alias("zones"), F.col("p.n").alias("counts")))


def best_of_blocks(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` players of one block most similar to each player of another, equal ones by id."""
    right = right.sort_values("player_id")
    zones = np.unique(np.concatenate([*left["zones"], *right["zones"]]))

    def unit_rows(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros((len(block), len(zones)))
        for i, (z, n) in enumerate(zip(block["zones"], block["counts"])):
            counts[i, np.searchsorted(zones, z)] = n
        return counts, np.sqrt((counts ** 2).sum(axis=1))

    (a, a_norm), (b, b_norm) = unit_rows(left), unit_rows(right)
    similarity = np.round(a @ b.T / (a_norm[:, None] * b_norm), 9)
    ids, others = left["player_id"].to_numpy(), right["player_id"].to_numpy()
    shared = (a @ b.T > 0) & (ids[:, None] != others)
    similarity[~shared] = -1
    best = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
    rows = np.repeat(np.arange(len(ids)), best.shape[1])
    keep = shared[rows, best.ravel()]
    rows, columns = rows[keep], best.ravel()[keep]
    return pd.DataFrame({"player_id": ids[rows], "other_id": others[columns], "similarity": similarity[rows, columns]})


def most_similar(profiles: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``k`` players with the most similar profile (cosine) for every player.

    Players are dealt into blocks, and each task compares two blocks by one
    matrix product and passes on only the best of them, so memory stays
    bounded whatever the number of players.
    """
    spark = profiles.sparkSession
    path = new_work_dir(spark, "profiles") + "/profiles"
    profiles.write.parquet(path)
    stored = spark.read.parquet(path)
    # Hashed blocks differ a little in size.
    blocks = 1 + stored.count() // block
    own = F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = stored.withColumn("a", own).withColumn("b", each)
    right = stored.withColumn("b", own).withColumn("a", each)

    def compare(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        if mine.empty or theirs.empty:
            return pd.DataFrame({"player_id": [], "other_id": [], "similarity": []})
        return best_of_blocks(mine, theirs, k)

    ship_library(spark)
    best = (left.groupBy("a", "b").cogroup(right.groupBy("a", "b"))
            .applyInPandas(compare, "player_id long, other_id long, similarity double"))
    order = Window.partitionBy("player_id").orderBy(F.col("similarity").desc(), "other_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("player_id", "rank", "other_id", "similarity"))


# Event fields the report reads.
PLAYER_SIMILARITY_FIELDS = ["type.name", "player.id", "location"]


def player_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten players most like each player."""
    return most_similar(zone_profiles(load_raw_events(spark, tables_dir, PLAYER_SIMILARITY_FIELDS)))


PLAYER_SIMILARITY_SQL = "WITH " + RAW_EVENTS_CTE + r""",
p AS (
  SELECT e.player.id AS player_id, coalesce(e."type".name, '') AS kind, least(floor(location[1] / 20), 5) AS zx,
         least(floor(location[2] / 20), 3) AS zy, count(*) AS n
  FROM raw_events e
  WHERE e.player.id IS NOT NULL AND len(location) = 2 AND location[1] BETWEEN 0 AND 120 AND location[2] BETWEEN 0 AND 80
  GROUP BY ALL
), norm AS (SELECT player_id, sqrt(sum(n * n)) AS size FROM p GROUP BY player_id),
dots AS (
  SELECT a.player_id, b.player_id AS other_id, sum(a.n * b.n) AS dot
  FROM p a JOIN p b USING (kind, zx, zy) WHERE a.player_id <> b.player_id GROUP BY ALL
), s AS (
  SELECT d.player_id, d.other_id, round(dot / (x.size * y.size), 9) AS similarity
  FROM dots d JOIN norm x ON x.player_id = d.player_id JOIN norm y ON y.player_id = d.other_id
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY similarity DESC, other_id) AS rank, other_id, similarity
FROM s QUALIFY rank <= 10
"""
