"""Graph and rating models: pass-network PageRank, expected threat, Elo ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.datetime import match_datetime
from touchline.operators import events as ev
from touchline.operators.graph import connected_components, pagerank_groups
from touchline.operators.joins import maybe_broadcast
from touchline.operators.raw_zone import load_current_matches, load_raw_events, played
from touchline.plans.match_events import completed_pass_network
from touchline.session import ship_library

# ---------------------------------------------------------------- PageRank


def pass_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of players in each team's completed-pass network of each match.

    Passes are first aggregated to weighted edges (one row per passer and
    recipient); each match-team graph is then solved exactly in one task.
    """
    edges = completed_pass_network(events)
    return pagerank_groups(edges, ["match_id", "team_id"], "passer_id", "recipient_id", "passes", damping)


# Event fields the report reads.
PASS_NETWORK_PAGERANK_FIELDS = [
    "type.name", "pass.outcome", "player.id", "pass.recipient.id", "team.id", "pass.length",
]


def pass_network_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players ranked by PageRank in each team's completed-pass network per match."""
    return pass_pagerank(load_raw_events(spark, tables_dir, PASS_NETWORK_PAGERANK_FIELDS))

# ---------------------------------------------------------------- expected threat


GRID_X, GRID_Y, CELL = 12, 8, 10.0


def _zone(x, y):
    ok = x.between(0, 120) & y.between(0, 80)
    zx = F.least(F.floor(x / CELL), F.lit(GRID_X - 1)).cast("int")
    zy = F.least(F.floor(y / CELL), F.lit(GRID_Y - 1)).cast("int")
    return F.when(ok, zx), F.when(ok, zy)


def solve_expected_threat(zone_stats: pd.DataFrame, moves: pd.DataFrame, tol: float = 1e-12,
                          max_iter: int = 100_000) -> np.ndarray:
    """Value-iterate ``xt = s*g + m * T xt`` from zero on a 12 by 8 grid until it settles."""
    nz = GRID_X * GRID_Y
    shots = np.zeros(nz)
    goals = np.zeros(nz)
    move_n = np.zeros(nz)
    trans = np.zeros((nz, nz))
    for r in zone_stats.itertuples(index=False):
        z = r.zone_x * GRID_Y + r.zone_y
        shots[z] += r.shots
        goals[z] += r.goals
        move_n[z] += r.moves
    for r in moves.itertuples(index=False):
        trans[r.zone_x * GRID_Y + r.zone_y, r.end_x * GRID_Y + r.end_y] += r.n
    total = shots + move_n
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(total > 0, shots / total, 0.0)
        m = np.where(total > 0, move_n / total, 0.0)
        g = np.where(shots > 0, goals / shots, 0.0)
        t = np.where(move_n[:, None] > 0, trans / np.where(move_n[:, None] > 0, move_n[:, None], 1.0), 0.0)
    xt = np.zeros(nz)
    for _ in range(max_iter):
        nxt = s * g + m * (t @ xt)
        done = np.max(np.abs(nxt - xt)) <= tol
        xt = nxt
        if done:
            return xt
    raise RuntimeError(f"expected threat has not settled after {max_iter} iterations")


def zoned_actions(events: DataFrame, *keep) -> DataFrame:
    """Events on the pitch with the zones they start and end in, and whether they are moves, shots or goals.

    Moves are completed passes and carries; other events, and moves that end
    off the pitch, have no end zone. ``keep`` are further columns to carry.
    """
    zx, zy = _zone(*ev.location_xy(F.col("location")))
    end = (F.when(ev.is_completed_pass(), F.col("pass.end_location"))
           .when(ev.is_type("Carry"), F.col("carry.end_location")))
    ex, ey = _zone(*ev.location_xy(end))
    return (events.select(*keep, zx.alias("zone_x"), zy.alias("zone_y"), ex.alias("end_x"), ey.alias("end_y"),
                          (ev.is_completed_pass() | ev.is_type("Carry")).alias("is_move"),
                          (ev.is_shot() & F.col("location").isNotNull()).alias("is_shot"),
                          ev.is_shot_goal().alias("is_goal"))
            .where(F.col("zone_x").isNotNull()))


def threat_grid(events: DataFrame) -> DataFrame:
    """Expected-threat value of every zone of a 12 by 8 grid from moves and shots.

    The events are read once, into partially aggregated counts for each pair
    of start and end zone (at most 96 x 97 rows); the fixed point is then solved
    on these in a single task.
    """
    counts = (zoned_actions(events).groupBy("zone_x", "zone_y", "end_x", "end_y")
              .agg(F.count_if("is_shot").alias("shots"), F.count_if(F.col("is_shot") & F.col("is_goal")).alias("goals"),
                   F.count_if(F.col("is_move") & F.col("end_x").isNotNull()).alias("moves")))
    # One empty row, so that the grid is solved (all zeros) without any event.
    zone, none = F.lit(0), F.lit(0).cast("bigint")
    corner = events.sparkSession.range(1).select(
        zone.alias("zone_x"), zone.alias("zone_y"), zone.alias("end_x"), zone.alias("end_y"),
        none.alias("shots"), none.alias("goals"), none.alias("moves"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        zones = pdf.groupby(["zone_x", "zone_y"], as_index=False)[["shots", "goals", "moves"]].sum()
        moves = pdf[pdf["moves"] > 0].rename(columns={"moves": "n"})
        xt = solve_expected_threat(zones, moves.astype({"end_x": "int64", "end_y": "int64"}))
        gx, gy = np.divmod(np.arange(GRID_X * GRID_Y), GRID_Y)
        return pd.DataFrame({"zone_x": gx.astype("int32"), "zone_y": gy.astype("int32"), "xt": xt})

    ship_library(events.sparkSession)
    return (counts.unionByName(corner).withColumn("grid", F.lit(0)).groupBy("grid")
            .applyInPandas(solve, "zone_x int, zone_y int, xt double"))


# Event fields the report reads.
EXPECTED_THREAT_GRID_FIELDS = [
    "type.name", "location", "pass.end_location", "pass.outcome", "carry.end_location",
    "shot.outcome.name",
]


def expected_threat_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected threat of each zone of a twelve by eight pitch grid."""
    return threat_grid(load_raw_events(spark, tables_dir, EXPECTED_THREAT_GRID_FIELDS))



def threat_added(events: DataFrame, grid: DataFrame) -> DataFrame:
    """What each player's passes and carries added in expected threat, by a grid from :func:`threat_grid`.

    A move adds the value of the zone it ends in less that of the zone it
    starts in. The grid's 96 values go into the plan as constants, so the
    events are read once and only each player's sums are shuffled.
    """
    cells = {(r["zone_x"], r["zone_y"]): r["xt"] for r in grid.collect()}
    values = F.array(*(F.lit(cells[x, y]) for x in range(GRID_X) for y in range(GRID_Y)))

    def value(x: str, y: str):
        return F.get(values, F.col(x) * GRID_Y + F.col(y))

    is_pass = F.col("kind") == "Pass"
    added = value("end_x", "end_y") - value("zone_x", "zone_y")
    return (zoned_actions(events, ev.player_id().alias("player_id"), ev.type_name().alias("kind"))
            .where("player_id IS NOT NULL AND is_move AND end_x IS NOT NULL")
            .groupBy("player_id")
            .agg(ev.count_if(is_pass).alias("passes"), ev.count_if(~is_pass).alias("carries"),
                 F.sum(F.when(is_pass, added).otherwise(0.0)).alias("pass_threat"),
                 F.sum(F.when(~is_pass, added).otherwise(0.0)).alias("carry_threat")))


def player_threat_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected threat that each player's passes and carries added."""
    events = load_raw_events(spark, tables_dir, [*EXPECTED_THREAT_GRID_FIELDS, "player.id"])
    return threat_added(events, threat_grid(events))

# ---------------------------------------------------------------- Elo


ELO_START, ELO_K = 1500.0, 20.0


def replay_elo(matches: pd.DataFrame, start: float = ELO_START, k: float = ELO_K) -> pd.DataFrame:
    """Replay matches (sorted by kick-off, then id) with the Elo rule; one row per team."""
    ratings: dict[int, float] = {}
    played_n: dict[int, int] = {}
    last: dict[int, int] = {}
    m = matches.sort_values(["match_datetime", "match_id"], kind="mergesort")
    for mid, h, a, hs, as_ in zip(m["match_id"], m["home_id"], m["away_id"], m["home_score"], m["away_score"]):
        rh, ra = ratings.get(h, start), ratings.get(a, start)
        eh = 1.0 / (1.0 + 10 ** ((ra - rh) / 400.0))
        sh = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        ratings[h] = rh + k * (sh - eh)
        ratings[a] = ra + k * ((1.0 - sh) - (1.0 - eh))
        for t in (h, a):
            played_n[t] = played_n.get(t, 0) + 1
            last[t] = mid
    teams = sorted(ratings)
    return pd.DataFrame({"team_id": teams, "rating": [ratings[t] for t in teams],
                         "n_matches": [played_n[t] for t in teams],
                         "last_match_id": [last[t] for t in teams]})


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Elo rating of every team after replaying all played matches in time order.

    A rating depends on every earlier match of the teams met, so the replay
    is sequential within a connected group of teams. Teams are grouped into
    connected components of the "played each other" graph (computed with
    Spark), and each component's matches are replayed in one task; separate
    leagues replay in parallel.
    """
    p = played(matches).withColumn("match_datetime", match_datetime(F.col("match_date"), F.col("kick_off")))
    games = p.where(F.col("match_datetime").isNotNull()).select(
        "match_id", "match_datetime",
        F.col("home_team.home_team_id").alias("home_id"), F.col("away_team.away_team_id").alias("away_id"),
        "home_score", "away_score")
    comps = connected_components(games.select(F.col("home_id").alias("src"), F.col("away_id").alias("dst")))
    tagged = games.join(maybe_broadcast(comps.withColumnRenamed("vertex", "home_id")), "home_id")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return replay_elo(pdf)

    ship_library(matches.sparkSession)
    return (tagged.groupBy("component")
            .applyInPandas(run, "team_id long, rating double, n_matches long, last_match_id long"))


def team_elo_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team rated by replaying all played matches in time order with the Elo rule."""
    return elo_ratings(load_current_matches(spark, tables_dir))
