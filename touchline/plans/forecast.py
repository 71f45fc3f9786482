"""Forecast of goals and results from every team's attack and defence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.joins import maybe_broadcast
from touchline.operators.raw_zone import load_current_matches, played
from touchline.session import new_work_dir, ship_library

STRENGTHS = "team_id long, attack double, defence double"


def minimise(value_and_gradient: Callable, start: np.ndarray, curvature: np.ndarray, tol: float = 1e-9,
             max_steps: int = 1000, memory: int = 20) -> np.ndarray:
    """Minimum of a smooth convex function by L-BFGS.

    ``curvature`` is a rough second derivative for each value; variables are scaled
    by it. Ends when no scaled slope exceeds ``tol``.
    """
    scale = 1 / np.sqrt(curvature)
    x, steps = start / scale, []
    f, g = value_and_gradient(start)
    g = g * scale
    for _ in range(max_steps):
        if np.max(np.abs(g)) <= tol:
            return x * scale
        q, weights = g.copy(), []
        for s, y in reversed(steps):
            weights.append(s @ q / (s @ y))
            q -= weights[-1] * y
        if steps:
            s, y = steps[-1]
            q *= s @ y / (y @ y)
        for (s, y), w in zip(steps, reversed(weights)):
            q += s * (w - y @ q / (s @ y))
        length = 1.0
        while True:
            f_new, g_new = value_and_gradient((x - length * q) * scale)
            # Close to the minimum, values differ by rounding alone.
            if f_new <= f - 1e-4 * length * (g @ q) + 1e-13 * abs(f):
                break
            length /= 2
            if length < 1e-12:
                raise RuntimeError("the search for team strengths found no way down")
        s, y = -length * q, g_new * scale - g
        if s @ y > 0:
            steps = [*steps[1 - memory:], (s, y)]
        x, f, g = x + s, f_new, g_new * scale
    raise RuntimeError(f"team strengths have not settled after {max_steps} steps")


def fit_strengths(matches: DataFrame) -> tuple[float, float, DataFrame]:
    """Level of goals, advantage of the home side, and each team's attack and defence (logarithms).

    A side's goals are Poisson with mean exp(level + home advantage + its
    attack + the other's defence); all values are held to zero by half their
    sum of squares, so teams with few matches stay close to the average.
    Matches are first reduced to one row per pairing and stored. Each step of
    the search is one pass over the pairings in tasks; the driver holds two
    values for each team, as it does for the weights of any linear model.
    """
    spark = matches.sparkSession
    home, away = F.col("home_team.home_team_id"), F.col("away_team.away_team_id")
    path = new_work_dir(spark, "pairings") + "/pairings"
    (played(matches).where(home.isNotNull() & away.isNotNull()).groupBy(home.alias("home_id"), away.alias("away_id"))
     .agg(F.count("*").alias("n"), F.sum("home_score").alias("home_goals"), F.sum("away_score").alias("away_goals"))
     .write.parquet(path))
    pairings = spark.read.parquet(path)

    def side(team: str, scored: str, conceded: str) -> Column:
        return F.struct(F.col(team).alias("team_id"), F.col(scored).alias("scored"), F.col(conceded).alias("conceded"))

    goals = (pairings.select(F.inline(F.array(side("home_id", "home_goals", "away_goals"), side("away_id", "away_goals", "home_goals"))))
             .groupBy("team_id").agg(F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"))
             .orderBy("team_id").toPandas())
    if goals.empty:
        return 0.0, 0.0, spark.createDataFrame([], STRENGTHS)
    teams, k = goals["team_id"].to_numpy(), len(goals)
    home_goals = pairings.agg(F.sum("home_goals")).first()[0]
    # Order of the values: level, home advantage, attacks, defences.
    seen = np.concatenate([[goals["scored"].sum(), home_goals], goals["scored"], goals["conceded"]]).astype(float)
    ship_library(spark)

    def value_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        def means(batches):
            total = np.zeros(len(x))
            for b in batches:
                h, a, n = np.searchsorted(teams, b["home_id"]), np.searchsorted(teams, b["away_id"]), b["n"].to_numpy()
                with np.errstate(over="ignore"):
                    at_home = n * np.exp(x[0] + x[1] + x[2 + h] + x[2 + k + a])
                    on_road = n * np.exp(x[0] + x[2 + a] + x[2 + k + h])
                total[0] += at_home.sum() + on_road.sum()
                total[1] += at_home.sum()
                total[2:] += np.bincount(np.concatenate([h, a, k + a, k + h]), minlength=2 * k,
                                         weights=np.concatenate([at_home, on_road, at_home, on_road]))
            some = np.flatnonzero(total)
            yield pd.DataFrame({"i": some, "total": total[some]})

        sums = pairings.mapInPandas(means, "i long, total double").groupBy("i").agg(F.sum("total").alias("total")).toPandas()
        expected = np.zeros(len(x))
        expected[sums["i"]] = sums["total"]
        return expected[0] - seen @ x + x @ x / 2, expected - seen + x

    x = minimise(value_and_gradient, np.zeros(2 + 2 * k), 1 + seen)
    strengths = pd.DataFrame({"team_id": teams, "attack": x[2:2 + k], "defence": x[2 + k:]})
    return float(x[0]), float(x[1]), spark.createDataFrame(strengths, STRENGTHS)


def result_chances(home_mean: Column, away_mean: Column) -> Column:
    """Chances of a home win, a draw and an away win for independent Poisson goal counts.

    Goal counts are followed until what is left is below the rounding error.
    """
    more = F.greatest(home_mean, away_mean)
    last = F.ceil(more + 12 * F.sqrt(more) + 20).cast("int")

    def state(h, a, up_to_h, up_to_a, home, draw, away) -> Column:
        return F.struct(h.alias("h"), a.alias("a"), up_to_h.alias("up_to_h"), up_to_a.alias("up_to_a"),
                        home.alias("p_home"), draw.alias("p_draw"), away.alias("p_away"))

    def next_goal(s: Column, goals: Column) -> Column:
        h, a = s["h"] * home_mean / goals, s["a"] * away_mean / goals
        return state(h, a, s["up_to_h"] + h, s["up_to_a"] + a,
                     s["p_home"] + h * s["up_to_a"], s["p_draw"] + h * a, s["p_away"] + a * s["up_to_h"])

    h, a, none = F.exp(-home_mean), F.exp(-away_mean), F.lit(0.0)
    return F.aggregate(F.sequence(F.lit(1), last), state(h, a, h, a, none, h * a, none), next_goal)


def forecast_matches(matches: DataFrame, target: str) -> DataFrame:
    """Expected goals and result chances of every match, played or not; team strengths are written to ``target``."""
    level, home_advantage, strengths = fit_strengths(matches)
    strengths.write.parquet(target)
    strengths = maybe_broadcast(matches.sparkSession.read.parquet(target))

    def of(side: str) -> DataFrame:
        return strengths.select(F.col("team_id").alias(f"{side}_id"), F.col("attack").alias(f"{side}_attack"),
                                F.col("defence").alias(f"{side}_defence"))

    def value(name: str) -> Column:
        return F.coalesce(name, F.lit(0.0))

    return (matches.select("match_id", F.col("home_team.home_team_id").alias("home_id"),
                           F.col("away_team.away_team_id").alias("away_id"))
            .join(of("home"), "home_id", "left").join(of("away"), "away_id", "left")
            .select("match_id", F.exp(level + home_advantage + value("home_attack") + value("away_defence")).alias("home_mean"),
                    F.exp(level + value("away_attack") + value("home_defence")).alias("away_mean"))
            .withColumn("p", result_chances(F.col("home_mean"), F.col("away_mean")))
            .select("match_id", "home_mean", "away_mean", "p.p_home", "p.p_draw", "p.p_away"))


def match_goal_forecast(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Goals and result chances of every match, scheduled ones included."""
    return forecast_matches(load_current_matches(spark, tables_dir), target or new_work_dir(spark, "strengths") + "/strengths")
