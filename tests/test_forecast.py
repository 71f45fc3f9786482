"""Team strengths against Newton's method on a full matrix, and result chances against plain sums."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans.forecast import forecast_matches, result_chances

MATCH = ("match_id long, match_status string, home_score long, away_score long, "
         "home_team struct<home_team_id: long>, away_team struct<away_team_id: long>")


def _newton(games, k):
    """Level, home advantage, attacks and defences by full Newton steps."""
    rows, goals = [], []
    for home, away, hs, as_ in games:
        for own, other, at_home, scored in ((home, away, 1, hs), (away, home, 0, as_)):
            row = np.zeros(2 + 2 * k)
            row[[0, 2 + own, 2 + k + other]] = 1
            row[1] = at_home
            rows.append(row)
            goals.append(scored)
    a, goals, x = np.array(rows), np.array(goals), np.zeros(2 + 2 * k)
    for _ in range(100):
        mean = np.exp(a @ x)
        x -= np.linalg.solve(a.T @ (a * mean[:, None]) + np.eye(len(x)), a.T @ (mean - goals) + x)
    return x


def test_strengths_and_forecasts(spark, tmp_path):
    rng = np.random.default_rng(1)
    k = 7
    # Teams 0 to 3 and 4 to 6 never meet; team 6 has won by a lot.
    pairs = [(h, a) for h in range(k) for a in range(k) if h != a and (h < 4) == (a < 4)]
    games = [(h, a, int(rng.poisson(1.5)) + 6 * (h == 6), int(rng.poisson(1.1))) for h, a in pairs for _ in range(2)]
    rows = [(i, "available", hs, as_, (h,), (a,)) for i, (h, a, hs, as_) in enumerate(games)]
    rows += [(900, "scheduled", None, None, (0,), (5,)), (901, "scheduled", None, None, (77,), (78,))]
    target = str(tmp_path / "strengths")
    got = {r["match_id"]: r for r in forecast_matches(spark.createDataFrame(rows, MATCH), target).collect()}
    x = _newton(games, k)
    fitted = {r["team_id"]: (r["attack"], r["defence"]) for r in spark.read.parquet(target).collect()}
    assert len(got) == len(rows) and set(fitted) == set(range(k))
    for team, (attack, defence) in fitted.items():
        assert (attack, defence) == pytest.approx((x[2 + team], x[2 + k + team]), abs=1e-8)
    assert got[900]["home_mean"] == pytest.approx(math.exp(x[0] + x[1] + x[2] + x[2 + k + 5]))
    assert (got[901]["home_mean"], got[901]["away_mean"]) == pytest.approx((math.exp(x[0] + x[1]), math.exp(x[0])))
    assert all(abs(r["p_home"] + r["p_draw"] + r["p_away"] - 1) < 1e-12 for r in got.values())


def test_result_chances_are_sums_over_all_scores(spark):
    means = [(0.001, 0.002), (1.4, 1.1), (9.0, 0.3), (40.0, 35.0)]
    rows = (spark.createDataFrame(means, "h double, a double")
            .select("h", "a", result_chances(F.col("h"), F.col("a")).alias("p")).collect())
    for r in rows:
        h, a = (np.array([math.exp(k * math.log(m) - m - math.lgamma(k + 1)) for k in range(150)]) for m in (r["h"], r["a"]))
        scores = np.outer(h, a)
        assert (r["p"]["p_home"], r["p"]["p_draw"], r["p"]["p_away"]) == pytest.approx(
            (np.tril(scores, -1).sum(), np.trace(scores), np.triu(scores, 1).sum()), abs=1e-12)


def test_forecast_without_played_matches(spark, tmp_path):
    matches = spark.createDataFrame([(1, "scheduled", None, None, (1,), (2,))], MATCH)
    (row,) = forecast_matches(matches, str(tmp_path / "strengths")).collect()
    assert (row["home_mean"], row["away_mean"]) == (1.0, 1.0) and row["p_home"] == pytest.approx(row["p_away"])
