"""Clustering, role naming and the defender score on small built inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.operators import defenders as dm
from pitchlab.operators import roles as rl
from pitchlab.plans import roles as plans

from table_checks import assert_same, data_dir, duck


def test_planted_groups_recovered_at_local_optimum(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(0.0, 0.3, size=(30, 3))
    b = rng.normal(4.0, 0.3, size=(20, 3))
    pts = np.vstack([a, b])
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "player_id long, f1 double, f2 double, f3 double")
    vec = rl.assemble(df, ["f1", "f2", "f3"])
    got = {r.player_id: r.cluster for r in rl.cluster(vec, 2, seed=2025, starts=3).collect()}
    first = {got[i] for i in range(30)}
    second = {got[i] for i in range(30, 50)}
    assert len(first) == 1 and len(second) == 1 and first != second
    # Every point is nearest to its own cluster's mean (standardised units).
    z = (pts - pts.mean(axis=0)) / pts.std(axis=0)
    labels = np.array([got[i] for i in range(50)])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for i, p in enumerate(z):
        d = {c: np.sum((p - m) ** 2) for c, m in centres.items()}
        assert d[labels[i]] <= min(d.values()) + 1e-9


def test_rerun_gives_same_partition(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 2))
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "player_id long, x double, y double")
    vec = rl.assemble(df, ["x", "y"])

    def partition(labels):
        groups = {}
        for r in labels.collect():
            groups.setdefault(r.cluster, set()).add(r.player_id)
        return sorted(map(sorted, groups.values()))

    assert partition(rl.cluster(vec, 3, starts=2)) == partition(rl.cluster(vec, 3, starts=2))


def test_cluster_naming_rules():
    d = rl.name_clusters("D", {0: {"crosses_accurate": 0.5}, 1: {"crosses_accurate": 2.0}})
    assert d == {0: "CB", 1: "LB"}
    f = rl.name_clusters("F", {0: {"crosses_accurate": 3.0}, 1: {"crosses_accurate": 1.0}})
    assert f == {0: "EX", 1: "DC"}
    m = rl.name_clusters("M", {
        0: {"crosses_accurate": 1, "expected_goals": 0.1, "expected_assists": 0.1, "tackles": 3, "interceptions": 2},
        1: {"crosses_accurate": 4, "expected_goals": 0.9, "expected_assists": 0.9, "tackles": 1, "interceptions": 1},
        2: {"crosses_accurate": 1, "expected_goals": 0.5, "expected_assists": 0.3, "tackles": 1, "interceptions": 1},
        3: {"crosses_accurate": 0, "expected_goals": 0.0, "expected_assists": 0.0, "tackles": 1, "interceptions": 0},
    })
    assert m == {1: "MW", 2: "MCO", 0: "MCD", 3: "MC"}


def test_player_totals_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(plans.player_totals_per90(spark, folder), duck(folder).execute(plans.PLAYER_TOTALS_PER90_SQL).df())


def test_roles_cover_every_player(spark):
    folder = data_dir("sf0.01")
    roles = plans.player_roles(spark, folder)
    con = duck(folder)
    assert roles.count() == con.execute("SELECT count(*) FROM players").fetchone()[0]
    keepers = con.execute(
        "SELECT count(DISTINCT player_id) FROM player_match_stats WHERE played_position = 'G' AND minutes_played > 15"
    ).fetchone()[0]
    assert roles.filter(F.array_contains("roles", "G")).count() == keepers
    assert roles.filter(F.size("roles") == 0).count() == 0


def _defender(spark, roles, **stats):
    base = {c: 0 for c in dm.PER90_SOURCES if c != "offsides"}
    base.update({"passes_total": 0, "long_balls_total": 0, "crosses_total": 0, "own_goals": 0,
                 "errors_leading_to_goal": 0, "penalty_committed": 0, "red_cards": 0, "yellow_cards": 0,
                 "errors_leading_to_shot": 0, "minutes_played": 90, "offsides": 0})
    base.update(stats)
    cols = sorted(base)
    row = tuple(float(base[c]) for c in cols) + (roles, False)
    schema = ", ".join(f"{c} double" for c in cols) + ", roles array<string>, clean_sheet boolean"
    return spark.createDataFrame([row], schema)


@pytest.mark.parametrize("roles,want", [(["CB"], 13.6), (None, 13.6), (["LB"], 7.7), (["MCD"], 5.0)])
def test_defender_worked_example(spark, roles, want):
    # 90 minutes, 2 tackles, 1 interception, 3 opponent offsides, everything else 0, a goal conceded.
    df = _defender(spark, roles, tackles=2, interceptions=1, offsides=3)
    assert dm.defender_raw_score(df).first().raw_score == pytest.approx(want)


def test_rescale_within_role_groups(spark):
    rows = [("CB", -50.0), ("CB", 10.0), ("CB", 40.0), ("LB", 0.0), ("LB", 5.0), ("other", 5.0), ("CB", None)]
    df = spark.createDataFrame(rows, "role_group string, raw_score double")
    scores = {(r.role_group, r.raw_score): r.defender_score for r in dm.rescale_by_role(df).collect()}
    assert scores[("CB", -50.0)] == 30.0 and scores[("CB", 40.0)] == 100.0
    assert scores[("CB", 10.0)] == pytest.approx(30 + 30 / 60 * 70)
    assert scores[("LB", 0.0)] == 30.0 and scores[("LB", 5.0)] == 100.0
    assert scores[("other", 5.0)] == 5.0 and scores[("CB", None)] == 30.0


def test_defender_season_board_matches_pandas(spark):
    from pitchlab.plans import defenders as dplans

    folder = data_dir("sf0.1")
    ratings = dplans.defender_ratings(spark, folder).select("player_id", "season_id", "defender_score").toPandas()
    g = ratings.groupby(["player_id", "season_id"], dropna=False)["defender_score"].agg(["size", "mean"]).reset_index()
    g = g[g["size"] > 19].sort_values(["mean", "player_id", "season_id"], ascending=[False, True, True]).head(10)
    got = dplans.defender_leaderboard_by_season(spark, folder).toPandas()
    assert len(g) > 0
    assert list(got["player_id"]) == list(g["player_id"])
    assert list(got["season_id"]) == list(g["season_id"])
    assert list(got["matches"]) == list(g["size"])
    assert np.allclose(got["mean_score"], g["mean"])


def test_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(5, 1.0, 2.0), (3, 1.0, 2.0), (9, 4.0, 0.0)], "player_id long, x double, y double")
    vec = rl.assemble(df, ["x", "y"], standardise=False)
    got = {r.player_id: r.cluster for r in rl.cluster(vec, 4).collect()}
    assert got == {3: 0, 5: 0, 9: 1}
    empty = rl.assemble(df.filter("false"), ["x", "y"], standardise=False)
    assert rl.cluster(empty, 2).count() == 0


def test_sweep_skips_k_above_distinct_points(spark):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate([(0, 0), (0, 0), (5, 5), (9, 0)])]
    vec = rl.assemble(spark.createDataFrame(rows, "player_id long, x double, y double"), ["x", "y"], standardise=False)
    got = {r.k: r.inertia for r in rl.kmeans_sweep(vec, range(2, 6)).collect()}
    assert sorted(got) == [2, 3]
    assert got[3] == pytest.approx(0.0)


def test_scores_are_joined_once_before_rescaling(spark, tmp_path, monkeypatch):
    """Made-up raw scores that come from a join."""
    from pitchlab.plans import defenders as plans

    rows = spark.createDataFrame([(1, 1, 1, 1, True, "CB", 5.0, 7.0), (1, 2, 1, 1, True, "CB", 9.0, 7.0)],
                                 "match_id long, player_id long, team_id long, season_id long, is_home boolean, role_group string, "
                                 "raw_score double, provider_rating double")
    monkeypatch.setattr(plans, "_raw", lambda store: rows.join(spark.range(3).withColumnRenamed("id", "player_id"), "player_id"))
    rescale, seen = plans.dm.rescale_by_role, []
    monkeypatch.setattr(plans.dm, "rescale_by_role", lambda raw: seen.append(raw._jdf.queryExecution().optimizedPlan().toString()) or rescale(raw))
    scores = plans.rating_table(plans.Store(spark, str(tmp_path)))
    assert sorted(r.defender_score for r in scores.collect()) == [30.0, 100.0] and "Join" not in seen[0]
