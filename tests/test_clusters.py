"""K-means of many groups: laws of a settled clustering, and roles per season."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.operators import clusters
from pitchlab.operators.clusters import cluster_groups, cluster_sweep
from pitchlab.plans.roles import player_roles_by_season

from table_checks import data_dir, duck

SCHEMA = "season long, id long, k int, x array<double>"


def made_up_rows(seasons):
    """Made-up points: per season as many blobs as clusters; the last season has copies of one point only."""
    rows = []
    for season in seasons:
        rng = np.random.default_rng(season)
        k = 2 + season % 3
        x = rng.normal(size=(k, 5))[rng.integers(0, k, 80)] * 6 + rng.normal(size=(80, 5)) if season < 9 else np.ones((80, 5))
        rows += [(season, i, k, p.tolist()) for i, p in enumerate(x)]
    return rows


def partition(found):
    """Each season's clusters as sets of ids, whatever their numbers."""
    sets = found.groupBy("season", "cluster").agg(F.array_sort(F.collect_list("id")).alias("ids")).collect()
    return {(r.season, tuple(r.ids)) for r in sets if r.cluster is not None}


def test_groups_settle_alone(spark):
    rows = made_up_rows([1, 2, 3, 9])
    found = cluster_groups(spark.createDataFrame(rows, SCHEMA).repartition(7), ["season"], ["id"])
    got = {(r.season, r.id): r.cluster for r in found.collect()}
    assert len(got) == len(rows) and {got[9, i] for i in range(80)} == {None}
    for season in (1, 2, 3):
        x = np.array([r[3] for r in rows if r[0] == season])
        label = np.array([got[season, i] for i in range(80)])
        k = 2 + season % 3
        assert set(label) == set(range(k))
        means = np.array([x[label == c].mean(axis=0) for c in range(k)])
        assert (np.linalg.norm(x[:, None] - means, axis=2).argmin(axis=1) == label).all()
    alone = cluster_groups(spark.createDataFrame(made_up_rows([2]), SCHEMA).coalesce(1), ["season"], ["id"])
    assert partition(alone) == {p for p in partition(found) if p[0] == 2}


def test_fewer_points_than_clusters(spark):
    rows = [(1, i, 3, [float(i % 2)]) for i in range(6)]
    found = cluster_groups(spark.createDataFrame(rows, SCHEMA), ["season"], ["id"], fewer=True)
    assert partition(found) == {(1, (0, 2, 4)), (1, (1, 3, 5))}
    assert cluster_groups(spark.createDataFrame([], SCHEMA), ["season"], ["id"]).count() == 0


def test_roles_of_every_season(spark):
    folder = data_dir("sf0.01")
    got = player_roles_by_season(spark, folder, starts=2).toPandas()
    want = duck(folder).execute("""
        SELECT season_id, player_id, played_position AS position, sum(minutes_played)::BIGINT AS minutes
        FROM league_player_match_stats JOIN league_matches USING (match_id)
        WHERE played_position IN ('D', 'M', 'F') AND minutes_played > 15
        GROUP BY ALL HAVING sum(minutes_played) >= 450""").df()
    key = ["season_id", "player_id", "position", "minutes"]
    assert set(got[key].itertuples(index=False, name=None)) == set(want[key].itertuples(index=False, name=None))
    roles = got.groupby(["season_id", "position"]).role.agg(set)
    expected = {"D": {"CB", "LB"}, "M": {"MW", "MCO", "MCD", "MC"}, "F": {"EX", "DC"}}
    assert all(found == expected[position] for (_, position), found in roles.items())


def test_sweep_equals_comparing_all_rows(spark):
    """Made-up points around three centres, one of them twice."""
    rng = np.random.default_rng(5)
    x = np.repeat([[0.0, 0.0], [9.0, 0.0], [0.0, 9.0]], 30, axis=0) + rng.normal(size=(90, 2))
    x[1] = x[0]
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "x array<double>")
    found = {k: (inertia, silhouette) for k, inertia, silhouette in cluster_sweep(rows, [2, 3, 500])}
    assert set(found) == {2, 3}
    own = np.repeat([0, 1, 2], 30)
    squares = np.square(x[:, None] - x[None]).sum(axis=2)
    means = np.stack([squares[:, own == c].mean(axis=1) for c in range(3)], axis=1)
    inner = means[np.arange(90), own] * 30 / 29
    means[np.arange(90), own] = np.inf
    outer = means.min(axis=1)
    inertia = sum(np.square(x[own == c] - x[own == c].mean(axis=0)).sum() for c in range(3))
    assert np.allclose(found[3], (inertia, ((outer - inner) / np.maximum(inner, outer)).mean()), rtol=1e-5)


@pytest.mark.parametrize("size", [1, 1 << 40])
def test_few_rows_need_distances_one_by_one(monkeypatch, size):
    rng = np.random.default_rng(6)
    x = rng.integers(-1000, 1000, (2000, 12)) * size
    x[:3] = 0
    # The first three rows are equally near to two centres; the first of them counts.
    sets = [x[100:104].astype(float), np.array([[size] * 12, [-size] * 12], float)]
    squares, rows = clusters._squares, []
    monkeypatch.setattr(clusters, "_squares", lambda some, c: rows.append(len(some)) or squares(some, c))
    found = clusters._added(x, sets)
    assert 3 <= sum(rows) < 50
    for sums, centres in zip(found, sets):
        own = squares(x, centres).argmin(axis=1)
        assert sums.tolist() == [[int((own == c).sum()), *x[own == c].sum(axis=0).tolist()] for c in range(len(centres))]
