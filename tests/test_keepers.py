"""Keeper rating chain against its DuckDB statements, plus hand-worked cases."""

from __future__ import annotations

import itertools
import re

import duckdb
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from pitchlab.functions.zones import Y_A, Y_B, Y_C, Y_D, Y_E, Y_F, shot_zone
from pitchlab.operators.scaling import clip_rescale, minmax_normalize
from pitchlab.operators.shots import shot_zones
from pitchlab.plans import keepers as plans
from pitchlab.session import settings

from table_checks import assert_same, data_dir, duck

QUERIES = [
    ("shot_zones", plans.SHOT_ZONES_SQL),
    ("zone_stats", plans.ZONE_STATS_SQL),
    ("shot_zone_rates", plans.SHOT_ZONE_RATES_SQL),
    ("keeper_goals_prevented", plans.KEEPER_GOALS_PREVENTED_SQL),
    ("corner_goals", plans.CORNER_GOALS_SQL),
    ("card_counts", plans.CARD_COUNTS_SQL),
    ("keeper_cases", plans.KEEPER_CASES_SQL),
    ("keeper_final_scores", plans.KEEPER_FINAL_SCORES_SQL),
    ("keeper_missing_shot_imputation", plans.KEEPER_MISSING_SHOT_IMPUTATION_SQL),
    ("keeper_idle_scores", plans.KEEPER_IDLE_SCORES_SQL),
    ("keeper_ratings", plans.KEEPER_RATINGS_SQL),
    ("keeper_leaderboard_overall", plans.KEEPER_LEADERBOARD_OVERALL_SQL),
    ("keeper_leaderboard_by_season", plans.KEEPER_LEADERBOARD_BY_SEASON_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
def test_matches_sql(spark, scale, name, sql):
    folder = data_dir(scale)
    assert_same(getattr(plans, name)(spark, folder), duck(folder).execute(sql).df())


def test_leaderboard_by_season_has_rows_at_larger_scale(spark):
    folder = data_dir("sf0.1")
    got = plans.keeper_leaderboard_by_season(spark, folder)
    assert_same(got, duck(folder).execute(plans.KEEPER_LEADERBOARD_BY_SEASON_SQL).df())
    assert got.count() == 10


ZONE_CASES = [
    (3.0, 50.0, "regular", "AG2"), (5.5, 50.0, "regular", "AC2"), (5.0, 29.84, "regular", "FL1"),
    (18.0, 50.0, "regular", "B2"), (25.0, 50.0, "regular", "YF3"), (25.0, 70.16, "regular", "YF3"),
    (40.0, 70.16, "regular", "ZF4"), (18.0, 10.0, "regular", "no_zone"), (12.0, 40.84, "regular", "no_zone"),
    (None, None, "regular", "no_zone"), (11.5, 50.0, "penalty", "penalty"), (10.0, 50.0, "penalty", "AC2"),
    (11.5, 50.0, None, "B1"),
]


def test_zone_edges(spark):
    df = spark.createDataFrame(
        [Row(x=x, y=y, s=s, want=w) for x, y, s, w in ZONE_CASES], "x double, y double, s string, want string"
    )
    got = df.select(shot_zone(F.col("x"), F.col("y"), F.col("s")).alias("z"), "want").collect()
    assert [r.z for r in got] == [r.want for r in got]


def test_zones_match_sql_on_all_edges(spark):
    edges = [-1.0, *(e for v in (0.0, 5.5, 11.0, 16.5, 20.15, 36.66) for e in (v, v + 0.001)), None]
    across = [-1.0, *(e for v in (0.0, Y_A, Y_B, Y_C, 50.0, Y_D, Y_E, Y_F, 100.0) for e in (v, v + 0.001)), None]
    shots = [(i, 7, 1.0, "goal", s, x, y) for i, (x, y, s) in enumerate(itertools.product(edges, across, ["penalty", "regular", None]))]
    names = ["event_id", "shooter_player_id", "xg", "shot_outcome", "situation", "player_coord_x", "player_coord_y"]
    details = spark.createDataFrame(shots, "event_id long, shooter_player_id long, xg double, shot_outcome string, situation string, "
                                           "player_coord_x double, player_coord_y double")
    base = spark.range(len(shots)).selectExpr("id AS event_id", "1L AS match_id", "2L AS team_id", "'shot' AS event_type")
    con = duckdb.connect()
    con.register("shot_events", pd.DataFrame(shots, columns=names).astype({"situation": "string"}))
    con.register("match_event_base", base.toPandas())
    assert_same(shot_zones(base, details), con.execute(plans.SHOT_ZONES_SQL).df())


def test_zoning_code_is_small_enough_to_be_compiled(spark, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):  # else code is written only as stages run
        plans.shot_zones(spark, data_dir("sf0.001")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_credit_joins_events_and_shots_once(spark):
    folder = data_dir("sf0.001")
    plan = plans.keeper_goals_prevented(spark, folder)
    assert not [f for f in plan.inputFiles() if "/shot_events" in f or "/match_event_base" in f]


def test_minmax_constant_column_gives_zero(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, None)], "k int, v double")
    got = {r.k: r.v_norm for r in minmax_normalize(df, ["v"]).collect()}
    assert got == {1: 0.0, 2: 0.0, 3: None}


def test_rescale_constant_is_null(spark):
    df = spark.createDataFrame([(1, 300.0), (2, 400.0)], "k int, v double")
    assert [r.v for r in clip_rescale(df, "v", 105.0, 225.0).collect()] == [None, None]
