"""League tables against SQL, and their order on made-up matches."""

from __future__ import annotations

from pitchlab.plans.standings import SEASON_STANDINGS_SQL, season_standings

from table_checks import assert_same, data_dir, duck


def test_standings_match_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(season_standings(spark, folder), duck(folder).execute(SEASON_STANDINGS_SQL).df())


def test_equal_teams_share_a_position(spark, tmp_path):
    """Made-up matches: two draws alike, a match without a score and a team against itself."""
    rows = [(1, 10, 11, 1, 1), (1, 12, 13, 0, 2), (1, 14, 10, None, 3), (1, 15, 15, 4, 0)]
    spark.createDataFrame(rows, "season_id long, home_team_id long, away_team_id long, home_score int, away_score int") \
        .write.parquet(f"{tmp_path}/league_matches.parquet")
    got = {r.team_id: (r.position, r.played, r.points) for r in season_standings(spark, str(tmp_path)).collect()}
    assert got == {13: (1, 1, 3), 10: (2, 1, 1), 11: (2, 1, 1), 14: (4, 0, 0), 12: (5, 1, 0)}
