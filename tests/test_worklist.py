"""What to fetch again, against SQL and on made-up matches."""

from __future__ import annotations

import pytest

from pitchlab.plans.keepers import KEEPER_HOME_AWAY_SPLIT_SQL, keeper_final_scores, keeper_home_away_split
from pitchlab.plans.worklist import REFETCH_WORKLIST_SQL, refetch_worklist

from table_checks import assert_same, data_dir, duck


def test_worklist_matches_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(refetch_worklist(spark, folder), duck(folder).execute(REFETCH_WORKLIST_SQL).df())


def test_only_the_own_teams_rows_complete_a_match(spark, tmp_path):
    """Made-up store: match 1 is complete, match 2 has only rows of a strange team, match 3 lacks a score and a half."""

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    save("matches", [(1, 10, 11, 0, 0, None), (2, 10, 11, 1, 0, None), (3, 10, 11, None, 2, None)],
         "match_id long, home_team_id long, away_team_id long, home_score int, away_score int, match_datetime_utc timestamp")
    halves = [(m, t, p) for m in (1, 3) for t in (10, 11) for p in ("ALL", "1ST", "2ND") if (m, t, p) != (3, 11, "2ND")]
    save("team_match_stats", [*halves, (2, 99, "ALL")], "match_id long, team_id long, period string")
    save("player_match_stats", [(m, t, k) for m in (1, 3) for t in (10, 11) for k in (1, 2)] + [(2, 99, 1), (2, 10, 1)],
         "match_id long, team_id long, player_id long")
    save("match_event_base", [(1, 10, "shot"), (1, 11, "goal"), (1, 11, "goal"), (3, 10, "shot"), (3, 10, "card"), (2, 99, "shot")],
         "match_id long, team_id long, event_type string")
    got = sorted((r.match_id, r.kind) for r in refetch_worklist(spark, str(tmp_path)).collect())
    assert got == [(2, "incidents"), (2, "lineups"), (2, "shotmap"), (2, "statistics"), (3, "round"), (3, "statistics")]
