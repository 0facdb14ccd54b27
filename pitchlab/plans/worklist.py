"""What is missing from the store and must be fetched again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.sources.store import table_path

#: One bit for each thing a team can have in a match.
PERIODS, LINEUP, INCIDENT, SHOT = {"ALL": 1, "1ST": 2, "2ND": 4}, 8, 16, 32
ALL_PERIODS = sum(PERIODS.values())


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Stored matches and the kind of response to fetch again for each, because its data are missing or incomplete.

    - round: a score is missing
    - statistics: a team lacks one of the periods ALL, 1ST and 2ND
    - lineups: a team has no player
    - incidents, shotmap: neither team has an event other than a shot, or a shot

    Rows of teams that did not play the match don't count.
    """
    def rows(table: str) -> DataFrame:
        return spark.read.parquet(table_path(folder, table))

    period = reduce(lambda rest, p: rest.when(F.col("period") == p[0], p[1]), PERIODS.items(), F.when(F.lit(False), 0))
    has = [
        rows("team_match_stats").select("match_id", "team_id", period.alias("has")),
        rows("player_match_stats").select("match_id", "team_id", F.lit(LINEUP).alias("has")),
        rows("match_event_base").select(
            "match_id", "team_id", F.when(F.col("event_type") == "shot", SHOT).when(F.col("event_type") != "shot", INCIDENT).alias("has")),
    ]
    teams = reduce(DataFrame.union, has).groupBy("match_id", "team_id").agg(F.coalesce(F.bit_or("has"), F.lit(0)).alias("has"))
    matches = rows("matches")
    for side in ("home", "away"):
        own = teams.select("match_id", F.col("team_id").alias(f"{side}_team_id"), F.col("has").alias(side))
        matches = matches.join(own, ["match_id", f"{side}_team_id"], "left")
    home, away = F.coalesce("home", F.lit(0)), F.coalesce("away", F.lit(0))
    both, either = home.bitwiseAND(away), home.bitwiseOR(away)
    missing = {
        "round": F.col("home_score").isNull() | F.col("away_score").isNull(),
        "statistics": both.bitwiseAND(F.lit(ALL_PERIODS)) != ALL_PERIODS,
        "lineups": both.bitwiseAND(F.lit(LINEUP)) == 0,
        "incidents": either.bitwiseAND(F.lit(INCIDENT)) == 0,
        "shotmap": either.bitwiseAND(F.lit(SHOT)) == 0,
    }
    kinds = F.array_compact(F.array(*[F.when(condition, F.lit(kind)) for kind, condition in missing.items()]))
    return matches.select("match_id", F.explode(kinds).alias("kind"), "match_datetime_utc")


# --- reference SQL -------------------------------------------------------------

REFETCH_WORKLIST_SQL = """
WITH own AS (
  SELECT match_id, home_team_id AS team_id FROM matches UNION SELECT match_id, away_team_id FROM matches
), stats AS (
  SELECT DISTINCT match_id, team_id, period FROM team_match_stats SEMI JOIN own USING (match_id, team_id)
  WHERE period IN ('ALL', '1ST', '2ND')
), players AS (
  SELECT DISTINCT match_id, team_id FROM player_match_stats SEMI JOIN own USING (match_id, team_id)
), events AS (
  SELECT DISTINCT match_id, event_type = 'shot' AS shot FROM match_event_base SEMI JOIN own USING (match_id, team_id)
), wanted AS (
  SELECT match_id, 'round' AS kind FROM matches WHERE home_score IS NULL OR away_score IS NULL
  UNION ALL SELECT match_id, 'statistics' FROM matches m WHERE (SELECT count(*) FROM stats s WHERE s.match_id = m.match_id) < 6
  UNION ALL SELECT match_id, 'lineups' FROM matches m WHERE (SELECT count(*) FROM players p WHERE p.match_id = m.match_id) < 2
  UNION ALL SELECT match_id, 'incidents' FROM matches WHERE match_id NOT IN (SELECT match_id FROM events WHERE NOT shot)
  UNION ALL SELECT match_id, 'shotmap' FROM matches WHERE match_id NOT IN (SELECT match_id FROM events WHERE shot)
)
SELECT match_id, kind, match_datetime_utc FROM wanted JOIN matches USING (match_id)
"""
