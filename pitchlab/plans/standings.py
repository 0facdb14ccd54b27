"""League tables of the stored matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlab.sources.store import table_path


def season_standings(spark: SparkSession, folder: str, table: str = "league_matches") -> DataFrame:
    """Results, goals, points and final position of each team in every season.

    Three points for a win, one for a draw. Teams are ordered by points, goal difference
    and goals scored; those equal in all three share a position. Matches without both
    scores list their teams but don't count as played; a team never meets itself.
    """
    matches = spark.read.parquet(table_path(folder, table)).filter("home_team_id != away_team_id")
    side = "struct({0}_team_id AS team_id, {0}_score AS scored, {1}_score AS conceded)"
    teams = matches.select("season_id", F.expr(f"inline(array({side.format('home', 'away')}, {side.format('away', 'home')}))"))
    played = F.col("scored").isNotNull() & F.col("conceded").isNotNull()
    table_rows = teams.groupBy("season_id", "team_id").agg(
        F.count_if(played).alias("played"),
        F.count_if(F.col("scored") > F.col("conceded")).alias("won"),
        F.count_if(F.col("scored") == F.col("conceded")).alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.coalesce(F.sum(F.when(played, F.col("scored"))), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum(F.when(played, F.col("conceded"))), F.lit(0)).cast("long").alias("goals_against"),
    ).withColumn("points", 3 * F.col("won") + F.col("drawn"))
    # A season has as many rows here as teams, however many matches are stored.
    order = Window.partitionBy("season_id").orderBy(
        F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return table_rows.withColumn("position", F.rank().over(order))


# --- reference SQL -------------------------------------------------------------

SEASON_STANDINGS_SQL = """
WITH sides AS (
  SELECT season_id, home_team_id AS team_id, home_score AS f, away_score AS a FROM league_matches WHERE home_team_id <> away_team_id
  UNION ALL
  SELECT season_id, away_team_id, away_score, home_score FROM league_matches WHERE home_team_id <> away_team_id
), t AS (
  SELECT season_id, team_id, count(f + a) AS played, count(*) FILTER (WHERE f > a) AS won,
         count(*) FILTER (WHERE f = a) AS drawn, count(*) FILTER (WHERE f < a) AS lost,
         coalesce(sum(f) FILTER (WHERE a IS NOT NULL), 0)::BIGINT AS goals_for,
         coalesce(sum(a) FILTER (WHERE f IS NOT NULL), 0)::BIGINT AS goals_against
  FROM sides GROUP BY ALL
)
SELECT *, 3 * won + drawn AS points,
       rank() OVER (PARTITION BY season_id ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC) AS position
FROM t
"""
