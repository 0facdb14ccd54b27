"""Keeper rating jobs over a store folder.

Each public function takes ``(spark, folder)`` and returns a DataFrame. The
shot chain (zones -> zone rates -> keeper credit) feeds the keeper cases; the
case table is written once to the work folder, because the scoring steps
compute whole-cohort bounds over it several times.

The ``*_SQL`` constants state the same results in DuckDB SQL over the store
tables registered as views; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import events, keepers, rankings, shots
from pitchlab.session import reuse_written, write_and_reload
from pitchlab.sources.store import Store

CASE_COLUMNS = [
    "match_id", "player_id", "team_id", "opp_team_id", "is_home", "saves", "goals_conceded",
    "performance_gk", "num_shots_on_target", "avg_performance_gk_per_shot", "case",
]


#: What the zone rates and the keeper's credit take from a zoned shot.
RATED_COLUMNS = ["event_id", "match_id", "team_id", "shot_outcome", "shot_zone"]


# --- shot chain -------------------------------------------------------------

def _zoned(store: Store) -> DataFrame:
    return shots.shot_zones(store.match_event_base, store.shot_events)


def _rates(store: Store) -> DataFrame:
    # Read twice: for the rates of the zones and for the shots that get them.
    zoned = write_and_reload(_zoned(store).select(*RATED_COLUMNS), store.spark, "zoned-shots")
    return shots.shot_zone_rates(zoned, shots.zone_stats(zoned))


def shot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Every shot with its pitch zone; unzoned penalties dropped."""
    return _zoned(Store(spark, folder))


def zone_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Shot, goal, save, block and on-target counts and ratios per zone."""
    return shots.zone_stats(_zoned(Store(spark, folder)))


def shot_zone_rates(spark: SparkSession, folder: str) -> DataFrame:
    """On-target shots with their zone's goal rate and the keeper credit."""
    return _rates(Store(spark, folder))


def keeper_goals_prevented(spark: SparkSession, folder: str) -> DataFrame:
    """Keeper credit per match and shooting team."""
    return shots.keeper_goals_prevented(_rates(Store(spark, folder)))


def corner_goals(spark: SparkSession, folder: str) -> DataFrame:
    """Goals from corners per match and team."""
    store = Store(spark, folder)
    return shots.corner_goals(store.match_event_base, store.shot_events)


def card_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Player match statistics with the player's yellow and red cards attached."""
    store = Store(spark, folder)
    return events.card_counts(store.player_match_stats, store.match_event_base, store.card_events)


def event_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL count of every joined event column per match and event type."""
    store = Store(spark, folder)
    return events.event_column_counts(store.match_event_base, store.shot_events, store.card_events)


# --- keeper cases and scores -------------------------------------------------

def case_table(store: Store) -> DataFrame:
    """Rated keeper appearances with cards, shot credit and case, written once."""

    def build() -> DataFrame:
        with_cards = events.card_counts(store.player_match_stats, store.match_event_base, store.card_events)
        cohort = keepers.keeper_cohort(with_cards, store.matches)
        return keepers.keeper_cases(cohort, shots.keeper_goals_prevented(_rates(store)))

    return reuse_written(store.spark, (store.folder,), "keeper_cases", build)


def keeper_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Each rated keeper appearance labelled by how it can be scored."""
    return case_table(Store(spark, folder)).select(*CASE_COLUMNS)


def _final_scores(store: Store, cases: DataFrame) -> DataFrame:
    scored = cases.filter(F.col("case") == keepers.SCORED)
    return reuse_written(
        store.spark, (store.folder,), "keeper_final_scores", lambda: keepers.keeper_final_scores(scored)
    )


def keeper_final_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and quality scores of scored keeper appearances, and the final metric."""
    store = Store(spark, folder)
    final = _final_scores(store, case_table(store))
    return final.select(
        "match_id", "player_id", "combined_performance_score", "avg_performance_gk_per_shot_score",
        "final_metric",
    )


def keeper_home_away_split(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, mean final score and mean provider rating of every scored keeper at home and away.

    A keeper seen on one side only has 0 matches and NULL means on the other.
    """
    store = Store(spark, folder)
    cases = case_table(store)
    sides = cases.select("match_id", "player_id", "is_home", "provider_rating")
    final = _final_scores(store, cases).select("match_id", "player_id", "final_metric").join(sides, ["match_id", "player_id"])
    home, away = F.col("is_home"), ~F.col("is_home")
    return final.groupBy("player_id").agg(
        F.count_if(home).alias("home_matches"), F.count_if(away).alias("away_matches"),
        F.avg(F.when(home, F.col("final_metric"))).alias("home_score"),
        F.avg(F.when(away, F.col("final_metric"))).alias("away_score"),
        F.avg(F.when(home, F.col("provider_rating"))).alias("home_rating"),
        F.avg(F.when(away, F.col("provider_rating"))).alias("away_rating"),
    )


def _imputed(cases: DataFrame, final: DataFrame) -> DataFrame:
    missing = cases.filter(F.col("case") == keepers.MISSING)
    return keepers.keeper_missing_shot_imputation(missing, final)


def keeper_missing_shot_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Keeper appearances with saves but no shot data, scored by their own mean."""
    store = Store(spark, folder)
    cases = case_table(store)
    return _imputed(cases, _final_scores(store, cases)).select("match_id", "player_id", "saves", "final_metric")


def keeper_idle_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sheets without a save, scored on the other figures, home and away apart."""
    cases = case_table(Store(spark, folder))
    idle = keepers.keeper_idle_scores(cases.filter(F.col("case") == keepers.IDLE))
    return idle.select("match_id", "player_id", "is_home", "idle_score")


def rating_table(store: Store) -> DataFrame:
    """Scored, imputed and idle keeper appearances in one table, written out."""
    cases = case_table(store)
    final = _final_scores(store, cases)
    parts = [
        final.select("match_id", "player_id", F.lit(keepers.SCORED).alias("case"), F.col("final_metric").alias("score")),
        _imputed(cases, final).select(
            "match_id", "player_id", F.lit(keepers.MISSING).alias("case"), F.col("final_metric").alias("score")
        ),
        keepers.keeper_idle_scores(cases.filter(F.col("case") == keepers.IDLE)).select(
            "match_id", "player_id", F.lit(keepers.IDLE).alias("case"), F.col("idle_score").alias("score")
        ),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    extra = cases.select("match_id", "player_id", "provider_rating")
    seasons = store.matches.select("match_id", "season_id")
    table = union.join(extra, ["match_id", "player_id"], "left").join(seasons, "match_id", "left")
    return reuse_written(
        store.spark,
        (store.folder,),
        "keeper_ratings",
        lambda: table.select("match_id", "player_id", "season_id", "case", "provider_rating", "score"),
    )


def keeper_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The whole keeper rating job, written as the keeper rating table."""
    return rating_table(Store(spark, folder))


def _scored_with_season(store: Store) -> DataFrame:
    final = _final_scores(store, case_table(store))
    return final.join(store.matches.select("match_id", "season_id"), "match_id", "left")


def keeper_leaderboard_overall(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top keepers by mean final score with more than 38 scored matches."""
    store = Store(spark, folder)
    board = rankings.leaderboard(_scored_with_season(store), ["player_id"], "final_metric", 38, k)
    names = store.players.select("player_id", "name")
    return board.join(names, "player_id", "left").select("player_id", "name", "matches", "mean_score")


def keeper_leaderboard_by_season(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top keeper seasons by mean final score with more than 19 scored matches."""
    store = Store(spark, folder)
    board = rankings.leaderboard(_scored_with_season(store), ["player_id", "season_id"], "final_metric", 19, k)
    names = store.players.select("player_id", "name")
    seasons = store.seasons.select("season_id", F.col("name").alias("season_name"))
    return (
        board.join(names, "player_id", "left")
        .join(seasons, "season_id", "left")
        .select("player_id", "name", "season_id", "season_name", "matches", "mean_score")
    )


# --- reference SQL -------------------------------------------------------------

SHOT_ZONES_SQL = """
WITH s AS (
  SELECT b.event_id, b.match_id, b.team_id, d.shooter_player_id, d.shot_outcome, d.situation,
         d.player_coord_x AS x, d.player_coord_y AS y
  FROM match_event_base b LEFT JOIN shot_events d ON d.event_id = b.event_id
  WHERE b.event_type = 'shot'
), z AS (
  SELECT *, CASE
    WHEN x >= 0 AND x < 16.5 AND y < 29.840000000000003::DOUBLE THEN 'FL1'
    WHEN x >= 0 AND x < 16.5 AND y >= 29.840000000000003::DOUBLE AND y < 40.84::DOUBLE THEN 'FL2'
    WHEN x >= 0 AND x < 16.5 AND y > 59.16::DOUBLE AND y <= 70.16::DOUBLE THEN 'FL3'
    WHEN x >= 0 AND x < 16.5 AND y > 70.16::DOUBLE THEN 'FL4'
    WHEN x >= 0 AND x < 5.5 AND y >= 40.84::DOUBLE AND y < 46.34::DOUBLE THEN 'AG1'
    WHEN x >= 0 AND x < 5.5 AND y >= 46.34::DOUBLE AND y <= 53.66::DOUBLE THEN 'AG2'
    WHEN x >= 0 AND x < 5.5 AND y > 53.66::DOUBLE AND y <= 59.16::DOUBLE THEN 'AG3'
    WHEN x >= 5.5 AND x < 11 AND y >= 40.84::DOUBLE AND y < 46.34::DOUBLE THEN 'AC1'
    WHEN x >= 5.5 AND x < 11 AND y >= 46.34::DOUBLE AND y <= 53.66::DOUBLE THEN 'AC2'
    WHEN x >= 5.5 AND x < 11 AND y > 53.66::DOUBLE AND y <= 59.16::DOUBLE THEN 'AC3'
    WHEN x >= 11 AND x < 16.5 AND y > 40.84::DOUBLE AND y < 59.16::DOUBLE
         AND situation IS DISTINCT FROM 'penalty' THEN 'B1'
    WHEN x >= 16.5 AND x < 20.15::DOUBLE AND y >= 29.840000000000003::DOUBLE AND y <= 50 THEN 'B2'
    WHEN x >= 16.5 AND x < 20.15::DOUBLE AND y > 50 AND y <= 70.16::DOUBLE THEN 'B3'
    WHEN x >= 20.15::DOUBLE AND x < 36.66::DOUBLE AND y >= 0 AND y <= 29.840000000000003::DOUBLE THEN 'YF1'
    WHEN x >= 20.15::DOUBLE AND x < 36.66::DOUBLE AND y > 29.840000000000003::DOUBLE AND y < 50 THEN 'YF2'
    WHEN x >= 20.15::DOUBLE AND x < 36.66::DOUBLE AND y >= 50 AND y <= 70.16::DOUBLE THEN 'YF3'
    WHEN x >= 20.15::DOUBLE AND x < 36.66::DOUBLE AND y > 70.16::DOUBLE AND y <= 100 THEN 'YF4'
    WHEN x >= 36.66::DOUBLE AND y >= 0 AND y <= 29.840000000000003::DOUBLE THEN 'ZF1'
    WHEN x >= 36.66::DOUBLE AND y > 29.840000000000003::DOUBLE AND y < 50 THEN 'ZF2'
    WHEN x >= 36.66::DOUBLE AND y >= 50 AND y < 70.16::DOUBLE THEN 'ZF3'
    WHEN x >= 36.66::DOUBLE AND y >= 70.16::DOUBLE THEN 'ZF4'
    WHEN situation = 'penalty' THEN 'penalty'
    ELSE 'no_zone' END AS shot_zone
  FROM s
)
SELECT event_id, match_id, team_id, shooter_player_id, shot_outcome, situation,
       x AS player_coord_x, y AS player_coord_y, shot_zone
FROM z WHERE shot_zone <> 'penalty'
"""

ZONE_STATS_SQL = f"""
WITH shot_zones AS ({SHOT_ZONES_SQL}), c AS (
  SELECT shot_zone, count(*) AS shots_per_zone,
         count(*) FILTER (WHERE shot_outcome = 'goal') AS goals_per_zone,
         count(*) FILTER (WHERE shot_outcome = 'save') AS shots_saves_per_zone,
         count(*) FILTER (WHERE shot_outcome = 'block') AS blocks_per_zone,
         count(*) FILTER (WHERE shot_outcome IN ('goal', 'save')) AS shots_on_target_per_zone
  FROM shot_zones GROUP BY shot_zone
)
SELECT shot_zone, shots_per_zone, goals_per_zone, shots_saves_per_zone, blocks_per_zone,
       shots_on_target_per_zone,
       goals_per_zone::DOUBLE / nullif(shots_per_zone, 0) AS ratio_goals_shot_per_zone,
       goals_per_zone::DOUBLE / nullif(sum(goals_per_zone) OVER (), 0) AS ratio_goals_zone,
       shots_saves_per_zone::DOUBLE / nullif(shots_per_zone, 0) AS ratio_saves,
       blocks_per_zone::DOUBLE / nullif(shots_per_zone, 0) AS ratio_blocks,
       goals_per_zone::DOUBLE / nullif(shots_on_target_per_zone, 0) AS ratio_goal_shot_on_t_per_zone
FROM c
"""

SHOT_ZONE_RATES_SQL = f"""
WITH shot_zones AS ({SHOT_ZONES_SQL}), zone_stats AS ({ZONE_STATS_SQL})
SELECT z.event_id, z.match_id, z.team_id, z.shot_zone,
       CASE WHEN z.shot_outcome = 'goal' THEN 1 ELSE 0 END AS was_goal,
       s.ratio_goal_shot_on_t_per_zone AS zone_rate,
       s.ratio_goal_shot_on_t_per_zone - CASE WHEN z.shot_outcome = 'goal' THEN 1 ELSE 0 END AS performance_gk
FROM shot_zones z LEFT JOIN zone_stats s ON s.shot_zone = z.shot_zone
WHERE z.shot_outcome IN ('goal', 'save')
"""

KEEPER_GOALS_PREVENTED_SQL = f"""
WITH r AS ({SHOT_ZONE_RATES_SQL})
SELECT match_id, team_id, sum(performance_gk) AS performance_gk,
       count(performance_gk) AS num_shots_on_target,
       sum(performance_gk) / nullif(count(performance_gk), 0) AS avg_performance_gk_per_shot
FROM r GROUP BY match_id, team_id
"""

CORNER_GOALS_SQL = """
SELECT b.match_id, b.team_id, count(*) AS corner_goals
FROM match_event_base b JOIN shot_events s ON s.event_id = b.event_id
WHERE b.event_type = 'shot' AND s.shot_outcome = 'goal' AND s.situation = 'corner'
GROUP BY b.match_id, b.team_id
"""

CARD_TOTALS_SQL = """
SELECT b.match_id, b.player_id,
       count(*) FILTER (WHERE c.card_type = 'yellow') AS yellow_cards,
       count(*) FILTER (WHERE c.card_type = 'red') AS red_cards
FROM match_event_base b JOIN card_events c ON c.event_id = b.event_id
WHERE b.event_type = 'card' AND b.player_id IS NOT NULL
GROUP BY b.match_id, b.player_id
"""

CARD_COUNTS_SQL = f"""
WITH t AS ({CARD_TOTALS_SQL})
SELECT p.match_id, p.player_id, p.team_id,
       coalesce(t.yellow_cards, 0) AS yellow_cards, coalesce(t.red_cards, 0) AS red_cards
FROM player_match_stats p LEFT JOIN t ON t.match_id = p.match_id AND t.player_id = p.player_id
"""

KEEPER_CASES_SQL = f"""
WITH prev AS ({KEEPER_GOALS_PREVENTED_SQL}), cohort AS (
  SELECT p.*, p.team_id = m.home_team_id AS is_home,
         CASE WHEN p.team_id = m.home_team_id THEN m.away_team_id ELSE m.home_team_id END AS opp_team_id,
         CASE WHEN p.team_id = m.home_team_id THEN m.away_score ELSE m.home_score END AS goals_conceded
  FROM player_match_stats p JOIN matches m ON m.match_id = p.match_id
  WHERE p.played_position = 'G' AND p.provider_rating IS NOT NULL
    AND (p.team_id = m.home_team_id OR p.team_id = m.away_team_id)
)
SELECT c.match_id, c.player_id, c.team_id, c.opp_team_id, c.is_home, coalesce(c.saves, 0) AS saves,
       c.goals_conceded, pr.performance_gk, pr.num_shots_on_target, pr.avg_performance_gk_per_shot,
       CASE WHEN pr.performance_gk IS NOT NULL AND coalesce(c.saves, 0) <> 0 THEN 'scored'
            WHEN pr.performance_gk IS NULL AND coalesce(c.saves, 0) <> 0 THEN 'missing_shots'
            WHEN c.goals_conceded = 0 THEN 'idle_clean_sheet'
            ELSE 'conceded_no_saves' END AS "case"
FROM cohort c LEFT JOIN prev pr ON pr.match_id = c.match_id AND pr.team_id = c.opp_team_id
"""


def _score_sql(main: str | None, weights: keepers.KeeperWeights, frame: str, part: str = "") -> str:
    """DuckDB expression of a keeper score over window bounds of ``frame``'s rows."""

    def n(c: str) -> str:
        lo, hi = f"min({c}) OVER ({part})", f"max({c}) OVER ({part})"
        return f"(CASE WHEN {hi} = {lo} THEN 0.0 ELSE ({c} - {lo})::DOUBLE / ({hi} - {lo}) END)"

    terms = []
    if main is not None:
        terms.append(f"{weights.main} * {n(main)}")
    terms += [f"{w} * {n(c)}" for c, w in weights.bonus.items()]
    terms += [f"{w} * (1 - {n(c)})" for c, w in weights.penalty.items()]
    terms.append(f"{weights.yellow} * (1 - least(yellow_cards, 2) / 2.0)")
    lb, ab, pb = weights.long_ball_bonus, weights.aerial_bonus, weights.pass_bonus
    lr = "(CASE WHEN long_balls_total > 0 THEN long_balls_accurate::DOUBLE / long_balls_total ELSE 0 END)"
    ar = ("(CASE WHEN aerials_won + aerials_lost > 0 THEN aerials_won::DOUBLE / (aerials_won + aerials_lost)"
          " ELSE 0 END)")
    pr = "(CASE WHEN passes_total > 0 THEN passes_accurate::DOUBLE / passes_total ELSE 0 END)"
    terms.append(f"(CASE WHEN {lr} >= 0.75 THEN {lb} WHEN {lr} > 0.5 THEN {lb / 2} ELSE {-lb} END)")
    terms.append(f"(CASE WHEN {ar} >= 0.75 THEN {ab} WHEN {ar} > 0.4 THEN {ab / 2} ELSE {-ab} END)")
    terms.append(f"(CASE WHEN {pr} >= 0.8 THEN {pb} WHEN {pr} <= 0.5 THEN {-pb} ELSE 0 END)")
    total = " + ".join(terms)
    return f"(CASE WHEN goals_conceded = 0 THEN ({total}) * {weights.clean_sheet_factor} ELSE ({total}) END)"


_FILLED = ", ".join(f"coalesce(k.{c}, 0) AS {c}" for c in keepers.KEEPER_STATS if c not in ("yellow_cards", "red_cards"))

_KEEPER_ROWS_SQL = f"""
cases AS ({KEEPER_CASES_SQL}), cards AS ({CARD_TOTALS_SQL}),
rows_ AS (
  SELECT c.match_id, c.player_id, c.is_home, c.goals_conceded, c.performance_gk,
         c.avg_performance_gk_per_shot, c."case", k.is_substitute, k.minutes_played, {_FILLED},
         coalesce(cd.yellow_cards, 0) AS yellow_cards, coalesce(cd.red_cards, 0) AS red_cards
  FROM cases c JOIN player_match_stats k ON k.match_id = c.match_id AND k.player_id = c.player_id
  LEFT JOIN cards cd ON cd.match_id = c.match_id AND cd.player_id = c.player_id
)
"""


def _rescale_sql(col: str, low: float, high: float) -> str:
    clipped = f"least(greatest({col}, {low}), {high})"
    lo, hi = f"min({clipped}) OVER ()", f"max({clipped}) OVER ()"
    scaled = f"(30.0 + ({clipped} - {lo}) * 70.0 / nullif({hi} - {lo}, 0))"
    return f"least(greatest({scaled}, 30.0), 100.0)"


KEEPER_FINAL_SCORES_SQL = f"""
WITH {_KEEPER_ROWS_SQL},
raw AS (
  SELECT match_id, player_id, player_id AS pid, saves,
         {_score_sql('performance_gk', keepers.SCORED_WEIGHTS, 'rows_')} AS volume_raw,
         {_score_sql('avg_performance_gk_per_shot', keepers.SCORED_WEIGHTS, 'rows_')} AS quality_raw
  FROM rows_ WHERE "case" = 'scored'
), scaled AS (
  SELECT match_id, player_id, saves,
         {_rescale_sql('volume_raw', *keepers.VOLUME_CLIP)} AS combined_performance_score,
         {_rescale_sql('quality_raw', *keepers.QUALITY_CLIP)} AS avg_performance_gk_per_shot_score
  FROM raw
)
SELECT match_id, player_id, combined_performance_score, avg_performance_gk_per_shot_score,
       CASE WHEN avg_performance_gk_per_shot_score - avg_performance_gk_per_shot_score * 0.1
                 >= combined_performance_score
            THEN avg_performance_gk_per_shot_score - avg_performance_gk_per_shot_score * 0.1
            ELSE combined_performance_score END AS final_metric
FROM scaled
"""

_FINAL_WITH_SAVES_SQL = KEEPER_FINAL_SCORES_SQL.replace(
    "SELECT match_id, player_id, combined_performance_score, avg_performance_gk_per_shot_score,\n       CASE",
    "SELECT match_id, player_id, saves, combined_performance_score, avg_performance_gk_per_shot_score,\n       CASE",
)

KEEPER_MISSING_SHOT_IMPUTATION_SQL = f"""
WITH f AS ({_FINAL_WITH_SAVES_SQL}), cases AS ({KEEPER_CASES_SQL}),
m AS (SELECT player_id, saves, avg(final_metric) AS final_metric FROM f GROUP BY player_id, saves)
SELECT c.match_id, c.player_id, c.saves, m.final_metric
FROM cases c LEFT JOIN m ON m.player_id = c.player_id AND m.saves = c.saves
WHERE c."case" = 'missing_shots'
"""

KEEPER_IDLE_SCORES_SQL = f"""
WITH {_KEEPER_ROWS_SQL}
SELECT match_id, player_id, is_home,
       {_score_sql(None, keepers.IDLE_WEIGHTS, 'rows_', 'PARTITION BY is_home')} AS idle_score
FROM rows_
WHERE "case" = 'idle_clean_sheet' AND NOT is_substitute AND minutes_played > 45
"""

KEEPER_RATINGS_SQL = f"""
WITH f AS ({KEEPER_FINAL_SCORES_SQL}), mi AS ({KEEPER_MISSING_SHOT_IMPUTATION_SQL}),
idle AS ({KEEPER_IDLE_SCORES_SQL}),
u AS (
  SELECT match_id, player_id, 'scored' AS "case", final_metric AS score FROM f
  UNION ALL SELECT match_id, player_id, 'missing_shots', final_metric FROM mi
  UNION ALL SELECT match_id, player_id, 'idle_clean_sheet', idle_score FROM idle
)
SELECT u.match_id, u.player_id, m.season_id, u."case", p.provider_rating, u.score
FROM u LEFT JOIN player_match_stats p ON p.match_id = u.match_id AND p.player_id = u.player_id
LEFT JOIN matches m ON m.match_id = u.match_id
"""

KEEPER_LEADERBOARD_OVERALL_SQL = f"""
WITH f AS ({KEEPER_FINAL_SCORES_SQL}),
g AS (SELECT player_id, count(*) AS matches, avg(final_metric) AS mean_score FROM f GROUP BY player_id)
SELECT g.player_id, p.name, g.matches, g.mean_score
FROM g LEFT JOIN players p ON p.player_id = g.player_id
WHERE g.matches > 38
ORDER BY g.mean_score DESC NULLS LAST, g.player_id
LIMIT 10
"""

KEEPER_LEADERBOARD_BY_SEASON_SQL = f"""
WITH f AS ({KEEPER_FINAL_SCORES_SQL}),
g AS (
  SELECT f.player_id, m.season_id, count(*) AS matches, avg(f.final_metric) AS mean_score
  FROM f LEFT JOIN matches m ON m.match_id = f.match_id GROUP BY f.player_id, m.season_id
)
SELECT g.player_id, p.name, g.season_id, s.name AS season_name, g.matches, g.mean_score
FROM g LEFT JOIN players p ON p.player_id = g.player_id LEFT JOIN seasons s ON s.season_id = g.season_id
WHERE g.matches > 19
ORDER BY g.mean_score DESC NULLS LAST, g.player_id, g.season_id
LIMIT 10
"""

KEEPER_HOME_AWAY_SPLIT_SQL = f"""
WITH final AS ({KEEPER_FINAL_SCORES_SQL}), cases AS ({KEEPER_CASES_SQL})
SELECT player_id, count(*) FILTER (WHERE is_home) AS home_matches, count(*) FILTER (WHERE NOT is_home) AS away_matches,
       avg(final_metric) FILTER (WHERE is_home) AS home_score, avg(final_metric) FILTER (WHERE NOT is_home) AS away_score,
       avg(provider_rating) FILTER (WHERE is_home) AS home_rating, avg(provider_rating) FILTER (WHERE NOT is_home) AS away_rating
FROM final JOIN (SELECT match_id, player_id, is_home FROM cases) USING (match_id, player_id)
JOIN (SELECT match_id, player_id, provider_rating FROM player_match_stats) USING (match_id, player_id)
GROUP BY player_id
"""
