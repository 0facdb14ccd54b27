"""Fixed schemas of the store's normalised tables.

Every table is described once here as ``(column, type, nullable)`` triples.
Readers, writers and the constraint checker all take their column order,
types and NOT NULL rules from this module, so a store written by the ingest
job reads back with exactly the types the analytics expect.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG, INT, DOUBLE, STRING, BOOL, TS = (
    LongType(),
    IntegerType(),
    DoubleType(),
    StringType(),
    BooleanType(),
    TimestampType(),
)


def _struct(fields: list[tuple[str, DataType, bool]]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


# Player statistic columns after the eight leading ones, in store order.
# Integer counts default to 0; the three doubles stay NULL when absent.
PLAYER_STAT_COLUMNS: list[tuple[str, DataType]] = [
    ("minutes_played", INT), ("touches", INT), ("goals", INT), ("assists", INT),
    ("own_goals", INT), ("passes_accurate", INT), ("passes_total", INT), ("passes_key", INT),
    ("long_balls_accurate", INT), ("long_balls_total", INT), ("crosses_accurate", INT),
    ("crosses_total", INT), ("shots_total", INT), ("shots_on_target", INT),
    ("shots_off_target", INT), ("shots_blocked_by_opponent", INT), ("dribbles_successful", INT),
    ("dribbles_attempts", INT), ("possession_lost", INT), ("dispossessed", INT),
    ("duels_won", INT), ("duels_lost", INT), ("aerials_won", INT), ("aerials_lost", INT),
    ("ground_duels_won", INT), ("ground_duels_total", INT), ("tackles", INT),
    ("interceptions", INT), ("clearances", INT), ("shots_blocked_by_player", INT),
    ("dribbled_past", INT), ("fouls_committed", INT), ("fouls_suffered", INT), ("saves", INT),
    ("punches_made", INT), ("high_claims", INT), ("saves_inside_box", INT),
    ("sweeper_keeper_successful", INT), ("sweeper_keeper_total", INT),
    ("goals_prevented", DOUBLE), ("runs_out_successful", INT), ("penalties_saved", INT),
    ("penalty_committed", INT), ("expected_goals", DOUBLE), ("expected_assists", DOUBLE),
    ("penalty_won", INT), ("penalty_miss", INT), ("big_chances_missed", INT),
    ("errors_leading_to_shot", INT), ("big_chances_created", INT),
    ("errors_leading_to_goal", INT),
]

# Team statistic columns after the eight leading ones, in store order.
TEAM_STAT_COLUMNS: list[tuple[str, DataType]] = [
    ("big_chances", INT), ("total_shots", INT), ("saves", INT), ("corners", INT), ("fouls", INT),
    ("passes_successful", INT), ("passes_total", INT), ("passes_percentage", DOUBLE),
    ("tackles_successful", INT), ("tackles_total", INT), ("tackles_won_percentage", DOUBLE),
    ("free_kicks", INT), ("yellow_cards", INT), ("red_cards", INT), ("shots_on_target", INT),
    ("hit_woodwork", INT), ("shots_off_target", INT), ("blocked_shots", INT),
    ("shots_inside_box", INT), ("shots_outside_box", INT), ("big_chances_missed", INT),
    ("fouled_final_third", INT), ("offsides", INT), ("accurate_passes_percentage", DOUBLE),
    ("throw_ins", INT), ("final_third_entries", INT), ("long_balls_successful", INT),
    ("long_balls_total", INT), ("long_balls_percentage", DOUBLE), ("crosses_successful", INT),
    ("crosses_total", INT), ("crosses_percentage", DOUBLE), ("duels_won_successful", INT),
    ("duels_won_total", INT), ("duels_won_percentage", DOUBLE), ("dispossessed", INT),
    ("ground_duels_successful", INT), ("ground_duels_total", INT),
    ("ground_duels_percentage", DOUBLE), ("aerial_duels_successful", INT),
    ("aerial_duels_total", INT), ("aerial_duels_percentage", DOUBLE),
    ("dribbles_successful", INT), ("dribbles_total", INT), ("dribbles_percentage", DOUBLE),
    ("interceptions", INT), ("clearances", INT), ("goal_kicks", INT), ("expected_goals", DOUBLE),
    ("touches_in_penalty_area", INT), ("passes_in_final_third", INT), ("recoveries", INT),
    ("errors_lead_to_shot", INT), ("goals_prevented", DOUBLE), ("big_saves", INT),
    ("errors_lead_to_goal", INT), ("penalty_saves", INT), ("big_chances_scored", INT),
]

TABLES: dict[str, StructType] = {
    "tournaments": _struct([
        ("tournament_id", LONG, False), ("name", STRING, False), ("country_name", STRING, True),
    ]),
    "seasons": _struct([
        ("season_id", LONG, False), ("tournament_id", LONG, False), ("name", STRING, False),
    ]),
    "teams": _struct([
        ("team_id", LONG, False), ("name", STRING, False), ("country", STRING, True),
    ]),
    "players": _struct([
        ("player_id", LONG, False), ("name", STRING, False), ("height_cm", INT, True),
        ("primary_position", STRING, True), ("country_name", STRING, True),
    ]),
    "matches": _struct([
        ("match_id", LONG, False), ("season_id", LONG, False), ("round_number", INT, True),
        ("round_name", STRING, True), ("match_datetime_utc", TS, False),
        ("home_team_id", LONG, False), ("away_team_id", LONG, False),
        ("home_score", INT, True), ("away_score", INT, True),
        ("home_score_ht", INT, True), ("away_score_ht", INT, True),
    ]),
    "player_match_stats": _struct(
        [
            ("match_id", LONG, False), ("player_id", LONG, False), ("team_id", LONG, False),
            ("is_substitute", BOOL, False), ("played_position", STRING, True),
            ("jersey_number", INT, True), ("market_value_eur_at_match", INT, True),
            ("provider_rating", DOUBLE, True),
        ]
        + [(n, t, n not in ("goals", "assists", "own_goals")) for n, t in PLAYER_STAT_COLUMNS]
    ),
    "team_match_stats": _struct(
        [
            ("match_id", LONG, False), ("team_id", LONG, False), ("is_home_team", BOOL, False),
            ("period", STRING, False), ("formation", STRING, True),
            ("average_team_rating", DOUBLE, True), ("total_team_market_value_eur", LONG, True),
            ("possession_percentage", DOUBLE, True),
        ]
        + [(n, t, True) for n, t in TEAM_STAT_COLUMNS]
    ),
    "match_event_base": _struct([
        ("event_id", LONG, False), ("match_id", LONG, False), ("minute", INT, False),
        ("event_type", STRING, False), ("team_id", LONG, False), ("player_id", LONG, True),
    ]),
    "goal_events": _struct([
        ("event_id", LONG, False), ("scoring_player_id", LONG, False),
        ("assist_player_id", LONG, True), ("goal_type", STRING, True), ("body_part", STRING, True),
    ]),
    "disallowed_goal_events": _struct([("event_id", LONG, False), ("reason", STRING, True)]),
    "substitution_events": _struct([
        ("event_id", LONG, False), ("player_in_id", LONG, False), ("player_out_id", LONG, False),
    ]),
    "card_events": _struct([
        ("event_id", LONG, False), ("card_type", STRING, False), ("reason", STRING, True),
        ("is_rescinded", BOOL, False),
    ]),
    "missed_penalty_events": _struct([("event_id", LONG, False), ("outcome", STRING, True)]),
    "var_decision_events": _struct([
        ("event_id", LONG, False), ("decision_type", STRING, True),
        ("decision_outcome", STRING, True), ("incident_class_reviewed", STRING, True),
    ]),
    "shot_events": _struct([
        ("event_id", LONG, False), ("shooter_player_id", LONG, False),
        ("shot_outcome", STRING, False), ("situation", STRING, True), ("body_part", STRING, True),
        ("xg", DOUBLE, True), ("xgot", DOUBLE, True), ("player_coord_x", DOUBLE, True),
        ("player_coord_y", DOUBLE, True), ("goal_mouth_location", STRING, True),
        ("goal_mouth_coord_x", DOUBLE, True), ("goal_mouth_coord_y", DOUBLE, True),
        ("goal_mouth_coord_z", DOUBLE, True), ("block_coord_x", DOUBLE, True),
        ("block_coord_y", DOUBLE, True), ("goalkeeper_id", LONG, True), ("added_time", INT, True),
    ]),
    "landing": _struct([
        ("kind", STRING, True), ("match_id", LONG, True), ("round_number", INT, True),
        ("fetched_at", TS, True), ("status", INT, True), ("body", STRING, True),
    ]),
}

# Natural keys of the store tables (event tables are keyed by event_id).
KEYS: dict[str, tuple[str, ...]] = {
    "tournaments": ("tournament_id",),
    "seasons": ("season_id",),
    "teams": ("team_id",),
    "players": ("player_id",),
    "matches": ("match_id",),
    "player_match_stats": ("match_id", "player_id"),
    "team_match_stats": ("match_id", "team_id", "period"),
    "match_event_base": ("event_id",),
    "goal_events": ("event_id",),
    "disallowed_goal_events": ("event_id",),
    "substitution_events": ("event_id",),
    "card_events": ("event_id",),
    "missed_penalty_events": ("event_id",),
    "var_decision_events": ("event_id",),
    "shot_events": ("event_id",),
}

# Unique columns besides the key.
UNIQUE: dict[str, tuple[str, ...]] = {"teams": ("name",)}

# Maximum string lengths of the store's VARCHAR columns.
LENGTHS: dict[str, dict[str, int]] = {
    "tournaments": {"name": 255, "country_name": 100},
    "seasons": {"name": 50},
    "teams": {"name": 255, "country": 100},
    "players": {"name": 255, "primary_position": 50, "country_name": 100},
    "matches": {"round_name": 50},
    "player_match_stats": {"played_position": 50},
    "team_match_stats": {"period": 3, "formation": 20},
    "match_event_base": {"event_type": 50},
    "goal_events": {"goal_type": 20, "body_part": 50},
    "disallowed_goal_events": {"reason": 100},
    "card_events": {"card_type": 20, "reason": 100},
    "missed_penalty_events": {"outcome": 50},
    "var_decision_events": {
        "decision_type": 50, "decision_outcome": 50, "incident_class_reviewed": 50,
    },
    "shot_events": {
        "shot_outcome": 50, "situation": 50, "body_part": 50, "goal_mouth_location": 50,
    },
}

# CHECK rules: column -> allowed values.
CHECKS: dict[str, dict[str, tuple[str, ...]]] = {
    "team_match_stats": {"period": ("ALL", "1ST", "2ND")},
}

# Column defaults used when a column is absent from a batch (not for present NULLs).
def defaults(table: str) -> dict[str, object]:
    if table == "player_match_stats":
        out: dict[str, object] = {"is_substitute": False}
        out.update({n: 0 for n, t in PLAYER_STAT_COLUMNS if isinstance(t, IntegerType)})
        return out
    if table == "team_match_stats":
        return {n: 0 for n, t in TEAM_STAT_COLUMNS if isinstance(t, IntegerType)}
    if table == "card_events":
        return {"is_rescinded": False}
    return {}


# The store's references: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("seasons", "tournament_id", "tournaments", "tournament_id"),
    ("matches", "season_id", "seasons", "season_id"),
    ("matches", "home_team_id", "teams", "team_id"),
    ("matches", "away_team_id", "teams", "team_id"),
    ("player_match_stats", "match_id", "matches", "match_id"),
    ("player_match_stats", "player_id", "players", "player_id"),
    ("player_match_stats", "team_id", "teams", "team_id"),
    ("team_match_stats", "match_id", "matches", "match_id"),
    ("team_match_stats", "team_id", "teams", "team_id"),
    ("match_event_base", "match_id", "matches", "match_id"),
    ("match_event_base", "team_id", "teams", "team_id"),
    ("match_event_base", "player_id", "players", "player_id"),
    ("goal_events", "event_id", "match_event_base", "event_id"),
    ("goal_events", "scoring_player_id", "players", "player_id"),
    ("goal_events", "assist_player_id", "players", "player_id"),
    ("disallowed_goal_events", "event_id", "match_event_base", "event_id"),
    ("substitution_events", "event_id", "match_event_base", "event_id"),
    ("substitution_events", "player_in_id", "players", "player_id"),
    ("substitution_events", "player_out_id", "players", "player_id"),
    ("card_events", "event_id", "match_event_base", "event_id"),
    ("missed_penalty_events", "event_id", "match_event_base", "event_id"),
    ("var_decision_events", "event_id", "match_event_base", "event_id"),
    ("shot_events", "event_id", "match_event_base", "event_id"),
    ("shot_events", "shooter_player_id", "players", "player_id"),
    ("shot_events", "goalkeeper_id", "players", "player_id"),
]

STORE_TABLES = [t for t in TABLES if t != "landing"]

ROLE_ARRAY = ArrayType(STRING)
