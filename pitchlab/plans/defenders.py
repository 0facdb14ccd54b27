"""Defender rating jobs: raw per-90 scores, rescaled ratings and the leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import defenders as dm
from pitchlab.operators import events, rankings
from pitchlab.operators.features import team_match_view
from pitchlab.plans.roles import role_table
from pitchlab.session import reuse_written, write_and_reload
from pitchlab.sources.store import Store

RAW_COLUMNS = ["match_id", "player_id", "team_id", "season_id", "is_home", "role_group", "raw_score"]


def _raw(store: Store) -> DataFrame:
    with_cards = events.card_counts(store.player_match_stats, store.match_event_base, store.card_events)
    cohort = dm.defender_cohort(with_cards, store.matches)
    ctx = dm.join_defender_context(cohort, team_match_view(store.team_match_stats, store.matches), role_table(store))
    return dm.defender_raw_score(ctx)


def rating_table(store: Store) -> DataFrame:
    """Defender appearances with raw and rescaled scores, written once per session."""

    def build() -> DataFrame:
        # Read twice, for the bounds and for the rescaling; the joins before run once.
        raw = write_and_reload(_raw(store).select(*RAW_COLUMNS, "provider_rating"), store.spark, "defender-raw-scores")
        return dm.rescale_by_role(raw).select(*RAW_COLUMNS, "provider_rating", "defender_score")

    return reuse_written(store.spark, (store.folder,), "defender_ratings", build)


def defender_raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-90 defender match scores with role weights, bonuses and the clean-sheet factor."""
    return rating_table(Store(spark, folder)).select(*RAW_COLUMNS)


def defender_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Defender match scores rescaled to 30-100 within each role group."""
    return rating_table(Store(spark, folder))


def defender_leaderboard_overall(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top defenders by mean rescaled score with more than 38 rated matches."""
    store = Store(spark, folder)
    board = rankings.leaderboard(rating_table(store), ["player_id"], "defender_score", 38, k)
    return board.join(store.players.select("player_id", "name"), "player_id", "left").select(
        "player_id", "name", "matches", "mean_score"
    ).orderBy(F.col("mean_score").desc_nulls_last(), "player_id")


def defender_leaderboard_by_season(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top defender seasons by mean rescaled score with more than 19 rated matches in the season.

    One list across all seasons: a player may appear once per season.
    """
    store = Store(spark, folder)
    board = rankings.leaderboard(rating_table(store), ["player_id", "season_id"], "defender_score", 19, k)
    names = store.players.select("player_id", "name")
    seasons = store.seasons.select("season_id", F.col("name").alias("season_name"))
    return (
        board.join(names, "player_id", "left")
        .join(seasons, "season_id", "left")
        .select("player_id", "name", "season_id", "season_name", "matches", "mean_score")
        .orderBy(F.col("mean_score").desc_nulls_last(), "player_id", "season_id")
    )
