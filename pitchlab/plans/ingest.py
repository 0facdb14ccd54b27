"""Ingest jobs over a folder holding ``landing`` and the store tables.

The decoded landing table (every body parsed once with its kind's schema) is
written once per session and reused; the per-kind "latest usable response"
selections and all extractors read from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import ingest as ig
from pitchlab.session import output_path, reuse_written
from pitchlab.sources import landing as ld
from pitchlab.sources.store import Store


class Landed:
    """Decoded responses of one landing table and the selections built on them.

    ``decoded`` and ``teams`` hand over responses that are decoded already and the
    teams of their matches.
    """

    def __init__(self, store: Store, landing: DataFrame | None = None, key: tuple = (),
                 decoded: DataFrame | None = None, teams: DataFrame | None = None):
        self.store = store
        self.spark = store.spark
        self.teams = teams
        if decoded is not None:
            self.key, self.decoded = (store.folder, uuid.uuid4().hex), decoded
            return
        raw = landing if landing is not None else store.landing
        if landing is not None and not key:
            key = (uuid.uuid4().hex,)  # a table handed over is known by this object only
        self.key = (store.folder,) + tuple(key)
        self.decoded = reuse_written(self.spark, self.key, "landing_decoded", lambda: ld.decode(raw))

    def latest(self, kind: str) -> DataFrame:
        """The latest usable response per key of one kind, selected once and written.

        A digest stands for the body: extractors name the response in every row they find.
        Only the document of this kind is read.
        """
        others = [ld.DOC[k] for k in ld.KINDS if k != kind]
        return reuse_written(
            self.spark, self.key + (kind,), f"latest_{kind}",
            lambda: ld.latest_usable(self.decoded.drop(*others), kind).withColumn("body", F.md5("body")),
        )

    def accepted(self) -> DataFrame:
        return ig.accepted_events(ig.round_events(self.latest("round")))

    def matches(self) -> DataFrame:
        return ig.extract_matches(self.accepted())

    def match_teams(self) -> DataFrame:
        """Known matches: the batch's matches over the stored ones (batch wins)."""
        if self.teams is not None:
            return self.teams

        def build() -> DataFrame:
            batch = self.matches().select("match_id", "home_team_id", "away_team_id")
            stored = self.store.matches.select("match_id", "home_team_id", "away_team_id")
            return batch.unionByName(stored.join(batch.select("match_id"), "match_id", "left_anti"))

        return reuse_written(self.spark, self.key, "match_teams", build)

    def entries(self) -> DataFrame:
        return ig.lineup_entries(self.latest("lineups"))

    def incidents(self) -> DataFrame:
        return reuse_written(
            self.spark, self.key, "staged_incidents", lambda: ig.incident_rows(self.latest("incidents"), self.match_teams())
        )

    def shots(self) -> DataFrame:
        return reuse_written(
            self.spark, self.key, "staged_shots", lambda: ig.shot_rows(self.latest("shotmap"), self.match_teams())
        )

    def flat_stats(self) -> DataFrame:
        return ig.flatten_team_stats(self.latest("statistics"))

    def team_stats(self) -> DataFrame:
        def build() -> DataFrame:
            responses = self.latest("statistics").select("match_id").distinct()
            teams = self.match_teams().join(responses, "match_id")
            return ig.build_team_stats(self.flat_stats(), teams)

        return reuse_written(self.spark, self.key, "team_stats_batch", build)


def _landed(spark: SparkSession, folder: str) -> Landed:
    return Landed(Store(spark, folder))


def decode_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed response classified as usable or rejected; rejects also quarantined."""
    landed = _landed(spark, folder)
    verdict = ld.classification(landed.decoded)
    rejects = landed.decoded.filter(~F.col("ok")).select(
        "kind", "match_id", "round_number", "fetched_at", "status", "body", "reason", "code"
    )
    rejects.write.parquet(output_path(spark, "quarantine_landing"))
    return verdict


def extract_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Finished matches with valid ids from landed round responses."""
    return _landed(spark, folder).matches()


def extract_competitions(spark: SparkSession, folder: str, default: ig.Competition = ig.Competition()) -> DataFrame:
    """Season and tournament rows of accepted matches, the default pair first."""
    return ig.extract_competitions(_landed(spark, folder).accepted(), default)


def extract_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Team rows from both sides of accepted matches; the latest mention wins."""
    return ig.extract_teams(_landed(spark, folder).accepted())


def flatten_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Team statistic items per match, period and side, keyed by store column."""
    return _landed(spark, folder).flat_stats()


def type_stat_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every flattened team statistic typed as a tagged number or a ratio triple."""
    return ig.type_stat_values(_landed(spark, folder).flat_stats())


def build_team_stats(spark: SparkSession, folder: str) -> DataFrame:
    """team_match_stats rows (six per match) from landed statistics responses."""
    return _landed(spark, folder).team_stats()


def extract_lineup_players(spark: SparkSession, folder: str) -> DataFrame:
    """Player rows from both squads of landed lineups."""
    return ig.extract_lineup_players(_landed(spark, folder).entries())


def extract_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """player_match_stats rows from landed lineups of known matches."""
    landed = _landed(spark, folder)
    return ig.extract_player_stats(landed.entries(), landed.match_teams())


def lineup_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Formation, mean rating and squad value per team of each landed lineup."""
    landed = _landed(spark, folder)
    return ig.lineup_aggregates(landed.entries(), landed.match_teams())


def clean_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every number text of landed lineups typed as a double and a truncated integer."""
    return ig.lineup_number_texts(_landed(spark, folder).entries())


def harvest_event_players(spark: SparkSession, folder: str) -> DataFrame:
    """Players mentioned in landed incidents and shotmaps."""
    landed = _landed(spark, folder)
    return ig.harvest_event_players(landed.latest("incidents"), landed.latest("shotmap"))


def extract_incident_events(spark: SparkSession, folder: str) -> DataFrame:
    """Base event rows of landed incidents."""
    return _landed(spark, folder).incidents().select(*ig.BASE_COLUMNS)


def extract_goal_events(spark: SparkSession, folder: str) -> DataFrame:
    """Goal subtype rows of landed incidents."""
    return ig.goal_events(_landed(spark, folder).incidents())


def extract_card_events(spark: SparkSession, folder: str) -> DataFrame:
    """Card subtype rows of landed incidents."""
    return ig.card_events(_landed(spark, folder).incidents())


def extract_substitution_events(spark: SparkSession, folder: str) -> DataFrame:
    """Substitution subtype rows of landed incidents."""
    return ig.substitution_events(_landed(spark, folder).incidents())


def extract_var_events(spark: SparkSession, folder: str) -> DataFrame:
    """VAR decision subtype rows of landed incidents."""
    return ig.var_events(_landed(spark, folder).incidents())


def extract_shot_events(spark: SparkSession, folder: str) -> DataFrame:
    """Shot base and detail rows of landed shotmaps."""
    return _landed(spark, folder).shots()


def extract_missed_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Missed-penalty rows of penalty shots whose outcome is miss."""
    return ig.missed_penalties(_landed(spark, folder).shots())


def resolve_match_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away team of each landed (match, kind); unknown matches flagged."""
    landed = _landed(spark, folder)
    pairs = landed.store.landing.filter(
        F.col("kind").isin("statistics", "lineups", "incidents", "shotmap") & F.col("match_id").isNotNull()
    ).select("match_id", "kind").distinct()
    out = pairs.join(landed.match_teams(), "match_id", "left")
    return out.select(
        "match_id", "kind", F.col("home_team_id").isNotNull().alias("known"), "home_team_id", "away_team_id"
    )


def distinct_match_ids(spark: SparkSession, folder: str, rounds: int = 38, only_round: int | None = None) -> DataFrame:
    """Sorted distinct ids of accepted matches in rounds 1..N, or in one round."""
    m = _landed(spark, folder).matches()
    cond = (F.col("round_number") == only_round) if only_round is not None else F.col("round_number").between(1, rounds)
    return m.filter(cond).select("match_id").distinct().orderBy("match_id")
