"""Normalisation of decoded provider documents into store rows.

Every function takes the decoded responses of all matches at once (one row
per response, see :mod:`pitchlab.sources.landing`) and unnests them with
``posexplode``/``inline``; "last wins" rules are expressed with explicit
ordering keys (fetch time, list position, side), never with row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.numeric import stat_value, to_double, to_int
from pitchlab.schemas import PLAYER_STAT_COLUMNS, TABLES, TEAM_STAT_COLUMNS

# Event ids: the match above 31 bits for the position in the source list (no list in a response is longer)
# and the source.
EVENT_ID_POSITION_BITS = 31
EVENT_ID_SOURCE = {"incidents": 0, "shotmap": 1}


@dataclass(frozen=True)
class Competition:
    """Default tournament and season used for missing fields (and written first)."""

    tournament_id: int = 8
    tournament_name: str = "laliga"
    tournament_country: str = "spain"
    season_id: int = 32501
    season_name: str = "2020/2021"


def _latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The last row per key by ``order`` (all descending), as a window filter."""
    w = Window.partitionBy(*keys).orderBy(*[o.desc() for o in order])
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


# --- rounds ---------------------------------------------------------------------

def round_events(rounds: DataFrame) -> DataFrame:
    """One row per listed event of the round responses, with its list position."""
    return rounds.select(
        "fetched_at", F.col("round_number").alias("landing_round"),
        F.posexplode(F.col("round_doc.events")).alias("pos", "e"),
    )


def accepted_events(events: DataFrame) -> DataFrame:
    """Finished matches (status 100) with non-zero id, team ids and kick-off."""
    e = F.col("e")

    def present(c: Column) -> Column:
        return c.isNotNull() & (c != 0)

    return events.filter(
        (e["status"]["code"] == 100) & present(e["id"]) & present(e["homeTeam"]["id"])
        & present(e["awayTeam"]["id"]) & present(e["startTimestamp"])
    )


def extract_matches(accepted: DataFrame) -> DataFrame:
    """One match row per match id; the latest fetch (then later list position) wins."""
    e = F.col("e")
    rows = accepted.select(
        "fetched_at", "pos",
        e["id"].alias("match_id"),
        e["season"]["id"].alias("season_id"),
        F.coalesce(e["roundInfo"]["round"], F.col("landing_round")).cast("int").alias("round_number"),
        e["roundInfo"]["name"].alias("round_name"),
        F.timestamp_seconds(e["startTimestamp"]).alias("match_datetime_utc"),
        e["homeTeam"]["id"].alias("home_team_id"),
        e["awayTeam"]["id"].alias("away_team_id"),
        e["homeScore"]["current"].alias("home_score"),
        e["awayScore"]["current"].alias("away_score"),
        e["homeScore"]["period1"].alias("home_score_ht"),
        e["awayScore"]["period1"].alias("away_score_ht"),
    )
    latest = _latest(rows, ["match_id"], [F.col("fetched_at"), F.col("pos")])
    return latest.select(*[f.name for f in TABLES["matches"].fields])


def competition_mentions(accepted: DataFrame, default: Competition = Competition()) -> DataFrame:
    """The first mention (``seen``) of every pair of season and tournament."""
    e = F.col("e")
    ut = e["tournament"]["uniqueTournament"]
    mentions = accepted.select(
        F.struct(F.lit(1).alias("seed"), F.col("fetched_at"), F.col("pos")).alias("seen"),
        F.coalesce(ut["id"], F.lit(default.tournament_id)).alias("tournament_id"),
        F.coalesce(ut["name"], F.lit(default.tournament_name)).alias("tournament_name"),
        F.coalesce(ut["category"]["name"], F.lit(default.tournament_country)).alias("country_name"),
        F.coalesce(e["season"]["id"], F.lit(default.season_id)).alias("season_id"),
        F.coalesce(e["season"]["name"], F.lit(default.season_name)).alias("season_name"),
    )
    first = mentions.groupBy("season_id", "tournament_id").agg(
        F.min_by(F.struct("seen", "season_name", "tournament_name", "country_name"), F.col("seen")).alias("m")
    )
    return first.select("season_id", "tournament_id", "m.*")


def first_competitions(mentions: DataFrame, default: Competition = Competition()) -> DataFrame:
    """Season rows with their tournament; the default pair first, then first seen wins."""
    seed = mentions.sparkSession.createDataFrame(
        [(default.season_id, default.tournament_id, (0, None, 0), default.season_name,
          default.tournament_name, default.tournament_country)],
        mentions.schema,
    )
    allm = seed.unionByName(mentions)
    seasons = allm.groupBy("season_id").agg(
        F.min_by(F.struct("season_name", "tournament_id"), F.col("seen")).alias("s")
    ).select("season_id", "s.season_name", "s.tournament_id")
    tournaments = allm.groupBy("tournament_id").agg(
        F.min_by(F.struct("tournament_name", "country_name"), F.col("seen")).alias("t")
    ).select("tournament_id", "t.tournament_name", "t.country_name")
    return seasons.join(tournaments, "tournament_id", "left").select(
        "season_id", "season_name", "tournament_id", "tournament_name", "country_name"
    )


def extract_competitions(accepted: DataFrame, default: Competition = Competition()) -> DataFrame:
    """Season rows of the accepted matches with their tournament, the default pair first."""
    return first_competitions(competition_mentions(accepted, default), default)


def last_seen(mentions: DataFrame, *keys: str) -> DataFrame:
    """The mention with the greatest ``seen`` of every key."""
    rest = [c for c in mentions.columns if c not in keys]
    return mentions.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col("seen")).alias("m")).select(*keys, "m.*")


def team_mentions(accepted: DataFrame) -> DataFrame:
    """The latest mention of every team: fetch time, then list position, then away over home."""
    e = F.col("e")
    sides = accepted.select(
        "fetched_at", "pos",
        F.inline(F.array(
            F.struct(F.lit(0).alias("side"), e["homeTeam"].alias("t")),
            F.struct(F.lit(1).alias("side"), e["awayTeam"].alias("t")),
        )),
    )
    rows = sides.select(
        F.col("t.id").alias("team_id"), F.struct("fetched_at", "pos", "side").alias("seen"), F.col("t.name").alias("name"),
        F.col("t.country.name").alias("country"),
    ).filter(F.col("team_id").isNotNull())
    return last_seen(rows, "team_id")


def extract_teams(accepted: DataFrame) -> DataFrame:
    """Team rows from both sides; the latest mention wins."""
    return team_mentions(accepted).select("team_id", "name", "country")


# --- team statistics ------------------------------------------------------------

# Provider display names of team statistics and the store key each one fills.
# "Fouled in final third" is listed twice in the source mapping; the later
# entry (final_third_entries) is the one that takes effect.
TEAM_STAT_NAMES: dict[str, str] = {
    "Ball possession": "possession_percentage",
    "Big chances": "big_chances",
    "Total shots": "total_shots",
    "Goalkeeper saves": "saves",
    "Total saves": "saves",
    "Corner kicks": "corners",
    "Fouls": "fouls",
    "Passes": "passes",
    "Total tackles": "tackles_total_simple",
    "Free kicks": "free_kicks",
    "Yellow cards": "yellow_cards",
    "Red cards": "red_cards",
    "Shots on target": "shots_on_target",
    "Hit woodwork": "hit_woodwork",
    "Shots off target": "shots_off_target",
    "Blocked shots": "blocked_shots",
    "Shots inside box": "shots_inside_box",
    "Shots outside box": "shots_outside_box",
    "Big chances missed": "big_chances_missed",
    "Offsides": "offsides",
    "Accurate passes": "accurate_passes",
    "Throw-ins": "throw_ins",
    "Fouled in final third": "final_third_entries",
    "Long balls": "long_balls",
    "Crosses": "crosses",
    "Duels": "duels_won",
    "Dispossessed": "dispossessed",
    "Ground duels": "ground_duels",
    "Aerial duels": "aerial_duels",
    "Dribbles": "dribbles",
    "Tackles won": "tackles_won",
    "Interceptions": "interceptions",
    "Clearances": "clearances",
    "Goal kicks": "goal_kicks",
    "Expected goals": "expected_goals",
    "Touches in penalty area": "touches_in_penalty_area",
    "Passes into final third": "passes_in_final_third",
    "Recoveries": "recoveries",
    "Errors lead to a shot": "errors_lead_to_shot",
    "Goals prevented": "goals_prevented",
    "Big saves": "big_saves",
    "Errors lead to a goal": "errors_lead_to_goal",
    "Penalty saves": "penalty_saves",
    "Big chances scored": "big_chances_scored",
}
PERIODS = ("ALL", "1ST", "2ND")

# Keys typed as plain numbers (ratio values become NULL).
SCALAR_KEYS = [
    "possession_percentage", "big_chances", "total_shots", "saves", "corners", "fouls", "free_kicks",
    "yellow_cards", "red_cards", "shots_on_target", "hit_woodwork", "shots_off_target", "blocked_shots",
    "shots_inside_box", "shots_outside_box", "big_chances_missed", "offsides", "throw_ins",
    "final_third_entries", "dispossessed", "interceptions", "clearances", "goal_kicks",
]
# Keys typed leniently from text: doubles and integers.
DOUBLE_KEYS = ["expected_goals", "goals_prevented"]
INT_KEYS = [
    "touches_in_penalty_area", "passes_in_final_third", "recoveries", "errors_lead_to_shot", "big_saves",
    "errors_lead_to_goal", "penalty_saves", "big_chances_scored",
]
# Success/total/percentage triples: key -> store column prefix.
RATIO_KEYS = {
    "passes": "passes", "long_balls": "long_balls", "crosses": "crosses", "duels_won": "duels_won",
    "ground_duels": "ground_duels", "aerial_duels": "aerial_duels", "dribbles": "dribbles",
}
# Integer columns that stay NULL when missing instead of defaulting to 0.
NO_DEFAULT_INTS = ("total_shots", "hit_woodwork", "blocked_shots", "fouled_final_third")


def flatten_team_stats(stats_docs: DataFrame, names: dict[str, str] = TEAM_STAT_NAMES) -> DataFrame:
    """One row per match, period, side and store key; the last item by position wins."""
    name_map = F.create_map(*[x for n, k in names.items() for x in (F.lit(n), F.lit(k))])
    periods = stats_docs.select("match_id", F.posexplode("statistics_doc.statistics").alias("p_pos", "p"))
    groups = periods.select("match_id", "p_pos", F.col("p.period").alias("period"), F.posexplode("p.groups").alias("g_pos", "g"))
    items = groups.select(
        "match_id", "p_pos", "period", "g_pos", F.posexplode("g.statisticsItems").alias("i_pos", "it")
    ).filter(F.col("period").isin(*PERIODS))
    keyed = items.withColumn("stat", F.try_element_at(name_map, F.col("it.name"))).filter(F.col("stat").isNotNull())
    sides = keyed.select(
        "match_id", "period", "stat", F.struct("p_pos", "g_pos", "i_pos").alias("__pos"),
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("it.home").alias("raw"),
                     F.col("it.homeValue").alias("value"), F.col("it.homeTotal").alias("total")),
            F.struct(F.lit(False).alias("is_home"), F.col("it.away").alias("raw"),
                     F.col("it.awayValue").alias("value"), F.col("it.awayTotal").alias("total")),
        )),
    )
    last = sides.groupBy("match_id", "period", "is_home", "stat").agg(
        F.max_by(F.struct("raw", "value", "total"), F.col("__pos")).alias("v")
    )
    return last.select("match_id", "period", "is_home", "stat", "v.raw", "v.value", "v.total")


def type_stat_values(flat: DataFrame) -> DataFrame:
    """Typed value of every flattened statistic: kind, number or success/total/percentage."""
    return flat.select("match_id", "period", "is_home", "stat", stat_value(F.col("raw")).alias("t")).select(
        "match_id", "period", "is_home", "stat", "t.kind", "t.number", "t.successful", "t.total", "t.percentage"
    )


def build_team_stats(flat: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Six team rows (3 periods × 2 sides) per match with a statistics response.

    ``match_teams`` holds (match_id, home_team_id, away_team_id) of the
    responses' known matches. Values follow the provider's precedence rules:
    pass figures from "Passes" first and "Accurate passes" to fill gaps, tackle
    figures from "Tackles won" over "Total tackles", a bare "Duels" fraction as
    a percentage; missing counts are 0 except four that stay NULL.
    """
    typed = flat.select(
        "match_id", "period", "is_home", "stat", "raw", "value", "total", stat_value(F.col("raw")).alias("t")
    )
    per_key = typed.groupBy("match_id", "period", "is_home").agg(*[
        F.max(F.when(F.col("stat") == k, F.struct("raw", "value", "total", "t"))).alias(k)
        for k in sorted(set(TEAM_STAT_NAMES.values()))
    ])
    periods = F.array(*[F.lit(p) for p in PERIODS])
    grid = match_teams.select(
        "match_id", "home_team_id", "away_team_id", F.explode(periods).alias("period")
    ).withColumn("is_home", F.explode(F.array(F.lit(True), F.lit(False))))
    wide = grid.join(per_key, ["match_id", "period", "is_home"], "left")

    def t(k: str) -> Column:
        return F.col(k)["t"]

    def number(k: str) -> Column:
        return F.when(t(k)["kind"].isin("int", "float"), t(k)["number"])

    cols: dict[str, Column] = {}
    for k in SCALAR_KEYS:
        cols[k] = number(k)
    cols["tackles_total"] = number("tackles_total_simple")
    for k in DOUBLE_KEYS:
        cols[k] = to_double(F.col(k)["raw"])
    for k in INT_KEYS:
        cols[k] = to_int(F.col(k)["raw"], "bigint")
    for k, prefix in RATIO_KEYS.items():
        is_ratio = t(k)["kind"] == "ratio"
        bare_pct = (k == "duels_won") & (t(k)["kind"] == "float") & (t(k)["number"] <= 1.0)
        cols[f"{prefix}_successful"] = F.when(is_ratio, t(k)["successful"])
        cols[f"{prefix}_total"] = F.when(is_ratio, t(k)["total"]).when(~bare_pct, number(k))
        cols[f"{prefix}_percentage"] = F.when(is_ratio, t(k)["percentage"]).when(bare_pct, t(k)["number"])

    acc = "accurate_passes"
    acc_ratio = t(acc)["kind"] == "ratio"
    passes_ratio = t("passes")["kind"] == "ratio"
    cols["accurate_passes_percentage"] = (
        F.when(acc_ratio, t(acc)["percentage"])
        .when(t(acc)["kind"].isin("int", "float"), t(acc)["number"])
        .when(passes_ratio, t("passes")["percentage"])
    )
    cols["passes_successful"] = F.coalesce(cols["passes_successful"], F.when(acc_ratio, t(acc)["successful"]))
    cols["passes_total"] = F.coalesce(cols["passes_total"], F.when(acc_ratio, t(acc)["total"]))

    tw = F.col("tackles_won")
    won, won_total = tw["value"], tw["total"]
    has_won = tw.isNotNull()
    cols["tackles_successful"] = F.when(has_won, won.cast("bigint"))
    cols["tackles_total"] = F.when(has_won & won_total.isNotNull(), won_total.cast("bigint")).otherwise(cols["tackles_total"])
    cols["tackles_won_percentage"] = F.when(
        has_won & (won_total.cast("bigint") > 0),
        F.bround(won.cast("bigint").cast("double") / won_total.cast("bigint").cast("double"), 4),
    )
    cols["fouled_final_third"] = F.lit(None)

    out = []
    for field in TABLES["team_match_stats"].fields:
        n = field.name
        if n == "team_id":
            c = F.when(F.col("is_home"), F.col("home_team_id")).otherwise(F.col("away_team_id"))
        elif n == "is_home_team":
            c = F.col("is_home")
        elif n in ("match_id", "period"):
            c = F.col(n)
        elif n in ("formation", "average_team_rating", "total_team_market_value_eur"):
            c = F.lit(None)
        else:
            c = cols[n]
            if field.dataType.typeName() == "integer":
                c = c.try_cast("int")
                if n not in NO_DEFAULT_INTS:
                    c = F.coalesce(c, F.lit(0))
        out.append(c.cast(field.dataType).alias(n))
    return wide.select(*out)


# --- lineups --------------------------------------------------------------------

# Provider keys of player statistics and the store column each one fills.
PLAYER_STAT_KEYS: dict[str, str] = {
    "minutesPlayed": "minutes_played", "touches": "touches", "goals": "goals", "goalAssist": "assists",
    "ownGoals": "own_goals", "accuratePass": "passes_accurate", "totalPass": "passes_total",
    "keyPass": "passes_key", "accurateLongBalls": "long_balls_accurate", "totalLongBalls": "long_balls_total",
    "accurateCross": "crosses_accurate", "totalCross": "crosses_total", "totalShoot": "shots_total",
    "onTargetScoringAttempt": "shots_on_target", "shotOffTarget": "shots_off_target",
    "blockedScoringAttempt": "shots_blocked_by_opponent", "dribbleWon": "dribbles_successful",
    "dribbleAttempt": "dribbles_attempts", "possessionLostCtrl": "possession_lost",
    "dispossessed": "dispossessed", "duelWon": "duels_won", "duelLost": "duels_lost",
    "aerialWon": "aerials_won", "aerialLost": "aerials_lost", "totalContest": "ground_duels_total",
    "totalTackle": "tackles", "interceptionWon": "interceptions", "totalClearance": "clearances",
    "outfielderBlock": "shots_blocked_by_player", "challengeLost": "dribbled_past",
    "fouls": "fouls_committed", "wasFouled": "fouls_suffered", "saves": "saves", "punches": "punches_made",
    "goodHighClaim": "high_claims", "savedShotsFromInsideTheBox": "saves_inside_box",
    "keeperSweeperWon": "sweeper_keeper_successful", "totalKeeperSweeper": "sweeper_keeper_total",
    "goalsPrevented": "goals_prevented", "runsOutSuccessful": "runs_out_successful",
    "penaltySave": "penalties_saved", "penaltyConceded": "penalty_committed",
    "expectedGoals": "expected_goals", "expectedAssists": "expected_assists", "penaltyWon": "penalty_won",
    "penaltyMiss": "penalty_miss", "bigChanceMissed": "big_chances_missed",
    "errorLeadToAShot": "errors_leading_to_shot", "bigChanceCreated": "big_chances_created",
    "errorLeadToAGoal": "errors_leading_to_goal",
}
DOUBLE_PLAYER_STATS = ("goals_prevented", "expected_goals", "expected_assists")


def lineup_entries(lineups: DataFrame) -> DataFrame:
    """One row per listed squad member: side, position in the list, entry (NULL for a side without players)."""
    origin = [c for c in RESPONSE if c in lineups.columns]
    sides = lineups.select(
        *origin,
        F.inline(F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("lineups_doc.home").alias("s")),
            F.struct(F.lit(False).alias("is_home"), F.col("lineups_doc.away").alias("s")),
        )),
    )
    return sides.select(
        *origin, "is_home", F.col("s.formation").alias("formation"),
        F.posexplode_outer(F.col("s.players")).alias("pos", "entry"),
    )


def _side_rank(is_home: Column) -> Column:
    return F.when(is_home, 0).otherwise(1)


#: The response that mentions a player.
RESPONSE = ("match_id", "kind", "fetched_at", "body")


def lineup_mentions(entries: DataFrame) -> DataFrame:
    """The last mention of every player in each lineups response: away after home, then later position."""
    p = F.col("entry.player")
    origin = [c for c in RESPONSE if c in entries.columns]
    rows = entries.filter(p["id"].isNotNull()).select(
        *origin, p["id"].alias("player_id"),
        F.struct("fetched_at", F.array(_side_rank(F.col("is_home")), F.col("pos")).alias("place")).alias("seen"),
        p["name"].alias("name"), to_int(p["height"]).alias("height_cm"),
        p["position"].alias("primary_position"), p["country"]["name"].alias("country_name"),
    )
    return last_seen(rows, "player_id", *origin)


def extract_lineup_players(entries: DataFrame) -> DataFrame:
    """Player rows of the latest lineups that list them."""
    return last_seen(lineup_mentions(entries), "player_id").select(*TABLES["players"].fieldNames())


def extract_player_stats(entries: DataFrame, match_teams: DataFrame) -> DataFrame:
    """player_match_stats rows of known matches; a player listed twice keeps the last entry."""
    s = F.col("entry.statistics")

    def stat(key: str) -> Column:
        return F.try_element_at(s, F.lit(key))

    known = entries.filter(F.col("entry.player.id").isNotNull()).join(match_teams, "match_id")
    cols: dict[str, Column] = {
        "match_id": F.col("match_id"),
        "player_id": F.col("entry.player.id"),
        "team_id": F.when(F.col("is_home"), F.col("home_team_id")).otherwise(F.col("away_team_id")),
        "is_substitute": F.coalesce(F.col("entry.substitute"), F.lit(False)),
        "played_position": F.coalesce(F.col("entry.position"), F.col("entry.player.position")),
        "jersey_number": to_int(F.col("entry.jerseyNumber")),
        "market_value_eur_at_match": to_int(F.col("entry.player.proposedMarketValueRaw.value")),
        "provider_rating": to_double(stat("rating")),
    }
    for key, column in PLAYER_STAT_KEYS.items():
        if column in DOUBLE_PLAYER_STATS:
            cols[column] = to_double(stat(key))
        else:
            cols[column] = F.coalesce(to_int(stat(key)), F.lit(0))
    duel_diff = F.when(
        stat("duelWon").isNotNull() & stat("aerialWon").isNotNull(),
        to_int(stat("duelWon")) - to_int(stat("aerialWon")),
    )
    cols["ground_duels_won"] = F.coalesce(
        F.when(stat("groundDuelWon").isNotNull(), to_int(stat("groundDuelWon"))), duel_diff, F.lit(0)
    )
    rows = known.select(
        "fetched_at", "pos", _side_rank(F.col("is_home")).alias("__side"),
        *[cols[f.name].cast(f.dataType).alias(f.name) for f in TABLES["player_match_stats"].fields],
    )
    latest = _latest(rows, ["match_id", "player_id"], [F.col("__side"), F.col("pos")])
    return latest.select(*[f.name for f in TABLES["player_match_stats"].fields])


def lineup_aggregates(entries: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Per match and side: formation, mean of ratings above 0 (2 places) and squad value."""
    known = entries.join(match_teams, "match_id")
    rating = to_double(F.try_element_at(F.col("entry.statistics"), F.lit("rating")))
    value = to_int(F.col("entry.player.proposedMarketValueRaw.value"), "bigint")
    agg = known.groupBy("match_id", "is_home", "home_team_id", "away_team_id").agg(
        F.first("formation", ignorenulls=True).alias("formation"),
        F.avg(F.when(rating > 0, rating)).alias("__avg"),
        F.sum(value).alias("__value"),
    )
    return agg.select(
        "match_id",
        F.when(F.col("is_home"), F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_id"),
        F.col("is_home").alias("is_home_team"),
        "formation",
        F.bround(F.col("__avg"), 2).alias("average_team_rating"),
        F.coalesce(F.col("__value"), F.lit(0)).cast("bigint").alias("total_team_market_value_eur"),
    )


def lineup_number_texts(entries: DataFrame) -> DataFrame:
    """Every statistic, height, jersey and market value text of listed players, typed."""
    rows = entries.filter(F.col("entry.player.id").isNotNull())
    fields = rows.select(
        "match_id", F.col("entry.player.id").alias("player_id"), "is_home", "pos",
        F.inline(F.array_union(
            F.array(
                F.struct(F.lit("height").alias("field"), F.col("entry.player.height").alias("raw")),
                F.struct(F.lit("jersey_number").alias("field"), F.col("entry.jerseyNumber").alias("raw")),
                F.struct(F.lit("market_value").alias("field"), F.col("entry.player.proposedMarketValueRaw.value").alias("raw")),
            ),
            F.transform(
                F.map_entries(F.coalesce(F.col("entry.statistics"), F.create_map().cast("map<string,string>"))),
                lambda kv: F.struct(kv["key"].alias("field"), kv["value"].alias("raw")),
            ),
        )),
    ).filter(F.col("raw").isNotNull())
    latest = _latest(fields, ["match_id", "player_id", "field"], [_side_rank(F.col("is_home")), F.col("pos")])
    return latest.select(
        "match_id", "player_id", "field", "raw", to_double(F.col("raw")).alias("as_double"),
        to_int(F.col("raw"), "bigint").alias("as_int"),
    )


# --- events ---------------------------------------------------------------------

def event_id(match_id: Column, source: str, position: Column) -> Column:
    return F.shiftleft(match_id, EVENT_ID_POSITION_BITS) + position.cast("long") * 2 + EVENT_ID_SOURCE[source]


def incident_rows(incidents: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Staged incidents of known matches that become events, with ids and team."""
    items = incidents.select("match_id", F.posexplode("incidents_doc.incidents").alias("position", "i"))
    i = F.col("i")
    kept = items.filter(
        ~i["incidentType"].isin("period", "injuryTime")
        & ~((i["incidentType"] == "card") & i["manager"].isNotNull())
        & i["time"].isNotNull() & i["isHome"].isNotNull()
    ).join(match_teams, "match_id")
    player = F.when(
        i["incidentType"] == "substitution", F.coalesce(i["playerOut"]["id"], i["player"]["id"], i["playerIn"]["id"])
    ).otherwise(F.coalesce(i["player"]["id"], i["playerIn"]["id"]))
    return kept.select(
        event_id(F.col("match_id"), "incidents", F.col("position")).alias("event_id"),
        "match_id", F.lit("incidents").alias("source"), F.col("position").cast("int").alias("position"),
        i["time"].alias("minute"), i["incidentType"].alias("event_type"),
        F.when(i["isHome"], F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_id"),
        player.alias("player_id"), "i",
    )


BASE_COLUMNS = ["event_id", "match_id", "source", "position", "minute", "event_type", "team_id", "player_id"]


def goal_events(staged: DataFrame) -> DataFrame:
    i = F.col("i")
    body = F.get(
        F.filter(i["footballPassingNetworkAction"], lambda a: (a["eventType"] == "goal") & a["bodyPart"].isNotNull()), 0
    )["bodyPart"]
    return staged.filter((F.col("event_type") == "goal") & i["player"]["id"].isNotNull()).select(
        "event_id", "match_id", "position", i["player"]["id"].alias("scoring_player_id"),
        i["assist1"]["id"].alias("assist_player_id"), i["incidentClass"].alias("goal_type"), body.alias("body_part"),
    )


def card_events(staged: DataFrame) -> DataFrame:
    i = F.col("i")
    return staged.filter(
        (F.col("event_type") == "card") & F.col("player_id").isNotNull() & i["incidentClass"].isNotNull()
    ).select(
        "event_id", "match_id", "position", i["incidentClass"].alias("card_type"), i["reason"].alias("reason"),
        F.coalesce(i["rescinded"], F.lit(False)).alias("is_rescinded"),
    )


def substitution_events(staged: DataFrame) -> DataFrame:
    i = F.col("i")
    return staged.filter(
        (F.col("event_type") == "substitution") & i["playerIn"]["id"].isNotNull() & i["playerOut"]["id"].isNotNull()
    ).select("event_id", "match_id", "position", i["playerIn"]["id"].alias("player_in_id"), i["playerOut"]["id"].alias("player_out_id"))


def var_events(staged: DataFrame) -> DataFrame:
    i = F.col("i")
    return staged.filter(F.col("event_type") == "varDecision").select(
        "event_id", "match_id", "position", F.lit("VAR decision").alias("decision_type"),
        i["incidentClass"].alias("decision_outcome"), F.lit(None).cast("string").alias("incident_class_reviewed"),
    )


def shot_rows(shotmaps: DataFrame, match_teams: DataFrame) -> DataFrame:
    """Shot base and detail columns of known matches."""
    items = shotmaps.select("match_id", F.posexplode("shotmap_doc.shotmap").alias("position", "s"))
    s = F.col("s")
    kept = items.filter(
        (s["incidentType"] == "shot") & s["player"]["id"].isNotNull() & s["time"].isNotNull()
        & s["isHome"].isNotNull()
    ).join(match_teams, "match_id")
    return kept.select(
        event_id(F.col("match_id"), "shotmap", F.col("position")).alias("event_id"),
        "match_id", F.lit("shotmap").alias("source"), F.col("position").cast("int").alias("position"),
        s["time"].alias("minute"),
        F.when(s["isHome"], F.col("home_team_id")).otherwise(F.col("away_team_id")).alias("team_id"),
        s["player"]["id"].alias("shooter_player_id"), s["shotType"].alias("shot_outcome"),
        s["situation"].alias("situation"), s["bodyPart"].alias("body_part"), s["xg"].alias("xg"),
        s["xgot"].alias("xgot"), s["playerCoordinates"]["x"].alias("player_coord_x"),
        s["playerCoordinates"]["y"].alias("player_coord_y"), s["goalMouthLocation"].alias("goal_mouth_location"),
        s["goalMouthCoordinates"]["x"].alias("goal_mouth_coord_x"),
        s["goalMouthCoordinates"]["y"].alias("goal_mouth_coord_y"),
        s["goalMouthCoordinates"]["z"].alias("goal_mouth_coord_z"),
        s["blockCoordinates"]["x"].alias("block_coord_x"), s["blockCoordinates"]["y"].alias("block_coord_y"),
        s["goalkeeper"]["id"].alias("goalkeeper_id"), s["addedTime"].alias("added_time"),
    )


def missed_penalties(shots: DataFrame) -> DataFrame:
    return shots.filter((F.col("situation") == "penalty") & (F.col("shot_outcome") == "miss")).select(
        "event_id", "match_id", "position", F.lit("missed").alias("outcome")
    )


def event_mentions(incidents: DataFrame, shotmaps: DataFrame) -> DataFrame:
    """The last mention of every player in each incidents and shotmap response, named or not."""

    def mention(path_idx: int, person: Column) -> Column:
        return F.struct(F.lit(path_idx).alias("path"), F.lit(0).alias("sub"), person.alias("who"))

    inc = incidents.select(*RESPONSE, F.posexplode("incidents_doc.incidents").alias("pos", "i"))
    direct = inc.select(
        *RESPONSE, "pos",
        F.inline(F.array(
            mention(0, F.col("i.player")), mention(1, F.col("i.playerIn")),
            mention(2, F.col("i.playerOut")), mention(3, F.col("i.assist1")),
        )),
    )
    actions = inc.select(*RESPONSE, "pos", F.posexplode("i.footballPassingNetworkAction").alias("a_pos", "a")).select(
        *RESPONSE, "pos",
        F.inline(F.array(
            F.struct(F.lit(4).alias("path"), (F.col("a_pos") * 2).alias("sub"), F.col("a.player").alias("who")),
            F.struct(F.lit(4).alias("path"), (F.col("a_pos") * 2 + 1).alias("sub"), F.col("a.goalkeeper").alias("who")),
        )),
    )
    from_incidents = direct.unionByName(actions).withColumn("src", F.lit(0))
    shots = shotmaps.select(*RESPONSE, F.posexplode("shotmap_doc.shotmap").alias("pos", "s")).select(
        *RESPONSE, "pos",
        F.inline(F.array(mention(0, F.col("s.player")), mention(1, F.col("s.goalkeeper")))),
    ).withColumn("src", F.lit(1))
    rows = from_incidents.unionByName(shots).filter(F.col("who.id").isNotNull()).select(
        *RESPONSE, F.col("who.id").alias("player_id"),
        F.struct("fetched_at", F.array("src", "pos", "path", "sub").alias("place")).alias("seen"),
        F.col("who.name").alias("name"), to_int(F.col("who.height")).alias("height_cm"),
        F.col("who.position").alias("primary_position"), F.lit(None).cast("string").alias("country_name"),
    )
    return last_seen(rows, "player_id", *RESPONSE)


def harvest_event_players(incidents: DataFrame, shotmaps: DataFrame) -> DataFrame:
    """Players mentioned in incidents and shotmaps; the last mention per player wins, and needs a name."""
    last = last_seen(event_mentions(incidents, shotmaps), "player_id")
    return last.filter(F.col("name").isNotNull()).select(*TABLES["players"].fieldNames())
