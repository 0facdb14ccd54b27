"""Ingest of landed responses: decoding, extraction rules, merges and reruns.

The landing rows below are made up for the tests: small provider-shaped JSON
bodies, including failed fetches, malformed and truncated bodies, re-fetches
and out-of-order arrivals.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitchlab.functions.numeric import stat_value, to_double
from pitchlab.plans import ingest as plans
from pitchlab.schemas import TABLES
from pitchlab.sources.store import Store

from table_checks import data_dir

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def ts(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def event(mid, home, away, code=100, start=1735743600, round_no=1, season=41, tournament=7, hs=2, as_=1):
    return {
        "id": mid, "status": {"code": code}, "startTimestamp": start,
        "tournament": {"uniqueTournament": {"id": tournament, "name": "Cup", "category": {"name": "Land"}}},
        "season": {"id": season, "name": "2024/2025"}, "roundInfo": {"round": round_no},
        "homeTeam": {"id": home, "name": f"Team {home}", "country": {"name": "Land"}},
        "awayTeam": {"id": away, "name": f"Team {away}", "country": None},
        "homeScore": {"current": hs, "period1": 1}, "awayScore": {"current": as_, "period1": 0},
    }


def landing_rows():
    rows = []
    rounds = {"events": [event(501, 11, 12), event(502, 13, 14, code=60), event(0, 15, 16), event(503, 17, 18, start=None)]}
    rows.append(("round", None, 1, ts(0), 200, json.dumps(rounds)))
    rows.append(("round", None, 1, ts(5), 403, "<html>blocked</html>"))
    rows.append(("round", None, 2, ts(1), 200, '{"events": [{"id": 9'))  # truncated
    stats = {"statistics": [
        {"period": "ALL", "groups": [{"statisticsItems": [
            {"name": "Ball possession", "home": "55%", "away": "45%"},
            {"name": "Passes", "home": "455/524 (87%)", "away": "12/18 ()"},
            {"name": "Duels", "home": "100%", "away": "1"},
            {"name": "Tackles won", "home": "50%", "away": "0%", "homeValue": 6, "awayValue": 0, "homeTotal": 12, "awayTotal": 0},
            {"name": "Corner kicks", "home": "7,5", "away": "n/a"},
            {"name": "Expected goals", "home": "1,25", "away": "0.4"},
            {"name": "Unknown thing", "home": "1", "away": "2"},
        ]}]},
        {"period": "3RD", "groups": [{"statisticsItems": [{"name": "Fouls", "home": "9", "away": "9"}]}]},
    ]}
    rows.append(("statistics", 501, 1, ts(10), 500, '{"error": "x"}'))
    rows.append(("statistics", 501, 1, ts(20), 200, json.dumps(stats)))
    rows.append(("statistics", 501, 1, ts(15), 200, json.dumps({"statistics": []})))  # older, arrives later
    lineups = {"home": {"formation": "4-4-2", "players": [
        {"position": "G", "jerseyNumber": "1", "substitute": False,
         "statistics": {"minutesPlayed": 90, "rating": "7,5", "saves": 3, "duelWon": 7, "aerialWon": 2},
         "player": {"id": 1001, "name": "Keeper One ", "height": "190", "position": "G", "country": {"name": "Land"},
                    "proposedMarketValueRaw": {"value": "100000"}}},
        {"position": None, "jerseyNumber": "x9", "substitute": None, "statistics": {"rating": "0", "duelWon": 7},
         "player": {"id": 1002, "name": "Field Two", "height": "18o", "position": "D"}},
        {"position": "M", "statistics": {}, "player": {"name": "No Id"}},
    ]}, "away": {"formation": "3-5-2", "players": [
        {"position": "F", "substitute": True, "statistics": {"rating": 8.0, "groundDuelWon": 4},
         "player": {"id": 2001, "name": "Away Three", "position": "F"}},
    ]}}
    rows.append(("lineups", 501, 1, ts(30), 200, json.dumps(lineups)))
    rows.append(("lineups", 501, 1, ts(30), 200, json.dumps(lineups)))  # logged twice
    incidents = {"incidents": [
        {"incidentType": "period", "time": 90},
        {"incidentType": "goal", "incidentClass": "regular", "time": 10, "isHome": True,
         "player": {"id": 1002, "name": "Field Two"}, "assist1": {"id": 1001, "name": "Keeper One "},
         "footballPassingNetworkAction": [{"eventType": "pass"}, {"eventType": "goal", "bodyPart": "head"}]},
        {"incidentType": "card", "incidentClass": "yellow", "time": 20, "isHome": False, "player": {"id": 2001, "name": "Away Three"}},
        {"incidentType": "card", "incidentClass": "yellow", "time": 21, "isHome": False, "manager": {"name": "Boss"}},
        {"incidentType": "substitution", "time": 60, "isHome": True,
         "playerIn": {"id": 1003, "name": "Sub In"}, "playerOut": {"id": 1002, "name": "Field Two"}},
        {"incidentType": "varDecision", "incidentClass": "goalAwarded", "time": 11, "isHome": True},
        {"incidentType": "goal", "time": None, "isHome": True, "player": {"id": 1002}},
    ]}
    rows.append(("incidents", 501, 1, ts(40), 200, json.dumps(incidents)))
    shotmap = {"shotmap": [
        {"incidentType": "shot", "time": 10, "isHome": True, "player": {"id": 1002, "name": "Field Two"},
         "shotType": "goal", "situation": "assisted", "playerCoordinates": {"x": 5.0, "y": 50.0},
         "goalkeeper": {"id": 2001, "name": "Away Three"}},
        {"incidentType": "shot", "time": 70, "isHome": False, "player": {"id": 2001, "name": "Away Three"},
         "shotType": "miss", "situation": "penalty", "playerCoordinates": {"x": 11.5, "y": 50.0}},
        {"incidentType": "shot", "time": 75, "isHome": None, "player": {"id": 2001}},
    ]}
    rows.append(("shotmap", 501, 1, ts(41), 200, json.dumps(shotmap)))
    rows.append(("shotmap", 777, 1, ts(41), 200, json.dumps(shotmap)))  # unknown match
    rows.append(("incidents", 502, 1, ts(41), 200, "null"))
    rows.append(("lineups", 502, 1, ts(41), 200, "[]"))
    rows.append(("statistics", 502, 1, ts(41), 200, '"text"'))
    rows.append(("shotmap", 502, 1, ts(41), 200, ""))
    return rows


@pytest.fixture(scope="module")
def landed_folder(spark):
    """A store folder: the sf0.001 tables plus a made-up landing table."""
    folder = tempfile.mkdtemp(prefix="pitchlab-landing-")
    src = Store(spark, data_dir("sf0.001"))
    for t in ["tournaments", "seasons", "teams", "players", "matches", "player_match_stats", "team_match_stats",
              "match_event_base", "shot_events", "card_events"]:
        src.table(t).write.parquet(os.path.join(folder, f"{t}.parquet"))
    spark.createDataFrame(landing_rows(), TABLES["landing"]).write.parquet(os.path.join(folder, "landing.parquet"))
    return folder


def test_decode_reasons(spark, landed_folder):
    got = plans.decode_landing(spark, landed_folder).collect()
    by = {(r.kind, r.match_id, r.round_number, r.status, r.fetched_at): (r.ok, r.reason, r.code) for r in got}
    assert len(got) == len(landing_rows())
    assert by[("round", None, 1, 403, ts(5))] == (False, "status", 403)
    assert by[("round", None, 2, 200, ts(1))] == (False, "malformed", 500)
    assert by[("statistics", 501, 1, 200, ts(15))] == (True, None, None)  # an empty list is usable
    for kind in ("incidents", "lineups", "statistics", "shotmap"):
        assert by[(kind, 502, 1, 200, ts(41))] == (False, "malformed", 500)


def test_matches_keep_finished_valid_events(spark, landed_folder):
    rows = plans.extract_matches(spark, landed_folder).collect()
    assert [r.match_id for r in rows] == [501]
    r = rows[0]
    assert (r.home_team_id, r.away_team_id, r.home_score, r.away_score_ht, r.round_number) == (11, 12, 2, 0, 1)
    assert r.match_datetime_utc == dt.datetime(2025, 1, 1, 15, 0)


def test_competitions_default_first(spark, landed_folder):
    rows = {r.season_id: r for r in plans.extract_competitions(spark, landed_folder).collect()}
    assert rows[32501].tournament_id == 8 and rows[41].tournament_id == 7 and rows[41].country_name == "Land"


def test_teams_keep_null_country(spark, landed_folder):
    rows = {r.team_id: r for r in plans.extract_teams(spark, landed_folder).collect()}
    assert rows[11].country == "Land" and rows[12].country is None and set(rows) == {11, 12}


def test_team_stats_latest_response_and_typing(spark, landed_folder):
    rows = {(r.period, r.is_home_team): r for r in plans.build_team_stats(spark, landed_folder).collect()}
    assert len(rows) == 6
    home, away = rows[("ALL", True)], rows[("ALL", False)]
    assert home.possession_percentage == pytest.approx(0.55)
    assert (home.passes_successful, home.passes_total, home.passes_percentage) == (455, 524, 0.87)
    assert (away.passes_successful, away.passes_total, away.passes_percentage) == (12, 18, 0.6667)
    assert home.duels_won_percentage == 1.0 and home.duels_won_total == 0
    assert away.duels_won_total == 1 and away.duels_won_percentage is None
    assert (home.tackles_successful, home.tackles_total, home.tackles_won_percentage) == (6, 12, 0.5)
    assert home.corners == 7 and away.corners == 0
    assert home.expected_goals == pytest.approx(1.25)
    assert home.accurate_passes_percentage == 0.87
    empty = rows[("1ST", True)]
    assert empty.corners == 0 and empty.total_shots is None and empty.fouled_final_third is None


def test_type_stat_values_examples(spark, landed_folder):
    rows = {(r.stat, r.is_home): r for r in plans.type_stat_values(spark, landed_folder).collect()}
    assert rows[("passes", True)].kind == "ratio"
    assert rows[("corners", False)].kind is None and rows[("corners", False)].number is None
    assert rows[("possession_percentage", True)].number == pytest.approx(0.55)


def test_lineup_players_and_stats(spark, landed_folder):
    players = {r.player_id: r for r in plans.extract_lineup_players(spark, landed_folder).collect()}
    assert set(players) == {1001, 1002, 2001}
    assert players[1001].name == "Keeper One " and players[1001].height_cm == 190 and players[1002].height_cm is None
    stats = {r.player_id: r for r in plans.extract_player_stats(spark, landed_folder).collect()}
    assert len(stats) == 3
    k, d, f = stats[1001], stats[1002], stats[2001]
    assert (k.team_id, k.provider_rating, k.saves, k.ground_duels_won, k.market_value_eur_at_match) == (11, 7.5, 3, 5, 100000)
    assert (d.played_position, d.jersey_number, d.is_substitute, d.ground_duels_won, d.expected_goals) == ("D", None, False, 0, None)
    assert (f.team_id, f.is_substitute, f.ground_duels_won, f.minutes_played) == (12, True, 4, 0)


def test_rows_of_a_response_do_not_carry_its_text(spark, landed_folder):
    latest = plans.Landed(Store(spark, landed_folder)).latest("lineups")
    assert latest.agg(F.max(F.length("body"))).first()[0] == 32


def test_lineup_aggregates(spark, landed_folder):
    rows = {r.team_id: r for r in plans.lineup_aggregates(spark, landed_folder).collect()}
    assert rows[11].average_team_rating == 7.5 and rows[11].total_team_market_value_eur == 100000
    assert rows[12].formation == "3-5-2" and rows[12].total_team_market_value_eur == 0


def test_events_and_subtypes(spark, landed_folder):
    base = {r.position: r for r in plans.extract_incident_events(spark, landed_folder).collect()}
    assert set(base) == {1, 2, 4, 5}
    assert base[4].player_id == 1002 and base[1].team_id == 11 and base[2].team_id == 12
    goal = plans.extract_goal_events(spark, landed_folder).first()
    assert (goal.scoring_player_id, goal.assist_player_id, goal.body_part, goal.event_id) == (1002, 1001, "head", base[1].event_id)
    card = plans.extract_card_events(spark, landed_folder).first()
    assert (card.card_type, card.is_rescinded) == ("yellow", False)
    assert plans.extract_substitution_events(spark, landed_folder).count() == 1
    assert plans.extract_var_events(spark, landed_folder).first().decision_outcome == "goalAwarded"
    shots = {r.position: r for r in plans.extract_shot_events(spark, landed_folder).collect()}
    assert set(shots) == {0, 1} and shots[0].goalkeeper_id == 2001 and shots[1].team_id == 12
    assert [r.position for r in plans.extract_missed_penalties(spark, landed_folder).collect()] == [1]
    ids = [r.event_id for r in base.values()] + [r.event_id for r in shots.values()]
    assert len(set(ids)) == len(ids)


def test_harvest_last_mention(spark, landed_folder):
    rows = {r.player_id: r for r in plans.harvest_event_players(spark, landed_folder).collect()}
    assert rows[1002].name == "Field Two" and rows[1003].name == "Sub In" and rows[1001].country_name is None
    # The last mention of 2001 (a shot without a name) wins and drops the player.
    assert 2001 not in rows


def test_resolve_and_distinct_ids(spark, landed_folder):
    rows = {(r.match_id, r.kind): r for r in plans.resolve_match_teams(spark, landed_folder).collect()}
    assert rows[(501, "shotmap")].known and not rows[(777, "shotmap")].known
    assert [r.match_id for r in plans.distinct_match_ids(spark, landed_folder).collect()] == [501]
    assert plans.distinct_match_ids(spark, landed_folder, only_round=2).count() == 0


def partition_files(folder: str, table: str) -> dict[str, set[str]]:
    root = os.path.join(folder, f"{table}.parquet")
    return {d: set(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if "=" in d}


def test_rounds_of_two_tournaments_keep_all_matches(spark):
    """Made-up responses: the same round number in two tournaments, and a place beyond 50,000 in a list."""
    from datetime import datetime

    from pitchlab.operators import ingest as ig
    from pitchlab.schemas import TABLES
    from pitchlab.sources import landing as ld

    def body(match, season):
        return json.dumps({"events": [{
            "id": match, "status": {"code": 100}, "season": {"id": season, "name": "x"}, "startTimestamp": 1,
            "homeTeam": {"id": 1, "name": "a"}, "awayTeam": {"id": 2, "name": "b"}}]})

    rows = [("round", None, 5, datetime(2025, 1, d), 200, body(m, s)) for d, m, s in ((1, 10, 7), (2, 20, 8), (3, 20, 8))]
    decoded = ld.decode(spark.createDataFrame(rows, TABLES["landing"]))
    found = ig.extract_matches(ig.accepted_events(ig.round_events(ld.latest_usable(decoded, "round"))))
    assert sorted(r.match_id for r in found.collect()) == [10, 20]
    ids = spark.range(60_000).select(*[ig.event_id(F.lit(m), s, F.col("id")) for m in (1, 2) for s in ("incidents", "shotmap")])
    assert len({v for r in ids.collect() for v in r}) == 240_000


def test_number_texts(spark):
    texts = {"7f": None, "90d": None, "7,5": 7.5, " 3 ": 3.0, "1e3": 1000.0, ".5": 0.5, "": None, "n/a": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_double(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_percentages_must_be_numbers(spark):
    texts = {"7f%": (None, None), "50%": ("float", None), "10/20 (50f%)": ("ratio", None), "10/20 (50%)": ("ratio", 10)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", stat_value(F.col("t")).alias("v")).collect()
    assert {r.t: (r.v.kind, r.v.successful) for r in rows} == texts
