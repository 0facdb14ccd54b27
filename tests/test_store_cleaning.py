"""Cleaning of stored tables: quarantine of whole rows and repeated loads of events."""

from __future__ import annotations

import json

import pytest

from pitchlab.operators.events import common_divisor, mark_repeated_events
from pitchlab.plans import events as event_plans
from pitchlab.plans.quarantine import quarantine_store_rows
from pitchlab.schemas import TABLES
from pitchlab.sources.store import Store
from pyspark.sql import functions as F

from table_checks import assert_same, data_dir, duck


def table(spark, name, rows):
    """Made-up rows of a store table; columns left out are NULL."""
    fields = TABLES[name].fieldNames()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields)
    return spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], schema)


def test_faults_spread_from_parents_to_children(spark):
    """Made-up store: one season has no name, one team's name is taken, one player is stored twice."""
    match = {"match_datetime_utc": __import__("datetime").datetime(2024, 1, 1), "home_team_id": 1, "away_team_id": 2}
    event = {"minute": 5, "event_type": "card", "team_id": 1}
    tables = {
        "tournaments": table(spark, "tournaments", [{"tournament_id": 8, "name": "League"}]),
        "seasons": table(spark, "seasons", [{"season_id": 1, "tournament_id": 8, "name": "A"}, {"season_id": 3, "tournament_id": 8},
                                            {"season_id": 4, "tournament_id": 9, "name": "B"}]),
        "teams": table(spark, "teams", [{"team_id": i, "name": n} for i, n in ((1, "x"), (2, "y"), (5, "z"), (6, "z"))]),
        "players": table(spark, "players", [{"player_id": i, "name": "p"} for i in (10, 11, 11)]),
        "matches": table(spark, "matches", [{"match_id": 100, "season_id": 1, **match}, {"match_id": 300, "season_id": 3, **match},
                                            {"match_id": 500, "season_id": 1, **match, "away_team_id": 6}]),
        "match_event_base": table(spark, "match_event_base", [
            {"event_id": 1, "match_id": 100, **event}, {"event_id": 2, "match_id": 300, **event},
            {"event_id": 3, "match_id": 100, **event, "player_id": 11}]),
        "card_events": table(spark, "card_events", [{"event_id": e, "card_type": "red", "is_rescinded": False} for e in (1, 2, 2, 3)]),
    }
    got = quarantine_store_rows(spark, tables).collect()
    reasons = sorted((r.table_name, r.row_key, tuple(r.reasons)) for r in got)
    assert reasons == sorted([
        ("seasons", "3", ("not_null:name",)), ("seasons", "4", ("reference:tournament_id",)),
        ("teams", "5", ("unique:name",)), ("teams", "6", ("unique:name",)),
        *[("players", "11", ("unique:player_id",))] * 2,
        ("matches", "300", ("reference:season_id",)), ("matches", "500", ("reference:away_team_id",)),
        ("match_event_base", "2", ("reference:match_id",)), ("match_event_base", "3", ("reference:player_id",)),
        *[("card_events", "2", ("reference:event_id", "unique:event_id"))] * 2, ("card_events", "3", ("reference:event_id",)),
    ])
    row = json.loads(next(r.row_data for r in got if r.table_name == "seasons" and r.row_key == "3"))
    assert row == {"season_id": 3, "tournament_id": 8, "name": None}


def test_good_tables_stay_good(spark, tmp_path, monkeypatch):
    """Stored tables without some players: every row is good or bad, and the good ones pass again."""
    from pitchlab.plans import quarantine

    store = Store(spark, data_dir("sf0.001"))
    names = ["tournaments", "seasons", "teams", "players", "matches", "player_match_stats", "match_event_base", "shot_events", "card_events"]
    tables = {n: store.table(n) for n in names} | {"players": store.players.filter("player_id % 10 != 7")}
    kept = str(tmp_path / "clean")
    monkeypatch.setattr(quarantine, "output_path", lambda spark, name: kept)
    bad = {r.table_name: r["count"] for r in quarantine_store_rows(spark, tables).groupBy("table_name").count().collect()}
    good = {n: Store(spark, kept).table(n) for n in names}
    assert bad["player_match_stats"] > 0 and bad["shot_events"] > 0
    assert all(good[n].count() + bad.get(n, 0) == tables[n].count() for n in names)
    monkeypatch.setattr(quarantine, "output_path", lambda spark, name: str(tmp_path / "again"))
    assert quarantine_store_rows(spark, good).count() == 0


@pytest.mark.parametrize("sizes, want", [([6, 4], 2), ([12, 18, 30], 6), ([7], 7), ([5, 3], 1), ([1, 8], 1)])
def test_common_divisor(spark, sizes, want):
    assert spark.range(1).select(common_divisor(F.array(*[F.lit(n).cast("bigint") for n in sizes]))).first()[0] == want


def test_repeated_loads(spark):
    """Made-up events: match 1 was loaded twice and has two goals in one minute; match 2 only looks like it."""
    goal = {"event_type": "goal", "minute": 9, "team_id": 4, "player_id": 7}
    rows = [{"event_id": e, "match_id": 1, **goal} for e in (1, 2, 11, 12)]
    rows += [{"event_id": e, "match_id": 1, **goal, "minute": 30, "player_id": None} for e in (3, 13)]
    rows += [{"event_id": e, "match_id": 2, **goal} for e in (20, 21)] + [{"event_id": 22, "match_id": 2, **goal, "minute": 50}]
    rows += [{"event_id": e, "match_id": 2, **goal, "event_type": "shot"} for e in (30, 31, 32, 33)]
    shots = [{"event_id": e, "shooter_player_id": 7, "shot_outcome": o, "xg": x} for e, o, x in ((30, "miss", .1), (31, "miss", None), (32, "miss", .1))]
    shots += [{"event_id": 33, "shooter_player_id": 7, "shot_outcome": "miss"}]
    marked = mark_repeated_events(
        table(spark, "match_event_base", rows), table(spark, "shot_events", shots), table(spark, "card_events", []))
    got = {r.event_id: (r.loads, r.is_repeat) for r in marked.collect()}
    assert {e for e, (_, repeat) in got.items() if repeat} == {11, 12, 13, 32, 33}
    assert got[1][0] == 2 and got[20][0] == 1 and got[30][0] == 2 and len(got) == len(rows)


def test_cleaned_events_have_no_repeats(spark, tmp_path, monkeypatch):
    folder, kept = data_dir("sf0.01"), str(tmp_path / "events")
    monkeypatch.setattr(event_plans, "output_path", lambda spark, name: kept)
    marked = event_plans.remove_repeated_events(spark, folder)
    assert marked.filter("is_repeat").count() > 0
    assert_same(marked, duck(folder).execute(event_plans.REMOVE_REPEATED_EVENTS_SQL).df())
    clean = Store(spark, kept)
    again = mark_repeated_events(clean.match_event_base, clean.shot_events, clean.card_events)
    assert again.filter("loads > 1").count() == 0


def test_quarantined_text_takes_little_space(spark):
    """Made-up players without a name: their rows are kept as text, which packs well."""
    players = table(spark, "players", [{"player_id": i} for i in range(3)])
    files = quarantine_store_rows(spark, {"players": players}).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
