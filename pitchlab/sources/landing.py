"""Landed provider responses: decoding, classification and the latest usable one.

A landing table holds one row per fetch: ``kind`` (round, statistics,
lineups, incidents or shotmap), ``match_id`` (NULL for rounds),
``round_number``, ``fetched_at``, ``status`` and the raw ``body``.

Every body is parsed once with the explicit schema of its kind (only the
branch for the row's kind runs). A response is usable when its status is 200
and the parsed object holds its kind's member; anything else is rejected with
a reason (``status`` with the HTTP code, or ``malformed`` with code 500).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

KINDS = ("round", "statistics", "lineups", "incidents", "shotmap")
DOC = {k: f"{k}_doc" for k in KINDS}


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


NAMED = _s(("name", StringType()))
TEAM = _s(("id", LongType()), ("name", StringType()), ("country", NAMED))
SCORE = _s(("current", IntegerType()), ("period1", IntegerType()))
PERSON = _s(("id", LongType()), ("name", StringType()), ("height", StringType()), ("position", StringType()))

ROUND_SCHEMA = _s(("events", ArrayType(_s(
    ("id", LongType()),
    ("status", _s(("code", IntegerType()))),
    ("startTimestamp", LongType()),
    ("tournament", _s(("uniqueTournament", _s(("id", LongType()), ("name", StringType()), ("category", NAMED))))),
    ("season", _s(("id", LongType()), ("name", StringType()))),
    ("roundInfo", _s(("round", IntegerType()), ("name", StringType()))),
    ("homeTeam", TEAM), ("awayTeam", TEAM), ("homeScore", SCORE), ("awayScore", SCORE),
))))

STAT_ITEM = _s(
    ("name", StringType()), ("home", StringType()), ("away", StringType()),
    ("homeValue", DoubleType()), ("awayValue", DoubleType()), ("homeTotal", DoubleType()), ("awayTotal", DoubleType()),
)
STATISTICS_SCHEMA = _s(("statistics", ArrayType(_s(
    ("period", StringType()),
    ("groups", ArrayType(_s(("statisticsItems", ArrayType(STAT_ITEM))))),
))))

LINEUP_PLAYER = _s(
    ("position", StringType()), ("jerseyNumber", StringType()), ("substitute", BooleanType()),
    ("statistics", MapType(StringType(), StringType())),
    ("player", _s(
        ("id", LongType()), ("name", StringType()), ("height", StringType()), ("position", StringType()),
        ("country", NAMED), ("proposedMarketValueRaw", _s(("value", StringType()))),
    )),
)
SIDE = _s(("formation", StringType()), ("players", ArrayType(LINEUP_PLAYER)))
LINEUPS_SCHEMA = _s(("home", SIDE), ("away", SIDE))

INCIDENTS_SCHEMA = _s(("incidents", ArrayType(_s(
    ("incidentType", StringType()), ("incidentClass", StringType()), ("time", IntegerType()),
    ("isHome", BooleanType()), ("goalType", StringType()), ("reason", StringType()), ("rescinded", BooleanType()),
    ("manager", MapType(StringType(), StringType())),
    ("player", PERSON), ("playerIn", PERSON), ("playerOut", PERSON), ("assist1", PERSON),
    ("footballPassingNetworkAction", ArrayType(_s(
        ("eventType", StringType()), ("bodyPart", StringType()), ("player", PERSON), ("goalkeeper", PERSON),
    ))),
))))

XY = _s(("x", DoubleType()), ("y", DoubleType()))
XYZ = _s(("x", DoubleType()), ("y", DoubleType()), ("z", DoubleType()))
SHOTMAP_SCHEMA = _s(("shotmap", ArrayType(_s(
    ("incidentType", StringType()), ("time", IntegerType()), ("addedTime", IntegerType()), ("isHome", BooleanType()),
    ("player", PERSON), ("goalkeeper", PERSON), ("shotType", StringType()), ("situation", StringType()),
    ("bodyPart", StringType()), ("xg", DoubleType()), ("xgot", DoubleType()), ("goalMouthLocation", StringType()),
    ("playerCoordinates", XY), ("goalMouthCoordinates", XYZ), ("blockCoordinates", XY),
))))

SCHEMAS = {
    "round": ROUND_SCHEMA, "statistics": STATISTICS_SCHEMA, "lineups": LINEUPS_SCHEMA,
    "incidents": INCIDENTS_SCHEMA, "shotmap": SHOTMAP_SCHEMA,
}


def _member_present(kind: str, doc: Column) -> Column:
    if kind == "lineups":
        return doc["home"].isNotNull() | doc["away"].isNotNull()
    member = {"round": "events", "statistics": "statistics", "incidents": "incidents", "shotmap": "shotmap"}[kind]
    return doc[member].isNotNull()


def decode(landing: DataFrame) -> DataFrame:
    """Every landing row with its parsed document, ``ok``, ``reason`` and ``code``.

    The parsed document sits in the column of its kind (``round_doc``, ...);
    the others are NULL. Explicit JSON nulls and absent keys read the same.
    """
    kind = F.col("kind")
    docs = {DOC[k]: F.when(kind == k, F.from_json(F.col("body"), SCHEMAS[k])) for k in KINDS}
    parsed = landing.withColumns(docs)
    member = F.lit(False)
    for k in KINDS:
        member = F.when(kind == k, F.coalesce(_member_present(k, F.col(DOC[k])), F.lit(False))).otherwise(member)
    status_ok = F.col("status") == 200
    ok = F.coalesce(status_ok, F.lit(False)) & member
    reason = F.when(ok, F.lit(None)).when(~F.coalesce(status_ok, F.lit(False)), F.lit("status")).otherwise(F.lit("malformed"))
    code = F.when(ok, F.lit(None)).when(reason == "status", F.col("status")).otherwise(F.lit(500))
    return parsed.withColumns({"ok": ok, "reason": reason, "code": code.cast("int")})


def classification(decoded: DataFrame) -> DataFrame:
    """The per-row verdict columns of :func:`decode`."""
    return decoded.select("kind", "match_id", "round_number", "fetched_at", "status", "ok", "reason", "code")


def latest_usable(decoded: DataFrame, kind: str) -> DataFrame:
    """The latest usable response of one kind per match; for rounds, all usable responses.

    Every season has a round of each number, and a later response may omit a
    match, so the latest mention is chosen per match by the extractors.

    Ties in ``fetched_at`` (rows logged twice) are broken by the body text, so
    the choice does not depend on row order.
    """
    rows = decoded.filter((F.col("kind") == kind) & F.col("ok"))
    if kind == "round":
        return rows
    rows = rows.filter(F.col("match_id").isNotNull())
    w = Window.partitionBy("match_id").orderBy(F.col("fetched_at").desc(), F.col("body").desc())
    return rows.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
