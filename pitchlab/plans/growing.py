"""A store that grows by batches of landed responses and rewrites only what a batch touches.

What has landed is kept in append-only logs: usable responses, listings of matches, and
mentions of players, teams and competitions, each with its fetch time. A batch finds
what it touches on narrow columns of these logs: the matches whose newest response or
listing it brings, the players named there, and the matches that wait for a player,
team or season that is new (or refer to one that is gone). Only these are derived
again, from the initial store and their newest responses. So the store is the same for any
split of the responses into batches and any order of arrival, and a late, older
response changes nothing.

Match tables are partitioned by season and players by bucket; a batch overwrites the
partitions that hold what it touched. Dimension tables are written last: a batch that
was stopped finds the same work again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlab.operators import ingest as ig
from pitchlab.operators import store as st
from pitchlab.plans.ingest import Landed
from pitchlab.schemas import KEYS, TABLES
from pitchlab.session import settings, write_and_reload
from pitchlab.sources import landing as ld
from pitchlab.sources.store import Store, conform, table_path

SUBTYPE_TABLES = ["goal_events", "card_events", "substitution_events", "var_decision_events",
                  "missed_penalty_events", "shot_events", "disallowed_goal_events"]
FACT_TABLES = ["player_match_stats", "team_match_stats", "match_event_base", *SUBTYPE_TABLES]
FACT_FROZEN = ("is_home_team", "formation", "average_team_rating", "total_team_market_value_eur")
PLAYER_KEEP_NON_NULL = ("country_name", "height_cm")
BUCKETS = 16

#: Small tables written at the same time.
WRITERS = 6

WINNER = ["match_id", "kind", "fetched_at", "body"]

#: Keys are looked up in dozens of joins, and each broadcast passes through the driver. Files of keys are many
#: times smaller than their rows, so Spark's usual limit on a file's size lets far larger tables through.
SMALL_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "1MB", "spark.sql.adaptive.autoBroadcastJoinThreshold": "4MB"}


def bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def seasonal(store: Store, name: str) -> DataFrame:
    """A match table with the match and season of every row, read from the files or looked up."""
    raw = store.spark.read.parquet(table_path(store.folder, name)) if store.exists(name) else store.table_or_empty(name)
    fields = TABLES[name].fieldNames()
    rows = conform(raw, name, [c for c in ("match_id", "season_id") if c in raw.columns and c not in fields])
    if "match_id" not in rows.columns:
        rows = rows.join(store.match_event_base.select("event_id", "match_id"), "event_id", "left")
    if "season_id" not in rows.columns:
        rows = rows.join(store.matches.select("match_id", "season_id"), "match_id", "left")
    return rows


def checked(batch: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Batch rows with ``violations``: broken rules of the table and references without a parent.

    ``batch`` may carry a match_id beside the table's columns; it stays.
    """
    fields = TABLES[table].fieldNames()
    beside = [c for c in ["match_id"] if c in batch.columns and c not in fields]
    rows = st.constraint_violations(conform(st.fill_absent_defaults(batch, table), table, beside), table)
    orphans = st.foreign_key_orphans(rows.select(*fields), table, parents)
    lost = orphans.groupBy(*KEYS[table]).agg(F.collect_set(F.concat(F.lit("reference:"), "child_column")).alias("__lost"))
    rows = rows.join(lost, list(KEYS[table]), "left")
    return rows.withColumn("violations", F.array_sort(F.concat("violations", F.coalesce("__lost", F.array().cast("array<string>"))))).drop(
        "__lost", "ok", "row_key"
    )


def together(jobs: list[Callable[[], DataFrame | None]]) -> list[DataFrame | None]:
    """Run independent jobs side by side, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(WRITERS) as pool:
        return [f.result() for f in [pool.submit(job) for job in jobs]]


def refusals(table: str, rows: DataFrame, *keys: str) -> DataFrame:
    """Rows that broke a rule, each whole as JSON beside its reasons and ``keys``."""
    fields = TABLES[table].fieldNames()
    return rows.filter(F.size("violations") > 0).select(
        *keys, F.lit(table).alias("table_name"), F.col("violations").alias("reasons"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("row_data"))


def good(rows: DataFrame, *fields: str) -> DataFrame:
    rows = rows.filter(F.size("violations") == 0)
    return rows.select(*fields) if fields else rows.drop("violations")


class GrowingStore:
    """The store below ``state`` that starts from ``initial`` and takes in batches."""

    def __init__(self, spark: SparkSession, initial: str, state: str, default: ig.Competition = ig.Competition()):
        self.spark, self.state, self.default = spark, state, default
        self.start = Store(spark, initial)
        self.store = Store(spark, f"{state}/store")
        self.schemas: dict[str, StructType] = {}

    @property
    def current(self) -> Store:
        """The store as the last whole batch left it; its matches are written last."""
        return self.store if self.store.exists("matches") else self.start

    def outcomes(self) -> DataFrame:
        """Each found match with the phases that succeeded."""
        return self.spark.read.parquet(table_path(self.store.folder, "_outcomes")).select(
            "match_id", "statistics_ok", "lineups_ok", "events_ok")

    # --- logs --------------------------------------------------------------------

    def _entries(self, path: str, needed: str = "_SUCCESS") -> list[str]:
        """Folders below ``path`` that hold the file ``needed``, if one is named."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        root = hadoop.Path(path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return []
        found = [e.getPath() for e in files.listStatus(root) if e.isDirectory()]
        return sorted(p.getName() for p in found if not needed or files.exists(hadoop.Path(p, needed)))

    def _append(self, log: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add ``rows`` to a log and read them back from there."""
        self.schemas[log] = rows.schema
        path = f"{self.state}/{log}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        writer = rows.write.partitionBy("bucket") if "bucket" in rows.columns else rows.write
        writer.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _log(self, log: str) -> DataFrame:
        """All batches of a log; a batch that was taken in again after a stop counts once."""
        parts = {name.split("-")[0]: f"{self.state}/{log}/{name}" for name in self._entries(f"{self.state}/{log}")}
        frames = [self.spark.read.schema(self.schemas[log]).parquet(path) for path in parts.values()]
        return reduce(DataFrame.unionByName, frames)

    def _work(self, name: str, rows: DataFrame) -> DataFrame:
        return write_and_reload(rows, self.spark, name)

    # --- taking in a batch ---------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: int = 0) -> None:
        """Take in one batch of landing rows."""
        with settings(self.spark, SMALL_BROADCASTS):
            self._merge(batch, batch_id)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        decoded = self._work("decoded", ld.decode(batch))
        self._append("rejects", decoded.filter("not ok").select(
            "kind", "match_id", "round_number", "fetched_at", "status", "body", "reason", "code"), batch_id)
        docs = [ld.DOC[k] for k in ld.KINDS if k != "round"]
        responses = self._append("responses", decoded.filter("ok and kind != 'round' and match_id is not null").select(
            "match_id", "kind", "fetched_at", F.md5("body").alias("body"), *docs, bucket("match_id").alias("bucket")), batch_id)
        listed = ig.accepted_events(ig.round_events(decoded.filter("ok and kind = 'round'")))
        listed = listed.withColumn("match_id", F.col("e.id")).withColumn("bucket", bucket("match_id"))
        listed = self._append("listings", listed, batch_id)
        self._append("competitions", ig.competition_mentions(listed, self.default), batch_id)
        self._append("team_mentions", ig.team_mentions(listed), batch_id)
        self._append("player_mentions", self._player_mentions(responses).withColumn("bucket", bucket("player_id")), batch_id)

        newest = self._log("responses").groupBy("match_id", "kind").agg(
            F.max(F.struct("fetched_at", "body")).alias("w")).select("match_id", "kind", "w.*")
        newest = self._work("newest", newest)
        answered = responses.select(*WINNER).join(newest, WINNER, "left_semi").select("match_id").distinct()
        latest_listing = self._log("listings").groupBy("match_id").agg(F.max(F.struct("fetched_at", "pos")).alias("l"))
        relisted = listed.join(latest_listing, "match_id").filter(F.struct("fetched_at", "pos") == F.col("l")).select("match_id")

        catalogs, refused_catalogs = self._catalogs()
        players, refused_players, affected = self._players(answered, newest)
        waiting = self._waiting(catalogs, players, affected)
        touched = self._work("touched", answered.union(relisted).union(waiting).distinct())
        self._publish(touched, catalogs, players, affected, newest)
        self._replace("_quarantine/players", refused_players.withColumn("bucket", bucket("player_id")), "bucket", None, affected)
        self._overwrite("_quarantine/catalogs", refused_catalogs.withColumn("bucket", F.lit(0)), "bucket", [0])

    @staticmethod
    def _player_mentions(responses: DataFrame) -> DataFrame:
        of_kind = {k: responses.filter(F.col("kind") == k) for k in ("lineups", "incidents", "shotmap")}
        lineups = ig.lineup_mentions(ig.lineup_entries(of_kind["lineups"])).withColumn("place", F.lit("lineup"))
        events = ig.event_mentions(of_kind["incidents"], of_kind["shotmap"]).withColumn("place", F.lit("event"))
        return lineups.unionByName(events)

    def _catalogs(self) -> tuple[dict[str, DataFrame], DataFrame]:
        """Tournaments, seasons and teams with what landed and passed, and what was refused.

        These tables are small: there are few competitions and clubs, however many matches.
        """
        competitions = ig.first_competitions(self._log("competitions"), self.default)
        tournaments = competitions.groupBy("tournament_id").agg(
            F.first("tournament_name").alias("name"), F.first("country_name").alias("country_name"))
        landed = {"tournaments": tournaments, "seasons": competitions.withColumn("name", F.col("season_name"))}
        tables, refused = {}, []
        for name, rows in landed.items():
            rows = self._work(name, checked(conform(rows, name), name, tables))
            refused.append(refusals(name, rows))
            tables[name] = self._work(name, st.upsert_keep_first(self.start.table(name), good(rows), list(KEYS[name])))
        # Names must differ among all teams, so landed ones are judged beside the stored ones.
        teams = conform(ig.last_seen(self._log("team_mentions"), "team_id"), "teams")
        merged = checked(st.upsert_keep_last(self.start.teams, [teams], ["team_id"]), "teams", {})
        rows = self._work("teams", merged.join(teams.select("team_id"), "team_id", "left_semi"))
        refused.append(refusals("teams", rows))
        tables["teams"] = self._work("teams", st.upsert_keep_last(self.start.teams, [good(rows)], ["team_id"]))
        return tables, reduce(DataFrame.union, refused)

    def _players(self, answered: DataFrame, newest: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """New rows of all players that the answered matches name or no longer name, refused rows, and those players."""
        mentions = self._log("player_mentions")
        affected = self._work("affected", mentions.join(answered, "match_id", "left_semi").select("player_id").distinct())
        live = self._work("mentions", mentions.join(affected, "player_id", "left_semi").join(newest, WINNER, "left_semi"))
        latest = {p: ig.last_seen(live.filter(F.col("place") == p).drop("place"), "player_id") for p in ("lineup", "event")}
        # Events often name players by id alone; only a named one can be stored.
        judged = [checked(conform(rows, "players"), "players", {}) for rows in (latest["lineup"], latest["event"].filter("name is not null"))]
        stored = self.start.players.join(affected, "player_id", "left_semi")
        players = self._work("players", st.upsert_keep_last(stored, [good(r) for r in judged], ["player_id"], PLAYER_KEEP_NON_NULL))
        return players, refusals("players", judged[0].union(judged[1]), "player_id"), affected

    def _waiting(self, catalogs: dict[str, DataFrame], players: DataFrame, affected: DataFrame) -> DataFrame:
        """Matches that refer to a player, team or season that has just come or gone."""
        current = self.current

        def changed(name: str, key: str, new: DataFrame, old: DataFrame) -> DataFrame:
            new, old = new.select(key), old.select(key)
            return self._work(f"changed-{name}", new.exceptAll(old).union(old.exceptAll(new)).distinct())

        moved = changed("players", "player_id", players, current.players.join(affected, "player_id", "left_semi"))
        waiting = self._log("player_mentions").join(moved, "player_id", "left_semi").select("match_id")
        e = F.col("e")
        known = self._log("listings").select("match_id", e["season"]["id"].alias("season_id"), e["homeTeam"]["id"].alias("home_team_id"),
                                             e["awayTeam"]["id"].alias("away_team_id"))
        known = known.union(current.matches.select(*known.columns))
        for name, key, columns in (("seasons", "season_id", ["season_id"]), ("teams", "team_id", ["home_team_id", "away_team_id"])):
            moved = changed(name, key, catalogs[name], current.table(name))
            for column in columns:
                waiting = waiting.union(known.join(moved.withColumnRenamed(key, column), column, "left_semi").select("match_id"))
        # Of these, only matches with a response or a listing are derived from landed rows.
        landed = self._log("responses").select("match_id").union(self._log("listings").select("match_id")).distinct()
        return waiting.distinct().join(landed, "match_id", "left_semi")

    # --- deriving and writing what was touched ---------------------------------------

    def _publish(self, touched: DataFrame, catalogs: dict[str, DataFrame], players: DataFrame, affected: DataFrame,
                 newest: DataFrame) -> None:
        current = self.current
        first = current is self.start
        buckets = [r[0] for r in touched.select(bucket("match_id")).distinct().collect()]

        def landed(log: str) -> DataFrame:
            return self._log(log).filter(F.col("bucket").isin(buckets)).join(touched, "match_id", "left_semi")

        listed = self._work("matches", checked(ig.extract_matches(landed("listings")), "matches", catalogs))
        stored = self.start.matches.join(touched, "match_id", "left_semi")
        matches = self._work("matches", st.upsert_keep_last(stored, [good(listed)], ["match_id"]))
        seasons = matches.select("season_id").union(listed.select("season_id")).union(
            current.matches.join(touched, "match_id", "left_semi").select("season_id")).distinct()
        seasons = [r[0] for r in seasons.collect()]

        parents = {**catalogs, "matches": matches,
                   "players": current.players.join(affected, "player_id", "left_anti").unionByName(players)}
        teams = listed.select("match_id", "home_team_id", "away_team_id", "season_id").unionByName(
            stored.select("match_id", "home_team_id", "away_team_id", "season_id").join(listed.select("match_id"), "match_id", "left_anti"))
        responses = landed("responses").join(newest, WINNER, "left_semi").withColumn("ok", F.lit(True))
        facts, refused, outcomes = self._derive(Landed(self.start, decoded=responses, teams=self._work("match-teams", teams)),
                                                touched, parents)
        outcomes = listed.select("match_id", "season_id").join(outcomes, "match_id")
        season_of = teams.select("match_id", "season_id")
        kept_season = F.col("season_id").isin([s for s in seasons if s is not None]) | F.col("season_id").isNull()
        refused = refused.union(refusals("matches", listed, "match_id")).join(season_of, "match_id", "left")

        def fact_job(name: str, rows: DataFrame) -> Callable[[], None]:
            old = seasonal(current, name)
            old = (old if first else old.filter(kept_season)).join(touched, "match_id", "left_anti")
            new = rows.join(season_of, "match_id", "left").select(*old.columns)
            return lambda: self._overwrite(name, old.unionByName(new), "season_id", seasons)

        together([fact_job(*fact) for fact in facts.items()] + [
            lambda: self._replace("_quarantine/matches", refused, "season_id", seasons, touched),
            lambda: self._replace("_outcomes", outcomes, "season_id", seasons, touched)])

        # What a stopped batch needs to find its work again comes last.
        old = current.players.join(affected, "player_id", "left_anti")
        if not first:
            held = [r[0] for r in affected.select(bucket("player_id")).distinct().collect()]
            old = old.filter(bucket("player_id").isin(held))
        people = old.unionByName(players).withColumn("bucket", bucket("player_id"))
        together([lambda: self._overwrite("players", people, "bucket")] + [
            lambda name=name, rows=rows: self._overwrite(name, rows.withColumn("bucket", F.lit(0)), "bucket")
            for name, rows in catalogs.items()])
        old = (current.matches if first else current.matches.filter(kept_season)).join(touched, "match_id", "left_anti")
        self._overwrite("matches", old.unionByName(matches), "season_id", seasons)

    def _replace(self, name: str, rows: DataFrame, partition: str, values: list | None, touched: DataFrame) -> None:
        """Put ``rows`` in place of those of the touched keys."""
        path = table_path(self.store.folder, name)
        if self._exists(path):
            old = self.spark.read.parquet(path)
            if values is not None:
                old = old.filter(F.col(partition).isin([v for v in values if v is not None]) | F.col(partition).isNull())
            rows = old.join(touched, touched.columns, "left_anti").select(*rows.columns).unionByName(rows)
        self._overwrite(name, rows, partition, values)

    def _exists(self, path: str) -> bool:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)

    def _overwrite(self, name: str, rows: DataFrame, partition: str, values: list | None = None) -> None:
        """Write ``rows`` over the partitions that they or ``values`` name; other partitions keep their files."""
        path = table_path(self.store.folder, name)
        new = not self._exists(path)
        if not new:
            # The rows come in part from the files that they replace.
            rows = self._work("partitions", rows)
        # Rows of a partition meet in few tasks: its files grow with its rows, not with the number of tasks.
        writer = rows.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(partition).parquet(path)
        if new and not self._entries(path, ""):
            # An empty table still needs a file with its columns.
            rows.limit(0).write.mode("overwrite").parquet(path)
        if not new and values:
            # A partition that has lost its last row gets no file from the write above.
            for value in set(values) - {r[0] for r in rows.select(partition).distinct().collect()}:
                folder = f"{path}/{partition}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                if self._exists(folder):
                    rows.drop(partition).limit(0).write.mode("overwrite").parquet(folder)

    def _derive(self, landed: Landed, touched: DataFrame, parents: dict[str, DataFrame]):
        """Rows of the touched matches for every match table, rejected rows, and which phases succeeded."""
        stored = {}
        for name in FACT_TABLES:
            rows = seasonal(self.start, name)
            stored[name] = rows.join(touched, "match_id", "left_semi")

        def of(name: str) -> DataFrame:
            return stored[name].select(*TABLES[name].fieldNames())

        entries, teams = landed.entries(), landed.match_teams()
        team_rows, player_rows, staged, shots = together([
            lambda: self._work("team-rows", checked(landed.team_stats(), "team_match_stats", parents)),
            lambda: self._work("player-rows", checked(ig.extract_player_stats(entries, teams), "player_match_stats", parents)),
            landed.incidents, landed.shots])
        failed = {name: self._failed(rows) for name, rows in (("team_match_stats", team_rows), ("player_match_stats", player_rows))}
        facts = {
            "player_match_stats": st.replace_by_key(
                of("player_match_stats"), good(player_rows).join(failed["player_match_stats"], "match_id", "left_anti"),
                list(KEYS["player_match_stats"])),
            "team_match_stats": st.update_team_aggregates(
                st.replace_by_key(of("team_match_stats"), good(team_rows).join(failed["team_match_stats"], "match_id", "left_anti"),
                                  list(KEYS["team_match_stats"]), FACT_FROZEN),
                ig.lineup_aggregates(entries, teams).join(failed["player_match_stats"], "match_id", "left_anti")),
        }

        base = staged.select(*ig.BASE_COLUMNS).unionByName(shots.select(
            "event_id", "match_id", "source", "position", "minute", F.lit("shot").alias("event_type"), "team_id",
            F.col("shooter_player_id").alias("player_id")))
        base = self._work("event-rows", checked(base, "match_event_base", parents))
        source = st.event_source(F.col("event_type"))
        details = {"goal_events": ig.goal_events(staged), "card_events": ig.card_events(staged),
                   "substitution_events": ig.substitution_events(staged), "var_decision_events": ig.var_events(staged),
                   "missed_penalty_events": ig.missed_penalties(shots), "shot_events": shots}
        with_events = {**parents, "match_event_base": good(base, "event_id")}
        details = dict(zip(details, together([
            lambda name=name, rows=rows: self._work(name, checked(rows, name, with_events)) for name, rows in details.items()])))
        new_base, new_details = st.replace_events(
            of("match_event_base"), {name: of(name) for name in SUBTYPE_TABLES},
            good(base).withColumn("source", source), {name: good(rows) for name, rows in details.items()})
        new_base = self._work("event-base", new_base)
        facts["match_event_base"] = new_base
        for name, rows in new_details.items():
            facts[name] = rows.join(new_base.select("event_id", "match_id"), "event_id")

        rejected = {"team_match_stats": team_rows, "player_match_stats": player_rows, "match_event_base": base, **details}
        refused = reduce(DataFrame.union, [refusals(name, rows, "match_id") for name, rows in rejected.items()])
        events_failed = reduce(DataFrame.union, [self._failed(rows) for rows in [base, *details.values()]]).distinct()
        kinds = landed.decoded.groupBy("match_id").agg(F.collect_set("kind").alias("kinds"))
        outcomes = touched.join(kinds, "match_id", "left")
        for flag, needed, bad in (("statistics_ok", ["statistics"], failed["team_match_stats"]),
                                  ("lineups_ok", ["lineups"], failed["player_match_stats"]),
                                  ("events_ok", ["incidents", "shotmap"], events_failed)):
            outcomes = outcomes.join(bad.withColumn("__bad", F.lit(True)), "match_id", "left")
            present = reduce(Column.__and__, [F.array_contains("kinds", k) for k in needed])
            outcomes = outcomes.withColumn(flag, F.coalesce(present, F.lit(False)) & F.col("__bad").isNull()).drop("__bad")
        return facts, refused, outcomes.drop("kinds")

    @staticmethod
    def _failed(rows: DataFrame) -> DataFrame:
        return rows.filter(F.size("violations") > 0).select("match_id").distinct()
