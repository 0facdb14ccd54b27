"""Role jobs: per-90 totals, clustering per position, role names and role lists.

Per-90 feature tables, clusterings and the role table are written once per
session and store folder and reused by every job that needs them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import roles as rl
from pitchlab.operators.clusters import cluster_groups
from pitchlab.operators.scaling import sample_per_group, standardize
from pitchlab.plans import features as fplans
from pitchlab.session import output_path, reuse_written, write_and_reload
from pitchlab.sources.store import Store, conform, table_path

POSITION_NAMES = {"D": "defenders", "M": "midfielders", "F": "forwards"}


def per90_table(store: Store, position: str) -> DataFrame:
    """Totals and per-90 rates of a position; the appearances are summed once for all positions."""
    sums = reuse_written(store.spark, (store.folder,), "player_sums", lambda: rl.player_sums(store.player_match_stats))
    return rl.totals_of(sums, position)


def scaled_points(rows: DataFrame, position: str, features: Sequence[str], k: int, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Rows of one position as points to cluster: features standardised within ``by``."""
    scaled = standardize(rows, features, by, "__z")
    return scaled.select(
        *by, F.lit(position).alias("position"), *keys, F.lit(k).alias("k"), F.array(*[f"{f}__z" for f in features]).alias("x"))


def clustering(store: Store, position: str, seed: int = 2025, starts: int = 10) -> DataFrame:
    """(player_id, cluster) of one position; all positions are fitted together, once per session."""

    def build() -> DataFrame:
        points = [scaled_points(per90_table(store, p), p, rl.POSITION_FEATURES[p], k, ["player_id"])
                  for p, k in rl.CLUSTER_COUNTS.items()]
        return cluster_groups(reduce(DataFrame.union, points), ["position"], ["player_id"], seed, starts, fewer=True)

    found = reuse_written(store.spark, (store.folder, seed, starts), "clusters", build)
    return found.filter(F.col("position") == position).select("player_id", "cluster")


def player_totals_per90(spark: SparkSession, folder: str, position: str = "D") -> DataFrame:
    """Per player of a position: minutes, summed statistics and per-90 rates (450+ minutes)."""
    return rl.totals_long(per90_table(Store(spark, folder), position))


def cluster_defenders(spark: SparkSession, folder: str, seed: int = 2025) -> DataFrame:
    """Two clusters of defenders on 19 standardised per-90 features."""
    return clustering(Store(spark, folder), "D", seed)


def cluster_midfielders(spark: SparkSession, folder: str, seed: int = 2025) -> DataFrame:
    """Four clusters of midfielders on 31 standardised per-90 features."""
    return clustering(Store(spark, folder), "M", seed)


def cluster_forwards(spark: SparkSession, folder: str, seed: int = 2025) -> DataFrame:
    """Two clusters of forwards on 30 standardised per-90 features."""
    return clustering(Store(spark, folder), "F", seed)


def centroid_table(store: Store, position: str) -> DataFrame:
    feats = rl.POSITION_FEATURES[position]
    return rl.centroids(clustering(store, position), per90_table(store, position), feats, position)


def cluster_centroids(spark: SparkSession, folder: str, positions: Iterable[str] = ("D", "M", "F")) -> DataFrame:
    """Cluster centres in per-90 units for each position's clustering."""
    store = Store(spark, folder)
    parts = [centroid_table(store, p) for p in positions]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def role_assignments(store: Store) -> DataFrame:
    """(player_id, position, cluster, role) for every clustered player."""

    def build() -> DataFrame:
        parts = []
        for position in ("D", "M", "F"):
            # k centres of a few dozen features: the only rows brought to the driver.
            rows = centroid_table(store, position).collect()
            centres: dict[int, dict[str, float]] = {}
            for r in rows:
                centres.setdefault(r.cluster, {})[r.feature] = r.centre
            names = rl.name_clusters(position, centres)
            parts.append(rl.apply_names(clustering(store, position), names, position))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    return reuse_written(store.spark, (store.folder,), "role_assignments", build)


def infer_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every clustered player, named from the cluster centres."""
    return role_assignments(Store(spark, folder))


def _season_names(profiles: DataFrame) -> DataFrame:
    """Role of every season's clusters of one position by the rule for their centres, a few rows per season."""
    position = profiles.first()
    if position is None:
        return profiles.select("season_id", "position", "cluster", F.lit(None).cast("string").alias("role"))
    features = rl.POSITION_FEATURES[position.position]
    centres: dict[int, dict[int, dict[str, float]]] = {}
    for r in profiles.groupBy("season_id", "cluster").agg(*[F.avg(f).alias(f) for f in features]).collect():
        centres.setdefault(r.season_id, {})[r.cluster] = r.asDict()
    rows = [(season, position.position, cluster, role) for season, found in centres.items()
            for cluster, role in rl.name_clusters(position.position, found).items()]
    return profiles.sparkSession.createDataFrame(rows, "season_id long, position string, cluster int, role string")


def player_roles_by_season(
    spark: SparkSession, folder: str, seed: int = 2025, starts: int = 10,
    names: Mapping[tuple[int, str, int], str] | None = None,
) -> DataFrame:
    """Role of every outfield player in each season, to follow players who change roles.

    Every season and position is standardised and clustered alone. ``names`` maps
    (season_id, position, cluster) to a role and replaces the naming rule. A season with
    fewer different players than clusters leaves cluster and role NULL.
    """
    stats = conform(spark.read.parquet(table_path(folder, "league_player_match_stats")), "player_match_stats")
    matches = spark.read.parquet(table_path(folder, "league_matches")).select("match_id", F.col("season_id").cast("long"))
    stats = stats.join(matches, "match_id")
    profiles, points = {}, []
    for position, features in [(p, rl.POSITION_FEATURES[p]) for p in rl.CLUSTER_COUNTS]:
        totals = rl.player_totals(stats, position, features, by=["season_id"])
        profiles[position] = write_and_reload(totals, spark, "season-profiles")
        points.append(scaled_points(
            profiles[position], position, features, rl.CLUSTER_COUNTS[position], ["player_id"], ["season_id"]))
    found = cluster_groups(reduce(DataFrame.union, points), ["season_id", "position"], ["player_id"], seed, starts)
    found = write_and_reload(found, spark, "season-clusters")
    key = ["season_id", "position", "player_id"]
    if names is None:
        clustered = found.filter("cluster IS NOT NULL")
        roles = reduce(DataFrame.union, [_season_names(p.join(clustered, key)) for p in profiles.values()])
    else:
        roles = spark.createDataFrame([(*k, role) for k, role in names.items()], "season_id long, position string, cluster int, role string")
    minutes = reduce(DataFrame.union, [p.select(*key, "minutes") for p in profiles.values()])
    return minutes.join(found, key).join(roles, ["season_id", "position", "cluster"], "left").select(
        "season_id", "player_id", "position", "minutes", "cluster", "role")


def role_table(store: Store) -> DataFrame:
    """Every player with the sorted roles earned by clustering or keeping goal; written out."""

    def build() -> DataFrame:
        earned = role_assignments(store).select("player_id", "role").unionByName(
            rl.keeper_roles(store.player_match_stats)
        )
        return rl.collect_roles(earned, store.players)

    return reuse_written(store.spark, (store.folder,), "player_roles", build)


def player_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every player with the ascending set of their roles (NULL when none)."""
    return role_table(Store(spark, folder))


def export_player_roles(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write players and their comma-joined roles as a CSV folder with a header; returns the rows written."""
    roles = role_table(Store(spark, folder))
    out = roles.select("player_id", "name", F.coalesce(F.array_join("roles", ","), F.lit("")).alias("roles"))
    path = path or output_path(spark, "player_roles_csv")
    out.write.mode("overwrite").options(
        header="true", encoding="UTF-8", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
        quoteAll="true", emptyValue='""', nullValue="",
    ).csv(path)
    return out


def _default_watch(store: Store) -> DataFrame:
    """The most-played player of each outfield position, expected in that position's main role."""
    stats = store.player_match_stats.filter(F.col("played_position").isin("D", "M", "F"))
    minutes = stats.groupBy("player_id", "played_position").agg(F.sum("minutes_played").alias("m"))
    top = minutes.groupBy("played_position").agg(
        F.max_by("player_id", F.struct(F.col("m"), -F.col("player_id"))).alias("player_id")
    )
    expected = F.create_map(F.lit("D"), F.lit("CB"), F.lit("M"), F.lit("MC"), F.lit("F"), F.lit("DC"))
    return top.join(store.players.select("player_id", "name"), "player_id").select(
        "name", F.try_element_at(expected, F.col("played_position")).alias("expected_role")
    )


def validate_roles(spark: SparkSession, folder: str, watch: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Cluster role of watched players (name, expected role) and whether it agrees."""
    store = Store(spark, folder)
    if watch is None:
        watch_df = _default_watch(store)
    else:
        watch_df = spark.createDataFrame(list(watch), "name string, expected_role string")
    return rl.validate_roles(role_assignments(store), store.players, watch_df)


def team_vectors(store: Store) -> DataFrame:
    # Read twice: for the deviations and for the scaled rows.
    wide = write_and_reload(fplans.team_means_wide(store), store.spark, "team-means")
    return rl.assemble(wide, fplans.TEAM_PROFILE_METRICS)


def cluster_context_profiles(spark: SparkSession, folder: str, seed: int = 2025) -> DataFrame:
    """Two clusters of defender-team rows on their standardised 64 means."""
    store = Store(spark, folder)
    return reuse_written(
        spark, (store.folder, seed), "context_clusters",
        lambda: rl.cluster(team_vectors(store), 2, seed, 1, keys=("player_id", "team_id")),
    )


def kmeans_sweep(spark: SparkSession, folder: str, ks: Sequence[int] = range(2, 10), seed: int = 2025) -> DataFrame:
    """Within-cluster cost and silhouette for k = 2..9 on defender-team profiles."""
    store = Store(spark, folder)
    vectors = reuse_written(spark, (store.folder,), "team_vectors", lambda: team_vectors(store))
    return rl.kmeans_sweep(vectors, ks, seed)


def seed_labels(
    spark: SparkSession,
    folder: str,
    centre_backs: Sequence[int] | None = None,
    full_backs: Sequence[int] | None = None,
    n: int = 5,
    seed: int = 2024,
) -> DataFrame:
    """Defender appearances labelled 0 (sampled centre-back), 1 (sampled full-back) or -1.

    Without explicit lists, the clustered centre-backs and full-backs are the
    known players.
    """
    store = Store(spark, folder)
    cohort = fplans.ratio_rows(
        store,
        store.player_match_stats.filter((F.col("played_position") == "D") & (F.col("minutes_played") > 15)),
        [], 0.0,
    ).select("match_id", "player_id")
    # Sampled and labelled from the same two columns, so that the joins behind them run once.
    cohort = write_and_reload(cohort, spark, "defender-cohort")
    if centre_backs is None or full_backs is None:
        known = role_assignments(store).filter(F.col("position") == "D").select(
            "player_id", F.when(F.col("role") == "CB", 0).when(F.col("role") == "LB", 1).alias("seed_label")
        ).filter(F.col("seed_label").isNotNull())
    else:
        known = spark.createDataFrame(
            [(int(p), 0) for p in centre_backs] + [(int(p), 1) for p in full_backs], "player_id long, seed_label int"
        )
    listed = cohort.join(known, "player_id")
    chosen = sample_per_group(listed, ["player_id"], ["match_id", "player_id"], n=n, seed=seed)
    picked = chosen.filter("sampled").select("match_id", "player_id", "seed_label")
    return cohort.join(picked, ["match_id", "player_id"], "left").select(
        "match_id", "player_id", F.coalesce(F.col("seed_label"), F.lit(-1)).cast("int").alias("label")
    )


# --- reference SQL -------------------------------------------------------------

PLAYER_TOTALS_PER90_SQL = f"""
WITH c AS (
  SELECT *, duels_won - aerials_won AS ground_duel_won_match, duels_lost - aerials_lost AS ground_duel_lost,
         ground_duels_total AS dribble_att
  FROM player_match_stats WHERE played_position = 'D' AND minutes_played > 15
), t AS (
  SELECT player_id, sum(minutes_played)::BIGINT AS minutes,
         {", ".join(f"coalesce(sum({m}::DOUBLE), 0) AS {m}" for m in rl.TOTAL_METRICS)}
  FROM c GROUP BY player_id HAVING sum(minutes_played) >= 450
)
{" UNION ALL ".join(f"SELECT player_id, 'D' AS position, minutes, '{m}' AS metric, {m} AS total, {m} / minutes * 90.0 AS per_90 FROM t" for m in rl.TOTAL_METRICS)}
"""
