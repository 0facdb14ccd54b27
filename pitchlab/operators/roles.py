"""Player roles from clustering per-90 profiles.

Per position, players with enough minutes are described by per-90 rates of a
fixed feature set, standardised, and split with k-means (several seeded starts,
the lowest within-cluster cost kept). Clusters are then named from
their centres: the wide defender is the one who crosses most, and so on.
Only cluster centres (k rows) ever reach the driver, to pick the names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence


from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.operators.clusters import cluster_groups, cluster_sweep
from pitchlab.operators.scaling import standardize
from pitchlab.schemas import PLAYER_STAT_COLUMNS

# Features shared by every outfield position.
SHARED_FEATURES = [
    "ground_duel_won_match", "dribble_att", "passes_key", "long_balls_accurate", "long_balls_total",
    "crosses_accurate", "crosses_total", "duels_won", "duels_lost", "aerials_won", "aerials_lost",
    "fouls_suffered",
]
# Position-specific features added to the shared ones.
POSITION_FEATURES: dict[str, list[str]] = {
    "D": SHARED_FEATURES + [
        "ground_duel_lost", "tackles", "interceptions", "clearances", "shots_blocked_by_player",
        "dribbled_past", "fouls_committed",
    ],
    "M": SHARED_FEATURES + [
        "touches", "passes_accurate", "passes_total", "tackles", "interceptions", "clearances",
        "fouls_committed", "shots_total", "shots_on_target", "shots_off_target", "expected_goals",
        "expected_assists", "big_chances_created", "big_chances_missed", "possession_lost", "dispossessed",
        "errors_leading_to_goal", "goals", "assists",
    ],
    "F": SHARED_FEATURES + [
        "touches", "goals", "assists", "passes_accurate", "passes_total", "shots_total", "shots_on_target",
        "shots_off_target", "shots_blocked_by_opponent", "possession_lost", "dribbled_past",
        "expected_goals", "expected_assists", "big_chances_missed", "errors_leading_to_shot",
        "big_chances_created", "errors_leading_to_goal", "ground_duel_lost",
    ],
}
POSITION_FEATURES["G"] = list(SHARED_FEATURES)
CLUSTER_COUNTS = {"D": 2, "M": 4, "F": 2}

DERIVED = ["ground_duel_won_match", "ground_duel_lost", "dribble_att"]
TOTAL_METRICS = DERIVED + [n for n, _ in PLAYER_STAT_COLUMNS if n != "minutes_played"]


def player_totals(
    stats: DataFrame,
    position: str,
    metrics: Sequence[str] = TOTAL_METRICS,
    min_minutes_exclusive: int = 15,
    min_total_minutes: int = 450,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per player: total minutes, NULL-as-0 sums and per-90 rates, one column each.

    Players are summed apart for each value of the columns ``by``, which come first.
    Columns: ``player_id``, ``position``, ``minutes``, ``<m>__total`` and ``<m>``
    (the per-90 rate) for every metric.
    """
    sums = player_sums(stats.filter(F.col("played_position") == position), metrics, min_minutes_exclusive, by)
    return totals_of(sums, position, metrics, min_total_minutes, by)


def player_sums(stats: DataFrame, metrics: Sequence[str] = TOTAL_METRICS, min_minutes_exclusive: int = 15, by: Sequence[str] = ()) -> DataFrame:
    """Minutes and NULL-as-0 sums of every player in each position, in one pass over the appearances."""
    cohort = stats.filter(F.col("minutes_played") > min_minutes_exclusive).withColumns({
        "ground_duel_won_match": F.col("duels_won") - F.col("aerials_won"),
        "ground_duel_lost": F.col("duels_lost") - F.col("aerials_lost"),
        "dribble_att": F.col("ground_duels_total"),
    })
    return cohort.groupBy(*by, "played_position", "player_id").agg(
        F.sum("minutes_played").cast("bigint").alias("minutes"),
        *[F.coalesce(F.sum(F.col(m).cast("double")), F.lit(0.0)).alias(f"{m}__total") for m in metrics],
    )


def totals_of(
    sums: DataFrame, position: str, metrics: Sequence[str] = TOTAL_METRICS, min_total_minutes: int = 450, by: Sequence[str] = (),
) -> DataFrame:
    """The totals and per-90 rates of one position from :func:`player_sums`."""
    kept = sums.filter((F.col("played_position") == position) & (F.col("minutes") >= min_total_minutes))
    return kept.select(
        *by, "player_id", F.lit(position).alias("position"), "minutes",
        *[F.col(f"{m}__total") for m in metrics],
        *[(F.col(f"{m}__total") / F.col("minutes") * 90.0).alias(m) for m in metrics],
    )


def totals_long(wide: DataFrame, metrics: Sequence[str] = TOTAL_METRICS) -> DataFrame:
    stacked = F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}__total").alias("total"), F.col(m).alias("per_90"))
        for m in metrics
    ]))
    return wide.select("player_id", "position", "minutes", stacked)


def assemble(df: DataFrame, features: Sequence[str], standardise: bool = True) -> DataFrame:
    """Add a ``features`` vector column of the (standardised) feature columns."""
    scaled = standardize(df, features, suffix="__z") if standardise else df.withColumns(
        {f"{c}__z": F.col(c) for c in features}
    )
    vec = VectorAssembler(inputCols=[f"{c}__z" for c in features], outputCol="features")
    return vec.transform(scaled).drop(*[f"{c}__z" for c in features])


def cluster(vectors: DataFrame, k: int, seed: int = 2025, starts: int = 10, keys: Sequence[str] = ("player_id",)) -> DataFrame:
    """Cluster label per row of an assembled table; with fewer distinct points than ``k``, one label for each."""
    rows = vectors.select(*keys, F.lit(k).alias("k"), vector_to_array("features").alias("x"), F.lit("all").alias("__group"))
    return cluster_groups(rows, ["__group"], keys, seed, starts, fewer=True).select(*keys, "cluster")


def kmeans_sweep(vectors: DataFrame, ks: Sequence[int] = range(2, 10), seed: int = 2025) -> DataFrame:
    """Within-cluster cost and silhouette for each k up to the number of distinct points.

    The silhouette is on squared Euclidean distance. All k are fitted in shared passes.
    """
    rows = cluster_sweep(vectors.select(vector_to_array("features").alias("x")), [int(k) for k in ks], seed)
    return vectors.sparkSession.createDataFrame(rows, "k int, inertia double, silhouette_sq_euclidean double")


def centroids(assigned: DataFrame, features_wide: DataFrame, features: Sequence[str], position: str) -> DataFrame:
    """Cluster centres in original per-90 units, long form, with cluster sizes."""
    joined = assigned.join(features_wide.select("player_id", *features), "player_id")
    agg = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(f).alias(f) for f in features]
    )
    stacked = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("centre")) for f in features]))
    return agg.select(F.lit(position).alias("position"), "cluster", "size", stacked).select(
        "position", "cluster", "feature", "size", "centre"
    )


def _argmax(centres: Mapping[int, Mapping[str, float]], pool: list[int], score) -> int:
    return max(sorted(pool), key=lambda c: (score(centres[c]), -c))


def name_clusters(position: str, centres: Mapping[int, Mapping[str, float]]) -> dict[int, str]:
    """Role name per cluster id from the cluster centres (a rule over k small rows)."""
    pool = sorted(centres)
    names: dict[int, str] = {}
    if not pool:
        return names
    if position in ("D", "F"):
        wide_name, other = ("LB", "CB") if position == "D" else ("EX", "DC")
        wide = _argmax(centres, pool, lambda c: c["crosses_accurate"])
        for c in pool:
            names[c] = wide_name if c == wide else other
        return names
    if position == "M":
        rules = [
            ("MW", lambda c: c["crosses_accurate"]),
            ("MCO", lambda c: c["expected_goals"] + c["expected_assists"]),
            ("MCD", lambda c: c["tackles"] + c["interceptions"]),
        ]
        for role, score in rules:
            if not pool:
                break
            pick = _argmax(centres, pool, score)
            names[pick] = role
            pool.remove(pick)
        for c in pool:
            names[c] = "MC"
        return names
    raise ValueError(f"no naming rule for position {position!r}")


def apply_names(assigned: DataFrame, names: Mapping[int, str], position: str) -> DataFrame:
    mapping = F.create_map(*[x for c, r in sorted(names.items()) for x in (F.lit(c), F.lit(r))])
    return assigned.select(
        "player_id", F.lit(position).alias("position"), "cluster", F.try_element_at(mapping, F.col("cluster")).alias("role")
    )


def keeper_roles(stats: DataFrame, min_minutes_exclusive: int = 15) -> DataFrame:
    """Role G for every player with a keeper appearance of more than the given minutes."""
    return (
        stats.filter((F.col("played_position") == "G") & (F.col("minutes_played") > min_minutes_exclusive))
        .select("player_id", F.lit("G").alias("role"))
        .distinct()
    )


def collect_roles(roles: DataFrame, players: DataFrame) -> DataFrame:
    """Every player with the ascending set of their roles; NULL when none."""
    sets = roles.groupBy("player_id").agg(F.array_sort(F.collect_set("role")).alias("roles"))
    return players.select("player_id", "name").join(sets, "player_id", "left")


def validate_roles(assigned: DataFrame, players: DataFrame, watch: DataFrame) -> DataFrame:
    """Role of watched players (by exact name) and whether it is the expected one.

    A player clustered in several positions shows the expected role when it is
    among theirs, else their first role in order.
    """
    named = players.select("player_id", "name").join(watch.select("name", "expected_role"), "name")
    held = assigned.groupBy("player_id").agg(F.array_sort(F.collect_set("role")).alias("__roles"))
    out = named.join(held, "player_id", "left")
    role = F.when(F.array_contains(F.col("__roles"), F.col("expected_role")), F.col("expected_role")).otherwise(
        F.col("__roles")[0]
    )
    return out.withColumn("role", role).select(
        "name", "player_id", "expected_role", "role",
        F.coalesce(F.col("role") == F.col("expected_role"), F.lit(False)).alias("agrees"),
    )
