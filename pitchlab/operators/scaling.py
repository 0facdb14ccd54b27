"""Column scaling against whole-table or per-group statistics.

Whole-table bounds are one aggregate row; it is fetched once (a fixed number
of scalars, whatever the table size) and applied as literals, so the scaled
table is never funnelled through a single task. Per-group bounds are one row
per group, joined back; Spark broadcasts them if they turn out small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bounds_join(df: DataFrame, by: Sequence[str], aggs: list[Column]) -> DataFrame:
    """Attach per-group aggregates (``aggs`` must be aliased) to every row."""
    stats = df.groupBy(*by).agg(*aggs)
    return df.join(stats, list(by), "left")


def _scalar_row(df: DataFrame, aggs: list[Column]) -> dict:
    return df.agg(*aggs).first().asDict()


def with_bounds(df: DataFrame, aggs: dict[str, Column], by: Sequence[str] = ()) -> tuple[DataFrame, dict[str, Column]]:
    """Make the aggregates ``aggs`` available as columns of ``df``.

    Returns the frame and a name -> column mapping. With no grouping the
    aggregates are literals; with grouping they are joined columns.
    """
    named = [expr.alias(name) for name, expr in aggs.items()]
    if not by:
        row = _scalar_row(df, named)
        return df, {name: F.lit(row[name]) for name in aggs}
    joined = _bounds_join(df, by, named)
    return joined, {name: F.col(name) for name in aggs}


def _norm(x: Column, lo: Column, hi: Column) -> Column:
    # A constant column (hi == lo) gives 0, a NULL value stays NULL.
    span = hi - lo
    return F.when(x.isNull(), F.lit(None)).when(span == 0, F.lit(0.0)).otherwise(
        (x - lo).cast("double") / span
    )


def minmax_normalize(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    suffix: str = "_norm",
) -> DataFrame:
    """Add ``<c><suffix>`` = (c - min) / (max - min) for each column; 0 when constant."""
    aggs = {}
    for c in cols:
        aggs[f"__min_{c}"] = F.min(c)
        aggs[f"__max_{c}"] = F.max(c)
    out, b = with_bounds(df, aggs, by)
    out = out.withColumns(
        {f"{c}{suffix}": _norm(F.col(c), b[f"__min_{c}"], b[f"__max_{c}"]) for c in cols}
    )
    return out.drop(*[k for k in aggs if k in out.columns])


def clip(c: Column, low: float, high: float) -> Column:
    """Clip to [low, high]; a NULL stays NULL (``least``/``greatest`` would skip it)."""
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def clip_rescale(
    df: DataFrame,
    col: str,
    low: float,
    high: float,
    out: str | None = None,
    by: Sequence[str] = (),
    scale: tuple[float, float] = (30.0, 100.0),
) -> DataFrame:
    """Clip ``col`` to [low, high], then map the observed min..max onto ``scale``.

    The result is NULL when all clipped values of a group are equal.
    """
    out = out or col
    lo_s, hi_s = scale
    clipped = "__clipped"
    df = df.withColumn(clipped, clip(F.col(col).cast("double"), low, high))
    df, b = with_bounds(df, {"__cmin": F.min(clipped), "__cmax": F.max(clipped)}, by)
    scaled = F.lit(lo_s) + (F.col(clipped) - b["__cmin"]) * F.lit(hi_s - lo_s) / F.nullif(
        b["__cmax"] - b["__cmin"], F.lit(0.0)
    )
    df = df.withColumn(out, clip(scaled, lo_s, hi_s))
    return df.drop(*[c for c in ("__cmin", "__cmax", clipped) if c in df.columns])


def standardize(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = "") -> DataFrame:
    """z-score with the population deviation; a constant column gives 0."""
    aggs = {}
    for c in cols:
        aggs[f"__mu_{c}"] = F.avg(c)
        aggs[f"__sd_{c}"] = F.stddev_pop(c)
    out, b = with_bounds(df, aggs, by)
    exprs = {}
    for c in cols:
        mu, sd = b[f"__mu_{c}"], b[f"__sd_{c}"]
        exprs[f"{c}{suffix}"] = (
            F.when(F.col(c).isNull(), F.lit(None))
            .when(sd == 0, F.lit(0.0))
            .otherwise((F.col(c) - mu) / sd)
        )
    out = out.withColumns(exprs)
    return out.drop(*[k for k in aggs if k in out.columns])


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    n: int = 5,
    seed: int = 2024,
    flag: str = "sampled",
) -> DataFrame:
    """Flag the rows of exactly ``min(n, distinct row keys)`` row keys per group, chosen by a seeded hash.

    The order is ``md5(seed | row key)``, so the choice does not depend on row
    order or partitioning and repeats across runs. The picks come from a
    ``row_number() <= n`` filter, which Spark cuts to ``n`` rows per group in
    each partition before the shuffle, so a group holding most of the rows
    never reaches one task whole; the flags are joined back on the row key.
    """
    ids = list(dict.fromkeys([*keys, *row_key]))
    order = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in row_key]))
    w = Window.partitionBy(*keys).orderBy(F.col("__order"), *row_key)
    picked = (
        df.select(*ids).distinct()
        .withColumn("__order", order)
        .withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") <= n)
        .select(*ids, F.lit(True).alias("__picked"))
    )
    out = df.join(picked, ids, "left").withColumn(flag, F.coalesce(F.col("__picked"), F.lit(False)))
    return out.select(*df.columns, flag)
