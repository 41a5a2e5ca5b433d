"""Cumulative sums over canopy-density thresholds in a single pass.

A raw row counts toward every threshold its density passes, so per-threshold
totals overlap and must never be added across thresholds.  Instead of one
filtered aggregation per threshold, every function here aggregates once per
key group into a *wide* row: the group's largest density plus one conditional
sum per (measure, threshold).  The wide row is then unpivoted, keeping only the
thresholds the group's largest density passes.  That is one scan and one
shuffle for any number of thresholds, with map-side partial aggregation, so a
hot key sends at most one partial row per map task.

Loss counts a row strictly above a threshold; extent and biomass count it at or
above (``inclusive``).  A NULL density passes nothing, and a group with no
passing row yields no row rather than a zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Canopy-density cut-offs, in percent, of the cumulative tables.
DEFAULT_THRESHOLDS = (10, 15, 20, 25, 30, 50, 75)

MAX_DENSITY = "_max_density"
# With more thresholds than this, classes are summed instead of one column per threshold.
WIDE_THRESHOLDS = 16


def normalize_thresholds(thresholds: Iterable[int]) -> tuple[int, ...]:
    """Sorted distinct thresholds: a repeated value counts once."""
    ts = tuple(sorted({int(t) for t in thresholds}))
    if not ts:
        raise ValueError("at least one threshold is required")
    return ts


def passes(density: Column, t: int, inclusive: bool) -> Column:
    """Whether a density passes threshold ``t`` (NULL passes nothing)."""
    return density >= F.lit(t) if inclusive else density > F.lit(t)


def wide_column(measure: str, t: int) -> str:
    """Name of the wide column holding ``measure`` at threshold ``t``."""
    return f"{measure}__t{t}"


def wide_threshold_sums(df: DataFrame, keys: Sequence[str | Column], density: str,
                        measures: Mapping[str, str], thresholds: Iterable[int],
                        inclusive: bool) -> DataFrame:
    """One row per key group: ``_max_density`` and ``<measure>__t<t>`` sums.

    ``measures`` maps output names to source columns.  A sum is NULL when no
    passing row has a non-NULL value.  Rows below the lowest threshold (and
    NULL densities) are filtered before the aggregation; the filter reaches
    the Parquet scan.
    """
    ts = normalize_thresholds(thresholds)
    d = F.col(density)
    aggs = [F.max(d).alias(MAX_DENSITY)]
    for out, src in measures.items():
        value = F.col(src).cast("double")
        for t in ts:
            aggs.append(F.sum(F.when(passes(d, t, inclusive), value)).alias(wide_column(out, t)))
    return df.where(passes(d, ts[0], inclusive)).groupBy(*keys).agg(*aggs)


def unpivot_thresholds(wide: DataFrame, key_columns: Sequence[Column],
                       thresholds: Iterable[int],
                       exists: Callable[[int], Column],
                       values: Callable[[int], Sequence[Column]],
                       density_out: str = "tcd") -> DataFrame:
    """Turn wide rows back into one row per key and threshold.

    ``exists(t)`` decides whether a row is emitted for threshold ``t``;
    ``values(t)`` gives that row's value columns (already aliased).
    """
    ts = normalize_thresholds(thresholds)
    rows = [
        F.when(exists(t), F.struct(F.lit(t).cast("int").alias(density_out), *values(t)))
        for t in ts
    ]
    exploded = wide.select(*key_columns, F.explode(F.array(*rows)).alias("_row"))
    names = [wide.select(c).columns[0] for c in key_columns]
    return exploded.where(F.col("_row").isNotNull()).select(*names, "_row.*")


def class_threshold_sums(df: DataFrame, keys: Sequence[str], density: str, measures: Mapping[str, str],
                         thresholds: Iterable[int], inclusive: bool, density_out: str = "tcd") -> DataFrame:
    """Cumulative sums for any number of thresholds, added up from the densest class down.

    Rows are summed per key group and class between two thresholds.  A threshold's total is that of
    all classes above it, so it stays the same from one class that has rows down to the next.
    """
    ts = normalize_thresholds(thresholds)
    # The number of thresholds a row passes is the number of its class.
    bounds = F.array(*[F.lit(t) for t in ts])
    passed = F.size(F.filter(bounds, lambda t: F.col(density) >= t if inclusive else F.col(density) > t))
    classes = (df.where(passes(F.col(density), ts[0], inclusive)).groupBy(*keys, passed.alias("_class"))
               .agg(*[F.sum(F.col(src).cast("double")).alias(out) for out, src in measures.items()]))
    downwards = Window.partitionBy(*keys).orderBy(F.desc("_class"))
    so_far = downwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_class = F.coalesce(F.lead("_class").over(downwards), F.lit(0))
    totals = classes.select(*keys, "_class", next_class.alias("_next"), *[F.sum(m).over(so_far).alias(m) for m in measures])
    reached = F.slice(bounds, F.col("_next") + 1, F.col("_class") - F.col("_next"))
    return totals.select(*keys, F.explode(reached).alias(density_out), *measures)


def threshold_sums(df: DataFrame, keys: Sequence[str], density: str,
                   measures: Mapping[str, str], thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                   inclusive: bool = False, key_names: Sequence[str] | None = None,
                   density_out: str = "tcd") -> DataFrame:
    """Long-form cumulative sums: one row per key group and passing threshold."""
    ts = normalize_thresholds(thresholds)
    names = list(key_names or keys)
    if len(ts) > WIDE_THRESHOLDS:
        sums = class_threshold_sums(df, keys, density, measures, ts, inclusive, density_out="_threshold")
        return sums.select(*[F.col(k).alias(n) for k, n in zip(keys, names)],
                           F.col("_threshold").alias(density_out), *measures)
    wide = wide_threshold_sums(df, keys, density, measures, ts, inclusive)
    key_cols = [F.col(k).alias(n) for k, n in zip(keys, names)]
    return unpivot_thresholds(
        wide, key_cols, ts,
        exists=lambda t: passes(F.col(MAX_DENSITY), t, inclusive),
        values=lambda t: [F.col(wide_column(m, t)).alias(m) for m in measures],
        density_out=density_out,
    )


# The three raw tables ----------------------------------------------------

LOSS_KEYS = ("iso", "adm1", "adm2", "year")
LOSS_KEY_NAMES = ("adm0", "adm1", "adm2", "loss_yr")
# Summed emissions are published under the column name ``biomass``.
LOSS_MEASURES = {"area_of_loss": "area_raw", "biomass": "emissions_raw"}
DISTRICT_KEYS = ("adm0", "adm1", "adm2")


def loss_threshold_sums(raw_loss: DataFrame,
                        thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Loss area and emissions strictly above each threshold per district and year."""
    return threshold_sums(raw_loss, LOSS_KEYS, "thresh", LOSS_MEASURES, thresholds,
                          inclusive=False, key_names=LOSS_KEY_NAMES)


def extent_threshold_sums(raw_extent: DataFrame,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Year-2000 extent at or above each threshold per district."""
    return threshold_sums(raw_extent, DISTRICT_KEYS, "tcd", {"extent2000": "extent"},
                          thresholds, inclusive=True)


def biomass_threshold_sums(raw_biomass: DataFrame,
                           thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Year-2000 biomass at or above each threshold per district."""
    return threshold_sums(raw_biomass, DISTRICT_KEYS, "tcd", {"biomass_extent": "biomass"},
                          thresholds, inclusive=True)


def summed_values(raw_loss: DataFrame, raw_extent: DataFrame, raw_biomass: DataFrame,
                  thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The wide summary: cumulative loss per district, year and threshold, with
    the district's cumulative extent and biomass at the same threshold.

    The three tables are each aggregated once into wide rows and joined on the
    district before unpivoting, so the join sees one row per district and year
    instead of one per threshold.  Extent and biomass repeat on every loss year
    of their district; NULL district keys never match.
    """
    ts = normalize_thresholds(thresholds)
    if len(ts) > WIDE_THRESHOLDS:
        district = [*DISTRICT_KEYS, "tcd"]
        return (loss_threshold_sums(raw_loss, ts).join(extent_threshold_sums(raw_extent, ts), district, "left")
                .join(biomass_threshold_sums(raw_biomass, ts), district, "left")
                .select(*LOSS_KEY_NAMES, "tcd", *LOSS_MEASURES, "extent2000", "biomass_extent"))
    loss = wide_threshold_sums(raw_loss, LOSS_KEYS, "thresh", LOSS_MEASURES, ts, False)
    ext = wide_threshold_sums(raw_extent, DISTRICT_KEYS, "tcd", {"extent2000": "extent"},
                              ts, True)
    bio = wide_threshold_sums(raw_biomass, DISTRICT_KEYS, "tcd",
                              {"biomass_extent": "biomass"}, ts, True)
    ext = ext.select(*[F.col(k).alias(f"_e_{k}") for k in DISTRICT_KEYS],
                     *[F.col(wide_column("extent2000", t)) for t in ts])
    bio = bio.select(*[F.col(k).alias(f"_b_{k}") for k in DISTRICT_KEYS],
                     *[F.col(wide_column("biomass_extent", t)) for t in ts])
    loss_keys = ("iso", "adm1", "adm2")
    joined = (
        loss.join(ext, [F.col(l) == F.col(f"_e_{r}") for l, r in zip(loss_keys, DISTRICT_KEYS)],
                  "left")
        .join(bio, [F.col(l) == F.col(f"_b_{r}") for l, r in zip(loss_keys, DISTRICT_KEYS)],
              "left")
    )
    key_cols = [F.col(k).alias(n) for k, n in zip(LOSS_KEYS, LOSS_KEY_NAMES)]
    return unpivot_thresholds(
        joined, key_cols, ts,
        exists=lambda t: passes(F.col(MAX_DENSITY), t, False),
        values=lambda t: [
            F.col(wide_column("area_of_loss", t)).alias("area_of_loss"),
            F.col(wide_column("biomass", t)).alias("biomass"),
            F.col(wide_column("extent2000", t)).alias("extent2000"),
            F.col(wide_column("biomass_extent", t)).alias("biomass_extent"),
        ],
    )


# Density classes (the non-cumulative form) -------------------------------

def class_low(density: Column, thresholds: Iterable[int], inclusive: bool) -> Column:
    """Lower edge of the class between consecutive thresholds holding ``density``.

    Exclusive classes are ``(t_i, t_i+1]`` (loss); inclusive ones are
    ``[t_i, t_i+1)`` (extent).  NULL when the density is below every class.
    """
    ts = normalize_thresholds(thresholds)
    expr = None
    for t in reversed(ts):
        cond = passes(density, t, inclusive)
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.cast("int")


def class_high(low: Column, thresholds: Iterable[int]) -> Column:
    """Upper edge of the class starting at ``low``; NULL for the top class."""
    ts = normalize_thresholds(thresholds)
    pairs = list(zip(ts, ts[1:]))
    if not pairs:
        return F.lit(None).cast("int")
    expr = F.when(low == pairs[0][0], F.lit(pairs[0][1]))
    for lo, hi in pairs[1:]:
        expr = expr.when(low == lo, F.lit(hi))
    return expr.cast("int")


def density_class_sums(df: DataFrame, keys: Sequence[str], density: str,
                       measures: Mapping[str, str], thresholds: Iterable[int],
                       inclusive: bool) -> DataFrame:
    """Sums per key group and density class (rows outside every class drop out)."""
    ts = normalize_thresholds(thresholds)
    low = class_low(F.col(density), ts, inclusive)
    return (df.where(passes(F.col(density), ts[0], inclusive))
            .groupBy(*keys, low.alias("class_low"))
            .agg(*[F.sum(F.col(src).cast("double")).alias(out) for out, src in measures.items()])
            .withColumn("class_high", class_high(F.col("class_low"), ts)))
