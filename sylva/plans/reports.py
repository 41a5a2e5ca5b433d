"""Reports on loss: national and regional summaries, rankings, trends.

All of them start from the cumulative loss sums (strictly above each
density threshold) computed in one pass over ``raw_loss``; national figures
group by country and year only.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions import ratio, recode_threshold
from sylva.operators import thresholds as th
from sylva.operators.quality import emission_factors
from sylva.operators.ranking import previous_year, top_k_per_group
from sylva.plans.common import tables

DEFAULT_THRESHOLDS = th.DEFAULT_THRESHOLDS


def national_loss(raw_loss: DataFrame,
                  thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Loss and emissions per country, loss year and threshold."""
    return th.threshold_sums(raw_loss, ("iso", "year"), "thresh", th.LOSS_MEASURES, thresholds,
                             inclusive=False, key_names=("adm0", "loss_yr"))


_NATIONAL_LOSS_SQL = """
SELECT l.iso AS adm0, l.year AS loss_yr, t.tcd,
       CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
       CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
FROM raw_loss l
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
GROUP BY l.iso, l.year, t.tcd
"""


def national_loss_summary(spark: SparkSession, source_dir: str,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Country loss, emissions and year-2000 extent per loss year and threshold,
    with loss as a fraction of extent and emissions per hectare of loss."""
    raw_loss, raw_extent = tables(spark, source_dir, "raw_loss", "raw_extent")
    ts = th.normalize_thresholds(thresholds)
    loss = th.wide_threshold_sums(raw_loss, ("iso", "year"), "thresh", th.LOSS_MEASURES, ts, False)
    ext = th.wide_threshold_sums(raw_extent, ("adm0",), "tcd", {"extent2000": "extent"}, ts, True)
    ext = ext.select(F.col("adm0").alias("_e_adm0"), *[th.wide_column("extent2000", t) for t in ts])
    joined = loss.join(ext, F.col("iso") == F.col("_e_adm0"), "left")
    long = th.unpivot_thresholds(
        joined, [F.col("iso").alias("adm0"), F.col("year").alias("loss_yr")], ts,
        exists=lambda t: F.col(th.MAX_DENSITY) > t,
        values=lambda t: [F.col(th.wide_column("area_of_loss", t)).alias("area_of_loss"),
                          F.col(th.wide_column("biomass", t)).alias("biomass"),
                          F.col(th.wide_column("extent2000", t)).alias("extent2000")])
    return long.select("adm0", "loss_yr", "tcd", "area_of_loss", "biomass", "extent2000",
                       ratio("area_of_loss", "extent2000").alias("loss_fraction"),
                       ratio("biomass", "area_of_loss").alias("emissions_per_ha"))


NATIONAL_LOSS_SUMMARY_SQL = """
WITH loss AS (""" + _NATIONAL_LOSS_SQL + """),
ext AS (
  SELECT e.adm0, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
  FROM raw_extent e
  JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON e.tcd >= t.tcd
  GROUP BY e.adm0, t.tcd)
SELECT loss.adm0, loss.loss_yr, loss.tcd, loss.area_of_loss, loss.biomass, ext.extent2000,
       CASE WHEN ext.extent2000 <> 0 THEN loss.area_of_loss / ext.extent2000 END AS loss_fraction,
       CASE WHEN loss.area_of_loss <> 0 THEN loss.biomass / loss.area_of_loss END
         AS emissions_per_ha
FROM loss LEFT JOIN ext ON loss.adm0 = ext.adm0 AND loss.tcd = ext.tcd
"""


def subnational_loss_summary(spark: SparkSession, source_dir: str,
                             thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Region loss, emissions and year-2000 extent per loss year and threshold."""
    raw_loss, raw_extent = tables(spark, source_dir, "raw_loss", "raw_extent")
    ts = th.normalize_thresholds(thresholds)
    loss = th.wide_threshold_sums(raw_loss, ("iso", "adm1", "year"), "thresh", th.LOSS_MEASURES,
                                  ts, False)
    ext = th.wide_threshold_sums(raw_extent, ("adm0", "adm1"), "tcd", {"extent2000": "extent"},
                                 ts, True)
    ext = ext.select(F.col("adm0").alias("_e_adm0"), F.col("adm1").alias("_e_adm1"),
                     *[th.wide_column("extent2000", t) for t in ts])
    joined = loss.join(ext, (F.col("iso") == F.col("_e_adm0")) & (F.col("adm1") == F.col("_e_adm1")),
                       "left")
    long = th.unpivot_thresholds(
        joined, [F.col("iso").alias("adm0"), F.col("adm1"), F.col("year").alias("loss_yr")], ts,
        exists=lambda t: F.col(th.MAX_DENSITY) > t,
        values=lambda t: [F.col(th.wide_column("area_of_loss", t)).alias("area_of_loss"),
                          F.col(th.wide_column("biomass", t)).alias("biomass"),
                          F.col(th.wide_column("extent2000", t)).alias("extent2000")])
    return long.select("adm0", "adm1", "loss_yr", "tcd", "area_of_loss", "biomass", "extent2000",
                       ratio("area_of_loss", "extent2000").alias("loss_fraction"))


SUBNATIONAL_LOSS_SUMMARY_SQL = """
WITH t(tcd) AS (VALUES (10), (15), (20), (25), (30), (50), (75)),
loss AS (
  SELECT l.iso AS adm0, l.adm1, l.year AS loss_yr, t.tcd,
         CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
         CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
  FROM raw_loss l JOIN t ON l.thresh > t.tcd
  GROUP BY l.iso, l.adm1, l.year, t.tcd),
ext AS (
  SELECT e.adm0, e.adm1, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
  FROM raw_extent e JOIN t ON e.tcd >= t.tcd
  GROUP BY e.adm0, e.adm1, t.tcd)
SELECT loss.adm0, loss.adm1, loss.loss_yr, loss.tcd, loss.area_of_loss, loss.biomass,
       ext.extent2000,
       CASE WHEN ext.extent2000 <> 0 THEN loss.area_of_loss / ext.extent2000 END AS loss_fraction
FROM loss LEFT JOIN ext ON loss.adm0 = ext.adm0 AND loss.adm1 = ext.adm1 AND loss.tcd = ext.tcd
"""


def tree_cover_remaining(spark: SparkSession, source_dir: str,
                         thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Tree cover left in each country after every loss year, and the year's loss as a share of the cover before.

    Every country and threshold with extent gets a row for each loss year that any
    country reports, so a year without loss does not break the running balance.
    """
    raw_loss, raw_extent = tables(spark, source_dir, "raw_loss", "raw_extent")
    ts = th.normalize_thresholds(thresholds)
    # One value per loss year, gathered inside the plan.
    years = raw_loss.agg(F.array_sort(F.collect_set("year"))).scalar()
    extent = th.wide_threshold_sums(raw_extent, ("adm0",), "tcd", {"extent2000": "extent"}, ts, True)
    loss = th.wide_threshold_sums(raw_loss, ("iso", "year"), "thresh", {"area_of_loss": "area_raw"}, ts, False)
    grid = extent.withColumn("loss_yr", F.explode(years)).join(
        loss.drop(th.MAX_DENSITY), (F.col("adm0") == F.col("iso")) & (F.col("loss_yr") == F.col("year")), "left")
    rows = th.unpivot_thresholds(
        grid, [F.col("adm0"), F.col("loss_yr")], ts, exists=lambda t: F.col(th.MAX_DENSITY) >= t,
        values=lambda t: [F.col(th.wide_column("extent2000", t)).alias("extent2000"),
                          F.coalesce(F.col(th.wide_column("area_of_loss", t)), F.lit(0.0)).alias("area_of_loss")])
    by_year = Window.partitionBy("adm0", "tcd").orderBy("loss_yr")
    left = rows.withColumn("cover_left", F.col("extent2000") - F.sum("area_of_loss").over(by_year))
    before = F.coalesce(F.lag("cover_left").over(by_year), F.col("extent2000"))
    return left.select("adm0", "tcd", "loss_yr", "extent2000", "area_of_loss", "cover_left",
                       F.when(before > 0, F.col("area_of_loss") / before).alias("loss_rate"))


TREE_COVER_REMAINING_SQL = """
WITH t(tcd) AS (VALUES (10), (15), (20), (25), (30), (50), (75)),
ext AS (
  SELECT e.adm0, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
  FROM raw_extent e JOIN t ON e.tcd >= t.tcd GROUP BY e.adm0, t.tcd),
loss AS (
  SELECT l.iso, l.year, t.tcd, CAST(sum(l.area_raw) AS DOUBLE) AS area
  FROM raw_loss l JOIN t ON l.thresh > t.tcd GROUP BY l.iso, l.year, t.tcd),
grid AS (
  SELECT ext.*, y.year AS loss_yr, coalesce(loss.area, 0) AS area_of_loss
  FROM ext CROSS JOIN (SELECT DISTINCT year FROM raw_loss WHERE year IS NOT NULL) y
  LEFT JOIN loss ON loss.iso = ext.adm0 AND loss.year = y.year AND loss.tcd = ext.tcd),
bal AS (
  SELECT *, extent2000 - sum(area_of_loss) OVER (PARTITION BY adm0, tcd ORDER BY loss_yr) AS cover_left FROM grid),
prev AS (
  SELECT *, coalesce(lag(cover_left) OVER (PARTITION BY adm0, tcd ORDER BY loss_yr), extent2000) AS before FROM bal)
SELECT adm0, tcd, loss_yr, extent2000, area_of_loss, cover_left,
       CASE WHEN before > 0 THEN area_of_loss / before END AS loss_rate
FROM prev
"""


def loss_concentration(spark: SparkSession, source_dir: str,
                       thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The fewest regions that together hold at least half of a country's loss, per threshold."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    areas = th.threshold_sums(raw_loss.where("adm1 IS NOT NULL"), ("iso", "adm1"), "thresh", {"area": "area_raw"},
                              thresholds, inclusive=False, key_names=("adm0", "adm1")).where("area > 0")
    # From here on there is one row per region and threshold.
    country = Window.partitionBy("adm0", "tcd")
    largest_first = country.orderBy(F.desc("area"), "adm1")
    before = F.coalesce(F.sum("area").over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    placed = areas.select("adm0", "tcd", "adm1", "area", F.row_number().over(largest_first).alias("place"),
                          F.sum("area").over(country).alias("total"), before.alias("before"))
    leads = F.col("before") < F.col("total") * (0.5 - 1e-9)
    return placed.groupBy("adm0", "tcd").agg(
        F.count(F.lit(1)).alias("n_regions"), F.max("total").alias("total_area"), F.count_if(leads).alias("n_half"),
        (F.sum(F.when(leads, F.col("area"))) / F.max("total")).alias("half_share"),
        F.array_sort(F.collect_list(F.when(leads, F.struct("place", "adm1")))).getField("adm1").alias("regions"))


LOSS_CONCENTRATION_SQL = """
WITH region AS (
  SELECT l.iso AS adm0, t.tcd, l.adm1, sum(l.area_raw) AS area
  FROM raw_loss l JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
  WHERE l.adm1 IS NOT NULL GROUP BY l.iso, t.tcd, l.adm1 HAVING sum(l.area_raw) > 0),
run AS (
  SELECT *, sum(area) OVER (PARTITION BY adm0, tcd) AS total,
         sum(area) OVER (PARTITION BY adm0, tcd ORDER BY area DESC, adm1 ROWS UNBOUNDED PRECEDING) - area AS before
  FROM region)
SELECT adm0, tcd, count(*) AS n_regions, CAST(max(total) AS DOUBLE) AS total_area,
       count(*) FILTER (before < total * (0.5 - 1e-9)) AS n_half,
       CAST(sum(area) FILTER (before < total * (0.5 - 1e-9)) / max(total) AS DOUBLE) AS half_share,
       list(adm1 ORDER BY area DESC, adm1) FILTER (before < total * (0.5 - 1e-9)) AS regions
FROM run GROUP BY adm0, tcd
"""


def loss_emissions_by_boundary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly loss emissions inside each boundary overlay.

    Overlays report areas only; their emissions follow from the country's emissions
    per hectare in the same density class.
    """
    year_values, raw_loss = tables(spark, source_dir, "year_values", "raw_loss")
    factors = emission_factors(raw_loss.withColumn("thresh", recode_threshold("thresh"))).select(
        F.col("iso").alias("_iso"), F.col("thresh").alias("_thresh"), F.col("factor").alias("emissions_per_ha"))
    areas = (year_values.groupBy("iso", recode_threshold("thresh").alias("thresh"), "year", "boundary_name")
             .agg(F.sum("area_ha").alias("area_ha")))
    return (areas.join(factors, (F.col("iso") == F.col("_iso")) & (F.col("thresh") == F.col("_thresh")), "left")
            .select("iso", "thresh", "year", "boundary_name", "area_ha", "emissions_per_ha",
                    (F.col("area_ha") * F.col("emissions_per_ha")).alias("emissions")))


LOSS_EMISSIONS_BY_BOUNDARY_SQL = """
WITH factor AS (
  SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh, sum(emissions_raw) / sum(area_raw) AS per_ha
  FROM raw_loss WHERE area_raw > 0 AND emissions_raw >= 0 GROUP BY ALL),
area AS (
  SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh, year, boundary_name, sum(area_ha) AS area_ha
  FROM year_values GROUP BY ALL)
SELECT a.iso, a.thresh, a.year, a.boundary_name, a.area_ha, f.per_ha AS emissions_per_ha, a.area_ha * f.per_ha AS emissions
FROM area a LEFT JOIN factor f ON a.iso = f.iso AND a.thresh = f.thresh
"""


def loss_year_over_year(spark: SparkSession, source_dir: str,
                        thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Change in each country's loss from the previous year, per threshold."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    nat = national_loss(raw_loss.where(F.col("year").isNotNull()), thresholds)
    with_prev = previous_year(nat, ["adm0", "tcd"], "loss_yr", "area_of_loss")
    change = F.col("area_of_loss") - F.col("prev_area_of_loss")
    return with_prev.select(
        "adm0", "tcd", "loss_yr", "area_of_loss",
        F.col("prev_area_of_loss").alias("prev_area"),
        change.alias("change"),
        ratio(change, "prev_area_of_loss").alias("pct_change"))


LOSS_YEAR_OVER_YEAR_SQL = """
WITH n AS (""" + _NATIONAL_LOSS_SQL + """)
SELECT a.adm0, a.tcd, a.loss_yr, a.area_of_loss, p.area_of_loss AS prev_area,
       a.area_of_loss - p.area_of_loss AS change,
       CASE WHEN p.area_of_loss <> 0 THEN (a.area_of_loss - p.area_of_loss) / p.area_of_loss END
         AS pct_change
FROM n a LEFT JOIN n p ON a.adm0 = p.adm0 AND a.tcd = p.tcd AND p.loss_yr = a.loss_yr - 1
WHERE a.loss_yr IS NOT NULL
"""


def top_loss_districts(spark: SparkSession, source_dir: str, k: int = 10,
                       thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The ``k`` districts of each country with the largest loss over all years,
    per threshold."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    totals = th.threshold_sums(raw_loss, ("iso", "adm1", "adm2"), "thresh",
                               {"total_area": "area_raw"}, thresholds, inclusive=False,
                               key_names=("adm0", "adm1", "adm2"))
    ranked = top_k_per_group(
        totals.where(F.col("total_area").isNotNull()), ["adm0", "tcd"],
        [F.desc("total_area"), F.asc_nulls_last("adm1"), F.asc_nulls_last("adm2")], k)
    return ranked.select("adm0", "tcd", "rank", "adm1", "adm2", "total_area")


TOP_LOSS_DISTRICTS_SQL = """
WITH d AS (
  SELECT l.iso AS adm0, l.adm1, l.adm2, t.tcd, CAST(sum(l.area_raw) AS DOUBLE) AS total_area
  FROM raw_loss l
  JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
  GROUP BY l.iso, l.adm1, l.adm2, t.tcd),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY adm0, tcd
         ORDER BY total_area DESC, adm1 ASC NULLS LAST, adm2 ASC NULLS LAST) AS INTEGER) AS rank
  FROM d WHERE total_area IS NOT NULL)
SELECT adm0, tcd, rank, adm1, adm2, total_area FROM r WHERE rank <= 10
"""


def top_loss_countries(spark: SparkSession, source_dir: str, k: int = 20,
                       thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """The ``k`` countries with the largest loss in each year, per threshold."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    nat = national_loss(raw_loss.where(F.col("year").isNotNull()), thresholds)
    ranked = top_k_per_group(nat.where(F.col("area_of_loss").isNotNull()), ["loss_yr", "tcd"],
                             [F.desc("area_of_loss"), F.asc("adm0")], k)
    return ranked.select("loss_yr", "tcd", "rank", "adm0", "area_of_loss")


TOP_LOSS_COUNTRIES_SQL = """
WITH n AS (""" + _NATIONAL_LOSS_SQL + """),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY loss_yr, tcd
         ORDER BY area_of_loss DESC, adm0 ASC) AS INTEGER) AS rank
  FROM n WHERE loss_yr IS NOT NULL AND area_of_loss IS NOT NULL)
SELECT loss_yr, tcd, rank, adm0, area_of_loss FROM r WHERE rank <= 20
"""


def _kept_national(spark: SparkSession, source_dir: str, thresholds) -> DataFrame:
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    nat = national_loss(raw_loss.where(F.col("year").isNotNull()), thresholds)
    return nat.where(F.col("area_of_loss").isNotNull())


def loss_trend_slope(spark: SparkSession, source_dir: str,
                     thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Least-squares trend of each country's yearly loss, per threshold."""
    nat = _kept_national(spark, source_dir, thresholds)
    return nat.groupBy("adm0", "tcd").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_years"),
        F.avg("area_of_loss").alias("mean_area"),
        F.regr_slope("area_of_loss", F.col("loss_yr").cast("double")).alias("slope"))


LOSS_TREND_SLOPE_SQL = """
WITH n AS (""" + _NATIONAL_LOSS_SQL + """)
SELECT adm0, tcd, count(*) AS n_years, avg(area_of_loss) AS mean_area,
       regr_slope(area_of_loss, CAST(loss_yr AS DOUBLE)) AS slope
FROM n WHERE loss_yr IS NOT NULL AND area_of_loss IS NOT NULL
GROUP BY adm0, tcd
"""


def peak_loss_year(spark: SparkSession, source_dir: str,
                   thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Year of largest loss per country and threshold (earliest on a tie)."""
    nat = _kept_national(spark, source_dir, thresholds)
    best = F.max(F.struct(F.col("area_of_loss"), (-F.col("loss_yr")).alias("neg_year")))
    return (nat.groupBy("adm0", "tcd")
            .agg(best.alias("_best"), F.sum("area_of_loss").alias("total_area"))
            .select("adm0", "tcd", (-F.col("_best.neg_year")).cast("int").alias("peak_year"),
                    F.col("_best.area_of_loss").alias("peak_area"), "total_area"))


PEAK_LOSS_YEAR_SQL = """
WITH n AS (""" + _NATIONAL_LOSS_SQL + """),
k AS (SELECT * FROM n WHERE loss_yr IS NOT NULL AND area_of_loss IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY adm0, tcd
                                   ORDER BY area_of_loss DESC, loss_yr ASC) AS rn FROM k)
SELECT r.adm0, r.tcd, r.loss_yr AS peak_year, r.area_of_loss AS peak_area, s.total_area
FROM r JOIN (SELECT adm0, tcd, sum(area_of_loss) AS total_area FROM k GROUP BY adm0, tcd) s
  ON r.adm0 = s.adm0 AND r.tcd = s.tcd
WHERE r.rn = 1
"""


def loss_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10000,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Approximate median and 90th percentile of district loss per country,
    year and threshold (mergeable sketches; rank error about 1/accuracy)."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    sums = th.loss_threshold_sums(raw_loss.where(F.col("year").isNotNull()), thresholds)
    q = F.percentile_approx("area_of_loss", [0.5, 0.9], accuracy)
    return (sums.where(F.col("area_of_loss").isNotNull())
            .groupBy("adm0", "loss_yr", "tcd")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_districts"), q.alias("_q"))
            .select("adm0", "loss_yr", "tcd", "n_districts",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def distinct_districts_approx(spark: SparkSession, source_dir: str,
                              rsd: float = 0.01) -> DataFrame:
    """Approximate distinct districts with loss per country and year (HyperLogLog++).

    A district is the pair (adm1, adm2) with NULL as a value of its own; the
    pair is encoded with explicit NULL flags so that ``(1, NULL)`` and
    ``(NULL, 1)`` stay distinct.
    """
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    district = F.struct(F.col("adm1").isNull(), F.coalesce(F.col("adm1"), F.lit(0)),
                        F.col("adm2").isNull(), F.coalesce(F.col("adm2"), F.lit(0)))
    return raw_loss.groupBy("iso", "year").agg(
        F.approx_count_distinct(district, rsd).cast("bigint").alias("districts_est"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def boundary_loss_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of a country's yearly loss inside each boundary overlay, relative
    to the loss of its whole administrative area (boundary exactly ``admin``)."""
    (year_values,) = tables(spark, source_dir, "year_values")
    sums = (year_values.groupBy("iso", recode_threshold("thresh").alias("thresh"), "year",
                                "boundary_name")
            .agg(F.sum("area_ha").alias("area")))
    w = Window.partitionBy("iso", "thresh", "year")
    admin = F.max(F.when(F.col("boundary_name") == "admin", F.col("area"))).over(w)
    keyed = F.col("thresh").isNotNull() & F.col("year").isNotNull()
    out = sums.withColumn("admin_area", F.when(keyed, admin))
    return (out.where(F.col("boundary_name") != "admin")
            .select("iso", "thresh", "year", "boundary_name",
                    F.col("area").alias("overlay_area"), "admin_area",
                    ratio("area", "admin_area").alias("share")))


BOUNDARY_LOSS_SHARE_SQL = """
WITH s AS (
  SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh, year, boundary_name,
         sum(area_ha) AS area
  FROM year_values
  GROUP BY iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END, year, boundary_name)
SELECT o.iso, o.thresh, o.year, o.boundary_name, o.area AS overlay_area, a.area AS admin_area,
       CASE WHEN a.area <> 0 THEN o.area / a.area END AS share
FROM s o LEFT JOIN s a
  ON a.boundary_name = 'admin' AND o.iso = a.iso AND o.thresh = a.thresh AND o.year = a.year
WHERE o.boundary_name <> 'admin'
"""
