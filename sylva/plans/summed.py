"""The cumulative threshold tables and the wide summed table.

``summed_values_build`` is the job of record: loss, emissions, extent and
biomass per district, loss year and density threshold, from one pass over
each raw table.  The other jobs publish its parts (``cum_extent``,
``cum_biomass``), load it step by step (append loss, then
update extent and biomass in place), keep it current incrementally, or
derive reports from the same sums.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva import schemas
from sylva.functions import null_safe_equal, ratio
from sylva.operators import thresholds as th
from sylva.operators.joins import update_from
from sylva.plans.common import output_dir, tables
from sylva.sources.buckets import BUCKET_ROWS, BucketedTable
from sylva.sources.sinks import append_rows, overwrite_table, read_published

DEFAULT_THRESHOLDS = th.DEFAULT_THRESHOLDS


# Cumulative sums -----------------------------------------------------------

def loss_threshold_sums(spark: SparkSession, source_dir: str,
                        thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Loss area and emissions strictly above each threshold per district and year."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    return th.loss_threshold_sums(raw_loss, thresholds)


LOSS_THRESHOLD_SUMS_SQL = """
SELECT l.iso AS adm0, l.adm1, l.adm2, l.year AS loss_yr, t.tcd,
       CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
       CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
FROM raw_loss l
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON l.thresh > t.tcd
GROUP BY l.iso, l.adm1, l.adm2, l.year, t.tcd
"""


def extent_threshold_sums(spark: SparkSession, source_dir: str,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                          out_dir: str | None = None) -> DataFrame:
    """Publish the cumulative extent table (extent at or above each threshold)."""
    (raw_extent,) = tables(spark, source_dir, "raw_extent")
    path = output_dir(spark, out_dir, "cum_extent")
    overwrite_table(th.extent_threshold_sums(raw_extent, thresholds), path,
                    schema=schemas.CUM_EXTENT)
    return read_published(spark, path, schemas.CUM_EXTENT)


EXTENT_THRESHOLD_SUMS_SQL = """
SELECT e.adm0, e.adm1, e.adm2, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
FROM raw_extent e
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON e.tcd >= t.tcd
GROUP BY e.adm0, e.adm1, e.adm2, t.tcd
"""


def biomass_threshold_sums(spark: SparkSession, source_dir: str,
                           thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                           out_dir: str | None = None) -> DataFrame:
    """Publish the cumulative biomass table (biomass at or above each threshold)."""
    (raw_biomass,) = tables(spark, source_dir, "raw_biomass")
    path = output_dir(spark, out_dir, "cum_biomass")
    overwrite_table(th.biomass_threshold_sums(raw_biomass, thresholds), path,
                    schema=schemas.CUM_BIOMASS)
    return read_published(spark, path, schemas.CUM_BIOMASS)


BIOMASS_THRESHOLD_SUMS_SQL = """
SELECT b.adm0, b.adm1, b.adm2, t.tcd, CAST(sum(b.biomass) AS DOUBLE) AS biomass_extent
FROM raw_biomass b
JOIN (VALUES (10), (15), (20), (25), (30), (50), (75)) AS t(tcd) ON b.tcd >= t.tcd
GROUP BY b.adm0, b.adm1, b.adm2, t.tcd
"""


# The wide summed table -------------------------------------------------------

def summed_values_build(spark: SparkSession, source_dir: str,
                        thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                        out_dir: str | None = None) -> DataFrame:
    """Build and publish the summed table in one plan, replacing any earlier copy."""
    raw_loss, raw_extent, raw_biomass = tables(
        spark, source_dir, "raw_loss", "raw_extent", "raw_biomass")
    path = output_dir(spark, out_dir, "summed_values")
    overwrite_table(th.summed_values(raw_loss, raw_extent, raw_biomass, thresholds), path,
                    schema=schemas.SUMMED_VALUES)
    return read_published(spark, path, schemas.SUMMED_VALUES)


SUMMED_VALUES_BUILD_SQL = """
WITH t(tcd) AS (VALUES (10), (15), (20), (25), (30), (50), (75)),
loss AS (
  SELECT l.iso AS adm0, l.adm1, l.adm2, l.year AS loss_yr, t.tcd,
         CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
         CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
  FROM raw_loss l JOIN t ON l.thresh > t.tcd
  GROUP BY l.iso, l.adm1, l.adm2, l.year, t.tcd),
ext AS (
  SELECT e.adm0, e.adm1, e.adm2, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
  FROM raw_extent e JOIN t ON e.tcd >= t.tcd
  GROUP BY e.adm0, e.adm1, e.adm2, t.tcd),
bio AS (
  SELECT b.adm0, b.adm1, b.adm2, t.tcd, CAST(sum(b.biomass) AS DOUBLE) AS biomass_extent
  FROM raw_biomass b JOIN t ON b.tcd >= t.tcd
  GROUP BY b.adm0, b.adm1, b.adm2, t.tcd)
SELECT loss.adm0, loss.adm1, loss.adm2, loss.loss_yr, loss.tcd, loss.area_of_loss,
       loss.biomass, ext.extent2000, bio.biomass_extent
FROM loss
LEFT JOIN ext ON loss.adm0 = ext.adm0 AND loss.adm1 = ext.adm1 AND loss.adm2 = ext.adm2
             AND loss.tcd = ext.tcd
LEFT JOIN bio ON loss.adm0 = bio.adm0 AND loss.adm1 = bio.adm1 AND loss.adm2 = bio.adm2
             AND loss.tcd = bio.tcd
"""

# The incremental merge must end in exactly the table a full build gives.
SUMMED_VALUES_INCREMENTAL_SQL = SUMMED_VALUES_BUILD_SQL


def loss_threshold_append(spark: SparkSession, source_dir: str,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                          out_dir: str | None = None) -> DataFrame:
    """Append cumulative loss rows to the summed table, extent columns unset.

    This is the first step of a step-by-step load: there is no duplicate
    check, so each further run appends the same rows again.  The target here
    starts empty; the result is the target after one run.
    """
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    path = output_dir(spark, out_dir, "summed_values_append")
    append_rows(th.loss_threshold_sums(raw_loss, thresholds), path,
                schema=schemas.SUMMED_VALUES)
    return read_published(spark, path, schemas.SUMMED_VALUES)


LOSS_THRESHOLD_APPEND_SQL = """
SELECT s.*, CAST(NULL AS DOUBLE) AS extent2000, CAST(NULL AS DOUBLE) AS biomass_extent
FROM (""" + LOSS_THRESHOLD_SUMS_SQL + """) AS s
"""


def summed_table(spark: SparkSession, path: str, bucket_rows: int = BUCKET_ROWS) -> BucketedTable:
    """The published summed table at ``path``, in buckets of districts."""
    return BucketedTable(spark, path, schemas.SUMMED_VALUES, th.DISTRICT_KEYS, bucket_rows)


def update_summed_table(spark: SparkSession, summed_path: str, source: DataFrame,
                        column: str) -> DataFrame:
    """Update-join one column of a published summed table.

    Only buckets with a district whose value changes are rewritten, each once.
    """
    table, keys = summed_table(spark, summed_path), ["adm0", "adm1", "adm2", "tcd"]
    source = source.persist()
    try:
        now = table.read().select(*keys, column, F.col(column).alias("_before"))
        changed = update_from(now, source, keys, [column]).where(~F.col("_before").eqNullSafe(F.col(column)))
        table.change(changed, lambda rows: update_from(rows, source, keys, [column]))
    finally:
        source.unpersist()
    return table.read()


def _update_job(spark: SparkSession, source_dir: str, table: str, column: str,
                thresholds: Iterable[int], out_dir: str | None) -> DataFrame:
    base = output_dir(spark, out_dir, f"summed_values_update_{column}")
    raw_loss, raw = tables(spark, source_dir, "raw_loss", table)
    # The loss-only table the update starts from; rebuilt (not appended) so
    # that a restart of this job starts from the same target.
    path = base + "/summed_values"
    summed_table(spark, path).write(th.loss_threshold_sums(raw_loss, thresholds))
    if table == "raw_extent":
        source = th.extent_threshold_sums(raw, thresholds)
    else:
        source = th.biomass_threshold_sums(raw, thresholds)
    return update_summed_table(spark, path, source, column)


def summed_values_update_extent(spark: SparkSession, source_dir: str,
                                thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                                out_dir: str | None = None) -> DataFrame:
    """Update-join cumulative extent into the loss-only summed table.

    Rows are matched on district and threshold (not year); no row is
    inserted, and a repeated source key fails the job.
    """
    return _update_job(spark, source_dir, "raw_extent", "extent2000", thresholds, out_dir)


def summed_values_update_biomass(spark: SparkSession, source_dir: str,
                                 thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                                 out_dir: str | None = None) -> DataFrame:
    """Update-join cumulative biomass into the loss-only summed table."""
    return _update_job(spark, source_dir, "raw_biomass", "biomass_extent", thresholds, out_dir)


SUMMED_VALUES_UPDATE_EXTENT_SQL = """
WITH t(tcd) AS (VALUES (10), (15), (20), (25), (30), (50), (75)),
loss AS (
  SELECT l.iso AS adm0, l.adm1, l.adm2, l.year AS loss_yr, t.tcd,
         CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
         CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
  FROM raw_loss l JOIN t ON l.thresh > t.tcd
  GROUP BY l.iso, l.adm1, l.adm2, l.year, t.tcd),
ext AS (
  SELECT e.adm0, e.adm1, e.adm2, t.tcd, CAST(sum(e.extent) AS DOUBLE) AS extent2000
  FROM raw_extent e JOIN t ON e.tcd >= t.tcd
  GROUP BY e.adm0, e.adm1, e.adm2, t.tcd)
SELECT loss.*, ext.extent2000, CAST(NULL AS DOUBLE) AS biomass_extent
FROM loss
LEFT JOIN ext ON loss.adm0 = ext.adm0 AND loss.adm1 = ext.adm1 AND loss.adm2 = ext.adm2
             AND loss.tcd = ext.tcd
"""

SUMMED_VALUES_UPDATE_BIOMASS_SQL = """
WITH t(tcd) AS (VALUES (10), (15), (20), (25), (30), (50), (75)),
loss AS (
  SELECT l.iso AS adm0, l.adm1, l.adm2, l.year AS loss_yr, t.tcd,
         CAST(sum(l.area_raw) AS DOUBLE) AS area_of_loss,
         CAST(sum(l.emissions_raw) AS DOUBLE) AS biomass
  FROM raw_loss l JOIN t ON l.thresh > t.tcd
  GROUP BY l.iso, l.adm1, l.adm2, l.year, t.tcd),
bio AS (
  SELECT b.adm0, b.adm1, b.adm2, t.tcd, CAST(sum(b.biomass) AS DOUBLE) AS biomass_extent
  FROM raw_biomass b JOIN t ON b.tcd >= t.tcd
  GROUP BY b.adm0, b.adm1, b.adm2, t.tcd)
SELECT loss.*, CAST(NULL AS DOUBLE) AS extent2000, bio.biomass_extent
FROM loss
LEFT JOIN bio ON loss.adm0 = bio.adm0 AND loss.adm1 = bio.adm1 AND loss.adm2 = bio.adm2
             AND loss.tcd = bio.tcd
"""


# Incremental maintenance ------------------------------------------------------

DEFAULT_CUTOFF = datetime(2015, 7, 1, tzinfo=timezone.utc)
_GROUP = ("adm0", "adm1", "adm2", "loss_yr")


def with_district_totals(loss: DataFrame, raw_extent: DataFrame, raw_biomass: DataFrame,
                         thresholds: Iterable[int] = DEFAULT_THRESHOLDS, groups: DataFrame | None = None) -> DataFrame:
    """Add year-2000 extent and biomass to cumulative loss rows of some districts.

    NULL keys never match, and both tables are cut to the districts before aggregating.
    ``groups`` may name the districts in fewer rows than ``loss`` has.
    """
    districts = (loss if groups is None else groups).select(*[F.col(k).alias(f"_d_{k}") for k in th.DISTRICT_KEYS]).distinct()
    wanted = [F.col(k) == F.col(f"_d_{k}") for k in th.DISTRICT_KEYS]
    rows = loss.withColumns({c: F.lit(None).cast("double") for c in ("extent2000", "biomass_extent")})
    for sums, column in (
            (th.extent_threshold_sums(raw_extent.join(districts, wanted, "left_semi"), thresholds), "extent2000"),
            (th.biomass_threshold_sums(raw_biomass.join(districts, wanted, "left_semi"), thresholds), "biomass_extent")):
        rows = update_from(rows, sums, ["adm0", "adm1", "adm2", "tcd"], [column], check_unique=False)
    return rows


def merge_loss_deliveries(current: DataFrame, new_loss: DataFrame, raw_extent: DataFrame,
                          raw_biomass: DataFrame,
                          thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Merge newly delivered loss rows into a published summed table.

    Groups (district and year) the new rows touch are recomputed as the sum
    of their old and new cumulative rows -- sums are additive, so old raw rows
    are not re-read -- and take extent and biomass for every threshold they
    now reach; groups first seen are inserted; all other rows are kept as
    they are.  Group keys compare NULL-equal, since NULL keys form groups of
    their own in the loss table.
    """
    ts = th.normalize_thresholds(thresholds)
    delta = th.loss_threshold_sums(new_loss, ts)
    touched = delta.select(*_GROUP).distinct()
    touched_keys = [f"_t_{k}" for k in _GROUP]
    touched = touched.select(*[F.col(k).alias(t) for k, t in zip(_GROUP, touched_keys)])
    hit = null_safe_equal(_GROUP, touched_keys)
    kept = current.join(touched, hit, "left_anti")
    old_touched = current.join(touched, hit, "left_semi").select(*delta.columns)
    combined = (old_touched.unionByName(delta)
                .groupBy(*_GROUP, "tcd")
                .agg(F.sum("area_of_loss").alias("area_of_loss"),
                     F.sum("biomass").alias("biomass")))
    refreshed = with_district_totals(combined, raw_extent, raw_biomass, ts)
    return kept.select(*refreshed.columns).unionByName(refreshed)


def write_bucketed_summed(df: DataFrame, path: str) -> None:
    """Publish a summed table in buckets of districts, ready for merges."""
    summed_table(df.sparkSession, path).write(df)


def merge_into_summed_table(spark: SparkSession, summed_path: str, new_loss: DataFrame,
                            raw_extent: DataFrame, raw_biomass: DataFrame, batch: str,
                            thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Merge one batch of loss deliveries into a published summed table.

    Only the buckets the new rows touch are rebuilt (``merge_loss_deliveries``), and
    all of them change at once.  The table remembers the last ``batch`` it took in,
    so running a batch again after a stop does not count its rows twice.
    """
    table = summed_table(spark, summed_path)
    version = table.table.version()
    if not version.loads:
        raise ValueError(f"no summed table at {summed_path}")
    if version.notes.get("batch") != batch:
        ts = th.normalize_thresholds(thresholds)
        reaching = new_loss.where(th.passes(F.col("thresh"), ts[0], inclusive=False))
        table.change(reaching.withColumnRenamed("iso", "adm0"),
                     lambda current: merge_loss_deliveries(current, new_loss, raw_extent, raw_biomass, ts),
                     {"batch": batch})
    return table.read()


def summed_values_incremental(spark: SparkSession, source_dir: str,
                              cutoff: datetime = DEFAULT_CUTOFF,
                              thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                              out_dir: str | None = None) -> DataFrame:
    """Build the summed table from deliveries before ``cutoff``, then merge the
    later deliveries into it, rewriting only the buckets they touch.

    The result equals a full build over all deliveries.  Every run rebuilds the
    starting table first.
    """
    raw_loss, raw_extent, raw_biomass = tables(
        spark, source_dir, "raw_loss", "raw_extent", "raw_biomass")
    base = output_dir(spark, out_dir, "summed_values_incremental")
    path = base + "/summed_values"
    cut = F.lit(cutoff).cast("timestamp")
    start = th.summed_values(raw_loss.where(F.col("loaded_at") < cut), raw_extent, raw_biomass,
                             thresholds)
    write_bucketed_summed(start, path)
    return merge_into_summed_table(spark, path, raw_loss.where(F.col("loaded_at") >= cut),
                                   raw_extent, raw_biomass, uuid.uuid4().hex, thresholds)


# Reports on the cumulative sums -------------------------------------------------

def density_class_areas(spark: SparkSession, source_dir: str,
                        thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Loss and emissions per district, year and density class ``(t_i, t_i+1]``."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    sums = th.density_class_sums(raw_loss, th.LOSS_KEYS, "thresh", th.LOSS_MEASURES,
                                 thresholds, inclusive=False)
    return sums.select(F.col("iso").alias("adm0"), "adm1", "adm2", F.col("year").alias("loss_yr"),
                       "class_low", "class_high", "area_of_loss", "biomass")


_LOSS_CLASS = """CASE WHEN thresh > 75 THEN 75 WHEN thresh > 50 THEN 50 WHEN thresh > 30 THEN 30
            WHEN thresh > 25 THEN 25 WHEN thresh > 20 THEN 20 WHEN thresh > 15 THEN 15
            WHEN thresh > 10 THEN 10 END"""
_EXTENT_CLASS = """CASE WHEN tcd >= 75 THEN 75 WHEN tcd >= 50 THEN 50 WHEN tcd >= 30 THEN 30
            WHEN tcd >= 25 THEN 25 WHEN tcd >= 20 THEN 20 WHEN tcd >= 15 THEN 15
            WHEN tcd >= 10 THEN 10 END"""
_CLASS_HIGH = """CASE class_low WHEN 10 THEN 15 WHEN 15 THEN 20 WHEN 20 THEN 25 WHEN 25 THEN 30
            WHEN 30 THEN 50 WHEN 50 THEN 75 END"""

DENSITY_CLASS_AREAS_SQL = f"""
SELECT iso AS adm0, adm1, adm2, year AS loss_yr, class_low,
       CAST({_CLASS_HIGH} AS INTEGER) AS class_high,
       CAST(sum(area_raw) AS DOUBLE) AS area_of_loss, CAST(sum(emissions_raw) AS DOUBLE) AS biomass
FROM (SELECT *, CAST({_LOSS_CLASS} AS INTEGER) AS class_low FROM raw_loss) AS r
WHERE class_low IS NOT NULL
GROUP BY iso, adm1, adm2, year, class_low
"""


def extent_density_class_areas(spark: SparkSession, source_dir: str,
                               thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Extent and biomass per district and density class ``[t_i, t_i+1)``.

    Both tables are projected to a common shape, stacked and summed in one
    aggregation; a class present in only one table gets NULL for the other.
    """
    raw_extent, raw_biomass = tables(spark, source_dir, "raw_extent", "raw_biomass")
    ts = th.normalize_thresholds(thresholds)
    ext = raw_extent.select("adm0", "adm1", "adm2", "tcd",
                            F.col("extent").cast("double").alias("extent"),
                            F.lit(None).cast("double").alias("biomass"))
    bio = raw_biomass.select("adm0", "adm1", "adm2", "tcd",
                             F.lit(None).cast("double").alias("extent"),
                             F.col("biomass").cast("double").alias("biomass"))
    sums = th.density_class_sums(ext.unionByName(bio), th.DISTRICT_KEYS, "tcd",
                                 {"extent": "extent", "biomass": "biomass"}, ts, inclusive=True)
    return sums.select("adm0", "adm1", "adm2", "class_low", "class_high", "extent", "biomass")


EXTENT_DENSITY_CLASS_AREAS_SQL = f"""
WITH rows AS (
  SELECT adm0, adm1, adm2, tcd, extent, CAST(NULL AS DOUBLE) AS biomass FROM raw_extent
  UNION ALL
  SELECT adm0, adm1, adm2, tcd, CAST(NULL AS DOUBLE) AS extent, biomass FROM raw_biomass)
SELECT adm0, adm1, adm2, class_low, CAST({_CLASS_HIGH} AS INTEGER) AS class_high,
       CAST(sum(extent) AS DOUBLE) AS extent, CAST(sum(biomass) AS DOUBLE) AS biomass
FROM (SELECT *, CAST({_EXTENT_CLASS} AS INTEGER) AS class_low FROM rows) AS r
WHERE class_low IS NOT NULL
GROUP BY adm0, adm1, adm2, class_low
"""


def biomass_density(spark: SparkSession, source_dir: str,
                    thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Biomass per hectare of year-2000 cover per district and threshold.

    Both cumulative tables are built in wide form per district and joined on
    the district (plain equality), so the join sees one row per district.
    """
    raw_extent, raw_biomass = tables(spark, source_dir, "raw_extent", "raw_biomass")
    ts = th.normalize_thresholds(thresholds)
    ext = th.wide_threshold_sums(raw_extent, th.DISTRICT_KEYS, "tcd", {"extent2000": "extent"},
                                 ts, True).withColumnRenamed(th.MAX_DENSITY, "_ext_max")
    bio = th.wide_threshold_sums(raw_biomass, th.DISTRICT_KEYS, "tcd",
                                 {"biomass_extent": "biomass"}, ts, True)
    bio = bio.select(*[F.col(k).alias(f"_b_{k}") for k in th.DISTRICT_KEYS],
                     F.col(th.MAX_DENSITY).alias("_bio_max"),
                     *[th.wide_column("biomass_extent", t) for t in ts])
    joined = ext.join(bio, [F.col(k) == F.col(f"_b_{k}") for k in th.DISTRICT_KEYS], "inner")
    long = th.unpivot_thresholds(
        joined, [F.col(k) for k in th.DISTRICT_KEYS], ts,
        exists=lambda t: (F.col("_ext_max") >= t) & (F.col("_bio_max") >= t),
        values=lambda t: [F.col(th.wide_column("extent2000", t)).alias("extent2000"),
                          F.col(th.wide_column("biomass_extent", t)).alias("biomass_extent")],
    )
    return long.withColumn("biomass_per_ha", ratio("biomass_extent", "extent2000"))


BIOMASS_DENSITY_SQL = """
WITH ext AS (""" + EXTENT_THRESHOLD_SUMS_SQL + """),
bio AS (""" + BIOMASS_THRESHOLD_SUMS_SQL + """)
SELECT ext.adm0, ext.adm1, ext.adm2, ext.tcd, ext.extent2000, bio.biomass_extent,
       CASE WHEN ext.extent2000 <> 0 THEN bio.biomass_extent / ext.extent2000 END AS biomass_per_ha
FROM ext JOIN bio ON ext.adm0 = bio.adm0 AND ext.adm1 = bio.adm1 AND ext.adm2 = bio.adm2
                 AND ext.tcd = bio.tcd
"""


def threshold_monotonicity_check(spark: SparkSession, source_dir: str,
                                 thresholds: Iterable[int] = DEFAULT_THRESHOLDS,
                                 rel: float = 1e-9, abs_tol: float = 1e-9) -> DataFrame:
    """Districts and years whose cumulative loss rises from one threshold to the
    next (impossible for non-negative data).  Consecutive thresholds are
    compared inside each wide row, so no self-join is needed."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    ts = th.normalize_thresholds(thresholds)
    wide = th.wide_threshold_sums(raw_loss, th.LOSS_KEYS, "thresh", {"area": "area_raw"}, ts,
                                  False)
    pairs = []
    for lo, hi in zip(ts, ts[1:]):
        a, b = F.col(th.wide_column("area", lo)), F.col(th.wide_column("area", hi))
        rises = ((F.col(th.MAX_DENSITY) > hi) & a.isNotNull() & b.isNotNull()
                 & (b - a > F.lit(rel) * F.greatest(F.abs(a), F.abs(b)) + F.lit(abs_tol)))
        pairs.append(F.when(rises, F.struct(F.lit(lo).alias("tcd_low"), F.lit(hi).alias("tcd_high"),
                                            a.alias("area_low"), b.alias("area_high"))))
    if not pairs:
        raise ValueError("at least two thresholds are needed")
    out = wide.select(*[F.col(k).alias(n) for k, n in zip(th.LOSS_KEYS, th.LOSS_KEY_NAMES)],
                      F.explode(F.array(*pairs)).alias("_p"))
    return out.where(F.col("_p").isNotNull()).select(*th.LOSS_KEY_NAMES, "_p.*")


THRESHOLD_MONOTONICITY_CHECK_SQL = """
WITH s AS (""" + LOSS_THRESHOLD_SUMS_SQL + """),
p(lo, hi) AS (VALUES (10, 15), (15, 20), (20, 25), (25, 30), (30, 50), (50, 75))
SELECT a.adm0, a.adm1, a.adm2, a.loss_yr, p.lo AS tcd_low, p.hi AS tcd_high,
       a.area_of_loss AS area_low, b.area_of_loss AS area_high
FROM s a JOIN p ON a.tcd = p.lo
JOIN s b ON a.adm0 IS NOT DISTINCT FROM b.adm0 AND a.adm1 IS NOT DISTINCT FROM b.adm1
        AND a.adm2 IS NOT DISTINCT FROM b.adm2 AND a.loss_yr IS NOT DISTINCT FROM b.loss_yr
        AND b.tcd = p.hi
WHERE a.area_of_loss IS NOT NULL AND b.area_of_loss IS NOT NULL
  AND b.area_of_loss - a.area_of_loss
      > 1e-9 * greatest(abs(a.area_of_loss), abs(b.area_of_loss)) + 1e-9
"""


def cumulative_loss_over_years(spark: SparkSession, source_dir: str,
                               thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """Running totals of loss and emissions per district and threshold over the
    loss years.  The window runs over wide rows (one per district and year),
    so one window pass covers every threshold."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    ts = th.normalize_thresholds(thresholds)
    wide = th.wide_threshold_sums(raw_loss.where(F.col("year").isNotNull()), th.LOSS_KEYS,
                                  "thresh", th.LOSS_MEASURES, ts, False)
    w = (Window.partitionBy("iso", "adm1", "adm2").orderBy("year")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = wide.select(
        "*",
        *[F.sum(th.wide_column(m, t)).over(w).alias(th.wide_column("cum_" + m, t))
          for m in th.LOSS_MEASURES for t in ts])
    long = th.unpivot_thresholds(
        running, [F.col(k).alias(n) for k, n in zip(th.LOSS_KEYS, th.LOSS_KEY_NAMES)], ts,
        exists=lambda t: F.col(th.MAX_DENSITY) > t,
        values=lambda t: [F.col(th.wide_column("area_of_loss", t)).alias("area_of_loss"),
                          F.col(th.wide_column("cum_area_of_loss", t)).alias("cum_area_of_loss"),
                          F.col(th.wide_column("cum_biomass", t)).alias("cum_biomass")],
    )
    return long.select("adm0", "adm1", "adm2", "tcd", "loss_yr", "area_of_loss",
                       "cum_area_of_loss", "cum_biomass")


CUMULATIVE_LOSS_OVER_YEARS_SQL = """
WITH s AS (""" + LOSS_THRESHOLD_SUMS_SQL + """)
SELECT adm0, adm1, adm2, tcd, loss_yr, area_of_loss,
       sum(area_of_loss) OVER w AS cum_area_of_loss,
       sum(biomass) OVER w AS cum_biomass
FROM s
WHERE loss_yr IS NOT NULL
WINDOW w AS (PARTITION BY adm0, adm1, adm2, tcd ORDER BY loss_yr
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def summed_values_coverage(spark: SparkSession, source_dir: str,
                           thresholds: Iterable[int] = DEFAULT_THRESHOLDS) -> DataFrame:
    """How much of the summed table lacks year-2000 extent or biomass, per
    country and threshold: districts with loss but no matching extent or
    biomass delivery show up here before their fractions go missing."""
    raw_loss, raw_extent, raw_biomass = tables(
        spark, source_dir, "raw_loss", "raw_extent", "raw_biomass")
    sv = th.summed_values(raw_loss, raw_extent, raw_biomass, thresholds)
    return sv.groupBy("adm0", "tcd").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.col("extent2000").isNull().cast("int")).cast("bigint").alias("n_without_extent"),
        F.sum(F.col("biomass_extent").isNull().cast("int")).cast("bigint")
        .alias("n_without_biomass"),
        F.sum(F.when(F.col("extent2000").isNull(), F.col("area_of_loss"))).alias("area_without_extent"))


SUMMED_VALUES_COVERAGE_SQL = """
WITH sv AS (""" + SUMMED_VALUES_BUILD_SQL + """)
SELECT adm0, tcd, count(*) AS n_rows,
       CAST(sum(CASE WHEN extent2000 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_without_extent,
       CAST(sum(CASE WHEN biomass_extent IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_without_biomass,
       sum(CASE WHEN extent2000 IS NULL THEN area_of_loss END) AS area_without_extent
FROM sv GROUP BY adm0, tcd
"""


def loss_rows_above(spark: SparkSession, source_dir: str, t: int = 10) -> DataFrame:
    """Loss rows whose density is strictly above ``t`` (the loss filter; a NULL
    density passes nothing).  The filter reaches the Parquet scan."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    return raw_loss.where(th.passes(F.col("thresh"), t, inclusive=False))


LOSS_ROWS_ABOVE_SQL = "SELECT * FROM raw_loss WHERE thresh > 10"


def extent_rows_at_least(spark: SparkSession, source_dir: str, t: int = 10) -> DataFrame:
    """Extent rows whose density is at or above ``t`` (the extent filter)."""
    (raw_extent,) = tables(spark, source_dir, "raw_extent")
    return raw_extent.where(th.passes(F.col("tcd"), t, inclusive=True))


EXTENT_ROWS_AT_LEAST_SQL = "SELECT * FROM raw_extent WHERE tcd >= 10"
