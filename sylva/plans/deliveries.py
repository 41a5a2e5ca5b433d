"""Reports on what repeated and corrected deliveries do to the loss figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylva.functions import utc_day
from sylva.operators import quality as q
from sylva.plans.common import tables


def loss_sum_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each country's summed loss is not from current cells.

    Every row is ``invalid``, a ``copy`` of another row, ``superseded`` by a later
    delivery of its cell, or ``current``.
    """
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    checked = raw_loss.withColumn("_reason", q.first_failure(q.raw_loss_rules()))
    columns = raw_loss.columns
    distinct = checked.where("_reason IS NULL").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    # The winners meet their rows again by all columns, so a cell delivered very often stays spread out.
    winners = q.latest_per_cell(distinct.select(*columns)).withColumn("_n", F.lit(0).cast("long"))
    rows = (distinct.withColumn("_wins", F.lit(False)).unionByName(winners.withColumn("_wins", F.lit(True)))
            .groupBy(*columns).agg(F.sum("_n").alias("_n"), F.max("_wins").alias("_wins")))
    parts = F.array(F.struct(F.when(F.col("_wins"), "current").otherwise("superseded").alias("category"),
                             F.lit(1).cast("long").alias("times")),
                    F.struct(F.lit("copy").alias("category"), (F.col("_n") - 1).alias("times")))
    measured = ("iso", "year", "area_raw", "emissions_raw")
    valid = rows.select(*measured, F.inline(parts)).where("times > 0")
    invalid = checked.where("_reason IS NOT NULL").select(
        *measured, F.lit("invalid").alias("category"), F.lit(1).cast("long").alias("times"))
    return valid.unionByName(invalid).groupBy("iso", "year", "category").agg(
        F.sum("times").alias("n_rows"), F.sum(F.col("area_raw") * F.col("times")).alias("area_ha"),
        F.sum(F.col("emissions_raw") * F.col("times")).alias("emissions"))


LOSS_SUM_AUDIT_SQL = """
WITH checked AS (
  SELECT *, coalesce(NOT regexp_full_match(iso, '[A-Z]{3}') OR adm1 IS NULL OR year IS NULL OR thresh IS NULL
                     OR area_raw IS NULL OR thresh < 0 OR thresh > 100 OR area_raw < 0 OR emissions_raw < 0, FALSE) AS bad
  FROM raw_loss),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY iso, adm1, adm2, year, thresh, area_raw, emissions_raw, tile_id,
                                            loaded_at) AS nth FROM checked WHERE NOT bad),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY iso, adm1, adm2, year, thresh
                               ORDER BY loaded_at DESC, area_raw DESC NULLS LAST, emissions_raw DESC NULLS LAST) AS place
  FROM numbered WHERE nth = 1),
labelled AS (
  SELECT iso, year, area_raw, emissions_raw, 'invalid' AS category FROM checked WHERE bad
  UNION ALL SELECT iso, year, area_raw, emissions_raw, 'copy' FROM numbered WHERE nth > 1
  UNION ALL SELECT iso, year, area_raw, emissions_raw, CASE WHEN place = 1 THEN 'current' ELSE 'superseded' END FROM ranked)
SELECT iso, year, category, count(*) AS n_rows, sum(area_raw) AS area_ha, sum(emissions_raw) AS emissions
FROM labelled GROUP BY iso, year, category
"""


def national_loss_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's yearly loss as it stood after every month of deliveries.

    Areas are summed anew for every month, not carried on as differences, so a huge
    value that is corrected later leaves no rounding error behind.
    """
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    cell = ("iso", "adm1", "adm2", "year", "thresh")
    rows = raw_loss.withColumn("month", F.trunc(utc_day("loaded_at"), "month"))
    # One value per calendar month, gathered inside the plan.
    months = rows.agg(F.array_sort(F.collect_set("month"))).scalar()
    known = (rows.groupBy(*cell, "month").agg(F.max(F.struct("loaded_at", "area_raw")).alias("last"))
             .select("iso", "adm1", "adm2", "year", "thresh", "month", F.col("last.area_raw").alias("area")))
    in_order = Window.partitionBy(*cell).orderBy("month")
    stood = known.select(
        "iso", "year", "month", "area", F.lead("month").over(in_order).alias("until"),
        F.lag("month").over(in_order).isNull().alias("new"),
        (~F.col("area").eqNullSafe(F.lag("area").over(in_order))).alias("differs"))
    # A value counts in every month until the cell's next delivery.
    each = (stood.withColumn("at", F.explode(months)).where("at >= month AND (until IS NULL OR at < until)")
            .withColumn("delivered", F.col("at") == F.col("month")))
    return (each.groupBy("iso", "year", F.col("at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_cells"),
                 F.count_if(F.col("delivered") & F.col("new")).alias("n_new"),
                 F.count_if(F.col("delivered") & ~F.col("new") & F.col("differs")).alias("n_revised"),
                 F.sum("area").alias("area_ha"), F.max("delivered").alias("delivered"))
            .where("delivered").drop("delivered"))


NATIONAL_LOSS_AS_KNOWN_SQL = """
WITH d AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS month FROM raw_loss),
ends AS (SELECT DISTINCT iso, year, month FROM d),
before AS (
  SELECT e.iso, e.year, e.month, d.adm1, d.adm2, d.thresh, d.area_raw,
         row_number() OVER (PARTITION BY e.iso, e.year, e.month, d.adm1, d.adm2, d.thresh
                            ORDER BY d.loaded_at DESC, d.area_raw DESC NULLS LAST) AS place
  FROM ends e JOIN d ON d.iso = e.iso AND d.year IS NOT DISTINCT FROM e.year AND d.month < e.month),
after AS (
  SELECT e.iso, e.year, e.month, d.adm1, d.adm2, d.thresh, d.area_raw,
         min(d.month) OVER (PARTITION BY e.iso, e.year, e.month, d.adm1, d.adm2, d.thresh) AS first_month,
         row_number() OVER (PARTITION BY e.iso, e.year, e.month, d.adm1, d.adm2, d.thresh
                            ORDER BY d.loaded_at DESC, d.area_raw DESC NULLS LAST) AS place
  FROM ends e JOIN d ON d.iso = e.iso AND d.year IS NOT DISTINCT FROM e.year AND d.month <= e.month),
revised AS (
  SELECT a.iso, a.year, a.month, count(*) AS n
  FROM after a JOIN before b ON a.place = 1 AND b.place = 1 AND a.iso = b.iso AND a.month = b.month
   AND a.year IS NOT DISTINCT FROM b.year AND a.adm1 IS NOT DISTINCT FROM b.adm1
   AND a.adm2 IS NOT DISTINCT FROM b.adm2 AND a.thresh IS NOT DISTINCT FROM b.thresh
   AND a.area_raw IS DISTINCT FROM b.area_raw
  GROUP BY a.iso, a.year, a.month),
totals AS (
  SELECT iso, year, month, count(*) AS n_cells, count(*) FILTER (first_month = month) AS n_new, sum(area_raw) AS area_ha
  FROM after WHERE place = 1 GROUP BY iso, year, month)
SELECT t.iso, t.year, t.month, t.n_cells, t.n_new, coalesce(r.n, 0) AS n_revised, t.area_ha
FROM totals t LEFT JOIN revised r ON t.iso = r.iso AND t.month = r.month AND t.year IS NOT DISTINCT FROM r.year
"""
