"""Data-quality jobs: validated ingest, duplicates, country codes, deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sylva import schemas
from sylva.operators import quality as q
from sylva.plans.common import output_dir, tables
from sylva.sources.buckets import BucketedTable
from sylva.sources.sinks import overwrite_table, read_published
from sylva.sources.tables import check_file_schema, read_delivered, table_path

# Ingest -------------------------------------------------------------------------

_REASON = T.StructField("reason", T.StringType())

_RULES = {
    "raw_loss": q.raw_loss_rules,
    "raw_extent": q.raw_extent_rules,
    "raw_biomass": q.raw_biomass_rules,
    "year_values": q.year_values_rules,
    "extent_values": q.extent_values_rules,
}


def write_validated(validated: DataFrame, path: str) -> None:
    """Write valid and invalid rows in one pass over the input.

    The output is partitioned by ``status`` and ``reason``, so neither is
    stored in the data files: ``<path>/status=clean`` is the clean table
    (the table's own columns only) and ``<path>/status=quarantine`` the
    quarantine, one folder per reason.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    overwrite_table(validated.withColumn("status", status), path, ["status", "reason"])


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table: valid rows, without a reason column."""
    clean = spark.read.option("basePath", f"{path}/status=clean").parquet(f"{path}/status=clean")
    return clean.drop("reason")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine: invalid rows with their reason."""
    return spark.read.parquet(f"{path}/status=quarantine")


def ingest(spark: SparkSession, source_dir: str, table: str,
           out_dir: str | None = None) -> DataFrame:
    """Read a table with its declared schema (any file that does not fit fails
    the job), validate every row, and publish the clean and quarantine
    tables.  Returns every row once with its reason."""
    df = read_delivered(spark, source_dir, table)
    path = output_dir(spark, out_dir, f"ingest-{table}")
    write_validated(q.validate(df, _RULES[table]()), path)
    return read_published(spark, path, T.StructType([*schemas.TABLES[table].fields, _REASON]))


def raw_loss_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate delivered loss rows into clean and quarantine tables."""
    return ingest(spark, source_dir, "raw_loss", out_dir)


def raw_extent_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate extent rows into clean and quarantine tables."""
    return ingest(spark, source_dir, "raw_extent", out_dir)


def raw_biomass_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate biomass rows into clean and quarantine tables."""
    return ingest(spark, source_dir, "raw_biomass", out_dir)


def year_values_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the yearly loss collection table."""
    return ingest(spark, source_dir, "year_values", out_dir)


def extent_values_ingest(spark: SparkSession, source_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Validate the extent and biomass collection table."""
    return ingest(spark, source_dir, "extent_values", out_dir)


_CODE = "({c} IS NULL OR NOT regexp_full_match({c}, '[A-Z]{{3}}'))"
_DENSITY = "({c} IS NULL OR {c} < 0 OR {c} > 100)"
_MISSING_NEG = "({c} IS NULL OR {c} < 0)"
_BOUNDARY = ("(boundary_name IS NULL OR boundary_name = '' OR boundary_name <> lower(boundary_name)"
             " OR regexp_matches(boundary_name, '^\\s|\\s$'))")

RAW_LOSS_INGEST_SQL = f"""
SELECT *, CASE WHEN {_CODE.format(c='iso')} THEN 'iso' WHEN adm1 IS NULL THEN 'adm1'
               WHEN year IS NULL THEN 'year' WHEN {_DENSITY.format(c='thresh')} THEN 'thresh'
               WHEN {_MISSING_NEG.format(c='area_raw')} THEN 'area'
               WHEN emissions_raw < 0 THEN 'emissions' END AS reason
FROM raw_loss
"""
RAW_EXTENT_INGEST_SQL = f"""
SELECT *, CASE WHEN {_CODE.format(c='adm0')} THEN 'adm0' WHEN adm1 IS NULL THEN 'adm1'
               WHEN {_DENSITY.format(c='tcd')} THEN 'tcd'
               WHEN {_MISSING_NEG.format(c='extent')} THEN 'extent' END AS reason
FROM raw_extent
"""
RAW_BIOMASS_INGEST_SQL = f"""
SELECT *, CASE WHEN {_CODE.format(c='adm0')} THEN 'adm0' WHEN adm1 IS NULL THEN 'adm1'
               WHEN {_DENSITY.format(c='tcd')} THEN 'tcd'
               WHEN {_MISSING_NEG.format(c='biomass')} THEN 'biomass' END AS reason
FROM raw_biomass
"""
YEAR_VALUES_INGEST_SQL = f"""
SELECT *, CASE WHEN {_CODE.format(c='iso')} THEN 'iso' WHEN {_BOUNDARY} THEN 'boundary'
               WHEN {_DENSITY.format(c='thresh')} THEN 'thresh' WHEN year IS NULL THEN 'year'
               WHEN {_MISSING_NEG.format(c='area_ha')} THEN 'area' END AS reason
FROM year_values
"""
EXTENT_VALUES_INGEST_SQL = f"""
SELECT *, CASE WHEN {_CODE.format(c='iso')} THEN 'iso' WHEN {_BOUNDARY} THEN 'boundary'
               WHEN {_DENSITY.format(c='thresh')} THEN 'thresh'
               WHEN {_MISSING_NEG.format(c='extent_ha')} THEN 'extent'
               WHEN biomassextent_mg < 0 THEN 'biomass' END AS reason
FROM extent_values
"""


def countries_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one row per country code with a cleaned name and a status that
    flags repeated and conflicting listings."""
    (countries,) = tables(spark, source_dir, "countries")
    path = output_dir(spark, out_dir, "countries")
    overwrite_table(q.clean_country_list(countries), path)
    return read_published(spark, path).select("iso", "name_english", "n_rows", "status")


COUNTRIES_INGEST_SQL = """
WITH c AS (SELECT iso, regexp_replace(name_english, '^\\s+|\\s+$', '', 'g') AS cn FROM countries),
g AS (
  SELECT iso, count(*) AS n_rows,
         count(DISTINCT cn) + max(CASE WHEN cn IS NULL THEN 1 ELSE 0 END) AS n_names,
         max(cn) AS name
  FROM c GROUP BY iso)
SELECT iso, CASE WHEN n_names = 1 THEN name END AS name_english, n_rows,
       CASE WHEN n_names = 1 THEN CASE WHEN n_rows = 1 THEN 'ok' ELSE 'repeated' END
            ELSE 'conflict' END AS status
FROM g
"""


# Reports on raw tables -------------------------------------------------------------

_FACT_TABLES = (("raw_loss", "iso"), ("raw_extent", "adm0"), ("raw_biomass", "adm0"),
                ("year_values", "iso"), ("extent_values", "iso"))


def raw_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact repeated rows per raw and collection table."""
    parts = [q.duplicate_summary(df, name)
             for (name, _), df in zip(_FACT_TABLES,
                                      tables(spark, source_dir, *[n for n, _ in _FACT_TABLES]))]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(count(*) AS BIGINT) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) AS g"""
    for name, _ in _FACT_TABLES)


def unmatched_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes used in fact tables that the country list lacks."""
    (countries,) = tables(spark, source_dir, "countries")
    frames = tables(spark, source_dir, *[n for n, _ in _FACT_TABLES])
    parts = [q.unmatched_codes(df, code, countries, name)
             for (name, code), df in zip(_FACT_TABLES, frames)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


UNMATCHED_COUNTRY_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, {code} AS iso, count(*) AS n_rows
FROM {name} t WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.iso = t.{code})
GROUP BY {code}"""
    for name, code in _FACT_TABLES)


def raw_loss_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss cells delivered more than once, with arrival times and area spread."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    return q.redeliveries(raw_loss)


RAW_LOSS_REDELIVERIES_SQL = """
SELECT iso, adm1, adm2, year, thresh, count(*) AS n_rows,
       count(DISTINCT loaded_at) AS n_deliveries, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, min(area_raw) AS min_area, max(area_raw) AS max_area
FROM raw_loss
GROUP BY iso, adm1, adm2, year, thresh
HAVING count(DISTINCT loaded_at) >= 2
"""


def upsert_current_cells(spark: SparkSession, current_path: str, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries into the current-cell table at ``current_path``.

    Only the buckets of districts that the deliveries touch are rebuilt, and all
    change at once.  Keeping the latest row per cell is idempotent and
    independent of order, so rerunning ends in the same table.
    """
    rows = deliveries.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_LOSS.fields])
    cells = BucketedTable(spark, current_path, schemas.RAW_LOSS, ("iso", "adm1", "adm2"))
    cells.change(rows, lambda current: q.upsert_latest(current, rows))
    return cells.read()


def raw_loss_upsert_latest(spark: SparkSession, source_dir: str,
                           current_path: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Merge loss deliveries into the current-cell table (one row per cell, a
    later delivery replacing an earlier one).

    ``current_path`` is the published current-cell table; without it the
    table starts empty below ``out_dir``.
    """
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    base = output_dir(spark, out_dir, "raw-loss-current")
    return upsert_current_cells(spark, current_path or base + "/current", raw_loss)


RAW_LOSS_UPSERT_LATEST_SQL = """
SELECT iso, adm1, adm2, year, thresh, area_raw, emissions_raw, tile_id, loaded_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY iso, adm1, adm2, year, thresh
      ORDER BY loaded_at DESC, area_raw DESC NULLS LAST, emissions_raw DESC NULLS LAST,
               tile_id DESC NULLS LAST) AS rn
  FROM raw_loss) AS r
WHERE rn = 1
"""


def emissions_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every loss row with missing emissions filled from a per-country,
    per-density-class emission factor."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    path = output_dir(spark, None, "emission-factors")
    overwrite_table(q.emission_factors(raw_loss), path)
    return q.fill_emissions(raw_loss, spark.read.parquet(path))


EMISSIONS_GAP_FILL_SQL = """
WITH f AS (
  SELECT iso, thresh, sum(emissions_raw) / sum(area_raw) AS factor
  FROM raw_loss WHERE area_raw > 0 AND emissions_raw >= 0
  GROUP BY iso, thresh)
SELECT r.*,
       CASE WHEN r.emissions_raw IS NOT NULL THEN r.emissions_raw
            WHEN r.area_raw IS NOT NULL AND f.factor IS NOT NULL THEN r.area_raw * f.factor
       END AS emissions_filled,
       (r.emissions_raw IS NULL AND r.area_raw IS NOT NULL AND f.factor IS NOT NULL) AS filled
FROM raw_loss r LEFT JOIN f ON r.iso = f.iso AND r.thresh IS NOT DISTINCT FROM f.thresh
"""


def emission_factor_table(spark: SparkSession, source_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Publish the emission factors the gap fill uses: emissions per hectare
    per country and density class, from rows with a positive area and a
    non-negative emission, with the number of rows behind each factor."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    training = raw_loss.where((F.col("area_raw") > 0) & (F.col("emissions_raw") >= 0))
    factors = training.groupBy("iso", "thresh").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("area_raw").alias("area"),
        F.sum("emissions_raw").alias("emissions"),
        (F.sum("emissions_raw") / F.sum("area_raw")).alias("factor"))
    path = output_dir(spark, out_dir, "emission-factors")
    overwrite_table(factors, path)
    return read_published(spark, path).select("iso", "thresh", "n_rows", "area", "emissions",
                                              "factor")


EMISSION_FACTOR_TABLE_SQL = """
SELECT iso, thresh, count(*) AS n_rows, sum(area_raw) AS area, sum(emissions_raw) AS emissions,
       sum(emissions_raw) / sum(area_raw) AS factor
FROM raw_loss WHERE area_raw > 0 AND emissions_raw >= 0
GROUP BY iso, thresh
"""


def tile_delivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered tile: rows, cells, cells delivered more than once, and the
    first and last delivery time, to follow raster deliveries tile by tile."""
    (raw_loss,) = tables(spark, source_dir, "raw_loss")
    per_cell = raw_loss.groupBy("tile_id", *q.CELL).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("loaded_at").alias("_deliveries"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    return per_cell.groupBy("tile_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.sum((F.col("_deliveries") > 1).cast("int")).cast("bigint").alias("n_redelivered_cells"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))


TILE_DELIVERY_REPORT_SQL = """
WITH c AS (
  SELECT tile_id, iso, adm1, adm2, year, thresh, count(*) AS n,
         count(DISTINCT loaded_at) AS d, min(loaded_at) AS f, max(loaded_at) AS l
  FROM raw_loss GROUP BY tile_id, iso, adm1, adm2, year, thresh)
SELECT tile_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_cells,
       CAST(sum(CASE WHEN d > 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_redelivered_cells,
       min(f) AS first_loaded_at, max(l) AS last_loaded_at
FROM c GROUP BY tile_id
"""


def scan_table(spark: SparkSession, source_dir: str, name: str = "raw_loss") -> DataFrame:
    """Every row and column of any named input table.

    A table with a declared schema must hold the declared columns; columns
    beyond them are returned too.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    if name in schemas.TABLES:
        check_file_schema(df.schema, schemas.TABLES[name])
    return df


SCAN_TABLE_SQL = "SELECT * FROM raw_loss"
