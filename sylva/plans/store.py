"""Jobs on the published long indicator table (the store).

The store is partitioned by ``indicator_id`` and kept as versions
(``sylva.sources.versions``): a job that changes it publishes all of its rows at
once, and readers see the rows before or after.  Such jobs take ``store_path``.
When none is given they publish into a fresh store under the session's work
folder, started from the ``indicator_store`` table of ``source_dir``, so the
source export is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import schemas
from sylva.operators import store as st
from sylva.operators.indicators import BUILTIN, builtin_indicators_shared
from sylva.plans import indicators as ind
from sylva.plans.common import output_dir, tables
from sylva.sources.sinks import overwrite_table, read_published
from sylva.sources.tables import SourceTables
from sylva.sources.versions import VersionedTable

LONG = schemas.INDICATORS
PARTITION = ("indicator_id",)


def published_store(spark: SparkSession, store_path: str) -> VersionedTable:
    """The store at ``store_path``, to read or to change."""
    return VersionedTable(spark, store_path, LONG, "indicator_id")


def open_store(spark: SparkSession, source_dir: str, store_path: str | None,
               label: str) -> VersionedTable:
    """The store to change; a fresh copy of the source export if no path is given."""
    if store_path:
        return published_store(spark, store_path)
    table = published_store(spark, output_dir(spark, None, label) + "/indicator_store")
    (store,) = tables(spark, source_dir, "indicator_store")
    table.append(store)
    return table


def indicator_store_append(spark: SparkSession, source_dir: str,
                           store_path: str | None = None) -> DataFrame:
    """Append a fresh build of indicator 4 (region level, the regular load)
    to the store with no duplicate check: a rerun appends the rows again."""
    table = open_store(spark, source_dir, store_path, "store-append")
    return table.rows_of(table.append(ind.builtin_rows(spark, source_dir, 4, "subnat")))


INDICATOR_STORE_APPEND_SQL = ("SELECT * FROM indicator_store\nUNION ALL\n"
                              + ind.INDICATOR_BIOMASS_SUBNATIONAL_SQL)


def indicator_store_replace(spark: SparkSession, source_dir: str,
                            store_path: str | None = None) -> DataFrame:
    """Publish a full build of the indicators, replacing whole indicators.

    All loaded ids change in one version, so a rerun or a restart gives the same
    table and readers never miss an indicator or see half of one.  Ids that are
    not loaded keep their rows as they are.
    """
    table = open_store(spark, source_dir, store_path, "store-replace")
    return table.rows_of(table.replace(ind.all_indicators(spark, source_dir)))


LOADABLE = (*BUILTIN, 5)
REGULAR_LOADS = ((4, "subnat"), (5, "subnat"))


def load_indicators(spark: SparkSession, source_dir: str, loads: Sequence[tuple[int, str]] = REGULAR_LOADS,
                    target: str | None = None) -> DataFrame:
    """Build the chosen indicators at the chosen levels and append them to the long table at ``target``.

    ``loads`` lists pairs of indicator id and level (``nat`` or ``subnat``).  All are
    checked, and the stored definitions they need looked up, before any row is written;
    then the rows of all loads become visible at once.  There is no duplicate check.
    """
    for indicator_id, level in loads:
        if indicator_id not in LOADABLE:
            raise ValueError(f"indicator {indicator_id} is unknown; known are {', '.join(map(str, sorted(LOADABLE)))}")
        if level not in ("nat", "subnat"):
            raise ValueError(f"admin level must be 'nat' or 'subnat', got {level!r}")
    src = SourceTables(spark, source_dir)
    parts = [ind.builtin_rows(spark, source_dir, i, level, src) if i in BUILTIN
             else ind.template_rows(spark, source_dir, i, level, src=src) for i, level in loads]
    table = open_store(spark, source_dir, target, "load-indicators")
    if parts:
        table.append(reduce(DataFrame.unionByName, parts))
    return table.read()


LOAD_INDICATORS_SQL = "\nUNION ALL\n".join([
    "SELECT * FROM indicator_store", ind.INDICATOR_BIOMASS_SUBNATIONAL_SQL, ind.INDICATOR_TEMPLATE_SUBNATIONAL_SQL])


def rewrite_store(spark: SparkSession, store_path: str, repair) -> DataFrame:
    """Publish the store's rows after a repair as its next version."""
    table = published_store(spark, store_path)
    base = table.version()
    return table.rows_of(table.rewrite(repair(table.rows_of(base)), base))


def _repair_job(spark: SparkSession, source_dir: str, store_path: str | None,
                out_dir: str | None, repair, label: str) -> DataFrame:
    if store_path:
        return rewrite_store(spark, store_path, repair)
    (store,) = tables(spark, source_dir, "indicator_store")
    path = output_dir(spark, out_dir, label)
    overwrite_table(repair(store), path, PARTITION, schema=LONG)
    return read_published(spark, path, LONG)


def indicator_store_dedupe(spark: SparkSession, source_dir: str, store_path: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Rewrite the store without exactly repeated rows (all ten columns).

    With ``store_path`` the published store is repaired; otherwise
    the source export is repaired into ``out_dir``.
    """
    return _repair_job(spark, source_dir, store_path, out_dir, st.dedupe, "store-dedupe")


INDICATOR_STORE_DEDUPE_SQL = "SELECT DISTINCT * FROM indicator_store"


def indicator_store_normalize(spark: SparkSession, source_dir: str,
                              store_path: str | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """Rewrite the store with legacy ``'null'`` texts and ``<code>None`` region
    keys repaired to NULL (in place with ``store_path``, as for dedupe)."""
    return _repair_job(spark, source_dir, store_path, out_dir, st.normalize, "store-normalize")


INDICATOR_STORE_NORMALIZE_SQL = """
SELECT iso, admin0_name, boundary, indicator_id, thresh, year, value,
       CASE WHEN lower(regexp_replace(text_value, '^\\s+|\\s+$', '', 'g')) = 'null' THEN NULL
            ELSE text_value END AS text_value,
       CASE WHEN iso_and_subnat = iso || 'None' THEN NULL ELSE iso_and_subnat END
         AS iso_and_subnat,
       sub_nat_id
FROM indicator_store
"""


def indicator_store_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional values against national values for indicators 1, 3 and 4."""
    (store,) = tables(spark, source_dir, "indicator_store")
    return st.consistency(store)


INDICATOR_STORE_CONSISTENCY_SQL = """
WITH s AS (
  SELECT *, (sub_nat_id IS NULL AND iso_and_subnat = iso) AS nat,
         (sub_nat_id IS NOT NULL) AS reg
  FROM indicator_store WHERE indicator_id IN (1, 3, 4)),
g AS (
  SELECT iso, boundary, indicator_id, thresh, year,
         sum(CASE WHEN nat THEN 1 ELSE 0 END) AS n_nat,
         sum(CASE WHEN reg THEN 1 ELSE 0 END) AS n_reg,
         sum(CASE WHEN nat THEN value END) AS national_value,
         sum(CASE WHEN reg THEN value END) AS regions_value,
         count(DISTINCT CASE WHEN reg THEN sub_nat_id END) AS n_regions
  FROM s GROUP BY iso, boundary, indicator_id, thresh, year)
SELECT iso, boundary, indicator_id, thresh, year, national_value, regions_value, n_regions,
       coalesce(national_value IS NOT NULL AND regions_value IS NOT NULL
                AND abs(national_value - regions_value)
                    <= 1e-6 * greatest(abs(national_value), abs(regions_value)), false)
         AS consistent
FROM g WHERE n_nat > 0 AND n_reg > 0
"""


def indicator_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per listed country and published indicator, zeros included."""
    store, countries = tables(spark, source_dir, "indicator_store", "countries")
    return st.coverage(store, countries)


INDICATOR_COVERAGE_SQL = """
WITH pairs AS (
  SELECT c.iso, i.indicator_id
  FROM (SELECT DISTINCT iso FROM countries) c
  CROSS JOIN (SELECT DISTINCT indicator_id FROM indicator_store) i),
counts AS (
  SELECT iso, indicator_id,
         sum(CASE WHEN sub_nat_id IS NULL AND iso_and_subnat = iso THEN 1 ELSE 0 END) AS n_nat,
         sum(CASE WHEN sub_nat_id IS NOT NULL THEN 1 ELSE 0 END) AS n_reg,
         count(DISTINCT sub_nat_id) AS n_regions
  FROM indicator_store GROUP BY iso, indicator_id)
SELECT p.iso, p.indicator_id, CAST(coalesce(n_nat, 0) AS BIGINT) AS n_national,
       CAST(coalesce(n_reg, 0) AS BIGINT) AS n_regional,
       CAST(coalesce(n_regions, 0) AS BIGINT) AS n_regions
FROM pairs p LEFT JOIN counts c ON p.iso = c.iso AND p.indicator_id = c.indicator_id
"""


def indicator_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare a fresh build of indicators 1, 3 and 4 with the store."""
    year_values, extent_values, countries, store = tables(
        spark, source_dir, "year_values", "extent_values", "countries", "indicator_store")
    parts = (builtin_indicators_shared(year_values, countries, [BUILTIN[1]])
             + builtin_indicators_shared(extent_values, countries, [BUILTIN[3], BUILTIN[4]]))
    fresh = parts[0]
    for part in parts[1:]:
        fresh = fresh.unionByName(part)
    return st.changes(fresh, store.where(F.col("indicator_id").isin(1, 3, 4)))


INDICATOR_CHANGES_SQL = """
WITH fresh AS (
""" + "\nUNION ALL\n".join([ind.INDICATOR_LOSS_NATIONAL_SQL, ind.INDICATOR_LOSS_SUBNATIONAL_SQL,
                           ind.INDICATOR_EXTENT_NATIONAL_SQL, ind.INDICATOR_EXTENT_SUBNATIONAL_SQL,
                           ind.INDICATOR_BIOMASS_NATIONAL_SQL,
                           ind.INDICATOR_BIOMASS_SUBNATIONAL_SQL]) + """),
n AS (
  SELECT indicator_id, iso, boundary, thresh, year, iso_and_subnat,
         (count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value))) AS d,
         min(value) AS v
  FROM fresh GROUP BY indicator_id, iso, boundary, thresh, year, iso_and_subnat),
o AS (
  SELECT indicator_id, iso, boundary, thresh, year, iso_and_subnat,
         (count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value))) AS d,
         min(value) AS v
  FROM indicator_store WHERE indicator_id IN (1, 3, 4)
  GROUP BY indicator_id, iso, boundary, thresh, year, iso_and_subnat),
j AS (
  SELECT coalesce(n.indicator_id, o.indicator_id) AS indicator_id,
         CASE WHEN n.d IS NOT NULL THEN n.iso ELSE o.iso END AS iso,
         CASE WHEN n.d IS NOT NULL THEN n.boundary ELSE o.boundary END AS boundary,
         CASE WHEN n.d IS NOT NULL THEN n.thresh ELSE o.thresh END AS thresh,
         CASE WHEN n.d IS NOT NULL THEN n.year ELSE o.year END AS year,
         CASE WHEN n.d IS NOT NULL THEN n.iso_and_subnat ELSE o.iso_and_subnat END
           AS iso_and_subnat,
         n.d AS nd, n.v AS nv, o.d AS od, o.v AS ov
  FROM n FULL OUTER JOIN o
    ON n.indicator_id IS NOT DISTINCT FROM o.indicator_id AND n.iso IS NOT DISTINCT FROM o.iso
   AND n.boundary IS NOT DISTINCT FROM o.boundary AND n.thresh IS NOT DISTINCT FROM o.thresh
   AND n.year IS NOT DISTINCT FROM o.year
   AND n.iso_and_subnat IS NOT DISTINCT FROM o.iso_and_subnat)
SELECT indicator_id, iso, boundary, thresh, year, iso_and_subnat,
       CASE WHEN od THEN ov END AS old_value, CASE WHEN nd THEN nv END AS new_value,
       CASE WHEN (nd IS NOT NULL AND NOT nd) OR (od IS NOT NULL AND NOT od) THEN 'ambiguous'
            WHEN od IS NULL THEN 'added' WHEN nd IS NULL THEN 'removed' ELSE 'changed' END
         AS change
FROM j
WHERE NOT coalesce(nd AND od AND ((nv IS NULL AND ov IS NULL)
                   OR abs(nv - ov) <= 1e-9 * greatest(abs(nv), abs(ov))), false)
"""


INDICATOR_STORE_REPLACE_SQL = (
    "WITH fresh AS (" + ind.ALL_INDICATORS_SQL + ")\n"
    "SELECT * FROM indicator_store WHERE indicator_id NOT IN (SELECT indicator_id FROM fresh)\n"
    "UNION ALL\nSELECT * FROM fresh")


def place_profiles(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the long table as JSON, one record per place, boundary and threshold with every indicator's series.

    Rows whose region key ends in 'None' name no region and are left out.
    """
    (rows,) = tables(spark, source_dir, "indicator_store")
    names = rows.groupBy("iso").agg(F.max("admin0_name").alias("admin0_name"))
    place = ("iso", "iso_and_subnat", "boundary", "thresh")
    values = (rows.where(F.col("iso_and_subnat") != F.concat("iso", F.lit("None")))
              .groupBy(*place, "indicator_id", "year").agg(F.max("value").alias("value")))
    # A place has one point per indicator and year, so its record stays small.
    series = values.groupBy(*place, "indicator_id").agg(F.array_sort(F.collect_list(F.struct("year", "value"))).alias("points"))
    records = series.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("indicator_id", "points"))).alias("series"))
    profiles = records.join(names, "iso").select(*place, "admin0_name", "series")
    path = f"{output_dir(spark, out_dir, 'place-profiles')}/place_profiles"
    profiles.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(profiles.schema).json(path)
