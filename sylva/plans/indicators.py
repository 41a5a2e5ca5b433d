"""Indicator jobs: built-in sums, stored templates, derived tables, the whole table.

Every job shapes its rows into the long indicator table
(``sylva.schemas.INDICATORS``) and appends them to a table partitioned by
``indicator_id`` below ``out_dir``; it returns the rows it published.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva import schemas
from sylva.operators import definitions as defs
from sylva.operators.indicators import (
    BUILTIN, aggregate_measure, builtin_indicator, builtin_indicators_shared, rollup_view,
    to_long_rows,
)
from sylva.plans.common import output_dir, tables
from sylva.sources.sinks import append_rows, overwrite_table, read_published, replace_partitions
from sylva.sources.tables import SourceTables

LONG = schemas.INDICATORS
PARTITION = ("indicator_id",)
# Inputs stored SQL may read by name.
SQL_INPUTS = ("raw_loss", "raw_extent", "raw_biomass", "year_values", "extent_values",
              "countries")


def _publish_append(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    append_rows(rows, path, PARTITION, schema=LONG)
    return read_published(spark, path, LONG)


# Built-in indicators 1, 3 and 4 -----------------------------------------------------

def builtin_rows(spark: SparkSession, source_dir: str, indicator_id: int,
                 level: str, src: SourceTables | None = None) -> DataFrame:
    """Long-table rows of built-in indicator 1, 3 or 4 at one level."""
    spec = BUILTIN[indicator_id]
    src = src or SourceTables(spark, source_dir)
    collection, countries = src.get(spec.table, "countries")
    return builtin_indicator(collection, countries, spec, level)


def builtin_job(spark: SparkSession, source_dir: str, indicator_id: int, level: str,
                out_dir: str | None = None) -> DataFrame:
    """Build indicator 1, 3 or 4 at one level and append it to the long table."""
    path = output_dir(spark, out_dir, f"indicators-{indicator_id}-{level}")
    return _publish_append(spark, builtin_rows(spark, source_dir, indicator_id, level), path)


def indicator_loss_national(spark: SparkSession, source_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Indicator 1 per country: loss area by boundary, threshold and year."""
    return builtin_job(spark, source_dir, 1, "nat", out_dir)


def indicator_loss_subnational(spark: SparkSession, source_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Indicator 1 per region: loss area by boundary, threshold and year."""
    return builtin_job(spark, source_dir, 1, "subnat", out_dir)


def indicator_extent_national(spark: SparkSession, source_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Indicator 3 per country: tree-cover extent by boundary and threshold."""
    return builtin_job(spark, source_dir, 3, "nat", out_dir)


def indicator_extent_subnational(spark: SparkSession, source_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Indicator 3 per region: tree-cover extent by boundary and threshold."""
    return builtin_job(spark, source_dir, 3, "subnat", out_dir)


def indicator_biomass_national(spark: SparkSession, source_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Indicator 4 per country: biomass stock by boundary and threshold."""
    return builtin_job(spark, source_dir, 4, "nat", out_dir)


def indicator_biomass_subnational(spark: SparkSession, source_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Indicator 4 per region: biomass stock by boundary and threshold."""
    return builtin_job(spark, source_dir, 4, "subnat", out_dir)


_BUILTIN_SQL = """
SELECT r.iso, c.name_english AS admin0_name, r.boundary_name AS boundary,
       {id} AS indicator_id, r.thresh2 AS thresh, {year} AS year, r.value,
       CAST(NULL AS VARCHAR) AS text_value, {key} AS iso_and_subnat, {region} AS sub_nat_id
FROM (
  SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh2, boundary_name{cols},
         CAST(sum({measure}) AS DOUBLE) AS value
  FROM {table}
  GROUP BY iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END, boundary_name{cols}
) AS r
JOIN countries c ON r.iso = c.iso
"""
_NAT = dict(key="r.iso", region="CAST(NULL AS INTEGER)")
_SUB = dict(key="r.iso || CAST(r.adm1 AS VARCHAR)", region="r.adm1")

INDICATOR_LOSS_NATIONAL_SQL = _BUILTIN_SQL.format(
    id=1, year="r.year", cols=", year", measure="area_ha", table="year_values", **_NAT)
INDICATOR_LOSS_SUBNATIONAL_SQL = _BUILTIN_SQL.format(
    id=1, year="r.year", cols=", adm1, year", measure="area_ha", table="year_values", **_SUB)
INDICATOR_EXTENT_NATIONAL_SQL = _BUILTIN_SQL.format(
    id=3, year="0", cols="", measure="extent_ha", table="extent_values", **_NAT)
INDICATOR_EXTENT_SUBNATIONAL_SQL = _BUILTIN_SQL.format(
    id=3, year="0", cols=", adm1", measure="extent_ha", table="extent_values", **_SUB)
INDICATOR_BIOMASS_NATIONAL_SQL = _BUILTIN_SQL.format(
    id=4, year="0", cols="", measure="biomassextent_mg", table="extent_values", **_NAT)
INDICATOR_BIOMASS_SUBNATIONAL_SQL = _BUILTIN_SQL.format(
    id=4, year="0", cols=", adm1", measure="biomassextent_mg", table="extent_values", **_SUB)


def tagged_sums(spark: SparkSession, source_dir: str, indicator_id: int = 4,
                level: str = "subnat") -> DataFrame:
    """A built-in indicator's grouped sums with its constants added (recoded
    threshold, indicator id), before the country name and long-table shape."""
    spec = BUILTIN[indicator_id]
    (collection,) = tables(spark, source_dir, spec.table)
    return aggregate_measure(collection, spec.measure, indicator_id, level, spec.yearly)


TAGGED_SUMS_SQL = """
SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh2, boundary_name, adm1,
       CAST(sum(biomassextent_mg) AS DOUBLE) AS value, 4 AS indicator_id
FROM extent_values
GROUP BY iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END, boundary_name, adm1
"""


# Stored templates -------------------------------------------------------------------

def template_rows(spark: SparkSession, source_dir: str, indicator_id: int, level: str,
                  yearly: bool = False, src: SourceTables | None = None,
                  text: str | None = None) -> DataFrame:
    """Run the stored template of an id at a level and shape long-table rows.

    ``text`` is the template when the caller has already looked it up.
    """
    if level not in ("nat", "subnat"):
        raise ValueError(f"admin level must be 'nat' or 'subnat', got {level!r}")
    src = src or SourceTables(spark, source_dir)
    src.register(SQL_INPUTS)
    result = defs.run_template(spark, src["indicator_queries"], indicator_id, level, yearly,
                               text=text)
    return to_long_rows(result, src["countries"], level, yearly)


def stored_template_indicator(spark: SparkSession, source_dir: str, indicator_id: int = 6,
                              level: str = "subnat", yearly: bool = False,
                              out_dir: str | None = None) -> DataFrame:
    """Run any templated indicator and append its rows to the long table.

    Unknown levels, a missing or ambiguous definition, and a result without
    the required columns all fail before anything is written.
    """
    rows = template_rows(spark, source_dir, indicator_id, level, yearly)
    path = output_dir(spark, out_dir, f"indicators-template-{indicator_id}-{level}")
    return _publish_append(spark, rows, path)


def indicator_template_national(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Indicator 5 per country from its stored template."""
    return stored_template_indicator(spark, source_dir, 5, "nat", False, out_dir)


def indicator_template_subnational(spark: SparkSession, source_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Indicator 5 per region from its stored template."""
    return stored_template_indicator(spark, source_dir, 5, "subnat", False, out_dir)


_TEMPLATE_SQL = """
SELECT r.iso, c.name_english AS admin0_name, r.boundary_name AS boundary,
       r.indicator_id, r.thresh2 AS thresh, 0 AS year, r.value,
       CAST(NULL AS VARCHAR) AS text_value, {key} AS iso_and_subnat, {region} AS sub_nat_id
FROM (
  SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh2, boundary_name{cols},
         {value} AS value, {id} AS indicator_id
  FROM extent_values
  {where}
  GROUP BY iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END, boundary_name{cols}
) AS r
JOIN countries c ON r.iso = c.iso
"""
_BIOMASS_PER_HA = ("CAST(sum(biomassextent_mg) AS DOUBLE) "
                   "/ nullif(CAST(sum(extent_ha) AS DOUBLE), 0)")

INDICATOR_TEMPLATE_NATIONAL_SQL = _TEMPLATE_SQL.format(
    id=5, cols="", value=_BIOMASS_PER_HA, where="", **_NAT)
INDICATOR_TEMPLATE_SUBNATIONAL_SQL = _TEMPLATE_SQL.format(
    id=5, cols=", adm1", value=_BIOMASS_PER_HA, where="", **_SUB)
STORED_TEMPLATE_INDICATOR_SQL = _TEMPLATE_SQL.format(
    id=6, cols=", adm1", value="CAST(sum(extent_ha) AS DOUBLE) / 1000",
    where="WHERE boundary_name <> 'admin'", **_SUB)


# The long table and derived tables ---------------------------------------------------

def base_indicator_rows(spark: SparkSession, source_dir: str,
                        src: SourceTables | None = None) -> DataFrame:
    """Ids 1, 3, 4 (built in) and 5 (templated) at both levels, stacked with
    repeats kept, in the order the long table is built.

    Each collection table is aggregated once at region level for all of its
    built-in indicators; country level is summed from the regional rows.
    """
    src = src or SourceTables(spark, source_dir)
    year_values, extent_values, countries = src.get("year_values", "extent_values", "countries")
    loss_parts = builtin_indicators_shared(year_values, countries, [BUILTIN[1]])
    extent_parts = builtin_indicators_shared(extent_values, countries, [BUILTIN[3], BUILTIN[4]])
    parts = loss_parts + extent_parts
    texts = defs.select_templates(src["indicator_queries"], 5, ("nat", "subnat"))
    for level in ("nat", "subnat"):
        parts.append(template_rows(spark, source_dir, 5, level, src=src, text=texts[level]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _prepare_views(spark: SparkSession, src: SourceTables, path: str) -> DataFrame:
    """Publish ids 1, 3, 4 and 5 at ``path`` and expose them, and the inputs,
    to stored SQL; then (re)register the derived tables.  Returns the listing
    of registered derived tables."""
    overwrite_table(base_indicator_rows(spark, src.source_dir, src), path, PARTITION, schema=LONG)
    read_published(spark, path, LONG).createOrReplaceTempView("indicators")
    src.register(SQL_INPUTS)
    defs.drop_definition_views(spark)
    return defs.register_definition_views(spark, src["indicator_defs"])


def publish_views(spark: SparkSession, countries: DataFrame, path: str,
                  allowed_ids: Iterable[int], level: str = "nat",
                  fresh_table: bool = False) -> int:
    """Roll up each registered derived table with an allowed id and append it
    to the long table on its own (tables of one id are never merged).

    With ``fresh_table`` the first load replaces the table at ``path``, so a
    job that owns that table can be rerun from the start after a stop.
    Returns the number of derived tables loaded.
    """
    allowed = set(allowed_ids)
    loaded = 0
    for name, indicator_id in defs.definition_views(spark):
        if indicator_id in allowed:
            rows = rollup_view(spark.table(name), countries, indicator_id, level)
            if fresh_table and loaded == 0:
                overwrite_table(rows, path, PARTITION, schema=LONG)
            else:
                append_rows(rows, path, PARTITION, schema=LONG)
            loaded += 1
    return loaded


def _views_job(spark: SparkSession, source_dir: str, level: str, allowed_ids: Iterable[int],
               label: str, out_dir: str | None) -> DataFrame:
    base = output_dir(spark, out_dir, label)
    src = SourceTables(spark, source_dir)
    _prepare_views(spark, src, base + "/indicators")
    loaded = publish_views(spark, src["countries"], base + "/published", allowed_ids, level,
                           fresh_table=True)
    if not loaded:
        return spark.createDataFrame([], LONG)
    return read_published(spark, base + "/published", LONG)


def indicator_views_national(spark: SparkSession, source_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Indicator 2 per country: each stored derived table of id 2, rolled up
    to country, threshold and year over the freshly built ids 1 to 5."""
    return _views_job(spark, source_dir, "nat", [2], "indicator-views-nat", out_dir)


def indicator_views_subnational(spark: SparkSession, source_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Indicator 2 per region: as the national job, keeping the region."""
    return _views_job(spark, source_dir, "subnat", [2], "indicator-views-subnat", out_dir)


def publish_indicator_views(spark: SparkSession, source_dir: str,
                            allowed_ids: Iterable[int] = (2, 6),
                            out_dir: str | None = None) -> DataFrame:
    """Publish every registered derived table whose id is allowed, each rolled
    up to country level and loaded on its own.  Derived tables left in the
    session by an earlier run are dropped before registering."""
    return _views_job(spark, source_dir, "nat", allowed_ids, "publish-views", out_dir)


def definition_views_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the internal definitions as derived tables; list what was registered.

    The indicators they read are only declared here, and computed when a derived table is."""
    src = SourceTables(spark, source_dir)
    base_indicator_rows(spark, source_dir, src).createOrReplaceTempView("indicators")
    src.register(SQL_INPUTS)
    return defs.register_definition_views(spark, src["indicator_defs"])


DERIVED = schemas.struct("view_name string, adm0 string, adm1 int, tcd int, loss_yr int, value double")


def derived_chain(spark: SparkSession, source_dir: str, definitions: DataFrame, target: str) -> DataFrame:
    """Build a derived table together with every definition it reads, directly or through others.

    ``definitions`` has the columns of ``indicator_defs``.  Only what the target needs is run, the
    long table of indicators included.  Returns the rows of each derived table built, with its
    ``view_name``.  The session views made on the way are dropped, as are those of a run that stopped.
    """
    src = SourceTables(spark, source_dir)
    texts = {r.view_name: r.sql_statement for r in defs.internal_definitions(definitions).collect()}

    def provide(name: str) -> bool:
        if name in SQL_INPUTS:
            src.register([name])
        elif name == "indicators":
            base_indicator_rows(spark, source_dir, src).createOrReplaceTempView(name)
        else:
            return False
        made.append(name)
        return True

    made: list[str] = []
    defs.drop_definition_views(spark)
    for name in (*SQL_INPUTS, "indicators"):
        spark.catalog.dropTempView(name)  # a session may hold them for other folders
    try:
        made += defs.register_in_order(spark, texts, [target], provide)
        built = [spark.table(name).select(F.lit(name).alias("view_name"), *[
            F.col(f.name).cast(f.dataType).alias(f.name) for f in DERIVED.fields[1:]]) for name in made if name in texts]
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
    return reduce(DataFrame.unionByName, built)


DEFINITION_VIEWS_REGISTER_SQL = """
SELECT 'ind_' || CAST(indicator_id AS VARCHAR) || '_' || qry_name AS view_name,
       indicator_id, qry_name
FROM indicator_defs
WHERE source = 'internal' AND sql_statement IS NOT NULL
  AND NOT regexp_matches(sql_statement, '^\\s*$')
"""


def level_views_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register every stored template, unfilled, as a test view per level and
    report which ones run."""
    src = SourceTables(spark, source_dir)
    src.register(SQL_INPUTS)
    rows = defs.register_level_views(spark, src["indicator_queries"])
    return spark.createDataFrame(
        rows, "view_name string, indicator_id int, admin_level string, status string")


def template_definitions_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per templated id and level: is there exactly one usable definition?"""
    (queries,) = tables(spark, source_dir, "indicator_queries")
    return defs.template_definitions_check(queries)


TEMPLATE_DEFINITIONS_CHECK_SQL = """
WITH ids AS (SELECT DISTINCT indicator_id FROM indicator_queries),
lv(admin_level) AS (VALUES ('nat'), ('subnat')),
c AS (
  SELECT ids.indicator_id, lv.admin_level,
         count(q.indicator_id) AS n_candidates,
         count(CASE WHEN q.sql IS NOT NULL AND NOT regexp_matches(q.sql, '^\\s*$')
                    THEN 1 END) AS n_usable
  FROM ids CROSS JOIN lv
  LEFT JOIN indicator_queries q
    ON q.indicator_id = ids.indicator_id
   AND (q.admin_level IS NULL OR q.admin_level = lv.admin_level)
  GROUP BY ids.indicator_id, lv.admin_level)
SELECT indicator_id, admin_level, n_candidates, n_usable,
       CASE WHEN n_usable = 1 THEN 'ok' WHEN n_usable > 1 THEN 'ambiguous'
            WHEN n_candidates > 0 THEN 'empty' ELSE 'missing' END AS status
FROM c
"""


def all_indicators(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the whole long table: ids 1, 3, 4 and 5 at both levels, then the
    derived id 2 (national) over them.

    The first write replaces the table; the id 2 rows then replace their own
    partition, so rerunning either step, or the job after a stop, leaves one
    copy of each row.
    """
    base = output_dir(spark, out_dir, "all-indicators")
    path = base + "/indicators"
    src = SourceTables(spark, source_dir)
    _prepare_views(spark, src, path)
    derived = [rollup_view(spark.table(name), src["countries"], 2, "nat")
               for name, indicator_id in defs.definition_views(spark) if indicator_id == 2]
    if derived:
        rows = derived[0]
        for part in derived[1:]:
            rows = rows.unionByName(part)
        # The rows read other partitions of this table; Spark stages the new
        # partition and swaps only indicator_id=2 in at commit.
        replace_partitions(rows, path, PARTITION, schema=LONG)
    return read_published(spark, path, LONG)


# SQL stating the rows of the derived tables as delivered --------------------------------
#
# The derived tables run the stored definitions over ``indicators`` (ids 1, 3,
# 4 and 5 at both levels).  The two stored definitions of id 2 and the one of
# id 6 are repeated here verbatim so that DuckDB can state the expected rows.

INDICATORS_BASE_SQL = "\nUNION ALL\n".join([
    INDICATOR_LOSS_NATIONAL_SQL, INDICATOR_LOSS_SUBNATIONAL_SQL,
    INDICATOR_EXTENT_NATIONAL_SQL, INDICATOR_EXTENT_SUBNATIONAL_SQL,
    INDICATOR_BIOMASS_NATIONAL_SQL, INDICATOR_BIOMASS_SUBNATIONAL_SQL,
    INDICATOR_TEMPLATE_NATIONAL_SQL, INDICATOR_TEMPLATE_SUBNATIONAL_SQL])

LOSS_SHARE_DEFINITION_SQL = """
SELECT l.iso AS adm0, l.sub_nat_id AS adm1, l.thresh AS tcd, l.year AS loss_yr,
       CAST(floor(1000000 * l.value / nullif(e.value, 0)) AS DOUBLE) AS value
FROM indicators l
JOIN indicators e
  ON l.iso = e.iso AND l.thresh = e.thresh AND l.boundary = e.boundary
WHERE l.indicator_id = 1 AND l.sub_nat_id IS NOT NULL AND l.boundary = 'admin'
  AND e.indicator_id = 3 AND e.iso_and_subnat = e.iso
"""
LOSS_SHARE_REGION_DEFINITION_SQL = """
SELECT l.iso AS adm0, l.sub_nat_id AS adm1, l.thresh AS tcd, l.year AS loss_yr,
       CAST(floor(1000000 * l.value / nullif(e.value, 0)) AS DOUBLE) AS value
FROM indicators l
JOIN indicators e
  ON l.iso_and_subnat = e.iso_and_subnat AND l.thresh = e.thresh AND l.boundary = e.boundary
WHERE l.indicator_id = 1 AND e.indicator_id = 3
  AND l.sub_nat_id IS NOT NULL AND l.boundary = 'admin'
"""
EMISSIONS_DEFINITION_SQL = """
SELECT iso AS adm0, adm1, thresh AS tcd, year AS loss_yr,
       CAST(sum(emissions_raw) AS DOUBLE) AS value
FROM raw_loss
WHERE thresh IN (10, 15, 20, 25, 30, 50, 75) AND area_raw >= 0
GROUP BY iso, adm1, thresh, year
"""

_ROLLUP_SQL = """
SELECT v.adm0 AS iso, c.name_english AS admin0_name, 'admin' AS boundary,
       {id} AS indicator_id, v.tcd AS thresh, v.loss_yr AS year,
       CAST(sum(v.value) AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS text_value,
       {key} AS iso_and_subnat, {region} AS sub_nat_id
FROM {view} v JOIN countries c ON v.adm0 = c.iso
GROUP BY v.adm0, c.name_english, v.tcd, v.loss_yr{cols}
"""


def _rollup_sql(view: str, indicator_id: int, level: str) -> str:
    if level == "nat":
        return _ROLLUP_SQL.format(view=view, id=indicator_id, key="v.adm0",
                                  region="CAST(NULL AS INTEGER)", cols="")
    return _ROLLUP_SQL.format(view=view, id=indicator_id,
                              key="v.adm0 || CAST(v.adm1 AS VARCHAR)", region="v.adm1",
                              cols=", v.adm1")


_VIEWS_PRELUDE = ("WITH indicators AS (" + INDICATORS_BASE_SQL + "),\n"
                  "ind_2_loss_share AS (" + LOSS_SHARE_DEFINITION_SQL + "),\n"
                  "ind_2_loss_share_region AS (" + LOSS_SHARE_REGION_DEFINITION_SQL + "),\n"
                  "ind_6_emissions AS (" + EMISSIONS_DEFINITION_SQL + ")\n")

INDICATOR_VIEWS_NATIONAL_SQL = _VIEWS_PRELUDE + "\nUNION ALL\n".join(
    [_rollup_sql("ind_2_loss_share", 2, "nat"), _rollup_sql("ind_2_loss_share_region", 2, "nat")])
INDICATOR_VIEWS_SUBNATIONAL_SQL = _VIEWS_PRELUDE + "\nUNION ALL\n".join(
    [_rollup_sql("ind_2_loss_share", 2, "subnat"),
     _rollup_sql("ind_2_loss_share_region", 2, "subnat")])
PUBLISH_INDICATOR_VIEWS_SQL = _VIEWS_PRELUDE + "\nUNION ALL\n".join(
    [_rollup_sql("ind_2_loss_share", 2, "nat"), _rollup_sql("ind_2_loss_share_region", 2, "nat"),
     _rollup_sql("ind_6_emissions", 6, "nat")])
ALL_INDICATORS_SQL = _VIEWS_PRELUDE + "\nUNION ALL\n".join(
    ["SELECT * FROM indicators", _rollup_sql("ind_2_loss_share", 2, "nat"),
     _rollup_sql("ind_2_loss_share_region", 2, "nat")])
