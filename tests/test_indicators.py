"""Built-in, templated and derived indicators."""

import os

import pytest
from pyspark.sql import functions as F

from sylva import schemas
from sylva.operators import definitions as defs
from sylva.operators.indicators import BUILTIN, builtin_indicator, rollup_view
from sylva.plans import indicators as ind
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows

# Made-up countries and collection rows: unknown codes, NULL classes and regions.
COUNTRIES = [("XAA", "Alder"), ("XAB", "Birch"), ("XAC", "Cedar")]
YEAR_VALUES = [
    ("XAA", 1, 0, "admin", 2001, 1.0), ("XAA", 1, 1, "admin", 2001, 2.0),
    ("XAA", 12, 1, "admin", 2001, 4.0), ("XAA", 12, 30, "park", 2002, 16.0),
    ("XAB", 1, None, "admin", 2001, None), ("XZZ", 1, 30, "admin", 2001, 32.0),
]
EXTENT_VALUES = [
    ("XAA", 1, 0, "admin", 100.0, 500.0), ("XAA", 12, 1, "admin", 300.0, 300.0),
    ("XAB", None, 30, "admin", 0.0, 70.0), ("XZZ", 1, 30, "admin", 10.0, 10.0),
]
BIOMASS_PER_HA = """SELECT iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END AS thresh2, boundary_name,
       CAST(sum(biomassextent_mg) AS DOUBLE) / nullif(CAST(sum(extent_ha) AS DOUBLE), 0) AS value,
       5 AS indicator_id {0}
FROM extent_values
GROUP BY iso, CASE WHEN thresh = 0 THEN 1 ELSE thresh END, boundary_name {0};
"""


@pytest.fixture()
def golden(spark, tmp_path):
    """A source folder holding the small hand-made tables."""
    folder = str(tmp_path / "src")
    frames = {
        "countries": spark.createDataFrame(COUNTRIES, schemas.COUNTRIES),
        "year_values": spark.createDataFrame(YEAR_VALUES, schemas.YEAR_VALUES),
        "extent_values": spark.createDataFrame(EXTENT_VALUES, schemas.EXTENT_VALUES),
        "indicator_queries": spark.createDataFrame([(5, None, BIOMASS_PER_HA)],
                                                   schemas.INDICATOR_QUERIES),
    }
    for name in ("raw_loss", "raw_extent", "raw_biomass"):
        frames[name] = spark.createDataFrame([], schemas.TABLES[name])
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def L(iso, name, b, i, t, y, v, key, sub):
    return (iso, name, b, i, t, y, v, None, key, sub)


EXPECTED = [
    L("XAA", "Alder", "admin", 1, 1, 2001, 7.0, "XAA", None),
    L("XAA", "Alder", "park", 1, 30, 2002, 16.0, "XAA", None),
    L("XAB", "Birch", "admin", 1, None, 2001, None, "XAB", None),
    L("XAA", "Alder", "admin", 1, 1, 2001, 3.0, "XAA1", 1),
    L("XAA", "Alder", "admin", 1, 1, 2001, 4.0, "XAA12", 12),
    L("XAA", "Alder", "park", 1, 30, 2002, 16.0, "XAA12", 12),
    L("XAB", "Birch", "admin", 1, None, 2001, None, "XAB1", 1),
    L("XAA", "Alder", "admin", 3, 1, 0, 400.0, "XAA", None),
    L("XAB", "Birch", "admin", 3, 30, 0, 0.0, "XAB", None),
    L("XAA", "Alder", "admin", 3, 1, 0, 100.0, "XAA1", 1),
    L("XAA", "Alder", "admin", 3, 1, 0, 300.0, "XAA12", 12),
    L("XAB", "Birch", "admin", 3, 30, 0, 0.0, None, None),
    L("XAA", "Alder", "admin", 4, 1, 0, 800.0, "XAA", None),
    L("XAB", "Birch", "admin", 4, 30, 0, 70.0, "XAB", None),
    L("XAA", "Alder", "admin", 4, 1, 0, 500.0, "XAA1", 1),
    L("XAA", "Alder", "admin", 4, 1, 0, 300.0, "XAA12", 12),
    L("XAB", "Birch", "admin", 4, 30, 0, 70.0, None, None),
    L("XAA", "Alder", "admin", 5, 1, 0, 2.0, "XAA", None),
    L("XAB", "Birch", "admin", 5, 30, 0, None, "XAB", None),
    L("XAA", "Alder", "admin", 5, 1, 0, 5.0, "XAA1", 1),
    L("XAA", "Alder", "admin", 5, 1, 0, 1.0, "XAA12", 12),
    L("XAB", "Birch", "admin", 5, 30, 0, None, None, None),
]


def test_builtin_and_template_golden(spark, golden):
    got = ind.base_indicator_rows(spark, golden)
    cols, rows = spark_rows(got)
    assert cols == [f.name for f in schemas.INDICATORS.fields]
    ok, msg = same_rows(rows, EXPECTED)
    assert ok, msg


def test_rollup_view_golden(spark):
    view = spark.createDataFrame(
        [("XAA", 1, 0, 2001, 1.0), ("XAA", 1, 0, 2001, 2.0), ("XAA", 12, 0, 2001, 4.0),
         ("XZZ", 1, 30, 2001, 8.0)], "adm0 string, adm1 int, tcd int, loss_yr int, value double")
    countries = spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)
    rows = spark_rows(rollup_view(view, countries, 2, "nat"))[1] + \
        spark_rows(rollup_view(view, countries, 2, "subnat"))[1]
    want = [L("XAA", "Alder", "admin", 2, 0, 2001, 7.0, "XAA", None),
            L("XAA", "Alder", "admin", 2, 0, 2001, 3.0, "XAA1", 1),
            L("XAA", "Alder", "admin", 2, 0, 2001, 4.0, "XAA12", 12)]
    ok, msg = same_rows(rows, want)
    assert ok, msg


def test_country_listed_twice(spark):
    countries = spark.createDataFrame(COUNTRIES + [("XAA", "Alder")], schemas.COUNTRIES)
    yv = spark.createDataFrame(YEAR_VALUES, schemas.YEAR_VALUES)
    rows = spark_rows(builtin_indicator(yv, countries, BUILTIN[1], "nat"))[1]
    assert sum(1 for r in rows if r[0] == "XAA" and r[5] == 2001) == 2
    view = spark.createDataFrame([("XAA", 1, 0, 2001, 1.0)],
                                 "adm0 string, adm1 int, tcd int, loss_yr int, value double")
    assert spark_rows(rollup_view(view, countries, 2))[1][0][6] == 2.0


def test_regions_sum_to_country(spark):
    source = sf_dir("sf0.01")
    # A country listed twice repeats its rows, so the law holds per distinct listing.
    countries = spark.read.parquet(f"{source}/countries.parquet").distinct()
    for indicator_id in (1, 3, 4):
        spec = BUILTIN[indicator_id]
        collection = spark.read.parquet(f"{source}/{spec.table}.parquet")
        nat = builtin_indicator(collection, countries, spec, "nat")
        sub = builtin_indicator(collection, countries, spec, "subnat")
        keys = ["iso", "admin0_name", "boundary", "thresh", "year"]
        summed_sub = sub.groupBy(keys).agg(F.sum("value").alias("s"))
        joined = nat.join(summed_sub, [nat[k].eqNullSafe(summed_sub[k]) for k in keys], "left")
        bad = joined.where(F.abs(F.coalesce(F.col("value"), F.lit(0.0)) - F.coalesce(F.col("s"), F.lit(0.0)))
                           > 1e-6 * F.greatest(F.abs(F.col("value")), F.lit(1.0))).count()
        assert bad == 0


def test_unknown_level_rejected(spark):
    with pytest.raises(ValueError):
        ind.stored_template_indicator(spark, sf_dir("sf0.001"), 6, "region")


@pytest.mark.parametrize("indicator_id", [7, 8, 42])
def test_unusable_templates_fail(spark, indicator_id):
    with pytest.raises(defs.DefinitionError):
        ind.stored_template_indicator(spark, sf_dir("sf0.001"), indicator_id, "nat")


def test_ambiguous_template_fails(spark):
    queries = spark.createDataFrame([(5, None, "SELECT 1"), (5, "nat", "SELECT 2")],
                                    schemas.INDICATOR_QUERIES)
    with pytest.raises(defs.DefinitionError):
        defs.select_template(queries, 5, "nat")
    assert defs.select_template(queries, 5, "subnat") == "SELECT 1"


def test_stored_sql_runs_as_query_only(spark):
    for text in ["DROP TABLE countries", "SELECT 1; DROP TABLE countries",
                 "INSERT INTO x VALUES (1)"]:
        with pytest.raises(Exception):
            defs.run_stored_sql(spark, text)
    assert defs.run_stored_sql(spark, "-- a note\nSELECT 1 AS one;\n-- end\n").collect()[0][0] == 1


def test_template_result_columns_checked(spark):
    spark.createDataFrame(EXTENT_VALUES, schemas.EXTENT_VALUES).createOrReplaceTempView("extent_values")
    queries = spark.createDataFrame([(9, None, "SELECT iso FROM extent_values {0}")],
                                    schemas.INDICATOR_QUERIES)
    with pytest.raises(defs.DefinitionError, match="lacks columns"):
        defs.run_template(spark, queries, 9, "nat")


def test_definition_views_and_publication(spark):
    defs.drop_definition_views(spark)
    definitions = spark.createDataFrame([
        (2, "internal", "a", "SELECT 'XAA' AS adm0, 1 AS adm1, 10 AS tcd, 2001 AS loss_yr, 1.0 AS value"),
        (2, "internal", "b", "SELECT 'XAA' AS adm0, 2 AS adm1, 10 AS tcd, 2001 AS loss_yr, 2.0 AS value;"),
        (7, "internal", "c", "SELECT 'XAA' AS adm0, 1 AS adm1, 10 AS tcd, 2001 AS loss_yr, 4.0 AS value"),
        (3, "external", "d", "SELECT 1"), (4, "Internal", "e", "SELECT 1"),
        (5, "internal", "f", "  "), (6, "internal", "g", None),
    ], schemas.INDICATOR_DEFS)
    listing = spark_rows(defs.register_definition_views(spark, definitions))[1]
    assert sorted(r[0] for r in listing) == ["ind_2_a", "ind_2_b", "ind_7_c"]
    spark.sql("SELECT 1 AS x").createOrReplaceTempView("wind_speed")
    assert defs.definition_views(spark) == [("ind_2_a", 2), ("ind_2_b", 2), ("ind_7_c", 7)]
    countries = spark.createDataFrame(COUNTRIES, schemas.COUNTRIES)
    parts = [spark_rows(rollup_view(spark.table(n), countries, i))[1]
             for n, i in defs.definition_views(spark) if i == 2]
    assert [p[0][6] for p in parts] == [1.0, 2.0]
    defs.drop_definition_views(spark)
    assert defs.definition_views(spark) == []


def test_level_views_register(spark):
    spark.createDataFrame(EXTENT_VALUES, schemas.EXTENT_VALUES).createOrReplaceTempView("extent_values")
    queries = spark.createDataFrame([
        (5, "nat", "SELECT iso FROM extent_values"), (5, "subnat", "SELECT iso FROM extent_values {0}"),
        (6, None, "SELECT 1 AS a"), (6, None, "SELECT 2 AS a"), (7, "nat", ""),
    ], schemas.INDICATOR_QUERIES)
    rows = defs.register_level_views(spark, queries)
    assert [r[3] for r in rows] == ["defined", "invalid", "defined", "defined", "invalid"]
    assert spark.table("qry_ind6_None_test").collect()[0][0] == 2


@pytest.mark.parametrize("name", [
    "indicator_loss_national", "indicator_loss_subnational", "indicator_extent_national",
    "indicator_extent_subnational", "indicator_biomass_national", "indicator_biomass_subnational",
    "indicator_template_national", "indicator_template_subnational", "stored_template_indicator",
    "indicator_views_national", "indicator_views_subnational", "publish_indicator_views",
    "definition_views_register", "template_definitions_check", "all_indicators", "tagged_sums",
])
def test_job_matches_its_sql(spark, name):
    source = sf_dir("sf0.01")
    assert_matches_sql(getattr(ind, name)(spark, source), source,
                       getattr(ind, name.upper() + "_SQL"))


def test_all_indicators_rerun_leaves_one_copy(spark, tmp_path):
    source = sf_dir("sf0.001")
    first = spark_rows(ind.all_indicators(spark, source, out_dir=str(tmp_path / "x")))[1]
    second = spark_rows(ind.all_indicators(spark, source, out_dir=str(tmp_path / "x")))[1]
    ok, msg = same_rows(first, second)
    assert ok, msg


def test_yearly_template_fills_slot_with_its_table(spark):
    spark.createDataFrame(YEAR_VALUES, schemas.YEAR_VALUES).createOrReplaceTempView("year_values")
    text = ("SELECT iso, thresh AS thresh2, boundary_name, CAST(sum(area_ha) AS DOUBLE) AS value, "
            "9 AS indicator_id, year {0} FROM year_values GROUP BY iso, thresh, boundary_name, year {0}")
    queries = spark.createDataFrame([(9, None, text)], schemas.INDICATOR_QUERIES)
    sub = defs.run_template(spark, queries, 9, "subnat", yearly=True)
    assert sub.columns == ["iso", "thresh2", "boundary_name", "value", "indicator_id", "adm1", "year"]
    assert sub.where("iso = 'XAA' AND adm1 = 12 AND year = 2002").collect()[0]["value"] == 16.0
    with pytest.raises(defs.DefinitionError, match="lacks columns"):
        defs.run_template(spark, spark.createDataFrame(
            [(9, None, "SELECT iso, thresh AS thresh2, boundary_name, 1.0 AS value, 9 AS indicator_id "
                       "FROM year_values")], schemas.INDICATOR_QUERIES), 9, "nat", yearly=True)
