"""Validation, duplicates, codes, deliveries and the emissions gap fill."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sylva import schemas
from sylva.operators import quality as q
from sylva.plans import quality as jobs
from sylva.sources.tables import SchemaMismatch, check_file_schema, read_table
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows


@pytest.mark.parametrize("name", [
    "raw_loss_ingest", "raw_extent_ingest", "raw_biomass_ingest", "year_values_ingest",
    "extent_values_ingest", "countries_ingest", "raw_duplicate_report", "unmatched_country_codes",
    "raw_loss_redeliveries", "raw_loss_upsert_latest", "emissions_gap_fill",
    "emission_factor_table", "tile_delivery_report", "scan_table",
])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_its_sql(spark, name, sf):
    source = sf_dir(sf)
    assert_matches_sql(getattr(jobs, name)(spark, source), source,
                       getattr(jobs, name.upper() + "_SQL"))


def test_validation_reasons_in_rule_order(spark):
    # Made-up delivery rows, each broken in one way on purpose.
    rows = [
        ("xaa", None, None, None, None, None, -1.0, "t", None),   # lower-case code fails first
        ("XAA", None, 1, 2001, 10, 1.0, 1.0, "t", None),
        ("XAA", 1, 1, None, 10, 1.0, 1.0, "t", None),
        ("XAA", 1, 1, 2001, 255, 1.0, 1.0, "t", None),
        ("XAA", 1, 1, 2001, 10, -2.0, 1.0, "t", None),
        ("XAA", 1, 1, 2001, 10, 2.0, -1.0, "t", None),
        ("XAA", 1, None, 2001, 10, 2.0, None, "t", None),          # NULL adm2 and emissions allowed
        (" XA", 1, 1, 2001, 10, 2.0, 1.0, "t", None),
    ]
    df = spark.createDataFrame(rows, schemas.RAW_LOSS)
    got = [r["reason"] for r in q.validate(df, q.raw_loss_rules()).collect()]
    assert got == ["iso", "adm1", "year", "thresh", "area", "emissions", None, "iso"]


def test_boundary_rule(spark):
    rows = [("XAA", 1, 10, b, 2001, 1.0) for b in ["admin", "Admin", "admin ", "", None, "park"]]
    df = spark.createDataFrame(rows, schemas.YEAR_VALUES)
    got = [r["reason"] for r in q.validate(df, q.year_values_rules()).collect()]
    assert got == [None, "boundary", "boundary", "boundary", "boundary", None]


def test_ingest_splits_clean_and_quarantine(spark, tmp_path):
    source = sf_dir("sf0.01")
    out = str(tmp_path / "ingest")
    result = jobs.raw_loss_ingest(spark, source, out_dir=out)
    clean = jobs.read_clean(spark, out)
    quarantine = jobs.read_quarantine(spark, out)
    assert "reason" not in clean.columns
    import glob
    import pyarrow.parquet as pq
    clean_files = glob.glob(f"{out}/status=clean/**/*.parquet", recursive=True)
    assert clean_files and all("reason" not in pq.read_schema(f).names for f in clean_files)
    assert set(r["reason"] for r in quarantine.select("reason").distinct().collect()) <= {
        "iso", "adm1", "year", "thresh", "area", "emissions"}
    assert clean.count() == result.where(F.col("reason").isNull()).count()
    assert quarantine.count() == result.where(F.col("reason").isNotNull()).count()
    assert clean.count() + quarantine.count() == read_table(spark, source, "raw_loss").count()


def test_schema_check_rejects_misfit_files(spark):
    with pytest.raises(SchemaMismatch):
        check_file_schema(schemas.struct("iso string, adm1 string"), schemas.struct("iso string, adm1 int"))
    with pytest.raises(SchemaMismatch):
        check_file_schema(schemas.struct("iso string"), schemas.struct("iso string, adm1 int"))
    assert check_file_schema(schemas.struct("area_raw int"), schemas.struct("area_raw double")) is False


def test_country_list_cleanup(spark):
    rows = [("XAA", " Alder "), ("XAA", "Alder"), ("XAB", "Birch"), ("XAB", "Birch two"),
            ("XAC", None), ("XAC", None), ("XAD", None), ("XAD", "Dogwood"), ("XAE", "É  x")]
    df = spark.createDataFrame(rows, schemas.COUNTRIES)
    got = {r[0]: tuple(r[1:]) for r in q.clean_country_list(df).collect()}
    assert got == {"XAA": ("Alder", 2, "repeated"), "XAB": (None, 2, "conflict"),
                   "XAC": (None, 2, "repeated"), "XAD": (None, 2, "conflict"),
                   "XAE": ("É  x", 1, "ok")}


def test_latest_per_cell_any_order_or_batches(spark):
    df = spark.read.parquet(f"{sf_dir('sf0.01')}/raw_loss.parquet")
    whole = spark_rows(q.latest_per_cell(df))[1]
    a, b = df.randomSplit([0.5, 0.5], seed=7)
    staged = q.upsert_latest(q.latest_per_cell(b), a)
    again = q.upsert_latest(staged, a)
    for other in (staged, again):
        ok, msg = same_rows(whole, spark_rows(other)[1])
        assert ok, msg


def test_gap_fill_keeps_every_row(spark):
    source = sf_dir("sf0.01")
    filled = jobs.emissions_gap_fill(spark, source)
    raw = read_table(spark, source, "raw_loss")
    assert filled.count() == raw.count()
    assert filled.where(F.col("filled") & F.col("emissions_raw").isNotNull()).count() == 0


def test_duplicate_summary_small(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (2, "b")], "a int, b string")
    row = q.duplicate_summary(df, "t").collect()[0]
    assert tuple(row) == ("t", 5, 3, 2, 1)


def test_current_cell_upsert_in_batches_and_reruns(spark, tmp_path):
    source = sf_dir("sf0.01")
    raw = read_table(spark, source, "raw_loss")
    path = str(tmp_path / "current")
    early, late = raw.randomSplit([0.6, 0.4], seed=3)
    jobs.upsert_current_cells(spark, path, late)
    jobs.upsert_current_cells(spark, path, early)
    again = jobs.upsert_current_cells(spark, path, early)
    ok, msg = same_rows(spark_rows(again)[1], spark_rows(q.latest_per_cell(raw))[1])
    assert ok, msg


def test_redeliveries_with_odd_rows(spark):
    # Made-up deliveries of one district; the density tells the cases apart.
    first, second, third = (datetime(2020, 1, day) for day in (1, 2, 3))
    cases = {10: [(first, 1.0), (first, 1.0)], 20: [(first, 1.0), (second, None), (second, 3.0), (third, 2.0)],
             30: [(None, 9.0), (first, 1.0)], 40: [(None, 9.0), (first, None), (second, None)], None: [(third, 2.0), (first, 2.0)],
             50: [(None, 1.0), (None, 2.0)]}
    rows = [{"iso": None, "adm1": 1, "thresh": thresh, "area_raw": area, "loaded_at": at}
            for thresh, delivered in cases.items() for at, area in delivered]
    loss = spark.createDataFrame([tuple(r.get(n) for n in schemas.RAW_LOSS.names) for r in rows], schemas.RAW_LOSS)
    assert {r[4]: tuple(r[5:]) for r in q.redeliveries(loss).collect()} == {
        20: (4, 3, first, third, 1.0, 3.0), 40: (3, 2, first, second, 9.0, 9.0), None: (2, 2, first, third, 2.0, 2.0)}
    assert q.redeliveries(loss.limit(0)).count() == 0
