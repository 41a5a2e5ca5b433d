"""Reports on deliveries, concentration, overlays and place records, against SQL and made-up rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sylva.plans import deliveries, reports, store
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows

CASES = [(deliveries, "loss_sum_audit"), (deliveries, "national_loss_as_known"), (reports, "loss_concentration"),
         (reports, "loss_emissions_by_boundary")]


@pytest.mark.parametrize("module,name", CASES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_its_sql(spark, module, name, sf):
    source = sf_dir(sf)
    if not os.path.isdir(source):
        pytest.skip(f"no {sf} tables")
    assert_matches_sql(getattr(module, name)(spark, source), source, getattr(module, name.upper() + "_SQL"), rel=1e-7)


def raw_loss(spark, folder, rows):
    """Write made-up deliveries of (adm2, year, area, loaded_at); all else is the same."""
    schema = spark.read.parquet(sf_dir("sf0.001") + "/raw_loss.parquet").schema
    values = {"iso": "XAA", "adm1": 1, "thresh": 30}
    made = [tuple({**values, "adm2": a, "year": y, "area_raw": x, "loaded_at": at}.get(c) for c in schema.names)
            for a, y, x, at in rows]
    spark.createDataFrame(made, schema).write.parquet(f"{folder}/raw_loss.parquet")
    return str(folder)


def test_a_corrected_mistake_leaves_no_trace(spark, tmp_path):
    month = [dt.datetime(2020, m, 5) for m in range(1, 6)]
    source = raw_loss(spark, tmp_path, [
        (1, 2001, 0.1, month[0]), (2, 2001, 1e18, month[0]), (2, 2001, 0.2, month[1]), (2, 2001, 0.2, month[1]),
        (1, 2001, None, month[3]), (2, 2001, None, month[4]), (1, 2002, 5.0, month[2])])
    found = deliveries.national_loss_as_known(spark, source).orderBy("year", "month").collect()
    assert [(r.year, r.month.month, r.n_cells, r.n_new, r.n_revised) for r in found] == [
        (2001, 1, 2, 2, 0), (2001, 2, 2, 0, 1), (2001, 4, 2, 0, 1), (2001, 5, 2, 0, 1), (2002, 3, 1, 1, 0)]
    assert found[1].area_ha == pytest.approx(0.3) and found[2].area_ha == 0.2 and found[3].area_ha is None


def test_a_table_delivered_twice_adds_copies_only(spark, tmp_path):
    source = sf_dir("sf0.001")
    rows = spark.read.parquet(f"{source}/raw_loss.parquet")
    rows.union(rows).write.parquet(str(tmp_path / "raw_loss.parquet"))
    once, twice = (deliveries.loss_sum_audit(spark, s).where("category IN ('current', 'superseded')")
                   for s in (source, str(tmp_path)))
    ok, msg = same_rows(spark_rows(once)[1], spark_rows(twice)[1])
    assert ok, msg
    totals = deliveries.loss_sum_audit(spark, source).agg(F.sum("n_rows"), F.sum("area_ha")).first()
    assert totals[0] == rows.count() and totals[1] == pytest.approx(rows.agg(F.sum("area_raw")).first()[0])


def test_place_records_hold_every_value(spark, tmp_path):
    source = sf_dir("sf0.01")
    for _ in range(2):  # the second export replaces the first
        found = store.place_profiles(spark, source, str(tmp_path))
    place = ["iso", "iso_and_subnat", "boundary", "thresh"]
    points = (found.select(*place, F.inline("series")).select(*place, "indicator_id", F.inline("points")))
    rows = spark.read.parquet(f"{source}/indicator_store.parquet").where("iso_and_subnat <> concat(iso, 'None')")
    want = rows.groupBy(*place, "indicator_id", "year").agg(F.max("value"))
    ok, msg = same_rows(spark_rows(points)[1], spark_rows(want)[1])
    assert ok, msg
    for r in found.collect():
        assert [s.indicator_id for s in r.series] == sorted(s.indicator_id for s in r.series)
        assert all([p.year for p in s.points] == sorted(p.year for p in s.points) for s in r.series)
