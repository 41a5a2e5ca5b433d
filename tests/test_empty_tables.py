"""Jobs over tables without rows, and tables with columns of their own."""

import pytest

from sylva import schemas
from sylva.plans import quality
from sylva.sources.tables import SchemaMismatch
from sylva.streaming import loss_stream


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", [
    quality.raw_loss_ingest, quality.raw_extent_ingest, quality.raw_biomass_ingest, quality.year_values_ingest,
    quality.extent_values_ingest, quality.countries_ingest, quality.raw_loss_upsert_latest, quality.emissions_gap_fill,
    loss_stream.loss_threshold_sums_stream, loss_stream.national_loss_stream])
def test_no_rows_in_no_rows_out(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_scan_returns_every_column_of_any_table(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "id int, note string").write.parquet(str(tmp_path / "notes.parquet"))
    assert [tuple(r) for r in quality.scan_table(spark, str(tmp_path), "notes").collect()] == [(1, "a")]


def test_scan_fails_when_a_declared_column_is_missing(spark, tmp_path):
    spark.createDataFrame([("AAA",)], "iso string").write.parquet(str(tmp_path / "raw_loss.parquet"))
    with pytest.raises(SchemaMismatch):
        quality.scan_table(spark, str(tmp_path))
