"""Reading with declared schemas and the three write patterns."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sylva import schemas
from sylva.plans import quality
from sylva.sources import (
    SourceTables, append_rows, overwrite_table, read_published, read_table, replace_partitions,
)
from sylva.sources.tables import SchemaMismatch


def _write(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_misfit_file_fails_the_read(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "raw_extent", pa.table({
        "adm0": ["XAA"], "adm1": ["1"], "adm2": [1], "tcd": [10], "extent": [1.0]}))
    with pytest.raises(SchemaMismatch, match="adm1"):
        read_table(spark, folder, "raw_extent")


def test_missing_column_fails_the_read(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "raw_biomass", pa.table({
        "adm0": ["XAA"], "adm1": pa.array([1], pa.int32()), "tcd": pa.array([10], pa.int32())}))
    with pytest.raises(SchemaMismatch, match="missing"):
        read_table(spark, folder, "raw_biomass")


def test_numeric_measures_are_cast_to_double(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "raw_extent", pa.table({
        "adm0": ["XAA"], "adm1": pa.array([1], pa.int32()), "adm2": pa.array([None], pa.int32()),
        "tcd": pa.array([10], pa.int32()), "extent": pa.array([3], pa.int64())}))
    df = read_table(spark, folder, "raw_extent")
    assert df.schema == schemas.RAW_EXTENT
    assert df.collect()[0]["extent"] == 3.0


def test_source_tables_read_each_table_once(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "countries", pa.table({"iso": ["XAA"], "name_english": ["Alder"]}))
    src = SourceTables(spark, folder)
    assert src["countries"] is src["countries"]
    src.register(["countries"])
    assert spark.table("countries").count() == 1


def test_append_fills_missing_columns_with_null(spark, tmp_path):
    path = str(tmp_path / "summed")
    loss_only = spark.createDataFrame([("XAA", 1, 1, 2001, 10, 1.0, 2.0)], schemas.LOSS_SUMS)
    append_rows(loss_only, path, schema=schemas.SUMMED_VALUES)
    append_rows(loss_only, path, schema=schemas.SUMMED_VALUES)
    rows = read_published(spark, path, schemas.SUMMED_VALUES).collect()
    assert len(rows) == 2 and all(r["extent2000"] is None and r["biomass_extent"] is None for r in rows)


def test_replace_partitions_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "long")
    first = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, 3.0)], "indicator_id int, value double")
    overwrite_table(first, path, ["indicator_id"])
    replace_partitions(spark.createDataFrame([(2, 9.0)], "indicator_id int, value double"), path,
                       ["indicator_id"])
    rows = sorted((r["indicator_id"], r["value"]) for r in spark.read.parquet(path).collect())
    assert rows == [(1, 1.0), (2, 9.0)]


def test_bucketed_reads_refuse_flat_tables(spark, tmp_path):
    from sylva.sources.sinks import read_bucketed
    path = str(tmp_path / "flat")
    assert read_bucketed(spark, path, [0]) is None
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    with pytest.raises(ValueError, match="not partitioned by bucket"):
        read_bucketed(spark, path, [0])


@pytest.mark.parametrize("lacking", ["area_raw", "iso", "loaded_at", "adm1"])
def test_any_file_without_a_column_fails_an_ingest(spark, tmp_path, lacking):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "raw_loss").limit(50).coalesce(1)
    folder = str(tmp_path / "raw_loss.parquet")
    rows.write.parquet(folder)
    assert quality.raw_loss_ingest(spark, str(tmp_path)).count() == 50
    rows.drop(lacking).write.mode("append").parquet(folder)
    with pytest.raises(Exception, match=f"{lacking}' is missing"):
        quality.raw_loss_ingest(spark, str(tmp_path))
