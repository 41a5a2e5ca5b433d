"""Streaming jobs: equal to the batch jobs, and exact across restarts."""

import os
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from sylva.operators import thresholds as th
from sylva.plans import quality, summed
from sylva.streaming import loss_stream as ls
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows


def _land(folder: str, chunks) -> None:
    """Write delivery files one after another, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for name, table in chunks:
        pq.write_table(table, os.path.join(folder, name))
        stamp = time.time() + len(os.listdir(folder))
        os.utime(os.path.join(folder, name), (stamp, stamp))


@pytest.fixture()
def deliveries(tmp_path):
    """raw_loss of sf0.01 split into six files in delivery order."""
    table = pq.read_table(os.path.join(sf_dir("sf0.01"), "raw_loss.parquet"))
    table = table.sort_by("loaded_at")
    n = table.num_rows
    bounds = [round(i * n / 6) for i in range(7)]
    chunks = [(f"part-{i}.parquet", table.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in range(6)]
    return str(tmp_path / "landing"), chunks


def test_threshold_sums_restart_counts_each_row_once(spark, deliveries, tmp_path):
    landing, chunks = deliveries
    out = str(tmp_path / "sums")
    _land(landing, chunks[:3])
    for batch in (chunks[3:], []):
        q = ls.start_threshold_sums(ls.read_deliveries(spark, landing, max_files_per_trigger=1), out,
                                    th.LOSS_KEYS, th.LOSS_KEY_NAMES, ls.schemas.LOSS_SUMS,
                                    available_now=True)
        q.awaitTermination()
        _land(landing, batch)
    q = ls.start_threshold_sums(ls.read_deliveries(spark, landing, max_files_per_trigger=2), out,
                                th.LOSS_KEYS, th.LOSS_KEY_NAMES, ls.schemas.LOSS_SUMS,
                                available_now=True)
    q.awaitTermination()
    got = ls.read_merged(spark, out, ls.schemas.LOSS_SUMS)
    want = summed.loss_threshold_sums(spark, sf_dir("sf0.01"))
    ok, msg = same_rows(spark_rows(got)[1], spark_rows(want)[1], rel=1e-9)
    assert ok, msg


def test_rerunning_an_update_is_idempotent(spark, tmp_path):
    rows = [("XAA", 1, 1, 2001, 10, 1.0, 2.0), ("XAA", 1, 2, 2001, 10, 3.0, None)]
    updated = spark.createDataFrame(rows, ls.schemas.LOSS_SUMS)
    out = str(tmp_path / "merge")
    keys = ["adm0", "adm1", "adm2", "loss_yr"]
    ls.upsert_groups(spark, updated, keys, ["adm0", "adm1"], out, ls.schemas.LOSS_SUMS)
    changed = spark.createDataFrame([("XAA", 1, 1, 2001, 10, 5.0, 2.0), ("XAA", 1, 1, 2001, 15, 4.0, None)],
                                    ls.schemas.LOSS_SUMS)
    for _ in range(2):
        ls.upsert_groups(spark, changed, keys, ["adm0", "adm1"], out, ls.schemas.LOSS_SUMS)
    got = spark_rows(ls.read_merged(spark, out, ls.schemas.LOSS_SUMS))[1]
    ok, msg = same_rows(got, [("XAA", 1, 1, 2001, 10, 5.0, 2.0), ("XAA", 1, 1, 2001, 15, 4.0, None),
                              ("XAA", 1, 2, 2001, 10, 3.0, None)])
    assert ok, msg


def test_wide_sums_over_batches_with_odd_rows(spark, tmp_path):
    # Made-up deliveries: repeated rows, missing keys, densities and areas, and districts without extent.
    at = datetime(2020, 1, 1)
    loss = [("XAA", 1, 1, 2001, 30, 1.0, 2.0), ("XAA", 1, 1, 2001, 30, 1.0, 2.0), ("XAA", 1, None, 2001, 80, 3.0, None),
            ("XAA", None, 1, None, 20, None, None), ("XAB", 1, 1, 2002, None, 5.0, 1.0), ("XAB", 1, 2, 2002, 11, 5.0, 1.0),
            ("XAA", 1, 1, 2001, 90, 4.0, None), ("XAA", 1, 1, 2003, 10, 4.0, 1.0), ("XAA", 1, None, 2001, 12, 3.0, 1.0)]
    columns = ("iso", "adm1", "adm2", "year", "thresh", "area_raw", "emissions_raw")

    def rows(schema, names, values):
        given = [{**dict(zip(names, v)), "loaded_at": at, "tile_id": "made up"} for v in values]
        return spark.createDataFrame([tuple(g.get(n) for n in schema.names) for g in given], schema)

    source = str(tmp_path)
    for part in (loss[:3], loss[3:6], loss[6:]):
        rows(ls.schemas.RAW_LOSS, columns, part).coalesce(1).write.mode("append").parquet(f"{source}/raw_loss.parquet")
    for name, measure in (("raw_extent", "extent"), ("raw_biomass", "biomass")):
        rows(ls.schemas.TABLES[name], ("adm0", "adm1", "adm2", "tcd", measure), [
            ("XAA", 1, 1, 30, 7.0), ("XAA", 1, 1, 30, 7.0), ("XAA", 1, None, 80, 9.0), ("XAA", 1, 1, None, 1.0),
            ("XAC", 1, 1, 80, 9.0)]).coalesce(1).write.parquet(f"{source}/{name}.parquet")
    want = spark_rows(summed.summed_values_build(spark, source))[1]
    for files in (1, None):
        got = spark_rows(ls.summed_values_incremental_stream(spark, source, max_files_per_trigger=files))[1]
        ok, msg = same_rows(got, want)
        assert ok and want, msg


def test_ingest_restart_keeps_each_row_once(spark, deliveries, tmp_path):
    landing, chunks = deliveries
    out = str(tmp_path / "ingest")
    _land(landing, chunks[:2])
    ls.start_validated_ingest(ls.read_deliveries(spark, landing, max_files_per_trigger=1), out,
                              available_now=True).awaitTermination()
    _land(landing, chunks[2:])
    ls.start_validated_ingest(ls.read_deliveries(spark, landing, max_files_per_trigger=1), out,
                              available_now=True).awaitTermination()
    got = spark.read.parquet(out + "/table").drop("status")
    want = quality.raw_loss_ingest(spark, sf_dir("sf0.01"))
    ok, msg = same_rows(spark_rows(got)[1], spark_rows(want)[1])
    assert ok, msg


@pytest.mark.parametrize("name", ["raw_loss_stream_ingest", "loss_threshold_sums_stream",
                                  "national_loss_stream", "daily_delivery_stream"])
def test_stream_jobs_match_their_sql(spark, name):
    source = sf_dir("sf0.001")
    assert_matches_sql(getattr(ls, name)(spark, source), source, getattr(ls, name.upper() + "_SQL"))
