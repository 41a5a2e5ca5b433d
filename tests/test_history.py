"""The indicator history: one build equals load after load, and the rows in force at a time equal the load."""

import datetime as dt

import pytest

from sylva import schemas
from sylva.plans import history
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows

DAY = [dt.datetime(2020, 1, d) for d in range(1, 6)]


def test_job_matches_its_sql(spark):
    source = sf_dir("sf0.01")
    assert_matches_sql(history.indicator_store_history(spark, source), source, history.INDICATOR_STORE_HISTORY_SQL)


def test_load_after_load_equals_one_build(spark, tmp_path):
    source = sf_dir("sf0.001")
    loads = spark.read.parquet(f"{source}/indicator_loads.parquet")
    step = history.IndicatorHistory(spark, str(tmp_path / "step"))
    times = [r[0] for r in loads.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for last in (times[0], times[len(times) // 2], times[-1], times[-1]):
        step.add(loads.where(history.F.col("loaded_at") <= last))
    ok, msg = same_rows(spark_rows(step.read())[1], spark_rows(history.indicator_store_history(spark, source))[1])
    assert ok, msg


def test_values_that_return_vanish_and_repeat(spark, tmp_path):
    def rows(*values):  # made-up loads of one key
        return spark.createDataFrame([(4, at, "XAA", "admin", None, 0, "XAA", v) for at, v in values], schemas.INDICATOR_LOADS)

    kept = history.IndicatorHistory(spark, str(tmp_path / "history"))
    other = spark.createDataFrame([(4, DAY[2], "XBB", "admin", 10, 0, "XBB", 7.0)], schemas.INDICATOR_LOADS)
    kept.add(rows((DAY[0], 1.0), (DAY[0], 0.5), (DAY[1], 1.0)))
    kept.add(other)  # a load without the key
    kept.add(rows((DAY[3], 1.0), (DAY[4], None)))
    found = sorted((r.iso, r.valid_from, r.valid_to, r.value) for r in kept.read().collect())
    assert found == [("XAA", DAY[0], DAY[2], 1.0), ("XAA", DAY[3], DAY[4], 1.0), ("XAA", DAY[4], None, None),
                     ("XBB", DAY[2], DAY[3], 7.0)]
    version = kept.table.version().number
    kept.add(rows((DAY[3], 1.0)))
    assert kept.table.version().number == version
    with pytest.raises(ValueError):
        kept.add(rows((dt.datetime(2020, 1, 2, 5), 1.0)))
