"""Jobs on the published long indicator table."""

import pytest

from sylva import schemas
from sylva.__main__ import main
from sylva.plans import store as jobs
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows


@pytest.mark.parametrize("name", [
    "indicator_store_append", "indicator_store_dedupe", "indicator_store_normalize",
    "indicator_store_consistency", "indicator_coverage", "indicator_changes",
    "indicator_store_replace",
])
def test_job_matches_its_sql(spark, name):
    source = sf_dir("sf0.01")
    assert_matches_sql(getattr(jobs, name)(spark, source), source,
                       getattr(jobs, name.upper() + "_SQL"))


def test_append_twice_repeats_new_rows(spark, tmp_path):
    source = sf_dir("sf0.001")
    path = str(tmp_path / "store")
    store = spark.read.parquet(f"{source}/indicator_store.parquet")
    store.write.partitionBy("indicator_id").parquet(path)
    base = store.count()
    once = jobs.indicator_store_append(spark, source, store_path=path).count()
    twice = jobs.indicator_store_append(spark, source, store_path=path).count()
    assert twice - once == once - base > 0


def test_replace_is_repeatable(spark, tmp_path):
    source = sf_dir("sf0.001")
    path = str(tmp_path / "store")
    spark.read.parquet(f"{source}/indicator_store.parquet").write.partitionBy("indicator_id").parquet(path)
    first = spark_rows(jobs.indicator_store_replace(spark, source, store_path=path))[1]
    second = spark_rows(jobs.indicator_store_replace(spark, source, store_path=path))[1]
    ok, msg = same_rows(first, second)
    assert ok, msg


def test_in_place_repairs_are_rerun_safe(spark, tmp_path):
    source = sf_dir("sf0.001")
    path = str(tmp_path / "store")
    store = spark.read.parquet(f"{source}/indicator_store.parquet")
    store.write.partitionBy("indicator_id").parquet(path)
    once = spark_rows(jobs.indicator_store_dedupe(spark, source, store_path=path))[1]
    twice = spark_rows(jobs.indicator_store_dedupe(spark, source, store_path=path))[1]
    ok, msg = same_rows(once, twice)
    assert ok, msg
    assert len(once) == store.distinct().count()
    normalized = spark_rows(jobs.indicator_store_normalize(spark, source, store_path=path))[1]
    assert not any(r[7] == "null" for r in normalized)
    assert len(normalized) == len(once)


def test_load_indicators(spark, tmp_path):
    source, target = sf_dir("sf0.01"), str(tmp_path / "long")
    assert_matches_sql(jobs.load_indicators(spark, source), source, jobs.LOAD_INDICATORS_SQL)
    source = sf_dir("sf0.001")
    once = jobs.load_indicators(spark, source, [(3, "nat")], target).count()
    for bad in ([(3, "nat"), (2, "nat")], [(3, "nat"), (4, "region")]):
        with pytest.raises(ValueError):
            jobs.load_indicators(spark, source, bad, target)
    assert jobs.load_indicators(spark, source, [], target).count() == once > 0
    assert main(["load_indicators", source, "--load", "3:nat", "--load", "3:nat", "--target", target]) == 0
    assert jobs.published_store(spark, target).read().count() == 3 * once
    with pytest.raises(SystemExit):
        main(["scan_table", source, "--load", "3:nat"])
