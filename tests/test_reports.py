"""Loss reports, including the approximate ones against exact answers."""

import pytest
from pyspark.sql import functions as F

from sylva.operators import thresholds as th
from sylva.plans import reports
from tests.support import assert_matches_sql, sf_dir


@pytest.mark.parametrize("name", [
    "national_loss_summary", "subnational_loss_summary", "loss_year_over_year",
    "top_loss_districts", "top_loss_countries", "loss_trend_slope", "peak_loss_year",
    "boundary_loss_share", "tree_cover_remaining",
])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_its_sql(spark, name, sf):
    source = sf_dir(sf)
    assert_matches_sql(getattr(reports, name)(spark, source), source,
                       getattr(reports, name.upper() + "_SQL"), rel=1e-7)


def test_quantiles_within_rank_error(spark):
    source = sf_dir("sf0.01")
    got = {(r["adm0"], r["loss_yr"], r["tcd"]): r for r in reports.loss_quantiles_approx(spark, source).collect()}
    raw = spark.read.parquet(f"{source}/raw_loss.parquet").where(F.col("year").isNotNull())
    sums = th.loss_threshold_sums(raw).where(F.col("area_of_loss").isNotNull())
    groups = sums.groupBy("adm0", "loss_yr", "tcd").agg(F.sort_array(F.collect_list("area_of_loss")).alias("v"))
    checked = 0
    for row in groups.collect():
        values = row["v"]
        n = len(values)
        r = got[(row["adm0"], row["loss_yr"], row["tcd"])]
        assert r["n_districts"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90")):
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert any(abs(p - qv * n) <= 0.01 * n + 1 for p in positions), (row, r)
        checked += 1
    assert checked > 0


def test_distinct_districts_within_error(spark):
    source = sf_dir("sf0.01")
    raw = spark.read.parquet(f"{source}/raw_loss.parquet")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in raw.groupBy("iso", "year").agg(
        F.count_distinct(F.struct(F.col("adm1").isNull(), F.coalesce("adm1", F.lit(0)),
                                  F.col("adm2").isNull(), F.coalesce("adm2", F.lit(0)))),
        F.count(F.lit(1))).collect()}
    got = reports.distinct_districts_approx(spark, source).collect()
    assert len(got) == len(exact)
    for r in got:
        n_exact, n_rows = exact[(r["iso"], r["year"])]
        assert abs(r["districts_est"] - n_exact) <= 0.05 * n_exact + 1
        assert r["n_rows"] == n_rows


def test_district_pairs_with_nulls_are_distinct(spark):
    df = spark.createDataFrame([("XAA", 1, None), ("XAA", None, 1), ("XAA", 1, None)],
                               "iso string, adm1 int, adm2 int")
    district = F.struct(F.col("adm1").isNull(), F.coalesce(F.col("adm1"), F.lit(0)),
                        F.col("adm2").isNull(), F.coalesce(F.col("adm2"), F.lit(0)))
    assert df.agg(F.approx_count_distinct(district)).collect()[0][0] == 2
