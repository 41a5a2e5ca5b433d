"""Cumulative threshold sums, the summed table and update-joins."""

import pytest
from pyspark.sql import functions as F

from sylva import schemas
from sylva.operators import thresholds as th
from sylva.operators.joins import update_from
from sylva.plans import summed
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows

# Made-up rows for these tests: densities on the thresholds, NULL keys and measures.
LOSS_ROWS = [
    ("XAA", 1, 1, 2001, 10, 1.0, 10.0),
    ("XAA", 1, 1, 2001, 15, 2.0, 20.0),
    ("XAA", 1, 1, 2001, 25, 4.0, 40.0),
    ("XAA", 1, 1, 2002, 15, 8.0, None),
    ("XAA", 2, None, 2001, 15, 16.0, 160.0),
    ("XAB", 1, 1, 2001, None, 32.0, 320.0),
]
EXTENT_ROWS = [("XAA", 1, 1, 10, 100.0), ("XAA", 1, 1, 15, 200.0),
               ("XAA", 2, None, 10, 400.0), ("XAB", 1, 1, 10, 800.0)]
BIOMASS_ROWS = [("XAA", 1, 1, 20, 50.0)]


@pytest.fixture()
def small(spark):
    loss = spark.createDataFrame(
        LOSS_ROWS, "iso string, adm1 int, adm2 int, year int, thresh int, area_raw double, "
                   "emissions_raw double")
    ext = spark.createDataFrame(EXTENT_ROWS, schemas.RAW_EXTENT)
    bio = spark.createDataFrame(BIOMASS_ROWS, schemas.RAW_BIOMASS)
    return loss, ext, bio


def test_summed_values_golden(small):
    loss, ext, bio = small
    got = th.summed_values(loss, ext, bio)
    want = [
        ("XAA", 1, 1, 2001, 10, 6.0, 60.0, 300.0, 50.0),
        ("XAA", 1, 1, 2001, 15, 4.0, 40.0, 200.0, 50.0),
        ("XAA", 1, 1, 2001, 20, 4.0, 40.0, None, 50.0),
        ("XAA", 1, 1, 2002, 10, 8.0, None, 300.0, 50.0),
        ("XAA", 2, None, 2001, 10, 16.0, 160.0, None, None),
    ]
    cols, rows = spark_rows(got)
    assert cols == [f.name for f in schemas.SUMMED_VALUES.fields]
    ok, msg = same_rows(rows, want)
    assert ok, msg


def test_repeated_threshold_counts_once(small):
    loss, _, _ = small
    once = th.loss_threshold_sums(loss, [10, 15])
    twice = th.loss_threshold_sums(loss, [15, 10, 15, 10])
    ok, msg = same_rows(spark_rows(once)[1], spark_rows(twice)[1])
    assert ok, msg


def test_threshold_between_densities_gets_a_row(small):
    loss, _, _ = small
    rows = spark_rows(th.loss_threshold_sums(loss, [20]))[1]
    assert ("XAA", 1, 1, 2001, 20, 4.0, 40.0) in rows


def test_inclusive_minus_exclusive_is_exact_class(spark):
    ext = spark.read.parquet(f"{sf_dir('sf0.01')}/raw_extent.parquet")
    t = 25
    inc = th.threshold_sums(ext, th.DISTRICT_KEYS, "tcd", {"v": "extent"}, [t], True)
    exc = th.threshold_sums(ext, th.DISTRICT_KEYS, "tcd", {"v": "extent"}, [t], False)
    exact = ext.where(F.col("tcd") == t).groupBy(*th.DISTRICT_KEYS).agg(F.sum("extent").alias("v"))
    keys = list(th.DISTRICT_KEYS)
    diff = (inc.alias("i").join(exc.alias("e"), [F.col(f"i.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "left")
            .select(*[F.col(f"i.{k}") for k in keys],
                    (F.col("i.v") - F.coalesce(F.col("e.v"), F.lit(0.0))).alias("d")))
    joined = diff.alias("d").join(exact.alias("x"), [F.col(f"d.{k}").eqNullSafe(F.col(f"x.{k}")) for k in keys], "left")
    bad = joined.where(F.abs(F.col("d") - F.coalesce(F.col("x.v"), F.lit(0.0))) > 1e-6).count()
    assert bad == 0


def test_nonnegative_totals_never_rise(spark):
    loss = spark.read.parquet(f"{sf_dir('sf0.01')}/raw_loss.parquet").where(F.col("area_raw") >= 0)
    sums = th.loss_threshold_sums(loss)
    wide = sums.groupBy("adm0", "adm1", "adm2", "loss_yr").pivot("tcd", list(th.DEFAULT_THRESHOLDS)).agg(F.first("area_of_loss"))
    ts = th.DEFAULT_THRESHOLDS
    cond = None
    for lo, hi in zip(ts, ts[1:]):
        c = F.col(str(hi)) > F.col(str(lo)) + 1e-9
        cond = c if cond is None else cond | c
    assert wide.where(cond).count() == 0


def test_density_classes_sum_to_cumulative(spark):
    loss = spark.read.parquet(f"{sf_dir('sf0.01')}/raw_loss.parquet")
    classes = th.density_class_sums(loss, th.LOSS_KEYS, "thresh", {"a": "area_raw"},
                                    th.DEFAULT_THRESHOLDS, inclusive=False)
    t = 25
    from_classes = (classes.where(F.col("class_low") >= t).groupBy(*th.LOSS_KEYS)
                    .agg(F.sum("a").alias("a")))
    cumulative = th.threshold_sums(loss, th.LOSS_KEYS, "thresh", {"a": "area_raw"}, [t], False)
    ok, msg = same_rows(spark_rows(from_classes)[1],
                        [r[:4] + (r[5],) for r in spark_rows(cumulative)[1]], rel=1e-9)
    assert ok, msg


def test_update_keeps_rows_and_overwrites_with_null(spark):
    target = spark.createDataFrame([("a", 1, 9.0), ("b", 2, 9.0), (None, 3, 9.0)],
                                   "k string, i int, v double")
    source = spark.createDataFrame([("a", None), (None, 5.0)], "k string, v double")
    rows = spark_rows(update_from(target, source, ["k"], ["v"]))[1]
    assert sorted(rows, key=str) == sorted([("a", 1, None), ("b", 2, 9.0), (None, 3, 9.0)], key=str)


def test_update_rejects_repeated_source_keys(spark):
    target = spark.createDataFrame([("a", 9.0)], "k string, v double")
    source = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "k string, v double")
    with pytest.raises(Exception, match="two rows for one key"):
        update_from(target, source, ["k"], ["v"]).collect()


@pytest.mark.parametrize("name", [
    "loss_threshold_sums", "extent_threshold_sums", "biomass_threshold_sums",
    "summed_values_build", "loss_threshold_append", "summed_values_update_extent",
    "summed_values_update_biomass", "summed_values_incremental", "density_class_areas",
    "extent_density_class_areas", "biomass_density", "threshold_monotonicity_check",
    "cumulative_loss_over_years", "summed_values_coverage", "loss_rows_above",
    "extent_rows_at_least",
])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_job_matches_its_sql(spark, name, sf):
    source = sf_dir(sf)
    assert_matches_sql(getattr(summed, name)(spark, source), source,
                       getattr(summed, name.upper() + "_SQL"))


def test_incremental_equals_full_rebuild(spark):
    source = sf_dir("sf0.01")
    full = spark_rows(summed.summed_values_build(spark, source))[1]
    inc = spark_rows(summed.summed_values_incremental(spark, source))[1]
    ok, msg = same_rows(full, inc, rel=1e-9)
    assert ok, msg


def test_append_twice_doubles_rows(spark, tmp_path):
    source = sf_dir("sf0.001")
    once = summed.loss_threshold_append(spark, source, out_dir=str(tmp_path / "t")).count()
    twice = summed.loss_threshold_append(spark, source, out_dir=str(tmp_path / "t")).count()
    assert twice == 2 * once


def test_merge_rerun_is_idempotent(spark, tmp_path):
    from sylva.plans.common import tables
    source = sf_dir("sf0.01")
    loss, ext, bio = tables(spark, source, "raw_loss", "raw_extent", "raw_biomass")
    cut = F.lit(summed.DEFAULT_CUTOFF).cast("timestamp")
    path, stage = str(tmp_path / "summed"), str(tmp_path / "stage")
    summed.write_bucketed_summed(th.summed_values(loss.where(F.col("loaded_at") < cut), ext, bio),
                                 path)
    new = loss.where(F.col("loaded_at") >= cut)
    first = spark_rows(summed.merge_into_summed_table(spark, path, new, ext, bio, stage))[1]
    again = spark_rows(summed.merge_into_summed_table(spark, path, new, ext, bio, stage))[1]
    full = spark_rows(th.summed_values(loss, ext, bio))[1]
    for rows in (again, full):
        ok, msg = same_rows(first, rows, rel=1e-9)
        assert ok, msg


def test_a_hundred_thresholds(spark):
    source = sf_dir("sf0.001")
    from sylva.plans.common import tables
    raw = tables(spark, source, "raw_loss", "raw_extent", "raw_biomass")
    many = th.summed_values(*raw, range(0, 100))
    assert len(many.columns) == 9
    few = th.summed_values(*raw)
    ok, msg = same_rows(spark_rows(many.where(F.col("tcd").isin(*th.DEFAULT_THRESHOLDS)))[1], spark_rows(few)[1])
    assert ok, msg
    between = {(r[0], r[1]) for r in many.where("tcd IN (30, 40)").groupBy("adm0", "adm1", "adm2", "loss_yr").agg(
        F.max(F.when(F.col("tcd") == 30, F.col("area_of_loss"))).alias("a"),
        F.max(F.when(F.col("tcd") == 40, F.col("area_of_loss"))).alias("b")).select("a", "b").collect()}
    assert between and all(a == pytest.approx(b) for a, b in between if a is not None)  # no class starts between them
