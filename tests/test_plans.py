"""Plan shape: one scan per raw table, pushdown, broadcast, no Python UDFs."""

import contextlib
import io

from sylva import schemas
from sylva.operators import quality as q
from sylva.plans import indicators, quality, reports, summed
from tests.support import sf_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.startswith("Location:") and f"/{table}.parquet" in line)


def test_summed_table_scans_each_raw_table_once(spark):
    text = plan_text(_summed_plan(spark))
    for table in ("raw_loss", "raw_extent", "raw_biomass"):
        assert _scans(text, table) == 1, text


def _summed_plan(spark):
    from sylva.operators import thresholds as th
    from sylva.plans.common import tables
    loss, ext, bio = tables(spark, sf_dir("sf0.01"), "raw_loss", "raw_extent", "raw_biomass")
    return th.summed_values(loss, ext, bio)


def test_threshold_filter_and_columns_reach_the_scan(spark):
    text = plan_text(summed.loss_threshold_sums(spark, sf_dir("sf0.01")))
    assert "GreaterThan(thresh,10)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert read_schema and all("tile_id" not in line and "loaded_at" not in line for line in read_schema)


def test_country_dimension_is_broadcast(spark):
    text = plan_text(indicators.builtin_rows(spark, sf_dir("sf0.01"), 4, "subnat"))
    assert "BroadcastHashJoin" in text


def test_no_python_udfs_in_plans(spark):
    source = sf_dir("sf0.01")
    frames = [_summed_plan(spark), reports.national_loss_summary(spark, source),
              quality.emissions_gap_fill(spark, source), reports.top_loss_districts(spark, source),
              indicators.template_rows(spark, source, 5, "subnat")]
    for df in frames:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_gap_fill_broadcasts_bounded_factors(spark):
    text = plan_text(quality.emissions_gap_fill(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in text
    assert _scans(text, "raw_loss") == 1


def test_top_k_limits_groups_before_the_shuffle(spark):
    text = plan_text(reports.top_loss_districts(spark, sf_dir("sf0.01")))
    lines = text.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    assert partial, text
    assert any("Partial" in line for line in lines if "row_number()" in line and "10" in line)


def test_delivery_times_are_shuffled_once_per_delivery(spark):
    text = plan_text(q.redeliveries(spark.createDataFrame([], schemas.RAW_LOSS)))
    summaries = [part for part in text.split("\n\n") if "HashAggregate" in part.splitlines()[0] and "Keys" in part]
    per_delivery = [part for part in summaries if "loaded_at" in part.split("Keys")[1].splitlines()[0]]
    assert per_delivery and not any("min(loaded_at" in part for part in per_delivery), text
