"""Stops in the middle of a change, and stored SQL with comments."""

import pytest
from pyspark.sql import DataFrameWriter

from sylva import schemas
from sylva.operators import definitions
from sylva.sources import sinks
from sylva.streaming import loss_stream


def _interrupted(monkeypatch, name):
    """Let the next replacement fail once everything before it is done."""
    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    monkeypatch.setattr(sinks, name, stop)


def test_partition_swap_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    spark.createDataFrame([(1, 0), (2, 1)], "v int, bucket int").write.partitionBy("bucket").parquet(table)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        _interrupted(patch, "replace_partitions")
        sinks.swap_in(spark.createDataFrame([(3, 1), (4, 1)], "v int, bucket int"), table, str(tmp_path / "s"), ["bucket"])
    # The state after a stop between deleting a partition and moving the new one in.
    spark.createDataFrame([(1, 0)], "v int, bucket int").write.mode("overwrite").partitionBy("bucket").parquet(table)
    for _ in range(2):
        sinks.finish_swap(spark, table)
        assert sorted(r.v for r in spark.read.parquet(table).collect()) == [1, 3, 4]


def test_streamed_groups_survive_a_stop(spark, tmp_path, monkeypatch):
    names = schemas.LOSS_SUMS.fieldNames()
    keys = ["adm0", "adm1", "adm2", "loss_yr", "tcd"]

    def rows(districts, area):
        values = [{"adm0": "AAA", "adm1": 1, "adm2": d, "loss_yr": 2001, "tcd": 10, "area_of_loss": area} for d in districts]
        return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schemas.LOSS_SUMS)

    def upsert(new):
        loss_stream.upsert_groups(spark, new, keys, ["adm0", "adm1"], str(tmp_path), schemas.LOSS_SUMS)
    upsert(rows(range(5), 1.0))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    for writing in ("parquet", "json"):  # the rows, then the line that publishes them
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(DataFrameWriter, writing, stop)
            upsert(rows([0], 2.0))
        assert {r.area_of_loss for r in loss_stream.read_merged(spark, str(tmp_path), schemas.LOSS_SUMS).collect()} == {1.0}
    upsert(rows([0], 2.0))
    found = loss_stream.read_merged(spark, str(tmp_path), schemas.LOSS_SUMS).collect()
    assert sorted(r.area_of_loss for r in found) == [1.0] * 4 + [2.0]


@pytest.mark.parametrize("text,value", [
    ("/* head */ SELECT 1 AS a /* tail */", 1), ("SELECT 1 AS a; -- it's done", 1),
    ("SELECT '--;' AS a ; ", "--;"), ("-- first\nSELECT \"/*\" AS a -- last 'word\n;;", "/*"),
    ("SELECT 'it\\'s; fine' AS a;", "it's; fine")])
def test_comments_and_semicolons_in_stored_sql(spark, text, value):
    assert definitions.run_stored_sql(spark, text).first().a == value


def test_only_comments_is_no_definition(spark):
    with pytest.raises(definitions.DefinitionError):
        definitions.run_stored_sql(spark, " /* nothing */ ; -- here")


def test_a_template_is_found_among_very_many(spark):
    rows = [(5, f"other{i}", "SELECT 1") for i in range(1000)] + [(5, "nat", "SELECT 2")]
    queries = spark.createDataFrame(rows, "indicator_id int, admin_level string, sql string")
    assert definitions.select_template(queries, 5, "nat") == "SELECT 2"
