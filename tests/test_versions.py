"""Tables kept as versions: readers and stops at every point of a change."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from sylva.plans import store as jobs
from sylva.sources import sinks
from sylva.sources.versions import TableMoved, VersionedTable
from tests.support import sf_dir

SCHEMA = T.StructType([T.StructField("v", T.IntegerType()), T.StructField("part", T.IntegerType()),
                       T.StructField("text", T.StringType())])


def made(spark, *rows):
    return spark.createDataFrame([(v, p, None) for v, p in rows], SCHEMA)


def values(df):
    return sorted(r.v for r in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "part")


def test_changes_and_earlier_versions(spark, table):
    assert values(table.read()) == []
    table.append(made(spark, (1, 0), (2, 1), (3, None)))
    table.append(made(spark, (1, 0)).drop("text"))
    assert values(table.read()) == [1, 1, 2, 3]
    table.replace(made(spark, (5, 0)))
    assert values(table.read()) == [2, 3, 5] and values(table.read(parts=[0, None])) == [3, 5]
    table.replace(made(spark, (6, 1)), parts=[0, 1, None])
    assert values(table.read()) == [6]
    table.rewrite(table.read().union(made(spark, (7, 2))), notes={"state": "checked"})
    assert values(table.read()) == [6, 7] and table.version().notes == {"state": "checked"}
    assert [values(table.read(n)) for n in range(1, 5)] == [[1, 2, 3], [1, 1, 2, 3], [2, 3, 5], [6]]
    assert table.read().columns == SCHEMA.names
    with pytest.raises(ValueError):
        table.read(9)


def test_a_change_does_not_read_its_rows_back(spark, table, monkeypatch):
    table.append(made(spark, (1, 0), (2, None)))

    def scan(folder):
        raise AssertionError(f"{folder} is read again")
    monkeypatch.setattr(table, "_parts_in", scan)
    assert table.append(made(spark, (3, 4), (4, 4))).loads[-1][1] == ("4",)
    assert table.replace(made(spark, (5, None))).loads[-1][1] == ("__HIVE_DEFAULT_PARTITION__",)
    assert len(table.append(made(spark)).loads) == 3  # a load without rows leaves no trace
    assert values(table.read()) == [1, 3, 4, 5]


def test_an_empty_table_needs_no_join(spark, table):
    joined = table.read().join(made(spark, (1, 0)).select("v"), "v", "left_anti")
    assert "Join" not in joined._jdf.queryExecution().optimizedPlan().toString()
    assert values(joined) == [] and joined.columns[0] == "v"


def test_a_reader_keeps_its_rows_while_the_table_changes(spark, table):
    table.append(made(spark, (1, 0), (2, 1)))
    reading = table.read()
    table.rewrite(made(spark, (9, 0)))
    assert values(reading) == [1, 2] and values(table.read()) == [9]


@pytest.mark.parametrize("stop_in", ["parquet", "json"])
def test_a_stop_leaves_the_old_version(spark, table, monkeypatch, stop_in):
    table.append(made(spark, (1, 0), (2, 1)))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    for change in (table.append, table.replace, table.rewrite):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(DataFrameWriter, stop_in, stop)
            change(made(spark, (3, 0)))
        assert values(table.read()) == [1, 2]
    table.replace(made(spark, (3, 0)))
    assert values(table.read()) == [2, 3]


def test_a_change_of_an_older_version_is_refused(spark, table):
    table.append(made(spark, (1, 0)))
    base = table.version()
    table.append(made(spark, (2, 0)))
    with pytest.raises(TableMoved):
        table.rewrite(made(spark, (3, 0)), base)
    assert values(table.read()) == [1, 2]


def test_plain_table_with_an_unfinished_swap_is_taken_over(spark, table, tmp_path, monkeypatch):
    made(spark, (1, 0), (2, 1)).write.partitionBy("part").parquet(table.path)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sinks, "replace_partitions", stop)
        sinks.swap_in(made(spark, (3, 1)), table.path, str(tmp_path / "s"), ["part"])
    table.append(made(spark, (4, 1)))
    table.rewrite(table.read())
    assert values(table.read()) == [1, 3, 4]


def test_rows_appended_after_a_stopped_repair_stay(spark, tmp_path, monkeypatch):
    source, path = sf_dir("sf0.001"), str(tmp_path / "store")
    spark.read.parquet(f"{source}/indicator_store.parquet").write.partitionBy("indicator_id").parquet(path)

    def stop(*args, **kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "json", stop)
        jobs.indicator_store_normalize(spark, source, store_path=path)
    appended = jobs.indicator_store_append(spark, source, store_path=path).count()
    assert jobs.indicator_store_normalize(spark, source, store_path=path).count() == appended
