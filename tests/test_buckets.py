"""Bucketed tables: changes rewrite what they touch, and full buckets are split."""

from pyspark.sql import functions as F

from sylva import schemas
from sylva.plans import summed
from sylva.sources.buckets import BucketedTable

SCHEMA = schemas.struct("k string, v int")


def test_growing_table_splits_full_buckets_only(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], bucket_rows=40)
    table.write(spark.range(600).selectExpr("CAST(id AS string) AS k", "1 AS v"))
    assert len(table.directory(table.table.version())) == 16
    some = spark.createDataFrame([("1", 5), ("new", 5), (None, 5)], SCHEMA)
    touched = table.change(some, lambda rows: rows.where("k IS DISTINCT FROM '1'").unionByName(some))
    assert 1 <= len(touched) <= 3
    everything = table.read()
    other = BucketedTable(spark, str(tmp_path / "table"), SCHEMA, ["k"], bucket_rows=10)
    other.change(everything, lambda rows: rows.withColumn("v", F.col("v") + 1))
    names = other.directory(other.table.version())
    assert len(names) > 16
    assert sum(1 / int(n.split(".")[0]) for n in names) == 1  # every hash has one bucket
    other.change(some, lambda rows: rows)
    found = dict(other.read().collect())
    assert len(found) == 602 and {k: v for k, v in found.items() if v != 2} == {"1": 6, "new": 6, None: 6}


def test_update_rewrites_only_buckets_with_changed_districts(spark, tmp_path):
    path = str(tmp_path / "summed")
    rows = spark.range(200).selectExpr("'XAA' AS adm0", "1 AS adm1", "CAST(id AS int) AS adm2", "2001 AS loss_yr", "10 AS tcd",
                                       "1.0D AS area_of_loss")
    table = summed.summed_table(spark, path)
    table.write(rows)
    source = rows.selectExpr("adm0", "adm1", "adm2", "tcd", "2.0D AS extent2000")
    summed.update_summed_table(spark, path, source, "extent2000")
    before = table.table.version()
    one = source.withColumn("extent2000", F.when(F.col("adm2") == 7, 3.0).otherwise(2.0))
    summed.update_summed_table(spark, path, one, "extent2000")
    after = table.table.version()
    assert [len(parts) for _, parts in after.loads] == [15, 1]
    summed.update_summed_table(spark, path, one, "extent2000")
    assert table.table.version() == after != before
    assert table.read().groupBy("extent2000").count().orderBy("extent2000").collect() == [(2.0, 199), (3.0, 1)]


def test_plain_bucketed_table_is_taken_over(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(40).selectExpr("CAST(id AS string) AS k", "1 AS v", "id % 3 AS bucket").write.partitionBy("bucket").parquet(path)
    table = BucketedTable(spark, path, SCHEMA, ["k"])
    some = spark.createDataFrame([("7", 5)], SCHEMA)
    table.change(some, lambda rows: rows.where("k <> '7'").unionByName(some))
    assert sorted(r.v for r in table.read().collect()) == [1] * 39 + [5]
