"""Writing published tables.

Four write patterns cover every job:

* ``overwrite_table`` -- a rebuild; rerunning it after a stop leaves one copy.
* ``append_rows``     -- an append with no duplicate check; columns the rows
  lack are filled with NULL so a partial result fits a wider table.
* ``replace_partitions`` -- dynamic partition overwrite: only the partitions
  present in the new rows are swapped, each one as a whole, so readers see
  either the old or the new rows of a partition.
* ``swap_in`` -- a change of a table that other runs also change: staged
  first, journalled, and completed by the next run if this one stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _conform(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    if schema is None:
        return df
    present = {c.lower() for c in df.columns}
    cols = [
        (F.col(f.name) if f.name.lower() in present else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    schema: T.StructType | None = None) -> None:
    """Replace the table at ``path`` (a rebuild; rerunning leaves one copy)."""
    writer = _conform(df, schema).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                schema: T.StructType | None = None) -> None:
    """Append to the table at ``path``; columns of ``schema`` the rows lack are NULL."""
    writer = _conform(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       schema: T.StructType | None = None) -> None:
    """Swap in the partitions present in ``df``; all others stay as they are."""
    (_conform(df, schema).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def _journal(table: str) -> str:
    return table.rstrip("/") + ".swap"


def swap_in(df: DataFrame, table: str, stage: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the partitions present in ``df`` (or the whole table) so that a stop loses nothing.

    The rows are written to a new folder below ``stage`` first.  Once they are
    complete, a journal beside the table names that folder, and only then is the
    table touched.  Whoever changes the table next calls ``finish_swap`` before reading it.
    """
    spark = df.sparkSession
    staged = f"{stage.rstrip('/')}/{uuid.uuid4().hex}"
    overwrite_table(df, staged, partition_by)
    note = spark.createDataFrame([(staged, list(partition_by))], "stage string, partitions array<string>")
    note.coalesce(1).write.mode("overwrite").json(_journal(table))
    finish_swap(spark, table)


def finish_swap(spark: SparkSession, table: str) -> None:
    """Complete a replacement that a stop interrupted; does nothing if there is none."""
    try:
        pending = spark.read.schema("stage string, partitions array<string>").json(_journal(table)).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return
    if pending is None:
        return
    rows = spark.read.parquet(pending.stage)
    if pending.partitions:
        replace_partitions(rows, table, pending.partitions)
    else:
        overwrite_table(rows, table)
    spark.createDataFrame([], "stage string, partitions array<string>").write.mode("overwrite").json(_journal(table))


def read_published(spark: SparkSession, path: str,
                   schema: T.StructType | None = None, may_be_missing: bool = False) -> DataFrame:
    """Read a published table back, columns in declared order.

    A partitioned table without rows has no file to tell its columns; it is
    read as an empty table of ``schema``.  So is a table that nothing has been
    written to yet, if it ``may_be_missing``.
    """
    empty = {"UNABLE_TO_INFER_SCHEMA", *(["PATH_NOT_FOUND"] if may_be_missing else [])}
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if schema is None or exc.getCondition() not in empty:
            raise
        return spark.createDataFrame([], schema)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A published table, or None when nothing has been published at ``path``.

    A stop during the first write can leave a folder without data files; it counts as nothing.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_bucketed(spark: SparkSession, path: str, buckets: list[int]) -> DataFrame | None:
    """The given buckets of a table partitioned by ``bucket`` (None if absent)."""
    table = read_if_exists(spark, path)
    if table is None:
        return None
    if "bucket" not in table.columns:
        raise ValueError(f"{path} is not partitioned by bucket; merges need a bucketed table")
    return table.where(F.col("bucket").isin(buckets))
