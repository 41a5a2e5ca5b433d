"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sylva.session import new_run_dir
from sylva.sources.tables import SourceTables


def output_dir(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """The folder a job publishes to: ``out_dir``, or a fresh one under the work folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, label)


def tables(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables of a job (each read and checked once)."""
    return SourceTables(spark, source_dir).get(*names)
