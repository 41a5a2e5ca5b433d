"""Joins: the country dimension and update-joins into the summed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_country_name(df: DataFrame, countries: DataFrame, code: str = "iso",
                      name: str = "admin0_name") -> DataFrame:
    """Inner equi-join on the exact country code, adding the English name.

    Codes missing from ``countries`` drop out; a code listed k times yields k
    rows, each with that listing's name.  The country list is a small
    dimension read straight from its file, so the planner's size estimate is
    the file size and the join is broadcast below the configured threshold
    (``spark.sql.autoBroadcastJoinThreshold``) and shuffled above it.
    """
    dim = countries.select(F.col("iso").alias("_country_iso"),
                           F.col("name_english").alias(name))
    return df.join(dim, F.col(code) == F.col("_country_iso"), "inner").drop("_country_iso")


def without_country(df: DataFrame, countries: DataFrame, code: str) -> DataFrame:
    """Rows whose code has no exact match in the country list (anti-join)."""
    dim = countries.select(F.col("iso").alias("_country_iso"))
    return df.join(dim, F.col(code) == F.col("_country_iso"), "left_anti")


class DuplicateSourceKey(RuntimeError):
    """An update source holds two rows for one key."""


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                columns: Sequence[str], check_unique: bool = True) -> DataFrame:
    """SQL ``UPDATE target SET columns = source.columns`` joined on ``keys``.

    Expressed as a left join with a match marker: every target row is kept
    and no row is inserted; a matched row takes the source value even when
    that value is NULL; an unmatched row keeps its own.  Keys compare with
    plain equality, so a NULL key never matches.  With ``check_unique`` a
    source holding two rows for one key fails the job (the check runs inside
    the same plan, on the source's own aggregation).
    """
    src_keys = [f"_src_{k}" for k in keys]
    src = source.select(*[F.col(k).alias(s) for k, s in zip(keys, src_keys)],
                        *[F.col(c).alias(f"_new_{c}") for c in columns])
    if check_unique:
        counted = src.groupBy(*src_keys).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.first(f"_new_{c}").alias(f"_new_{c}") for c in columns])
        src = counted.select(
            *src_keys,
            *[F.when(F.col("_n") > 1,
                     F.raise_error(F.lit("update source holds two rows for one key")))
              .otherwise(F.col(f"_new_{c}")).alias(f"_new_{c}") for c in columns])
    src = src.withColumn("_matched", F.lit(True))
    cond = [F.col(k) == F.col(s) for k, s in zip(keys, src_keys)]
    joined = target.join(src, cond, "left")
    out = [
        (F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
         if c in columns else F.col(c))
        for c in target.columns
    ]
    return joined.select(*out)
