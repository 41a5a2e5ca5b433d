"""Data-quality operators: validation, duplicates, codes and deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylva.functions import has_edge_space, is_country_code, strip_space
from sylva.operators.joins import without_country

Rule = tuple[str, Column]


def _density_bad(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0) | (F.col(c) > 100)


def _missing_or_negative(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) < 0)


def _boundary_bad(c: str) -> Column:
    b = F.col(c)
    return b.isNull() | (b == "") | (b != F.lower(b)) | has_edge_space(b)


# Validation rules per table, checked in order; the first failure is the reason.


def raw_loss_rules() -> list[Rule]:
    """Rules for delivered loss rows, in the order they are checked."""
    return [
        ("iso", ~is_country_code("iso")),
        ("adm1", F.col("adm1").isNull()),
        ("year", F.col("year").isNull()),
        ("thresh", _density_bad("thresh")),
        ("area", _missing_or_negative("area_raw")),
        ("emissions", F.col("emissions_raw") < 0),
    ]


def raw_extent_rules() -> list[Rule]:
    """Rules for extent rows, in the order they are checked."""
    return [
        ("adm0", ~is_country_code("adm0")),
        ("adm1", F.col("adm1").isNull()),
        ("tcd", _density_bad("tcd")),
        ("extent", _missing_or_negative("extent")),
    ]


def raw_biomass_rules() -> list[Rule]:
    """Rules for biomass rows, in the order they are checked."""
    return [
        ("adm0", ~is_country_code("adm0")),
        ("adm1", F.col("adm1").isNull()),
        ("tcd", _density_bad("tcd")),
        ("biomass", _missing_or_negative("biomass")),
    ]


def year_values_rules() -> list[Rule]:
    """Rules for the yearly loss collection table, in order."""
    return [
        ("iso", ~is_country_code("iso")),
        ("boundary", _boundary_bad("boundary_name")),
        ("thresh", _density_bad("thresh")),
        ("year", F.col("year").isNull()),
        ("area", _missing_or_negative("area_ha")),
    ]


def extent_values_rules() -> list[Rule]:
    """Rules for the extent and biomass collection table, in order."""
    return [
        ("iso", ~is_country_code("iso")),
        ("boundary", _boundary_bad("boundary_name")),
        ("thresh", _density_bad("thresh")),
        ("extent", _missing_or_negative("extent_ha")),
        ("biomass", F.col("biomassextent_mg") < 0),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """Name of the first failed rule, NULL when all pass (NULL tests pass)."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row once, with a ``reason`` column; nothing corrected or dropped."""
    return df.withColumn("reason", first_failure(rules))


def clean_country_list(countries: DataFrame) -> DataFrame:
    """One row per exact code with its name stripped of edge white space.

    ``status`` is ``ok`` for a code listed once, ``repeated`` for a code
    listed several times under one name, and ``conflict`` (name NULL) when the
    listings disagree; a NULL name counts as a value of its own.
    """
    clean = strip_space("name_english")
    grouped = countries.groupBy("iso").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(clean).alias("_n_names"),
        F.max(clean.isNull().cast("int")).alias("_has_null"),
        F.max(clean).alias("_name"))
    distinct_names = F.col("_n_names") + F.col("_has_null")
    return grouped.select(
        "iso",
        F.when(distinct_names == 1, F.col("_name")).alias("name_english"),
        F.col("n_rows").cast("bigint"),
        F.when(distinct_names == 1,
               F.when(F.col("n_rows") == 1, "ok").otherwise("repeated"))
        .otherwise("conflict").alias("status"))


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated row counts of a table over all columns.

    Copies collapse in the map-side partial aggregation, so a hot group of
    copies costs one partial row per map task.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.agg(
        F.sum("_n").cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("bigint").alias("repeated_groups"),
    ).select(F.lit(table_name).alias("table_name"), "total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
             "repeated_groups")


def unmatched_codes(df: DataFrame, code: str, countries: DataFrame,
                    table_name: str) -> DataFrame:
    """Codes of a fact table with no exact row in the country list, with counts."""
    counts = df.groupBy(F.col(code).alias("iso")).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return without_country(counts, countries, "iso").select(
        F.lit(table_name).alias("table_name"), "iso", "n_rows")


CELL = ("iso", "adm1", "adm2", "year", "thresh")


def redeliveries(raw_loss: DataFrame) -> DataFrame:
    """Loss cells delivered at two or more distinct times, with the spread of
    their areas.  Cells group NULL-equal.

    Rows are summed up per delivery first: its time is the same for all of them,
    so only the areas and the number of rows travel with it.
    """
    deliveries = raw_loss.groupBy(*CELL, "loaded_at").agg(
        F.count(F.lit(1)).alias("_n"), F.min("area_raw").alias("_min"), F.max("area_raw").alias("_max"))
    return (deliveries.groupBy(*CELL)
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count("loaded_at").cast("bigint").alias("n_deliveries"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 F.min("_min").alias("min_area"),
                 F.max("_max").alias("max_area"))
            .where(F.col("n_deliveries") >= 2))


def latest_per_cell(deliveries: DataFrame) -> DataFrame:
    """One current row per cell: the latest delivery wins, then the larger
    area, then the larger emissions (NULL lowest).

    Implemented as ``max`` over a struct ordered by those columns, which
    aggregates partially on the map side, so a cell delivered many times never
    gathers all its rows in one task.  Any order or batching of the inputs
    gives the same result.
    """
    rest = [c for c in deliveries.columns
            if c not in CELL and c not in ("loaded_at", "area_raw", "emissions_raw")]
    ranked = F.struct("loaded_at", "area_raw", "emissions_raw", *rest)
    return (deliveries.groupBy(*CELL).agg(F.max(ranked).alias("_w"))
            .select(*CELL, "_w.*").select(*deliveries.columns))


def upsert_latest(current: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Merge deliveries into a current-cell table; idempotent."""
    return latest_per_cell(current.unionByName(deliveries.select(*current.columns)))


def emission_factors(raw_loss: DataFrame) -> DataFrame:
    """Emissions per hectare per country and density class, from rows that
    report a positive area and a non-negative emission."""
    training = raw_loss.where((F.col("area_raw") > 0) & (F.col("emissions_raw") >= 0))
    return (training.groupBy("iso", "thresh")
            .agg((F.sum("emissions_raw") / F.sum("area_raw")).alias("factor")))


def fill_emissions(raw_loss: DataFrame, factors: DataFrame) -> DataFrame:
    """Every loss row, with emissions filled from its class factor where missing.

    ``factors`` should be read from files: the planner then knows its size and
    sends it to every task only while it is small.
    """
    f = factors.select(F.col("iso").alias("_f_iso"), F.col("thresh").alias("_f_thresh"), "factor")
    joined = raw_loss.join(
        f, (F.col("iso") == F.col("_f_iso")) & F.col("thresh").eqNullSafe(F.col("_f_thresh")),
        "left")
    can_fill = F.col("emissions_raw").isNull() & F.col("area_raw").isNotNull() & F.col("factor").isNotNull()
    return joined.select(
        *raw_loss.columns,
        F.when(F.col("emissions_raw").isNotNull(), F.col("emissions_raw"))
        .when(can_fill, F.col("area_raw") * F.col("factor")).alias("emissions_filled"),
        can_fill.alias("filled"))
