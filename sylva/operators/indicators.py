"""Indicators: grouped sums shaped into rows of the long indicator table.

An indicator result is keyed by country (``iso``), recoded density class
(``thresh2``), boundary overlay and, by level, region (``adm1``) and year.
``to_long_rows`` joins the country name and shapes any such result into the
ten columns of the long table; ``rollup_view`` does the same for a derived
table keyed by ``adm0``/``tcd``/``loss_yr``, summing its values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sylva import schemas
from sylva.functions import recode_threshold, region_key
from sylva.operators.joins import with_country_name

LEVELS = ("nat", "subnat")
LONG_COLUMNS = [f.name for f in schemas.INDICATORS.fields]


@dataclass(frozen=True)
class IndicatorSpec:
    """A built-in indicator: the sum of one measure of a collection table."""

    indicator_id: int
    table: str
    measure: str
    yearly: bool


# The built-in indicators: 1 is loss area per year, 3 is extent and 4 is
# biomass stock (neither yearly).
BUILTIN = {
    1: IndicatorSpec(1, "year_values", "area_ha", True),
    3: IndicatorSpec(3, "extent_values", "extent_ha", False),
    4: IndicatorSpec(4, "extent_values", "biomassextent_mg", False),
}


def check_level(level: str) -> str:
    """Reject levels other than ``nat`` and ``subnat``."""
    if level not in LEVELS:
        raise ValueError(f"admin level must be one of {LEVELS}, got {level!r}")
    return level


def aggregate_measure(collection: DataFrame, measure: str, indicator_id: int,
                      level: str, yearly: bool) -> DataFrame:
    """Sum a measure by country, recoded threshold and boundary, plus region
    for the sub-national level and year when yearly.

    NULL keys form their own groups; a sum over only NULLs is NULL.  The
    indicator id is added after aggregating (a constant never enters the
    grouping).
    """
    check_level(level)
    keys = [F.col("iso"), recode_threshold("thresh").alias("thresh2"), F.col("boundary_name")]
    if level == "subnat":
        keys.append(F.col("adm1"))
    if yearly:
        keys.append(F.col("year"))
    return (collection.groupBy(*keys)
            .agg(F.sum(F.col(measure).cast("double")).alias("value"))
            .withColumn("indicator_id", F.lit(indicator_id).cast("int")))


def to_long_rows(result: DataFrame, countries: DataFrame, level: str,
                 yearly: bool) -> DataFrame:
    """Name and shape an indicator result as long-table rows.

    ``result`` has ``iso, thresh2, boundary_name, value, indicator_id`` plus
    ``adm1`` (sub-national) and ``year`` (yearly).  Values are not summed
    again; non-yearly rows get year 0; national rows carry the bare code as
    region key and a NULL region id.
    """
    check_level(level)
    named = with_country_name(result, countries, code="iso")
    subnat = level == "subnat"
    return named.select(
        F.col("iso").cast("string").alias("iso"),
        F.col("admin0_name").cast("string"),
        F.col("boundary_name").cast("string").alias("boundary"),
        F.col("indicator_id").cast("int"),
        F.col("thresh2").cast("int").alias("thresh"),
        (F.col("year").cast("int") if yearly else F.lit(0)).alias("year"),
        F.col("value").cast("double"),
        F.lit(None).cast("string").alias("text_value"),
        (region_key("iso", "adm1") if subnat else F.col("iso")).alias("iso_and_subnat"),
        (F.col("adm1").cast("int") if subnat else F.lit(None).cast("int")).alias("sub_nat_id"),
    )


def builtin_indicator(collection: DataFrame, countries: DataFrame, spec: IndicatorSpec,
                      level: str) -> DataFrame:
    """Indicator 1, 3 or 4 at one level, as long-table rows."""
    result = aggregate_measure(collection, spec.measure, spec.indicator_id, level, spec.yearly)
    return to_long_rows(result, countries, level, spec.yearly)


def rollup_view(view: DataFrame, countries: DataFrame, indicator_id: int,
                level: str = "nat") -> DataFrame:
    """Roll a derived table (``adm0, adm1, tcd, loss_yr, value``) up to long rows.

    The country join comes first, so a code listed k times counts k times in
    the sum, and unknown codes drop out.  Thresholds are not recoded on this
    path; the boundary is always ``admin``.
    """
    check_level(level)
    named = with_country_name(view, countries, code="adm0", name="name_english")
    keys = ["adm0", "name_english", "tcd", "loss_yr"] + (["adm1"] if level == "subnat" else [])
    summed = named.groupBy(*keys).agg(F.sum(F.col("value").cast("double")).alias("value"))
    subnat = level == "subnat"
    return summed.select(
        F.col("adm0").cast("string").alias("iso"),
        F.col("name_english").cast("string").alias("admin0_name"),
        F.lit("admin").alias("boundary"),
        F.lit(indicator_id).cast("int").alias("indicator_id"),
        F.col("tcd").cast("int").alias("thresh"),
        F.col("loss_yr").cast("int").alias("year"),
        F.col("value"),
        F.lit(None).cast("string").alias("text_value"),
        (region_key("adm0", "adm1") if subnat else F.col("adm0")).alias("iso_and_subnat"),
        (F.col("adm1").cast("int") if subnat else F.lit(None).cast("int")).alias("sub_nat_id"),
    )


def regional_sums(collection: DataFrame, specs: list[IndicatorSpec]) -> DataFrame:
    """Region-level sums of several built-in indicators of one collection
    table in a single aggregation (one scan for all of them)."""
    yearly = {s.yearly for s in specs}
    if len(yearly) != 1 or len({s.table for s in specs}) != 1:
        raise ValueError("indicators summed together must share a table and a year grain")
    keys = [F.col("iso"), recode_threshold("thresh").alias("thresh2"), F.col("boundary_name"),
            F.col("adm1")] + ([F.col("year")] if yearly.pop() else [])
    return collection.groupBy(*keys).agg(
        *[F.sum(F.col(s.measure).cast("double")).alias(f"value_{s.indicator_id}") for s in specs])


def national_from_regional(regional: DataFrame, specs: list[IndicatorSpec]) -> DataFrame:
    """Country-level sums as sums of the regional sums (NULL when every region
    is NULL), so the collection table is not scanned again."""
    keys = [c for c in ("iso", "thresh2", "boundary_name", "year") if c in regional.columns]
    return regional.groupBy(*keys).agg(
        *[F.sum(f"value_{s.indicator_id}").alias(f"value_{s.indicator_id}") for s in specs])


def builtin_indicators_shared(collection: DataFrame, countries: DataFrame,
                              specs: list[IndicatorSpec],
                              levels=LEVELS) -> list[DataFrame]:
    """Long-table rows of several built-in indicators of one table at both
    levels, all fed by one regional aggregation.  Within one written plan the
    regional aggregation's shuffle is computed once and reused."""
    regional = regional_sums(collection, specs)
    national = national_from_regional(regional, specs)
    out = []
    for spec in specs:
        for level in levels:
            source = regional if level == "subnat" else national
            result = source.select(
                *[c for c in source.columns if not c.startswith("value_")],
                F.col(f"value_{spec.indicator_id}").alias("value"),
                F.lit(spec.indicator_id).cast("int").alias("indicator_id"))
            out.append(to_long_rows(result, countries, level, spec.yearly))
    return out
