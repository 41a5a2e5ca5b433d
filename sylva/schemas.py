"""Declared schemas of every input and output table.

Every column is nullable: the inputs are delivered dirty and the checks in
``sylva.operators.quality`` decide what is valid, not the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def struct(ddl: str) -> T.StructType:
    """Build a nullable ``StructType`` from ``"name type, name type"`` text."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.lower()], True))
    return T.StructType(fields)


# Inputs -----------------------------------------------------------------

RAW_LOSS = struct(
    "iso string, adm1 int, adm2 int, year int, thresh int, area_raw double, "
    "emissions_raw double, tile_id string, loaded_at timestamp"
)
RAW_EXTENT = struct("adm0 string, adm1 int, adm2 int, tcd int, extent double")
RAW_BIOMASS = struct("adm0 string, adm1 int, adm2 int, tcd int, biomass double")
YEAR_VALUES = struct(
    "iso string, adm1 int, thresh int, boundary_name string, year int, area_ha double"
)
EXTENT_VALUES = struct(
    "iso string, adm1 int, thresh int, boundary_name string, extent_ha double, "
    "biomassextent_mg double"
)
COUNTRIES = struct("iso string, name_english string")
INDICATOR_DEFS = struct(
    "indicator_id int, source string, qry_name string, sql_statement string"
)
INDICATOR_QUERIES = struct("indicator_id int, admin_level string, sql string")

# The long indicator table: one value per row, appended to over time.
INDICATORS = struct(
    "iso string, admin0_name string, boundary string, indicator_id int, thresh int, "
    "year int, value double, text_value string, iso_and_subnat string, sub_nat_id int"
)
INDICATOR_STORE = INDICATORS

# Loss as numbered files; a file may be sent again, whole, with a higher ``sending``.
LOSS_FILES = struct(
    "file_id bigint, sending int, iso string, adm1 int, adm2 int, year int, thresh int, "
    "area_raw double, emissions_raw double"
)
# Successive loads of the long table, each a complete version of its indicator.
INDICATOR_LOADS = struct(
    "indicator_id int, loaded_at timestamp, iso string, boundary string, thresh int, year int, "
    "iso_and_subnat string, value double"
)

# Outputs ----------------------------------------------------------------

CUM_EXTENT = struct("adm0 string, adm1 int, adm2 int, tcd int, extent2000 double")
CUM_BIOMASS = struct("adm0 string, adm1 int, adm2 int, tcd int, biomass_extent double")
LOSS_SUMS = struct(
    "adm0 string, adm1 int, adm2 int, loss_yr int, tcd int, area_of_loss double, "
    "biomass double"
)
# Note: ``biomass`` holds summed emissions, a name kept for
# compatibility with existing consumers of the summed table.
SUMMED_VALUES = struct(
    "adm0 string, adm1 int, adm2 int, loss_yr int, tcd int, area_of_loss double, "
    "biomass double, extent2000 double, biomass_extent double"
)

TABLES = {
    "raw_loss": RAW_LOSS,
    "raw_extent": RAW_EXTENT,
    "raw_biomass": RAW_BIOMASS,
    "year_values": YEAR_VALUES,
    "extent_values": EXTENT_VALUES,
    "countries": COUNTRIES,
    "indicator_defs": INDICATOR_DEFS,
    "indicator_queries": INDICATOR_QUERIES,
    "indicator_store": INDICATOR_STORE,
    "loss_files": LOSS_FILES,
    "indicator_loads": INDICATOR_LOADS,
}

# Columns that hold measures; any numeric file type is accepted for them
# and cast to DOUBLE on read.
MEASURES = {
    "area_raw", "emissions_raw", "extent", "biomass", "area_ha", "extent_ha",
    "biomassextent_mg", "value",
}
