"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from sylva.functions.columns import (
    recode_threshold, region_key, ratio, is_blank, is_country_code, has_edge_space,
    strip_space, within_relative, null_safe_equal, utc_day,
)

__all__ = [
    "recode_threshold", "region_key", "ratio", "is_blank", "is_country_code",
    "has_edge_space", "strip_space", "within_relative", "null_safe_equal", "utc_day",
]
