"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and are safe under ANSI mode (no expression here
can raise on division by zero or a bad cast).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode_threshold(thresh: ColumnOrName) -> Column:
    """Merge the lowest density class: some countries label it 0, others 1."""
    t = _col(thresh)
    return F.when(t == 0, F.lit(1)).otherwise(t).cast("int")


def region_key(iso: ColumnOrName, adm1: ColumnOrName) -> Column:
    """Country code followed directly by the region number (``XAA`` + 12 is
    ``XAA12``); NULL when the region is NULL."""
    return F.concat(_col(iso), _col(adm1).cast("int").cast("string"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator``; NULL when either is NULL or the divisor is 0."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator).cast("double") / d.cast("double"))


def is_blank(text: ColumnOrName) -> Column:
    """True for NULL, empty or white-space-only text."""
    t = _col(text)
    return t.isNull() | t.rlike(r"^\s*$")


def is_country_code(code: ColumnOrName) -> Column:
    """Exactly three upper-case letters A-Z; NULL counts as invalid."""
    c = _col(code)
    return F.coalesce((F.length(c) == 3) & c.rlike("^[A-Z]{3}$"), F.lit(False))


def has_edge_space(text: ColumnOrName) -> Column:
    """True when text starts or ends with white space (NULL gives False)."""
    t = _col(text)
    return F.coalesce(t.rlike(r"^\s") | t.rlike(r"\s$"), F.lit(False))


def strip_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing white space; NULL stays NULL."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def within_relative(a: ColumnOrName, b: ColumnOrName, rel: float, abs_tol: float = 0.0) -> Column:
    """``|a - b| <= rel * max(|a|, |b|) + abs_tol`` (NULL if either is NULL)."""
    x, y = _col(a), _col(b)
    return F.abs(x - y) <= F.lit(rel) * F.greatest(F.abs(x), F.abs(y)) + F.lit(abs_tol)


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def null_safe_equal(left_cols, right_cols) -> Column:
    """Conjunction of ``l <=> r`` over column pairs (NULL equal to NULL)."""
    return reduce(lambda acc, c: acc & c,
                  [_col(lc).eqNullSafe(_col(rc)) for lc, rc in zip(left_cols, right_cols)])
