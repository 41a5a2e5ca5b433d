"""Test helpers: loading tables into DuckDB and comparing row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from sylva import schemas

TABLE_NAMES = list(schemas.TABLES)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


def duck(source_dir: str, names=TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return [c.lower() for c in rel.columns], rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.8g}")))
        elif isinstance(v, bool):
            out.append((1, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, v))
        else:
            out.append((2, str(v)))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return [c.lower() for c in df.columns], rows


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Compare two row multisets; floats within a relative tolerance."""
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y):
            return False, f"row widths differ at {i}: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return False, f"row {i}: {x} vs {y}"
                elif not math.isclose(u, v, rel_tol=rel, abs_tol=abs_tol):
                    return False, f"row {i}: {x} vs {y}"
            elif u != v:
                return False, f"row {i}: {x} vs {y}"
    return True, ""


def assert_matches_sql(df, source_dir: str, sql: str, rel: float = 1e-9):
    cols, got = spark_rows(df)
    con = duck(source_dir)
    want_cols, want = duck_rows(con, sql)
    assert cols == want_cols, f"columns differ: {cols} vs {want_cols}"
    ok, msg = same_rows(got, want, rel=rel)
    assert ok, msg


def assert_same_frames(left_df, right_df, rel: float = 1e-9):
    cols, a = spark_rows(left_df)
    cols2, b = spark_rows(right_df)
    assert cols == cols2, f"columns differ: {cols} vs {cols2}"
    ok, msg = same_rows(a, b, rel=rel)
    assert ok, msg
