"""Helpers to compare Spark results with DuckDB results over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "properties_2017", "predictions_2017", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype", "mall_customers", "flowers",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row, digits: int):
    return tuple((0, "") if v is None else (1, str(_norm(v, digits))) for v in row)


def compare(spark_df, con, sql: str, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Same column names and the same rows in any order; floats equal to ``rel``."""
    res = con.execute(sql)
    dnames = [d[0] for d in res.description]
    drows = [tuple(_norm(v, 17) for v in r) for r in res.fetchall()]
    snames = spark_df.columns
    if snames != dnames:
        return False, f"columns differ: {snames} vs {dnames}"
    srows = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    if len(srows) != len(drows):
        return False, f"{len(srows)} vs {len(drows)} rows"
    a = sorted(srows, key=lambda r: _sort_key(r, digits))
    b = sorted(drows, key=lambda r: _sort_key(r, digits))
    for x, y in zip(a, b):
        if not all(_close(u, v, rel) for u, v in zip(x, y)):
            return False, f"first difference: spark {x} vs duckdb {y}"
    return True, f"{len(srows)} rows"
