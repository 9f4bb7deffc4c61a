"""Helpers that compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["weather_obs", "hotel_list", "weather_feed", "hotel_feed"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> pd.DataFrame:
    """The query's result; pandas would turn dates into timestamps, so they are put back."""
    found = con.execute(sql)
    dates = [name for name, kind, *_ in found.description if str(kind) == "DATE"]
    rows = found.fetchdf()
    return rows.assign(**{c: pd.to_datetime(rows[c]).dt.date for c in dates})


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def same_rows(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results as text lines (empty when they match as multisets)."""
    cols = list(spark_df.columns)
    s = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    d = [tuple(_norm(v) for v in row) for row in duck_df[cols].itertuples(index=False, name=None)]
    problems = []
    if len(s) != len(d):
        problems.append(f"row count spark={len(s)} duckdb={len(d)}")

    def key(row):
        return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)

    s.sort(key=key)
    d.sort(key=key)
    for a, b in zip(s, d):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        problems.append(f"{c}: {x!r} vs {y!r} in {a}")
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {x!r} vs {y!r} in {a}")
            elif x != y and str(x) != str(y):
                problems.append(f"{c}: {x!r} vs {y!r} in {a}")
        if len(problems) > 10:
            break
    return problems
