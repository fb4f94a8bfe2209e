"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["competitions", "team_aliases", "match_results", "odds_snapshots", "fixtures", "odds_page_lines"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def diff(spark_rows: list[tuple], sql_rows: list[tuple], tol: float = 1e-6) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if len(spark_rows) != len(sql_rows):
        return f"row counts differ: spark {len(spark_rows)} vs sql {len(sql_rows)}"
    bad = []
    for a, b in zip(spark_rows, sql_rows):
        if len(a) != len(b) or any(not _close(x, y, tol) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= 3:
                break
    if bad:
        return "\n".join(f"spark {a}\n  sql {b}" for a, b in bad)
    return None


def _close(x, y, tol):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return abs(float(x) - float(y)) <= tol * max(1.0, abs(float(x)))
    return x == y


def spark_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
