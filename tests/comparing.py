"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["fares", "routes", "fetch_log", "search_responses", "fx_quotes", "watchlist", "load_factors"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "is_finite") and not isinstance(v, (int, bool)):  # Decimal
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def multiset(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str, digits: int = 12) -> list[str]:
    """Differences between the Spark result and the SQL (empty when equal)."""
    problems = []
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    s_rows = [tuple(r) for r in spark_df.collect()]
    a, b = multiset(s_rows, digits), multiset(d_rows, digits)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(
            f"rows differ: spark {len(s_rows)} vs sql {len(d_rows)}; "
            f"only in spark {only_s}; only in sql {only_d}"
        )
    return problems
