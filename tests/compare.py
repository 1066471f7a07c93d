"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["play_log", "song_meta", "song_tracks", "song_clusters", "tuning_grid"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", x) for x in row)


def assert_same_rows(spark_rows, ref_rows, columns, tol: float = 1e-6, ordered: bool = False):
    """Rows must match as multisets (or in order), doubles within ``tol``."""
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_rows]
    want = [tuple(_norm(x) for x in r) for r in ref_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for j, (a, b) in enumerate(zip(g, w)):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), f"row {i} col {columns[j]}: {g} != {w}"
            else:
                assert a == b, f"row {i} col {columns[j]}: {g} != {w}"


def check_against_sql(df, folder: str, sql: str, ordered: bool = False, tol: float = 1e-6):
    columns, ref = duckdb_rows(folder, sql)
    assert list(df.columns) == list(columns), f"columns {df.columns} != {columns}"
    assert_same_rows(df.collect(), ref, columns, tol=tol, ordered=ordered)
