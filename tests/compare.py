"""Helpers that compare a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "league_players", "ref_advanced", "ref_pergame", "lineitem", "orders", "customer",
    "supplier", "part", "documents",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = sorted(rows(actual, columns), key=lambda r: tuple((x is None, str(x)) for x in r))
    e = sorted(rows(expected, columns), key=lambda r: tuple((x is None, str(x)) for x in r))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    idx = {c: i for i, c in enumerate(columns)}
    if keys:
        key_idx = [idx[k] for k in keys]
        ekey = {tuple(r[i] for i in key_idx): r for r in e}
        assert len(ekey) == len(e), "expected rows are not unique on the key"
        pairs = []
        for r in a:
            k = tuple(r[i] for i in key_idx)
            assert k in ekey, f"unexpected row key {k}"
            pairs.append((k, r, ekey[k]))
    else:
        pairs = [(i, r, er) for i, (r, er) in enumerate(zip(a, e))]
    for k, r, er in pairs:
        for c, x, y in zip(columns, r, er):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_), f"{k} {c}: {x} != {y}"
            else:
                assert x == y, f"{k} {c}: {x!r} != {y!r}"


PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "panelkit", "plans")


def plan_sql(name: str) -> str:
    with open(os.path.join(PLANS_DIR, f"{name}.sql")) as fh:
        return fh.read()


def on_cleaned(name: str) -> str:
    """A query's SQL with the cleaned league and provider tables defined in front of it."""
    return (
        f"WITH clean_league AS ({plan_sql('clean_league_stats')}), "
        f"clean_provider AS ({plan_sql('clean_provider_stats')}) "
        f"SELECT * FROM ({plan_sql(name)})"
    )
