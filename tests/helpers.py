"""Helpers shared by the tests: the test-data folder, DuckDB views and row comparison.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os

WAREHOUSE_TABLES = ["repo_events", "actors", "repos", "ecosystems", "bot_list",
                    "archive_lines", "archive_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(root: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(got, want, tol: float = 1e-9, ordered: bool = False) -> None:
    """Assert two row lists are equal up to order (unless ordered) and float tolerance."""
    got = [tuple(_norm(x) for x in r) for r in got]
    want = [tuple(_norm(x) for x in r) for r in want]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol), (g, w)
            else:
                assert a == b, (g, w)
