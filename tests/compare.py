"""Comparisons of result rows, and a DuckDB view of the input tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("trade_ledger", "sdn_lines", "indicator_responses", "trade_responses", "quotes", "country_codes",
          "commodity_codes", "shipping_bills", "shipping_legs")


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def close(a, b, places: int = 4) -> bool:
    """Equal, or floats that differ by one unit of ``places`` decimals at most: sums in another order can round apart."""
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1.001 * 10.0**-places)
    return a == b


def rows_match(got: list, expected: list, key_len: int | None = None, places: int = 2) -> tuple[bool, str]:
    """Order-insensitive comparison of two row lists with float tolerance."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: tuple((x is None, str(x)) for x in r[:key_len or len(r)]))
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: tuple((x is None, str(x)) for x in r[:key_len or len(r)]))
    if len(g) != len(e):
        return False, f"row counts differ: {len(g)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if len(x) != len(y) or not all(close(p, q, places) for p, q in zip(x, y))]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[0]}"
    return True, ""


def assert_rows(got, expected, key_len=None):
    ok, msg = rows_match([tuple(r) for r in got], [tuple(r) for r in expected], key_len)
    assert ok, msg
