"""Comparison of a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import duckdb

TABLES = ("match_results", "live_matches", "fixture_pages", "quarantined_fixtures", "scenarios")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with each input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()),
                  key=_key)


def assert_same(df, con, sql: str, digits: int = 6):
    """The Spark rows equal the SQL rows as a bag, floats to ``digits`` places."""
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
