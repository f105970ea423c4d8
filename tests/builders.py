"""Small hand-built inputs for tests."""

from __future__ import annotations

import datetime as dt
import json

from matchflow import schemas

RESULT_COLUMNS = ("date STRING, home_team STRING, away_team STRING, home_score INT, "
                  "away_score INT, tournament STRING, city STRING, country STRING, "
                  "neutral BOOLEAN")


def results(spark, rows):
    """Result lines from (date, home, away, home_score, away_score, tournament)."""
    full = [(d, h, a, hs, as_, t, "City", h, False) for d, h, a, hs, as_, t in rows]
    return spark.createDataFrame(full, RESULT_COLUMNS)


def live(spark, rows):
    """Stored live rows from (fixture_id, date, home, away, hg, ag, status, tournament)."""
    full = [(fid, d, 1, 2, h, a, hg, ag, st, t, d, "{}") for fid, d, h, a, hg, ag, st, t in rows]
    return spark.createDataFrame(full, schemas.LIVE_MATCHES)


def record(fid=1, date="2026-06-20T19:00:00+03:00", status="FT", home="A", away="B",
           goals=(1, 0), drop=(), **override):
    """A fixture record as the API lands it (made up for the tests)."""
    rec = {
        "fixture": {"id": fid, "date": date, "status": {"short": status, "long": "x"}},
        "teams": {"home": {"id": 10, "name": home}, "away": {"id": 20, "name": away}},
        "goals": {"home": goals[0], "away": goals[1]},
    }
    for path in drop:
        node = rec
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        node.pop(keys[-1])
    for path, value in override.items():
        node = rec
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[k]
        node[keys[-1]] = value
    return rec


def pages(spark, landed):
    """Landed pages from (page_id, season, page, fetched_at, [records] or None)."""
    rows = []
    for page_id, season, page, fetched_at, recs in landed:
        body = {"get": "fixtures", "errors": []}
        if recs is not None:
            body["response"] = recs
        rows.append((page_id, season, page, fetched_at, json.dumps(body)))
    return spark.createDataFrame(rows, schemas.FIXTURE_PAGES)


def ts(*args):
    return dt.datetime(*args)
