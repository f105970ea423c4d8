"""Readers bind columns by name and accept the landed file formats."""

import datetime as dt
import os

from matchflow.session import run_dir
from matchflow.sources.fixtures import fixture_records, read_landed_pages
from matchflow.sources.results import read_results
from tests import builders
from tests.builders import record


def test_results_csv_is_bound_by_name(spark):
    folder = run_dir(spark, "test-csv")
    os.makedirs(folder)
    path = os.path.join(folder, "results.csv")
    # Columns in another order, plus one the project does not use.
    with open(path, "w", encoding="utf-8") as f:
        f.write("away_team,date,neutral,home_team,home_score,away_score,tournament,country,"
                "city,extra\n")
        f.write("B,2006-06-09,False,A,2,1,FIFA World Cup,A,City,x\n")
        f.write("D,TBD,True,C,,0,Friendly,C,Town,y\n")
    rows = read_results(spark, path).collect()
    assert [tuple(r) for r in rows] == [
        ("2006-06-09", "A", "B", 2, 1, "FIFA World Cup", "City", "A"),
        ("TBD", "C", "D", None, 0, "Friendly", "Town", "C"),
    ]


def test_landed_pages_as_json_lines(spark):
    t0 = dt.datetime(2026, 6, 21, 12)
    pages = builders.pages(spark, [(1, 2026, 1, t0, [record(fid=1), record(fid=2, status="NS")]),
                                   (2, 2026, 2, t0, [])])
    folder = run_dir(spark, "test-json")
    pages.write.json(folder)
    back = read_landed_pages(spark, folder, fmt="json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pages.collect()))
    got = sorted((r.fixture_id, r.disposition) for r in fixture_records(back).collect())
    assert got == [("1", "accept"), ("2", "skip")]
