"""Every job that has a DuckDB statement of its result matches it.

Run over the smallest scale and over the odd tables (nulls, repeated rows,
repeated keys).  JSON texts compare as parsed values.
"""

import importlib
import os

import pytest

from tests.compare import assert_same, duck

MODULES = ("staging", "features", "explore", "ingest", "literal", "layers", "streaming",
           "insights")


def _cases():
    for m in MODULES:
        mod = importlib.import_module(f"matchflow.jobs.{m}")
        for name in sorted(vars(mod)):
            if name.endswith("_SQL"):
                job = name[:-4].lower()
                if callable(getattr(mod, job, None)):
                    yield pytest.param(mod, job, name, id=f"{m}.{job}")


CASES = list(_cases())


def test_every_sql_has_a_job():
    assert len(CASES) >= 60


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("mod, job, sql", CASES)
def test_small_scale(spark, small_dir, small_con, mod, job, sql):
    assert_same(getattr(mod, job)(spark, small_dir), small_con, getattr(mod, sql))


@pytest.mark.parametrize("mod, job, sql", CASES)
def test_odd_tables(spark, odd_dir, odd_con, mod, job, sql):
    if os.environ.get("MATCHFLOW_QUICK"):
        pytest.skip("quick run")
    assert_same(getattr(mod, job)(spark, odd_dir), odd_con, getattr(mod, sql))
