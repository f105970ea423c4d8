"""Rolling windows from monthly summaries against the rows themselves.  All matches are made up."""

import datetime as dt
import random

from matchflow import schemas
from matchflow.plans.monitoring import FEATURES, monthly_summaries, rolling_monitor


def test_windows_keep_their_error_bounds(spark):
    rng, rows = random.Random(6), []
    for i in range(30_000):
        day = dt.datetime(2020, 1, 1) + dt.timedelta(days=rng.choice([rng.randrange(90), rng.randrange(400, 900)]))
        rows.append((i, day, f"t{rng.randrange(300)}", f"t{rng.randrange(600)}", rng.choice([0.0, 1.5, 3.0]), rng.random(), 7, 7,
                     rng.gauss(0, 90), 0, "x"))
    got = rolling_monitor(monthly_summaries(spark.createDataFrame(rows, schemas.FEATURES))).collect()
    months = {r[1].date().replace(day=1) for r in rows}
    assert {(r.month, r.feature) for r in got} == {(m, f) for m in months for f in FEATURES}
    for r in got:
        number = r.month.year * 12 + r.month.month
        window = [x for x in rows if 0 <= number - x[1].year * 12 - x[1].month < 12]
        teams = len({t for x in window for t in x[2:4]})
        assert r.matches == len(window) and abs(r.teams - teams) <= max(2, 0.05 * teams)
        values = sorted(x[{"home_form": 4, "away_form": 5, "elo_diff": 8}[r.feature]] for x in window)
        assert r.p10 <= r.p50 <= r.p90
        for q, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            first, last = values.index(value) + 1, len(values) - values[::-1].index(value)
            slack = max(1, 0.01 * len(values))
            assert first - slack <= q * len(values) <= last + slack
