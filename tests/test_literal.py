"""Literal mode against a row-by-row model of its definitions, with teams of over 20 matches."""

import datetime as dt
import random

import pytest

from matchflow import schemas
from matchflow.plans import literal


def model(matches):
    """Form, rest and rating of both sides of each match, walking through the matches in time order."""
    teams, roles, out = {}, {}, {}
    for fid, day, home, away, outcome in sorted(matches, key=lambda m: (m[1], m[0])):
        rated, found = day.year >= 1990, []
        for side, team in enumerate((home, away)):
            history, role = teams.setdefault(team, []), roles.setdefault((team, side), [])
            if role:
                count = 3 if side else 2
                form = sum(r["v"] for r in role[-count:]) / min(2 * len(role), 5)
                rest = (day.date() - role[-1]["day"].date()).days
            else:
                form, rest = 1.5, 7
            joined = [s for r in role if r["block"] is not None for s in r["block"]] if role else []
            rating = 1300 + 600 * sum(joined[-20:]) / len(joined[-20:]) if joined else 1600.0
            found.append((form, rest, rating if rated else None))
            scores = [h["score"] for h in history if h["rated"]][-20:]
            role.append({"v": 0 if not history else 1 if history[-1]["outcome"] == 0 else 3, "day": day,
                         "block": (scores or [0.0]) if rated else None})
        for side, team in enumerate((home, away)):
            score = 0.5 if outcome == 0 else float(outcome == side + 1)
            teams[team].append({"outcome": outcome, "score": score, "rated": rated})
        out[fid] = found
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_features_match_the_model(spark, seed):
    rng, day = random.Random(seed), dt.datetime(1989, 6, 1)
    matches = []
    for fid in rng.sample(range(1000), 160):
        day += dt.timedelta(days=rng.choice([0, 1, 3, 9]))
        home, away = rng.sample("ABCD", 2)
        matches.append((fid, day, home, away, rng.randint(0, 2)))
    staged = spark.createDataFrame([(f, d, h, a, 0, 0, o, "x") for f, d, h, a, o in matches], schemas.STAGED_MATCHES)
    wanted = model(matches)
    form = {r.fixture_id: r for r in literal.form_literal(staged).collect()}
    rest = {r.fixture_id: r for r in literal.rest_days_literal(staged).collect()}
    rating = {r.fixture_id: r for r in literal.rating_literal(staged).collect()}
    for fid, (home, away) in wanted.items():
        assert (form[fid].home_form, form[fid].away_form) == pytest.approx((home[0], away[0]))
        assert (rest[fid].home_days_rest, rest[fid].away_days_rest) == (home[1], away[1])
        if home[2] is None:
            assert fid not in rating
        else:
            assert (rating[fid].home_rating, rating[fid].away_rating) == pytest.approx((home[2], away[2]))
    assert max(sum(t in m[2:4] for m in matches) for t in "ABCD") > 60


@pytest.mark.parametrize("chunk_rows", [1_000_000, 4])
def test_form_counts_matches_of_a_team_against_itself(spark, chunk_rows):
    rng, day = random.Random(8), dt.datetime(2001, 1, 1)
    matches = []
    for fid in rng.sample(range(1000), 120):
        day += dt.timedelta(days=rng.choice([0, 1]))
        matches.append((fid, day, rng.choice("ABC"), rng.choice("ABC"), rng.randint(0, 2)))
    entries, last, wanted = {}, {}, {}
    for fid, _, home, away, outcome in sorted(matches, key=lambda m: (m[1], m[0])):
        found = []
        for side, team in enumerate((home, away)):
            frame = entries.get((team, side), [])[-5:]
            found.append(sum(v for t, v in frame if t == team) / len(frame) if frame else 1.5)
        wanted[fid] = found
        rows = []
        for team in (home, away):
            rows.append((team, 0 if team not in last else 1 if last[team] == 0 else 3))
            last[team] = outcome
        for side, team in enumerate((home, away)):
            entries.setdefault((team, side), []).extend(rows)
    staged = spark.createDataFrame([(f, d, h, a, 0, 0, o, "x") for f, d, h, a, o in matches], schemas.STAGED_MATCHES)
    got = {r.fixture_id: [r.home_form, r.away_form] for r in literal.form_literal(staged, chunk_rows).collect()}
    assert got.keys() == wanted.keys()
    assert all(got[f] == pytest.approx(wanted[f]) for f in wanted)
