"""Dashboard texts against a direct statement of the formatting rule."""

from decimal import ROUND_HALF_EVEN, Decimal

from matchflow.jobs import explore
from matchflow.jobs.features import match_features
from matchflow.plans import explore as ex
from matchflow.plans import scoring


def _half_even(x: float, places: int) -> Decimal:
    return Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)


def test_dashboard_text_formats(spark, small_dir):
    texts = {r.fixture_id: r for r in explore.dashboard_text(spark, small_dir).collect()}
    recent = ex.latest_matches(match_features(spark, small_dir))
    scored = scoring.rating_gap_probabilities(recent).collect()
    assert len(texts) == len(scored)
    for r in scored:
        t = texts[r.fixture_id]
        side = "Home" if r.elo_diff > 0 else "Away"
        whole = int(_half_even(r.elo_diff, 0))
        assert t.elo_text == f"ELO Difference: {whole:+d} -> {side} team favored"
        assert t.home_label == f"{r.home_team} Win" and t.away_label == f"{r.away_team} Win"
        for p, got in ((r.p_home, t.home_percent), (r.p_draw, t.draw_percent),
                       (r.p_away, t.away_percent)):
            assert got == f"{_half_even(p * 100, 1)}%"


def test_dataset_stats_text(spark, small_dir):
    row = explore.dataset_stats_text(spark, small_dir).first()
    raw = explore.dataset_stats(spark, small_dir).first()
    assert row.total_matches == f"{raw.total_matches:,}"
    assert row.latest_match == raw.latest_match
    assert row.avg_elo_diff == f"{raw.avg_elo_diff:.1f}"
