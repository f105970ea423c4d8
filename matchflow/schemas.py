"""Declared schemas of every input, raw table, layer and output table.

Sources are read with these schemas and columns are bound by name, so a
reordered or widened input never shifts values into the wrong column.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (BinaryType, BooleanType, DataType, DateType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType,
                               TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "STRING": StringType(), "INT": IntegerType(), "BIGINT": LongType(),
    "DOUBLE": DoubleType(), "BOOLEAN": BooleanType(), "TIMESTAMP_NTZ": TimestampNTZType(),
    "DATE": DateType(), "BINARY": BinaryType(),
    "MAP<STRING, STRING>": MapType(StringType(), StringType()),
}


def schema_of(columns: str) -> StructType:
    """A StructType from ``name TYPE, ...`` using the few types declared above."""
    fields = []
    for item in re.split(r",\s*(?![^<]*>)", columns):
        name, kind = item.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[kind.strip()], True))
    return StructType(fields)

# The results file: one line per match.  Extra columns (such as neutral)
# are ignored.
RESULTS = schema_of(
    "date STRING, home_team STRING, away_team STRING, home_score INT, "
    "away_score INT, tournament STRING, city STRING, country STRING")

# Landed pages of the fixtures API.
FIXTURE_PAGES = schema_of(
    "page_id BIGINT, season INT, page INT, fetched_at TIMESTAMP_NTZ, body STRING")

# Raw layer.
HISTORICAL_MATCHES = schema_of(
    "date TIMESTAMP_NTZ, home_team STRING, away_team STRING, home_goals INT, "
    "away_goals INT, tournament STRING, city STRING, country STRING")

LIVE_MATCHES = schema_of(
    "fixture_id STRING, date TIMESTAMP_NTZ, home_team_id INT, away_team_id INT, "
    "home_team STRING, away_team STRING, home_goals INT, away_goals INT, "
    "status STRING, tournament STRING, updated_at TIMESTAMP_NTZ, raw_json STRING")

QUARANTINE = schema_of(
    "fixture_id STRING, reason STRING, payload STRING, "
    "quarantined_at TIMESTAMP_NTZ, resolved BOOLEAN")

AUDIT_LOG = schema_of(
    "run_at TIMESTAMP_NTZ, event STRING, quarantined INT, updated INT, retrain INT")

# Staging and marts.
STAGED_MATCHES = schema_of(
    "fixture_id BIGINT, match_date TIMESTAMP_NTZ, home_team STRING, "
    "away_team STRING, home_goals INT, away_goals INT, outcome INT, "
    "data_source STRING")

# One row per match and team: what happened, and the team's state before it.
TEAM_SIDES = schema_of(
    "fixture_id BIGINT, side INT, team STRING, opponent STRING, match_date TIMESTAMP_NTZ, "
    "outcome INT, home_team STRING, away_team STRING, home_goals INT, away_goals INT, "
    "data_source STRING, points INT, score DOUBLE, form DOUBLE, days_rest BIGINT, rating DOUBLE")

RATINGS = schema_of(
    "fixture_id BIGINT, home_elo DOUBLE, away_elo DOUBLE, elo_diff DOUBLE")

FEATURES = schema_of(
    "fixture_id BIGINT, match_date TIMESTAMP_NTZ, home_team STRING, "
    "away_team STRING, home_form DOUBLE, away_form DOUBLE, "
    "home_days_rest BIGINT, away_days_rest BIGINT, elo_diff DOUBLE, "
    "outcome INT, data_source STRING")

# Mergeable summaries of one calendar month of the feature table.
MONTHLY_SUMMARIES = schema_of(
    "month DATE, matches BIGINT, teams BINARY, home_form BINARY, away_form BINARY, elo_diff BINARY")

# Model runs.
RUNS = schema_of(
    "experiment STRING, run_at TIMESTAMP_NTZ, params MAP<STRING, STRING>, "
    "accuracy DOUBLE, log_loss DOUBLE, model_path STRING")

# What-if inputs for scoring.
SCENARIOS = schema_of(
    "scenario_id BIGINT, requested_at TIMESTAMP_NTZ, home_team STRING, "
    "away_team STRING, home_form DOUBLE, away_form DOUBLE, "
    "home_days_rest BIGINT, away_days_rest BIGINT, home_elo DOUBLE, away_elo DOUBLE")

INGEST_TOTALS = schema_of(
    "records BIGINT, accepted BIGINT, skipped BIGINT, quarantined BIGINT")

# The five model inputs, in the order the model reads them.
FEATURE_COLUMNS = ("home_form", "away_form", "home_days_rest", "away_days_rest", "elo_diff")

RAW_TABLES = {
    "historical_matches": HISTORICAL_MATCHES,
    "live_matches": LIVE_MATCHES,
    "quarantine": QUARANTINE,
    "audit_log": AUDIT_LOG,
}

LAYERS = {
    "historical_matches": HISTORICAL_MATCHES,
    "live_matches": LIVE_MATCHES,
    "quarantine": QUARANTINE,
    "audit_log": AUDIT_LOG,
    "stg_matches": STAGED_MATCHES,
    "team_sides": TEAM_SIDES,
    "mart_elo_ratings": RATINGS,
    "mart_model_features": FEATURES,
    "monthly_summaries": MONTHLY_SUMMARIES,
    "runs": RUNS,
}
