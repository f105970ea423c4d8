"""Fields and classification of fixture records from the fixtures API.

A record is one element of a page's ``response`` array, kept as JSON text.
Parsing each level as ``map<string,string>`` keeps absent keys apart from
keys holding JSON ``null``, which the ingest rules treat differently, and
parses every record once per nesting level.

Classification, in order:

1. ``fixture`` is missing or null, or ``fixture.id`` or
   ``fixture.status.short`` is absent: **quarantine**.
2. The status is not exactly ``FT``: **skip**, even if the rest is malformed.
3. ``fixture.date``, a team id or name, or a goal is absent; the id, date
   or a team name is null; or a value does not fit its column (an id or
   goal that is not an integer, a date that is not ISO text with an
   offset): **quarantine**.
4. Otherwise **accept**.  A goal that is present but null passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import kickoff_utc

ACCEPT, SKIP, QUARANTINE = "accept", "skip", "quarantine"
FINISHED = "FT"

# Strict JSON: older payloads written as Python dictionary text must not parse.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAP = "map<string,string>"
# The three members a record is read from, each as raw member texts.  Other
# members (league, score, ...) are skipped by the parser.
_RECORD = "struct<fixture: map<string,string>, teams: map<string,string>, goals: map<string,string>>"


def json_map(text: Column) -> Column:
    """A JSON object's members as a map of raw JSON texts; NULL if not an object."""
    return F.from_json(text, _MAP, STRICT_JSON)


def _has(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def parse_fixture_records(df: DataFrame, record: str = "record") -> DataFrame:
    """Add the stored fields and the ingest disposition of each JSON record.

    Added columns: ``fixture_id_text`` (raw id text), ``fixture_id`` (decimal
    text of an integer id, else the raw text), ``status``, ``date_text``,
    ``date`` (UTC), team ids and names, goals, ``disposition`` ('accept',
    'skip' or 'quarantine') and ``loadable`` (every rule passes except the
    finished-status test).
    """
    top = F.from_json(F.col(record), _RECORD, STRICT_JSON)
    parsed = (
        df.withColumn("_top", top)
        .withColumn("_fx", F.col("_top.fixture"))
        .withColumn("_teams", F.col("_top.teams"))
        .withColumn("_goals", F.col("_top.goals"))
    )
    parsed = (
        parsed.withColumn("_status", json_map(F.col("_fx")["status"]))
        .withColumn("_home", json_map(F.col("_teams")["home"]))
        .withColumn("_away", json_map(F.col("_teams")["away"]))
        # A column of its own is computed once, however often the rules below read it.
        .withColumn("_kickoff", kickoff_utc(F.col("_fx")["date"]))
    )
    fx, status, home, away, goals = (F.col(c) for c in ("_fx", "_status", "_home", "_away", "_goals"))

    id_text = fx["id"]
    date_text = fx["date"]
    kickoff = F.col("_kickoff")

    def as_int(text: Column) -> Column:
        return text.try_cast("int")

    unreadable = fx.isNull() | ~_has(fx, "id") | ~_has(status, "short")
    absent = (~_has(fx, "date") | ~_has(home, "id") | ~_has(away, "id")
              | ~_has(home, "name") | ~_has(away, "name")
              | ~_has(goals, "home") | ~_has(goals, "away"))
    nulls = id_text.isNull() | date_text.isNull() | home["name"].isNull() | away["name"].isNull()
    misfit = (
        (id_text.isNotNull() & id_text.try_cast("bigint").isNull())
        | (date_text.isNotNull() & kickoff.isNull())
        | (goals["home"].isNotNull() & as_int(goals["home"]).isNull())
        | (goals["away"].isNotNull() & as_int(goals["away"]).isNull())
        | (home["id"].isNotNull() & as_int(home["id"]).isNull())
        | (away["id"].isNotNull() & as_int(away["id"]).isNull())
    )
    parsed = parsed.withColumn("_unreadable", unreadable).withColumn("_broken", absent | nulls | misfit)
    unreadable, broken = F.col("_unreadable"), F.col("_broken")
    finished = F.coalesce(status["short"] == F.lit(FINISHED), F.lit(False))
    disposition = (F.when(unreadable, F.lit(QUARANTINE))
                   .when(~finished, F.lit(SKIP))
                   .when(broken, F.lit(QUARANTINE))
                   .otherwise(F.lit(ACCEPT)))

    out = parsed.select(
        "*",
        id_text.alias("fixture_id_text"),
        F.coalesce(id_text.try_cast("bigint").cast("string"), id_text).alias("fixture_id"),
        status["short"].alias("status"),
        date_text.alias("date_text"),
        kickoff.alias("date"),
        as_int(home["id"]).alias("home_team_id"),
        as_int(away["id"]).alias("away_team_id"),
        home["name"].alias("home_team"),
        away["name"].alias("away_team"),
        as_int(goals["home"]).alias("home_goals"),
        as_int(goals["away"]).alias("away_goals"),
        disposition.alias("disposition"),
        (~unreadable & ~broken).alias("loadable"),
    )
    return out.drop("_top", "_fx", "_teams", "_goals", "_status", "_home", "_away", "_kickoff", "_unreadable", "_broken")
