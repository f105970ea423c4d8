"""The historical results file and the history load that filters it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import schemas
from matchflow.functions.dates import parse_day

WORLD_CUP = "FIFA World Cup"


def read_results(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the results file, keeping the eight project columns bound by name.

    CSV files are read with a header and the declared schema (no inference);
    anything else is read as Parquet.  ``date`` stays unparsed text.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        # Every CSV column arrives as text; types come from the declared schema.
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                        for f in schemas.RESULTS.fields])


def filter_tournament(results: DataFrame, text: str = WORLD_CUP) -> DataFrame:
    """Rows whose tournament contains ``text`` (case-sensitive); NULL is dropped."""
    return results.filter(F.col("tournament").contains(text))


def conform_history(results: DataFrame) -> DataFrame:
    """The historical match table: parsed day, goal columns, eight columns."""
    return results.select(
        parse_day(F.col("date")).alias("date"),
        "home_team", "away_team",
        F.col("home_score").cast("int").alias("home_goals"),
        F.col("away_score").cast("int").alias("away_goals"),
        "tournament", "city", "country",
    )


def history_load(results: DataFrame, text: str = WORLD_CUP) -> DataFrame:
    """The rows the history load inserts: filtered, then conformed."""
    return conform_history(filter_tournament(results, text))
