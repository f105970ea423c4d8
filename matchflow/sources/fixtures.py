"""Landed pages of the fixtures API and the records on them.

A landed page is one API response body (JSON text with a ``response``
array).  Pages arrive as rows of ``page_id, season, page, fetched_at,
body``, from Parquet tables or from JSON files, in batch or as a stream;
every record takes its page's ``fetched_at`` as its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import schemas
from matchflow.functions.records import parse_fixture_records
from matchflow.operators.spread import spread

WORLD_CUP_PREFIX = "FIFA World Cup "
_PAGE_SCHEMA = "struct<response: array<string>>"


def read_landed_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed pages from files: Parquet, or JSON lines with the same fields."""
    reader = spark.read.schema(schemas.FIXTURE_PAGES)
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def read_fixture_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each page's ``response`` array.

    ``position`` is the 0-based index; ``record`` is the element's JSON text.
    An empty or missing array gives no rows; a page landed twice gives its
    records twice.
    """
    response = F.from_json(F.col("body"), _PAGE_SCHEMA)["response"]
    return pages.select(
        "page_id", "season", "fetched_at",
        F.posexplode(response).alias("position", "record"))


def fixture_records(pages: DataFrame) -> DataFrame:
    """Records of the pages with their stored fields and ingest disposition."""
    return parse_fixture_records(read_fixture_pages(spread(pages)))


def season_tournament(season_column: str) -> Column:
    """The tournament name a season's records are stored under."""
    return F.concat(F.lit(WORLD_CUP_PREFIX), F.col(season_column).cast("string"))


def flatten_fixtures(records: DataFrame) -> DataFrame:
    """The stored fields of every record, whatever its status, with load tags."""
    return records.select(
        "page_id", "position", "fixture_id", "date", "home_team_id", "away_team_id",
        "home_team", "away_team", "home_goals", "away_goals", "status",
        season_tournament("season").alias("tournament"),
        F.col("fetched_at").alias("updated_at"))


def page_record_counts(pages: DataFrame) -> DataFrame:
    """Records per distinct page: ``page_id, season, page, records``."""
    response = F.from_json(F.col("body"), _PAGE_SCHEMA)["response"]
    per_page = pages.select("page_id", "season", "page",
                            F.when(response.isNull(), F.lit(0)).otherwise(F.size(response))
                            .cast("bigint").alias("records"))
    # A page landed twice is the same row twice: keep one per page_id.
    return per_page.groupBy("page_id").agg(
        F.min("season").alias("season"), F.min("page").alias("page"),
        F.min("records").alias("records"))
