"""Loading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow import schemas
from matchflow.plans.staging import staged_matches
from matchflow.sources.results import history_load, read_results


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, selecting declared columns by name."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_results(spark, table_path(data_dir, "match_results"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical match table as the history load fills it."""
    return history_load(results(spark, data_dir))


def live(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "live_matches", schemas.LIVE_MATCHES)


def fixture_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_pages", schemas.FIXTURE_PAGES)


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quarantined_fixtures", schemas.QUARANTINE)


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios", schemas.SCENARIOS)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged match table built from the folder's history and live tables."""
    return staged_matches(history(spark, data_dir), live(spark, data_dir))
