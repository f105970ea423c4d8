"""Trailing windows over long per-group sequences, split into chunks.

Form, rest and rating look back a bounded number of a team's matches.  A
window partitioned by team alone puts a hot team in one task; here each
team's sequence is cut into chunks of ``chunk_rows`` rows and every row is
also copied, as read-only context, into the following chunks that start
within ``lookback`` rows after it (with large chunks, only a chunk's last
``lookback`` rows are copied, once).  A trailing frame of at most ``lookback`` rows then sees exactly
the rows it would see over the whole sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def chunked(df: DataFrame, group_by: Sequence[str], seq: str, lookback: int,
            chunk_rows: int = DEFAULT_CHUNK_ROWS) -> tuple[DataFrame, WindowSpec]:
    """Rows tagged with ``_chunk``/``_context`` and the window to use.

    ``seq`` is the 1-based position within the group.  After computing the
    window columns, drop the context rows with :func:`drop_context`.
    """
    pos = F.col(seq) - 1
    own = F.floor(pos / F.lit(chunk_rows)).cast("bigint")
    # Every chunk starting within ``lookback`` rows after this one reads it.
    last_reader = F.floor((pos + F.lit(lookback)) / F.lit(chunk_rows)).cast("bigint")
    targets = F.sequence(own, last_reader)
    tagged = (df.withColumn("_own_chunk", own)
              .withColumn("_chunk", F.explode(targets))
              .withColumn("_context", F.col("_chunk") != F.col("_own_chunk"))
              .drop("_own_chunk"))
    window = Window.partitionBy(*group_by, "_chunk").orderBy(seq)
    return tagged, window


def drop_context(df: DataFrame) -> DataFrame:
    """Remove the copied context rows and the chunk columns."""
    return df.filter(~F.col("_context")).drop("_chunk", "_context")
