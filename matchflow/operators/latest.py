"""Latest row per key, skew-safe.

``max_by`` aggregates partially on the map side, so a key with millions of
versions is reduced inside each task before the shuffle instead of being
sorted in one task as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str],
                   order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    value_cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    best = F.max_by(F.struct(*value_cols), ordering).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*")
