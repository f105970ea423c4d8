"""Joins against a side whose size is only known at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which the small side of a lookup join is broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def join_lookup(big: DataFrame, small: DataFrame, keys: Sequence[str],
                how: str = "inner", row_limit: int = BROADCAST_ROW_LIMIT,
                bounded: bool = False) -> DataFrame:
    """Join ``big`` to a lookup table, broadcasting it only if it is small.

    The lookup is counted first.  Under ``row_limit`` rows it is broadcast
    and ``big`` is not shuffled; above it the join falls back to a shuffled
    sort-merge join.  Keys match null-safely; the output keeps ``big``'s
    key columns.  ``bounded`` declares that the lookup is known to be small
    (for example one row per shuffle partition), which skips the count.
    """
    if bounded or small.count() <= row_limit:
        small = F.broadcast(small)
    renamed = small.select(*[F.col(c).alias(f"_lk_{c}") if c in keys else F.col(c)
                             for c in small.columns])
    cond = None
    for k in keys:
        c = big[k].eqNullSafe(renamed[f"_lk_{k}"])
        cond = c if cond is None else cond & c
    joined = big.join(renamed, cond, how)
    return joined.drop(*[f"_lk_{k}" for k in keys])


def split_by_keys(df: DataFrame, keys: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` that ``keys`` holds, and the others, by all columns of ``keys``.

    ``keys`` has distinct rows.  Up to ``row_limit`` of them are broadcast,
    and then ``df`` is not shuffled.
    """
    if keys.count() <= row_limit:
        keys = F.broadcast(keys)
    return df.join(keys, keys.columns, "left_semi"), df.join(keys, keys.columns, "left_anti")
