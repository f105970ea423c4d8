"""Shared plumbing: text batches in Python tasks, free column names, hold-outs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
               "string": pa.string(), "binary": pa.binary(), "array<double>": pa.list_(pa.float64()),
               "array<bigint>": pa.list_(pa.int64()),
               "array<binary>": pa.list_(pa.binary()),
               "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(pa.struct(
                   [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))}

# Stands for a missing id wherever ids are ordered: it sorts before all others.
NO_ID = -(2**63)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, or ``base`` with underscores before it until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo ``modulus``; 0 for a missing id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % modulus, F.lit(0))


def map_texts(df: DataFrame, text: str, added: dict[str, str],
              start: Callable[[], Callable[[list[bytes | None]], Sequence[Sequence]]],
              keep_text: bool = False, slice_bytes: int = 2 << 20) -> DataFrame:
    """``df`` with columns computed from the UTF-8 bytes of ``text``, batch by batch.

    ``start`` runs once per task and returns the function that turns a list
    of texts into one sequence per column of ``added`` (name to Spark type).
    Other columns pass through as they are, but for those with a name of
    ``added``, which are replaced.  Batches are cut into slices of
    about ``slice_bytes`` of text, so that memory stays bounded; a single
    longer text is a slice of its own.
    """
    replaced = {n.lower() for n in added}
    kept = [f for f in df.schema.fields if f.name.lower() not in replaced and (keep_text or f.name != text)]
    fields = kept + [T.StructField(n, T._parse_datatype_string(t)) for n, t in added.items()]
    names, kept_names = [f.name for f in fields], [f.name for f in kept]
    types = [ARROW_TYPES[t] for t in added.values()]

    def run(batches):
        compute = start()
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
            at = 0
            while at < len(column):
                texts, size = [], 0
                while at + len(texts) < len(column) and (not texts or size < slice_bytes):
                    texts.append(column[at + len(texts)].as_py())
                    size += len(texts[-1] or b"")
                made = compute(texts)
                part = batch.slice(at, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(part.schema.get_field_index(n)) for n in kept_names]
                    + [pa.array(v, t) for v, t in zip(made, types, strict=True)], names=names)
                at += len(texts)

    return df.mapInArrow(run, T.StructType(fields))
