"""Removing lines that repeat across documents, as keep bitmaps.

Each long enough line becomes a 128-bit hash with its document and position.
The hashes are range-partitioned and sorted by hash, document and position,
and a task streams over them: the first document of a hash keeps its lines,
the others lose theirs.  Document and position are part of the range key, so
a line that fills a third of the corpus spreads over many tasks; what such a
split leaves open at the edges of a task is settled afterwards from at most
the first and last hash of each task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.batches import NO_ID, map_texts
from matchflow.session import stage_table

SPACE = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def line_key(line: str) -> str:
    """A line without white space at its ends, A-Z in lower case."""
    return line.strip(SPACE).translate(ASCII_LOWER) if not line.isascii() else line.strip(SPACE).lower()


def _hashed_lines(min_chars: int):
    def rows(texts: list[bytes | None]):
        places, hashes, lines = [], [], []
        for text in texts:
            split = (text or b"").decode().split("\n")
            keys = [(i, k) for i, k in enumerate(map(line_key, split)) if len(k) >= min_chars]
            digests = b"".join(xxhash.xxh3_128_digest(k.encode()) for _, k in keys)
            places.append(np.array([i for i, _ in keys], np.int64))
            hashes.append(np.frombuffer(digests, "<i8").reshape(-1, 2))
            lines.append(len(split))
        return places, [h[:, 0] for h in hashes], [h[:, 1] for h in hashes], lines
    return rows


def _body(text: Column) -> Column:
    """Tells rows that share an id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeats (kind 0), kept lines of the task's first hash (1) and its last hash's first line (2)."""
    key, first_doc, first_key = None, None, None
    last = None
    for batch in batches:
        if not len(batch):
            continue
        h = batch[["h1", "h2"]].to_numpy()
        doc = batch["doc"].to_numpy()
        new = np.ones(len(batch), bool)
        new[1:] = (h[1:] != h[:-1]).any(1)
        continued = key is not None and tuple(h[0]) == key
        starts = np.flatnonzero(new)
        firsts = doc[starts]
        if continued:
            firsts[0] = first_doc
        owner = firsts[np.cumsum(new) - 1]
        first_key = tuple(h[0]) if first_key is None else first_key
        kind = np.where(doc != owner, 0, np.where((h == first_key).all(1), 1, -1))
        yield batch[kind >= 0].assign(kind=kind[kind >= 0])
        key, first_doc = tuple(h[-1]), firsts[-1]
        last = batch.iloc[-1:].assign(doc=first_doc, kind=2)
    if last is not None:
        yield last


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 min_chars: int = 10) -> DataFrame:
    """A keep bitmap for every document that loses lines.

    Returns ``id_col``, ``body`` (a hash of the text, which tells rows that
    share an id apart), ``n_lines``, ``n_dropped`` and ``keep``: one bit per
    line, lowest bit first, 1 to keep, zlib-compressed.  Documents without a
    row keep all lines.  Lines whose key has under ``min_chars`` characters
    always stay.  Rows without an id count as one document before all
    others; a null text is one empty line.
    """
    doc = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc")
    hashed = map_texts(
        docs.select(doc, _body(F.col(text_col)).alias("body"), F.col(text_col).alias("_text")),
        "_text", {"pos": "array<bigint>", "h1": "array<bigint>", "h2": "array<bigint>", "n_lines": "int"},
        lambda: _hashed_lines(min_chars))
    # Written once, since finding the ranges and dealing the rows both read them.
    lines = stage_table(hashed.select("doc", "body", "n_lines", F.inline(F.arrays_zip("h1", "h2", "pos"))), "line-hashes")
    schema = "h1 bigint, h2 bigint, doc bigint, pos int, body bigint, n_lines int"
    order = ["h1", "h2", "doc", "pos"]
    seen = stage_table(
        lines.select("h1", "h2", "doc", F.col("pos").cast("int"), "body", "n_lines").repartitionByRange(*order)
        .sortWithinPartitions(*order).mapInPandas(_stream, schema + ", kind int"), "line-dedup")
    # A hash that began in an earlier task has its owner there.
    owner = F.min("doc").over(Window.partitionBy("h1", "h2"))
    late = seen.filter("kind > 0").withColumn("owner", owner).filter("kind = 1 and doc > owner")
    dropped = seen.filter("kind = 0").select("doc", "body", "n_lines", "pos").union(
        late.select("doc", "body", "n_lines", "pos"))
    grouped = dropped.groupBy("doc", "body", "n_lines").agg(F.collect_set("pos").alias("gone"))

    @F.pandas_udf("binary")
    def pack(gone: pd.Series, n_lines: pd.Series) -> pd.Series:
        def one(positions, n):
            keep = np.ones(n, bool)
            keep[np.asarray(positions, int)] = False
            return zlib.compress(np.packbits(keep, bitorder="little").tobytes())
        return pd.Series([one(g, n) for g, n in zip(gone, n_lines, strict=True)])

    return grouped.select(
        F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "body", "n_lines",
        F.size("gone").alias("n_dropped"), pack("gone", "n_lines").alias("keep"))


def kept_lines(text: str, keep: bytes | None) -> str:
    """``text`` without the lines whose bit is 0."""
    if keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines), bitorder="little")
    return "\n".join(line for line, bit in zip(lines, bits, strict=True) if bit)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """``id_col``, ``text_col`` without repeated lines, ``n_lines`` and ``n_dropped``, for each row."""
    maps = keep_bitmaps(docs, id_col, text_col, min_chars).withColumnRenamed(id_col, "_id")
    rows = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).alias("_text"),
                       _body(F.col(text_col)).alias("_body"))
    joined = rows.join(maps, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_body") == F.col("body")), "left")

    @F.pandas_udf("string")
    def cut(text: pd.Series, keep: pd.Series) -> pd.Series:
        return pd.Series([kept_lines(t, k) for t, k in zip(text, keep, strict=True)], dtype=object)

    text = F.coalesce("_text", F.lit(""))
    return joined.select(
        id_col, F.when(F.col("keep").isNull(), text).otherwise(cut(text, "keep")).alias(text_col),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"))
