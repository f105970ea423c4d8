"""A corpus as compressed files of token ids.

``<folder>/blocks`` holds Parquet files in ascending document order.  A row is
a block of whole documents: their ids (``docs``), their numbers of token ids
(``sizes``) and the ids as a range-coded block (see ``rans``).  All blocks
share the frequency table in ``<folder>/table``, counted over the whole
corpus, and each can be decoded without the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.ordering import in_id_order
from matchflow.llm.rans import FrequencyTable, decode, encode
from matchflow.llm.subwords import loaded_encoder
from matchflow.session import run_dir

BLOCK_IDS = 1 << 19
SLICE_CHARS = 1_000_000
GROUP = "range int, block int, docs array<bigint>, sizes array<bigint>, n_ids bigint, ids binary"


def _grouped(tokenizer: str, end_id: int, block_ids: int):
    """Consecutive documents of a range as rows of about ``block_ids`` raw ids."""
    def run(batches):
        encoder = loaded_encoder(tokenizer)
        ids_, docs_, sizes_, held, place, number = [], [], [], 0, 0, 0

        def row():
            return pa.RecordBatch.from_arrays([
                pa.array([place], pa.int32()), pa.array([number], pa.int32()),
                pa.array([docs_], pa.list_(pa.int64())), pa.array([sizes_], pa.list_(pa.int64())),
                pa.array([held], pa.int64()), pa.array([np.concatenate(ids_).tobytes()], pa.binary())],
                names=["range", "block", "docs", "sizes", "n_ids", "ids"])

        for batch in batches:
            first = 0
            while first < len(batch):
                texts, size = [], 0
                while first + len(texts) < len(batch) and size < SLICE_CHARS:
                    texts.append(batch.column(1)[first + len(texts)].as_py() or "")
                    size += len(texts[-1])
                ids, sizes = encoder.encode(texts)
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                place, at = batch.column(2)[0].as_py(), 0
                for i, size in enumerate((sizes + 1).tolist()):
                    if held and held + size > block_ids:
                        yield row()
                        ids_, docs_, sizes_, held, number = [], [], [], 0, number + 1
                    ids_.append(ids[at:at + size])
                    docs_.append(batch.column(0)[first + i].as_py())
                    sizes_.append(size)
                    held, at = held + size, at + size
                first += len(texts)
        if held:
            yield row()
    return run


def _with_ids(code):
    """A batch function that replaces the ``ids`` column by ``code`` of each value."""
    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                yield row.set_column(at, "ids", pa.array([code(row.column(at)[0].as_py())], pa.binary()))
    return run


def _id_counts(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
            seen[:len(total)] += total
            total = seen
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])


def _table(spark: SparkSession, folder: str) -> FrequencyTable:
    rows = spark.read.parquet(f"{folder}/table").collect()  # a row per entry of the vocabulary at most
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return FrequencyTable(counts)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0, block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, add ``end_id`` to each and write them by ascending id.

    A null text is empty.  Rows without an id come first; rows that share an
    id are all written, in text order.  A block holds about ``block_ids``
    ids, or one longer document.
    """
    spark = docs.sparkSession
    ordered = in_id_order(docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text")),
                          "_id", ("_text",)).select("_id", "_text", "_range")
    # The table needs all ids before the first can be coded, so they are kept once, compressed.
    raw = run_dir(spark, "token-ids")
    ordered.mapInArrow(_grouped(tokenizer, end_id, block_ids), GROUP).write.option(
        "compression", "zstd").parquet(raw)
    groups = spark.read.parquet(raw)
    groups.select("ids").mapInArrow(_id_counts, "id bigint, n bigint").groupBy("id").agg(
        F.sum("n").alias("n")).coalesce(1).write.parquet(f"{folder}/table")
    table = _table(spark, folder)
    groups.mapInArrow(_with_ids(lambda ids: encode(np.frombuffer(ids, "<u4"), table)), GROUP).write.parquet(
        f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of each document.

    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged block
    raises an error.
    """
    table = _table(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per range, then a running sum inside each range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.groupBy("range").agg(F.sum("n_ids").alias("n")).select(
        F.col("range").alias("_place"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("range").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("range", "block", "n_ids").join(F.broadcast(ranges), F.col("range") == F.col("_place")).select(
        F.col("range").alias("_place"), F.col("block").alias("_block"),
        (F.col("base") + F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).alias("start"))
    placed = blocks.join(starts, (F.col("range") == F.col("_place")) & (F.col("block") == F.col("_block")))

    def documents(batches):
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                ids, ends = decode(row["ids"], table).astype("<u4"), np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["docs"], pa.int64()), pa.array(starts + row["start"]), pa.array(row["sizes"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return placed.select("docs", "sizes", "start", "ids").mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
