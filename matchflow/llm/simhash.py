"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint sums up all word shingles of a text in 64 bits; near copies
differ in few of them.  Equal fingerprints are reduced to one before any
comparison, so a group of copies costs as much as a single document.

Fingerprints within ``max_distance`` bits agree on at least one of
``max_distance + 1`` disjoint parts of the 64 bits.  Each value of a part is a
shard with a BK-tree of its own: a node's children are keyed by their Hamming
distance to it, and a search follows only the edges within the radius.  A
shard over ``shard_size`` fingerprints is cut further by the same rule on its
remaining bits, which loses no pair and bounds every tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.batches import free_name, map_texts
from matchflow.llm.components import connected_components
from matchflow.session import stage_table

SEED = 42
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of all word shingles; a bit is set if over half the hashes set it.

    A-Z count as lower case, words end at ASCII white space.  A text with
    fewer words than a shingle is one shingle; without words it is 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64,
                         len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


class BKTree:
    """Fingerprints under the Hamming metric; children are keyed by distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        at = 0 if self.values else -1
        while at >= 0:
            edge = (self.values[at] ^ value).bit_count()
            below = self.children[at].get(edge)
            if below is None:
                self.children[at][edge] = len(self.values)
                break
            at = below
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values at most ``radius`` bits from ``value``."""
        todo = [0] if self.values else []
        while todo:
            at = todo.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                yield at
            low, high = distance - radius, distance + radius
            todo.extend(c for edge, c in self.children[at].items() if low <= edge <= high)


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within ``radius``, one per value at most."""
    tree, parent = BKTree(), list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, value in enumerate(values):
        for j in tree.within(value, radius):
            parent[root(j)] = root(i)
        tree.add(value)
    return [(values[i], values[root(i)]) for i in range(len(values)) if root(i) != i]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _split(taken: int, parts: int) -> list[int]:
    """``taken`` with each of ``parts`` interleaved shares of the other bits."""
    free = [i for i in range(64) if not taken >> i & 1]
    return [taken | sum(1 << i for i in free[k::parts]) for k in range(parts)]


def link_fingerprints(prints: DataFrame, max_distance: int = 2, shard_size: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between distinct values of ``prints.fingerprint`` (bigint).

    Two values within ``max_distance`` bits are always connected through the
    links, directly or through others that are as close to each other.
    """
    parts = max_distance + 1
    masks = _split(0, parts)
    todo = prints.select("fingerprint").distinct().withColumn(
        "mask", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])))
    ready = []
    value = F.col("mask").bitwiseAND(F.col("fingerprint"))
    while True:
        todo = todo.withColumn("value", value)
        hot = todo.groupBy("mask", "value").count().filter(F.col("count") > shard_size).drop("count")
        finer = {m: _split(m, parts) for m in masks}
        if min(64 - m.bit_count() for m in masks) < parts or hot.isEmpty():
            break
        hot = stage_table(hot, "simhash-hot")
        ready.append(todo.join(hot, ["mask", "value"], "left_anti"))
        table = F.create_map(*[x for m, f in finer.items() for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(v)) for v in f]))])
        todo = todo.join(hot, ["mask", "value"], "left_semi").select(
            "fingerprint", F.explode(table[F.col("mask")]).alias("mask"))
        masks = [m for f in finer.values() for m in f]
    for done in ready:
        todo = todo.unionByName(done)

    def trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None

        def links(part: pd.DataFrame, ends: np.ndarray) -> pd.DataFrame:
            prints_, out, first = part["fingerprint"].to_numpy(), [], 0
            for end in ends:
                if end - first > 1:
                    out += shard_links((prints_[first:end].view(np.uint64)).tolist(), max_distance)
                first = end
            pairs = np.array(out, np.uint64).reshape(-1, 2).view(np.int64)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            key = batch[["mask", "value"]].to_numpy()
            ends = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            cut = ends[-1] if len(ends) else 0
            yield links(batch, ends)
            rest = batch.iloc[cut:]
        if rest is not None:
            yield links(rest.reset_index(drop=True), np.array([len(rest)]))

    sharded = todo.select("mask", "value", "fingerprint").repartition("mask", "value")
    return sharded.sortWithinPartitions("mask", "value", "fingerprint").mapInPandas(
        trees, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2,
                    shard_size: int = 4096) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id that links of at most
    ``max_distance`` bits reach.  Null and empty texts have fingerprint 0 and
    link like any other; rows without an id keep their place in a component
    but never name it.  Repeated rows stay; other columns are ignored.
    """
    printed = stage_table(map_texts(
        docs.select(id_col, text_col), text_col, {"fingerprint": "bigint"},
        lambda: lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts],
                                        np.uint64).view(np.int64)]), "simhash")
    first = printed.groupBy("fingerprint").agg(F.min(id_col).alias("_first"))
    linked = connected_components(link_fingerprints(first, max_distance, shard_size))
    grouped = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = grouped.select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = grouped.join(named, "component").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near copies, all columns as they are.

    The smallest id stays; a row without an id only stays if its whole group
    has none.  Rows that repeat both id and text are copies too.
    """
    number, body = free_name(docs, "_number"), free_name(docs, "_body")
    keyed = docs.withColumn(number, F.coalesce(F.col(id_col).cast("bigint"), F.lit(2**63 - 1))).withColumn(
        body, F.xxhash64(text_col))
    rows = keyed.select(F.struct(number, body).alias("row"), F.col(text_col).alias("text"))
    found = near_duplicates(rows, "row", "text", shingle_words, max_distance)
    first = stage_table(found.filter("row = component_id").groupBy("row").count().select("row.*", "count"), "simhash-first")
    kept = keyed.join(first, [number, body], "left_semi")
    repeated = first.filter("count > 1")
    if not repeated.isEmpty():
        once = kept.join(repeated, [number, body], "left_semi").dropDuplicates([number, body])
        kept = kept.join(repeated, [number, body], "left_anti").unionByName(once)
    return kept.select(*docs.columns)
