"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has a codebook of its own, and a pair of their entries is
a cell of a product grid: many small cells from few centres.  A search visits
cells in the order of their summed distance to the vector (multi-sequence
traversal).  How many it takes is measured on neighbours made at exactly the
wanted similarity, the hardest ones to find.  Vectors met in a cell are compared
exactly, in double precision.

A pair is found if either vector visits the cell of the other.  Equal vectors
are reduced to one first.  A crowded cell is cut into blocks, and so are the
vectors that visit it, so that no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import connected_components
from matchflow.operators.joins import join_lookup
from matchflow.session import stage_table

TRAIN_ROWS = 20_000
CELL_ROWS = 1_000
BLOCK_ROWS = 4_096
MOST_CENTRES = 1_024


def unit_rows(packed: pa.Array | pa.ChunkedArray, dtype: str, size: int) -> np.ndarray:
    """Vectors of length 1 in double precision from their packed bytes."""
    rows = np.frombuffer(b"".join(packed.to_pylist()), dtype).reshape(-1, size).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows * rows).sum(1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(1)


def _centres(rows: np.ndarray, count: int, rng: np.random.Generator, steps: int = 12) -> np.ndarray:
    """Means of ``count`` clusters; a cluster left empty starts again from a random row."""
    centres = rows[rng.choice(len(rows), count, replace=False)]
    for _ in range(steps):
        nearest = _distances(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None],
                           rows[rng.integers(0, len(rows), count)])
    return centres


@dataclass
class MultiIndex:
    """Codebooks of both halves and the number of cells that a search visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def _halves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return _distances(units[:, :cut], self.first), _distances(units[:, cut:], self.second)

    def nearest_cells(self, units: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells of each vector; the first is its own.

        A cell made of the i-th and j-th nearest centres has i * j cells before
        or at it, so only those with i * j up to ``visits`` need a look.
        """
        a, b = self._halves(units)
        near_a, near_b = a.argsort(1, kind="stable"), b.argsort(1, kind="stable")
        i, j = np.divmod(np.arange(a.shape[1] * b.shape[1]), b.shape[1])
        ahead = (i + 1) * (j + 1) <= self.visits
        i, j = i[ahead], j[ahead]
        sums = np.take_along_axis(a, near_a[:, i], 1) + np.take_along_axis(b, near_b[:, j], 1)
        order = sums.argsort(1, kind="stable")[:, :self.visits]
        return near_a[np.arange(len(a))[:, None], i[order]] * b.shape[1] + near_b[np.arange(len(a))[:, None], j[order]]

    def place(self, units: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How many cells a search from each of ``units`` visits before that of its other."""
        (a, b), (c, d) = self._halves(units), self._halves(others)
        row = np.arange(len(a))
        reach = a[row, c.argmin(1)] + b[row, d.argmin(1)]
        b.sort(1)
        return np.array([np.searchsorted(b[r], reach[r] - a[r] - 1e-12).sum() for r in row])


def fit_index(units: np.ndarray, rows: int, least: float, recall: float, seed: int = 7) -> MultiIndex:
    """An index for ``rows`` vectors, fitted on the sample ``units``.

    Neighbours of cosine ``least`` are made by turning sample vectors in a
    random direction, in one half or in both; ``visits`` is such that the
    share ``recall`` of each of these three kinds is found.
    """
    rng = np.random.default_rng(seed)
    cut = (units.shape[1] + 1) // 2
    count = int(min(MOST_CENTRES, max(1, round((rows / CELL_ROWS) ** 0.5)), len(units)))
    index = MultiIndex(_centres(units[:, :cut], count, rng), _centres(units[:, cut:], count, rng))
    tried = units[rng.permutation(len(units))[:2_000]]
    for turned in (slice(None), slice(0, cut), slice(cut, None)):
        noise = np.zeros_like(tried)
        noise[:, turned] = rng.normal(size=noise[:, turned].shape)
        noise -= (noise * tried).sum(1, keepdims=True) * tried
        noise /= np.maximum(np.sqrt((noise * noise).sum(1, keepdims=True)), 1e-300)
        others = least * tried + (1 - least * least) ** 0.5 * noise
        places = np.minimum(index.place(tried, others), index.place(others, tried))
        index.visits = max(index.visits, int(np.quantile(places, recall, method="higher")) + 1)
    return index


def _groups(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of ``hits`` the first column that it is connected with."""
    rows, columns = np.full(len(hits), hits.shape[1]), np.arange(hits.shape[1])
    while True:
        rows = np.where(hits, columns, hits.shape[1]).min(1, initial=hits.shape[1])
        new = np.minimum(columns, np.where(hits, rows[:, None], hits.shape[1]).min(0, initial=hits.shape[1]))
        if (new == columns).all():
            return rows, columns
        columns = new


def _compare(table: pa.Table, least: float, dtype: str, size: int) -> pa.Table:
    """Links between the visitors of a cell block and its members, summed up per vector.

    A member that visits the visitor's own cell finds the pair there and counts
    its side of it; otherwise both sides are counted here.
    """
    here = table.column("visits").is_valid()
    members, visitors = table.filter(here), table.filter(pa.compute.invert(here))
    nodes, copies = members.column("node").to_numpy(), members.column("copies").to_numpy()
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(members) and len(visitors):
        units = unit_rows(members.column("packed"), dtype, size)
        visits = np.array(members.column("visits").to_pylist())
        one_sided = np.zeros(len(nodes), np.int64)
        for at in range(0, len(visitors), 512):
            part = visitors.slice(at, 512)
            own, own_copies = part.column("node").to_numpy(), part.column("copies").to_numpy()
            hits = (unit_rows(part.column("packed"), dtype, size) @ units.T >= least) & (own[:, None] != nodes)
            rows, columns = np.flatnonzero(hits.any(1)), np.flatnonzero(hits.any(0))
            if not len(rows):
                continue
            hits, homes = hits[np.ix_(rows, columns)], part.column("home").to_numpy()[rows]
            for home in np.unique(homes):
                missed = columns[~(visits[columns] == home).any(1)]
                of_home = homes == home
                one_sided[missed] += own_copies[rows[of_home]] @ hits[np.ix_(of_home, np.isin(columns, missed))]
            row_group, column_group = _groups(hits)
            out.append((own[rows], nodes[columns[row_group]], hits @ copies[columns]))
            out.append((nodes[columns], nodes[columns[column_group]], np.zeros(len(columns), np.int64)))
        out.append((nodes[one_sided > 0], nodes[one_sided > 0], one_sided[one_sided > 0]))
    columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
    return pa.table({"node": columns[0], "other": columns[1], "links": columns[2]})


def _packed(df: DataFrame, id_col: str, vector_col: str, dtype: str, size: int) -> DataFrame:
    """``id`` and the bytes of each vector that can link with others, else null."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), size), dtype)
            for row, vector in zip(rows, batch.column(1), strict=True):
                if vector.is_valid:
                    row[:len(vector)] = vector.values.to_numpy(zero_copy_only=False)
            rows += 0.0
            usable = np.isfinite(rows).all(1) & rows.any(1) & batch.column(0).is_valid().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() if u else None for r, u in zip(rows, usable, strict=True)], pa.binary())],
                names=["id", "packed"])

    return df.select(F.col(id_col).cast("bigint"), vector_col).mapInArrow(run, "id bigint, packed binary")


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = 0.95, recall: float = 0.99) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` for each row of ``df``.

    Two vectors are linked if their cosine is at least ``least``; about the
    share ``recall`` of such pairs is found, and no other pair.  ``n_links``
    counts a row's linked rows, ``component_id`` is the smallest id that links
    reach, and ``kept`` marks the rows that bear it.  The index is fitted on at
    most ``TRAIN_ROWS`` vectors and holds all.

    Vectors that are null, zero or have null or non-finite parts, and rows
    without an id, link with nothing.  Shorter vectors count as filled up with
    zeros.  Repeated rows link with each other; other columns are ignored.
    """
    dtype = "<f4" if dict(df.dtypes)[vector_col] == "array<float>" else "<f8"
    size = max(1, df.agg(F.max(F.size(vector_col))).first()[0] or 1)
    rows = stage_table(_packed(df, id_col, vector_col, dtype, size), "vectors")
    different = stage_table(rows.filter("packed is not null").groupBy("packed").agg(
        F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies")).withColumn(
        "node", F.monotonically_increasing_id()), "vectors-different")

    sample = different.select("packed").orderBy(F.xxhash64("packed"), "packed").limit(TRAIN_ROWS).toArrow()
    if len(sample):
        index = fit_index(unit_rows(sample.column("packed"), dtype, size), different.count(), least, recall)
        linked = _search(different, index, least, dtype, size)
    else:
        linked = df.sparkSession.createDataFrame([], "node bigint, other bigint, links bigint")

    groups = connected_components(linked, "node", "other")
    counted = different.join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(
        groups, "node", "left").select("packed", "least_id", F.coalesce("component", "node").alias("component"),
                                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = counted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    counted = counted.join(named, "component").select("packed", "n_links", "component_id")
    return rows.join(counted, "packed", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))


def _search(different: DataFrame, index: MultiIndex, least: float, dtype: str, size: int) -> DataFrame:
    """Rows ``node``, ``other``, ``links``: links add up per node, and node and other are connected."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1_000):
                batch = whole.slice(at, 1_000)
                cells = index.nearest_cells(unit_rows(batch.column("packed"), dtype, size))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells[:, 0], pa.int32()), pa.array(list(cells), pa.list_(pa.int32()))],
                    names=["node", "copies", "packed", "home", "visits"])

    placed = stage_table(different.select("node", "copies", "packed").mapInArrow(
        visit, "node bigint, copies bigint, packed binary, home int, visits array<int>"), "vectors-placed")
    visited = placed.withColumn("cell", F.explode("visits"))
    blocks = stage_table(visited.groupBy("cell").agg(
        F.ceil(F.sum((F.col("cell") == F.col("home")).cast("int")) / BLOCK_ROWS).cast("int").alias("parts"),
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("chunks")).filter("parts > 0"), "vectors-blocks")

    def block(number: str):
        return F.pmod(F.xxhash64("node"), F.col(number)).cast("int")

    def every(number: str):
        return F.explode(F.sequence(F.lit(0), F.col(number) - 1))

    shown = ["cell", "part", "chunk", "node", "copies", "packed", "home", "visits"]
    members = join_lookup(placed.withColumn("cell", F.col("home")), blocks, ["cell"]).withColumn(
        "part", block("parts")).withColumn("chunk", every("chunks")).select(*shown)
    visitors = join_lookup(visited.withColumn("visits", F.lit(None).cast("array<int>")), blocks, ["cell"]).withColumn(
        "chunk", block("chunks")).withColumn("part", every("parts")).select(*shown)
    return stage_table(members.union(visitors).groupBy("cell", "part", "chunk").applyInArrow(
        lambda table: _compare(table, least, dtype, size), "node bigint, other bigint, links bigint"), "vectors-links")
