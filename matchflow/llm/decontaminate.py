"""Finding benchmark items inside documents, also after small edits.

An item that occurs with at most ``k`` edits has at least one of ``k + 1``
disjoint pieces unchanged.  An automaton over all pieces finds those in one
pass over a text; each hit marks a window that Myers' bit-parallel edit
distance confirms or rejects.

A short item can be part of any sentence by chance, so it counts only where it
is a whole line or sentence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.batches import free_name, map_texts

ERROR_RATE = 0.05
MIN_CHARS = 24
BLOCK_CHARS = 8_000_000
SENTENCE_END = re.compile(r"(?<=[.!?。！？])\s*")
END_MARKS = " .!?。！？"


def normal(text: str) -> str:
    """Lower case, with each run of white space as one space."""
    return " ".join(text.lower().split())


def best_match(pattern: str, text: str, limit: int) -> tuple[int, int] | None:
    """Smallest edit distance of ``pattern`` to any substring of ``text`` and its (first) end.

    None if the distance is over ``limit``.  Myers' algorithm: one column of
    the distance table is two bit vectors.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), (limit + 1, 0)
    for at, c in enumerate(text):
        same = masks.get(c, 0)
        level = ((((same & up) + up) ^ up) | same | down) & full
        rise, fall = down | (full & ~(level | up)), up & level
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(level | rise)), rise & level
        if score < best[0]:
            best = (score, at + 1)
    return best if best[0] <= limit else None


def bare(text: str) -> str:
    """A normalised line or sentence without its end marks, unless it has nothing else."""
    return text.strip(END_MARKS) or text


class Matcher:
    """Finds normalised items in texts; those under ``min_chars`` only as a whole line or sentence."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, min_chars: int = MIN_CHARS) -> None:
        self.items = items
        self.short: dict[str, list[int]] = {}
        self.budget = [math.floor(len(t) * error_rate) for _, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(items):
            if len(text) < min_chars:
                self.short.setdefault(bare(text), []).append(n)
                continue
            edges = [len(text) * i // (self.budget[n] + 1) for i in range(self.budget[n] + 2)]
            for a, b in zip(edges, edges[1:], strict=False):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, whole: str) -> list[tuple[int, int, int]]:
        """``(item, end, distance)`` of the best place of each item that ``whole`` holds."""
        text, found = normal(whole), {}
        if self.short:
            parts = {bare(normal(p)) for line in whole.splitlines() for p in (line, *SENTENCE_END.split(line))}
            for part in parts & self.short.keys():
                found |= dict.fromkeys(self.short[part], (0, text.find(part) + len(part)))
        tried: dict[int, int] = {}
        for last, (size, places) in self.automaton.iter(text) if len(self.automaton) else ():
            for n, offset in places:
                start, item, k = last + 1 - size - offset, self.items[n][1], self.budget[n]
                if found.get(n, (1, 0))[0] == 0:
                    continue
                if text.startswith(item, start) if start >= 0 else False:
                    found[n] = (0, start + len(item))
                    continue
                # Neighbouring pieces of one place give the same alignment.
                if tried.get(n) == start:
                    continue
                tried[n] = start
                low = max(0, start - k)
                hit = best_match(item, text[low:max(0, start + len(item) + k)], k)
                if hit and hit[0] < found.get(n, (k + 1, 0))[0]:
                    found[n] = (hit[0], low + hit[1])
        return [(n, end, distance) for n, (distance, end) in sorted(found.items())]


def _blocks(items: DataFrame, item_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items that aren't empty, normalised, in lists of about ``block_chars`` characters."""
    kept = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("body")).filter(
        F.length("body") > 0)
    total = kept.agg(F.sum(F.length("body"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_chars))
    for block in range(blocks):
        rows = kept.filter(F.pmod(F.xxhash64("item", "body"), F.lit(blocks)) == block).collect()
        yield [(r.item, t) for r in rows if (t := normal(r.body))]


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE,
               min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id_col``, ``item_id``, ``end`` and ``distance`` of each item that a document holds.

    Texts compare in lower case with single spaces; ``end`` counts in that
    form.  An item may differ by ``error_rate`` edits per character.  Items
    under ``min_chars`` characters match exactly, as a whole line or sentence,
    whose end marks don't count.  Empty and null ones match nothing; equal
    items are found each.  Items go to the
    tasks in blocks of about ``block_chars`` characters, one pass over the
    documents each, so a large benchmark never has to fit in a task.
    """
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).filter(
        "_text is not null")
    schema = f"_id {dict(docs.dtypes)[id_col]}, item_id bigint, end bigint, distance int"
    found = [texts.mapInArrow(_search(block, error_rate, min_chars), schema)
             for block in _blocks(items, item_col, item_text_col, block_chars)]
    return reduce(DataFrame.union, found).withColumnRenamed("_id", id_col)


def _search(items: list[tuple[int, str]], error_rate: float, min_chars: int):
    def run(batches):
        matcher = Matcher(items, error_rate, min_chars)
        for batch in batches:
            rows, hits = [], []
            for at, text in enumerate(batch.column(1)):
                for hit in matcher.find(text.as_py()):
                    rows.append(at)
                    hits.append(hit)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())),
                pa.array([items[n][0] for n, _, _ in hits], pa.int64()),
                pa.array([end for _, end, _ in hits], pa.int64()),
                pa.array([d for _, _, d in hits], pa.int32())],
                names=["_id", "item_id", "end", "distance"])
    return run


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text",
                      error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, all columns as they are."""
    hits = free_name(docs, "_hits")
    for block in _blocks(items, item_col, item_text_col, block_chars):
        def start(block=block):
            matcher = Matcher(block, error_rate, min_chars)
            return lambda texts: [[len(matcher.find((t or b"").decode())) for t in texts]]
        docs = map_texts(docs, text_col, {hits: "int"}, start, keep_text=True).filter(
            F.col(hits) == 0).drop(hits)
    return docs
