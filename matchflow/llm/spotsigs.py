"""Document fingerprints from content words that follow common words.

A word that is common in the corpus ("the", "de", "und") is an anchor; with
the next content words after it it forms a chain, and the set of a text's
chains is its fingerprint.  Chains sit in running prose, so navigation,
numbers and markup hardly add any, and an edit changes only the chains around
it.  Where a text has no anchors for a while, chains start at content words
picked by a hash, so they cover texts of any language to their end.

:func:`similar_documents` joins fingerprints.  Sets of very different length
can't be alike, so they are partitioned by length, and two that are alike share
one of the few rarest chains of each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.batches import map_texts
from matchflow.llm.components import connected_components
from matchflow.llm.language_model import count_words
from matchflow.llm.words import WordTable, plain_words
from matchflow.session import stage_table

COMMON = 0.001
CHAIN = 2
STRETCH = 8
# Stretches looked at in one go, which bounds the memory for a long text.
WINDOWS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)


def split_text(text: bytes | None) -> list[str]:
    return plain_words((text or b"").decode(), longest=24, piece=6)


def common_words(docs: DataFrame, text_col: str = "text", share: float = COMMON) -> list[str]:
    """The words that each make up at least ``share`` of all words of ``docs``."""
    counts = stage_table(count_words(docs, text_col, lambda t: map(str.encode, split_text(t))), "anchor-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return sorted(bytes(r.word).decode() for r in counts.filter(F.col("n") >= share * total).collect())


class Signer:
    """Turns texts into sorted arrays of distinct 32-bit chain hashes."""

    def __init__(self, anchors: Iterable[str] = (), chain: int = CHAIN) -> None:
        self.anchors, self.chain = {*anchors}, chain
        self.words = WordTable(self._describe)

    def _describe(self, words: list[str]) -> np.ndarray:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        # The lowest bit tells anchors from content words.
        return (hashes & ~np.uint64(1)) | np.fromiter((w in self.anchors for w in words), np.uint64, len(words))

    def sign(self, text: bytes) -> np.ndarray:
        """The chains of ``text``; every text with a word has one."""
        return self.chains(self.hashes(text))

    def hashes(self, text: bytes) -> np.ndarray:
        """A hash for each word of ``text``.  A text cut before a space may be read in parts."""
        self.words.start_batch()
        codes = self.words.lookup(split_text(text))
        return self.words.rows[codes] if len(codes) else np.empty(0, np.uint64)

    def chains(self, hashes: np.ndarray) -> np.ndarray:
        """The sorted chains of a text with these hashes of its words."""
        if not len(hashes):
            return np.empty(0, np.uint32)
        anchor = (hashes & np.uint64(1)).astype(bool)
        # A text of hardly anything but common words has its content in them.
        if 4 * anchor.sum() > 3 * len(anchor):
            anchor[:] = False
        after, mixed = np.cumsum(~anchor), hashes
        content = np.append(hashes[~anchor], np.zeros(self.chain, np.uint64))
        for step in range(self.chain):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + content[after + step]
        # Of each stretch without an anchor, the chain with the smallest hash counts.
        stretch = max(1, min(STRETCH, len(anchor) // 2))
        starts, passed = anchor.copy(), np.append(0, np.cumsum(anchor))
        free = np.flatnonzero(passed[stretch:] == passed[:-stretch])
        for at in range(0, len(free), WINDOWS):
            part = free[at:at + WINDOWS]
            starts[part + mixed[part[:, None] + np.arange(stretch)].argmin(1)] = True
        # Chains that would run past the end count only if nothing else does.
        whole = mixed[starts & (after + self.chain < len(content) - self.chain + 1)]
        found = np.sort(((whole if len(whole) else mixed[:1]) >> np.uint64(32)).astype(np.uint32))
        # On arrays as short as these, np.unique takes three times as long.
        return found[np.append(True, found[1:] != found[:-1])]


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two sorted sets, or 0 if it can't reach ``least``.

    Sets of very different length are told apart without looking at them.
    """
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    found = shared / (small + large - shared)
    return found if found >= least else 0.0


def similar_sets(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``set_id`` whose ``chains`` have a Jaccard similarity of ``least`` or more.

    ``sets`` holds distinct, non-empty arrays of distinct values.  Lengths are
    cut into bands, each as wide as the similarity allows, so a set meets only
    its own band and the next one.  Of ``n`` chains one of the rarest
    ``n - ceil(least * n) + 1`` is shared.
    """
    sized = sets.withColumn("n", F.size("chains")).withColumn("band", F.floor(F.log("n") / -math.log(least) + 1e-9).cast("int"))
    chains = sized.select("set_id", "n", "band", F.explode("chains").alias("chain"))
    ranked = chains.join(chains.groupBy("chain").count(), "chain").groupBy("set_id", "n", "band").agg(
        F.sort_array(F.collect_list(F.struct("count", "chain"))).alias("rare"))
    kept = F.slice("rare", 1, F.col("n") - F.ceil(least * F.col("n") - 1e-9).cast("int") + 1)
    keys = stage_table(ranked.select("set_id", "n", "band", F.explode(kept).alias("r")).select(
        "set_id", "n", "band", "r.chain"), "rare-chains")
    # The lower band comes along with the next one; pairs within it are found at home.
    here, below = keys.withColumn("at", F.col("band")), keys.withColumn("at", F.col("band") + 1)
    x, y = here.alias("x"), here.union(below).alias("y")
    met = x.join(y, ["at", "chain"]).filter(
        (F.least("x.n", "y.n") >= least * F.greatest("x.n", "y.n") - 1e-9)
        & ((F.col("x.band") > F.col("y.band")) | (F.col("x.set_id") < F.col("y.set_id"))))
    pairs = met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    a, b = (sets.select(F.col("set_id").alias(s), F.col("chains").alias(f"{s}_chains")) for s in "ab")
    shared = F.size(F.array_intersect("a_chains", "b_chains"))
    found = shared / (F.size("a_chains") + F.size("b_chains") - shared)
    return pairs.join(a, "a").join(b, "b").select("a", "b", found.alias("likeness")).filter(F.col("likeness") >= least)


def similar_documents(docs: DataFrame, anchors: Iterable[str], id_col: str = "doc_id", text_col: str = "text",
                      least: float = 0.8) -> DataFrame:
    """``id_col``, ``n_links`` and ``class_id`` for each row of ``docs``, by fingerprints with ``anchors``.

    ``n_links`` counts the rows whose fingerprint has a likeness of ``least``
    or more, and ``class_id`` is the smallest id that such links reach.  Equal
    fingerprints are compared once.  Rows without a word, null texts included,
    link with each other.  Rows without an id link too but name no class.
    """
    anchors = [*anchors]

    def start():
        signer = Signer(anchors)
        return lambda texts: [[signer.sign(t or b"").tolist() for t in texts]]

    signed = stage_table(map_texts(docs.select(id_col, text_col), text_col, {"chains": "array<bigint>"}, start), "chains")
    sets = stage_table(signed.groupBy("chains").agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("copies")).withColumn(
        "set_id", F.monotonically_increasing_id()), "chain-sets")
    pairs = stage_table(similar_sets(sets.filter(F.size("chains") > 0).select("set_id", "chains"), least), "chain-links")
    sides = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("set_id", "other")
    others = sets.select(F.col("set_id").alias("other"), F.col("copies").alias("more"))
    links = sides.join(others, "other").groupBy("set_id").agg(F.sum("more").alias("more"))
    groups = connected_components(pairs).withColumnRenamed("node", "set_id")
    linked = sets.join(links, "set_id", "left").join(groups, "set_id", "left").select(
        "chains", "first", F.coalesce("component", "set_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"))
    named = linked.groupBy("component").agg(F.min("first").alias("class_id"))
    return signed.join(linked.join(named, "component").select("chains", "n_links", "class_id"), "chains").select(
        id_col, "n_links", "class_id")


def as_text(signatures: np.ndarray) -> str:
    """The fingerprint as text: eight hex digits for each chain, ascending."""
    return signatures.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint32)
