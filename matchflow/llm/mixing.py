"""Reading rates per document that bring a corpus to wanted domain shares.

A document rarely belongs to one domain alone.  A classifier trained on a
labelled table gives each document its probabilities of all domains, and with
them each document counts towards every domain.  The rates, how often to read
each document, then solve a least-squares problem: the expected tokens of
each domain should equal their targets.  It is solved by projected gradient
steps, each one a distributed sum of a few numbers over all documents.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.batches import free_name, map_texts
from matchflow.llm.training import Adam, softmax
from matchflow.llm.words import WordTable
from matchflow.session import stage_table

BUCKETS = 2048
SHAPES = 6
PER_DOMAIN = 1500


class DomainModel:
    """Softmax regression on the presence of hashed words and on the shape of a text."""

    def __init__(self, domains: list[str]) -> None:
        self.domains = domains
        self.weights = {"w": np.zeros((BUCKETS + SHAPES + 1, len(domains)), np.float32)}
        self.centre, self.scale = np.zeros(SHAPES), np.ones(SHAPES)
        self.prior = np.zeros(len(domains), np.float32)

    def probabilities(self, rows: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        return softmax(self.inputs(rows, shapes) @ self.weights["w"] + self.prior)

    def train(self, rows: np.ndarray, shapes: np.ndarray, labels: np.ndarray, steps: int = 300) -> None:
        self.centre, self.scale = shapes.mean(0), shapes.std(0) + 1e-6
        x = self.inputs(rows, shapes)
        adam = Adam(self.weights, 0.02)
        for _ in range(steps):
            d = softmax(x @ self.weights["w"])
            d[np.arange(len(labels)), labels] -= 1
            adam.update({"w": x.T @ d / len(labels) + 1e-5 * self.weights["w"]})

    def inputs(self, rows: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        shapes = np.clip((shapes - self.centre) / self.scale, -5, 5)
        return np.concatenate([rows, shapes, np.ones((len(rows), 1))], 1).astype(np.float32)


class Reader:
    """Turns texts into the classifier's inputs."""

    def __init__(self) -> None:
        self.words = WordTable(lambda words: np.fromiter(
            (xxhash.xxh32_intdigest(w.lower().strip(b".,;:!?")) % BUCKETS for w in words), np.int64, len(words)))

    def read(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word presence, shape and number of words of each text."""
        self.words.start_batch()
        rows, shapes, counts = np.zeros((len(texts), BUCKETS), np.float32), np.zeros((len(texts), SHAPES)), []
        for i, text in enumerate(texts):
            text = text or b""
            codes = self.words.lookup(text.split())
            counts.append(len(codes))
            if not len(codes):
                continue
            distinct = np.unique(codes)
            rows[i, self.words.rows[distinct]] = len(distinct)**-0.5
            bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
            shapes[i] = (len(distinct) / len(codes), bytes_[65:91].sum(), bytes_[33:65].sum(), bytes_[10],
                         np.log(len(codes)), len(text) / len(codes))
        return rows, shapes, np.array(counts, np.int64)


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], id_col: str = "doc_id",
                text_col: str = "text", domain_col: str = "domain", per_domain: int = PER_DOMAIN) -> DomainModel:
    """Train on at most ``per_domain`` labelled texts of each domain, picked by a hash of their id.

    An id that repeats counts once.  Without labelled texts every domain is as likely for every text.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(domain_col).alias("_domain")).groupBy("_id").agg(
        F.min("_domain").alias("_domain"))
    picked = None
    for name in domains:
        own = known.filter(F.col("_domain") == name).orderBy(F.xxhash64("_id"), "_id").limit(per_domain)
        picked = own if picked is None else picked.union(own)
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(picked), "_id").groupBy("_id").agg(
            F.min("_text").alias("_text"), F.min("_domain").alias("_domain")).collect()
    model = DomainModel(domains)
    if rows:
        rows.sort(key=lambda r: (r._id, r._text or ""))
        words, shapes, _ = Reader().read([(r._text or "").encode() for r in rows])
        numbers = np.array([domains.index(r._domain) for r in rows])
        model.train(words, shapes, numbers)
        # The sample evens the domains out; their shares among all labels put that right.
        found = {r._domain: r["count"] for r in known.groupBy("_domain").count().collect()}
        all_, used = np.array([found.get(d, 0) for d in domains]), np.bincount(numbers, minlength=len(domains))
        model.prior = np.log((all_ / all_.sum() + 1e-6) / (used / used.sum() + 1e-6)).astype(np.float32)
    return model


def add_memberships(docs: DataFrame, model: DomainModel, text_col: str, tokens: str, shares: str,
                    keep_text: bool = False) -> DataFrame:
    """``docs`` with its number of words and an array of domain probabilities."""
    def start():
        reader = Reader()

        def rows(texts):
            out, counts = [], []
            for at in range(0, len(texts), 256):
                words, shapes, n = reader.read(texts[at:at + 256])
                out += list(model.probabilities(words, shapes).astype(float))
                counts.append(n)
            return np.concatenate(counts), out
        return rows
    return map_texts(docs, text_col, {tokens: "bigint", shares: "array<double>"}, start, keep_text)


def fit_rates(members: DataFrame, targets: Mapping[str, float], tokens: str, shares: str,
              least: float = 0.0, budget: float | None = None, steps: int = 30) -> Column:
    """The reading rate of each row as an expression over its ``shares`` column.

    Rates are at least ``least``.  ``budget`` is the wanted total of tokens;
    by default it is the present total, or with a positive ``least`` the
    smallest total that meets the targets without going below it.  Each step
    sums up the expected tokens of every domain and moves all rates down the
    gradient, scaled by the curvature over the documents still free to move.
    Targets that no rates can meet are met as closely as possible.
    """
    size = len(targets)
    goal = np.array(list(targets.values()), float) / sum(targets.values())
    weight = F.coalesce(F.col(tokens), F.lit(0)).cast("double")

    def totals(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        share = [F.col(shares)[i] for i in range(size)]
        sums = [F.sum(weight * rate * s) for s in share]
        free = F.when(rate > least, weight).otherwise(0.0)
        curve = [F.sum(free * a * b) for a in share for b in share]
        row = np.array([x or 0.0 for x in members.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums + curve)]).first()])
        return row[:size], row[size:].reshape(size, size)

    present, _ = totals(F.lit(1.0))
    if not present.sum():
        return F.lit(max(1.0, least))
    if budget is None:
        budget = least * max(p / g for p, g in zip(present, goal, strict=True) if g > 0) if least else present.sum()
    wanted = goal * budget
    rate = F.lit(max(least, budget / present.sum()))
    best = (np.inf, rate)
    for _ in range(steps):
        now, curve = totals(rate)
        miss = float(np.abs(now - wanted).max() / budget)
        if miss < best[0]:
            best = (miss, rate)
        if miss < 1e-6 or miss > 10 * best[0]:
            break
        move = np.linalg.pinv(curve, rcond=1e-9) @ (now - wanted)
        change = sum((F.col(shares)[i] * float(m) for i, m in enumerate(move)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate - change)
    return best[1]


def mix_sources(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id",
                text_col: str = "text", domain_col: str = "domain", least: float = 0.0,
                keep_text: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domains``, ``rate`` and ``copies``.

    ``domains`` holds each domain's probability, in the order of ``targets``;
    ``rate`` is how often to read the document on average, ``copies`` a whole
    number with that mean, fixed by a hash of id and text.  Existing columns
    of these names are replaced.  Null texts are empty and count no tokens.
    """
    model = fit_domains(docs, labels, list(targets), id_col, text_col, domain_col)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("n_tokens", "domains", "rate", "copies")])
    chance = free_name(docs, "_chance")
    marked = docs.withColumn(chance, F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 20)) / float(1 << 20))
    members = stage_table(add_memberships(marked, model, text_col, "n_tokens", "domains", keep_text), "mixing")
    rate = fit_rates(members, targets, "n_tokens", "domains", least)
    return members.withColumn("rate", rate).withColumn(
        "copies", F.floor(F.col("rate") + F.col(chance)).cast("int")).drop(chance)


def repeat_rows(docs: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its ``copies`` says, without that column."""
    return docs.filter(F.col(copies) > 0).withColumn(
        copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
