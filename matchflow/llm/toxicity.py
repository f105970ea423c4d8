"""Toxicity of whole texts by a small bidirectional recurrent network.

A text is read in overlapping windows of words.  A word enters the network
through a vector of its own and the vectors of its character n-grams, so
unseen forms of a toxic stem are recognised too.  Gated recurrent units run
over the window in both directions, attention pools their states, and the
highest window decides the text.  Training and scoring use numpy only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.batches import free_name, map_texts
from matchflow.llm.training import Adam, sigmoid
from matchflow.llm.words import PLAIN, WordTable

HIDDEN = 8
VECTOR = 12
WINDOW = 32
STRIDE = 24
BUCKETS = 1 << 13
PER_CLASS = 1500
MARKS = b".,;:!?\"'()[]"
GRAMS = (3, 4)
LONGEST = 64
PIECE = 24


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case.

    One of over ``LONGEST`` bytes is mostly a sentence in a script without
    spaces, or words joined by other marks.  It counts as the words between
    such marks, and what is still long as overlapping pieces.
    """
    words = (text or b"").lower().split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [p for w in words for p in ([w] if len(w) <= LONGEST else _pieces(w))]


def _pieces(word: bytes) -> list[bytes]:
    parts = [p.encode() for p in PLAIN.findall(word.decode())] or [word]
    return [p[i:i + PIECE] for p in parts
            for i in ([0] if len(p) <= PIECE else range(0, len(p) - PIECE // 2, PIECE // 2))]


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and its character n-grams, in a row, and how many each word has.

    Marks around a word don't count.
    """
    plain = [w.strip(MARKS) or w for w in words]
    flat = np.frombuffer(b"^" + b"$^".join(plain) + b"$", np.uint8).astype(np.uint32)
    sizes = np.fromiter(map(len, plain), np.int64, len(plain)) + 2
    owner = np.repeat(np.arange(len(plain)), sizes)
    whole = np.fromiter(map(zlib.crc32, plain), np.uint32, len(plain))
    buckets, owners, mixed = [whole], [np.arange(len(plain))], flat
    for n in range(2, max(GRAMS) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ flat[n - 1:]
        if n in GRAMS:
            inside = owner[:len(mixed)] == owner[n - 1:]
            buckets.append(mixed[inside] * np.uint32(0x9E3779B1) >> np.uint32(7))
            owners.append(owner[:len(mixed)][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return (np.concatenate(buckets)[order] % BUCKETS).astype(np.int64), np.bincount(owners, minlength=len(plain))


def windows(length: int) -> list[int]:
    """First words of the windows that cover ``length`` words, each over the next by a quarter."""
    return list(range(0, max(1, length - (WINDOW - STRIDE)), STRIDE))


class ToxicityModel:
    """Weights of the network; ``features`` describe words, ``inputs`` turns that into gate inputs.

    Arrays have the directions (forward, backward) first; gates are update,
    reset and candidate.
    """

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN

        def made(*shape, scale):
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "features": made(BUCKETS, VECTOR, scale=0.3), "inputs": made(VECTOR, 6 * h, scale=0.3), "bias": np.zeros(6 * h, np.float32),
            "turn": made(2, h, 3 * h, scale=0.3), "attention": made(2, h, scale=0.1),
            "out": made(2, h, scale=0.3), "offset": np.zeros(1, np.float32)}
        self.slope, self.shift, self.prior = 1.0, 0.0, 0.0

    def vectors(self, words: list[bytes]) -> np.ndarray:
        """Each word as the scaled sum of the vectors of its features."""
        found = []
        for at in range(0, len(words), 4096):
            flat, sizes = features(words[at:at + 4096])
            total = np.add.reduceat(self.weights["features"][flat], np.cumsum(sizes) - sizes)
            found.append(total / np.sqrt(sizes)[:, None].astype(np.float32))
        return np.concatenate(found)

    def project(self, words: list[bytes]) -> np.ndarray:
        """Gate inputs of each word, for both directions."""
        return self.vectors(words) @ self.weights["inputs"] + self.weights["bias"]

    def logits(self, table: np.ndarray, at: np.ndarray, length: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One logit per window; ``at`` (steps, windows) points to rows of gate inputs in ``table``."""
        h, steps, count = HIDDEN, *at.shape
        table = table.reshape(-1, 2, 3 * h)
        tables = np.ascontiguousarray(table[:, 0]), np.ascontiguousarray(table[:, 1])
        mask = (np.arange(steps)[:, None] < length).astype(np.float32)
        state = np.zeros((2, count, h), np.float32)
        states, x = np.empty((steps, 2, count, h), np.float32), np.empty((2, count, 3 * h), np.float32)
        trace = []
        for t in range(steps):
            places = t, steps - 1 - t
            for side in (0, 1):
                np.take(tables[side], at[places[side]], 0, out=x[side], mode="clip")
            turned = state @ self.weights["turn"]
            gates = np.tanh(0.5 * (x[..., :2 * h] + turned[..., :2 * h])) * 0.5 + 0.5
            fresh = np.tanh(x[..., 2 * h:] + gates[..., h:] * turned[..., 2 * h:])
            live = np.stack([mask[p] for p in places])[..., None]
            if keep is not None:
                trace.append((places, state, gates, turned[..., 2 * h:], fresh, live))
            state = state + live * gates[..., :h] * (fresh - state)
            for side in (0, 1):
                states[places[side], side] = state[side]
        energy = np.einsum("tsbh,sh->tb", states, self.weights["attention"], optimize=True) + (mask - 1) * 1e4
        share = np.exp(energy - energy.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tsbh->sbh", share, states)
        if keep is not None:
            keep.update(trace=trace, states=states, share=share, pooled=pooled)
        return np.einsum("sbh,sh->b", pooled, self.weights["out"]) + self.weights["offset"]

    def gradients(self, words: list[list[bytes]], labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean log loss over windows of words, and the loss."""
        h, w = HIDDEN, self.weights
        codes = {x: i for i, x in enumerate(dict.fromkeys(x for window in words for x in window))}
        vectors = self.vectors(list(codes))
        table = vectors @ w["inputs"] + w["bias"]
        length = np.array([len(window) for window in words])
        at = np.zeros((WINDOW, len(words)), np.int64)
        for i, window in enumerate(words):
            at[:len(window), i] = [codes[x] for x in window]
        keep: dict = {}
        p = sigmoid(self.logits(table, at, length, keep))
        loss = -np.mean(np.log(np.where(labels == 1, p, 1 - p) + 1e-7))
        d = ((p - labels) / len(labels)).astype(np.float32)
        g = {"out": np.einsum("sbh,b->sh", keep["pooled"], d), "offset": d.sum(keepdims=True)}
        d_pooled = d[:, None] * w["out"][:, None]
        share, states = keep["share"], keep["states"]
        d_share = np.einsum("tsbh,sbh->tb", states, d_pooled)
        d_energy = share * (d_share - (share * d_share).sum(0))
        g["attention"] = np.einsum("tb,tsbh->sh", d_energy, states)
        d_states = share[:, None, :, None] * d_pooled + d_energy[:, None, :, None] * w["attention"][:, None]
        d_x = np.zeros((*at.shape, 2, 3 * h), np.float32)
        g["turn"], d_state = np.zeros_like(w["turn"]), np.zeros((2, len(words), h), np.float32)
        for places, before, gates, turned, fresh, live in reversed(keep["trace"]):
            d_state = d_state + np.stack([d_states[p, side] for side, p in enumerate(places)])
            step, z, r = live * d_state, gates[..., :h], gates[..., h:]
            d_fresh = step * z * (1 - fresh * fresh)
            d_gates = np.concatenate([step * (fresh - before), d_fresh * turned], 2) * gates * (1 - gates)
            d_turned = np.concatenate([d_gates, d_fresh * r], 2)
            g["turn"] += before.transpose(0, 2, 1) @ d_turned
            for side, p in enumerate(places):
                d_x[p, :, side] = np.concatenate([d_gates[side], d_fresh[side]], 1)
            d_state = d_state - step * z + d_turned @ w["turn"].transpose(0, 2, 1)
        rows = d_x.reshape(-1, 6 * h)
        g["bias"] = rows.sum(0)
        d_table = _sum_by(rows, at.ravel(), len(codes))
        g["inputs"] = vectors.T @ d_table
        flat, sizes = features(list(codes))
        g["features"] = _sum_by(np.repeat(d_table @ w["inputs"].T / np.sqrt(sizes)[:, None].astype(np.float32), sizes, 0), flat, BUCKETS)
        return g, float(loss)


def _sum_by(rows: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of each group."""
    order = np.argsort(group, kind="stable")
    found, first = np.unique(group[order], return_index=True)
    total = np.zeros((count, rows.shape[1]), rows.dtype)
    total[found] = np.add.reduceat(rows[order], first)
    return total


class Scorer:
    """Scores texts with a trained model; knows the gate inputs of frequent words."""

    BLOCK = 512

    def __init__(self, model: ToxicityModel) -> None:
        self.model, self.words = model, WordTable(model.project, 150_000)

    def window_logits(self, texts: Iterable[bytes | None]) -> list[np.ndarray]:
        """The logits of all windows of each text; none for a text without words."""
        self.words.start_batch()
        split = [split_words(t) for t in texts]
        codes = self.words.lookup(chain.from_iterable(split))
        codes = np.split(codes, np.cumsum([len(x) for x in split])[:-1])
        starts = [np.array(windows(len(c)) if len(c) else [], np.int64) for c in codes]
        sizes = [len(s) for s in starts]
        if not sum(sizes):
            return [np.empty(0)] * len(codes)
        base = np.cumsum([0, *map(len, codes)])
        flat = np.concatenate([*codes, np.zeros(WINDOW, np.int64)])
        first = np.concatenate([s + b for s, b in zip(starts, base, strict=False)])
        length = np.concatenate([np.minimum(WINDOW, len(c) - s) for s, c in zip(starts, codes, strict=True)])
        out, steps = np.empty(len(first)), np.arange(WINDOW)[:, None]
        for at in range(0, len(first), self.BLOCK):
            part = slice(at, at + self.BLOCK)
            # Rows of this block only, so that they stay in the processor's cache.
            used, places = np.unique(flat[first[part] + steps], return_inverse=True)
            out[part] = self.model.logits(self.words.rows[used], places.reshape(WINDOW, -1), length[part])
        return np.split(out, np.cumsum(sizes)[:-1])

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """0 to 1 for each text; one without words gets the share of toxic labels."""
        m = self.model
        return np.array([sigmoid(m.slope * x.max() + m.shift) if len(x) else m.prior
                         for x in self.window_logits(texts)])


def train(texts: list[bytes | None], labels: list[int], prior: float, epochs: int = 8, seed: int = 7) -> ToxicityModel:
    """Fit the network to texts labelled as a whole.

    A toxic text shows it in some windows only.  Training starts from the
    window whose words and n-grams speak most for the label and later takes
    the one the network itself rates highest.  A fifth of the texts is kept
    out to fit the final scale of the scores.
    """
    rng = np.random.default_rng(seed)
    model = ToxicityModel(seed)
    model.prior = prior
    split = [split_words(t) for t in texts]
    labels = np.asarray(labels)
    usable = np.array([i for i, s in enumerate(split) if s], int)
    if len({*labels[usable].tolist()}) < 2:
        model.slope, model.shift = 0.0, float(np.log((prior + 1e-6) / (1 - prior + 1e-6)))
        return model
    fit = usable[usable % 5 != 0] if len(usable) >= 50 else usable
    held = usable[usable % 5 == 0] if len(usable) >= 50 else usable

    known = list(dict.fromkeys(w for i in fit for w in split[i]))
    number = {w: n for n, w in enumerate(known)}
    flat, sizes = features(known)
    ends = np.cumsum(sizes)
    counts = np.zeros((2, BUCKETS))
    for i in fit:
        seen = [number[w] for w in dict.fromkeys(split[i])]
        counts[labels[i], np.unique(np.concatenate([flat[ends[n] - sizes[n]:ends[n]] for n in seen]))] += 1
    totals = np.array([(labels[fit] == c).sum() for c in (0, 1)])[:, None]
    evidence = np.log((counts + 0.5) / (totals + 1))
    evidence = (evidence[1] - evidence[0]) * np.minimum(1, counts[1] / 5)
    weight = dict(zip(known, np.maximum.reduceat(evidence[flat], ends - sizes), strict=True))

    def cut(i: int, start: int) -> list[bytes]:
        return split[i][start:start + WINDOW]

    best = {i: int(np.argmax([max(weight[w] for w in cut(i, s)) for s in windows(len(split[i]))])) for i in fit}
    steps = Adam(model.weights, 0.01)
    for epoch in range(epochs):
        if epoch in (epochs // 2, epochs - 2):
            steps.rate /= 2
            rated = Scorer(model).window_logits([texts[i] for i in fit])
            best = {i: int(np.argmax(r)) for i, r in zip(fit, rated, strict=True)}
        chosen = [(cut(i, windows(len(split[i]))[best[i]]), labels[i]) for i in fit]
        clean = fit[labels[fit] == 0]
        chosen += [(cut(i, int(rng.choice(windows(len(split[i]))))), 0) for i in clean]
        # Runs of one harmless word, as in broken pages, are no sign of anything.
        chosen += [([split[i][int(rng.integers(len(split[i])))]] * WINDOW, 0) for i in clean[::4]]
        order = rng.permutation(len(chosen))
        for at in range(0, len(order), 64):
            part = [chosen[i] for i in order[at:at + 64]]
            steps.update(model.gradients([p[0] for p in part], np.array([p[1] for p in part], np.float32))[0])
    top = np.array([x.max() for x in Scorer(model).window_logits([texts[i] for i in held])])
    scale = {"a": np.array([1.0, 0.0], np.float32)}
    steps = Adam(scale, 0.05)
    for _ in range(300):
        wrong = sigmoid(scale["a"][0] * top + scale["a"][1]) - labels[held]
        steps.update({"a": np.array([(wrong * top).mean() + 0.01 * (scale["a"][0] - 1), wrong.mean()], np.float32)})
    model.slope, model.shift = max(0.1, float(scale["a"][0])), float(scale["a"][1])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of each class, picked by a hash of their text's id.

    Texts without a label don't count; an id that repeats counts once.  Without texts of both classes the
    model gives every text the share of toxic labels.
    """
    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).groupBy("_id").agg(
        F.min("_label").alias("_label"))
    totals = {r._label: r["count"] for r in known.groupBy("_label").count().collect()}
    order = F.xxhash64("_id")
    picked = [known.filter(F.col("_label") == c).orderBy(order, "_id").limit(per_class) for c in (0, 1)]
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        F.broadcast(picked[0].union(picked[1])), "_id").groupBy("_id").agg(
            F.min("_text").alias("_text"), F.min("_label").alias("_label")).collect()
    rows.sort(key=lambda r: (zlib.crc32(str(r._id).encode()), r._text or ""))
    share = totals.get(1, 0) / max(1, sum(totals.values()))
    return train([(r._text or "").encode() for r in rows], [r._label for r in rows], share)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score", keep_text: bool = False) -> DataFrame:
    """``docs`` with ``score_col`` from 0 to 1; null texts count as empty.

    A column that already has that name is replaced.
    """
    return map_texts(docs, text_col, {score_col: "double"},
                     lambda: (lambda scorer: lambda texts: [scorer.scores(texts)])(Scorer(model)), keep_text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, all columns as they are."""
    score = free_name(docs, "_toxicity")
    return score_toxicity(docs, model, text_col, score, keep_text=True).filter(F.col(score) < threshold).drop(score)
