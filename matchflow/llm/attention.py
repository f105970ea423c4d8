"""A small causal self-attention network that predicts the class of the next word.

A word enters as the sum of its subword ids' vectors.  The network and the
windows it reads are plain numpy.
"""

from __future__ import annotations

import numpy as np

from matchflow.llm.training import Adam

WIDTH = 16
CONTEXT = 16
BLOCK = 16
SPAN = CONTEXT + BLOCK


def sum_rows(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Scaled sums of ``sizes`` consecutive rows; every size is at least 1."""
    return np.add.reduceat(rows, np.cumsum(sizes) - sizes) / np.sqrt(sizes)[:, None].astype(np.float32)


def take_ragged(pool: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` consecutive items of ``pool`` from each place in ``first``, in a row."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the order that sorts ``keys``, and where each distinct one starts in it."""
    order = np.argsort(keys)
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    return ranked[first], order, first


def random_window(sequence, rng: np.random.Generator):
    start = int(rng.integers(max(1, len(sequence) - SPAN // 2)))
    return sequence[start:start + SPAN + 1]


def all_windows(sequence) -> list:
    """Windows in which each item but the first is predicted exactly once."""
    return [sequence[at:at + SPAN + 1] for at in range(0, len(sequence) - 1, SPAN)]


class AttentionModel:
    """One attention layer with relative position weights over ``ids`` vectors."""

    def __init__(self, ids: int, classes: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        d = WIDTH

        def made(*shape):
            return rng.normal(0, shape[0]**-0.5, shape).astype(np.float32)

        self.weights = {
            "ids": rng.normal(0, 0.5, (ids, d)).astype(np.float32),
            "query": made(d, d), "key": made(d, d), "value": made(d, d), "self": made(d, d),
            "near": np.zeros(SPAN, np.float32), "hidden": np.zeros(d, np.float32),
            "out": made(d, classes), "bias": np.zeros(classes, np.float32)}

    def train(self, sequences: list[np.ndarray], spelled: tuple[np.ndarray, np.ndarray, np.ndarray],
              word_class: np.ndarray, steps: int = 1200, seed: int = 11) -> None:
        """Gradient steps on random windows of word numbers; for ``spelled`` see ``step``."""
        sequences = [s for s in sequences if len(s) > 2]
        if not sequences:
            return
        rng, adam = np.random.default_rng(seed), Adam(self.weights, 0.01)
        for step in range(steps):
            adam.rate = 0.01 * (1 - 0.95 * step / steps)
            chosen = [sequences[c] for c in rng.integers(len(sequences), size=32)]
            self.step(adam, [random_window(s, rng) for s in chosen], spelled, word_class)

    def step(self, adam: Adam, windows: list[np.ndarray], spelled: tuple[np.ndarray, np.ndarray, np.ndarray],
             word_class: np.ndarray) -> None:
        """One gradient step on windows of up to ``SPAN + 1`` word numbers.

        ``spelled`` holds the subword ids of all words, where those of each
        word start, and how many it has.
        """
        known = np.arange(SPAN + 1) < np.array([len(w) for w in windows])[:, None]
        words = np.zeros(known.shape, np.int64)
        words[known] = np.concatenate(windows)
        pool, first, sizes = spelled
        used, order, start = group_keys(words[:, :-1].ravel())
        ids = take_ragged(pool, first[used], sizes[used])
        adam.update(self._gradients(ids, sizes[used], order, start, word_class[words[:, 1:]].ravel(), known[:, 1:].ravel()))

    def rows(self) -> np.ndarray:
        """All weights in a row, as a table of ``WIDTH`` columns filled up with zeros."""
        flat = np.concatenate([w.ravel() for w in self.weights.values()])
        return np.append(flat, np.zeros(-len(flat) % WIDTH, np.float32)).reshape(-1, WIDTH)

    def set_rows(self, rows: np.ndarray) -> None:
        flat, at = rows.astype(np.float32).ravel(), 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at:at + w.size].reshape(w.shape).copy()
            at += w.size

    def _gradients(self, ids, sizes, order, start, target, known) -> dict[str, np.ndarray | tuple]:
        """Gradients over windows of ``SPAN`` places; ``order`` and ``start`` group the places by word."""
        w, d, scale = self.weights, WIDTH, np.float32(WIDTH**-0.5)
        places = len(order)
        at = np.empty(places, np.int64)
        at[order] = np.repeat(np.arange(len(start)), np.diff(np.append(start, places)))
        away = np.arange(SPAN)[:, None] - np.arange(SPAN)
        x = sum_rows(w["ids"][ids], sizes)[at]
        parts = np.concatenate([w["query"] * scale, w["self"], w["key"], w["value"]], 1)
        made = (x @ parts).reshape(-1, SPAN, 4 * d)
        q, k, v = made[..., :d], made[..., 2 * d:3 * d], made[..., 3 * d:]
        a = q @ k.transpose(0, 2, 1)
        a += np.where(away >= 0, w["near"][away], np.float32(-1e4))
        a -= a.max(2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(2, keepdims=True)
        mixed = a @ v
        h = np.tanh(made[..., d:2 * d] + mixed + w["hidden"]).reshape(-1, d)
        # A row per class: sums over classes then run along whole rows.
        g_out = w["out"].T @ h.T
        g_out += w["bias"][:, None]
        g_out -= g_out.max(0)
        np.exp(g_out, out=g_out)
        share = known / np.float32(max(1, known.sum()))
        g_out *= share / g_out.sum(0)
        g_out[target, np.arange(places)] -= share

        g = {"out": (g_out @ h).T, "bias": g_out.sum(1)}
        dh = (g_out.T @ w["out"].T) * (1 - h * h)
        g["hidden"] = dh.sum(0)
        dh = dh.reshape(-1, SPAN, d)
        ds = dh @ v.transpose(0, 2, 1)
        ds -= (dh * mixed).sum(2, keepdims=True)
        ds *= a
        g["near"] = np.bincount(away[away >= 0], ds.sum(0)[away >= 0], SPAN).astype(np.float32)
        back = np.concatenate([ds @ k, dh, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh], 2).reshape(-1, 4 * d)
        change = x.T @ back
        g["query"], g["self"], g["key"], g["value"] = (change[:, i * d:(i + 1) * d] for i in range(4))
        g["query"] = g["query"] * scale
        dx = np.add.reduceat((back @ parts.T)[order], start) / np.sqrt(sizes)[:, None].astype(np.float32)
        rows, order, start = group_keys(ids)
        g["ids"] = rows, np.add.reduceat(np.repeat(dx, sizes, 0)[order], start)
        return g


class SequenceScorer:
    """Scores each word of whole texts once, with 16 to 31 words before it in view."""

    WINDOWS = 64

    def __init__(self, model: AttentionModel) -> None:
        w = model.weights
        self.weights, scale = w, np.float32(WIDTH**-0.5)
        self.parts = np.concatenate([w["query"] * scale, w["self"], w["key"], w["value"]], 1)
        away = np.arange(CONTEXT, SPAN)[:, None] - np.arange(SPAN)
        self.near = np.where(away >= 0, w["near"][away], np.float32(-1e4)).astype(np.float32)

    def score(self, vectors: np.ndarray, classes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Log probability of each class but the first of its sequence, in a row.

        ``vectors`` and ``classes`` hold sequences of ``sizes`` words; the
        first of each is only context.
        """
        ends, d, w = np.cumsum(sizes), WIDTH, self.weights
        blocks = -(-(sizes - 1) // BLOCK)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        first = (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
        start, found = (ends - sizes)[owner], [np.empty(0, np.float32)]
        for at in range(0, len(owner), self.WINDOWS):
            part = slice(at, at + self.WINDOWS)
            place = first[part, None] + np.arange(-CONTEXT, BLOCK)
            held = np.clip(start[part, None] + place, 0, len(vectors) - 1)
            x = vectors[held]
            made = (x.reshape(-1, d) @ self.parts).reshape(*x.shape[:2], 4 * d)
            score = made[:, CONTEXT:, :d] @ made[..., 2 * d:3 * d].transpose(0, 2, 1)
            score += self.near
            if (place[:, 0] < 0).any():
                score += np.where(place >= 0, np.float32(0), np.float32(-1e4))[:, None]
            score -= score.max(2, keepdims=True)
            a = np.exp(score, out=score)
            mixed = a @ made[..., 3 * d:]
            mixed /= a.sum(2, keepdims=True)
            mixed += made[:, CONTEXT:, d:2 * d]
            mixed += w["hidden"]
            # A row per class: sums over classes then run along whole rows.
            logits = w["out"].T @ np.tanh(mixed, out=mixed).reshape(-1, d).T
            logits += w["bias"][:, None]
            asked = start[part, None] + place[:, CONTEXT:] + 1
            real = (asked < ends[owner[part], None]).ravel()
            target = classes[np.minimum(asked, len(classes) - 1)].ravel()
            chosen = logits[target, np.arange(len(target))]
            found.append((chosen - np.log(np.exp(logits, out=logits).sum(0)))[real])
        return np.concatenate(found)
