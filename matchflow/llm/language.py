"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; the
strongest response of each filter in a window feeds a softmax over the
languages.  A text gets the language with the highest mean probability over
all its windows.  Training and scoring use numpy only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.batches import map_texts
from matchflow.llm.training import Adam, softmax

WIDTHS = (2, 3, 4)
FILTERS = 8
TAIL = max(WIDTHS) - 1
WINDOW = 256
PER_LANGUAGE = 500
UNKNOWN = "und"


class LanguageModel:
    """``filters[k]`` holds each filter's response to each byte at offset ``k``."""

    def __init__(self, languages: list[str], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        # A filter of width w doesn't look at offsets from w on.
        self.reach = (np.arange(max(WIDTHS))[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)[:, None]
        count = FILTERS * len(WIDTHS)
        self.weights = {
            "filters": rng.normal(0, 0.3, (max(WIDTHS), 256, count)).astype(np.float32) * self.reach,
            "out": rng.normal(0, 0.1, (count, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32)}

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of every filter at every byte; ``windows`` has ``TAIL`` more columns to look ahead."""
        size = windows.shape[1] - TAIL
        return sum(self.weights["filters"][k][windows[:, k:k + size]] for k in range(TAIL + 1))

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return softmax(np.maximum(pooled, 0) @ self.weights["out"] + self.weights["bias"])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        response = self.responses(windows)
        place, pooled = response.argmax(1), np.maximum(response.max(1), 0)
        d = self.probabilities(pooled)
        d[np.arange(len(labels)), labels] -= 1
        d /= len(labels)
        g = {"out": pooled.T @ d, "bias": d.sum(0), "filters": np.zeros_like(self.weights["filters"])}
        d_pooled = (d @ self.weights["out"].T) * (pooled > 0)
        rows, column = np.arange(len(windows))[:, None], np.arange(pooled.shape[1])
        for k in range(TAIL + 1):
            np.add.at(g["filters"][k], (windows[rows, place + k], column), d_pooled)
        g["filters"] *= self.reach
        return g


class Predictor:
    """Applies a trained network to whole texts, with the responses to byte pairs looked up at once."""

    BLOCK = 64

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        filters = model.weights["filters"]
        self.pairs = [(filters[k][:, None] + filters[k + 1][None]).reshape(1 << 16, -1) for k in (0, 2)]

    def means(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all windows of each text."""
        sizes = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
        flat = np.zeros(sizes.sum() * WINDOW + TAIL, np.uint8)
        starts = (np.cumsum(sizes) - sizes) * WINDOW
        for start, text in zip(starts, texts, strict=True):
            flat[start:start + len(text)] = np.frombuffer(text.lower(), np.uint8)
        step = self.BLOCK * WINDOW
        pooled = np.empty((sizes.sum(), self.pairs[0].shape[1]), np.float32)
        first, second = (np.empty((step, pooled.shape[1]), np.float32) for _ in range(2))
        for at in range(0, len(flat) - TAIL, step):
            part = flat[at:at + step + TAIL].astype(np.int64)
            pair = part[:-1] << 8 | part[1:]
            n = len(part) - TAIL
            np.take(self.pairs[0], pair[:n], 0, out=first[:n], mode="clip")
            np.take(self.pairs[1], pair[2:n + 2], 0, out=second[:n], mode="clip")
            np.add(first[:n], second[:n], out=first[:n])
            pooled[at // WINDOW:(at + n) // WINDOW] = first[:n].reshape(-1, WINDOW, pooled.shape[1]).max(1)
        found = self.model.probabilities(pooled)
        return np.add.reduceat(found, np.cumsum(sizes) - sizes) / sizes[:, None]


def train(texts: list[bytes], labels: list[str], steps: int = 1500, seed: int = 3) -> LanguageModel:
    """Fit the network to random pieces of labelled texts, some of them short."""
    model = LanguageModel(sorted({*labels}), seed)
    rng = np.random.default_rng(seed)
    by_label = [[t for t, x in zip(texts, labels, strict=True) if x == name and t] for name in model.languages]
    if not any(by_label):
        return model
    usable = [i for i, own in enumerate(by_label) if own]
    adam = Adam(model.weights, 0.01)
    for step in range(steps):
        adam.rate = 0.01 if step < steps * 2 // 3 else 0.002
        chosen = rng.choice(usable, 64)
        windows = np.zeros((64, WINDOW + TAIL), np.uint8)
        for i, label in enumerate(chosen):
            text = by_label[label][rng.integers(len(by_label[label]))]
            start = rng.integers(max(1, len(text) - WINDOW // 2))
            size = WINDOW if rng.random() < 0.6 else rng.integers(12, WINDOW)
            piece = np.frombuffer(text[start:start + size].lower(), np.uint8)
            windows[i, :len(piece)] = piece
        adam.update(model.gradients(windows, chosen))
    return model


def _first_copies(batches):
    """One row of each language and mark in a task, so that copies are not shuffled."""
    seen = set()
    for batch in batches:
        keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
        fresh = [i for i, key in enumerate(keys) if key not in seen and not seen.add(key)]
        yield batch.take(pa.array(fresh, pa.int64()))


def fit_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` texts of each language, picked by a hash of the text.

    Copies of a text count once.  Rows without a language or text don't count.
    """
    known = docs.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("_text"))
    share = known.select("lang", "mark").distinct().groupBy("lang").count().collect()
    if not share:
        return train([], [])
    # A random cut keeps about twice the wanted number before the exact choice.
    cuts = F.create_map(*[x for r in share for x in (
        F.lit(r["lang"]), F.lit(min(1.0, (2 * per_language + 50) / r["count"])))])
    close = known.filter(F.pmod("mark", F.lit(1_000_003)) < cuts[F.col("lang")] * 1_000_003)
    order = Window.partitionBy("lang").orderBy("mark", "_text")
    single = close.mapInArrow(_first_copies, close.schema).dropDuplicates(["lang", "mark"])
    rows = single.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).collect()
    rows.sort(key=lambda r: (r.lang, r.mark, r._text))
    return train([r._text.encode() for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its mean probability over all windows.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  Columns that already have these names
    are replaced; repeated rows stay.  Equal probabilities go to the language
    that comes first.
    """
    def start():
        if not model.languages:
            return lambda texts: ([UNKNOWN] * len(texts), [0.0] * len(texts))
        predictor = Predictor(model)

        def predict(texts):
            known = [bool(t) and any(map(str.isalpha, t.decode())) for t in texts]
            means = predictor.means([t or b"" for t in texts])
            return ([model.languages[i] if k else UNKNOWN for k, i in zip(known, means.argmax(1), strict=True)],
                    means.max(1) * known)
        return predict

    return map_texts(docs, text_col, {lang_col: "string", score_col: "double"}, start)
