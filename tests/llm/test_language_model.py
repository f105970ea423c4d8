"""The text score as a probability, and the network against a plain loop.  All texts are made up."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from matchflow.llm.attention import BLOCK, CONTEXT, WIDTH, AttentionModel, SequenceScorer
from matchflow.llm.language_model import DISCOUNT, TOPICS, LanguageModel, _trained, fit_language_model
from matchflow.llm.subwords import SubwordEncoder


def test_word_probabilities_sum_to_one_in_each_class(spark):
    rng = random.Random(4)
    tongues = [["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(400)] for letters in ("lmnoa", "rstue", "жзикл")]
    rows = [(i, " ".join(rng.choices(tongues[i % 3], k=rng.randint(1, 80)))) for i in range(240)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model, counts = fit_language_model(spark.createDataFrame(rows, "doc_id bigint, text string"), path)
    words = {bytes(r.word): r.n for r in counts.collect()}
    ids, sizes = SubwordEncoder(path).chunk_ids([w.decode() for w in words])
    kinds = model.classes(list(words), ids, sizes)
    seen = np.bincount(kinds, np.array(list(words.values())) - DISCOUNT, len(model.totals))
    unseen = np.where(np.arange(len(seen)) >= model.end_class - model.topics.shape[0], model.novel, 0)
    shares = (seen + unseen)[:model.end_class] / model.totals[:model.end_class]
    assert (shares <= 1 + 1e-9).all() and (shares[seen[:model.end_class] > 0] > 0.2).all()
    # A new word is spelled by shares of first and of later ids, each of which sums to 1.
    assert np.exp(model.spelling.astype(float)).sum(1) == pytest.approx([1, 1], abs=1e-3)


def test_windows_score_like_plain_attention():
    rng = np.random.default_rng(1)
    model = AttentionModel(50, 7)
    model.weights = {k: w + rng.normal(0, 0.3, w.shape).astype(np.float32) for k, w in model.weights.items()}
    w, sizes = {k: v.astype(float) for k, v in model.weights.items()}, np.array([2, 70, 17, 18])
    vectors, classes = rng.normal(size=(sizes.sum(), WIDTH)).astype(np.float32), rng.integers(7, size=sizes.sum())
    wanted, start = [], 0
    for size in sizes:
        for at in range(size - 1):
            seen = np.arange(max(0, at // BLOCK * BLOCK - CONTEXT), at + 1)
            x = vectors[start + seen].astype(float)
            score = x @ w["key"] @ (x[-1] @ w["query"]) / WIDTH**0.5 + w["near"][at - seen]
            a = np.exp(score - score.max())
            h = np.tanh(x[-1] @ w["self"] + a @ (x @ w["value"]) / a.sum() + w["hidden"])
            logits = h @ w["out"] + w["bias"]
            wanted.append(logits[classes[start + at + 1]] - np.log(np.exp(logits).sum()))
        start += size
    assert SequenceScorer(model).score(vectors, classes, sizes) == pytest.approx(wanted, abs=1e-3)


def test_every_word_trains_the_network(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = SubwordEncoder(path).vocabulary + 1
    model = LanguageModel(path, 0, 0, 0, {}, np.zeros((TOPICS, ids), np.float32))
    model.network, read = AttentionModel(ids, model.end_class + 1), []
    monkeypatch.setattr(AttentionModel, "step", lambda self, adam, windows, spelled, kinds: read.extend(len(w) - 1 for w in windows))
    sizes = [1, 31, 32, 33, 700, 0]
    texts = pa.array([" ".join(f"w{i}" for i in range(n)).encode() for n in sizes], pa.binary())
    assert len(list(_trained(model)([pa.RecordBatch.from_arrays([texts], ["text"])]))) == 1
    # Each word and the end of each text with words is predicted once.
    assert sum(read) == sum(n + 1 for n in sizes if n)


def test_tasks_encode_only_words_that_are_not_frequent(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = SubwordEncoder(path)
    ids, frequent = encoder.vocabulary + 1, {b"known": 9, b"words": 5}
    model = LanguageModel(path, 14, 2, 1, {}, np.zeros((TOPICS, ids), np.float32), frequent=frequent,
                          pieces=encoder.chunk_ids(["known", "words"]))
    model.network = AttentionModel(ids, model.end_class + 1)
    encode, asked = SubwordEncoder.chunk_ids, []
    monkeypatch.setattr(SubwordEncoder, "chunk_ids", lambda self, chunks: asked.extend(chunks) or encode(self, chunks))
    texts = pa.array([b"known words known rare", b"words words"], pa.binary())
    assert len(list(_trained(model)([pa.RecordBatch.from_arrays([texts], ["text"])]))) == 1
    assert asked == ["rare"]


def test_a_step_changes_weights_by_the_slope_of_the_loss():
    rng = np.random.default_rng(3)
    model, sizes = AttentionModel(40, 5), np.array([1, 2, 3, 1, 2])
    pool, kinds = rng.integers(40, size=sizes.sum()), np.array([0, 1, 2, 3, 4])
    spelled, window = (pool, np.cumsum(sizes) - sizes, sizes), rng.integers(5, size=BLOCK + 1)

    class Kept:
        def update(self, gradients):
            self.found = gradients

    def loss():
        rows = model.weights["ids"]
        vectors = np.array([rows[pool[a:a + n]].sum(0) / n**0.5 for a, n in zip(spelled[1], sizes, strict=True)], np.float32)
        return -SequenceScorer(model).score(vectors[window], kinds[window], np.array([len(window)])).astype(float).mean()

    model.step(kept := Kept(), [window], spelled, kinds)
    rows, slopes = kept.found["ids"]
    for name, at, slope in [("ids", (rows[0], 2), slopes[0, 2]), ("query", (1, 3), kept.found["query"][1, 3]),
                            ("value", (4, 2), kept.found["value"][4, 2]), ("out", (3, 1), kept.found["out"][3, 1])]:
        ends = []
        for move in (0.02, -0.04):
            model.weights[name][at] += np.float32(move)
            ends.append(loss())
        model.weights[name][at] += np.float32(0.02)
        assert (ends[0] - ends[1]) / 0.04 == pytest.approx(slope, abs=2e-3)
