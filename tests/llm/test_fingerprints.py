"""Fingerprints of texts of any length, and their join against all pairs.  All texts are made up."""

import random
import tracemalloc

import numpy as np
import pytest

from matchflow.llm import spotsigs
from matchflow.llm.spotsigs import Signer, likeness, similar_documents


@pytest.mark.parametrize("size", [9, 12, 14, 15, 16, 17, 24, 60])
def test_one_more_word_changes_little(size):
    rng, signer = random.Random(size), Signer(["the"])
    near = []
    for _ in range(200):
        words = [rng.choice(["the", *("w" + str(rng.randrange(10**6)) for _ in range(6))]) for _ in range(size + 1)]
        near.append(likeness(signer.sign(" ".join(words[:-1]).encode()), signer.sign(" ".join(words).encode())))
    assert np.mean(near) > 0.65


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similar_documents_match_all_pairs(spark, least):
    rng, texts = random.Random(7), [None, "", " \n"]
    for size in (3, 20, 40, 200):
        for _ in range(8):
            words = ["the" if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(size)]
            for _ in range(rng.choice([1, 2, 6])):
                texts.append(" ".join(words))
                for _ in range(max(1, size // 40)):
                    words[rng.randrange(size)] = f"x{rng.randrange(5000)}"
            texts.append(texts[-1])
    signer = Signer(["the"])
    sets = [signer.sign((t or "").encode()) for t in texts]
    near = np.array([[likeness(a, b) >= least - 1e-12 for b in sets] for a in sets])
    group = np.arange(len(sets))
    while (new := np.where(near, group, len(sets)).min(1)).tolist() != group.tolist():
        group = new
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, chains int")
    got = {r.doc_id: (r.n_links, r.class_id) for r in similar_documents(docs, ["the"], least=least).collect()}
    assert got == {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(texts))}
    assert similar_documents(docs.limit(0), []).collect() == []


def plain_chains(hashes):
    anchors = [h & 1 for h in hashes]
    if 4 * sum(anchors) > 3 * len(anchors):
        anchors = [0] * len(anchors)
    content = [h for h, a in zip(hashes, anchors, strict=True) if not a]
    chains, whole = [], []
    for i, chain in enumerate(hashes):
        after = i + 1 - sum(anchors[:i + 1])
        for word in (content + [0, 0])[after:after + 2]:
            chain = ((chain ^ chain >> 29) * int(spotsigs.MIX) + word) % 2**64
        chains.append(chain)
        whole.append(after + 2 <= len(content))
    stretch = max(1, min(spotsigs.STRETCH, len(hashes) // 2))
    starts = {i for i, a in enumerate(anchors) if a}
    for i in range(len(hashes) - stretch + 1):
        if not any(anchors[i:i + stretch]):
            starts.add(min(range(i, i + stretch), key=chains.__getitem__))
    return sorted({chains[i] >> 32 for i in starts if whole[i]} or {c >> 32 for c in chains[:1]})


@pytest.mark.parametrize("distinct", [1, 3, 1000])
def test_chains_match_a_plain_loop(distinct):
    rng, signer = random.Random(distinct), Signer()
    for size in [*range(20), 60, 200]:
        for share in (0, 0.3, 1):
            words = [rng.randrange(2**63) * 2 + (rng.random() < share) for _ in range(distinct)]
            hashes = [rng.choice(words) for _ in range(size)]
            found = signer.chains(np.array(hashes, np.uint64))
            assert found.dtype == np.uint32 and found.tolist() == plain_chains(hashes)


def test_long_texts_need_little_memory_beyond_their_words():
    rng, signer = np.random.default_rng(1), Signer()
    hashes = rng.integers(0, 2**63, 500_000, np.uint64) * np.uint64(2)
    tracemalloc.start()
    signer.chains(hashes)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * hashes.nbytes
