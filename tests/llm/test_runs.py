"""Back-to-back repeats against a plain search.  All texts are made up."""

import random

import pytest

from matchflow.llm.runs import find_runs, word_runs


def plain_runs(words, least):
    spans = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period and at - start + period >= least:
                spans.setdefault((start, at - start + period), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in spans.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_random_texts(least):
    rng = random.Random(least)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 60))]
            if words and rng.random() < 0.6:
                start, period = rng.randrange(len(words)), rng.randint(1, len(words))
                words[start:] = [words[start + i % period] if start + i % period < len(words) else "x"
                                 for i in range(len(words) - start)]
            texts.append(words)
        assert word_runs(texts, least) == [plain_runs(t, least) for t in texts]


def test_one_word_a_hundred_thousand_times():
    assert word_runs([["a"] * 100_000, ["a", "b"] * 50_000]) == [[(0, 100_000, 1)], [(0, 100_000, 2)]]


def test_collapsed_texts(spark):
    rows = [(1, "so  " + "la di da " * 5 + "end"), (1, "so  " + "la di da " * 5 + "end"), (2, None), (3, ""), (None, "x " * 12),
            (4, "no repeat here")]
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id bigint, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    song = (1, [(1, 15, 3)], "so la di da end")
    assert got == [song, song, (2, [], ""), (3, [], ""), (None, [(0, 12, 1)], "x"), (4, [], "no repeat here")]
    assert find_runs(docs.limit(0)).collect() == []
