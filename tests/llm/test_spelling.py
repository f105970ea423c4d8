"""Spelling variants against a comparison of all words.  All words are made up."""

import random

from matchflow.llm.spelling import count_words, group_variants, near_words


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(counts, times):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def made_up_counts(seed):
    rng, counts = random.Random(seed), {}
    for _ in range(25):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randint(3, 9)))
        count = rng.choice([1, 40, 3_000, 200_000])
        for _ in range(12):
            counts[word] = count
            at, letter = rng.randrange(len(word)), rng.choice("abcdéz")
            word = rng.choice([word[:at] + word[at + 1:] or "a", word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])
            count = max(1, count // rng.choice([1, 3, 15]))
    return counts


def test_groups_match_a_comparison_of_all_words(spark):
    for seed, times in ((1, 10), (2, 2)):
        counts = made_up_counts(seed)
        words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
        assert {tuple(r) for r in group_variants(words, times).collect()} == plain_groups(counts, times)


def test_every_near_pair_is_met_once_in_each_direction(spark):
    counts = {"".join(w): 5 for w in ["abcdefg", "abcdefh", "abdcefg", "abcdef", "xabcdefg", "abcdefgh", "aaaaaaa", "aaaaaaaa"]}
    rows = [(r.word, r.other) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()]
    assert sorted(rows) == sorted((a, b) for a in counts for b in counts if one_apart(a, b))


def test_words_are_counted_over_whole_texts(spark):
    docs = spark.createDataFrame([("Zebrafisch zebraFISCH, zebrafis2ch",), (None,), ("",), ("ÉCLAIRAGE éclairage ÉclairagE",), ("short short",)],
                                 "text string")
    assert {tuple(r) for r in count_words(docs, min_count=1).collect()} == {
        ("zebrafisch", 2), ("zebrafis", 1), ("Éclairage", 2), ("éclairage", 1)}
    assert count_words(docs.limit(0)).collect() == []


def test_missing_and_repeated_words(spark):
    rows = [("variant", 3), ("variant", 4), (None, 9), ("variants", 70)]
    got = {tuple(r) for r in group_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert got == {("variant", "variants", "variants", 7, 1, 70), ("variants", None, "variants", 70, 1, None)}
    assert group_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []
