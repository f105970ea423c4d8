"""Spelling variants: words one letter apart, and the common word each belongs to.

Two words one letter apart have nearly the same letters: written as a binary
vector with a place for each letter's first, second ... occurrence, they differ
in two places at most.  The places are dealt to ``PARTS`` parts, so two words
agree on all but two of them.  Every choice of the other parts is a signature
(partition and enumerate), and words that share one are joined and checked.

Invented, inflected or compound words often have the same letters in another
order, and such a signature could hold much of a vocabulary.  So a signature
is split by the half of the word that one changed letter leaves as it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.session import stage_table

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
PARTS = 3
HELD_WORDS = 400_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters over all texts, A-Z in lower case.

    Only words of at least ``min_letters`` letters that occur ``min_count``
    times are returned.  Null texts have none; repeated rows count again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                              names=["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(LETTERS.findall((text.as_py() or b"").lower().decode()))
                if len(counts) > HELD_WORDS:
                    counts = Counter({w: n for w, n in counts.items() if len(w) >= min_letters})
                    yield made()
                    counts = Counter()
        counts = Counter({w: n for w, n in counts.items() if len(w) >= min_letters})
        yield made()

    found = docs.select(text_col).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def signatures(word: str, parts: int = PARTS) -> list[str]:
    """The letters of ``word`` in every choice of all but two ``parts``."""
    dealt = [""] * parts
    seen: dict[str, int] = {}
    for letter in sorted(word):
        seen[letter] = nth = seen.get(letter, -1) + 1
        dealt[(ord(letter) + nth) % parts] += f"{letter}{nth}"
    return [f"{chosen}{''.join(dealt[i] for i in chosen)}" for chosen in combinations(range(parts), parts - 2)]


def _halves(word: str) -> list[tuple[bool, str]]:
    """What ``word`` shares with a word one letter away, on either side of the change.

    The flag is set where the other word is the shorter one.
    """
    size, same, shorter = len(word), len(word) // 2, (len(word) - 1) // 2
    return [(False, f"{size}<{word[:same]}"), (False, f"{size}>{word[same:]}"),
            (True, f"{size - 1}<{word[:shorter]}"), (True, f"{size - 1}>{word[shorter + 1:]}")]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``other``, ``other_n`` for all words one inserted, deleted or replaced letter apart.

    ``words`` has distinct, non-null values of ``word`` and their ``n``.
    Every pair comes in both directions.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 20_000):
                batch = whole.slice(at, 20_000)
                keys, longer, source = [], [], []
                for i, word in enumerate(batch.column("word").to_pylist()):
                    halves = _halves(word)
                    for letters in signatures(word):
                        for is_longer, half in halves:
                            keys.append(xxhash.xxh64_intdigest(f"{letters} {half}") - (1 << 63))
                            longer.append(is_longer)
                            source.append(i)
                taken = batch.take(pa.array(source, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(longer, pa.bool_()), taken.column("word"), taken.column("n")],
                    names=["key", "longer", "word", "n"])

    signed = words.select("word", "n").mapInArrow(run, "key bigint, longer boolean, word string, n bigint")
    a, b = signed.alias("a"), signed.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & ~F.col("a.longer")
                 & (F.col("b.longer") | (F.col("a.word") < F.col("b.word")))
                 & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    sides = F.array(F.struct("word", "n", "other", "other_n"),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                             F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(sides).alias("side")).select("side.*")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word's form and root: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``n_near`` counts the words one letter apart.  The most frequent of them
    (the first in code-point order among equals) is the ``form`` if it occurs
    at least ``times`` as often, otherwise ``form`` and ``form_n`` are null.
    ``root`` is reached by following forms.  ``words`` holds ``word`` and its
    count ``n``; rows without a word are left out, repeated words add up.
    """
    words = stage_table(words.filter("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "spelling-words")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    chosen = stage_table(words.join(near, "word", "left").withColumn(
        "is_variant", -F.col("best.less") >= times * F.col("n")).select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.expr("if(is_variant, best.other, null)").alias("form"),
        F.expr("if(is_variant, -best.less, null)").alias("form_n")), "spelling-forms")

    # Counts grow by `times` along a chain of forms, which bounds its length;
    # each step doubles how far a root has been followed.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = chosen.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(2.0, math.log(most, times) + 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return chosen.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
