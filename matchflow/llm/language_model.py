"""Log probabilities of texts from an attention network and corpus counts.

The network reads subword ids and predicts the class of the next word; the
counts of all training texts say how likely a word is within its class.  A
word never counted is spelled from subword ids.  Classes come from the texts
themselves: the most frequent words stand alone, the others belong to the
topic (mostly a language) in which their subwords are most at home.

A sample gives the network and the topics a common start.  All texts then
shape both: words are counted by the topic of their text, and tasks train the
network on every word of their texts; their weights are averaged.

Words never counted share what counting discounts from their class, by their
spelling.  So the probabilities of all words add up to 1 at most.

Counts of frequent words, a bounded table, go to every task.  The rare rest,
a small part of all words, is looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.attention import WIDTH, AttentionModel, SequenceScorer, all_windows, sum_rows
from matchflow.llm.batches import map_texts
from matchflow.llm.subwords import SubwordEncoder, loaded_encoder
from matchflow.llm.training import Adam
from matchflow.llm.words import Codes, WordTable
from matchflow.session import stage_table

SINGLES = 64
TOPICS = 8
FREQUENT = 150_000
SAMPLE_DOCS = 1500
WINDOWS_PER_STEP = 256
DISCOUNT = 0.75
INFO = np.dtype([("count", "f8"), ("class", "i4"), ("spell", "f4"), ("x", "f4", (WIDTH,))])


def split_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, text_col: str = "text",
                split: Callable[[bytes | None], Iterable[bytes]] = split_words) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts, counted in each task before the shuffle."""
    def run(batches):
        def rows(counts):
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(split(text.as_py()))
                if len(counts) > 300_000:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    texts = docs.select(F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def find_centres(bags: list[np.ndarray], ids: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent ids, and the centres of groups of texts that are alike in them."""
    total = sum((np.bincount(b, minlength=ids) for b in bags), np.zeros(ids, np.int64))
    top = np.argsort(-total, kind="stable")[:300]
    points = np.array([np.sqrt(np.bincount(b, minlength=ids)[top]) for b in bags]).reshape(len(bags), len(top))
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    centres = points[:1]
    while 0 < len(centres) < min(TOPICS, len(bags)):  # each next centre is the text least like the others
        centres = np.vstack([centres, points[(points @ centres.T).max(1).argmin()]])
    group = np.zeros(len(bags), int)
    for _ in range(20 if len(bags) else 0):
        group = (points @ centres.T).argmax(1)
        centres = np.array([points[group == k].sum(0) if (group == k).any() else c for k, c in enumerate(centres)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    return top, centres


def count_by_topic(docs: DataFrame, text_col: str, top: list[bytes], centres: np.ndarray) -> DataFrame:
    """``word`` (binary), ``topic`` and ``n``: occurrences in the texts nearest to each centre over ``top`` words."""
    def run(batches):
        def rows():
            sizes = [len(c) for c in counts]
            return pa.RecordBatch.from_arrays(
                [pa.array(chain.from_iterable(counts), pa.binary()), pa.array(np.repeat(np.arange(len(counts)), sizes), pa.int32()),
                 pa.array(chain.from_iterable(c.values() for c in counts), pa.int64())], names=["word", "topic", "n"])

        counts: list[Counter] = [Counter() for _ in range(TOPICS)]
        for batch in batches:
            for text in batch.column(0):
                words = split_words(text.as_py())
                found = Counter(words)
                bag = np.sqrt(np.fromiter(map(found.__getitem__, top), float, len(top)))
                # Counting the words again is faster than adding up the counts.
                counts[int((centres @ bag).argmax()) if len(centres) else 0].update(words)
                if sum(map(len, counts)) > 300_000:
                    yield rows()
                    counts = [Counter() for _ in range(TOPICS)]
        yield rows()

    texts = docs.select(F.col(text_col).cast("binary"))
    return texts.mapInArrow(run, "word binary, topic int, n bigint").groupBy("word", "topic").agg(F.sum("n").alias("n"))


def _id_counts(tokenizer: str):
    """Per task: how often each subword id (key) occurs in each topic (kind)."""
    def run(batches):
        encoder = loaded_encoder(tokenizer)
        ids = encoder.vocabulary + 1
        totals = np.zeros(TOPICS * ids, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 8192):
                part = batch.slice(at, 8192)
                found, sizes = encoder.chunk_ids([w.decode() for w in part.column(0).to_pylist()])
                owner = np.repeat(part.column(1).to_numpy() * ids, sizes)
                np.add.at(totals, owner + found, np.repeat(part.column(2).to_numpy(), sizes))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used // ids), pa.array(used % ids), pa.array(totals[used])],
                                         names=["kind", "key", "n"])
    return run


def find_topics(counted: DataFrame, tokenizer: str, ids: int) -> np.ndarray:
    """Log share of each subword id in each topic, from the words counted by topic."""
    counts = np.zeros((TOPICS, ids))
    found = counted.mapInArrow(_id_counts(tokenizer), "kind bigint, key bigint, n bigint").groupBy(
        "kind", "key").agg(F.sum("n").alias("n")).toArrow()
    counts[found["kind"].to_numpy(), found["key"].to_numpy()] = found["n"].to_numpy()
    total = counts.sum(0)
    smooth = counts + 20 * (total + 0.01) / (total + 0.01).sum()
    return np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32)


@dataclass
class LanguageModel:
    """What a task needs to score texts; sizes are bounded by the vocabulary and ``FREQUENT``."""

    tokenizer: str
    train_tokens: int
    distinct: int
    documents: int
    singles: dict[bytes, int]
    topics: np.ndarray
    network: AttentionModel | None = None
    totals: np.ndarray | None = None
    novel: np.ndarray | None = None
    spelling: np.ndarray | None = None
    frequent: dict[bytes, int] | None = None
    pieces: tuple[np.ndarray, np.ndarray] | None = None  # subword ids of the frequent words, and how many each has

    @property
    def end_class(self) -> int:
        return SINGLES + TOPICS

    def classes(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The class of each word, from its subword ids unless it stands alone."""
        home = np.add.reduceat(self.topics[:, ids], np.cumsum(sizes) - sizes, axis=1).argmax(0)
        return np.array([self.singles.get(w, SINGLES + k) for w, k in zip(words, home.tolist(), strict=True)], np.int32)

    def info(self, counts: Iterable[int], classes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``INFO`` rows of words with these subword ids."""
        info, first = np.zeros(len(sizes), INFO), np.cumsum(sizes) - sizes
        if len(sizes):
            info["count"], info["class"] = counts, classes
            info["spell"] = (np.add.reduceat(self.spelling[1][ids], first) - self.spelling[1][ids[first]]
                             + self.spelling[0][ids[first]] + self.spelling[1][-1])
            info["x"] = sum_rows(self.network.weights["ids"][ids], sizes)
        return info

    def word_table(self, encoder: SubwordEncoder) -> WordTable:
        """``INFO`` rows by word, those of frequent words from the start."""
        def rows(words: list[bytes]) -> np.ndarray:
            ids, sizes = encoder.chunk_ids([w.decode() for w in words])
            return self.info([self.frequent.get(w, 0) for w in words], self.classes(words, ids, sizes), ids, sizes)

        table = WordTable(rows, FREQUENT)
        if self.frequent:
            words = list(self.frequent)
            table.start_with(words, self.info(list(self.frequent.values()), self.classes(words, *self.pieces), *self.pieces))
        return table


class SpelledWords:
    """Numbers words and keeps the subword ids and class of each; 0 is the end of a text."""

    def __init__(self, model: LanguageModel, encoder: SubwordEncoder, limit: int = FREQUENT) -> None:
        self.model, self.encoder, self.limit = model, encoder, limit
        self.codes = Codes()
        self.codes[None] = 0
        self.ids, self.sizes, self.kinds = np.array([encoder.vocabulary]), np.ones(1, np.int64), np.array([model.end_class])
        if model.frequent:
            self.codes.update(zip(model.frequent, range(1, len(model.frequent) + 1), strict=True))
            self._add(list(model.frequent), *model.pieces)

    def _add(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids, self.sizes = np.append(self.ids, ids), np.append(self.sizes, sizes)
        self.kinds = np.append(self.kinds, self.model.classes(words, ids, sizes))

    def number(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers between two ends."""
        return np.fromiter(map(self.codes.__getitem__, chain((None,), words, (None,))), np.int64, len(words) + 2)

    def spelled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Subword ids of all words numbered so far, where each word's start, and how many it has."""
        if self.codes.new:
            self._add(self.codes.new, *self.encoder.chunk_ids([w.decode() for w in self.codes.new]))
            self.codes.new = []
        return self.ids, np.cumsum(self.sizes) - self.sizes, self.sizes

    def trim(self) -> None:
        """Forget the latest words beyond ``limit``."""
        self.codes.trim(self.limit)
        self.sizes, self.kinds = self.sizes[:self.limit], self.kinds[:self.limit]
        self.ids = self.ids[:self.sizes.sum()]


def _trained(model: LanguageModel):
    """Per task: how its texts change the network's weights, times the number of windows read."""
    def run(batches):
        words, network = SpelledWords(model, loaded_encoder(model.tokenizer)), model.network
        before, rng, adam = network.rows(), np.random.default_rng(11), Adam(network.weights, 0.002)
        windows, read = [], 0

        def learn():
            spelled, order = words.spelled(), rng.permutation(len(windows))
            for at in range(0, len(order), WINDOWS_PER_STEP):
                network.step(adam, [windows[i] for i in order[at:at + WINDOWS_PER_STEP]], spelled, words.kinds)
            windows.clear()
            words.trim()

        for batch in batches:
            for text in batch.column(0):
                found = split_words(text.as_py())
                made = all_windows(words.number(found)) if found else []
                windows += made
                read += len(made)
                if len(windows) >= 4096:
                    learn()
        if windows:
            learn()
        change = network.rows() - before
        used = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(np.full(len(used), read)), *(pa.array(c) for c in change[used].T.astype(float) * read)],
            names=["key", "n", *(f"x{i}" for i in range(WIDTH))])
    return run


def train_on_all(model: LanguageModel, texts: DataFrame) -> None:
    """Move each weight by its mean change over the tasks whose texts change it."""
    names = [f"x{i}" for i in range(WIDTH)]
    found = texts.mapInArrow(_trained(model), "key bigint, n bigint, " + ", ".join(f"{x} double" for x in names)).groupBy(
        "key").agg(*((F.sum(x) / F.sum("n")).alias(x) for x in names)).toArrow()
    rows = model.network.rows()
    rows[found["key"].to_numpy()] += np.stack([found[x].to_numpy() for x in names], 1).astype(np.float32)
    model.network.set_rows(rows)


def _shapes(model: LanguageModel):
    """Per task: words and occurrences of each class (kind 0, 1), first and later ids of distinct words (2, 3)."""
    def run(batches):
        encoder = loaded_encoder(model.tokenizer)
        size = encoder.vocabulary + 1
        totals = np.zeros((4, max(size, SINGLES + TOPICS + 1)), np.int64)
        for batch in batches:
            words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for at in range(0, len(words), 8192):
                part = words[at:at + 8192]
                ids, sizes = encoder.chunk_ids([w.decode() for w in part])
                kind = model.classes(part, ids, sizes)
                first = np.cumsum(sizes) - sizes
                later = np.ones(len(ids), bool)
                later[first] = False
                np.add.at(totals[0], kind, 1)
                np.add.at(totals[1], kind, counts[at:at + 8192])
                totals[2] += np.bincount(ids[first], minlength=totals.shape[1])
                totals[3] += np.bincount(ids[later], minlength=totals.shape[1])
        kind, key = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(key), pa.array(totals[kind, key])],
                                         names=["kind", "key", "n"])
    return run


def fit_language_model(docs: DataFrame, tokenizer: str, text_col: str = "text",
                       sample_docs: int = SAMPLE_DOCS, frequent: int = FREQUENT) -> tuple[LanguageModel, DataFrame]:
    """The model and the table of all word counts of ``docs``.

    Every word of every text is counted, and trains the network and the
    topics.  Both start from ``sample_docs`` texts picked by a hash.
    """
    documents = docs.count()
    share = min(1.0, (2 * sample_docs + 50) / max(1, documents))
    mark = F.xxhash64(text_col)
    texts = docs.select(F.col(text_col).alias("_text"), mark.alias("_mark")).filter(
        F.pmod("_mark", F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["_mark"]).orderBy(
        "_mark").limit(sample_docs).collect()
    split = [split_words((r._text or "").encode()) for r in texts]
    number = {w: i + 1 for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    sequences = [np.array([0, *(number[w] for w in words), 0]) for words in split]
    common, centres = find_centres([s[1:-1] for s in sequences if len(s) > 2], len(number) + 1)
    named = [None, *number]
    centres, common = centres[:, common > 0], common[common > 0]

    counted = stage_table(count_by_topic(docs, text_col, [named[i] for i in common], centres), "word-topics")
    counts = stage_table(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # Counts by quarter powers of two show from where on words are frequent enough for the bounded table.
    steps = counts.groupBy(F.floor(4 * F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    held, least = 0, None
    for row in steps:
        if held + row["count"] > frequent:
            break
        held, least = held + row["count"], row.step
    known = counts.filter(F.floor(4 * F.log2("n")) >= least).collect() if least is not None else []
    table = {bytes(r.word): r.n for r in known}
    top = sorted(table, key=lambda w: (-table[w], w))[:SINGLES]

    encoder = SubwordEncoder(tokenizer)
    end = encoder.vocabulary
    topics = find_topics(counted, tokenizer, end + 1)
    model = LanguageModel(tokenizer, total + documents, distinct + (documents > 0), documents,
                          {w: i for i, w in enumerate(top)}, topics, frequent=table,
                          pieces=encoder.chunk_ids([w.decode() for w in table]))
    model.network = AttentionModel(end + 1, model.end_class + 1)
    if number:
        words = SpelledWords(model, encoder)
        sequences = [words.number(s) for s in split]
        model.network.train(sequences, words.spelled(), words.kinds)
        train_on_all(model, docs.select(F.col(text_col).cast("binary")))

    shapes = np.zeros((4, end + 1 + SINGLES + TOPICS))
    for r in counts.mapInArrow(_shapes(model), "kind bigint, key bigint, n bigint").groupBy("kind", "key").agg(
            F.sum("n").alias("n")).collect():
        shapes[r.kind, r.key] = r.n
    model.totals = np.maximum(shapes[1, :model.end_class + 1], 1)
    model.totals[model.end_class] = max(1, documents)
    model.novel = DISCOUNT * np.maximum(shapes[0, :model.end_class + 1], 1)
    # The end of a word is one more later symbol, in the last column.
    first, later = shapes[2, :end + 1] + 0.01, shapes[3, :end + 1] + 0.01
    later[end] += distinct
    model.spelling = np.log(np.array([first / first.sum(), later / later.sum()])).astype(np.float32)
    return model, counts


def _score(model: LanguageModel):
    """Sums over frequent words; the others with what their score needs besides their count."""
    def start():
        encoder, scorer = loaded_encoder(model.tokenizer), SequenceScorer(model.network)
        words = model.word_table(encoder)
        end = model.network.weights["ids"][encoder.vocabulary]
        log_totals = np.log(model.totals)
        base_total = np.log10(model.train_tokens + 0.1 * (model.distinct + 1))
        novel = np.log(model.novel)

        def rows(texts):
            words.start_batch()
            split = [split_words(t) for t in texts]
            counts = np.array([len(s) for s in split])
            codes = words.lookup(chain.from_iterable(split))
            # Each text stands between two ends.
            sizes, place = counts + 2, np.arange(len(codes)) + np.repeat(2 * np.arange(len(split)) + 1, counts)
            vectors = np.tile(end, (sizes.sum(), 1))
            classes = np.full(len(vectors), model.end_class)
            if len(codes):
                info = words.rows[codes]
                vectors[place], classes[place] = info["x"], info["class"]
            logs = scorer.score(vectors, classes, sizes).astype(float)
            ends = np.cumsum(counts + 1) - 1
            final, inner = logs[ends], np.delete(logs, ends)
            out = [counts + 1, [], [], [], [], [], []]
            at = 0
            for i, n in enumerate(counts.tolist()):
                part = slice(at, at + n)
                at += n
                own = info[part] if n else np.zeros(0, INFO)
                seen = own["count"] > 0
                within = inner[part] - log_totals[own["class"]]
                out[1].append(int(seen.sum()) + (model.documents > 0))
                out[2].append(float(np.log10(own["count"][seen] + 0.1).sum() + np.log10(model.documents + 0.1)
                                    - (n + 1) * base_total))
                out[3].append(float(final[i] + (within[seen] + np.log(own["count"][seen] - DISCOUNT)).sum()))
                rare = np.flatnonzero(~seen)
                out[4].append([split[i][r] for r in rare])
                out[5].append(within[rare])
                out[6].append(within[rare] + novel[own["class"][rare]] + own["spell"][rare])
            return out
        return rows
    return start


def score_texts(docs: DataFrame, model: LanguageModel, counts: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with each text's probabilities as base-10 logarithms.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those counted in
    training), ``base_score`` (by word frequency alone, add-0.1) and ``score``
    (by the model).  Null texts are empty.  Columns that already have these
    names are replaced.
    """
    added = {"n_tokens": "bigint", "n_known": "bigint", "base_score": "double", "score": "double",
             "_words": "array<binary>", "_within": "array<double>", "_novel": "array<double>"}
    first = stage_table(map_texts(docs, text_col, added, _score(model)).withColumn(
        "_row", F.monotonically_increasing_id()), "text-scores")
    rare = first.select("_row", F.explode(F.arrays_zip("_words", "_within", "_novel")).alias("w")).select(
        "_row", F.col("w._words").alias("word"), F.col("w._within").alias("within"), F.col("w._novel").alias("novel"))
    n = F.coalesce(F.col("n"), F.lit(0))
    rest = rare.join(counts, "word", "left").groupBy("_row").agg(
        F.sum((n > 0).cast("int")).alias("known"), F.sum(F.log10(n + 0.1)).alias("base"),
        F.sum(F.when(n > 0, F.col("within") + F.log(n - DISCOUNT)).otherwise(F.col("novel"))).alias("more"))

    def plus(a: str, b: str) -> Column:
        return F.col(a) + F.coalesce(F.col(b), F.lit(0))

    return first.drop("_words", "_within", "_novel").join(rest, "_row", "left").select(
        *[c for c in docs.columns if c != text_col and c.lower() not in added], "n_tokens", plus("n_known", "known").alias("n_known"),
        plus("base_score", "base").alias("base_score"),
        (plus("score", "more") / float(np.log(10))).alias("score"))
