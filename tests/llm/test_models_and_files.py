"""Token files, ordered ranges and the trained text models on rows made up for the tests."""

import math
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchflow.llm import language, mixing, spotsigs, toxicity
from matchflow.llm.attention import AttentionModel
from matchflow.llm.language_model import fit_language_model, score_texts, split_words
from matchflow.llm.ordering import in_id_order
from matchflow.llm.rans import FrequencyTable, decode, decode_segment, encode, segments
from matchflow.llm.subwords import SubwordEncoder
from matchflow.llm.token_files import read_token_files, write_token_files

ODD = [None, "", " ", "a  b   c", "x \n\n  y\t z ", "it's <|endoftext|> he'll 'stuff", "  nb  　x", "tail  ",
       "\n a", "Übergrößen, ñandú. d'été", "1234 56,7 ²x", "word" * 4000, "a\x1cb \x85 c", "same", "same"]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark, rows, columns="doc_id bigint, text string"):
    return spark.createDataFrame(rows, columns)


def plain_ids():
    whole = Tokenizer.from_file(tokenizer_file())
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_whole_texts():
    encoder, plain = SubwordEncoder(tokenizer_file(), limit=5), plain_ids()
    for _ in range(2):
        ids, sizes = encoder.encode([t or "" for t in ODD])
        assert np.split(ids, np.cumsum(sizes)[:-1])[3].tolist() == plain(ODD[3])
        assert ids.tolist() == [i for t in ODD for i in plain(t)]


@pytest.mark.parametrize("text", ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>y z ", " <|endoftext|>  q\n<|endoftext", "a b <|endoftext|>"])
def test_special_tokens_inside_texts_are_what_a_plain_call_gives(text):
    ids, sizes = SubwordEncoder(tokenizer_file()).encode(["before it", text, "after it"])
    got = np.split(ids, np.cumsum(sizes)[:-1])[1].tolist()
    assert got == plain_ids()(text) and (50256 in got)


def test_chunks_encoded_together_keep_their_ids():
    chunks = ["it's", "Über-größe", "a\nb", "x.\nY", "\n", "", "1,5%", "a\xa0b", "\xa0", "<|endoftext|>", "日本。", "e\u0301!", "\x1fq\x1f"] * 9
    encoder, plain = SubwordEncoder(tokenizer_file()), plain_ids()
    ids, sizes = encoder.chunk_ids(chunks)
    assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [plain(f" {c}") for c in chunks]


@pytest.mark.parametrize("size", [1, 31, 5000, 600_000])
def test_blocks_decode_exactly_and_notice_damage(size):
    rng = np.random.default_rng(size)
    ids = np.minimum(rng.geometric(0.01, size), 60_000).astype(np.uint32)
    table = FrequencyTable(np.bincount(ids))
    block = encode(ids, table)
    assert (decode(block, table) == ids).all()
    last = segments(block) - 1
    assert (decode_segment(block, table, last) == ids[len(ids) - len(decode_segment(block, table, last)):]).all()
    if size == 600_000:
        assert last > 0 and len(block) < 1.2 * size
    hurt = bytearray(block)
    hurt[len(hurt) // 2] ^= 64
    with pytest.raises((ValueError, IndexError)):
        if (decode(bytes(hurt), table) == ids).all():
            raise ValueError


@pytest.mark.parametrize("block_ids", [1 << 20, 50])
def test_token_files_give_back_all_ids_in_order(spark, block_ids):
    ids = [9, 3, 7, None, 12, 5, 20, 1, 30, 31, 32, 40, 41, 2, 2]
    folder = tempfile.mkdtemp(prefix="matchflow-tests-") + "/tokens"
    write_token_files(documents(spark, list(zip(ids, ODD, strict=True))), folder, tokenizer_file(), block_ids=block_ids)
    plain, at = plain_ids(), 0
    got = read_token_files(spark, folder).orderBy("start").collect()
    for row, (doc_id, text) in zip(got, sorted(zip(ids, ODD, strict=True), key=lambda r: -1 if r[0] is None else r[0]),
                                   strict=True):
        wanted = [*plain(text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(wanted))
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        at += len(wanted)


def test_token_files_of_no_documents(spark):
    folder = tempfile.mkdtemp(prefix="matchflow-tests-") + "/tokens"
    write_token_files(documents(spark, []), folder, tokenizer_file())
    assert read_token_files(spark, folder).count() == 0


def test_each_range_ends_with_the_row_that_follows_it(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-50, 10_000), 200)
    rows = in_id_order(documents(spark, [(i, str(i)) for i in ids]), "doc_id", follower=True)
    parts = rows.rdd.mapPartitions(lambda p: [list(p)]).collect()
    order, following = sorted(ids), {}
    for part in parts:
        for a, b in zip(part, part[1:], strict=False):
            if not a._copy:
                following[a.doc_id] = b.doc_id
    assert following == dict(zip(order, order[1:] + order[:1], strict=True))


def test_chains_survive_distant_edits():
    signer, rng = spotsigs.Signer(), random.Random(4)
    words = ["the", "of", "and", *("w" + str(i) for i in range(300))]
    text = " ".join(rng.choices(words, [60, 40, 40, *[1] * 300], k=400))
    other = " ".join(rng.choices(words, [60, 40, 40, *[1] * 300], k=400))
    own, edited, far = (signer.sign(t.encode()) for t in (text, text[:len(text) // 2] + other[:len(other) // 2], other))
    assert 0.2 < spotsigs.likeness(own, edited) < 0.6 and spotsigs.likeness(own, far) < 0.1
    assert spotsigs.likeness(own, own) == 1 and spotsigs.likeness(own, own[:5], 0.8) == 0
    assert len(signer.sign(b"")) == 0 and len(signer.sign(b"alone")) == 1
    assert spotsigs.likeness(signer.sign(b""), signer.sign(b"alone")) == 0


@pytest.mark.parametrize("sep, letters", [(" ", "абвгдежзик"), (" … ", "abcdefghij"), ("", "กขคงจฉชซฌญ")])
def test_fingerprints_cover_texts_without_known_common_words(sep, letters):
    signer, rng = spotsigs.Signer(["the", "of"]), random.Random(5)
    words = ["".join(rng.choices(letters, k=6)) for _ in range(900)]
    own, edited, far = (signer.sign(sep.join(w).encode()) for w in (
        words[:400], words[:200] + words[600:800], words[:2] + words[402:800]))
    assert len(own) > 60 and 0.25 < spotsigs.likeness(own, edited) < 0.42 and spotsigs.likeness(own, far) < 0.05


def test_anchors_are_the_common_words_of_the_corpus(spark):
    rng = random.Random(5)
    rare = ["".join(rng.choices("абвгдежзик", k=7)) for _ in range(5000)]
    rows = [(i, " ".join(f"«{w}» И" for w in rng.choices(rare, k=100))) for i in range(100)] + [(None, None)]
    assert spotsigs.common_words(documents(spark, rows)) == ["и"]


def made_up_text(rng, words, size):
    return " ".join(rng.choices(words, k=size))


def test_toxicity_finds_unseen_forms_and_spares_the_rest(spark):
    rng = random.Random(6)
    plain = ["w" + "".join(rng.choices("aeioulmn", k=5)) for _ in range(300)]
    ends = ["ar", "el", "ik", "on", "us", "yt"]
    rows = [(i, made_up_text(rng, plain, rng.randint(5, 150)) + (f" zkrag{rng.choice(ends[:4])} end" if i % 3 == 0 else ""))
            for i in range(600)]
    labels = documents(spark, [(i, int(i % 3 == 0)) for i in range(600)] + [(1000, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(documents(spark, rows), labels)
    new = [(i, made_up_text(rng, plain, 80) + (f" zkrag{ends[4 + i % 4 // 2]} " if i % 2 else "") + made_up_text(rng, plain, 50))
           for i in range(200)] + [(300, None), (301, "")]
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, new), model).collect()}
    right = sum((got[i] >= 0.5) == bool(i % 2) for i in range(200))
    assert right >= 190 and got[300] == got[301] == pytest.approx(1 / 3)
    clashing = documents(spark, [(i, t, 1.0) for i, t in new], "doc_id bigint, text string, _toxicity double")
    left = toxicity.drop_toxic(clashing, model)
    assert left.columns == clashing.columns and 90 <= left.count() <= 112


@pytest.mark.parametrize("sep", ["", "\u00a0", "—"])
def test_toxicity_reads_all_of_texts_without_spaces(sep):
    rng = random.Random(7)
    plain = ["".join(rng.choices("山川木花水火土日月星", k=3)) for _ in range(200)]

    def text(toxic):
        words = rng.choices(plain, k=60)
        return sep.join([*words[:30], *["悪罵"] * toxic, *words[30:]]).encode()

    model = toxicity.train([text(i % 2) for i in range(400)], [i % 2 for i in range(400)], 0.5)
    scores = toxicity.Scorer(model).scores([text(i % 2) for i in range(100)])
    assert sum((s >= 0.5) == i % 2 for i, s in enumerate(scores)) >= 95


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    words = {"aa": ["thing", "whale", "other", "shown"], "bb": ["über", "straße", "nicht", "schön"], "cc": ["año", "llamar", "niño"]}
    rows = [(i, made_up_text(rng, words[k], rng.randint(3, 200)), k) for i, k in enumerate(rng.choices([*words], k=300))]
    frame = documents(spark, [*rows, (900, None, "aa"), (901, "lost", None)], "doc_id bigint, text string, lang string")
    model = language.fit_language(frame)
    new = [(i, made_up_text(rng, words[k], 30), k) for i, k in enumerate(rng.choices([*words], k=100))]
    odd = [(200, None, None), (201, "", None), (202, "12 %&", None)]
    got = {r.doc_id: r for r in language.identify_language(
        documents(spark, [(i, t) for i, t, _ in new + odd]), model).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in new) >= 97
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i, _, _ in odd)
    nothing = language.fit_language(frame.limit(0))
    assert {r.lang_pred for r in language.identify_language(frame.select("doc_id", "text"), nothing).collect()} == {"und"}


def test_copies_of_a_text_count_once_in_language_training(spark, monkeypatch):
    rows = [(i, f"text number {i}", "aa") for i in range(300)] + [(i, "copied text", "aa") for i in range(300, 20_000)]
    monkeypatch.setattr(language, "train", lambda texts, labels: texts)
    picked = language.fit_language(documents(spark, rows, "doc_id bigint, text string, lang string"), per_language=50)
    assert len(picked) == len({*picked}) == 50


def test_rates_meet_their_targets(spark):
    rng = random.Random(9)
    kinds = {"good": ["calm", "river", "stone"], "bad": ["buy", "now", "cheap"]}
    rows = [(i, made_up_text(rng, kinds["good" if i % 4 else "bad"], rng.randint(5, 60))) for i in range(400)]
    labels = documents(spark, [(i, "good" if i % 4 else "bad") for i in range(0, 400, 3)], "doc_id bigint, domain string")
    frame = documents(spark, [*rows, (None, None)])
    for least in (0.0, 1.0):
        out = mixing.mix_sources(frame, labels, {"good": 0.5, "bad": 0.5}, least=least).collect()
        tokens = [sum(r.n_tokens * r.rate * r.domains[k] for r in out) for k in (0, 1)]
        assert tokens[0] == pytest.approx(tokens[1], rel=0.01 if least else 1e-4) and min(r.rate for r in out) >= least - 1e-9
        assert all(abs(r.copies - r.rate) <= 1 for r in out) and len(out) == 401
    assert mixing.repeat_rows(documents(spark, [(1, "x"), (2, "y")]).selectExpr("*", "int(doc_id * 2) n"), "n").count() == 6
    assert mixing.mix_sources(frame.limit(0), labels, {"good": 1.0, "bad": 1.0}).count() == 0


def test_text_scores_match_counts_and_beat_word_frequency(spark):
    rng = random.Random(10)
    tongues = [["ka" + "".join(rng.choices("lmno", k=3)) for _ in range(60)], ["ti" + "".join(rng.choices("rstu", k=3)) for _ in range(60)]]
    rows = [(i, made_up_text(rng, tongues[i % 2], rng.randint(5, 90)).title()) for i in range(300)]
    new = [(i, made_up_text(rng, tongues[i % 2], 60) + f" novel{i}") for i in range(20)] + [(90, None), (91, " \n")]
    model, counts = fit_language_model(documents(spark, rows), tokenizer_file(), frequent=40)
    assert 0 < len(model.frequent) <= 40
    got = {r.doc_id: r for r in score_texts(documents(spark, new), model, counts).collect()}
    words = Counter(w for _, t in rows for w in split_words(t.encode()))
    total, distinct = sum(words.values()) + len(rows), len(words) + 1
    assert (model.train_tokens, model.distinct) == (total, distinct)
    for i, text in new:
        own = [words[w] for w in split_words((text or "").encode())] + [len(rows)]
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(c > 0 for c in own))
        assert got[i].base_score == pytest.approx(sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in own))
        assert got[i].score < 0
    assert sum(got[i].score for i in range(20)) > sum(got[i].base_score for i in range(20))


def test_texts_outside_the_sample_train_the_language_model(spark):
    rng = random.Random(11)
    tongues = [["".join(rng.choices(letters, k=5)) for _ in range(60)] for letters in ("lmnoa", "жзикл")]
    rows = [(i, made_up_text(rng, tongues[i == 77], 90)) for i in range(400)]
    model, _ = fit_language_model(documents(spark, rows), tokenizer_file(), sample_docs=5)
    ids, _ = SubwordEncoder(tokenizer_file()).chunk_ids(rows[77][1].split())
    rare = np.unique(ids)
    start = AttentionModel(len(model.network.weights["ids"]), model.end_class + 1).weights["ids"]
    assert (model.network.weights["ids"][rare] != start[rare]).any(1).mean() > 0.5
    assert (np.ptp(model.topics[:, rare], axis=0) > 0.1).all()


def test_crc_of_ids_is_what_zlib_gives(spark):
    assert spark.sql("select crc32(cast('12' as binary)) c").first().c == zlib.crc32(b"12")


def test_clashing_columns_are_replaced_and_repeated_labels_count_once(spark, monkeypatch):
    docs = spark.createDataFrame([(i, "bad words" if i % 2 else "good words", "old", "old") for i in range(12)],
                                 "doc_id bigint, text string, score string, Lang_Pred string")
    labels = spark.createDataFrame([(1, 1)] * 50 + [(i, i % 2) for i in range(12)], "doc_id bigint, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda texts, known, share: seen.extend(known))
    toxicity.fit_toxicity(docs, labels, per_class=4)
    assert sorted(seen) == [0] * 4 + [1] * 4
    named = language.identify_language(docs, language.train([], []))
    assert named.columns == ["doc_id", "lang_pred", "score"] and {r.score for r in named.collect()} == {0.0}
