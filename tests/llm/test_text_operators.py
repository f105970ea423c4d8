"""Near copies, repeated lines, benchmark items and dialogues against plain recomputation.

All texts here are made up for the tests.
"""

import random

import pytest
import xxhash

from matchflow.llm.components import connected_components
from matchflow.llm.decontaminate import best_match, drop_contaminated, find_items
from matchflow.llm.line_dedup import drop_repeated_lines, line_key
from matchflow.llm.simhash import drop_near_duplicates, fingerprint, link_fingerprints, near_duplicates

DOCS = "doc_id bigint, text string, fingerprint int, body string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, 7, "other") for i, t in rows], DOCS)


def plain_components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprint_matches_its_definition(spark):
    text = "The  cat\tsat on THE mat x the cat sat"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    wanted = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == wanted
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert spark.range(1).selectExpr("xxhash64('one two') h").first().h % 2**64 == fingerprint(b"one two")


@pytest.mark.parametrize("shard_size", [4096, 3])
def test_links_connect_all_close_fingerprints(spark, shard_size):
    rng = random.Random(5)
    values = {0}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3])))
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    got = {r.node: r.component for r in connected_components(
        link_fingerprints(frame, 2, shard_size)).collect()}
    wanted = plain_components(signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 2)
    assert {v: got.get(v, v) for v in signed} == wanted


def test_near_duplicates_name_the_smallest_id(spark):
    rows = [(9, "a b c d"), (4, "A b  c d"), (7, None), (3, ""), (None, "a b c d"), (9, "a b c d"), (1, "else where x")]
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(documents(spark, rows)).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (7, 3), (3, 3), (None, 4), (9, 4), (1, 1)], key=str)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(9, "a b c d"), (4, "A b  c d"), (4, "A b  c d"), (None, "a b c d"), (None, "no id at all"), (None, "no id at all"),
            (7, None), (3, ""), (1, "else where x"), (1, "same id but other words")]
    frame = documents(spark, rows).withColumnRenamed("body", "_body")
    left = drop_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(4, "A b  c d"), (None, "no id at all"), (3, ""), (1, "else where x"), (1, "same id but other words")], key=str)
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def plain_lines(rows):
    owner, holders = {}, {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = line_key(line)
            if len(key) >= 10:
                owner[key] = min(owner.get(key, i), i)
                holders.setdefault(key, set()).add(i)
    return {i: "\n".join(x for x in (text or "").split("\n") if len(line_key(x)) < 10 or owner[line_key(x)] == i)
            for i, text in rows}


@pytest.mark.parametrize("partitions", [1, 7])
def test_repeated_lines_stay_in_the_first_document_only(spark, partitions):
    rng = random.Random(3)
    pool = ["Common line one", "  common LINE one\t", "Üblicher Satz hier", "short", "", "another long line", "x" * 5000]
    rows = [(i * 3, "\n".join(rng.choices(pool, k=rng.randint(1, 6)) + ["common line one"] * (i % 3)))
            for i in range(60)] + [(500, None), (501, "")]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {i: r.text for i, r in got.items()} == plain_lines(rows)
    assert all(r.n_lines == (dict(rows)[i] or "").count("\n") + 1 for i, r in got.items())
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        last, row[0] = row[0], i
        for j, c in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (p != c))
    return min(row), row.index(min(row))


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 90)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 120)))
        wanted = plain_distance(pattern, text)
        assert best_match(pattern, text, len(pattern)) == wanted
        assert best_match(pattern, text, wanted[0] - 1) is None


def test_benchmark_items_are_found_with_edits(spark):
    item = "which of these rivers flows north through the old town and past the mill"
    edited = item.replace("rivers", "rivurs").replace("past", "pas")
    rows = [(1, "intro " + item.upper() + " outro"), (2, f"so {edited}\n\nend"), (3, "nothing to see here " * 9),
            (4, None), (5, ""), (6, item[:30]), (None, item), (2, f"so {edited}\n\nend")]
    items = spark.createDataFrame([(10, item), (11, "short"), (12, None), (13, item)], "item_id bigint, text string")
    got = sorted((str(r.doc_id), r.item_id, r.distance) for r in find_items(documents(spark, rows), items).collect())
    assert got == sorted((d, i, e) for i in (10, 13) for d, e in (("1", 0), ("2", 2), ("2", 2), ("None", 0)))
    small = find_items(documents(spark, rows), items, block_chars=80)
    assert sorted((str(r.doc_id), r.item_id, r.distance) for r in small.collect()) == got
    left = drop_contaminated(documents(spark, rows), items)
    assert left.columns == ["doc_id", "text", "fingerprint", "body"]
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6]
    assert find_items(documents(spark, rows), items.limit(0)).count() == 0


def test_short_benchmark_items_are_whole_lines_or_sentences(spark):
    items = spark.createDataFrame([(1, "What is 2 + 2?"), (2, "42"), (3, "  "), (4, "...")], "item_id bigint, text string")
    rows = [(1, "Quiz. what is  2 + 2? Four."), (2, "He asked what is 2 + 2 and left"), (3, "a\n42\nb"), (4, "room 42 is free"), (5, "so\n...")]
    got = {(r.doc_id, r.item_id, r.end, r.distance) for r in find_items(documents(spark, rows), items).collect()}
    assert got == {(1, 1, 19, 0), (3, 2, 4, 0), (5, 4, 6, 0)}
    assert sorted(r.doc_id for r in drop_contaminated(documents(spark, rows), items).collect()) == [2, 4]
