"""Benchmark passages in documents against a brute-force search, on rows made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from refinery.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Columns named like results and like the other table's, to clash.
DOCS = "doc_id long, text string, item_id string, spans string, n_words string, start string"
ITEMS = "item_id string, text string, doc_id string"


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def rows(seed=4):
    rng = random.Random(seed)
    plain = lambda n: " ".join(rng.choices(["Alpha", "beta", "ÉTÉ", "été", "g2", "x-y", "日本", "o'k"], k=n))
    passages = [plain(30) for _ in range(6)]
    items = [(f"i{i}", p) for i, p in enumerate(passages)]
    items += [("i0", plain(12)), ("copy", passages[1]), ("short", "two, words"), ("one", "Solitaire!"), (None, plain(25)), ("null", None), ("none", "?! "), items[2]]
    texts = [None, "", " ?! ", "two words", "TWO\tWORDS two words", "a solitaire b", passages[0], f"«{passages[1].upper()}»"]
    texts += [f"{plain(rng.randrange(40))}. {p} {plain(rng.randrange(9))}\n{passages[i % 6][40:]}" for i, p in enumerate(passages * 3)]
    texts += [plain(400), items[10][1], "\n".join(passages) * 20]
    docs = [(i if i % 5 else None, t) for i, t in enumerate(texts)] + [(1, "two words again"), (7, texts[7])]
    return docs, items


def brute_force(docs, items, width):
    grams = {}
    for item, text in items:
        own = words(text)
        size = min(width, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            grams.setdefault(tuple(own[i : i + size]), set()).update({item} - {None})
    found = []
    for key, text in docs:
        own, hit, among = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in grams:
                    hit.update(range(i, i + size))
                    among |= grams[tuple(own[i : i + size])]
        found.append((key, len(own), sorted(hit), sorted(among)))
    return found


@pytest.mark.parametrize(("width", "most_rows"), [(10, 500_000), (10, 40), (1, 500_000)])
def test_every_leak_is_found(spark, width, most_rows):
    docs, items = rows()
    found = leaks.mark_leaks(
        spark.createDataFrame([(*d, "x", "y", "z", "s") for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "x") for i in items], ITEMS), width=width, most_rows=most_rows,
    ).collect()
    have = [(r.doc_id, r.n_words, [i for s in r.spans for i in range(s.start, s.end)], r["items"]) for r in found]
    assert sorted(have, key=repr) == sorted(brute_force(docs, items, width), key=repr)
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:], strict=False))


def test_only_leaked_words_or_documents_go(spark):
    item = "one two three four five six seven eight nine ten"
    # Guillemets are beyond ASCII and so belong to the words beside them.
    texts = {1: f"(Before) {item.upper()}, after.", 2: "one two three", 3: None, 4: f"«{item}»", 5: f"a {item} b {item} c"}
    docs = spark.createDataFrame([(k, "en", t) for k, t in texts.items()], "doc_id long, items string, text string")
    benchmark = spark.createDataFrame([("q", item)], "item_id string, text string")
    cut = leaks.remove_leaks(docs, benchmark)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == texts | {1: "(Before) after.", 5: "a b c"}
    assert sorted(r.doc_id for r in leaks.remove_leaks(docs, benchmark, whole=True).collect()) == [2, 3, 4]


def test_empty_tables(spark):
    docs, benchmark = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in leaks.mark_leaks(docs, benchmark).collect()] == [(1, 2, [], [])]
    assert leaks.mark_leaks(docs.limit(0), benchmark).count() == 0
    assert leaks.remove_leaks(docs, benchmark).collect() == docs.collect()
