"""The text operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from refinery.llm import language, lexicon_prints, line_runs, mixing, passages, pieces, quality, repeated_strings, secrets, similar
from refinery.llm.blocks import block_hashes
from refinery.llm.components import connected_components
from refinery.llm.run_index import longest_matches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# A column of every result name, to clash with what the operators add.
SCHEMA = "doc_id long, text string, lang string, source string, block long, pieces string, n_words string, kept string"


def make_texts() -> list[str | None]:
    """Copies, near copies, a shared passage, repeats inside a text, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(120), text(45)
    near = []
    for _ in range(12):
        words = base.split()
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = "edit" + str(rng.randrange(99))
        near.append(" ".join(words))
    small = ["a b c d e f g h", "A b c d e f g h", "a b c d e f g h i", "x y", "x y", "y x"]
    return [None, "", " \n\t ", base, base, *near, *(text(50) + "\n" + passage + " " + text(20) for _ in range(4)), " ".join([text(9)] * 12), *small, text(3000), "ab" * 400]


@pytest.fixture(scope="module")
def texts():
    return make_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [(None, "no key but some words", None, None, 1, "x", "y", "z"), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def rows_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x or 0) if not isinstance(x, str) else (False, x) for x in r))


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    model = pieces.model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    results = [
        language.identify_language(none, language.fit_language_model(none)), secrets.find_secrets(none), quality.judge_quality(none),
        line_runs.remove_repeated_runs(none), passages.remove_repeated_passages(none), repeated_strings.remove_repeated_strings(none),
        similar.near_duplicate_groups(none), lexicon_prints.fingerprint_robustness(none), mixing.mix_documents(none), pieces.encode_pieces(none, model),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_passages(docs):
    found = passages.remove_repeated_passages(docs, width=10).select("doc_id", "n_words", "kept").collect()
    words = [(k, WORD.findall(t)) for k, t in rows_of(docs)]
    times = Counter(tuple(w[i : i + 10]) for _, w in words for i in range(len(w) - 9))
    want = []
    for key, own in words:
        gone = {j for i in range(len(own) - 9) if times[tuple(own[i : i + 10])] > 1 for j in range(i, i + 10)}
        want.append((key, len(own), " ".join(x for i, x in enumerate(own) if i not in gone)))
    assert ordered(map(tuple, found)) == ordered(want)


@pytest.mark.parametrize("crowd", [1 << 13, 1, 0])  # the smaller, the more windows are compared by hashes
def test_repeated_strings(docs, crowd):
    found = repeated_strings.remove_repeated_strings(docs, width=60, crowd=crowd).select("doc_id", "n_bytes", F.hex("kept")).collect()
    texts = [(k, t.encode()) for k, t in rows_of(docs)]
    times = Counter(t[i : i + 60] for _, t in texts for i in range(len(t) - 59))
    want = []
    for key, own in texts:
        keep = np.ones(len(own), bool)
        for i in range(len(own) - 59):
            if times[own[i : i + 60]] > 1:
                keep[i : i + 60] = False
        want.append((key, len(own), np.frombuffer(own, np.uint8)[keep].tobytes().hex().upper()))
    assert ordered(map(tuple, found)) == ordered(want)


def test_a_block_sends_equal_segments_once():
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefgh ", k=700))
    rows = pa.table({"block": [3] * 50, "row": list(range(50)), "text": [passage] * 50})
    hashes = block_hashes(rows["text"], partial(repeated_strings.segment_hashes, width=200))
    sent = repeated_strings._candidates(200, 16, np.empty(0, np.uint64), rows, hashes, np.full(len(hashes[0]), 2, np.uint8))
    segments = [x for x in sent["segment"].to_pylist() if x is not None]
    assert len(segments) == len(set(segments)) == len(hashes[0]) // 50
    assert [(x["row"], x["start"], x["end"]) for x in sent.to_pylist() if x["segment"] is None] == [(i, 0, 700) for i in range(50)]


def test_run_index_gives_the_longest_match_elsewhere():
    rng = np.random.default_rng(3)
    for _ in range(60):
        text = np.tile(rng.integers(97, 100, rng.integers(2, 30)).astype(np.uint8), rng.integers(1, 4))
        raw = text.tobytes()
        for i, length in enumerate(longest_matches(text).tolist()):
            assert not length or any(raw[j : j + length] == raw[i : i + length] for j in range(len(raw) - length + 1) if j != i)
            longer = raw[i : i + length + 1]
            assert len(longer) <= length or not any(raw[j : j + length + 1] == longer for j in range(len(raw) - length) if j != i)


def test_near_duplicate_groups_lose_no_link(docs):
    found = similar.near_duplicate_groups(docs, cell_bytes=4000).collect()  # small cells: blocks are compared two by two
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for key, text in rows_of(docs):
        w = WORD.findall(text.translate(lower))
        sets.append((key, {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())))
    group = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    smallest = {g: min((k for (k, _), h in zip(sets, group, strict=True) if h == g and k is not None), default=None) for g in group}
    want = [(k, len(s), smallest[g]) for (k, s), g in zip(sets, group, strict=True)]
    assert ordered(map(tuple, found)) == ordered(want)


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    a, b, c = ("".join(f"{x}{i} " for i in range(60)) for x in "abc")
    rows = [(None, a), (None, b), (None, b + "end"), (1, c), (1, c + "end"), (1, c), (2, b + "more"), (1, a + "end"), (3, None), (4, " ")]
    kept = similar.first_of_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, (r.text or " ")[0]) for r in kept) == [(1, "a"), (1, "c"), (2, "b"), (3, " "), (4, " ")]


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(99, 98)], "a long, b long"))
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 0) for i in range(61)} | {(98, 98), (99, 98)}


def test_line_runs_keep_the_first_copy(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc\nd"), (2, "x\na\n\nb \nc\ny"), (3, "a\nz"), (4, None), (5, "a\nb\nc\nd")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in line_runs.remove_repeated_runs(docs).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("a\nz", 0), 4: (None, 0), 5: ("", 4)}


def test_line_runs_remove_every_later_copy(spark):
    long = "a line of more than fifty bytes that recurs between other lines"
    pairs = [f"p{i}\nq{i}" for i in range(20)]
    texts = [long, *pairs, f"x\n{long}\ny", long, *(f"u{i}\n{pair}\nv{i}" for i, pair in enumerate(pairs))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [long, *pairs, "x\ny", "", *(f"u{i}\nv{i}" for i in range(20))]


def test_copies_with_blank_lines_leave_no_empty_document(spark):
    text = "one\n\ntwo\n\t\nthree\r\n\r\nfour"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, text + "\nfive", 0)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text.strip() for r in corpus_pipeline.fresh_lines(spark, docs, "").collect()} == {1: text, 3: "five"}


def test_quality_counts_and_limits(docs):
    found = quality.judge_quality(docs, least_rows=5)
    for row, (_, text) in zip(ordered_rows(found), sorted(rows_of(docs), key=lambda r: (r[0] is None, r[0])), strict=True):
        words = WORD.findall(text)
        times = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (row.base_failed and row.kept)


def ordered_rows(df):
    return sorted(df.collect(), key=lambda r: (r.doc_id is None, r.doc_id))


def test_pieces_are_the_librarys_own(docs):
    import sentencepiece

    model = pieces.model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = pieces.encode_pieces(docs, model, keep=("doc_id", "text"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.decode_pieces(encoded, model, keep=("text", "pieces")).collect():
        assert row.decoded == row.text and row.pieces == (None if row.text is None else library.encode(row.text))


def test_languages_of_held_out_texts(spark):
    words = {"aa": ["kato", "miro", "sule"], "bb": ["wex", "fryg", "dolt"]}  # invented languages
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words[lang], k=6)), lang) for i in range(40) for lang in words]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "katomiro sulemi"), (2, "Frygwex, doltwe!"), (3, None), (4, "12 !")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_language(new, model).collect()} == {1: "aa", 2: "bb", 3: "und", 4: "und"}


def test_secrets_are_confirmed_by_structure():
    # Made-up credentials: a key of eight tiny integers, a token signed with nothing, and runs that only look like keys.
    key = bytes([0x30, 27]) + bytes([2, 1, 0]) * 9
    encoded = base64.b64encode(bytes([0x30, 43, 2, 1, 0]) + bytes([2, 3, 1, 2, 3]) * 8).decode()
    token = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=") + ".e30."
    assert secrets.is_private_key(key) and not secrets.is_private_key(key[:-1])
    text = f"é password: abcdefgh {encoded} {token} {'A' * 60} token=short"
    assert [(k, text[a:b]) for k, a, b in secrets.secret_spans(text)] == [("assign", "password: abcdefgh"), ("encoded_key", encoded), ("signed_token", token)]


def test_fingerprints_of_equal_and_edited_texts(docs):
    found = lexicon_prints.fingerprint_robustness(docs, range_bytes=2000).collect()
    assert len(found) == docs.count()
    by_text = {}
    for row in found:
        by_text.setdefault(row.doc_id, set()).add(row.fingerprint)
    assert by_text[3] == by_text[4] and by_text[0] == by_text[1]
    # Equal keys are ordered by a hash of the text, as in the operator.
    hashed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("tie")).collect()
    rows = [(r.doc_id, r.text) for r in sorted(hashed, key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.tie), reverse=True)]
    want = []
    for (key, text), (_, successor) in zip(rows, [*rows[1:], rows[0]], strict=True):
        cut = len(text) // 3
        want.append((key, hashlib.sha256((text[: len(text) - cut] + successor[:cut]).encode()).hexdigest()))
    assert ordered((r.doc_id, r.edited_sha256) for r in found) == ordered(want)


def test_fingerprints_against_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choices(vocabulary, k=n) for n in (1, 3, 12, 80, 80, 200)]
    texts = [" ".join(w) for w in base] + [" ".join(w[: len(w) * 9 // 10] + rng.choices(vocabulary, k=2)) for w in base]
    texts += ["", "only here", texts[3].upper(), " ".join(reversed(base[3]))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = lexicon_prints.band_lexicon(docs, rarest=0.2, most_common=0.4)
    prints = lexicon_prints.fingerprints(pa.array(texts), lexicon)

    words = [set(t.lower().split()) for t in texts]
    holders = Counter(w for own in words for w in own)
    band = {w for w, n in holders.items() if 0.2 * len(texts) <= n <= 0.4 * len(texts)}
    assert len(band) == len(lexicon) > 50
    number = {w: similar.shingle_sets(np.frombuffer(w.encode(), np.uint8), np.array([0, len(w)]), 1)[0] for w in holders}
    terms = [own & band or own for own in words]
    same = lambda hashes, sets: all((hashes[i] == hashes[j]) == (a == b) for i, a in enumerate(sets) for j, b in enumerate(sets)) and all((h == 0) == (not s) for h, s in zip(hashes, sets, strict=True))
    assert same(prints.whole, terms)
    for k, seed in enumerate(lexicon_prints.SEEDS):
        place = {w: int(lexicon_prints.avalanche(n ^ seed)[0]) for w, n in number.items()}
        for density in range(lexicon_prints.DENSITIES):
            assert same(prints.subsets[:, density, k], [{w for w in own if place[w] < 2 ** (63 - density)} for own in terms])


def test_edited_texts_stay_closer_than_others():
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(20_000)]
    for n in (30, 300, 3000):
        base = [rng.sample(vocabulary, n) for _ in range(40)]
        prints = lambda texts: lexicon_prints.fingerprints(pa.array([" ".join(t) for t in texts]), np.empty(0, np.uint64))
        own, edited = prints(base), prints([w[: -(n // 3)] + rng.sample(vocabulary, n // 3) for w in base])
        near, far = lexicon_prints.likeness(own, edited), lexicon_prints.likeness(own, own.take(np.roll(np.arange(40), 1)))
        assert near.mean() > 0.25 > 0.12 > far.mean() and (lexicon_prints.likeness(own, own) == 1).all()


def test_mix_meets_its_targets(docs):
    assert mixing.route([(frozenset("ab"), 100), (frozenset("a"), 50), (frozenset("b"), 10)], {"a": 100, "b": 60}) == [100, 50, 10]
    assert mixing.capped_targets({"a": 10, "b": 1000}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 980.0}
    first, second = (sorted((r.doc_id or -1, r.text or "") for r in mixing.mix_documents(docs).collect()) for _ in range(2))
    assert first == second and max(Counter(first).values()) <= 6  # one row is there twice


@pytest.mark.parametrize(("run", "alone"), [(2, 4), (3, 99), (4, 3)])
def test_line_runs_against_brute_force(spark, run, alone):
    rng = random.Random(run)
    lines = ["a", "b", " c\t", "d", "", "eeee", "ff"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(60)] + [None, "eeee", "a\n" * 9]
    rows = [(i if i % 7 else None, t, 5) for i, t in enumerate(texts)] + [(3, texts[3], 5), (4, texts[5], 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed long").repartition(3)
    # Equal keys are ordered by a hash of the text, as in the operator.
    order = {(r.doc_id, r.text): (r.doc_id is not None, r.doc_id or 0, r.h) for r in docs.select("doc_id", "text", F.xxhash64("text").alias("h")).collect()}
    places = {}  # rows equal in key and text are one document
    for row in order:
        filled = [(i, line.strip()) for i, line in enumerate((row[1] or "").split("\n")) if line.strip()]
        windows = [filled[i : i + run] for i in range(len(filled) - run + 1)] + [[x] for x in filled if len(x[1]) >= alone]
        for window in windows:
            places.setdefault(tuple(line for _, line in window), set()).add((order[row], row, tuple(i for i, _ in window)))
    gone = {}
    for found in places.values():
        for _, row, at in sorted(found, key=lambda x: (x[0], x[2]))[1:]:
            gone.setdefault(row, set()).update(at)
    want = [(k, None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone.get((k, t), ())), len(gone.get((k, t), ()))) for k, t, _ in rows]
    found = line_runs.remove_repeated_runs(docs, run=run, alone=alone).select("doc_id", "text", "n_removed").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_long_runs_of_token_starts_are_scanned_quickly():
    import time

    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")  # made up, signed with nothing
    text = "eyJ" * 350_000 + f" x_{header}.e30.sig ."
    start = time.perf_counter()
    found = secrets.secret_spans(text)
    assert time.perf_counter() - start < 2
    assert [(kind, text[a:b]) for kind, a, b in found] == [("signed_token", f"{header}.e30.sig")]


def test_secret_findings_of_rows(spark):
    # Made-up credentials in a table with clashing columns.
    rows = [(1, "AKIA" + "A1" * 6 + " AKIASHORT", "x"), (None, "0" * 31 + " " + "ab" * 16, "x"), (3, None, "x"), (1, "API_key='abcdefgh'", "x")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string")).collect()
    assert sorted(((r.doc_id or 0, [tuple(x) for x in r.secrets]) for r in found), key=repr) == sorted(
        [(1, [("access", 0, 16)]), (0, [("hex", 32, 64)]), (3, []), (1, [("assign", 0, 17)])], key=repr)


def test_every_source_of_a_mix_comes_near_its_target(spark):
    rng = random.Random(8)
    sizes = {"a": [rng.randint(1, 900) for _ in range(40)], "b": [rng.randint(1, 60) for _ in range(200)], None: [2000, 900, 300, 150, 70, 30, 10, 5]}
    rows = [(i, "w " * n, source) for source, own in sizes.items() for i, n in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter()
    for row in mixing.mix_documents(docs).collect():
        taken[row.source] += len(row.text) // 2
    targets = mixing.capped_targets({s: sum(x) for s, x in sizes.items()}, {"a": 1, "b": 2, None: 3})
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)


def test_known_language_keeps_columns_named_like_its_results(spark):
    rows = [(i, "kato miro sule " * 3, "aa" if i % 3 else None, i * 0.5, "own") for i in range(12)] + [(99, "12 !", "aa", 1.0, "own"), (98, None, None, 2.0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(*row[:2], "aa", *row[3:]) for row in rows[:12]]
