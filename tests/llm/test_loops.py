"""Periodic runs and grammars against direct comparison, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from refinery.llm.grammar import Grammar
from refinery.llm.loops import periodic_runs


def direct_runs(words, least_length, least_repeats):
    runs = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            end = i + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - i >= max(least_length, least_repeats * period):
                runs.setdefault((i, end), period)
            i = end - period + 1
    return sorted((start, period, end - start) for (start, end), period in runs.items())


def looping_texts():
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 4 + "a", "é\tß " * 900, "x y " + "a " * 7 + "b " + "a " * 7]
    for _ in range(150):
        parts = [" ".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(5)]
        texts.append("\n".join(" ".join([rng.choice(parts)] * rng.randint(1, 7)) for _ in range(rng.randint(1, 6))))
    texts.append(" ".join(" ".join(["p q r", "s"][i % 2].split() * 6) for i in range(60)))
    return texts


@pytest.mark.parametrize(("least_length", "least_repeats"), [(6, 4), (1, 2)])
def test_every_run_is_found(spark, least_length, least_repeats):
    texts = looping_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    found = periodic_runs(docs.repartition(3), least_length=least_length, least_repeats=least_repeats).collect()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = direct_runs(words, least_length, least_repeats)
        gone = {j for start, period, length in runs for j in range(start + period, start + length)}
        want.append((i if i % 9 else None, len(words), runs, " ".join(w for j, w in enumerate(words) if j not in gone)))
    assert sorted(((r.doc_id, r.n_words, [(x.start, x.period, x.length) for x in r.runs], r.collapsed) for r in found), key=repr) == sorted(want, key=repr)


def test_no_rows_and_no_repeats(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs(docs).count() == 0
    with pytest.raises(ValueError, match="repeats"):
        periodic_runs(docs, least_repeats=1)


def test_grammar_matches_are_as_long_as_they_can_be():
    rng = np.random.default_rng(1)
    for turn in range(200):
        n = int(rng.integers(2, 70))
        symbols = np.tile(rng.integers(0, 4, rng.integers(1, 12)), n)[:n]
        symbols[rng.integers(0, n, turn % 3)] = 5
        grammar = Grammar(symbols, most_left=int(rng.integers(1, 5)))
        a, b = np.triu_indices(n, 1)
        for x, y, onward, back in zip(a, b, grammar.match(a, b), grammar.match(a, b, onward=False), strict=True):
            assert (symbols[x : x + onward] == symbols[y : y + onward]).all() and (symbols[x - back : x] == symbols[y - back : y]).all()
            assert y + onward == n or symbols[x + onward] != symbols[y + onward]
            assert x == back or symbols[x - back - 1] != symbols[y - back - 1]
