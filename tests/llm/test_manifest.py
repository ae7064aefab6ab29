"""Proofs of a manifest against trees built directly, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from refinery.llm import manifest

SCHEMA = "doc_id long, lang string, text string, root string, low long, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def direct(leaves, fanout):
    """The root over some leaves, and each leaf's siblings, as (before, after) per level."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + fanout])) for i in range(0, len(levels[-1]), fanout)])
    paths = []
    for i in range(len(leaves)):
        path = []
        for level in levels[:-1]:
            first = i - i % fanout
            path.append(("".join(level[first:i]), "".join(level[i + 1 : first + fanout])))
            i //= fanout
        paths.append(path)
    return levels[-1][0], paths


@pytest.mark.parametrize(("fanout", "together"), [(2, 4), (2, 1024), (3, 9), (5, 2)])  # the fewer together, the more buckets of levels
def test_proofs_are_those_of_directly_built_trees(spark, monkeypatch, fanout, together):
    monkeypatch.setattr(manifest, "_GROUP", together)
    rng = random.Random(fanout)
    sizes = {None: 3, "": 1, "de": 70, "en": 17, "zz": 8, "ü": 2}
    rows = [(rng.randrange(-50, 10**9) if i else None, lang, f"{lang}{i}", "r", 5, "t") for lang, n in sizes.items() for i in range(n)]
    rows += [rows[10], rows[10], (rows[10][0], "de", None, "r", 5, "t")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.record_digest(F.col("doc_id"), F.col("text")))
    found = manifest.prove_rows(docs, fanout=fanout)
    assert sorted(found.columns) == sorted([*docs.columns, "subroot", "proof"])
    found = found.withColumns({"again": manifest.folded(F.col("leaf"), F.col("proof")), "beside": manifest.siblings(F.col("proof"))}).collect()

    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = {lang: sorted((r[0] is not None, r[0] or 0, sha(field(r[0]) + field(r[2]))) for r in rows if r[1] == lang) for lang in sizes}
    trees = {lang: direct([x[2] for x in leaves[lang]], fanout) for lang in sizes}  # already ordered by language, null first
    root, above = direct([subroot for subroot, _ in trees.values()], fanout)
    want = [
        (lang or "", leaf, subroot, root, root, "".join(a + b for a, b in [*path, *upper]))
        for (lang, (subroot, paths)), upper in zip(trees.items(), above, strict=True) for (*_, leaf), path in zip(leaves[lang], paths, strict=True)
    ]
    # Equal leaves may stand in either order.
    assert sorted((r.lang or "", r.leaf, r.subroot, r.root, r.again, r.beside) for r in found) == sorted(want)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), manifest.record_digest(F.col("id")).alias("leaf"))
    proved = manifest.prove_rows(rows)
    changed = manifest.folded(manifest.record_digest(F.col("doc_id") + 1), F.col("proof"))
    assert proved.where(changed == F.col("root")).count() == 0 and proved.where(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 9
    assert manifest.prove_rows(rows.limit(0)).count() == 0
