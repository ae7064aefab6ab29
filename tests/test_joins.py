"""The checked broadcast: small lookups are broadcast, larger ones fall back to a shuffle join."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from refinery.functions.joins import broadcast_if_bounded


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_lookup_is_broadcast_and_large_one_is_not(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # only explicit hints broadcast
    try:
        facts = spark.range(5000).select((F.col("id") % 300).alias("k"), F.col("id").alias("v"))
        lookup = spark.range(300).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
        small = facts.join(broadcast_if_bounded(lookup, max_rows=1000), "k")
        large = facts.join(broadcast_if_bounded(lookup, max_rows=100), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(small.collect()) == sorted(large.collect())
        assert small.count() == 5000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
