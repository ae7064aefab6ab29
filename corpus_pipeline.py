"""From raw documents to training tokens, in five stages.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, tables_dir)

Each stage takes the documents that the one before it kept, with the columns of
the ``documents`` table, and is written as Parquet to the cluster's shared folder
before the next one starts, so a lost executor costs a stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.lineage import shared_checkpoint_dir
from refinery.llm import language, line_runs, mixing, pieces, similar
from refinery.llm.words import BLANKS
from refinery.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; a missing ``lang`` is filled in."""
    numbered = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # none is called like a result
    found = language.identify_language(numbered, language.fit_language_model(docs), f"c{docs.columns.index('text')}", numbered.columns)
    told = found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= 0.5))
    return told.select(*(
        (F.coalesce(number, "lang_pred") if c == "lang" else F.col(number)).alias(c) for c, number in zip(docs.columns, numbered.columns, strict=True)
    ))


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines they repeat from an earlier one; those with nothing else go."""
    shorter = line_runs.remove_repeated_runs(docs)
    left = shorter.where((F.col("n_removed") == 0) | (F.btrim("text", F.lit(BLANKS)) != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    return similar.first_of_groups(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, with its language and source."""
    model = pieces.model_bytes(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs, model, keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", known_language),
    ("line_dedup", fresh_lines),
    ("near_duplicates", one_of_each_group),
    ("source_mix", weighted_sources),
    ("pieces", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    folder = f"{shared_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
