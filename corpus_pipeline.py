"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with the columns of the input table (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``); the last one returns the tokenised corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import bpe, leaks, quality, secrets, similar
from paidtrail.llm.words import bound_batches
from paidtrail.session import tables_dir
from paidtrail.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the standard quality policy."""
    bound_batches(spark)
    return quality.keep(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    bound_batches(spark)
    return similar.without_near_copies(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that copy a benchmark item."""
    bound_batches(spark)
    return leaks.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    bound_batches(spark)
    clean = secrets.redacted()
    return docs.withColumns({"text": clean, "n_chars": F.length(clean).cast("bigint")})


def tokenisation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``text`` becomes what the tokens decode to."""
    bound_batches(spark)
    tokenizer = bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    encoded = docs.select("doc_id", "lang", "source", bpe.round_trip(tokenizer).alias("tokens"))
    return encoded.select("doc_id", F.col("tokens.decoded").alias("text"), "lang", "source",
                          F.size("tokens.token_ids").cast("bigint").alias("n_tokens"), "tokens.token_ids")


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_redaction),
    ("tokenisation", tokenisation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{tables_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
