"""From raw documents to token ids: five stages, each written before the next begins.

Toxic documents go, then exact copies, then near copies; what remains is drawn to the
target mix of sources, languages and topics, and encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from histlake import session
from histlake.llm import byte_bpe, exact_dedup, mixing, near_dedup, toxicity
from histlake.llm.rows import documents, written


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return toxicity.drop_toxic(docs, session.table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return exact_dedup.deduplicate(docs, exact_dedup.fresh_index(spark))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return near_dedup.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return mixing.draw(docs)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    session.prepare(spark)
    return byte_bpe.tokenize(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
