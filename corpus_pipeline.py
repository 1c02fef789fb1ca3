"""From raw documents to encoded training text in five stages.

Each stage takes ``(spark, docs, root)`` and returns the documents that it keeps, with the
columns of ``docs``; the last returns ids and decoded text instead. ``run`` writes each
result as Parquet in the shared checkpoint folder and reads it back for the next stage, so
a lost executor costs the work of one stage at most. Tables without rows pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ecolens.llm import exact_dedup, mixing, near_duplicates, piece_codec, quality_classifier
from ecolens.llm.queries import PIECE_MODEL
from ecolens.session import configure, materialize, work_dir


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on the labels of ``root`` finds good."""
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    return quality_classifier.keep_good(docs, quality_classifier.train(docs, labels))


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text, by a new digest index."""
    return exact_dedup.DigestIndex(spark, work_dir(spark, "digest-index")).new_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of each document, and the text they decode to."""
    return piece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near-duplicate join", without_near_duplicates),
    ("source mixing", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``."""
    docs = configure(spark).read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
