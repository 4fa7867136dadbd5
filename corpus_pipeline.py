"""A training corpus from a table of documents: filter, deduplicate, mix, pack.

``STAGES`` lists the steps in order. Each takes the session, the documents its predecessor kept and the
folder of tables, and returns a DataFrame; ``run`` writes each result as Parquet and reads it back, so
a step that fails can be repeated from what is there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import classifier, jobs, mixing, packing, passages, simhash
from feedloom.llm.words import word_count
from feedloom.session import checkpoint_dir, new_run_id
from feedloom.tables import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = docs.select(*COLUMNS)
    known = jobs.known_labels(load(spark, data_dir, "labels"), "quality", jobs.QUALITY_HELD_OUT)
    return classifier.accepted(docs, classifier.fit(docs, known), jobs.THRESHOLD).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs).select(*COLUMNS)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, less the passages that several places share; texts left without words go."""
    cut = passages.remove_repeated_passages(docs.select(*COLUMNS))
    left = cut.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.take_copies(mixing.mix(docs.select(*COLUMNS), word_count(F.col("text")))).select(*COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    return packing.pack(packing.pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result stays under the checkpoint folder."""
    docs = load(spark, data_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{new_run_id()}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
