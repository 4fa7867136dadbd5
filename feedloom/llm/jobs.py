"""The corpus operations over a folder of tables: each job takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (alignment, classifier, identifiers, language_model, licenses, mixing, packing, passages, rules,
                          simhash, toxicity)
from feedloom.llm.words import word_count, words
from feedloom.session import checkpoint_dir
from feedloom.tables import load

# The token ranks that documents are packed with, in the folder TOKENIZER_DIR.
VOCABULARY = "byte_bpe_50k.tiktoken"
# The piece model that its tokens are compared with, in the same folder.
PIECES = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    checkpoint_dir(spark)
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    prints = simhash.with_fingerprint(docs).select("doc_id", "fingerprint").checkpoint()
    return (simhash.near_duplicate_groups(prints)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to repeated passages, and a digest of the words kept."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return (passages.remove_repeated_passages(docs)
            .select("doc_id", "n_words", "n_removed", F.sha2(F.concat_ws(" ", words(F.col("text"))), 256).alias("kept_sha256")))


def packed_sequences(spark: SparkSession, data_dir: str, capacity: int = 2048) -> DataFrame:
    """Where each document's tokens go when all documents are packed into sequences of ``capacity`` tokens."""
    docs = load(spark, data_dir, "documents")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack(packing.pieces(docs, vocabulary, capacity), capacity)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    checkpoint_dir(spark)
    docs = load(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n")).checkpoint()
    return (mixing.mix(docs, F.col("n"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the voting rules keep it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    return rules.judge(docs)


# Which documents are held out when a model is fitted on labelled documents: (divisor, remainder).
QUALITY_HELD_OUT = (5, 0)
TOXICITY_HELD_OUT = (4, 2)
# From this score on a document counts as label 1.
THRESHOLD = 0.3


def held_out(fold: tuple[int, int]) -> Column:
    """Whether a document belongs to the fold that models must not learn from."""
    divisor, remainder = fold
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def known_labels(labels: DataFrame, name: str, fold: tuple[int, int]) -> DataFrame:
    """The labels ``name`` that may be learned from: doc_id, label."""
    return labels.where(~held_out(fold)).groupBy("doc_id").agg(F.max(name).alias("label"))


def predicted(scored: DataFrame, fold: tuple[int, int]) -> DataFrame:
    return scored.select("doc_id", held_out(fold).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labelled documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = classifier.fit(docs, known_labels(load(spark, data_dir, "labels"), "quality", QUALITY_HELD_OUT))
    return predicted(classifier.with_score(docs, model), QUALITY_HELD_OUT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled documents."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, known_labels(load(spark, data_dir, "labels"), "toxic", TOXICITY_HELD_OUT))
    return predicted(toxicity.with_score(docs, model), TOXICITY_HELD_OUT)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry which license notice, and where."""
    return licenses.find_notices(load(spark, data_dir, "documents"))


# Which documents the language model doesn't learn from.
LANGUAGE_HELD_OUT = (5, 1)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a language model of the documents that aren't held out."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", (~held_out(LANGUAGE_HELD_OUT)).alias("trains"))
    return (language_model.score_texts(docs, "trains")
            .select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card numbers and phone numbers.

    Counts and ``base_sha256`` cover identifiers of strict form; ``spans`` lists learned ones, too.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)

    strict = F.filter("spans", lambda s: ~s["learned"])
    return (identifiers.find_identifiers(load(spark, data_dir, "documents"))
            .select("doc_id", *map(count, identifiers.KINDS), F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of each document under two tokenizers lie over each other, with a digest of the groups."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(load(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
