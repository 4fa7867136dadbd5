"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: int, size: int) -> DataFrame:
    """``text, label`` of at most ``size`` documents that ``labels`` (``doc_id, label``) gives this label.

    The ids with the smallest hash are taken, so reruns agree. They are chosen among the labels alone, and
    being few by definition they are broadcast: the texts of ``docs`` are not shuffled.
    """
    chosen = labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
