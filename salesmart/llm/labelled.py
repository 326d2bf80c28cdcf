"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learnt from: a fixed quarter."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents, drawn by a hash of their ids.

    Held-out documents and null labels are left out. A document with several labels
    has the highest; of repeated documents one counts.
    """
    drawn = (labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    # The drawn ids are at most ``size`` rows, so every task can hold them.
    return (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .dropDuplicates(["doc_id"]).select("doc_id", "text", "label"))
