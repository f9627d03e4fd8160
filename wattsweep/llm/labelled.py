"""A bounded sample of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bucket(n: int) -> F.Column:
    """Remainder of a document id's checksum, which parts held-out rows from the others."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, chosen by a hash of their ids.

    A document with several labels counts with the highest.  Rows without an id or label don't count.
    The chosen ids are at most ``max_rows`` longs, so they are broadcast.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
