"""Remove long byte strings that occur more than once in a corpus, by sorted suffixes.

Suffixes start at places that their own content selects.  Splitters sampled from them range-partition
the suffixes by their leading bytes; each bucket sorts its own.  Suffixes with the same leading
bytes never straddle a boundary, and those shared by very many texts are counted window by window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.llm.repeats import Windows, remove_repeated

WINDOW_BYTES = 400
LEADING_BYTES = 48


def _by_leading_bytes(strings: DataFrame) -> DataFrame:
    suffix = F.substring("packed", F.col("lead") + 1, F.lit(LEADING_BYTES))
    return (strings.withColumn("suffix", suffix).repartitionByRange("suffix", "anchor")
            .sortWithinPartitions("suffix", "anchor"))


def remove_repeated_strings(docs: DataFrame, n_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Texts without the bytes covered by a string of ``n_bytes`` bytes that also starts elsewhere.

    Every copy goes, the first included; overlapping strings count.  Strings are judged on the input
    and never cross documents.  Returns ``doc`` (struct of the other columns), ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept`` (binary, as a cut may split a character).  A null text
    counts as empty; shorter texts and empty tables come back whole.  Equal rows are copies of each
    other.
    """
    windows = Windows("byte", n_bytes, reach=max(1, 3 * n_bytes // 4), gram=max(1, min(16, n_bytes // 5)))
    return (remove_repeated(docs, windows, _by_leading_bytes)
            .withColumnRenamed("n_units", "n_bytes"))


def string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes, removed stretches and a digest of the bytes left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
