"""Remove passages of words that occur more than once in a corpus.

Consecutive windows of words that share a minimiser form one run.  A run travels as one packed string
to the bucket of its minimiser, where sorting finds equal windows exactly.  Only runs whose
minimiser, with the words after it, occurs elsewhere travel at all: no other can hold a repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.llm.repeats import Windows, remove_repeated

WINDOW_WORDS = 35


def _by_minimiser(strings: DataFrame) -> DataFrame:
    return strings.repartition("anchor").sortWithinPartitions("anchor")


def remove_repeated_passages(docs: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words covered by a window of ``n_words`` words that also starts elsewhere.

    Every copy goes, the first included.  Windows are judged on the input and never cross documents.
    Returns ``doc`` (struct of the other columns), ``n_words``, ``n_removed``, ``n_spans`` and
    ``text``, where kept words keep the white space after them.  A null text counts as empty; texts
    of fewer than ``n_words`` words and empty tables come back whole.  Equal rows are copies of
    each other.
    """
    windows = Windows("word", n_words, reach=max(1, 3 * n_words // 4), gram=max(1, min(4, n_words // 5)))
    return (remove_repeated(docs, windows, _by_minimiser)
            .withColumnRenamed("n_units", "n_words")
            .withColumn("text", F.col("kept").cast("string")).drop("kept"))


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, removed words and a digest of the kept words joined by one space."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(docs).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "n_spans")
