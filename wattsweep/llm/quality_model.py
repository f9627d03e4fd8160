"""Score documents for quality with boosted trees over statistics of their whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsweep.llm import texts as tx
from wattsweep.llm.boosted_trees import Forest, train
from wattsweep.llm.features import NAMES, statistics
from wattsweep.llm.labelled import bucket, labelled_sample

# Labelled documents that training reads at most.  Only their statistics reach the driver.
MAX_TRAINING_ROWS = 20_000
KEEP_FROM = 0.7


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Forest:
    """Train on ``labels.quality``.  Only texts are inputs.  Without labels, every score is 0.5."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                rows = [pa.array(x) for x in statistics(part.column("text")).T]
                yield pa.RecordBatch.from_arrays([*rows, part.column("label")], names=[*NAMES, "label"])

    sample = labelled_sample(docs, labels, "quality", max_rows)
    table = sample.mapInArrow(measure, ", ".join(f"{x} double" for x in NAMES) + ", label int").toPandas()
    table = table.sort_values(list(table.columns))
    return train(table[list(NAMES)].to_numpy(float), table["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Forest) -> DataFrame:
    """``doc`` (struct of all columns) and ``score`` from 0 to 1, higher for better documents.

    Null and empty texts get the score of a document without words.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "text"):
                scores = model.score(np.asarray(statistics(part.column("text"))))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(scores)], names=["doc", "score"])

    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training, to judge the scores."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality(docs, labels.filter(bucket(4) != 2))
    rows = docs.select("text", "doc_id", F.coalesce(bucket(4) == 2, F.lit(False)).alias("held_out"))
    scored = score_quality(rows, model)
    return scored.select("doc.doc_id", "doc.held_out", "score",
                         (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
