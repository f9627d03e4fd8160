"""Mix sources to target weights by repeating documents a random, reproducible number of times.

A document's count follows the Poisson distribution whose mean is its source's repetition rate.  It
comes from inverting that distribution at a hash of the document, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sources up to which their table is broadcast; beyond it the planner chooses the join.
BROADCAST_SOURCES = 50_000
FLATTENING = 0.7
# Larger means are reached by whole repetitions plus a Poisson count of what is left.
LARGEST_MEAN = 8.0
STEPS = 60


def source_rates(docs: DataFrame, weights: DataFrame | None = None, total: float = 1.0) -> DataFrame:
    """Mean repetitions per source: ``source, rate``.

    ``weights`` (``source, weight``) names the share of the mix that each source should have; sources
    missing there get none.  Without it, shares follow size to the power 0.7, which lifts small sources.
    Size counts characters plus one for each document.  The mix is ``total`` times as large as ``docs``.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(FLATTENING)))
    else:
        given = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        shares = (sizes.join(given, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
                  .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))))
    sums = shares.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight")).first()
    every = (sums["all_size"] or 0.0) * total / (sums["all_weight"] or 1.0)
    return shares.select("source", (F.col("weight") * every / F.col("size")).alias("rate"))


def _poisson(mean: F.Column, uniform: F.Column) -> F.Column:
    """Least count whose cumulative probability exceeds ``uniform``."""
    steps = F.array(*[F.lit(float(k)) for k in range(1, STEPS + 1)])
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("count"))
    return F.aggregate(steps, start, lambda s, k: F.struct(
        (s["p"] * mean / k).alias("p"), (s["sum"] + s["p"] * mean / k).alias("sum"),
        (s["count"] + (uniform >= s["sum"]).cast("int")).alias("count")), lambda s: s["count"])


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Documents repeated by their source's rate, in a random order over all partitions.

    All columns stay; ``copy`` numbers a document's repetitions from 0, unless ``docs`` has a column of that name.  Rows equal in id and text draw
    the same count.  A null source is a source of its own; sources without a rate go.
    """
    small = rates.select(F.col("source").alias("rate_of"), "rate")
    if rates.count() <= BROADCAST_SOURCES:
        small = F.broadcast(small)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 11)
               / F.lit(float(2**53)))
    whole = F.floor(F.greatest(F.col("rate") - LARGEST_MEAN, F.lit(0.0)))
    mixed = (docs.select(row).join(small, F.col("row.source").eqNullSafe(F.col("rate_of")))
             .select("row", (whole + _poisson(F.col("rate") - whole, uniform)).cast("int").alias("times"))
             .filter("times > 0")
             .select("row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
             .withColumn("place", F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")))
    number = [] if "copy" in docs.columns else ["copy"]
    # A hash of a random number deals rows out evenly; ranges would need a sample, for which all would run twice.
    return (mixed.repartition("place").sortWithinPartitions("place")
            .select(*[F.col(f"row.`{c}`") for c in docs.columns], *number))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that large sources weigh less than their size."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs, source_rates(docs))
