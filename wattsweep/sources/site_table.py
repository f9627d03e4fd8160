"""Tables stored by site bucket, so that an update writes only the buckets it changes."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SiteTable:
    """A table with a ``site_id``, stored below ``path``::

        rows/<write>/bucket=B/   rows of bucket B as one write left them
        writes/                  which write replaced which bucket, and its number

    Files are never changed or removed: a bucket's rows are those of the last write that names it.  A write counts
    once its list of buckets is stored, so one that stops half-way changes nothing.  Writers must take turns.
    ``buckets`` is fixed for the life of a table; choose it so that a bucket's rows fit one task."""

    def __init__(self, spark: SparkSession, path: str, schema: str, buckets: int = 64):
        self.spark, self.path, self.schema, self.buckets = spark, path.rstrip("/"), schema, buckets

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("site_id"), F.lit(self.buckets)).cast("int")

    def buckets_of(self, sites: DataFrame) -> list[int]:
        """The buckets that hold any of ``sites``: at most ``buckets`` numbers."""
        return sorted(r.bucket for r in sites.select(self.bucket().alias("bucket")).distinct().collect())

    def _writes(self) -> DataFrame:
        schema = "bucket int, number int, write string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/writes")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all or only some buckets."""
        newest = self._writes().groupBy("bucket").agg(F.max_by("write", "number").alias("write")).collect()
        held: dict[str, list[int]] = {}
        for r in newest:
            if buckets is None or r.bucket in buckets:
                held.setdefault(r.write, []).append(r.bucket)
        rows = self.spark.createDataFrame([], self.schema)
        for write, kept in held.items():
            stored = self.spark.read.schema(f"{self.schema}, bucket int").parquet(f"{self.path}/rows/{write}")
            rows = rows.unionByName(stored.filter(F.col("bucket").isin(kept)).drop("bucket"))
        return rows

    def replace(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Make ``rows`` the whole content of ``buckets`` (all by default); other buckets keep their files."""
        buckets = list(range(self.buckets)) if buckets is None else buckets
        if not buckets:
            return
        number = self._writes().agg(F.max("number")).first()[0] or 0
        write = uuid.uuid4().hex
        (rows.withColumn("bucket", self.bucket()).filter(F.col("bucket").isin(buckets)).repartition("bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/rows/{write}"))
        (self.spark.createDataFrame([(b, number + 1, write) for b in buckets], "bucket int, number int, write string")
         .coalesce(1).write.mode("append").parquet(f"{self.path}/writes"))
