"""Result writers: Parquet datasets (optionally partitioned) and CSV with a header."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Folders that a task may write side by side, and the size of a row group in each of them while it is in memory.
OPEN_FOLDERS = 40
FOLDER_ROW_GROUP = 16 * 1024 * 1024


@contextmanager
def _folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Keep a file open per folder, so that rows need no sort by folder before they are written.  A task with more
    than ``OPEN_FOLDERS`` folders sorts the rest."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                sort_by: Sequence[str] = (), mode: str = "error",
                cluster_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet, optionally partitioned into folders by ``partition_by``.  An existing
    folder is left alone and raises an error, unless ``mode`` says otherwise.

    Rows are not shuffled by the partition columns (that would send all rows of one folder value,
    say one month, to a single task); each task writes one file per value it holds.  ``cluster_by`` hash-partitions the rows on those columns
    first, so that each file holds whole keys (for example whole sites); use it only for keys
    whose groups are bounded."""
    out = df
    if cluster_by:
        out = out.repartition(*cluster_by)
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode(mode).option("compression", "zstd")
    if partition_by:
        with _folders_side_by_side(df.sparkSession):
            writer.option("parquet.block.size", FOLDER_ROW_GROUP).partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    return path


def save(df: DataFrame, path: str, partition_by: Sequence[str] = (),
         sort_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back with ``df``'s schema (so an
    empty partitioned result reads back as an empty table, not an error) and column order
    (partition columns would otherwise move to the end)."""
    write_table(df, path, partition_by=partition_by, sort_by=sort_by, cluster_by=cluster_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "error", compression: str = "none") -> str:
    """Write ``df`` as CSV files with a header line.  Array columns are joined with ';'."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.ArrayType):
            cols.append(F.array_join(F.col(field.name).cast("array<string>"), ";").alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode(mode).options(header=True, escape='"', compression=compression).csv(path)
    return path
