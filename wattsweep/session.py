"""Session helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows for an explicit broadcast hint.  Dimension tables of this library (tariff
# lookups, scenario grids) are a few thousand rows; anything larger is left to the planner, which
# uses its own size estimate and falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000

# Rows of some 30 columns that one task may sort, or so: about half a gigabyte with their running sums.
TASK_ROWS = 500_000


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream checkpoints and lineage cuts.

    Uses ``spark.checkpoint.dir`` from the session (on a cluster this names shared storage).  Only
    when it is unset does it fall back to a folder below the session's warehouse directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_wattsweep_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the rows; larger inputs stay a plain join side."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Deal about ``n_rows`` rows by ``key`` to so many tasks that none holds much more than ``TASK_ROWS``.

    While the session's shuffle partitions are enough for that, they are left to Spark."""
    tasks = math.ceil(n_rows / TASK_ROWS)
    return df.repartition(tasks, *key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df
