"""Incremental refresh of stored results after new deliveries.

Only sites whose clean hours changed are recomputed; their rows are replaced by key, sites that
became ineligible lose their rows, new eligible sites gain rows, and every other site keeps its rows.
Versions and results are stored by site bucket, and only buckets of changed sites are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.operators import compare, ingest
from wattsweep.operators.settlement import RESULT_COLUMNS
from wattsweep.plans.run import SettlementRun
from wattsweep.sources import SiteTable, Tables, save

VERSIONS_SCHEMA = ("site_id bigint, ts timestamp_ntz, reading_id bigint, received_at timestamp, account_id bigint, "
                   "load double, solar double, emission double, reason string")
RESULTS_SCHEMA = ("site_id bigint, terms_id string, ppa_percent int, with_storage boolean, "
                  + ", ".join(f"{c} double" for c in RESULT_COLUMNS))


def result_tables(spark: SparkSession, path: str, buckets: int = 64) -> tuple[SiteTable, SiteTable]:
    """The stored versions and results below ``path``; both are empty before their first write."""
    return (SiteTable(spark, f"{path}/versions", VERSIONS_SCHEMA, buckets),
            SiteTable(spark, f"{path}/results", RESULTS_SCHEMA, buckets))


def changed_sites(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sites with an hour whose valid version differs: new, replaced or newly quarantined."""
    key = ["site_id", "ts"]
    diff = (after.select(*key, F.col("reading_id").alias("new_id"))
            .join(before.select(*key, F.col("reading_id").alias("old_id")), key, "full"))
    return diff.filter(~F.col("new_id").eqNullSafe(F.col("old_id"))).select("site_id").distinct()


def refresh_results(run_tables: Tables, versions: SiteTable, results: SiteTable, new_deliveries: DataFrame,
                    work_dir: str) -> DataFrame:
    """Merge new deliveries into ``versions`` and bring ``results`` up to date; returns the changed sites.

    ``results`` holds both sweeps keyed by site, terms, coverage and ``with_storage``.  The versions are replaced
    last: a refresh that stops before can be run again with the same deliveries.  ``work_dir`` is a new folder for
    intermediates."""
    before = versions.read(versions.buckets_of(new_deliveries))
    merged = save(ingest.merge_versions(before, new_deliveries), f"{work_dir}/merged")
    changed = save(changed_sites(before, merged), f"{work_dir}/changed_sites")
    scoped = merged.join(changed, "site_id", "left_semi").drop("reason")
    run = SettlementRun(versions.spark, run_tables.with_readings(scoped))
    fresh = compare.tag_results(run.sweep, run.sweep_storage)
    touched = results.buckets_of(changed)
    kept = results.read(touched).join(changed, "site_id", "left_anti")
    results.replace(kept.unionByName(fresh), touched)
    versions.replace(merged, versions.buckets_of(changed))
    return changed
