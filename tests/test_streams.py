"""Streams and incremental refresh against the batch jobs, on small made-up deliveries."""

import glob
import os
import shutil
import tempfile


from builders import make_tables, reading, terms_row
from compare import assert_same_rows
from pyspark.sql import functions as F

from wattsweep.operators import compare, ingest
from wattsweep.plans.refresh import refresh_results, result_tables
from wattsweep.plans.run import SettlementRun


def _deliveries():
    # Two made-up sites over two days; later files restate, repeat and deliver late hours.
    first = [reading(i + 1, s, i, 0.3 + 0.01 * (i % 7), 0.5 if 9 <= i % 24 <= 15 else 0.0)
             for s in (1, 2) for i in range(48)]
    later = [reading(1000, 1, 10, 0.9, 0.9, received_offset_h=100, source="correction"),   # restated
             reading(1001, 2, 47, 0.2, 0.0, received_offset_h=300, source="backfill"),    # late
             reading(5, 1, 4, 0.35, 0.0),                                                  # repeated copy
             reading(1002, 2, 20, float("nan"), 0.0, received_offset_h=200)]               # bad restatement
    old = [reading(999, 1, 10, 0.1, 0.1, received_offset_h=-5)]                            # older than held
    return first, later, old


def _split_files(spark, schema, batches, folder, start=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start):
        stage = tempfile.mkdtemp(prefix="stage-")
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(stage + "/d")
        shutil.copy(glob.glob(stage + "/d/part-*.parquet")[0], f"{folder}/meter_readings_{i}.parquet")


def test_refresh_replaces_only_changed_sites(spark):
    first, later, old = _deliveries()
    sites = [(1, 1, "T", 2.0, "a"), (2, 1, "T", 1.0, "b"), (3, 1, "T", 1.0, "c")]
    third = [reading(2000 + i, 3, i, 0.4, 0.2) for i in range(24)]
    tables = make_tables(spark, first + third + later, sites,
                         terms=[terms_row(start=0, end=100, step=50, ess=True)])
    root = tempfile.mkdtemp(prefix="refresh-")
    versions, results = result_tables(spark, root, buckets=8)
    assert results.read().count() == 0
    schema = tables.meter_readings.schema
    refresh_results(tables, versions, results, spark.createDataFrame(first + third, schema), f"{root}/one")
    stored = results.read().collect()
    files = {(r.site_id, r.file) for r in results.read().select("site_id", F.input_file_name().alias("file")).collect()}
    changed = refresh_results(tables, versions, results, spark.createDataFrame(later, schema), f"{root}/two")
    assert sorted(r.site_id for r in changed.collect()) == [1, 2]
    full = SettlementRun(spark, tables, materialize=False)
    assert_same_rows(results.read(), compare.tag_results(full.sweep, full.sweep_storage),
                     ["site_id", "terms_id", "ppa_percent", "with_storage"])
    # Site 2 became ineligible (a quarantined restatement): it has no rows any more.
    assert results.read().filter("site_id = 2").count() == 0
    assert sorted(r for r in results.read().collect() if r.site_id == 3) == sorted(r for r in stored if r.site_id == 3)
    # The bucket of site 3 holds no changed site, so its file is the same.
    now = {(r.site_id, r.file) for r in results.read().select("site_id", F.input_file_name().alias("file")).collect()}
    assert {f for f in files if f[0] == 3} == {f for f in now if f[0] == 3}
    # The same deliveries again change nothing.
    again = refresh_results(tables, versions, results, spark.createDataFrame(later, schema), f"{root}/three")
    assert again.count() == 0 and {r.file for r in results.read().select(F.input_file_name().alias("file")).collect()} \
        == {f for _, f in now}
