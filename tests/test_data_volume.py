"""What is shuffled, written and sent from Python: no hour more than once, and nothing that follows from other columns."""

import glob
import re

import pyarrow.parquet as pq

from builders import make_tables, reading, terms_row
from wattsweep.operators import ingest, settlement
from wattsweep.plans.run import SettlementRun
from wattsweep.sources import save, sinks

SITE = [(1, 1, "T", 1.0, "s")]


def _run(spark):
    readings = [reading(i + 1, 1, i, 0.2 + 0.1 * (i % 3), 0.9 if i % 4 < 2 else 0.0) for i in range(12)]
    return SettlementRun(spark, make_tables(spark, readings, SITE, terms=[terms_row(start=0, end=90, step=10, ess=True)]),
                         materialize=False)


def _shuffles(df):
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", df._jdf.queryExecution().executedPlan().toString())


def test_deliveries_are_shuffled_once_by_site(spark):
    versions = ingest.latest_versions(_run(spark).t.meter_readings).sortWithinPartitions("site_id", "ts")
    keys = _shuffles(versions)
    assert len(keys) == 1 and re.match(r"site_id#\w+, \d+$", keys[0])


def test_more_folders_than_open_files_are_written_whole(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "OPEN_FOLDERS", 2)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(100).selectExpr("id", "id % 7 as month").coalesce(1)
    written = save(rows, str(tmp_path / "rows"), partition_by=["month"])
    assert sorted(map(tuple, written.collect())) == [(i, i % 7) for i in range(100)]
    assert spark.conf.get(setting) == before
    files = glob.glob(str(tmp_path / "rows/*/*.parquet"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_sweep_sums_are_shuffled_by_level_only(spark):
    run = _run(spark)
    assert not [key for key in _shuffles(settlement.sweep_sums(run.hours, run.terms)) if "met#" in key or "over#" in key]


def test_only_balances_leave_the_battery_scan(spark):
    run = _run(spark)
    plan = run.storage_hourly._jdf.queryExecution().analyzed().toString()
    scanned = re.search(r"FlatMapCoGroupsInArrow .*", plan).group()
    assert "closing_soc_kwh" in scanned and "spill_kwh" not in scanned and "ess_cost" not in scanned
    for r in run.storage_hourly.collect():
        assert abs(r.load_kwh - min(r.purchase_kwh, r.load_kwh) - r.discharge_kwh - r.grid_kwh) < 1e-6
        assert abs(r.excess_kwh - r.charge_kwh - r.spill_kwh) < 1e-6


def test_ingested_versions_are_taken_as_they_are(spark):
    run = _run(spark)
    stored = ingest.latest_versions(run.t.meter_readings)
    again = SettlementRun(spark, run.t, materialize=False, versions=stored)
    assert len(_shuffles(again.versions)) == 1
    assert sorted(map(tuple, again.versions.select(*stored.columns).collect())) == sorted(map(tuple, stored.collect()))
