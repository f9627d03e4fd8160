"""Jobs that write their outputs: read back what they wrote."""

import tempfile

from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from wattsweep.plans import jobs
from wattsweep.plans.run import SettlementRun


def _tables(spark):
    rd = [reading(i + 1, 1, i, 0.3 + 0.05 * (i % 4), 0.25 * (i % 3)) for i in range(30)]
    rd += [reading(100 + i, 2, i, 0.5, 0.0) for i in range(10)]
    return make_tables(spark, rd, [(1, 1, "T", 1.0, "a"), (2, 1, "T", 2.0, "b")],
                       terms=[terms_row(start=0, end=100, step=50, start_date="2024-01-01",
                                        end_date="2024-01-02")])


def test_ledger_report_csv_round_trip(spark):
    run = SettlementRun(spark, _tables(spark), materialize=False)
    out_dir = tempfile.mkdtemp(prefix="ledger-")
    out = jobs.ledger_report_job(run, out_dir, csv=True)
    ledger = out["ledger"]
    back = spark.read.option("header", True).schema(ledger.schema).csv(f"{out_dir}/csv/ledger")
    assert back.count() == ledger.count() == (25 + 10) * 3     # period hours of both sites x 3 levels
    key = ["site_id", "terms_id", "ppa_percent", "ts"]
    joined = back.alias("a").join(ledger.alias("b"), key)
    assert joined.count() == ledger.count()
    assert joined.filter(F.abs(F.col("a.energy_cost") - F.col("b.energy_cost")) > 1e-6).count() == 0
    peaks = spark.read.option("header", True).csv(f"{out_dir}/csv/peak_hours").collect()
    assert len(peaks) == 2 and ";" in peaks[0]["peak_hours"]
    assert set(out) == {"ledger", "annual_summary", "cost_comparison", "peak_hours"}


def test_merge_later_deliveries_equals_one_shot_ingest(spark):
    t = _tables(spark)
    first = t.meter_readings.filter(F.col("reading_id") % 2 == 0)
    later = t.meter_readings.filter(F.col("reading_id") % 2 == 1).unionByName(
        spark.createDataFrame([reading(500, 1, 3, -1.0, 0.1, received_offset_h=50)], t.meter_readings.schema))
    stored = jobs.ingest_job(first, tempfile.mkdtemp(prefix="ingest-"))
    merged = jobs.merge_deliveries_job(stored["versions"], later, tempfile.mkdtemp(prefix="merge-"))
    whole = jobs.ingest_job(t.meter_readings.unionByName(later.filter("reading_id = 500")),
                            tempfile.mkdtemp(prefix="ingest-"))
    assert sorted(merged["clean"].collect()) == sorted(whole["clean"].collect())
    assert [r.reason for r in merged["quarantine"].collect()] == ["load_negative"]
