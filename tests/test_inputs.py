"""Ingestion, tariff, terms and site checks on small made-up tables."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from wattsweep.functions import strict_date
from wattsweep.operators import ingest, tariff, terms
from wattsweep.plans.run import SettlementRun


def test_latest_version_wins_and_copies_count_once(spark):
    rows = [
        reading(1, 1, 0, 0.5, 0.1, received_offset_h=1),
        reading(1, 1, 0, 0.5, 0.1, received_offset_h=1),          # exact copy
        reading(5, 1, 0, 0.7, 0.2, received_offset_h=30, source="correction"),
        reading(3, 1, 1, 0.4, 0.0, received_offset_h=2),
        reading(4, 1, 1, float("nan"), 0.0, received_offset_h=9),  # bad restatement wins
        reading(6, 1, 2, -0.1, 0.0, received_offset_h=2),
        reading(7, 1, 2, 0.3, 0.0, received_offset_h=2),           # same arrival: larger id wins
    ]
    df = spark.createDataFrame(rows, make_tables(spark, rows, []).meter_readings.schema)
    clean, quarantine = ingest.ingest(df)
    got = {r.ts.hour: r for r in clean.collect()}
    assert set(got) == {0, 2}
    assert got[0].reading_id == 5 and got[0].load == 0.7
    assert got[2].reading_id == 7
    q = quarantine.collect()
    assert len(q) == 1 and q[0].reason == "load_nan" and math.isnan(q[0].load)
    # Order and repeated deliveries do not matter.
    shuffled = df.unionByName(df).orderBy(F.rand(7))
    assert sorted(ingest.ingest(shuffled)[0].collect()) == sorted(clean.collect())


def test_quarantine_reason_order(spark):
    rows = [reading(1, 1, 0, None, -1.0), reading(2, 1, 1, -1.0, None), reading(3, 1, 2, 2.0, float("nan")),
            reading(4, 1, 3, 1.5, 0.0)]
    df = make_tables(spark, rows, []).meter_readings
    reasons = {r.ts.hour: r.reason for r in ingest.quarantined_hours(ingest.latest_versions(df)).collect()}
    assert reasons == {0: "load_missing", 1: "load_negative", 2: "solar_nan"}   # load above 1 is fine


def test_restatement_audit_and_quality(spark):
    rows = [reading(1, 1, 0, 0.5, 0.1, received_offset_h=1), reading(1, 1, 0, 0.5, 0.1, received_offset_h=1),
            reading(2, 1, 0, 0.6, 0.1, received_offset_h=5), reading(3, 1, 3, 0.6, 0.1)]
    df = make_tables(spark, rows, []).meter_readings
    audit = ingest.restatement_audit(df).collect()
    assert len(audit) == 1 and audit[0].versions == 2
    assert (audit[0].first_reading_id, audit[0].valid_reading_id) == (1, 2)
    quality = ingest.reading_quality_report(df, ingest.ingest(df)[1]).collect()[0]
    assert (quality.deliveries, quality.repeated, quality.hours, quality.restated_hours) == (4, 1, 2, 1)
    assert quality.missing_hours == 2
    gaps = ingest.reading_gap_report(ingest.ingest(df)[0]).collect()
    assert [(g.gap_start.hour, g.gap_end.hour, g.hours) for g in gaps] == [(1, 2, 2)]


def test_calendar_sizes_and_leap_day(spark):
    assert tariff.year_hours(spark, 2023).count() == 8760
    assert tariff.year_hours(spark, 2024).count() == 8784
    t = make_tables(spark, [], [])
    lookup = tariff.usable_lookup(tariff.rate_lookup(t.tou_grid, t.season_map, t.tariff_rates), t.tariff_fees)
    cal23 = tariff.priced_calendar(spark, lookup, 2023)
    template = tariff.fill_leap_day(cal23)
    assert template.count() == 8784
    assert template.filter("month = 2 and day = 29").count() == 24
    projected = tariff.project_rates(spark, tariff.fill_leap_day(tariff.priced_calendar(spark, lookup, 2024)),
                                     2025, 2, 0.5)
    assert projected.filter("year = 2025").count() == 8760
    assert projected.filter("month(ts) = 2 and dayofmonth(ts) = 29").count() == 0
    rates = {r.year: r.rate for r in projected.filter("hour(ts) = 0 and dayofyear(ts) = 1").collect()}
    assert rates == {2025: 100.0, 2026: 150.0}
    fees = tariff.project_contract_fees(spark, t.tariff_fees, 2024, 3, 0.5).collect()
    assert sorted(r.contract_fee for r in fees) == [1000.0, 1500.0, 2250.0]
    assert tariff.project_contract_fees(spark, t.tariff_fees, 2024, 0, 0.5).count() == 0


def test_unusable_tariffs(spark):
    t = make_tables(spark, [], [], band_by_hour={12: "PEAK"},
                    rates=[("T", "FLAT", 100.0), ("T", "PEAK", 200.0), ("NOFEE", "FLAT", 1.0),
                           ("NOFEE", "PEAK", 1.0), ("HOLE", "FLAT", 1.0)],
                    fees=[("T", 1.0), ("HOLE", 1.0), ("ONLYFEE", 2.0)])
    lookup = tariff.rate_lookup(t.tou_grid, t.season_map, t.tariff_rates)
    bad = {(r.tariff_id, r.reason) for r in tariff.unusable_tariffs(lookup, t.tariff_fees).collect()}
    assert bad == {("NOFEE", "no_fee"), ("HOLE", "missing_rate"), ("ONLYFEE", "missing_rate")}


def test_every_terms_rule_fires(spark):
    rows = [
        terms_row("neg_start", start=-10), terms_row("reversed", start=100, end=50),
        terms_row("zero_step", step=0), terms_row("free", price=0.0), terms_row("take", mintake=1.2),
        terms_row("resell", resellrate=-0.1), terms_row("cap", ess_capacity=-1.0),
        terms_row("essp", ess_price=-0.5), terms_row("feb30", start_date="2024-02-30"),
        terms_row("spaces", start_date=" 2024-01-01"), terms_row("order", start_date="2024-05-20", end_date="2024-05-01"),
        terms_row("long", end_date="2024-03-31"), terms_row("ok"),
        terms_row("multi", start=-1, step=0, mintake=2.0, start_date="2024/01/01"),
    ]
    t = make_tables(spark, [], [(1, 1, "T", 0.0, "s"), (2, 1, "T", float("nan"), "s"), (3, 1, "T", 5.0, "s")],
                    terms=rows)
    v = {(r.entity_id, r.rule) for r in terms.validate_contract_terms(t.contract_terms, t.sites).collect()}
    assert {rule for _, rule in v} == {
        "range_start_negative", "range_end_before_start", "step_not_positive", "price_not_positive",
        "mintake_out_of_range", "resellrate_out_of_range", "ess_capacity_negative", "ess_price_negative",
        "date_invalid", "end_before_start", "period_too_long", "capacity_not_positive"}
    assert {rule for tid, rule in v if tid == "multi"} == {
        "range_start_negative", "step_not_positive", "mintake_out_of_range", "date_invalid"}
    assert ("spaces", "date_invalid") in v
    assert {tid for tid, rule in v if rule == "capacity_not_positive"} == {"1", "2"}
    assert [r.terms_id for r in terms.valid_terms(t.contract_terms).collect()] == ["ok"]


def test_scenario_grid_stops_at_end(spark):
    t = make_tables(spark, [], [], terms=[terms_row(start=0, end=25, step=10)])
    g = terms.scenario_grid_report(terms.valid_terms(t.contract_terms)).orderBy("ppa_percent").collect()
    assert [(r.ppa_percent, r.ppa_scenario, r.scenario_count) for r in g] == [
        (0, "PPA0", 3), (10, "PPA10", 3), (20, "PPA20", 3)]
    assert g[1].ppa_factor == 0.1


def test_strict_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), ("2024-1-01",), ("2024-01-01 ",)], "d string")
    assert [r.x for r in df.select(strict_date("d").alias("x")).collect()] == [
        datetime(2024, 2, 29).date(), None, None, None]


def test_site_rejections_and_eligibility(spark):
    rd = [reading(1, 1, 0, 0.5, 0.1), reading(2, 2, 0, 0.5, 0.1), reading(3, 3, 0, -1.0, 0.1),
          reading(4, 9, 0, 0.5, 0.1), reading(5, 4, 0, 0.5, 0.1), reading(6, 6, 12, 0.5, 0.1)]
    sites = [(1, 1, "T", 1.0, "ok"), (2, 1, "T ", 1.0, "padded tariff"), (3, 1, "T", 1.0, "bad reading"),
             (4, 1, "T", 0.0, "zero cap"), (5, 1, "T", 1.0, "no readings"), (6, 1, "HOLE", 1.0, "hole")]
    t = make_tables(spark, rd, sites, band_by_hour={12: "PEAK"},
                    rates=[("T", "FLAT", 100.0), ("T", "PEAK", 150.0), ("HOLE", "FLAT", 100.0)],
                    fees=[("T", 1.0), ("HOLE", 1.0)])
    run = SettlementRun(spark, t, materialize=False)
    rej = {r.site_id: (list(r.reasons), r.bad_hours) for r in run.rejections.collect()}
    assert rej == {2: (["unknown_tariff"], 0), 3: (["bad_reading", "no_readings"], 1),
                   4: (["bad_capacity"], 0), 5: (["no_readings"], 0), 6: (["missing_rate"], 0),
                   9: (["unknown_site"], 0)}
    hours = run.hours.collect()
    assert [h.site_id for h in hours] == [1]
    assert hours[0].load_kwh == pytest.approx(500.0)


def test_rec_price_curve(spark):
    rows = tariff.rec_price_curve(spark, 2024, 2026, 100.0, 0.5).orderBy("year").collect()
    assert [(r.year, r.value) for r in rows] == [(2024, 100.0), (2025, 150.0), (2026, 225.0)]
    assert tariff.rec_price_curve(spark, 2026, 2024, 100.0, 0.5).count() == 0


def test_lateness_is_measured_from_the_end_of_the_hour(spark):
    rows = [reading(1, 1, 0, 0.5, 0.1, received_offset_h=3), reading(2, 1, 5, 0.5, 0.1, received_offset_h=49)]
    df = make_tables(spark, rows, []).meter_readings
    r = ingest.late_delivery_report(df).collect()[0]
    assert (r.deliveries, r.min_late_hours, r.max_late_hours, r.later_than_1d) == (2, 2.0, 48.0, 1)


def test_run_from_ingested_versions_equals_run_from_raw(spark):
    rd = [reading(i + 1, 1, i, 0.4, 0.1 * (i % 3)) for i in range(10)] + [reading(50, 9, 0, 0.5, 0.1)]
    t = make_tables(spark, rd, [(1, 1, "T", 1.0, "s")])
    versions = ingest.latest_versions(t.meter_readings)
    a = SettlementRun(spark, t, materialize=False)
    b = SettlementRun(spark, t, materialize=False, versions=versions)
    assert sorted(a.sweep.collect()) == sorted(b.sweep.collect())
    assert sorted(a.rejections.collect()) == sorted(b.rejections.collect())


def test_position_alignment_ignores_timestamps(spark):
    # Made-up site whose readings start on Jan 2 at 05:00: by position its first hour takes the
    # rate of Jan 1 00:00, by timestamp the rate of its own hour.
    band = {0: "NIGHT", 5: "DAWN"}
    rd = [reading(i + 1, 1, i, 0.5, 0.0, start=datetime(2024, 1, 2, 5)) for i in range(3)]
    t = make_tables(spark, rd, [(1, 1, "T", 1.0, "s")], band_by_hour=band,
                    rates=[("T", "FLAT", 100.0), ("T", "NIGHT", 50.0), ("T", "DAWN", 70.0)])
    by_ts = sorted(SettlementRun(spark, t, materialize=False).hours.collect(), key=lambda r: r.ts)
    by_pos = sorted(SettlementRun(spark, t, materialize=False, align="position").hours.collect(),
                    key=lambda r: r.ts)
    assert [r.rate for r in by_ts] == [70.0, 100.0, 100.0]
    assert [r.rate for r in by_pos] == [50.0, 100.0, 100.0]
