"""Batteries of sites with readings over several years: years are scanned apart and agree with one scan."""

import random
from datetime import datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from compare import assert_same_rows
from wattsweep.operators import storage
from wattsweep.plans.run import SettlementRun


def test_years_are_scanned_apart(spark):
    # Made-up readings: a week around each of nine turns of the year, one year left out, and a site of a single year.
    rng = random.Random(3)
    hours = [datetime(2015 + y, 12, 28) + timedelta(hours=h) for y in range(10) if y != 4 for h in range(170)]
    rows = [reading(k, 1, 0, rng.random(), max(0.0, rng.random() * 1.6 - 0.6), rng.random(), start=ts) for k, ts in enumerate(hours)]
    rows += [reading(9000 + h, 2, h, rng.random(), rng.random()) for h in range(60)]
    terms = [terms_row("a", 90.0, 0.7, True, end=300, step=3, ess=True, ess_capacity=1.7), terms_row("b", 120.0, ess=True, carbon=5.0, ess_capacity=9.0)]
    tables = make_tables(spark, rows, [(1, 1, "T", 2.0, "made up"), (2, 1, "T", 1.0, "made up")], terms=terms)
    run = SettlementRun(spark, tables)
    parts = storage._cogrouped(run.hours, run.plan).applyInPandas(
        lambda h, p: h[:1][["site_id"]].assign(hours=len(h)), "site_id long, hours int")
    assert parts.filter("site_id = 1").agg(F.max("hours"), F.count("*")).first() == (170, 22)

    got, totals = run.storage_hourly.cache(), run.storage_sums
    # One scan over all hours: the same balance step by step.
    flows = {}
    for r in got.orderBy("ts").collect():
        flows.setdefault((r.site_id, r.terms_id, r.ppa_percent), []).append(r)
    size = {(r.site_id, r.terms_id): r.ess_capacity_kwh for r in storage.size_storage(run.hours, run.plan).collect()}
    for key, hourly in flows.items():
        balance = 0.0
        for r in hourly:
            assert np.isclose(r.opening_soc_kwh, balance, rtol=1e-9, atol=1e-6)
            balance = min(size[key[:2]], max(0.0, balance + r.excess_kwh - r.deficit_kwh))
    sums = got.groupBy("site_id", "terms_id", "ppa_percent").agg(
        F.sum("grid_kwh").alias("grid"), F.max("grid_kwh").alias("peak_grid"), F.min_by("ts", F.struct(-F.col("grid_kwh"), "ts")).alias("peak_ts"),
        F.sum("charge_kwh").alias("charge_sum"), F.sum("ess_cost").alias("ess_sum"), F.count("*").alias("hours"))
    assert_same_rows(totals.select(*[c for c in sums.columns if c != "grid"]), sums.drop("grid"), ["site_id", "terms_id", "ppa_percent"])


def test_runs_of_hours_stepped_side_by_side_equal_one_scan():
    rng = np.random.default_rng(1)
    change, capacity, want = rng.normal(size=(50, 3)), np.array([0.0, 0.5, 3.0]), [np.array([0.0, 0.2, 1.0])]
    for added in change:
        want.append(np.clip(want[-1] + added, 0.0, capacity))
    assert np.allclose(storage._balances(change, want[0], capacity), want)
