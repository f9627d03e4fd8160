"""Battery use, demand billing and what-if reports on small made-up sites with hand-worked results."""

from datetime import datetime

import numpy as np
import pytest

from builders import make_tables, reading, terms_row
from wattsweep.operators import compare, storage
from wattsweep.plans import jobs
from wattsweep.plans.run import SettlementRun

SITE = [(1, 1, "T", 1.0, "s")]


def _run(spark, readings, **terms):
    return SettlementRun(spark, make_tables(spark, readings, SITE, terms=[terms_row(**terms)]), materialize=False)


def test_battery_of_ten_kwh_goes_through_one_cycle(spark):
    # Surplus of 15 kWh, then two deficits of 5 kWh.
    run = _run(spark, [reading(1, 1, 0, 0.0, 0.015), reading(2, 1, 1, 0.005, 0.0), reading(3, 1, 2, 0.005, 0.0)],
               start=0, end=100, step=100, ess=True)
    plan = storage.storage_plan(run.eligible, run.valid_terms, [10.0])
    rows = {r.ppa_percent: r for r in storage.storage_cycles(storage.storage_totals(run.hours, plan)).collect()}
    r = rows[100]
    assert (r.ess_capacity_kwh, r.charged_kwh, r.discharged_kwh, r.cycles) == (10.0, 10.0, 10.0, 1.0)
    assert (r.hours, r.full_hours, r.empty_hours) == (3, 1, 1)
    assert (rows[0].charged_kwh, rows[0].full_hours, rows[0].empty_hours) == (0.0, 0, 3)


def test_battery_without_capacity_is_full_and_empty(spark):
    run = _run(spark, [reading(1, 1, 0, 0.5, 0.2)], start=100, end=100, step=1, ess=True, ess_capacity=0.0)
    r = storage.storage_cycles(run.storage_sums).first()
    assert (r.cycles, r.hours, r.full_hours, r.empty_hours) == (None, 1, 1, 1)


def test_blocks_of_scenarios_do_not_change_results(spark, monkeypatch):
    readings = [reading(i + 1, 1, i, 0.2 + 0.1 * (i % 3), 0.9 if i % 4 < 2 else 0.0) for i in range(12)]
    tables = make_tables(spark, readings, SITE, terms=[
        terms_row("a", start=0, end=90, step=10, ess=True), terms_row("b", start=5, end=65, step=15, ess=True)])
    run = SettlementRun(spark, tables, materialize=False)
    want = sorted(map(tuple, storage.storage_hourly(run.hours, run.plan).collect()))
    monkeypatch.setattr(storage, "BLOCK_SCENARIOS", 3)
    got = storage.storage_hourly(run.hours, run.plan)
    assert sorted(map(tuple, got.collect())) == want and len(want) == 12 * 15
    assert storage._blocks(run.plan).select("block").distinct().count() > 3


def test_demand_is_billed_on_each_months_largest_hour(spark):
    # 600 kWh in January, 200 and 400 kWh in February; the fee is 1,000 per kW.
    readings = [reading(1, 1, 0, 0.6, 0.6), reading(2, 1, 0, 0.2, 0.0, start=datetime(2024, 2, 1)),
                reading(3, 1, 1, 0.4, 0.0, start=datetime(2024, 2, 1))]
    run = _run(spark, readings, start=0, end=100, step=100, price=150.0, ess=True, ess_capacity=0.0)
    out = jobs.monthly_demand_job(run, run.run_dir)
    assert out["months"].count() == 2 * 2 * 2
    for with_storage in (False, True):
        rows = {r.ppa_percent: r for r in out["bill"].filter(f"with_storage = {with_storage}").collect()}
        assert (rows[0].grid_demand_cost, rows[0].monthly_demand_cost) == pytest.approx((600e3, 1000e3))
        assert (rows[100].grid_demand_cost, rows[100].monthly_demand_cost) == pytest.approx((400e3, 400e3))
        # 120,000 for energy at 100 a kWh; the contract replaces 600 kWh at 150 a kWh.
        assert (rows[0].total_cost, rows[0].monthly_total_cost) == pytest.approx((720e3, 1120e3))
        assert (rows[100].total_cost, rows[100].monthly_total_cost) == pytest.approx((550e3, 550e3))
        assert [rows[p].is_optimal for p in (0, 100)] == [rows[p].is_optimal_monthly for p in (0, 100)] == [False, True]


@pytest.mark.parametrize("ess", [False, True])
def test_load_duration_sorts_all_hours(spark, ess):
    loads = [0.3, 0.7, 0.7, 0.1]
    run = _run(spark, [reading(i + 1, 1, i, v, 0.0) for i, v in enumerate(loads)], start=0, end=0, step=1, ess=ess)
    rows = jobs.load_duration_job(run, run.run_dir)["duration"].orderBy("hour_rank").collect()
    assert [(r.ts.hour, r.grid_kw, r.hours_share) for r in rows] == [
        (1, 700.0, 0.25), (2, 700.0, 0.5), (0, 300.0, 0.75), (3, 100.0, 1.0)]
    assert [r.above_kwh for r in rows] == [0.0, 0.0, 800.0, 1400.0]
    assert [r.demand_saving for r in rows] == [0.0, 0.0, 400e3, 600e3]


def test_load_duration_after_battery_discharge(spark):
    # The battery takes 100 kWh of surplus at no cost and lowers the next hour from 500 to 400 kWh.
    run = _run(spark, [reading(1, 1, 0, 0.0, 0.1), reading(2, 1, 1, 0.5, 0.0)], start=100, end=100, step=1,
               ess=True, ess_capacity=1.0, ess_price=0.0)
    rows = jobs.load_duration_job(run, run.run_dir)["duration"].orderBy("hour_rank").collect()
    assert [(r.with_storage, r.ts.hour, r.grid_kw) for r in rows] == [(True, 1, 400.0), (True, 0, 0.0)]


def _results(spark, rows):
    columns = ("site_id long, terms_id string, with_storage boolean, ppa_percent int, total_cost double, "
               "total_emissions double, carbon_cost double, total_cost_with_carbon double")
    return spark.createDataFrame([(1, "t", False, *r) for r in rows], columns)


def test_carbon_price_moves_the_choice(spark):
    # Ten tonnes less for 50,000 more: worth it from 5,000 a tonne; equal costs go to the lower coverage.
    df = _results(spark, [(0, 100e3, 20e3, 0.0, 100e3), (10, 150e3, 10e3, 0.0, 150e3)])
    rows = compare.carbon_price_sensitivity(df, [0, 5000, 6000]).orderBy("carbon_price").collect()
    assert [(r.carbon_price, r.ppa_percent, r.cost_with_carbon) for r in rows] == [
        (0.0, 0, 100e3), (5000.0, 0, 200e3), (6000.0, 10, 210e3)]


def test_optimum_can_leave_carbon_out(spark):
    df = _results(spark, [(0, 100.0, 1.0, 90.0, 190.0), (10, 150.0, 0.0, 0.0, 150.0)])
    assert compare.optimal_scenario(df).first().ppa_percent == 10
    plain = compare.optimal_scenario(df, include_carbon=False).first()
    assert (plain.ppa_percent, plain.optimal_cost, plain.carbon_included) == (0, 100.0, False)
    assert [r.best for r in compare.mark_optimal(df, "best").orderBy("ppa_percent").collect()] == [False, True]


def test_battery_may_cost_what_it_saves(spark):
    # 100 kWh shifted into an hour at 100 a kWh, and 100 kW less demand at 1,000 a kW.
    run = _run(spark, [reading(1, 1, 0, 0.0, 0.2), reading(2, 1, 1, 0.5, 0.0)], start=100, end=100, step=1,
               ess=True, ess_price=0.0)
    rows = jobs.storage_investment_job(run, run.run_dir, [0, 100])["investment"].orderBy("ess_capacity_kwh").collect()
    assert [(r.ess_capacity_kwh, r.max_investment, r.investment_per_kwh) for r in rows] == [
        (0.0, 0.0, None), (100.0, pytest.approx(110e3), pytest.approx(1100.0))]


@pytest.mark.parametrize("hours", [1, 7, 100])
def test_wide_and_narrow_blocks_reach_the_same_balances(monkeypatch, hours):
    rng = np.random.default_rng(hours)
    change, capacity = rng.normal(0, 5, (hours, 6)), np.array([0.0, 1, 5, 10, 50, 1000])
    balance, want = capacity / 2, []
    for added in change:
        want.append(balance + added)
        balance = np.clip(want[-1], 0, capacity)
    for width in (1, 1000):
        monkeypatch.setattr(storage, "WIDE_BLOCK", width)
        found = np.empty_like(change)
        last = storage._reached(change, capacity / 2, capacity, found)
        np.testing.assert_allclose(found, want, atol=1e-9)
        np.testing.assert_allclose(last, balance, atol=1e-9)
