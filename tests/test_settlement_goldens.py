"""Hand-worked settlement examples: every number below is worked from the definitions."""

import pytest

from builders import make_tables, reading, terms_row
from wattsweep.operators import compare
from wattsweep.plans.run import SettlementRun


def _run(spark, tables):
    return SettlementRun(spark, tables, materialize=False)


@pytest.fixture(scope="module")
def six_hours(spark):
    # Made-up site of 1 MW under one made-up tariff: 200% coverage, price 100, half mandatory,
    # resale at half price, battery a quarter of peak solar (250 kWh) at half price.
    loads = [0.5, 0.25, 0.25, 0.75, 0.625, 1.0]
    solars = [0.0, 0.375, 1.0, 0.5, 0.5, 0.125]
    bands = {0: "A", 1: "B", 2: "B", 3: "B", 4: "C", 5: "B"}
    rd = [reading(i + 1, 1, i, loads[i], solars[i], emission=0.5) for i in range(6)]
    t = make_tables(
        spark, rd, [(1, 10, "T", 1.0, "site")], band_by_hour=bands,
        rates=[("T", "A", 80.0), ("T", "B", 150.0), ("T", "C", 100.0), ("T", "FLAT", 120.0)],
        fees=[("T", 1000.0)],
        terms=[terms_row("g7", price=100.0, mintake=0.5, resell=True, resellrate=0.5, ef=0.125,
                         start=200, end=200, step=10, carbon=8000.0, ess=True, ess_capacity=0.25,
                         ess_price=0.5, start_date="2024-01-01", end_date="2024-01-01")])
    return _run(spark, t)


def test_no_battery_bill(six_hours):
    r = six_hours.sweep.collect()
    assert len(r) == 1
    row = r[0]
    assert row.ppa_cost == pytest.approx(243_750)
    assert row.grid_cost - row.grid_demand_cost == pytest.approx(165_000)
    assert row.grid_demand_cost == pytest.approx(750_000)
    assert row.ess_cost == 0
    assert row.total_cost == pytest.approx(1_158_750)
    assert row.total_emissions == pytest.approx(937.5)
    assert row.carbon_cost == pytest.approx(7_500)


def test_battery_bill(six_hours):
    row = six_hours.sweep_storage.collect()[0]
    assert row.ess_capacity_kwh == pytest.approx(250)
    assert row.ppa_cost == pytest.approx(256_250)
    assert row.grid_cost - row.grid_demand_cost == pytest.approx(133_750)
    assert row.grid_demand_cost == pytest.approx(625_000)
    assert row.ess_cost == pytest.approx(12_500)
    assert row.total_cost == pytest.approx(1_027_500)
    assert row.total_emissions == pytest.approx(812.5)
    assert row.carbon_cost == pytest.approx(6_500)


def test_battery_trace(six_hours):
    rows = sorted(six_hours.storage_hourly.collect(), key=lambda r: r.ts)
    assert [r.closing_soc_kwh for r in rows] == pytest.approx([0, 125, 250, 250, 125, 0])
    assert [r.resold_kwh for r in rows] == pytest.approx([0, 0, 625, 0, 0, 0])
    assert [r.grid_kwh for r in rows] == pytest.approx([500, 0, 0, 0, 0, 625])
    for r in rows:
        used = min(r.purchase_kwh, r.load_kwh)
        assert r.load_kwh == pytest.approx(used + r.discharge_kwh + r.grid_kwh)
        assert r.purchase_kwh == pytest.approx(used + r.charge_kwh + r.spill_kwh)


def test_optional_purchase_and_resale(spark):
    # 80,000 kWh load, 60,000 kWh generation, 80% mandatory, PPA cheaper than grid:
    # mandatory 48,000 and optional 12,000.  A resale case: 10,000 kWh spilled at 170 x 0.9.
    rd = [reading(1, 1, 0, 0.8, 0.6), reading(2, 1, 1, 0.0, 0.125)]
    t = make_tables(spark, rd, [(1, 10, "T", 100.0, "s")], rates=[("T", "FLAT", 200.0)],
                    terms=[terms_row(price=170.0, mintake=0.8, resell=True, resellrate=0.9,
                                     start=100, end=100, step=1)])
    led = sorted(_run(spark, t).ledger.collect(), key=lambda r: r.ts)
    assert led[0].mandatory_kwh == pytest.approx(48_000)
    assert led[0].optional_kwh == pytest.approx(12_000)
    assert led[1].excess_kwh == pytest.approx(10_000)
    assert led[1].resell_revenue == pytest.approx(1_530_000)
    assert led[1].purchase_to_load_pct is None          # nonzero over zero load
    assert led[0].excess_to_gen_pct == 0.0


def test_strict_price_comparison(spark):
    # The PPA price equals the grid rate: no optional purchase.
    rd = [reading(1, 1, 0, 0.8, 0.6)]
    t = make_tables(spark, rd, [(1, 10, "T", 100.0, "s")], rates=[("T", "FLAT", 170.0)],
                    terms=[terms_row(price=170.0, mintake=0.5, start=100, end=100, step=1)])
    assert _run(spark, t).ledger.collect()[0].optional_kwh == 0.0


def test_clamped_balance_is_path_dependent(spark):
    # Capacity 10: +15 then -5 closes at 10 then 5 (a clamped running sum would give 10, 10).
    rd = [reading(2, 1, 1, 0.005, 0.0), reading(1, 1, 0, 0.005, 0.020)]
    t = make_tables(spark, rd, [(1, 10, "T", 1.0, "s")],
                    terms=[terms_row(start=100, end=100, step=1, ess=True, ess_capacity=0.5)])
    rows = sorted(_run(spark, t).storage_hourly.collect(), key=lambda r: r.ts)
    assert [r.opening_soc_kwh for r in rows] == pytest.approx([0, 10])
    assert [r.closing_soc_kwh for r in rows] == pytest.approx([10, 5])


def test_zero_capacity_battery_equals_no_battery(spark):
    rd = [reading(i + 1, 1, i, 0.3 + 0.1 * (i % 3), 0.2 * (i % 4)) for i in range(48)]
    t = make_tables(spark, rd, [(1, 10, "T", 2.0, "s")],
                    rates=[("T", "FLAT", 120.0)],
                    terms=[terms_row(price=110.0, mintake=0.7, resell=True, ess=True,
                                     ess_capacity=0.0, start=0, end=200, step=25)])
    run = _run(spark, t)
    a = {r.ppa_percent: r for r in run.sweep.collect()}
    b = {r.ppa_percent: r for r in run.sweep_storage.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for col in ["total_cost", "ppa_cost", "grid_cost", "grid_demand_cost", "total_emissions"]:
            assert getattr(b[k], col) == pytest.approx(getattr(a[k], col), rel=1e-12)


def test_demand_charge_and_tie_break(spark):
    # No solar at all: every coverage costs the same and the lowest coverage wins.
    rd = [reading(i + 1, 1, i, 0.45, 0.0) for i in range(5)]
    t = make_tables(spark, rd, [(1, 10, "T", 100.0, "s")], fees=[("T", 8000.0)],
                    terms=[terms_row(start=0, end=50, step=25)])
    run = _run(spark, t)
    assert [r.grid_demand_cost for r in run.sweep.collect()] == pytest.approx([360_000_000] * 3)
    best = run.optimal.filter("not with_storage").collect()[0]
    assert best.ppa_percent == 0 and not best.carbon_included


def test_carbon_switch_uses_first_scenario(spark):
    # Without solar the first scenario has grid emissions, so carbon counts in the optimum.
    rd = [reading(i + 1, 1, i, 0.5, 0.3 if i % 2 else 0.0, emission=0.5) for i in range(4)]
    t = make_tables(spark, rd, [(1, 10, "T", 1.0, "s")],
                    terms=[terms_row(start=0, end=100, step=50, carbon=50_000.0, ef=0.0)])
    run = _run(spark, t)
    opt = run.optimal.filter("not with_storage").collect()[0]
    sweep = {r.ppa_percent: r for r in run.sweep.collect()}
    assert opt.carbon_included
    assert opt.optimal_cost == pytest.approx(min(r.total_cost_with_carbon for r in sweep.values()))


def test_sweep_at_zero_equals_grid_only_bill(spark):
    rd = [reading(i + 1, 1, i, 0.2 + 0.05 * (i % 5), 0.1 * (i % 3)) for i in range(30)]
    t = make_tables(spark, rd, [(1, 10, "T", 3.0, "s")], rates=[("T", "FLAT", 133.0)],
                    terms=[terms_row(start=0, end=100, step=50)])
    run = _run(spark, t)
    from wattsweep.operators import settlement
    bill = settlement.grid_only_bill(run.hours).collect()[0]
    zero = [r for r in run.sweep.collect() if r.ppa_percent == 0][0]
    assert zero.total_cost == pytest.approx(bill.total_cost, rel=1e-12)
    assert zero.total_emissions == pytest.approx(bill.emissions, rel=1e-12)


def test_cost_breakdown_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(1, "t", 0, False, 1_015_000.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1_015_000.0, 1.0, 1.015, 0.0,
          0.0, 1.015, 2.0, 0.0, 0.0, 0.0)],
        "site_id bigint, terms_id string, ppa_percent int, with_storage boolean, total_cost double, "
        "ppa_cost double, grid_cost double, grid_demand_cost double, ess_cost double, carbon_cost double, "
        "total_cost_with_carbon double, total_electricity_kwh double, total_cost_per_kwh double, "
        "ppa_cost_per_kwh double, grid_energy_cost_per_kwh double, grid_demand_cost_per_kwh double, "
        "ess_cost_per_kwh double, carbon_cost_per_kwh double, total_cost_with_carbon_per_kwh double, "
        "total_emissions double")
    df = df.withColumn("emissions_per_kwh", df.total_emissions)
    out = compare.cost_breakdown(df).collect()[0]
    assert out.total_cost_mkrw == 1.01          # 1.015 as a double lies just below 1.015
    assert out.total_cost_per_kwh == 1.01
