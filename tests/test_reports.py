"""Period, ranking and profile reports on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from wattsweep.operators import compare, profile, report, tariff
from wattsweep.plans.run import SettlementRun


def _january(spark, **terms_kw):
    rd = [reading(i + 1, 1, i, 0.5, 0.2 if 8 <= i % 24 <= 16 else 0.0) for i in range(744)]
    return make_tables(spark, rd, [(1, 1, "T", 1.0, "s")],
                       terms=[terms_row(start=0, end=100, step=100, **terms_kw)])


def test_period_ends_at_midnight_of_end_day(spark):
    t = _january(spark)
    assert SettlementRun(spark, t, materialize=False).ledger.filter("ppa_percent = 0").count() == 721
    run = SettlementRun(spark, t, include_end_day=True, materialize=False)
    assert run.ledger.filter("ppa_percent = 0").count() == 744


def test_flat_tariff_peak_hours(spark):
    run = SettlementRun(spark, _january(spark, price=60.0), materialize=False)
    row = report.peak_offpeak_hours(run.period).collect()[0]
    assert list(row.peak_hours) == list(range(12))
    assert list(row.offpeak_hours) == list(range(12, 24))
    assert row.peak_savings_per_kwh == pytest.approx(40.0)
    summary = report.period_summary(run.period).collect()[0]
    assert summary.hours == 721 and summary.days == pytest.approx(721 / 24)


def test_annual_summary_plus_demand_equals_sweep_over_same_hours(spark):
    t = _january(spark, end_date="2024-01-31")
    run = SettlementRun(spark, t, include_end_day=True, materialize=False)
    annual = {r.ppa_percent: r for r in report.annual_summary(run.ledger).collect()}
    sweep = {r.ppa_percent: r for r in run.sweep.collect()}
    for pct, s in sweep.items():
        assert annual[pct].energy_cost + s.grid_demand_cost == pytest.approx(s.total_cost, rel=1e-12)


def test_histogram_and_rate_profiles(spark):
    t = make_tables(spark, [], [], band_by_hour={h: "PEAK" for h in range(9, 18)},
                    rates=[("T", "FLAT", 100.0), ("T", "PEAK", 150.0), ("F", "FLAT", 90.0), ("F", "PEAK", 90.0)],
                    fees=[("T", 1.0), ("F", 2.0)])
    lookup = tariff.usable_lookup(tariff.rate_lookup(t.tou_grid, t.season_map, t.tariff_rates), t.tariff_fees)
    cal = tariff.priced_calendar(spark, lookup, 2024)
    hist = profile.rate_histogram(cal, 50)
    flat = hist.filter("tariff_id = 'F'").collect()
    assert [(r.bin, r.hours, r.bin_lower, r.bin_upper) for r in flat] == [(1, 8784, 90.0, 90.0)]
    tiered = {r.bin: r.hours for r in hist.filter("tariff_id = 'T'").collect()}
    assert len(tiered) == 50 and tiered[1] == 366 * 15 and tiered[50] == 366 * 9
    over = {r.tariff_id: r for r in profile.rate_overview(cal).collect()}
    assert over["T"].hours == 8784 and over["T"].days == 366.0
    by_hour = {r.hour: r.avg_rate for r in profile.rate_by_hour(cal).filter("tariff_id = 'T'").collect()}
    assert by_hour[9] == 150.0 and by_hour[8] == 100.0


def test_correlation_classes(spark):
    rows = [(1, i, float(i), float(i)) for i in range(5)] + [(2, i, float(i), 0.0) for i in range(5)] \
        + [(3, i, float(i), float(-i)) for i in range(5)]
    df = spark.createDataFrame(rows, "site_id bigint, h int, load double, solar double")
    out = {r.site_id: r for r in profile.pattern_overview(df.withColumn("ts", F.lit(None))).collect()}
    assert out[1].correlation_class == "strong" and out[1].correlation == pytest.approx(1.0)
    assert out[2].correlation is None and out[2].correlation_class == "weak"
    assert out[3].correlation_class == "negative"


def test_exact_and_approximate_quartiles(spark):
    rows = [(1, float(v), 0.0, 0.0, 0.0) for v in [1, 2, 3, 4, 10]]
    df = spark.createDataFrame(rows, "site_id bigint, load double, solar double, emission double, rate double")
    exact = {r.measure: r for r in profile.describe_inputs(df).collect()}
    assert (exact["load"].q25, exact["load"].q50, exact["load"].q75) == (2.0, 3.0, 4.0)
    assert exact["load"].std_value == pytest.approx(3.5355339059327378)
    approx = {r.measure: r for r in profile.describe_inputs(df, approx=True).collect()}
    assert approx["load"].q50 in {2.0, 3.0, 4.0}


def test_ledger_wide_has_ten_measures_per_level(spark):
    run = SettlementRun(spark, _january(spark), materialize=False)
    wide = report.ledger_wide(run.hours, run.terms, report.coverage_levels(run.terms))
    assert wide.count() == 721
    assert {"ppa_gen_0pct", "total_cost_100pct", "grid_purchase_100pct", "resell_revenue_0pct"} <= set(wide.columns)
    assert len([c for c in wide.columns if c.endswith("pct")]) == 10 * 2
    row = wide.orderBy("ts").first()
    led = {r.ppa_percent: r for r in run.ledger.filter(F.col("ts") == row.ts).collect()}
    assert row.total_cost_100pct == led[100].energy_cost and row.ppa_gen_0pct == 0.0


def test_ledger_wide_looks_levels_up_once_per_terms_row(spark, data_root):
    run = SettlementRun.from_folder(spark, f"{data_root}/sf0.001")
    levels = report.coverage_levels(run.terms)
    plan = report.ledger_wide(run.hours, run.terms, levels)._jdf.queryExecution().optimizedPlan()
    shown = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(shown)
    spark.conf.set(shown, "5000")
    try:
        assert plan.toString().count("array_contains(") == len(levels)
    finally:
        spark.conf.set(shown, before)


def test_ledger_wide_holds_the_ledger(spark, data_root):
    run = SettlementRun.from_folder(spark, f"{data_root}/sf0.001")
    levels = report.coverage_levels(run.terms)
    wide = report.ledger_wide(run.hours, run.terms, levels)
    names = {"ppa_gen": "ppa_gen_kwh", "optional_ppa": "optional_kwh", "grid_purchase": "grid_kwh",
             "resell_revenue": "resell_revenue", "total_cost": "energy_cost"}
    long = wide.select("site_id", "terms_id", "ts", F.explode(F.array(*[
        F.struct(F.lit(p).alias("ppa_percent"), *[F.col(f"{a}_{p}pct").alias(b) for a, b in names.items()])
        for p in levels])).alias("level")).select("site_id", "terms_id", "ts", "level.*").filter("ppa_gen_kwh is not null")
    ledger = run.ledger.select(*long.columns)
    assert ledger.count() == long.count() > 0
    assert ledger.exceptAll(long).count() == 0


def test_accounts_and_fleet_at_their_optima(spark):
    # Made-up optima: sites 1 and 2 belong to account 7, site 3 to account 8.
    sites = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "site_id long, account_id long")
    rows = [(1, "t", False, 50, 100.0, 110.0, 5.0, 10.0), (2, "t", False, 50, 300.0, 330.0, 15.0, 30.0),
            (3, "t", False, 0, 80.0, 80.0, 2.0, 0.0), (3, "t", True, 100, 70.0, 75.0, 1.0, 20.0)]
    chosen = spark.createDataFrame(rows, "site_id long, terms_id string, with_storage boolean, ppa_percent int, total_cost double, "
                                         "total_cost_with_carbon double, total_emissions double, total_electricity_kwh double")
    accounts = {(r.account_id, r.with_storage): tuple(r)[3:] for r in compare.account_portfolio_optimum(chosen, sites).collect()}
    assert accounts[7, False] == (2, 400.0, 440.0, 20.0, 40.0, 10.0)
    assert accounts[8, False][:5] == (1, 80.0, 80.0, 2.0, 0.0)
    assert accounts[8, True] == (1, 70.0, 75.0, 1.0, 20.0, 3.5)
    fleet = {(r.with_storage, r.ppa_percent): (r.sites, r.share) for r in compare.fleet_optimum_distribution(chosen).collect()}
    assert fleet == {(False, 50): (2, pytest.approx(2 / 3)), (False, 0): (1, pytest.approx(1 / 3)), (True, 100): (1, 1.0)}


def test_multiyear_settlement_escalates_rates_and_fee(spark):
    from datetime import datetime

    from wattsweep.operators import settlement

    # Made-up site with hours on Feb 28 and Feb 29, 2024; the PPA costs more than the grid and
    # nothing is mandatory, so the bill is the grid bill.
    rd = [reading(1, 1, 0, 0.5, 0.3, start=datetime(2024, 2, 28, 12)),
          reading(2, 1, 24, 0.75, 0.3, start=datetime(2024, 2, 28, 12))]
    t = make_tables(spark, rd, [(1, 1, "T", 1.0, "s")], rates=[("T", "FLAT", 100.0)], fees=[("T", 1000.0)],
                    terms=[terms_row(price=500.0, mintake=0.0, start=0, end=0, step=1)])
    run = SettlementRun(spark, t, materialize=False)
    rows = {r.year: r for r in settlement.multiyear_settlement(run.hours, run.terms, 2027, 2, 0.1).collect()}
    assert set(rows) == {2027, 2028}
    # 2027 is a common year: only the Feb 28 hour settles; 2028 is a leap year: both hours.
    assert rows[2027].load_kwh == 500.0 and rows[2028].load_kwh == 1250.0
    assert rows[2027].grid_energy_cost == pytest.approx(500 * 100.0)
    assert rows[2027].grid_demand_cost == pytest.approx(500 * 1000.0)
    assert rows[2028].grid_energy_cost == pytest.approx(1250 * 110.0)
    assert rows[2028].grid_demand_cost == pytest.approx(750 * 1100.0)
    assert rows[2028].total_cost == pytest.approx(1250 * 110.0 + 750 * 1100.0)


def test_approximate_quartiles_are_actual_values_near_the_exact_rank(spark, data_root):
    import math

    from wattsweep.plans import queries

    folder = f"{data_root}/sf0.001"
    run = SettlementRun.from_folder(spark, folder, materialize=False)
    approx = {(r.site_id, r.measure): r for r in queries.describe_inputs_approx(spark, folder).collect()}
    exact = {(r.site_id, r.measure): r for r in queries.describe_inputs(spark, folder).collect()}
    assert approx.keys() == exact.keys() and approx
    values = {}
    for h in run.hours.collect():
        for m in ("load", "solar", "emission", "rate"):
            values.setdefault((h.site_id, m), []).append(getattr(h, m))
    for key, a in approx.items():
        vals = sorted(values[key])
        n = len(vals)
        assert (a.n, a.min_value, a.max_value) == (exact[key].n, exact[key].min_value, exact[key].max_value)
        assert math.isclose(a.mean_value, exact[key].mean_value, rel_tol=1e-9)
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            assert q in vals
            target = 1 + (n - 1) * p
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)
