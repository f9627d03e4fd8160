"""Highest solar prices against hand-worked bills and against the sweep, on made-up sites."""

import pytest
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from wattsweep import session
from wattsweep.operators import settlement
from wattsweep.operators.breakeven import breakeven_prices
from wattsweep.plans.run import SettlementRun


def _prices(spark, rows, terms, **kw):
    tables = make_tables(spark, rows, [(1, 1, "T", 1.0, "a")], terms=terms, **kw)
    run = SettlementRun(spark, tables, materialize=False)
    return {r.terms_id: r for r in breakeven_prices(run.hours, run.valid_terms).collect()}


def test_hand_worked_prices(spark):
    # Load 500 kWh at rate 50, then 500 kWh at rate 100; solar 400 kWh in both hours; no demand fee.
    rows = [reading(1, 1, 0, 0.5, 0.4), reading(2, 1, 1, 0.5, 0.4)]
    found = _prices(spark, rows, [terms_row("all", price=60.0, mintake=1.0, start=100, end=100),
                                  terms_row("half", price=60.0, mintake=0.5, start=100, end=100),
                                  terms_row("none", price=60.0, mintake=0.0, start=100, end=100)],
                    band_by_hour={0: "LOW"}, rates=[("T", "FLAT", 100.0), ("T", "LOW", 50.0)], fees=[("T", 0.0)])
    assert found["all"].grid_only_cost == pytest.approx(75_000)
    # 800 kWh replace grid energy worth 60,000.
    assert found["all"].breakeven_price == pytest.approx(75, rel=1e-6)
    assert found["all"].price_margin == pytest.approx(15, rel=1e-5)
    # From 50 on, 200 kWh replace energy at 50 and 400 kWh at 100: 50,000 / 600.
    assert found["half"].breakeven_price == pytest.approx(50_000 / 600, rel=1e-6)
    assert found["none"].breakeven_price is None and found["none"].price_margin is None


def test_no_price_is_low_enough_or_none_too_high(spark):
    # Solar only in an hour without load: every price above 0 adds to the bill.
    wasted = [reading(1, 1, 0, 0.0, 0.4), reading(2, 1, 1, 0.5, 0.0)]
    terms = [terms_row("t", start=0, end=100, step=100)]
    assert _prices(spark, wasted, terms)["t"].breakeven_price == pytest.approx(0, abs=1e-5)
    assert _prices(spark, [reading(1, 1, 0, 0.5, 0.0)], terms)["t"].breakeven_price is None


def test_sweep_at_the_limit_costs_what_the_grid_does(spark, data_root):
    run = SettlementRun.from_folder(spark, f"{data_root}/sf0.001")
    found = breakeven_prices(run.hours, run.valid_terms).persist()
    sweep = run.sweep.filter("ppa_percent > 0").select(*settlement.SCENARIO_KEY, "total_cost")
    rows = found.join(sweep, settlement.SCENARIO_KEY).collect()
    assert len(rows) == found.count() == sweep.count() > 0
    for r in rows:
        if r.price_margin is None or r.price_margin > 0:
            assert r.total_cost <= r.grid_only_cost * (1 + 2e-9)
        elif r.price_margin < 0:
            assert r.total_cost > r.grid_only_cost
    # Settled at just below and just above the price found, the bill lies on either side of the grid's.
    some = found.filter("ppa_percent = 100 and breakeven_price > 0").select("site_id", "terms_id", "breakeven_price", "grid_only_cost")
    terms = run.terms.select("*").withColumn("percents", F.array(F.lit(100)))
    for factor, within in ((1 - 1e-6, True), (1 + 1e-6, False)):
        paired = (run.hours.join(some, "site_id").join(terms, "terms_id").withColumn("ppa_percent", F.lit(100))
                  .withColumn("ppa_price", F.col("breakeven_price") * factor))
        cost = (F.sum(F.col("u") * F.col("ppa_price") - F.col("resale") + F.col("d") * F.col("rate"))
                + F.max(F.col("d") * F.col("contract_fee")))
        bills = settlement.settle(paired).groupBy("site_id", "terms_id", "grid_only_cost").agg(cost.alias("cost")).collect()
        assert bills and all((b.cost <= b.grid_only_cost * (1 + 1e-9)) == within for b in bills)


def test_rows_spread_over_more_tasks_as_they_grow(spark, monkeypatch):
    rows = [reading(i + 1, 1, i, 0.5, 0.1 * i) for i in range(8)]
    tables = make_tables(spark, rows, [(1, 1, "T", 1.0, "a")], terms=[
        terms_row("all", mintake=1.0, start=0, end=90, step=10), terms_row("half", mintake=0.5, start=0, end=90, step=10)])
    run = SettlementRun(spark, tables, materialize=False)
    want = sorted(map(tuple, breakeven_prices(run.hours, run.valid_terms).collect()))
    monkeypatch.setattr(session, "TASK_ROWS", 3)
    found = breakeven_prices(run.hours, run.valid_terms)
    # One rate; ten levels for the terms that leave no choice, and twice ten for the others.
    assert found._jdf.queryExecution().executedPlan().toString().count(", 10), REPARTITION_BY_NUM") >= 2
    assert sorted(map(tuple, found.collect())) == want and len(want) == 18
