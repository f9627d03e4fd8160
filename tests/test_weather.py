"""Bills over rearranged days against the exact distribution of a site with few days."""

import itertools
import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from compare import assert_same_rows
from wattsweep.operators import settlement, weather
from wattsweep.plans.run import SettlementRun

KEY = ["site_id", "terms_id", "ppa_percent"]


def test_draws_follow_the_exact_distribution(spark):
    # Made-up readings: four days at the end of January, one of February; some hours are missing.
    rng = random.Random(2)
    readings = [reading(h, 1, 27 * 24 + h, rng.random(), rng.random() * (h // 24 % 3) / 2) for h in range(120) if h % 11]
    readings += [reading(1000 + h, 2, h, 0.5, 0.0) for h in range(30)]
    terms = [terms_row("a", 90.0, 0.5, True, end=160, step=40), terms_row("b", 120.0, end=100, step=50)]
    tables = make_tables(spark, readings, [(1, 1, "T", 1.0, "made up"), (2, 1, "T", 1.0, "made up")],
                         {h: "PEAK" for h in range(9, 18)}, [("T", "FLAT", 80.0), ("T", "PEAK", 150.0)], [("T", 50.0)], terms)
    run = SettlementRun(spark, tables)
    got = weather.weather_risk(run.hours, run.eligible, run.terms, 2000, 7).cache()
    assert_same_rows(got.select(*KEY, "total_cost"), run.sweep.select(*KEY, "total_cost"), KEY)
    shuffled = weather.weather_risk(run.hours.orderBy(F.rand(1)), run.eligible, run.terms, 2000, 7)
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, got.collect()))

    site = run.hours.filter("site_id = 1").toPandas().set_index("ts").sort_index()
    days = sorted(set(site.index.date))
    rows = []
    for k, donors in enumerate(itertools.product(days[:4], repeat=4)):
        for ts, hour in site.iterrows():
            day = dict(zip(days, [*donors, days[4]]))[ts.date()]
            other = ts.replace(month=day.month, day=day.day)
            rows.append((k, ts.to_pydatetime(), hour.load_kwh, float(site.solar_kwh.get(other, hour.solar_kwh)), hour.rate, hour.contract_fee))
    every = spark.createDataFrame(rows, "site_id long, ts timestamp_ntz, load_kwh double, solar_kwh double, rate double, contract_fee double")
    sums = settlement.sweep_sums(every.withColumn("emission", F.lit(0.0)).withColumn("load_capacity_mw", F.lit(1.0)), run.terms)
    exact = settlement.scenario_sweep(sums).toPandas()
    best = exact.loc[exact.groupby(["site_id", "terms_id"]).total_cost.idxmin()]
    for r in got.filter("site_id = 1").collect():
        costs = exact[(exact.terms_id == r.terms_id) & (exact.ppa_percent == r.ppa_percent)].total_cost
        assert abs(r.mean_cost - costs.mean()) <= 5 * costs.std() / 2000 ** 0.5 + 1e-6
        for p, cost in ((0.1, r.p10_cost), (0.5, r.p50_cost), (0.9, r.p90_cost)):
            low, high = np.quantile(costs, [max(0, p - 0.05), min(1, p + 0.05)])
            assert low - 1e-6 <= cost <= high + 1e-6
        assert abs(r.best_share - ((best.terms_id == r.terms_id) & (best.ppa_percent == r.ppa_percent)).sum() / 256) < 0.05
    for r in got.filter("ppa_percent = 0 or site_id = 2").collect():
        assert r.total_cost == r.mean_cost == r.p50_cost


def test_contracts_are_settled_side_by_side(monkeypatch):
    # Made-up hours of two days.  A day of all contracts is settled at once, and each as if it were alone.
    ts = pd.Timestamp("2024-01-01") + pd.to_timedelta(np.arange(48), unit="h")
    hours = pd.DataFrame({"site_id": 1, "ts": ts, "load_kwh": 5.0 + np.arange(48) % 7, "solar_kwh": np.arange(48) % 24 // 2.0,
                          "rate": np.where(np.arange(48) % 24 < 12, 80.0, 150.0), "contract_fee": 10.0})
    plan = pd.DataFrame([("a", 100.0, 1.0, False, 0.9, [0, 100, 200]), ("b", 90.0, 0.5, True, 0.9, [50, 250])],
                        columns=["terms_id", "ppa_price", "ppa_mintake", "ppa_resell", "ppa_resellrate", "percents"])
    alone = pd.concat([weather._site_risk(hours, plan[i:i + 1], 20, 3) for i in range(2)], ignore_index=True)
    days, settle_day = [], weather._settle_day
    monkeypatch.setattr(weather, "_settle_day", lambda *a: days.append(1) or settle_day(*a))
    pd.testing.assert_frame_equal(weather._site_risk(hours, plan, 20, 3), alone)
    assert len(days) == 2
