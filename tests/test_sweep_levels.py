"""The sweep by changes between levels against a settlement of every hour at every level."""

import random

from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from compare import assert_same_rows
from wattsweep.operators import settlement
from wattsweep.plans.run import SettlementRun


def test_sums_match_every_hour_at_every_level(spark):
    # Made-up readings with hours of no load, no sun, equal load and sun, and loads above capacity.
    rng = random.Random(8)
    share = lambda: rng.choice([0.0, 0.25, 0.5, rng.random(), rng.random(), 1.5])
    readings = [reading(100 * site + h, site, h, share(), min(1.0, share()), rng.random())
                for site in (1, 2, 3) for h in range(96)]
    readings += [reading(900 + h, 4, h, 0.5, 0.0) for h in range(30)]
    terms = [terms_row("a", 150.0, 1.0, True), terms_row("b", 90.0, 0.3, True, end=500, step=7),
             terms_row("c", 150.0, 0.0, start=30, end=30, step=1), terms_row("d", 500.0, 0.6, ef=0.2, start=5, end=95, step=45)]
    tables = make_tables(spark, readings, [(s, 1, "T", 2.0 * s, "made up") for s in (1, 2, 3, 4)],
                         {h: "PEAK" for h in range(8, 20)}, [("T", "FLAT", 100.0), ("T", "PEAK", 160.0)], terms=terms)
    run = SettlementRun(spark, tables, materialize=False)
    hourly = settlement.settle(settlement.expand_scenarios(run.hours, run.terms))
    resold = F.when(F.col("ppa_resell"), F.col("x")).otherwise(F.lit(0.0))
    want = hourly.groupBy(*settlement.SCENARIO_KEY).agg(
        F.max("d").alias("peak_grid"), F.sum("load_kwh").alias("load_sum"), F.sum("g").alias("gen_sum"),
        F.sum("used").alias("used_sum"), F.sum("u").alias("purchase_sum"), F.sum("x").alias("excess_sum"),
        F.sum(resold).alias("resold_sum"), F.sum(F.col("u") * F.col("ppa_price")).alias("ppa_gross"),
        F.sum("resale").alias("resale_sum"), F.sum(F.col("d") * F.col("rate")).alias("grid_energy"),
        F.sum(F.col("d") * F.col("emission")).alias("grid_emissions"),
        F.sum(F.col("used") * F.col("ppa_emission_factor")).alias("ppa_emissions"))
    assert_same_rows(settlement.sweep_sums(run.hours, run.terms).select(*want.columns), want, settlement.SCENARIO_KEY)


def test_no_row_per_hour_and_level(spark):
    terms = [terms_row(end=200, step=1)]
    readings = [reading(h, 1, h, (h % 7 + 1) / 8, (h % 5) / 4) for h in range(200)]
    run = SettlementRun(spark, make_tables(spark, readings, [(1, 1, "T", 1.0, "made up")], terms=terms), materialize=False)
    assert settlement.peak_candidates(run.hours).count() <= 5
    ties = settlement.peak_candidates(run.hours, ties=True)
    assert ties.filter("load < 0.875").count() == 0 and ties.filter("solar = 0").count() == 6


def test_each_month_keeps_the_hour_that_sets_its_peak(spark):
    rows = [(1, 100.0, month, load, 0.0) for month, load in ((1, 600.0), (1, 500.0), (2, 400.0), (2, 300.0))]
    hours = spark.createDataFrame(rows, "site_id long, rate double, month int, load_kwh double, solar_kwh double")
    kept = settlement.peak_candidates(hours, by=["month"]).collect()
    assert sorted((r.month, r.load_kwh) for r in kept) == [(1, 600.0), (2, 400.0)]
