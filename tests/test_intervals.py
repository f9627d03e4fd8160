"""Bills on quarter-hour readings against hand-worked numbers, on a made-up site."""

import pytest
from pyspark.sql import functions as F

from builders import make_tables, reading, terms_row
from wattsweep.plans import jobs
from wattsweep.plans.run import SettlementRun


def test_quarter_hours_set_the_demand_charge(spark, tmp_path):
    # 1 MW; 400 kWh of load and 200 kWh of solar in one hour.  Half of the load falls into the first quarter.
    tables = make_tables(spark, [reading(1, 1, 0, 0.4, 0.2)], [(1, 1, "T", 1.0, "a")], fees=[("T", 10.0)],
                         terms=[terms_row("t", price=80.0, start=0, end=200, step=100, ess=True, ess_capacity=1.0)])
    run = SettlementRun(spark, tables, materialize=False)
    shares = F.array(*[F.lit(x) for x in (0.5, 0.3, 0.1, 0.1)])
    quarters = (run.hours.select("*", F.posexplode(shares).alias("n", "share"))
                .withColumn("ts", F.col("ts") + F.expr("make_dt_interval(0, 0, n * 15)"))
                .withColumn("load_kwh", F.col("load_kwh") * F.col("share"))
                .withColumn("solar_kwh", F.col("solar_kwh") / 4).select(*run.hours.columns))
    found = {(r.ppa_percent, r.with_storage): r
             for r in jobs.interval_job(run, quarters, str(tmp_path / "out"))["bill"].collect()}
    assert {k: r.peak_grid_kw for k, r in found.items() if not k[1]} == pytest.approx(
        {(0, False): 800, (100, False): 600, (200, False): 400})
    # Grid only: 400 kWh at 100 and 800 kW at 10; the hourly mean shows 400 kW.
    assert found[0, False].total_cost == pytest.approx(48_000)
    assert found[0, False].hourly_total_cost == pytest.approx(44_000)
    # 50 kWh of solar a quarter: 150, 70, 0 and 0 kWh come from the grid, though the hour as a whole lacks 200.
    assert found[100, False].grid_cost == pytest.approx(220 * 100 + 600 * 10)
    # At double size the last two quarters each store 60 kWh, too late for the peak.
    assert found[200, True].peak_grid_kw == pytest.approx(400)
    assert all(r.total_electricity_kwh == pytest.approx(400) for r in found.values())
    # 200 kWh of solar at 80, then the grid's share: 44,000 against 48,000 at no and at double size.
    assert [k for k, r in sorted(found.items()) if r.is_optimal and not k[1]] == [(100, False)]
