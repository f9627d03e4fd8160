"""What-if settlements against hand-worked numbers and their own laws, on small made-up sites."""

from datetime import datetime

import pytest

from builders import make_tables, reading, terms_row
from wattsweep.operators import settlement
from wattsweep.plans import jobs
from wattsweep.plans.run import SettlementRun


def test_completed_year(spark, tmp_path):
    june = datetime(2024, 6, 1)
    rows = [reading(1, 1, 0, 0.2, 0.0, emission=0.4), reading(2, 1, 12, 0.6, 0.5, emission=0.6),
            reading(3, 2, 12, 0.5, 0.7, start=june), reading(4, 2, 13, 0.5, 0.3, start=june)]
    tables = make_tables(spark, rows, [(1, 1, "T", 2.0, "a"), (2, 1, "T", 1.0, "b")],
                         terms=[terms_row("a", end=20, ess=True)])
    out = jobs.annual_estimate_job(SettlementRun(spark, tables), str(tmp_path / "year"))
    hours = {r.ts: r for r in out["hours"].filter("site_id = 1").collect()}
    assert len(hours) == 8784 and sum(not r.estimated for r in hours.values()) == 2
    at = lambda month, hour: hours[datetime(2024, month, 15, hour)]
    assert hours[datetime(2024, 1, 1, 12)].load_kwh == 1200 and hours[datetime(2024, 1, 1, 12)].emission == 0.6
    assert at(3, 12).load == pytest.approx(0.6) and at(3, 5).load == pytest.approx(0.4)
    # Solar of the month at that hour, else of that hour in any month, else none.
    assert (at(6, 12).solar, at(1, 12).solar, at(3, 5).solar) == (0.7, 0.5, 0.0)
    assert at(3, 12).solar == pytest.approx(0.6) and at(3, 12).solar_kwh == pytest.approx(1200)
    assert at(3, 12).emission == pytest.approx(0.5)

    bill = out["bill"].collect()
    assert len(bill) == 2 * 2 * 3 and all(r.measured_hours == 2 and r.estimated_hours == 8782 for r in bill)
    load = sum(r.load_kwh for r in hours.values())
    none = next(r for r in bill if r.site_id == 1 and r.ppa_percent == 0 and not r.with_storage)
    assert none.total_electricity_kwh == pytest.approx(load)
    assert none.total_cost == pytest.approx(load * 100 + 1200 * 1000)
    assert sum(r.is_optimal for r in bill) == 4


def test_cost_over_the_life_of_a_contract(spark):
    tables = make_tables(spark, [reading(1, 1, 0, 0.5, 0.0)], [(1, 1, "T", 1.0, "a")], fees=[("T", 0.0)],
                         terms=[terms_row(start=0, end=0)])
    run = SettlementRun(spark, tables, materialize=False)
    rows = settlement.multiyear_settlement(run.hours, run.terms, 2025, 3, 0.1).collect()
    assert len(rows) == 3
    assert all(r.contract_cost == pytest.approx(500 * 100 * (1 + 1.1 + 1.21)) for r in rows)
