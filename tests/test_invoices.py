"""Invoice corrections on a made-up site with late, restated and repeated readings."""

import pytest

from builders import make_tables, reading
from wattsweep.operators.invoices import invoice_true_up, invoiced_readings
from wattsweep.plans.run import SettlementRun

# Hours from the first hour of January to the moment at which January is invoiced.
INVOICED_AT = 35 * 24


def test_late_restated_and_bad_readings_are_corrected(spark):
    readings = [
        reading(1, 1, 0, 0.5, 0.0), reading(1, 1, 0, 0.5, 0.0),                  # delivered twice
        reading(2, 1, 1, 0.2, 0.0), reading(3, 1, 1, 0.3, 0.0, received_offset_h=INVOICED_AT),
        reading(4, 1, 2, 0.1, 0.0, received_offset_h=INVOICED_AT - 2),           # on the dot: too late
        reading(5, 1, 3, None, 0.0), reading(6, 1, 3, 0.4, 0.0, received_offset_h=INVOICED_AT),
        reading(7, 1, 31 * 24, 0.5, 0.0),                                       # February
    ]
    tables = make_tables(spark, readings, [(1, 1, "T", 1.0, "s")])
    run = SettlementRun(spark, tables, materialize=False)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
    try:
        rows = invoice_true_up(run.hours, invoiced_readings(tables.meter_readings)).orderBy("month").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    january, february = rows
    assert (january.invoiced_hours, january.final_hours, january.changed_hours) == (2, 4, 3)
    assert (january.invoiced_kwh, january.final_kwh) == pytest.approx((700.0, 1300.0))
    assert january.correction == pytest.approx(60e3)
    assert (february.invoiced_hours, february.changed_hours, february.correction) == (1, 0, 0.0)
