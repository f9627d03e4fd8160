"""Small hand-made input tables for tests.  All sites, tariffs and readings here are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from wattsweep.sources import Tables
from wattsweep.sources.schemas import SCHEMAS, MONTH_COLUMNS

T0 = datetime(2024, 1, 1)
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def reading(rid, site, hour, load, solar, emission=0.5, received_offset_h=1, account=1,
            source="meter_feed", start=T0):
    ts = start + timedelta(hours=hour)
    received = (ts + timedelta(hours=received_offset_h)).replace(tzinfo=timezone.utc)
    return (rid, site, account, ts, load, solar, emission, received, source)


def terms_row(terms_id="t", price=100.0, mintake=1.0, resell=False, resellrate=0.9, ef=0.0,
              start=0, end=200, step=10, carbon=0.0, ess=False, ess_capacity=0.5, ess_price=0.5,
              start_date="2024-01-01", end_date="2024-01-31", max_days=31):
    return (terms_id, price, mintake, resell, resellrate, ef, start, end, step, carbon, ess,
            ess_capacity, ess_price, start_date, end_date, max_days)


def make_tables(spark: SparkSession, readings, sites, band_by_hour=None, rates=None, fees=None,
                terms=None, season="winter") -> Tables:
    """Tables with one TOU band per hour of day (same for every month) and one season.

    ``band_by_hour`` maps hour -> band (default 'FLAT'); ``rates`` is a list of
    ``(tariff_id, band, rate)`` applied to all three season columns."""
    band_by_hour = band_by_hour or {}
    tou = [tuple([h] + [band_by_hour.get(h, "FLAT")] * 12) for h in range(24)]
    seasons = [(m, season) for m in MONTH_NAMES]
    rates = rates if rates is not None else [("T", "FLAT", 100.0)]
    rate_rows = [(t, b, r, r, r) for t, b, r in rates]
    fees = fees if fees is not None else [("T", 1000.0)]
    terms = terms if terms is not None else [terms_row()]

    def df(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    return Tables(df("meter_readings", readings), df("sites", sites), df("tou_grid", tou),
                  df("season_map", seasons), df("tariff_rates", rate_rows), df("tariff_fees", fees),
                  df("contract_terms", terms))


assert len(MONTH_COLUMNS) == 12
