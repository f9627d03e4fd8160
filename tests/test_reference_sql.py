"""The Spark queries against independent DuckDB SQL over the shared test tables."""

import duckdb
import numpy as np
import pytest

from wattsweep.plans import queries as q
from wattsweep.plans import reference_sql as R

TABLES = ["meter_readings", "sites", "tou_grid", "season_map", "tariff_rates", "tariff_fees",
          "contract_terms"]

CASES = {
    "clean": (q.ingest_meter_readings, R.CLEAN_HOURS_SQL, ["site_id", "ts"]),
    "quarantine": (q.reading_quarantine, R.QUARANTINED_HOURS_SQL, ["site_id", "ts"]),
    "hours": (q.prepare_settlement_hours, R.SETTLEMENT_HOURS_SQL, ["site_id", "ts"]),
    "grid": (q.scenario_grid, R.SCENARIO_GRID_SQL, ["terms_id", "ppa_percent"]),
    "validate": (q.validate_contract_terms, R.VALIDATE_CONTRACT_TERMS_SQL, ["entity", "entity_id", "rule"]),
    "sweep": (q.scenario_sweep, R.SCENARIO_SWEEP_SQL, ["site_id", "terms_id", "ppa_percent"]),
    "grid_only": (q.grid_only_bill, R.GRID_ONLY_BILL_SQL, ["site_id"]),
    "ledger": (q.hourly_ledger_report, R.HOURLY_LEDGER_SQL, ["site_id", "terms_id", "ppa_percent", "ts"]),
    "balance": (q.storage_balance, R.STORAGE_BALANCE_SQL, ["site_id", "terms_id", "ppa_percent", "ts"]),
    "optimal": (q.optimal_scenario, R.OPTIMAL_NO_STORAGE_SQL, ["site_id", "terms_id", "with_storage"]),
    "rejections": (q.site_rejections, R.SITE_REJECTIONS_SQL, ["site_id"]),
    "quality": (q.reading_quality_report, R.READING_QUALITY_REPORT_SQL, ["site_id"]),
    "restatements": (q.restatement_audit, R.RESTATEMENT_AUDIT_SQL, ["site_id", "ts"]),
    "gaps": (q.reading_gap_report, R.READING_GAP_REPORT_SQL, ["site_id", "gap_start"]),
    "daily_shape": (q.daily_shape, R.DAILY_SHAPE_SQL, ["site_id", "hour"]),
    "input_review": (q.input_review_report, R.INPUT_REVIEW_REPORT_SQL, ["site_id"]),
    "calendar": (q.build_priced_calendar, R.BUILD_PRICED_CALENDAR_SQL, ["tariff_id", "ts"]),
    "rate_overview": (q.rate_overview, R.RATE_OVERVIEW_SQL, ["tariff_id"]),
    "rate_by_hour": (q.rate_by_hour, R.RATE_BY_HOUR_SQL, ["tariff_id", "hour"]),
    "annual": (q.annual_summary, R.ANNUAL_SUMMARY_SQL, ["site_id", "terms_id", "ppa_percent"]),
    "monthly": (q.monthly_scenario_summary, R.MONTHLY_SCENARIO_SUMMARY_SQL,
                ["site_id", "terms_id", "ppa_percent", "month"]),
    "period": (q.period_summary, R.PERIOD_SUMMARY_SQL, ["site_id", "terms_id"]),
    "cost_comparison": (q.cost_comparison, R.COST_COMPARISON_SQL, ["site_id", "terms_id", "ppa_percent"]),
    "select": (q.select_scenarios, R.SELECT_SCENARIOS_SQL, ["site_id", "terms_id", "ppa_percent"]),
    "savings": (q.savings_vs_baseline, R.SAVINGS_VS_BASELINE_SQL, ["site_id", "terms_id", "ppa_percent"]),
    "leading": (q.leading_intervals, R.LEADING_INTERVALS_SQL, ["site_id", "ts"]),
    "describe": (q.describe_inputs, R.DESCRIBE_INPUTS_SQL, ["site_id", "measure"]),
    "tariff_switch": (q.tariff_switch_comparison, R.TARIFF_SWITCH_COMPARISON_SQL, ["site_id", "tariff_id"]),
    "tariff_tables": (q.load_tariff_tables, R.LOAD_TARIFF_TABLES_SQL, ["tariff_id", "band", "season"]),
    "fee_projection": (q.project_contract_fees, R.PROJECT_CONTRACT_FEES_SQL, ["tariff_id", "year"]),
    "leap_day": (q.fill_leap_day, R.FILL_LEAP_DAY_SQL, ["tariff_id", "month", "day", "hour"]),
    "histogram": (q.rate_histogram, R.RATE_HISTOGRAM_SQL, ["tariff_id", "bin"]),
    "battery_size": (q.size_storage, R.SIZE_STORAGE_SQL, ["site_id", "terms_id"]),
    "rate_projection": (q.multiyear_rate_projection, R.MULTIYEAR_RATE_PROJECTION_SQL, ["tariff_id", "ts"]),
    "fee_amortization": (q.amortize_contract_fee, R.AMORTIZE_CONTRACT_FEE_SQL, ["tariff_id", "ts"]),
    "peak_hours": (q.peak_offpeak_hours, R.PEAK_OFFPEAK_HOURS_SQL, ["site_id", "terms_id"]),
}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _compare(a, b, key):
    assert len(a) == len(b)
    a = a.sort_values(key).reset_index(drop=True)
    b = b[list(a.columns)].sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            assert np.allclose(x.astype(float), y.astype(float), rtol=1e-9, atol=1e-6, equal_nan=True), c
        else:
            assert [_text(v) for v in x] == [_text(v) for v in y], c


def _text(v):
    """Comparable text of a value: arrays as lists, timestamps to the second."""
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([str(int(e)) if isinstance(e, (int, float)) or hasattr(e, "dtype") else str(e) for e in v])
    return str(v)[:19]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder, case):
    path = f"{data_root}/{folder}"
    fn, sql, key = CASES[case]
    got = fn(spark, path)
    if case == "optimal":
        got = got.filter("not with_storage")
    _compare(got.toPandas(), _duck(path).sql(sql).df(), key)
