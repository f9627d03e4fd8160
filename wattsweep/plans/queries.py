"""The library's queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.  Queries whose job has
write steps run them into a fresh folder below the session's work root and return the written
result read back, so what is returned is what a downstream reader of the job would see.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.operators import (
    breakeven, compare, ingest, invoices, profile, report, settlement, storage, tariff, terms, weather)
from wattsweep.plans import jobs
from wattsweep.plans.run import SettlementRun
from wattsweep.sources import read_meter_readings, read_tables
from wattsweep.session import new_run_dir

# Default projection parameters of the multi-year queries.
PROJECTION_START_YEAR = 2025
PROJECTION_YEARS = 3
PROJECTION_RATE_INCREASE = 0.03

# Carbon prices in KRW per tonne and battery sizes in kWh that the what-if queries try.
CARBON_PRICES = range(0, 100_001, 10_000)
BATTERY_SIZES_KWH = (500, 1_000, 2_000, 5_000, 10_000, 20_000, 50_000)
# Shares of generation that must be bought, strictest first, in contract talks.
MIN_TAKES = (1.0, 0.8, 0.5)


def _run(spark: SparkSession, data_dir: str, **kw) -> SettlementRun:
    return SettlementRun.from_folder(spark, data_dir, **kw)


# ---- readings -----------------------------------------------------------------------------
def ingest_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly series: latest delivery per site and hour, bad hours quarantined."""
    out = jobs.ingest_job(read_meter_readings(spark, data_dir), new_run_dir(spark, "ingest"))
    return out["clean"]


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).quarantine


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return ingest.reading_quality_report(r.t.meter_readings, r.quarantine)


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.restatement_audit(read_meter_readings(spark, data_dir))


def reading_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.reading_gap_report(_run(spark, data_dir).clean)


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.late_delivery_report(read_meter_readings(spark, data_dir))


# ---- tariffs ------------------------------------------------------------------------------
def load_tariff_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.tariff_tables_job(read_tables(spark, data_dir), new_run_dir(spark, "tariff-tables"))
    return out["rates"]


def build_priced_calendar(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    out = jobs.priced_calendar_job(_run(spark, data_dir, year=year), new_run_dir(spark, "calendar"))
    return out["calendar"]


def rate_overview(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return profile.rate_overview(_run(spark, data_dir).priced_calendar(year))


def rate_by_hour(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    return profile.rate_by_hour(_run(spark, data_dir).priced_calendar(year))


def rate_histogram(spark: SparkSession, data_dir: str, year: int = 2024, bins: int = 50) -> DataFrame:
    return profile.rate_histogram(_run(spark, data_dir).priced_calendar(year), bins)


def fill_leap_day(spark: SparkSession, data_dir: str, base_year: int = 2024) -> DataFrame:
    return tariff.fill_leap_day(_run(spark, data_dir).priced_calendar(base_year))


def multiyear_rate_projection(spark: SparkSession, data_dir: str, base_year: int = 2024,
                              start_year: int = PROJECTION_START_YEAR,
                              num_years: int = PROJECTION_YEARS,
                              rate_increase: float = PROJECTION_RATE_INCREASE,
                              annualised_contract: bool = False) -> DataFrame:
    out = jobs.projection_job(_run(spark, data_dir), new_run_dir(spark, "projection"), base_year,
                              start_year, num_years, rate_increase, annualised_contract)
    return out["rates"]


def project_contract_fees(spark: SparkSession, data_dir: str,
                          start_year: int = PROJECTION_START_YEAR,
                          num_years: int = PROJECTION_YEARS,
                          rate_increase: float = PROJECTION_RATE_INCREASE) -> DataFrame:
    return tariff.project_contract_fees(spark, read_tables(spark, data_dir).tariff_fees,
                                        start_year, num_years, rate_increase)


def amortize_contract_fee(spark: SparkSession, data_dir: str, base_year: int = 2024,
                          start_year: int = PROJECTION_START_YEAR,
                          num_years: int = PROJECTION_YEARS,
                          rate_increase: float = PROJECTION_RATE_INCREASE) -> DataFrame:
    r = _run(spark, data_dir)
    template = tariff.fill_leap_day(r.priced_calendar(base_year))
    rates = tariff.project_rates(spark, template, start_year, num_years, rate_increase)
    fees = tariff.project_contract_fees(spark, r.t.tariff_fees, start_year, num_years, rate_increase)
    return tariff.amortize_contract_fee(rates, fees)


# ---- terms and sites ----------------------------------------------------------------------
def validate_contract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).violations


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.scenario_grid_report(_run(spark, data_dir).valid_terms)


def prepare_settlement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.settlement_hours_job(_run(spark, data_dir, materialize_hours=False),
                                    new_run_dir(spark, "hours"))
    return out["hours"]


def site_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).rejections


# ---- sweeps -------------------------------------------------------------------------------
def scenario_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.sweep_job(_run(spark, data_dir), new_run_dir(spark, "sweep"), storage=False)
    return out["results"]


def scenario_sweep_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.sweep_job(_run(spark, data_dir), new_run_dir(spark, "sweep-storage"), storage=True)
    return out["results_storage"]


def grid_only_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.grid_only_bill(_run(spark, data_dir).hours)


def invoice_true_up(spark: SparkSession, data_dir: str, invoice_day: int = 5) -> DataFrame:
    """Monthly energy charges as invoiced and as they stand after late and restated readings."""
    r = _run(spark, data_dir)
    return invoices.invoice_true_up(r.hours, invoices.invoiced_readings(r.t.meter_readings, invoice_day))


def monthly_scenario_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return settlement.monthly_scenario_summary(r.hours, r.terms)


def demand_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    a = settlement.demand_peak(r.hours, r.terms)
    b = r.storage_sums.select(
        "site_id", "terms_id", "ppa_percent", F.lit(True).alias("with_storage"),
        F.greatest(F.lit(0.0), F.col("peak_grid")).alias("peak_grid_kw"), "peak_ts", "peak_hours",
        (F.greatest(F.lit(0.0), F.col("peak_grid")) * F.col("contract_fee")).alias("grid_demand_cost"))
    return a.unionByName(b)


def size_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return storage.size_storage(r.hours, r.plan)


def storage_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).storage_balances


def storage_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage.storage_flows(_run(spark, data_dir).storage_hourly)


def storage_cycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery throughput and hours full or empty per scenario, to judge battery sizing."""
    return storage.storage_cycles(_run(spark, data_dir).storage_sums)


def storage_investment_run(spark: SparkSession, data_dir: str,
                           sizes_kwh: Sequence[float] = BATTERY_SIZES_KWH) -> DataFrame:
    """The most that a battery of each size may cost per site and terms."""
    out = jobs.storage_investment_job(_run(spark, data_dir), new_run_dir(spark, "investment"), sizes_kwh)
    return out["investment"]


def breakeven_price_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest solar price at which each contract size costs a site no more than the grid alone."""
    r = _run(spark, data_dir)
    return breakeven.breakeven_prices(r.hours, r.valid_terms)


def weather_risk_run(spark: SparkSession, data_dir: str, draws: int = 500, seed: int = 0) -> DataFrame:
    """How far each coverage's bill may move with the weather, from rearranged sunny and cloudy days."""
    r = _run(spark, data_dir)
    return weather.weather_risk(r.hours, r.eligible, r.terms, draws, seed)


def annual_estimate_run(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Bills of a whole year for every site, so that sites metered for a week or for months compare."""
    return jobs.annual_estimate_job(_run(spark, data_dir, year=year), new_run_dir(spark, "annual-estimate"))["bill"]


def scenario_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    sums = settlement.sweep_sums(r.hours, r.terms)
    return (compare.scenario_diagnostics(sums, False)
            .unionByName(compare.scenario_diagnostics(r.storage_sums, True)))


def multiyear_contract_settlement(spark: SparkSession, data_dir: str,
                                  start_year: int = PROJECTION_START_YEAR,
                                  num_years: int = PROJECTION_YEARS,
                                  rate_increase: float = PROJECTION_RATE_INCREASE) -> DataFrame:
    r = _run(spark, data_dir)
    return settlement.multiyear_settlement(r.hours, r.terms, start_year, num_years, rate_increase)


# ---- comparisons --------------------------------------------------------------------------
def optimal_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).optimal


def curve_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.curve_minima(_run(spark, data_dir).tagged)


def storage_savings_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return compare.storage_savings_curve(r.sweep, r.sweep_storage)


def cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.cost_comparison(_run(spark, data_dir).sweep)


def cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.cost_breakdown(_run(spark, data_dir).tagged)


def best_offer_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.best_offer_per_site(_run(spark, data_dir).tagged)


def account_portfolio_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return compare.account_portfolio_optimum(r.chosen, r.t.sites)


def fleet_optimum_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.fleet_optimum_distribution(_run(spark, data_dir).optimal)


def select_scenarios(spark: SparkSession, data_dir: str,
                     percents: Sequence[int] = (0, 50, 100, 150, 200)) -> DataFrame:
    return compare.select_scenarios(_run(spark, data_dir).sweep, percents)


def savings_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare.savings_vs_baseline(_run(spark, data_dir).sweep)


def monthly_demand_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with the demand charge taken monthly, beside those with one charge for the whole time."""
    return jobs.monthly_demand_job(_run(spark, data_dir), new_run_dir(spark, "monthly-demand"))["bill"]


def carbon_price_sensitivity(spark: SparkSession, data_dir: str,
                             prices: Sequence[float] = CARBON_PRICES) -> DataFrame:
    """The cheapest coverage at each carbon price."""
    return compare.carbon_price_sensitivity(_run(spark, data_dir).tagged, prices)


def site_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's hours sorted by grid purchase at its best offer."""
    return jobs.load_duration_job(_run(spark, data_dir), new_run_dir(spark, "load-duration"))["duration"]


def tariff_switch_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return profile.tariff_switch_comparison(r.clean, r.t.sites, r.quarantine, r.usable_lookup)


def coverage_sweep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.coverage_sweep_job(_run(spark, data_dir), new_run_dir(spark, "coverage-run"))
    return out["summary"]


# ---- detail period ------------------------------------------------------------------------
def hourly_ledger_report(spark: SparkSession, data_dir: str, include_end_day: bool = False,
                         csv: bool = False) -> DataFrame:
    out = jobs.ledger_report_job(_run(spark, data_dir, include_end_day=include_end_day),
                                 new_run_dir(spark, "ledger-report"), csv=csv)
    return out["ledger"]


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.annual_summary(_run(spark, data_dir).ledger)


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.period_summary(_run(spark, data_dir).period)


def peak_offpeak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.peak_offpeak_hours(_run(spark, data_dir).period)


def ledger_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _run(spark, data_dir)
    return report.ledger_wide(r.hours, r.terms, report.coverage_levels(r.terms))


# ---- profiles -----------------------------------------------------------------------------
def daily_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_shape(_run(spark, data_dir).clean)


def input_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.input_review_job(_run(spark, data_dir), new_run_dir(spark, "input-review"))
    return out["overview"]


def describe_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_inputs(_run(spark, data_dir).hours)


def describe_inputs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe_inputs(_run(spark, data_dir).hours, approx=True)


def leading_intervals(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return profile.leading_intervals(_run(spark, data_dir).hours, n)
