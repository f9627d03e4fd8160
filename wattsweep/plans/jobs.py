"""Jobs with outputs: each writes its tables below ``out_dir`` and returns them, read back.

Written tables are the lineage cut between stages of a long run: a lost executor re-runs tasks of
the current stage only, never the whole chain back to the raw deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.operators import compare, ingest, profile, report, settlement, storage, tariff, what_if
from wattsweep.plans.run import SettlementRun
from wattsweep.sources import Tables, Upload, save, write_csv

HOUR_ORDER = ["site_id", "ts"]


def write_versions(versions: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write a versions table (latest delivery per hour, good or bad) and the clean series and
    quarantine derived from it.  As :func:`ingest.latest_versions` leaves them, both are hash-clustered by site
    (whole sites per file, at most one row per site and hour) and sorted by site and hour."""
    v = save(versions, f"{out_dir}/versions", sort_by=HOUR_ORDER)
    return {
        "versions": v,
        "clean": save(ingest.clean_hours(v), f"{out_dir}/clean", sort_by=HOUR_ORDER),
        "quarantine": save(ingest.quarantined_hours(v), f"{out_dir}/quarantine"),
    }


def ingest_job(readings: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Raw deliveries -> versions, clean series keyed by site and hour, and quarantine.

    The versions table is what later deliveries merge into (:func:`merge_deliveries_job`)."""
    return write_versions(ingest.latest_versions(readings), out_dir)


def merge_deliveries_job(stored_versions: DataFrame, new_readings: DataFrame,
                         out_dir: str) -> dict[str, DataFrame]:
    """Merge later deliveries into a stored versions table, writing a new version of the clean
    series and quarantine; the stored inputs are left as they are."""
    return write_versions(ingest.merge_versions(stored_versions, new_readings), out_dir)


def tariff_tables_job(t: Tables, out_dir: str) -> dict[str, DataFrame]:
    """Raw tariff sheets -> long bands, seasons, rates and fees tables."""
    return {
        "bands": save(tariff.tou_bands(t.tou_grid), f"{out_dir}/bands"),
        "seasons": save(tariff.seasons(t.season_map), f"{out_dir}/seasons"),
        "rates": save(tariff.rates_long(t.tariff_rates), f"{out_dir}/rates"),
        "fees": save(t.tariff_fees, f"{out_dir}/fees"),
    }


def priced_calendar_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Priced calendar of usable tariffs for ``run.year`` and the unusable tariffs with reasons."""
    return {
        "unusable": save(run.unusable_tariffs, f"{out_dir}/unusable_tariffs"),
        # No folder per tariff: an empty id would come back as null from a folder's name.
        "calendar": save(run.priced_calendar(), f"{out_dir}/calendar", sort_by=["tariff_id", "ts"]),
    }


def projection_job(run: SettlementRun, out_dir: str, base_year: int, start_year: int,
                   num_years: int, rate_increase: float, annualised_contract: bool) -> dict[str, DataFrame]:
    """Multi-year tariff projection, the yearly fees and optionally their hourly share."""
    spark = run.spark
    template = tariff.fill_leap_day(run.priced_calendar(base_year))
    rates = save(tariff.project_rates(spark, template, start_year, num_years, rate_increase),
                 f"{out_dir}/rates", partition_by=["year"])
    fees = save(tariff.project_contract_fees(spark, run.t.tariff_fees, start_year, num_years,
                                             rate_increase), f"{out_dir}/fees")
    out = {"rates": rates, "fees": fees}
    if annualised_contract:
        out["fee_hourly"] = save(tariff.amortize_contract_fee(rates, fees), f"{out_dir}/fee_hourly",
                                 partition_by=["year"])
    return out


def settlement_hours_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Settlement-ready hours partitioned by site (hash-partitioned on ``site_id``, so every file
    holds whole sites, sorted by site and hour; a site's hours are bounded by its data window)
    and the rejected sites."""
    return {
        "rejections": save(run.rejections, f"{out_dir}/site_rejections"),
        "hours": save(run.hours, f"{out_dir}/hours", cluster_by=["site_id"], sort_by=HOUR_ORDER),
    }


def sweep_job(run: SettlementRun, out_dir: str, storage: bool) -> dict[str, DataFrame]:
    """Write the results table keyed by site, terms and coverage (with or without battery)."""
    order = ["site_id", "terms_id", "ppa_percent"]
    if storage:
        return {"results_storage": save(run.sweep_storage, f"{out_dir}/results_storage", sort_by=order)}
    return {"results": save(run.sweep, f"{out_dir}/results", sort_by=order)}


def upload_job(upload: Upload, sites: DataFrame, contract_terms: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Settle sites from uploaded CSV files: the bad lines with their reasons, rejected sites, and the sweep.

    A bad line excludes its site, as its bill would lack an hour."""
    hours = save(upload.hours, f"{out_dir}/hours")
    run = SettlementRun(sites.sparkSession, Tables(hours, sites, contract_terms=contract_terms, **upload.tariffs),
                        versions=hours)
    return {"bad_lines": save(upload.bad_lines, f"{out_dir}/bad_lines"),
            "rejections": save(run.rejections, f"{out_dir}/site_rejections"),
            **sweep_job(run, out_dir, storage=False)}


def coverage_sweep_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """The full analysis run: validation, quarantine, rejections, both sweeps and the optimum
    summary.  Results are written first and the summary is built from the written tables."""
    out = {
        "violations": save(run.violations, f"{out_dir}/violations"),
        "quarantine": save(run.quarantine, f"{out_dir}/quarantine"),
        "rejections": save(run.rejections, f"{out_dir}/site_rejections"),
        "results": save(run.sweep, f"{out_dir}/results"),
        "results_storage": save(run.sweep_storage, f"{out_dir}/results_storage"),
    }
    tagged = compare.tag_results(out["results"], out["results_storage"])
    chosen = compare.chosen_results(compare.optimal_scenario(tagged), tagged)
    out["summary"] = save(compare.optimum_summary(chosen, run.storage_terms_ids), f"{out_dir}/optimum_summary")
    return out


def monthly_demand_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Each scenario's largest grid hour and demand charge per month, and the bills under both billing rules."""
    plain = settlement.month_peaks(run.hours, run.terms).withColumn("with_storage", F.lit(False))
    battery = storage.storage_month_peaks(run.hours, run.plan).withColumn("with_storage", F.lit(True))
    months = save(plain.unionByName(battery)
                  .withColumn("demand_cost", F.greatest(F.lit(0.0), F.col("peak_grid")) * F.col("contract_fee")),
                  f"{out_dir}/monthly_demand")
    return {"months": months,
            "bill": save(compare.monthly_demand_bill(run.tagged, months), f"{out_dir}/demand_bill")}


def storage_investment_job(run: SettlementRun, out_dir: str, sizes_kwh: Sequence[float]) -> dict[str, DataFrame]:
    """Results of every scenario with a battery of each size, and what each battery may cost at most."""
    plan = storage.storage_plan(run.eligible, run.valid_terms, sizes_kwh)
    sized = save(storage.scenario_sweep_storage(storage.storage_totals(run.hours, plan)),
                 f"{out_dir}/results_by_size")
    return {"results": sized,
            "investment": save(compare.storage_investment(run.sweep, sized), f"{out_dir}/investment")}


def interval_job(run: SettlementRun, readings: DataFrame, out_dir: str, per_hour: int = 4) -> dict[str, DataFrame]:
    """Settle readings taken ``per_hour`` times an hour, beside the bills that hourly readings give.

    ``readings`` has the columns of ``run.hours`` with the energy of each interval.  The demand charge is on the
    mean power of the interval with the largest grid purchase, which hourly means can hide."""
    readings = save(readings, f"{out_dir}/readings")
    in_kw = F.greatest(F.lit(0.0), F.col("peak_grid")) * F.lit(float(per_hour))

    def settled(sums: DataFrame, with_storage: bool) -> DataFrame:
        return (settlement.results_from_sums(sums.withColumn("peak_grid", in_kw), extra=["peak_grid"])
                .withColumn("with_storage", F.lit(with_storage)))

    battery = storage.storage_totals(readings, run.plan)
    results = save(settled(settlement.sweep_sums(readings, run.terms), False).unionByName(settled(battery, True)),
                   f"{out_dir}/interval_results")
    key = [*settlement.SCENARIO_KEY, "with_storage"]
    hourly = run.tagged.select(*key, F.col("total_cost").alias("hourly_total_cost"))
    bill = (compare.mark_optimal(results, "is_optimal").join(hourly, key)
            .select(*key, "total_cost", "ppa_cost", "grid_cost", "grid_demand_cost", "ess_cost", "carbon_cost",
                    "total_cost_with_carbon", "total_electricity_kwh", "total_emissions",
                    F.col("peak_grid").alias("peak_grid_kw"), "hourly_total_cost", "is_optimal"))
    return {"results": results, "bill": save(bill, f"{out_dir}/bill")}


def annual_estimate_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Every hour of ``run.year`` per site, estimated where it was not measured, and the year's bill of every scenario."""
    hours = save(what_if.completed_year(run.hours, run.usable_lookup, run.year), f"{out_dir}/completed_hours")
    sites = hours.groupBy("site_id").agg(F.count_if(~F.col("estimated")).alias("measured_hours"),
                                         F.count_if("estimated").alias("estimated_hours"))
    battery = storage.storage_totals(hours, storage.storage_plan(sites, run.valid_terms))
    results = save(compare.tag_results(settlement.scenario_sweep(settlement.sweep_sums(hours, run.terms)),
                                       storage.scenario_sweep_storage(battery)), f"{out_dir}/results")
    bill = (compare.mark_optimal(results, "is_optimal").join(sites, "site_id")
            .select("site_id", "terms_id", "ppa_percent", "with_storage", "measured_hours", "estimated_hours",
                    "total_cost", "ppa_cost", "grid_cost", "grid_demand_cost", "ess_cost", "carbon_cost",
                    "total_cost_with_carbon", "total_electricity_kwh", "total_cost_per_kwh", "total_emissions",
                    "is_optimal"))
    return {"hours": hours, "bill": save(bill, f"{out_dir}/annual_bill")}


def load_duration_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Each site's best offer, and its hours at that offer sorted by grid purchase."""
    fees = run.hours.groupBy("site_id").agg(F.first("contract_fee").alias("contract_fee"))
    offers = save(compare.best_offer_per_site(run.tagged)
                  .select("site_id", "terms_id", "with_storage", "ppa_percent").join(fees, "site_id"),
                  f"{out_dir}/offers")
    choice = offers.drop("contract_fee")
    plain = settlement.settle(run.hours.join(
        choice.filter(~F.col("with_storage")).join(run.terms, "terms_id"), "site_id"))
    plan = (run.plan.join(choice.filter("with_storage"), ["site_id", "terms_id"])
            .withColumn("ppa_range_start", F.col("ppa_percent")).withColumn("ppa_range_end", F.col("ppa_percent")))
    battery = storage.storage_hourly(run.hours, plan, ["grid_kwh"])
    grid = (plain.select("site_id", "ts", F.col("d").alias("grid_kwh"))
            .unionByName(battery.select("site_id", "ts", "grid_kwh")))
    return {"offers": offers,
            "duration": save(compare.load_duration(grid, offers), f"{out_dir}/load_duration")}


def ledger_report_job(run: SettlementRun, out_dir: str, csv: bool = False) -> dict[str, DataFrame]:
    """Detail run: hourly ledger (partitioned by year and month), annual summary, cost comparison
    and peak-hour report; each also as CSV with a header when ``csv`` is set."""
    ledger = save(run.ledger, f"{out_dir}/ledger", partition_by=["year", "month"])
    out = {
        "ledger": ledger,
        "annual_summary": save(report.annual_summary(ledger), f"{out_dir}/annual_summary"),
        "cost_comparison": save(compare.cost_comparison(run.sweep), f"{out_dir}/cost_comparison"),
        "peak_hours": save(report.peak_offpeak_hours(run.period), f"{out_dir}/peak_hours"),
    }
    if csv:
        for name, df in out.items():
            write_csv(df, f"{out_dir}/csv/{name}")
    return out


def input_review_job(run: SettlementRun, out_dir: str) -> dict[str, DataFrame]:
    """Review run before analysis: per-site overview plus profile side outputs."""
    calendar = run.priced_calendar()
    return {
        "daily_shape": save(profile.daily_shape(run.clean), f"{out_dir}/daily_shape"),
        "rate_overview": save(profile.rate_overview(calendar), f"{out_dir}/rate_overview"),
        "rate_by_hour": save(profile.rate_by_hour(calendar), f"{out_dir}/rate_by_hour"),
        "rate_histogram": save(profile.rate_histogram(calendar), f"{out_dir}/rate_histogram"),
        "describe": save(profile.describe_inputs(run.hours), f"{out_dir}/describe_inputs"),
        "leading": save(profile.leading_intervals(run.hours, 24), f"{out_dir}/leading_intervals"),
        "overview": save(profile.pattern_overview(run.clean), f"{out_dir}/overview"),
    }
