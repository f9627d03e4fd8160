"""Hourly settlement of PPA coverage scenarios, without a battery, and its aggregates.

Symbols per hour and scenario: ``L`` load kWh, ``r`` grid rate, ``e`` grid emission factor,
``p`` PPA price; ``g`` generation bought under the contract at this coverage, ``m`` its mandatory
take, ``o`` the optional purchase (only when the PPA is strictly cheaper than the grid), ``u``
the total purchase, ``x`` the excess over load and ``d`` the deficit bought from the grid.

Plan shape: settlement hours are paired with the broadcast terms table (a small parameter table,
counted first) and aggregated in the same code-generated stage, so only partial sums cross the
shuffle; no Python runs anywhere in it.  The sweep needs one row per hour and terms row, however many
coverage levels there are.  Reports by hour or month generate the levels with ``explode``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.functions import per_kwh, ratio_zero_safe
from wattsweep.session import broadcast_small, spread

SCENARIO_KEY = ["site_id", "terms_id", "ppa_percent"]

RESULT_COLUMNS = ["total_cost", "ppa_cost", "grid_cost", "grid_demand_cost", "ess_cost",
                  "carbon_cost", "total_cost_with_carbon", "total_electricity_kwh",
                  "total_cost_per_kwh", "ppa_cost_per_kwh", "grid_energy_cost_per_kwh",
                  "grid_demand_cost_per_kwh", "ess_cost_per_kwh", "carbon_cost_per_kwh",
                  "total_cost_with_carbon_per_kwh", "total_emissions", "emissions_per_kwh"]

SWEEP_SCHEMA = "site_id bigint, terms_id string, ppa_percent int, " + ", ".join(f"{c} double" for c in RESULT_COLUMNS)

TERMS_PARAMS = ["terms_id", "ppa_price", "ppa_mintake", "ppa_resell", "ppa_resellrate",
                "ppa_emission_factor", "carbon_price", "ess_include", "ess_capacity", "ess_price",
                "ppa_range_start", "ppa_range_end", "ppa_range_step", "period_start", "period_end"]


def sweep_terms(valid: DataFrame) -> DataFrame:
    """Valid terms rows with their parameters and coverage levels as an array (a null PPA emission
    factor counts as 0).  This is the parameter table of every sweep: one row per contract
    candidate, independent of the meter data."""
    # terms_idx: dense integer id of the row (by terms_id) so that grouping keys hash an int, not
    # a string; the window runs over this small parameter table only.
    return (valid.select(*TERMS_PARAMS)
            .withColumn("ppa_emission_factor", F.coalesce("ppa_emission_factor", F.lit(0.0)))
            .withColumn("percents", F.sequence("ppa_range_start", "ppa_range_end", "ppa_range_step"))
            .withColumn("terms_idx", F.row_number().over(Window.orderBy("terms_id")).cast("int")))


def group_scenarios(settled: DataFrame, terms: DataFrame, aggs: list,
                    extra_keys: tuple = ()) -> DataFrame:
    """Aggregate settled rows per site, terms row, coverage (and ``extra_keys``), keyed by the
    integer terms index; ``terms_id`` is joined back onto the small aggregated result."""
    ids = broadcast_small(terms.select("terms_idx", "terms_id"))
    return (settled.groupBy("site_id", "terms_idx", "ppa_percent", *extra_keys).agg(*aggs)
            .join(ids, "terms_idx").drop("terms_idx"))


def expand_scenarios(hours: DataFrame, terms: DataFrame) -> DataFrame:
    """Pair every settlement hour with every scenario: each contract candidate of the parameter
    table, at each of its coverage levels.

    The parameter table is counted before it is broadcast, so the pairing needs no shuffle of the
    hours at any scale; the coverage levels are generated with ``explode``.  The pairing, the
    settlement expressions and the partial aggregate that consumes them run in one code-generated
    stage."""
    return (hours.crossJoin(broadcast_small(terms))
            .withColumn("ppa_percent", F.explode("percents"))
            .withColumn("ppa_factor", F.col("ppa_percent") / F.lit(100.0))
            .withColumn("ppa_scenario", F.concat(F.lit("PPA"), F.col("ppa_percent").cast("string")))
            .drop("percents"))


def _flows(at: Callable[[str], F.Column], percent: F.Column) -> dict[str, F.Column]:
    """The no-battery quantities of an hour at one coverage, in an order in which each builds on those before it.
    ``at`` gives the column that holds an earlier one."""
    L, r, p, zero = F.col("load_kwh"), F.col("rate"), F.col("ppa_price"), F.lit(0.0)
    return {
        "g": F.col("solar_kwh") * percent / F.lit(100.0),
        "m": at("g") * F.col("ppa_mintake"),
        "o": F.when(p < r, F.least(at("g") - at("m"), F.greatest(L - at("m"), zero))).otherwise(zero),
        "u": at("m") + at("o"),
        "x": F.greatest(at("u") - L, zero),
        "d": F.greatest(L - at("u"), zero),
        "resale": F.when(F.col("ppa_resell"), at("x") * p * F.col("ppa_resellrate")).otherwise(zero),
        "used": F.least(at("u"), L),
    }


def settle(expanded: DataFrame) -> DataFrame:
    """Add the no-battery quantities of one hour under one scenario."""
    for name, value in _flows(F.col, F.col("ppa_percent")).items():
        expanded = expanded.withColumn(name, value)
    return expanded


def settle_levels(paired: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Add the quantities of :func:`settle` at several coverages to the same row, as ``<name>_<percent>``."""
    by_level = {p: _flows(lambda name, p=p: F.col(f"{name}_{p}"), F.lit(p)) for p in levels}
    for name in _flows(F.col, F.lit(0)):
        paired = paired.withColumns({f"{name}_{p}": flows[name] for p, flows in by_level.items()})
    return paired


def results_from_sums(sums: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The 18 result measures from per-scenario sums.

    Expects ``ppa_gross`` (Σ u·p), ``resale_sum``, ``peak_grid`` (max grid), ``grid_energy``
    (Σ grid·r), ``emissions``, ``load_sum`` (Σ L), ``ess_sum`` (Σ battery cost), ``contract_fee``
    and ``carbon_price``."""
    L = F.col("total_electricity_kwh")
    out = (sums
           .withColumn("ppa_cost", F.col("ppa_gross") - F.col("resale_sum"))
           .withColumn("grid_demand_cost",
                       F.greatest(F.lit(0.0), F.col("peak_grid")) * F.col("contract_fee"))
           .withColumn("grid_cost", F.col("grid_energy") + F.col("grid_demand_cost"))
           .withColumn("ess_cost", F.col("ess_sum"))
           .withColumn("total_cost", F.col("ppa_cost") + F.col("grid_cost") + F.col("ess_cost"))
           .withColumn("total_emissions", F.col("emissions"))
           .withColumn("carbon_cost", F.col("total_emissions") / F.lit(1000.0) * F.col("carbon_price"))
           .withColumn("total_cost_with_carbon", F.col("total_cost") + F.col("carbon_cost"))
           .withColumn("total_electricity_kwh", F.col("load_sum")))
    out = out.select(
        *SCENARIO_KEY, "total_cost", "ppa_cost", "grid_cost", "grid_demand_cost", "ess_cost",
        "carbon_cost", "total_cost_with_carbon", "total_electricity_kwh",
        per_kwh("total_cost", L).alias("total_cost_per_kwh"),
        per_kwh("ppa_cost", L).alias("ppa_cost_per_kwh"),
        per_kwh(F.col("grid_cost") - F.col("grid_demand_cost"), L).alias("grid_energy_cost_per_kwh"),
        per_kwh("grid_demand_cost", L).alias("grid_demand_cost_per_kwh"),
        per_kwh("ess_cost", L).alias("ess_cost_per_kwh"),
        per_kwh("carbon_cost", L).alias("carbon_cost_per_kwh"),
        per_kwh("total_cost_with_carbon", L).alias("total_cost_with_carbon_per_kwh"),
        "total_emissions",
        per_kwh("total_emissions", L).alias("emissions_per_kwh"),
        *(extra or []))
    return out


def _first_level_met(solar: F.Column) -> F.Column:
    """Number of the first coverage level at which ``solar`` meets the load, or the number of levels if none does."""
    L, n = F.col("load_kwh"), F.size("percents").cast("double")
    reached = (F.lit(100.0) * L / solar - F.col("ppa_range_start")) / F.col("ppa_range_step")
    return (F.when(L <= 0, F.lit(0)).when(solar <= 0, F.size("percents"))
            .otherwise(F.ceil(F.greatest(F.lit(0.0), F.least(reached, n)))).cast("int"))


def peak_candidates(hours: DataFrame, ties: bool = False, by: Sequence[str] = ()) -> DataFrame:
    """Hours that can have a site's largest grid purchase at some coverage, for each value of the columns ``by``.

    An hour never has it if another hour at the same rate has a higher load and no more solar.  With ``ties`` all
    hours that can reach the maximum stay, else one of them."""
    before = (Window.partitionBy("site_id", "rate", *by).orderBy("solar_kwh", F.desc("load_kwh"))
              .rowsBetween(Window.unboundedPreceding, -1))
    highest = F.max("load_kwh").over(before)
    beats = F.col("load_kwh") >= F.col("highest") if ties else F.col("load_kwh") > F.col("highest")
    return hours.withColumn("highest", highest).filter(F.col("highest").isNull() | beats).drop("highest")


# Sums over the hours that still buy from the grid at a level (d_), and over those whose minimum take covers the load (x_).
_BELOW = ["d_load", "d_solar", "d_load_cost", "d_solar_cost", "d_load_emission", "d_solar_emission"]
_ABOVE = ["used_load", "exact_load", "x_load", "x_solar"]


def _level_changes(hours: DataFrame, terms: DataFrame) -> DataFrame:
    """Every hour under every terms row, at each level number ``k`` at which it changes its behaviour.

    With rising coverage an hour buys ever less from the grid until solar meets its load (at level ``met``), then
    exactly its load, and then more, once the minimum take alone exceeds it (at level ``over``).  In between, every
    measure is linear in coverage, so sums of loads and solar per level hold all that is needed."""
    L, r, e, zero = F.col("load_kwh"), F.col("rate"), F.col("emission"), F.lit(0.0)
    take = F.col("solar_kwh") * F.col("ppa_mintake")
    bought = F.when(F.col("ppa_price") < r, F.col("solar_kwh")).otherwise(take)
    # Most hours change once: both levels are the same, or the second lies beyond all levels of the terms row.
    twice = (F.col("met") < F.col("over")) & (F.col("over") < F.size("percents"))
    first, exact = F.col("change") == 0, F.col("met") < F.col("over")
    at_met = lambda value: F.when(first, value).otherwise(zero)
    at_over = lambda value: F.when(first & exact, zero).otherwise(value)
    values = {"d_load": at_met(L), "d_solar": at_met(F.col("bought")), "d_load_cost": at_met(L * r),
              "d_solar_cost": at_met(F.col("bought") * r), "d_load_emission": at_met(L * e),
              "d_solar_emission": at_met(F.col("bought") * e), "used_load": at_met(L),
              "exact_load": F.when(~first, -L).when(exact, L).otherwise(zero), "x_load": at_over(L),
              "x_solar": at_over(F.col("take")), "solar": at_met(F.col("solar_kwh"))}
    return (hours.crossJoin(terms)
            .select("site_id", "terms_idx", "load_kwh", "solar_kwh", "rate", "emission", "percents", bought.alias("bought"),
                    take.alias("take"), _first_level_met(bought).alias("met"), _first_level_met(take).alias("over"))
            .select("*", F.explode(F.when(twice, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("change"))
            .select("site_id", "terms_idx", F.when(first, F.col("met")).otherwise(F.col("over")).alias("k"),
                    *[value.alias(c) for c, value in values.items()]))


def sweep_sums(hours: DataFrame, terms: DataFrame, candidates: DataFrame | None = None, n_rows: int = 0) -> DataFrame:
    """Per-scenario sums of the no-battery settlement, without a row per hour and coverage level.

    Each hour meets each terms row once and adds to the levels at which its behaviour changes; running sums over the
    levels then give every scenario.  The largest grid purchase is no sum: it is taken over
    :func:`peak_candidates` alone, or over ``candidates`` if given (at least one hour of every site).  ``n_rows`` may
    tell how many rows to expect where they are far more than scenarios, so that they spread over enough tasks.  Also
    holds the energy flows of :func:`wattsweep.operators.compare.scenario_diagnostics`."""
    terms = broadcast_small(terms)
    peaks = ((peak_candidates(hours) if candidates is None else candidates).crossJoin(terms)
             .select("*", F.posexplode("percents").alias("k", "ppa_percent"))
             .transform(settle)
             .select("site_id", "terms_idx", "k", "ppa_percent", F.col("d").alias("peak_grid"), "contract_fee",
                     "load_capacity_mw"))
    constants = ["ppa_percent", "peak_grid", "contract_fee", "load_capacity_mw"]
    levels = (_level_changes(hours, terms).unionByName(peaks, allowMissingColumns=True)
              .groupBy("site_id", "terms_idx", "k")
              .agg(*[F.max(c).alias(c) for c in constants],
                   *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in [*_BELOW, *_ABOVE, "solar"]]))
    levels = spread(levels, n_rows, "site_id", "terms_idx")
    site_terms = Window.partitionBy("site_id", "terms_idx")
    so_far = site_terms.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = site_terms.orderBy(F.desc("k")).rowsBetween(Window.unboundedPreceding, -1)
    found = levels.select(
        "site_id", "terms_idx", *constants,
        F.sum("d_load").over(site_terms).alias("load_sum"), F.sum("solar").over(site_terms).alias("solar"),
        *[F.sum(c).over(so_far).alias(c) for c in _ABOVE],
        *[F.coalesce(F.sum(c).over(later), F.lit(0.0)).alias(c) for c in _BELOW]).filter("ppa_percent is not null")

    share = F.col("ppa_percent") / F.lit(100.0)
    used = F.col("d_solar") * share + F.col("used_load")
    excess = F.greatest(F.lit(0.0), F.col("x_solar") * share - F.col("x_load"))
    left = lambda load, solar: F.greatest(F.lit(0.0), F.col(load) - F.col(solar) * share)
    prices = terms.select("terms_idx", "terms_id", "ppa_price", "ppa_resell", "ppa_resellrate", "ppa_emission_factor",
                          "carbon_price")
    return (found.join(prices, "terms_idx")
            .withColumn("used_sum", used)
            .withColumn("purchase_sum", F.greatest(F.lit(0.0), F.col("d_solar") * share + F.col("exact_load")
                                                   + F.col("x_solar") * share))
            .withColumn("excess_sum", excess)
            .withColumn("resold_sum", F.when(F.col("ppa_resell"), F.col("excess_sum")).otherwise(F.lit(0.0)))
            .withColumn("ppa_emissions", F.col("used_sum") * F.col("ppa_emission_factor"))
            .withColumn("grid_emissions", left("d_load_emission", "d_solar_emission"))
            .select(*SCENARIO_KEY, "contract_fee", "carbon_price", "load_capacity_mw", "peak_grid", "load_sum",
                    (F.col("purchase_sum") * F.col("ppa_price")).alias("ppa_gross"),
                    (F.col("resold_sum") * F.col("ppa_price") * F.col("ppa_resellrate")).alias("resale_sum"),
                    (F.col("d_load_cost") - F.col("d_solar_cost") * share).alias("grid_energy"),
                    left("d_load", "d_solar").alias("grid_sum"),
                    (F.col("ppa_emissions") + F.col("grid_emissions")).alias("emissions"),
                    F.lit(0.0).alias("ess_sum"), (F.col("solar") * share).alias("gen_sum"), "used_sum", "purchase_sum",
                    "excess_sum", "resold_sum", "ppa_emissions", "grid_emissions"))


def scenario_sweep(sums: DataFrame) -> DataFrame:
    """The 18 result measures of every eligible site x valid terms x coverage, no battery."""
    return results_from_sums(sums)


def grid_only_bill(hours: DataFrame) -> DataFrame:
    """Each eligible site's bill with no PPA and no battery under its own tariff."""
    return (hours.groupBy("site_id", "contract_fee")
            .agg(F.sum("load_kwh").alias("load_kwh"),
                 F.sum(F.col("load_kwh") * F.col("rate")).alias("energy_cost"),
                 F.max("load_kwh").alias("peak_kw"),
                 F.sum(F.col("load_kwh") * F.col("emission")).alias("emissions"))
            .withColumn("demand_cost", F.col("peak_kw") * F.col("contract_fee"))
            .select("site_id", "load_kwh", "energy_cost", "peak_kw", "demand_cost",
                    (F.col("energy_cost") + F.col("demand_cost")).alias("total_cost"), "emissions"))


def ledger_columns(s: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Hourly ledger measures of a settled, expanded frame (no battery, no demand charge).
    ``keep`` names extra input columns to carry along."""
    L = F.col("load_kwh")
    return (s.withColumn("ppa_cost", F.col("u") * F.col("ppa_price") - F.col("resale"))
            .withColumn("grid_energy_cost", F.col("d") * F.col("rate"))
            .withColumn("energy_cost", F.col("ppa_cost") + F.col("grid_energy_cost"))
            .select(
                "site_id", "terms_id", "ts",
                F.year("ts").alias("year"), F.month("ts").alias("month"),
                F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour"),
                F.dayofyear("ts").alias("day_of_year"),
                "ppa_scenario", "ppa_percent", "ppa_factor", "load_kwh",
                F.col("solar_kwh").alias("solar_base_kwh"), F.col("g").alias("ppa_gen_kwh"),
                F.col("m").alias("mandatory_kwh"), F.col("o").alias("optional_kwh"),
                F.col("u").alias("purchase_kwh"), F.col("x").alias("excess_kwh"),
                F.col("d").alias("grid_kwh"), "rate", "ppa_cost", "grid_energy_cost",
                F.col("resale").alias("resell_revenue"), "energy_cost",
                ratio_zero_safe("u", L, 100.0).alias("purchase_to_load_pct"),
                ratio_zero_safe("x", "g", 100.0).alias("excess_to_gen_pct"),
                (L * F.col("rate") - F.col("energy_cost")).alias("savings_vs_grid"),
                ratio_zero_safe("energy_cost", L).alias("cost_per_kwh"),
                *(keep or [])))


def period_filter(include_end_day: bool = False):
    """``period_start 00:00 <= ts <= period_end 00:00`` (to 23:00 with ``include_end_day``)."""
    end = F.col("period_end")
    if include_end_day:
        end = end + F.expr("INTERVAL 23 HOURS")
    return (F.col("ts") >= F.col("period_start")) & (F.col("ts") <= end)


def hourly_ledger(hours: DataFrame, terms: DataFrame, include_end_day: bool = False) -> DataFrame:
    """One row per eligible site, valid terms row, scenario and hour of the terms' period."""
    expanded = expand_scenarios(hours, terms).filter(period_filter(include_end_day))
    return ledger_columns(settle(expanded))


def monthly_scenario_summary(hours: DataFrame, terms: DataFrame) -> DataFrame:
    """Per site, terms, coverage and calendar month over all hours: energy and cost sums.

    A site's month is settled like a site of its own, so the work does not grow with the number of coverage levels."""
    by_month = hours.withColumn("site_id", F.struct("site_id", F.month("ts").alias("month")))
    # No demand charge here: any one hour of the month stands in for those that can set it.
    months = (by_month.groupBy("site_id")
              .agg(F.count(F.lit(1)).alias("hours"), *[F.max(c).alias(c) for c in (
                  "load_kwh", "solar_kwh", "rate", "contract_fee", "load_capacity_mw")]))
    return (sweep_sums(by_month, terms, months.drop("hours")).join(months.select("site_id", "hours"), "site_id")
            .withColumn("ppa_cost", F.col("ppa_gross") - F.col("resale_sum"))
            .select("site_id.site_id", "terms_id", "ppa_percent", "site_id.month", "hours",
                    F.col("load_sum").alias("load_kwh"), F.col("gen_sum").alias("ppa_gen_kwh"),
                    F.col("purchase_sum").alias("purchase_kwh"), F.col("excess_sum").alias("excess_kwh"),
                    F.col("grid_sum").alias("grid_kwh"), "ppa_cost", F.col("grid_energy").alias("grid_energy_cost"),
                    F.col("resale_sum").alias("resell_revenue"), (F.col("ppa_cost") + F.col("grid_energy")).alias("energy_cost")))


def month_peaks(hours: DataFrame, terms: DataFrame) -> DataFrame:
    """Per site, terms, coverage and calendar month: the largest grid hour and the demand fee.
    Only each month's :func:`peak_candidates` are settled."""
    months = hours.withColumn("year", F.year("ts")).withColumn("month", F.month("ts"))
    s = settle(expand_scenarios(peak_candidates(months, by=["year", "month"]), terms))
    out = group_scenarios(s, terms, [F.max("d").alias("peak_grid"), F.first("contract_fee").alias("contract_fee")],
                          extra_keys=("year", "month"))
    return out.select(*SCENARIO_KEY, "year", "month", "peak_grid", "contract_fee")


def demand_peak(hours: DataFrame, terms: DataFrame) -> DataFrame:
    """The hour that sets each no-battery scenario's demand charge: the largest grid purchase,
    its earliest hour and how many hours reach it.  Only :func:`peak_candidates` are settled."""
    s = settle(expand_scenarios(peak_candidates(hours, ties=True), terms))
    by_size = s.groupBy(*SCENARIO_KEY, "contract_fee", "d").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("ts"))
    peaks = by_size.groupBy(*SCENARIO_KEY, "contract_fee").agg(F.max(F.struct("d", "n", "ts")).alias("top"))
    positive = F.col("top.d") > 0
    return peaks.select(
        *SCENARIO_KEY, F.lit(False).alias("with_storage"), F.col("top.d").alias("peak_grid_kw"),
        F.when(positive, F.col("top.ts")).alias("peak_ts"),
        F.when(positive, F.col("top.n")).otherwise(F.lit(0)).cast("bigint").alias("peak_hours"),
        (F.col("top.d") * F.col("contract_fee")).alias("grid_demand_cost"))


def multiyear_settlement(hours: DataFrame, terms: DataFrame, start_year: int, num_years: int,
                         rate_increase: float) -> DataFrame:
    """Settle each site's observed hourly shape over future years at escalated prices.

    Each observed hour is replayed on the same month, day and hour of every year from
    ``start_year`` (Feb 29 only in leap years).  Energy rates and the demand fee grow by
    ``(1 + g) ** (year - start_year)``, exactly as the multi-year tariff projection does, and the
    demand charge is billed per year on that year's largest grid hour.  One row per site, terms,
    coverage and year; ``contract_cost`` is the total over all years."""
    if num_years < 1:
        return hours.sparkSession.createDataFrame(
            [], "site_id bigint, terms_id string, ppa_percent int, year int, load_kwh double, "
                "ppa_cost double, grid_energy_cost double, grid_demand_cost double, "
                "total_cost double, total_emissions double, total_cost_per_kwh double, "
                "contract_cost double")
    years = F.sequence(F.lit(start_year), F.lit(start_year + num_years - 1))
    growth = F.pow(F.lit(1.0) + F.lit(float(rate_increase)),
                   (F.col("year") - F.lit(start_year)).cast("double"))
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    is_feb29 = (F.month("ts") == 2) & (F.dayofmonth("ts") == 29)

    def future(rows: DataFrame) -> DataFrame:
        """Each hour in every year that has its day; a site's year is then settled like a site of its own."""
        return (rows.withColumn("year", F.explode(years))
                .filter(~is_feb29 | leap)
                .withColumn("rate", F.col("rate") * growth)
                .withColumn("contract_fee", F.col("contract_fee") * growth)
                .withColumn("site_id", F.struct("site_id", "year")))

    # Feb 29 may not hide another hour, as most years lack it.
    candidates = peak_candidates(hours.withColumn("leap_day", is_feb29), by=["leap_day"])
    return (sweep_sums(future(hours), terms, future(candidates))
            .select("site_id.site_id", "terms_id", "ppa_percent", "site_id.year", F.col("load_sum").alias("load_kwh"),
                    (F.col("ppa_gross") - F.col("resale_sum")).alias("ppa_cost"),
                    F.col("grid_energy").alias("grid_energy_cost"),
                    (F.greatest(F.lit(0.0), F.col("peak_grid")) * F.col("contract_fee")).alias("grid_demand_cost"),
                    F.col("emissions").alias("total_emissions"))
            .withColumn("total_cost", F.col("ppa_cost") + F.col("grid_energy_cost")
                        + F.col("grid_demand_cost"))
            .select(*SCENARIO_KEY, "year", "load_kwh", "ppa_cost", "grid_energy_cost",
                    "grid_demand_cost", "total_cost", "total_emissions",
                    per_kwh("total_cost", "load_kwh").alias("total_cost_per_kwh"),
                    F.sum("total_cost").over(Window.partitionBy(*SCENARIO_KEY)).alias("contract_cost")))
