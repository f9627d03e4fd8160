"""Optima, rankings and side-by-side comparisons over sweep results.

Results tables are small (sites x scenarios); every operator here is a grouped aggregate or a
join on the scenario key, with ``min_by`` over a struct ordering for deterministic tie-breaks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.functions import per_kwh, round_half_even
from wattsweep.operators.settlement import RESULT_COLUMNS, SCENARIO_KEY

VARIANT_KEY = ["site_id", "terms_id", "with_storage"]


def tag_results(sweep: DataFrame, sweep_storage: DataFrame | None) -> DataFrame:
    """Both result tables in one frame with a ``with_storage`` flag."""
    a = sweep.select(*SCENARIO_KEY, F.lit(False).alias("with_storage"), *RESULT_COLUMNS)
    if sweep_storage is None:
        return a
    b = sweep_storage.select(*SCENARIO_KEY, F.lit(True).alias("with_storage"), *RESULT_COLUMNS)
    return a.unionByName(b)


def _is_least(key: Sequence[str], measure: str):
    """Whether a row has the least ``measure`` of its group.

    Equal costs can differ in their last digits, as they are sums taken in different orders; values
    within a billionth of the least count as equal to it."""
    least = F.min(measure).over(Window.partitionBy(*key))
    return F.coalesce(F.col(measure) <= least + F.abs(least) * F.lit(1e-9), F.lit(False))


def _with_ties(df: DataFrame, key: Sequence[str], *measures: str) -> DataFrame:
    return df.select("*", *[_is_least(key, m).alias(f"least_{m}") for m in measures])


def _argmin(value, measure):
    """``value`` at the lowest coverage among the rows with the least ``measure``."""
    return F.min_by(value, F.when(F.col(f"least_{measure}"), F.col("ppa_percent")))


def optimal_scenario(tagged: DataFrame, key: Sequence[str] = VARIANT_KEY,
                     include_carbon: bool = True) -> DataFrame:
    """Cheapest coverage per ``key``: site, terms and battery variant.  Carbon counts only when the
    lowest-coverage scenario of the group carries a carbon cost, and never without ``include_carbon``."""
    agg = (_with_ties(tagged, key, "total_cost", "total_cost_with_carbon").groupBy(*key)
           .agg(F.min_by("carbon_cost", "ppa_percent").alias("first_carbon"),
                _argmin(F.struct("ppa_percent", "total_cost"), "total_cost").alias("by_cost"),
                _argmin(F.struct("ppa_percent", "total_cost_with_carbon"),
                        "total_cost_with_carbon").alias("by_carbon")))
    included = F.lit(include_carbon) & F.coalesce(F.col("first_carbon") > 0, F.lit(False))
    return agg.select(
        *key,
        F.when(included, F.col("by_carbon.ppa_percent")).otherwise(F.col("by_cost.ppa_percent"))
        .alias("ppa_percent"),
        F.when(included, F.col("by_carbon.total_cost_with_carbon"))
        .otherwise(F.col("by_cost.total_cost")).alias("optimal_cost"),
        included.alias("carbon_included"))


def mark_optimal(tagged: DataFrame, name: str, cost: str = "total_cost") -> DataFrame:
    """Add ``name``: whether :func:`optimal_scenario` would choose the row, were ``cost`` its total cost."""
    group = Window.partitionBy(*VARIANT_KEY)
    carbon = F.when(F.min_by("carbon_cost", "ppa_percent").over(group) > 0, F.col("carbon_cost"))
    return (tagged.withColumn("compared", F.col(cost) + F.coalesce(carbon, F.lit(0.0)))
            .withColumn("tied", _is_least(VARIANT_KEY, "compared"))
            .withColumn("chosen", F.min(F.when(F.col("tied"), F.col("ppa_percent"))).over(group))
            .withColumn(name, F.coalesce(F.col("ppa_percent") == F.col("chosen"), F.lit(False)))
            .drop("compared", "tied", "chosen"))


def monthly_demand_bill(tagged: DataFrame, months: DataFrame) -> DataFrame:
    """Each scenario's bill with one demand charge on its largest grid hour, beside the bill with the
    full fee charged every month on that month's largest hour, and which coverage either rule favours.
    ``months`` holds each month's ``demand_cost`` per scenario."""
    key = VARIANT_KEY + ["ppa_percent"]
    billed = (tagged.join(months.groupBy(*key).agg(F.sum("demand_cost").alias("monthly_demand_cost")), key)
              .withColumn("monthly_total_cost",
                          F.col("total_cost") - F.col("grid_demand_cost") + F.col("monthly_demand_cost")))
    marked = mark_optimal(mark_optimal(billed, "is_optimal"), "is_optimal_monthly", "monthly_total_cost")
    return marked.select(*SCENARIO_KEY, "with_storage", "total_cost", "grid_demand_cost", "monthly_demand_cost",
                         "monthly_total_cost", "is_optimal", "is_optimal_monthly")


def carbon_price_sensitivity(tagged: DataFrame, prices: Sequence[float]) -> DataFrame:
    """The cheapest coverage at each carbon price (KRW per tonne), whatever price the terms name."""
    key = VARIANT_KEY + ["carbon_price"]
    priced = (tagged.withColumn("carbon_price", F.explode(F.array(*[F.lit(float(p)) for p in prices])))
              .withColumn("cost_with_carbon", F.col("total_cost")
                          + F.col("total_emissions") / F.lit(1000.0) * F.col("carbon_price")))
    pick = F.struct("ppa_percent", "total_cost", "total_emissions", "cost_with_carbon")
    return (_with_ties(priced, key, "cost_with_carbon").groupBy(*key)
            .agg(_argmin(pick, "cost_with_carbon").alias("best")).select(*key, "best.*"))


def saving(before: str, after: str) -> Column:
    """How far a cost falls; costs within a billionth of each other are equal and save nothing."""
    gap = F.col(before) - F.col(after)
    equal = F.abs(gap) <= F.least(F.abs(before), F.abs(after)) * F.lit(1e-9)
    return F.when(equal, F.lit(0.0)).otherwise(gap)


def storage_investment(sweep: DataFrame, sized: DataFrame) -> DataFrame:
    """The most that a battery of each size may cost: how far it lowers the bill at the best coverage.
    Both tables hold result measures; ``sized`` also has ``ess_capacity_kwh`` as part of its key."""
    with_battery = optimal_scenario(sized, ["site_id", "terms_id", "ess_capacity_kwh"])
    without = (optimal_scenario(sweep, ["site_id", "terms_id"])
               .select("site_id", "terms_id", F.col("optimal_cost").alias("cost_without_storage")))
    return (with_battery.join(without, ["site_id", "terms_id"])
            .withColumn("max_investment", saving("cost_without_storage", "optimal_cost"))
            .select("site_id", "terms_id", "ess_capacity_kwh", "ppa_percent", "optimal_cost", "cost_without_storage",
                    "max_investment", F.try_divide("max_investment", "ess_capacity_kwh").alias("investment_per_kwh")))


def load_duration(grid_hours: DataFrame, offers: DataFrame) -> DataFrame:
    """Each site's hours from the largest grid purchase to the smallest, with the energy above each level
    and the demand charge saved by staying at it.  ``offers`` has one row per site.

    Purchases are compared in millionths of a kWh, as whole numbers, so that equal hours get equal sums."""
    by_size = Window.partitionBy("site_id").orderBy(F.desc("micro"), "ts")
    down_to = (Window.partitionBy("site_id").orderBy(F.desc("micro"))
               .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    site = Window.partitionBy("site_id")
    million = F.lit(1_000_000.0)
    return (grid_hours.join(offers, "site_id")
            .withColumn("micro", F.rint(F.col("grid_kwh") * million).cast("bigint"))
            .withColumn("hour_rank", F.row_number().over(by_size))
            .withColumn("above", F.sum("micro").over(down_to) - F.count("micro").over(down_to) * F.col("micro"))
            .withColumn("below_peak", F.max("micro").over(site) - F.col("micro"))
            .select("site_id", "ts", "terms_id", "with_storage", "ppa_percent", "hour_rank",
                    (F.col("hour_rank") / F.count("micro").over(site)).alias("hours_share"),
                    (F.col("micro") / million).alias("grid_kw"), (F.col("above") / million).alias("above_kwh"),
                    (F.col("below_peak") / million * F.col("contract_fee")).alias("demand_saving")))


def chosen_results(optimal: DataFrame, tagged: DataFrame) -> DataFrame:
    """Each optimum with the full results of its chosen scenario."""
    return optimal.join(tagged, VARIANT_KEY + ["ppa_percent"])


def curve_minima(tagged: DataFrame) -> DataFrame:
    """Coverage with the lowest unit cost (with carbon when any scenario has a carbon cost) and
    coverage with the lowest emissions per kWh, per site, terms and battery variant."""
    agg = (_with_ties(tagged, VARIANT_KEY, "total_cost_per_kwh", "total_cost_with_carbon_per_kwh",
                      "emissions_per_kwh").groupBy(*VARIANT_KEY)
           .agg((F.sum("carbon_cost") > 0).alias("carbon_used"),
                _argmin("ppa_percent", "total_cost_per_kwh").alias("p_cost"),
                F.min("total_cost_per_kwh").alias("v_cost"),
                _argmin("ppa_percent", "total_cost_with_carbon_per_kwh").alias("p_carbon"),
                F.min("total_cost_with_carbon_per_kwh").alias("v_carbon"),
                _argmin("ppa_percent", "emissions_per_kwh").alias("min_emission_percent"),
                F.min("emissions_per_kwh").alias("min_emissions_per_kwh")))
    used = F.coalesce("carbon_used", F.lit(False))
    return agg.select(
        *VARIANT_KEY, used.alias("carbon_used"),
        F.when(used, F.col("p_carbon")).otherwise(F.col("p_cost")).alias("min_cost_percent"),
        F.when(used, F.col("v_carbon")).otherwise(F.col("v_cost")).alias("min_cost_per_kwh"),
        "min_emission_percent", "min_emissions_per_kwh")


def storage_savings_curve(sweep: DataFrame, sweep_storage: DataFrame) -> DataFrame:
    """Total cost without and with a battery at each coverage, and the gap."""
    a = sweep.select(*SCENARIO_KEY, F.col("total_cost").alias("total_cost_without_storage"))
    b = sweep_storage.select(*SCENARIO_KEY, F.col("total_cost").alias("total_cost_with_storage"))
    return (b.join(a, SCENARIO_KEY)
            .select(*SCENARIO_KEY, "total_cost_without_storage", "total_cost_with_storage",
                    (F.col("total_cost_without_storage") - F.col("total_cost_with_storage"))
                    .alias("storage_savings")))


def cost_comparison(sweep: DataFrame) -> DataFrame:
    """Bill split into PPA, grid energy (demand charge excluded), demand and battery cost."""
    return sweep.select(
        *SCENARIO_KEY, "total_cost", "ppa_cost",
        (F.col("grid_cost") - F.col("grid_demand_cost")).alias("grid_energy_cost"),
        "grid_demand_cost", "ess_cost", "total_cost_per_kwh", "ppa_cost_per_kwh",
        "grid_energy_cost_per_kwh", "grid_demand_cost_per_kwh", "ess_cost_per_kwh")


def cost_breakdown(tagged: DataFrame) -> DataFrame:
    """Display-ready breakdown: million KRW and tonnes, rounded half-to-even on the stored double
    (2 decimals, 3 for kg/kWh).  Battery and carbon columns are always present."""
    mk = 1_000_000.0

    def m(c):
        return round_half_even(c / F.lit(mk), 2)

    return tagged.select(
        "site_id", "terms_id", "ppa_percent", "with_storage",
        m(F.col("total_cost")).alias("total_cost_mkrw"),
        m(F.col("ppa_cost")).alias("ppa_cost_mkrw"),
        m(F.col("grid_cost") - F.col("grid_demand_cost")).alias("grid_energy_cost_mkrw"),
        m(F.col("grid_demand_cost")).alias("grid_demand_cost_mkrw"),
        m(F.col("ess_cost")).alias("ess_cost_mkrw"),
        m(F.col("carbon_cost")).alias("carbon_cost_mkrw"),
        m(F.col("total_cost_with_carbon")).alias("total_cost_with_carbon_mkrw"),
        round_half_even("total_cost_per_kwh", 2).alias("total_cost_per_kwh"),
        round_half_even("carbon_cost_per_kwh", 2).alias("carbon_cost_per_kwh"),
        round_half_even("total_cost_with_carbon_per_kwh", 2).alias("total_cost_with_carbon_per_kwh"),
        round_half_even(F.col("total_emissions") / F.lit(1000.0), 2).alias("emissions_t"),
        round_half_even("emissions_per_kwh", 3).alias("emissions_per_kwh"))


def best_offer_per_site(tagged: DataFrame) -> DataFrame:
    """The single cheapest (terms, battery variant, coverage) per site, carbon excluded."""
    order = F.when(F.col("least_total_cost"), F.struct("terms_id", "with_storage", "ppa_percent"))
    pick = F.struct("terms_id", "with_storage", "ppa_percent", "total_cost",
                    "total_cost_with_carbon", "total_cost_per_kwh", "total_emissions")
    return (_with_ties(tagged, ["site_id"], "total_cost").groupBy("site_id").agg(F.min_by(pick, order).alias("b"))
            .filter(F.col("b").isNotNull()).select("site_id", "b.*"))


def account_portfolio_optimum(chosen: DataFrame, sites: DataFrame) -> DataFrame:
    """Each account's sites rolled up at their optimal coverage, per terms and battery variant."""
    acct = sites.select("site_id", "account_id")
    return (chosen.join(acct, "site_id")
            .groupBy("account_id", "terms_id", "with_storage")
            .agg(F.count(F.lit(1)).alias("sites"),
                 F.sum("total_cost").alias("total_cost"),
                 F.sum("total_cost_with_carbon").alias("total_cost_with_carbon"),
                 F.sum("total_emissions").alias("total_emissions"),
                 F.sum("total_electricity_kwh").alias("total_electricity_kwh"))
            .withColumn("total_cost_per_kwh", per_kwh("total_cost", "total_electricity_kwh")))


def fleet_optimum_distribution(optimal: DataFrame) -> DataFrame:
    """How many sites choose each coverage as optimal, and their share, per terms and variant."""
    counts = optimal.groupBy("terms_id", "with_storage", "ppa_percent").agg(
        F.count(F.lit(1)).alias("sites"))
    w = Window.partitionBy("terms_id", "with_storage")
    return counts.withColumn("share", F.col("sites") / F.sum("sites").over(w).cast("double"))


def select_scenarios(sweep: DataFrame, percents: Sequence[int] = (0, 50, 100, 150, 200)) -> DataFrame:
    """Total cost at the listed coverage values (matched as numbers)."""
    return (sweep.filter(F.col("ppa_percent").isin([int(p) for p in percents]))
            .select(*SCENARIO_KEY, "total_cost"))


def savings_vs_baseline(sweep: DataFrame) -> DataFrame:
    """Savings of each coverage against the group's lowest coverage, in million KRW."""
    base = (sweep.groupBy("site_id", "terms_id")
            .agg(F.min("ppa_percent").alias("baseline_percent"),
                 F.min_by("total_cost", "ppa_percent").alias("baseline_cost")))
    return (sweep.join(base, ["site_id", "terms_id"])
            .select(*SCENARIO_KEY, "baseline_percent",
                    ((F.col("baseline_cost") - F.col("total_cost")) / F.lit(1_000_000.0))
                    .alias("savings_mkrw")))


SUMMARY_MEASURES = ["total_cost", "carbon_cost", "total_cost_per_kwh", "carbon_cost_per_kwh",
                    "total_cost_with_carbon_per_kwh", "total_emissions", "emissions_per_kwh"]


def optimum_summary(chosen: DataFrame, storage_terms_ids: DataFrame) -> DataFrame:
    """Per site and terms: the optimum without battery, with battery (battery terms only) and
    their difference (without minus with; coverage null)."""
    cols = ["ppa_percent", "optimal_cost"] + SUMMARY_MEASURES
    base = chosen.select("site_id", "terms_id", "with_storage", *cols)
    without = base.filter(~F.col("with_storage")).drop("with_storage")
    with_ = (base.filter(F.col("with_storage")).drop("with_storage")
             .join(storage_terms_ids, "terms_id", "left_semi"))
    a = without.withColumn("variant", F.lit("without_storage"))
    b = with_.withColumn("variant", F.lit("with_storage"))
    w = with_.select("site_id", "terms_id", *[F.col(c).alias("w_" + c) for c in cols[1:]])
    diff = (without.join(w, ["site_id", "terms_id"])
            .select("site_id", "terms_id", F.lit("difference").alias("variant"),
                    F.lit(None).cast("int").alias("ppa_percent"),
                    *[(F.col(c) - F.col("w_" + c)).alias(c) for c in cols[1:]]))
    order = ["site_id", "terms_id", "variant"] + cols
    return a.select(*order).unionByName(b.select(*order)).unionByName(diff.select(*order))


def scenario_diagnostics(sums: DataFrame, with_storage: bool) -> DataFrame:
    """Per scenario above 0% coverage: contract size, energy flows, peak grid demand and
    emissions by source.  ``sums`` are the per-scenario sums of either sweep."""
    L = F.col("load_sum")
    return (sums.filter(F.col("ppa_percent") > 0)
            .select(*SCENARIO_KEY, F.lit(with_storage).alias("with_storage"),
                    (F.col("load_capacity_mw") * F.col("ppa_percent") / F.lit(100.0)).alias("ppa_capacity_mw"),
                    F.col("gen_sum").alias("ppa_gen_kwh"),
                    F.when(L == 0, F.lit(0.0)).otherwise(F.try_divide(F.col("used_sum"), L))
                    .alias("load_met_share"),
                    F.col("purchase_sum").alias("purchased_kwh"),
                    F.col("excess_sum").alias("excess_kwh"),
                    F.col("resold_sum").alias("resold_kwh"),
                    F.greatest(F.lit(0.0), F.col("peak_grid")).alias("peak_grid_kw"),
                    F.col("grid_energy").alias("grid_energy_cost"),
                    (F.greatest(F.lit(0.0), F.col("peak_grid")) * F.col("contract_fee")).alias("grid_demand_cost"),
                    "ppa_emissions", "grid_emissions"))
