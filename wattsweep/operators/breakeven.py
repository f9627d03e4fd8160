"""The highest solar price at which a contract size costs a site no more than the grid alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.operators.settlement import SCENARIO_KEY, grid_only_bill, sweep_sums, sweep_terms
from wattsweep.session import spread

# Solar prices below and above every grid rate: optional purchases in every hour, or in none.
_BELOW_ALL, _ABOVE_ALL = 0.0, 1e12
_SUMS = ["grid_energy", "purchase_sum", "resold_sum"]


def _limit(low: Column, high: Column, fixed: Column, per_price: Column) -> Column:
    """Upper end of the prices from ``low`` to ``high`` at which ``fixed + price * per_price`` is within the grid's
    bill; null if none is.  Costs within a billionth of the bill are equal to it."""
    bill = F.col("grid_only_cost") + F.abs("grid_only_cost") * F.lit(1e-9)
    flat = per_price <= F.col("volume") * F.lit(1e-12)
    reached = F.when(flat, high).otherwise(F.least(high, F.greatest(low, (bill - fixed) / per_price)))
    return F.when((high > low) & (fixed + low * per_price <= bill), reached)


def breakeven_prices(hours: DataFrame, valid: DataFrame) -> DataFrame:
    """Per site, terms row and coverage above 0: ``breakeven_price``, the upper limit of all prices at which the bill
    is at most ``grid_only_cost``, and how far the terms' own price stays below it.  Null: any price will do; 0: none.

    Between two grid rates of a site the same hours buy optional solar, so the bill is linear in the solar price.  Each
    rate's hours are settled twice, once with and once without optional purchases, or once where all solar must be
    taken.  Running sums over the rates then give every such line, and the demand peak that goes with it, without
    trying prices."""
    dear, cheap = F.lit(_ABOVE_ALL), F.lit(_BELOW_ALL)
    asked = (valid.withColumn("own_price", F.col("ppa_price"))
             .withColumn("ppa_price", F.explode(F.when(F.col("ppa_mintake") == 1, F.array(dear))
                                                .otherwise(F.array(cheap, dear))))
             .withColumn("terms_id", F.struct("terms_id", "own_price", "ppa_resellrate",
                                              (F.col("ppa_price") == _BELOW_ALL).alias("optional"))))
    by_rate = hours.withColumn("site_id", F.struct("site_id", "rate"))
    terms = sweep_terms(asked)
    n_levels = terms.agg(F.sum(F.size("percents"))).first()[0] or 0
    n_rows = hours.select("site_id", "rate").distinct().count() * n_levels
    sums = sweep_sums(by_rate, terms, n_rows=n_rows).filter("ppa_percent > 0")
    variant = lambda name, optional: F.max(F.when(F.col("terms_id.optional") == optional, F.col(name)))
    measures = [*_SUMS, "peak_grid"]
    per_rate = (sums.groupBy("site_id.site_id", "site_id.rate", "terms_id.terms_id", "terms_id.own_price",
                             "terms_id.ppa_resellrate", "ppa_percent", "contract_fee")
                .agg(*[F.coalesce(variant(c, True), variant(c, False)).alias(f"with_{c}") for c in measures],
                     *[variant(c, False).alias(f"without_{c}") for c in measures]))
    per_rate = spread(per_rate, n_rows, *SCENARIO_KEY)

    scenario = Window.partitionBy(*SCENARIO_KEY).orderBy("rate")
    below = scenario.rowsBetween(Window.unboundedPreceding, -1)
    from_here = scenario.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(*SCENARIO_KEY)
    zero = F.lit(0.0)
    # Prices from the next lower rate up to this one: hours at this rate and above buy optional solar.
    lines = per_rate.select(
        *SCENARIO_KEY, "own_price", "ppa_resellrate", "contract_fee", "rate",
        F.greatest(zero, F.lag("rate").over(scenario)).alias("low"), F.lead("rate").over(scenario).isNull().alias("last"),
        *[(F.coalesce(F.sum(f"without_{c}").over(below), zero) + F.sum(f"with_{c}").over(from_here)).alias(c)
          for c in _SUMS],
        F.greatest(F.max("without_peak_grid").over(below), F.max("with_peak_grid").over(from_here)).alias("peak"),
        *[F.sum(f"without_{c}").over(everything).alias(f"dear_{c}") for c in _SUMS],
        F.max("without_peak_grid").over(everything).alias("dear_peak"))

    def limit(prefix: str, low: Column, high: Column) -> Column:
        at = lambda name: F.col(f"{prefix}{name}")
        return _limit(low, high, at("grid_energy") + F.greatest(zero, at("peak")) * F.col("contract_fee"),
                      at("purchase_sum") - at("resold_sum") * F.col("ppa_resellrate"))

    unlimited = F.lit(float("inf"))
    above_all = F.when(F.col("last"), limit("dear_", F.greatest(zero, F.col("rate")), unlimited))
    bills = grid_only_bill(hours).select("site_id", F.col("total_cost").alias("grid_only_cost"))
    found = (lines.join(bills, "site_id").withColumn("volume", F.col("purchase_sum"))
             .withColumn("limit", F.greatest(limit("", F.col("low"), F.col("rate")), above_all))
             .groupBy(*SCENARIO_KEY, "own_price", "grid_only_cost")
             .agg(F.coalesce(F.max("limit"), zero).alias("limit")))
    price = F.when(F.col("limit") < unlimited, F.col("limit"))
    return found.select(*SCENARIO_KEY, "grid_only_cost", price.alias("breakeven_price"),
                        (price - F.col("own_price")).alias("price_margin"))
