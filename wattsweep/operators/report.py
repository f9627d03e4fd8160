"""Detail-period reports over the hourly ledger: annual summary, period summary, peak and
off-peak hours, and the wide ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.functions import per_kwh
from wattsweep.operators.settlement import SCENARIO_KEY, period_filter, settle_levels
from wattsweep.session import broadcast_small

LEDGER_SUMS = ["ppa_gen_kwh", "mandatory_kwh", "optional_kwh", "purchase_kwh", "ppa_cost",
               "grid_kwh", "grid_energy_cost", "excess_kwh", "resell_revenue", "energy_cost"]

def annual_summary(ledger: DataFrame) -> DataFrame:
    """Per site, terms and coverage: ledger sums over the period, load coverage and unit costs."""
    L = F.col("load_sum")
    return (ledger.groupBy(*SCENARIO_KEY)
            .agg(*[F.sum(c).alias(c) for c in LEDGER_SUMS], F.sum("load_kwh").alias("load_sum"))
            .select(*SCENARIO_KEY, *LEDGER_SUMS,
                    (per_kwh("purchase_kwh", L) * F.lit(100.0)).alias("purchase_to_load_pct"),
                    per_kwh("ppa_cost", L).alias("ppa_cost_per_kwh"),
                    per_kwh("grid_energy_cost", L).alias("grid_energy_cost_per_kwh"),
                    per_kwh("energy_cost", L).alias("energy_cost_per_kwh")))


def period_hours(hours: DataFrame, terms: DataFrame, include_end_day: bool = False) -> DataFrame:
    """Each eligible site's hours inside each valid terms row's period (the terms table is a
    small parameter table, counted before it is broadcast)."""
    t = terms.select("terms_id", "ppa_price", "period_start", "period_end")
    return hours.crossJoin(broadcast_small(t)).filter(period_filter(include_end_day))


def period_summary(period: DataFrame) -> DataFrame:
    """Per site and terms: days, total load, mean/min/max grid rate, mean rate minus PPA price."""
    return (period.groupBy("site_id", "terms_id", "ppa_price")
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("load_kwh").alias("total_load_kwh"),
                 F.avg("rate").alias("avg_rate"), F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"))
            .select("site_id", "terms_id", "hours", (F.col("hours") / F.lit(24.0)).alias("days"),
                    "total_load_kwh", "avg_rate", "min_rate", "max_rate",
                    (F.col("avg_rate") - F.col("ppa_price")).alias("avg_rate_minus_ppa")))


def peak_offpeak_hours(period: DataFrame, top: int = 12) -> DataFrame:
    """Hours of day ranked by mean rate over the period: the ``top`` dearest and cheapest hours
    (sorted lists), their row-weighted mean rates and the PPA saving at peak."""
    # Hours are ranked on an exact decimal mean: equal rate sets must tie exactly (and fall back
    # to the hour), which double sums added in different orders do not guarantee.
    by_hour = (period.groupBy("site_id", "terms_id", "ppa_price", F.hour("ts").alias("hour"))
               .agg(F.sum("rate").alias("rate_sum"), F.count(F.lit(1)).alias("n"),
                    F.sum(F.col("rate").cast("decimal(28,10)")).alias("exact_sum")))
    w = Window.partitionBy("site_id", "terms_id").orderBy(
        F.desc(F.col("exact_sum") / F.col("n")), F.asc("hour"))
    ranked = (by_hour.withColumn("pos", F.row_number().over(w))
              .withColumn("cnt", F.count(F.lit(1)).over(Window.partitionBy("site_id", "terms_id"))))
    peak = F.col("pos") <= top
    off = F.col("pos") > F.col("cnt") - top
    return (ranked.groupBy("site_id", "terms_id", "ppa_price")
            .agg(F.sort_array(F.collect_list(F.when(peak, F.col("hour")))).alias("peak_hours"),
                 F.sort_array(F.collect_list(F.when(off, F.col("hour")))).alias("offpeak_hours"),
                 (F.sum(F.when(peak, F.col("rate_sum"))) / F.sum(F.when(peak, F.col("n")))).alias("peak_avg_rate"),
                 (F.sum(F.when(off, F.col("rate_sum"))) / F.sum(F.when(off, F.col("n")))).alias("offpeak_avg_rate"))
            .select("site_id", "terms_id", "peak_hours", "offpeak_hours", "peak_avg_rate",
                    "offpeak_avg_rate",
                    (F.col("peak_avg_rate") - F.col("ppa_price")).alias("peak_savings_per_kwh")))


def coverage_levels(terms: DataFrame) -> list[int]:
    """Distinct coverage levels of the terms table (a short list: the wide ledger's column groups)."""
    levels = terms.select(F.explode("percents").alias("p")).distinct().collect()
    return sorted(r.p for r in levels)


def ledger_wide(hours: DataFrame, terms: DataFrame, levels: Sequence[int], include_end_day: bool = False) -> DataFrame:
    """One row per site, terms and hour of the terms' period; ten measures per coverage as ``<measure>_<pct>pct``.

    Every level is settled within the row, so hours are neither repeated nor shuffled.  Levels (see
    :func:`coverage_levels`) that a terms row does not have are null."""
    # Whether a terms row has a level is settled in the small terms table, not again for every hour and measure.
    known = terms.select("*", *[F.array_contains("percents", p).alias(f"has_{p}") for p in levels]).drop("percents")
    paired = (hours.select("site_id", "ts", "load_kwh", "solar_kwh", "rate")
              .crossJoin(broadcast_small(known)).filter(period_filter(include_end_day)))

    def measures(p: int) -> list[F.Column]:
        at = lambda name: F.col(f"{name}_{p}")
        ppa, grid = at("u") * F.col("ppa_price") - at("resale"), at("d") * F.col("rate")
        found = {"ppa_gen": at("g"), "mandatory_ppa": at("m"), "optional_ppa": at("o"), "ppa_purchase": at("u"),
                 "ppa_cost": ppa, "ppa_excess": at("x"), "grid_purchase": at("d"), "grid_cost": grid,
                 "resell_revenue": at("resale"), "total_cost": ppa + grid}
        return [F.when(F.col(f"has_{p}"), value).alias(f"{name}_{p}pct") for name, value in found.items()]

    return settle_levels(paired, levels).select("site_id", "terms_id", "ts", "load_kwh", "rate",
                                                *[column for p in levels for column in measures(p)])
