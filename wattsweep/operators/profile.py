"""Input profiles: per-site series shape and statistics, per-tariff rate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.session import broadcast_small

MEASURES = ["load", "solar", "emission", "rate"]


def daily_shape(clean: DataFrame) -> DataFrame:
    """Mean load, solar and emission factor for each hour of day present, per site."""
    return (clean.groupBy("site_id", F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("load").alias("avg_load"),
                 F.avg("solar").alias("avg_solar"), F.avg("emission").alias("avg_emission")))


def pattern_overview(clean: DataFrame) -> DataFrame:
    """Per site: size, peaks and the load-solar Pearson correlation with its class.

    The correlation is built from sample covariance and sample standard deviations so that a
    constant series gives null instead of an error."""
    corr = F.try_divide(F.col("cov"), F.col("sd_l") * F.col("sd_s"))
    agg = (clean.groupBy("site_id")
           .agg(F.count(F.lit(1)).alias("hours"), F.max("load").alias("peak_load"),
                F.max("solar").alias("peak_solar"), F.covar_samp("load", "solar").alias("cov"),
                F.stddev_samp("load").alias("sd_l"), F.stddev_samp("solar").alias("sd_s")))
    out = agg.withColumn("correlation", F.when((F.col("sd_l") > 0) & (F.col("sd_s") > 0), corr))
    return out.select(
        "site_id", "hours", (F.col("hours") / F.lit(24.0)).alias("days"), "peak_load", "peak_solar",
        "correlation",
        F.when(F.col("correlation") < 0, F.lit("negative"))
        .when(F.col("correlation") > 0.5, F.lit("strong")).otherwise(F.lit("weak"))
        .alias("correlation_class"))


def _long_measures(hours: DataFrame) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in MEASURES])
    return hours.select("site_id", F.explode(cells).alias("c")).select("site_id", "c.*")


def describe_inputs(hours: DataFrame, approx: bool = False) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of load, solar, emission and rate per site.

    Exact quartiles interpolate linearly at position ``(n - 1) p``; with ``approx`` they come from
    Spark's quantile sketch (within 0.01% of rank), which needs no per-group value buffer."""
    probs = [0.25, 0.5, 0.75]
    q = (F.percentile_approx("value", probs, 10000) if approx else F.percentile("value", probs))
    return (_long_measures(hours).groupBy("site_id", "measure")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"),
                 F.stddev_samp("value").alias("std_value"), F.min("value").alias("min_value"),
                 q.alias("q"), F.max("value").alias("max_value"))
            .select("site_id", "measure", "n", "mean_value", "std_value", "min_value",
                    F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"),
                    F.col("q")[2].cast("double").alias("q75"), "max_value"))


def leading_intervals(hours: DataFrame, n: int = 24) -> DataFrame:
    """The first ``n`` hours of each site in time order, numbered 1..n."""
    w = Window.partitionBy("site_id").orderBy("ts")
    return (hours.withColumn("seq", F.row_number().over(w)).filter(F.col("seq") <= n)
            .select("site_id", F.col("seq").cast("int").alias("seq"), "ts", "load", "solar",
                    "emission", "rate"))


def rate_overview(calendar: DataFrame) -> DataFrame:
    """Per tariff over a priced year: hours, days, min/max/mean rate and the demand fee."""
    return (calendar.groupBy("tariff_id", "contract_fee")
            .agg(F.count(F.lit(1)).alias("hours"), F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"), F.avg("rate").alias("avg_rate"))
            .select("tariff_id", "hours", (F.col("hours") / F.lit(24.0)).alias("days"),
                    "min_rate", "max_rate", "avg_rate", "contract_fee"))


def rate_by_hour(calendar: DataFrame) -> DataFrame:
    """Mean rate by hour of day per tariff."""
    return calendar.groupBy("tariff_id", "hour").agg(F.avg("rate").alias("avg_rate"))


def rate_histogram(calendar: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of hourly rates per tariff over ``[min, max]``; the maximum falls in
    the last bin, and a flat tariff gives a single bin holding every hour."""
    rng = calendar.groupBy("tariff_id").agg(F.min("rate").alias("lo"), F.max("rate").alias("hi"),
                                            F.count(F.lit(1)).alias("all_hours"))
    width = F.col("hi") - F.col("lo")
    b = F.lit(bins)
    binned = (calendar.join(rng, "tariff_id")
              .withColumn("bin", F.when(F.col("lo") < F.col("hi"),
                                        F.least(b, F.lit(1) + F.floor(b * (F.col("rate") - F.col("lo")) / width)
                                                .cast("int"))).otherwise(F.lit(1)))
              .groupBy("tariff_id", "bin").agg(F.count(F.lit(1)).alias("hours")))
    n_bins = F.when(F.col("lo") < F.col("hi"), F.lit(bins)).otherwise(F.lit(1))
    frame = rng.select("tariff_id", "lo", "hi", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    return (frame.join(binned, ["tariff_id", "bin"], "left")
            .select("tariff_id", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / b).alias("bin_lower"),
                    (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / b).alias("bin_upper"),
                    F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours")))


def tariff_switch_comparison(clean: DataFrame, sites: DataFrame, quarantine: DataFrame,
                             usable: DataFrame) -> DataFrame:
    """Each qualifying site's grid-only bill under every usable tariff, ranked cheapest first.

    A rate depends on month and hour of day only, so each site's load is first summed over those (288
    rows at most) and then priced under all tariffs."""
    cap = F.col("load_capacity_mw")
    ok_sites = (sites.filter(cap.isNotNull() & ~F.isnan(cap) & (cap > 0))
                .join(quarantine.select("site_id").distinct(), "site_id", "left_anti")
                .select("site_id", F.col("tariff_id").alias("own_tariff"), "load_capacity_mw"))
    h = (clean.join(ok_sites, "site_id")
         .select("site_id", "own_tariff", F.month("ts").alias("month"), F.hour("ts").alias("hour"),
                 (F.col("load") * cap * F.lit(1000.0)).alias("L"))
         .groupBy("site_id", "own_tariff", "month", "hour").agg(F.sum("L").alias("L"), F.max("L").alias("top")))
    lk = usable.select("tariff_id", "month", "hour", "rate", "contract_fee")
    bills = (h.join(broadcast_small(lk), ["month", "hour"])
             .groupBy("site_id", "own_tariff", "tariff_id", "contract_fee")
             .agg(F.sum(F.col("L") * F.col("rate")).alias("energy_cost"), F.max("top").alias("peak")))
    # Rounded, as equal bills summed in different orders can differ in their last digits.
    w = Window.partitionBy("site_id").orderBy(F.round("total_cost", 4), "tariff_id")
    return (bills.withColumn("demand_cost", F.col("peak") * F.col("contract_fee"))
            .withColumn("total_cost", F.col("energy_cost") + F.col("demand_cost"))
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("site_id", "tariff_id", "energy_cost", "demand_cost", "total_cost",
                    (F.col("tariff_id") == F.col("own_tariff")).alias("is_current"), "rank"))
