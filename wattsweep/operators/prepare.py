"""Clean hours -> settlement-ready hours of eligible sites, and the list of rejected sites.

A site is settled only if it is known, has a positive capacity, its tariff (matched exactly) has a
fee row, every clean hour finds a non-null rate and none of its hours is quarantined.  Sites that
fail are never dropped silently: :func:`site_rejections` lists each with every reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattsweep.session import broadcast_small

HOURS_COLUMNS = ["site_id", "ts", "tariff_id", "load_capacity_mw", "load", "solar", "load_kwh",
                 "solar_kwh", "emission", "band", "season", "rate", "contract_fee"]

# Up to so many sites, their few columns are broadcast (some 50 MB), which saves a shuffle of all hours.
SITE_ROW_LIMIT = 500_000


def _capacity_ok():
    cap = F.col("load_capacity_mw")
    return cap.isNotNull() & ~F.isnan(cap) & (cap > 0)


def price_hours(clean: DataFrame, sites: DataFrame, lookup: DataFrame,
                tariff_fees: DataFrame) -> DataFrame:
    """Attach the site's tariff, capacity, band, season, rate and demand fee to each clean hour.
    Unknown sites, tariffs and cells give nulls here; eligibility decides what they mean."""
    site_cols = sites.select("site_id", "tariff_id", "load_capacity_mw", F.lit(True).alias("in_sites"))
    fees = tariff_fees.dropDuplicates(["tariff_id"]).select("tariff_id", "contract_fee")
    return (clean.join(broadcast_small(site_cols, SITE_ROW_LIMIT), "site_id", "left")
            .withColumn("month", F.month("ts")).withColumn("hour", F.hour("ts"))
            .join(broadcast_small(lookup), ["tariff_id", "month", "hour"], "left")
            .join(broadcast_small(fees), "tariff_id", "left")
            .drop("month", "hour"))


def price_hours_by_position(clean: DataFrame, sites: DataFrame, calendar: DataFrame,
                            tariff_fees: DataFrame) -> DataFrame:
    """Like :func:`price_hours`, but the k-th clean hour of a site (in time order) takes the rate
    of the k-th hour of its tariff's priced calendar, whatever its own timestamp.

    This reproduces tools that align series by row position.  It misprices data with gaps or a
    different start, so :func:`price_hours` (join on the timestamp) is the default.  Hours beyond
    the calendar's length find no rate.  Both windows hold one site's or one tariff's hours."""
    site_cols = sites.select("site_id", "tariff_id", "load_capacity_mw", F.lit(True).alias("in_sites"))
    fees = tariff_fees.dropDuplicates(["tariff_id"]).select("tariff_id", "contract_fee")
    numbered = (clean.join(site_cols, "site_id", "left")
                .withColumn("pos", F.row_number().over(Window.partitionBy("site_id").orderBy("ts"))))
    cal = (calendar.select("tariff_id", "ts", "season", "band", "rate")
           .withColumn("pos", F.row_number().over(Window.partitionBy("tariff_id").orderBy("ts")))
           .drop("ts"))
    return (numbered.join(cal, ["tariff_id", "pos"], "left")
            .join(broadcast_small(fees), "tariff_id", "left")
            .drop("pos"))


def site_status(priced: DataFrame, quarantine: DataFrame, sites: DataFrame,
                readings: DataFrame) -> DataFrame:
    """One row per site named by ``sites`` or by any delivery, with the facts eligibility needs.

    ``readings`` is any table holding every delivered ``site_id`` (the raw deliveries or the
    versions table, which has one row per delivered hour)."""
    per_site = (priced.groupBy("site_id")
                .agg(F.count(F.lit(1)).alias("clean_hours"),
                     F.count(F.when(F.col("rate").isNull(), True)).alias("unpriced_hours")))
    bad = quarantine.groupBy("site_id").agg(F.count(F.lit(1)).alias("bad_hours"))
    known = sites.select("site_id", "tariff_id", "load_capacity_mw", "account_id",
                         F.lit(True).alias("in_sites"))
    candidates = (readings.select("site_id").distinct()
                  .unionByName(sites.select("site_id")).distinct())
    return (candidates.join(known, "site_id", "left")
            .join(per_site, "site_id", "left")
            .join(bad, "site_id", "left")
            .select("site_id", "account_id", "tariff_id", "load_capacity_mw",
                    F.coalesce("in_sites", F.lit(False)).alias("in_sites"),
                    F.coalesce("clean_hours", F.lit(0)).cast("bigint").alias("clean_hours"),
                    F.coalesce("unpriced_hours", F.lit(0)).cast("bigint").alias("unpriced_hours"),
                    F.coalesce("bad_hours", F.lit(0)).cast("bigint").alias("bad_hours")))


def with_reasons(status: DataFrame, tariff_fees: DataFrame) -> DataFrame:
    """Site status with the sorted array of rejection ``reasons`` (empty for eligible sites)."""
    fee_ids = tariff_fees.select("tariff_id", F.lit(True).alias("tariff_known")).dropDuplicates(["tariff_id"])
    s = status.join(broadcast_small(fee_ids), "tariff_id", "left")
    known_site = F.col("in_sites")
    known_tariff = F.coalesce("tariff_known", F.lit(False))
    reasons = F.array(
        F.when(~known_site, F.lit("unknown_site")),
        F.when(known_site & ~_capacity_ok(), F.lit("bad_capacity")),
        F.when(known_site & ~known_tariff, F.lit("unknown_tariff")),
        F.when(known_site & known_tariff & (F.col("unpriced_hours") > 0), F.lit("missing_rate")),
        F.when(F.col("bad_hours") > 0, F.lit("bad_reading")),
        F.when(known_site & (F.col("clean_hours") == 0), F.lit("no_readings")),
    )
    return s.withColumn("reasons", F.array_sort(F.array_compact(reasons)))


def site_rejections(status_with_reasons: DataFrame) -> DataFrame:
    """Every site excluded from settlement, with all its reasons and its quarantined hour count."""
    return (status_with_reasons.filter(F.size("reasons") > 0)
            .select("site_id", "reasons", "bad_hours"))


def eligible_sites(status_with_reasons: DataFrame) -> DataFrame:
    return status_with_reasons.filter(F.size("reasons") == 0).select("site_id", "account_id")


def settlement_hours(priced: DataFrame, eligible: DataFrame) -> DataFrame:
    """Settlement-ready hours of eligible sites: scaled load and solar in kWh, rate, emission
    factor and demand fee.  Missing hours stay missing."""
    cap = F.col("load_capacity_mw")
    return (priced.join(broadcast_small(eligible.select("site_id"), SITE_ROW_LIMIT), "site_id", "left_semi")
            .withColumn("load_kwh", F.col("load") * cap * F.lit(1000.0))
            .withColumn("solar_kwh", F.col("solar") * cap * F.lit(1000.0))
            .select(*HOURS_COLUMNS))
