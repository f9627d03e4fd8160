"""Tariff sheets -> long tables, an hourly priced calendar and multi-year projections.

A tariff's energy rate depends only on the TOU band (by month and hour of day) and the season (by
month).  So the whole pricing logic collapses into a lookup keyed by ``(tariff_id, month, hour)``
with at most 288 rows per tariff: meter hours are priced with one broadcast hash join against it,
and a calendar year is priced by joining the year's hours to it.
"""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.session import broadcast_small
from wattsweep.sources.schemas import MONTH_COLUMNS, SEASON_COLUMNS

HOURS_PER_MONTH_GRID = 12 * 24


def tou_bands(tou_grid: DataFrame) -> DataFrame:
    """Band matrix in long form: ``(month, hour, band)``, 288 rows."""
    cells = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.col(name).alias("band"))
                      for i, name in enumerate(MONTH_COLUMNS)])
    return (tou_grid.select("hour", F.explode(cells).alias("c"))
            .select(F.col("c.month").cast("int").alias("month"), F.col("hour").cast("int"),
                    F.col("c.band").alias("band")))


def seasons(season_map: DataFrame) -> DataFrame:
    """Season map keyed by month number: ``Jan`` .. ``Dec`` become 1 .. 12."""
    names = F.array(*[F.lit(m) for m in MONTH_COLUMNS])
    month = F.array_position(names, F.lower(F.trim(F.col("month")))).cast("int")
    return season_map.select(month.alias("month"), "season").filter(F.col("month") > 0)


def rates_long(tariff_rates: DataFrame) -> DataFrame:
    """Rate sheet in long form: one row per tariff, band and season column; null rates kept."""
    cells = F.array(*[F.struct(F.lit(s).alias("season"), F.col(s).alias("rate"))
                      for s in SEASON_COLUMNS])
    return (tariff_rates.dropDuplicates(["tariff_id", "band"])
            .select("tariff_id", "band", F.explode(cells).alias("c"))
            .select("tariff_id", "band", F.col("c.season").alias("season"),
                    F.col("c.rate").alias("rate")))


def rate_lookup(tou_grid: DataFrame, season_map: DataFrame, tariff_rates: DataFrame) -> DataFrame:
    """``(tariff_id, month, hour) -> season, band, rate``.  A tariff lacking the band row of a cell
    has no row for that cell; a null rate stays null.  Bounded by 288 rows per tariff."""
    cells = tou_bands(tou_grid).join(seasons(season_map), "month")
    return (cells.join(rates_long(tariff_rates), ["band", "season"])
            .select("tariff_id", "month", "hour", "season", "band", "rate"))


def tariff_usability(lookup: DataFrame, tariff_fees: DataFrame,
                     tariff_rates: DataFrame | None = None) -> DataFrame:
    """Every tariff named by the rate or fee sheet with ``usable`` and its ``reasons``:
    ``no_fee`` (no fee row) and ``missing_rate`` (some month-hour cell lacks a non-null rate).
    With ``tariff_rates``, tariffs whose bands occur in no month-hour cell are named too."""
    priced = (lookup.groupBy("tariff_id")
              .agg(F.count(F.when(F.col("rate").isNotNull(), True)).alias("priced_cells")))
    fees = tariff_fees.select("tariff_id", F.lit(True).alias("has_fee"))
    named = (lookup if tariff_rates is None else tariff_rates).select("tariff_id")
    ids = named.unionByName(fees.select("tariff_id")).distinct()
    reasons = F.array_compact(F.array(
        F.when(F.col("has_fee").isNull(), F.lit("no_fee")),
        F.when(F.coalesce("priced_cells", F.lit(0)) < HOURS_PER_MONTH_GRID, F.lit("missing_rate"))))
    return (ids.join(priced, "tariff_id", "left").join(fees, "tariff_id", "left")
            .select("tariff_id", reasons.alias("reasons"))
            .withColumn("usable", F.size("reasons") == 0))


def unusable_tariffs(lookup: DataFrame, tariff_fees: DataFrame,
                     tariff_rates: DataFrame | None = None) -> DataFrame:
    """One row per unusable tariff and reason."""
    return (tariff_usability(lookup, tariff_fees, tariff_rates).filter(~F.col("usable"))
            .select("tariff_id", F.explode("reasons").alias("reason")))


def usable_lookup(lookup: DataFrame, tariff_fees: DataFrame) -> DataFrame:
    """Rate lookup of usable tariffs only, with their demand fee."""
    usable = tariff_usability(lookup, tariff_fees).filter("usable").select("tariff_id")
    return (lookup.join(usable, "tariff_id", "left_semi")
            .join(tariff_fees.dropDuplicates(["tariff_id"]), "tariff_id"))


def span_hours(spark: SparkSession, start_year: int, num_years: int = 1) -> DataFrame:
    """Every hour from Jan 1 00:00 of ``start_year`` through Dec 31 23:00 of the last year, as
    naive timestamps (no daylight saving): 8,760 rows a common year, 8,784 a leap year."""
    days = sum(366 if calendar.isleap(y) else 365 for y in range(start_year, start_year + num_years))
    start = F.make_timestamp_ntz(F.lit(start_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return spark.range(days * 24).select(
        (start + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("ts"))


def year_hours(spark: SparkSession, year: int) -> DataFrame:
    """Every hour of one calendar year."""
    return span_hours(spark, year, 1)


def priced_calendar(spark: SparkSession, lookup_usable: DataFrame, year: int) -> DataFrame:
    """Every hour of ``year`` under every usable tariff: season, band, rate and demand fee."""
    hours = year_hours(spark, year).select(
        "ts", F.month("ts").alias("month"), F.hour("ts").alias("hour"))
    return (hours.join(broadcast_small(lookup_usable), ["month", "hour"])
            .select("tariff_id", "ts", "month", "hour", "season", "band", "rate", "contract_fee"))


def fill_leap_day(calendar_df: DataFrame) -> DataFrame:
    """Month-day-hour template of one priced year that always has Feb 29; a common year's
    Feb 28 hours are copied to Feb 29."""
    t = calendar_df.select("tariff_id", "month", F.dayofmonth("ts").alias("day"), "hour",
                           "season", "band", "rate")
    has_leap = t.filter((F.col("month") == 2) & (F.col("day") == 29)).select("tariff_id").distinct()
    copies = (t.filter((F.col("month") == 2) & (F.col("day") == 28))
              .join(has_leap, "tariff_id", "left_anti")
              .withColumn("day", F.lit(29)))
    return t.unionByName(copies)


def project_rates(spark: SparkSession, template: DataFrame, start_year: int, num_years: int,
                  rate_increase: float) -> DataFrame:
    """Replay a leap-filled template over ``num_years`` years from ``start_year``, escalating rates
    by ``(1 + g) ** (year - start_year)``; Feb 29 appears only in leap years."""
    if num_years < 1:
        return spark.createDataFrame(
            [], "tariff_id string, ts timestamp_ntz, year int, season string, band string, rate double")
    hours = span_hours(spark, start_year, num_years).select(
        "ts", F.year("ts").alias("year"), F.month("ts").alias("month"),
        F.dayofmonth("ts").alias("day"), F.hour("ts").alias("hour"))
    growth = F.pow(F.lit(1.0) + F.lit(float(rate_increase)),
                   (F.col("year") - F.lit(start_year)).cast("double"))
    return (hours.join(broadcast_small(template), ["month", "day", "hour"])
            .select("tariff_id", "ts", "year", "season", "band", (F.col("rate") * growth).alias("rate")))


def project_contract_fees(spark: SparkSession, tariff_fees: DataFrame, start_year: int,
                          num_years: int, rate_increase: float) -> DataFrame:
    """One row per fee row and year: ``fee * (1 + g) ** (year - start_year)``."""
    if num_years < 1:
        return spark.createDataFrame([], "tariff_id string, year int, contract_fee double")
    years = F.sequence(F.lit(start_year), F.lit(start_year + num_years - 1))
    growth = F.pow(F.lit(1.0) + F.lit(float(rate_increase)),
                   (F.col("year") - F.lit(start_year)).cast("double"))
    return (tariff_fees.select("tariff_id", "contract_fee", F.explode(years).alias("year"))
            .select("tariff_id", F.col("year").cast("int").alias("year"),
                    (F.col("contract_fee") * growth).alias("contract_fee")))


def amortize_contract_fee(projected_rates: DataFrame, projected_fees: DataFrame) -> DataFrame:
    """Hourly share of each projected year's fee: the year's fee over its 8,760 or 8,784 hours."""
    hours_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))) * 24
    return (projected_rates.select("tariff_id", "ts", "year")
            .join(broadcast_small(projected_fees), ["tariff_id", "year"])
            .select("tariff_id", "ts", "year",
                    (F.col("contract_fee") / hours_in_year.cast("double")).alias("contract_fee_hourly")))


def rec_price_curve(spark: SparkSession, start_year: int, end_year: int, initial_rec: float,
                    rate_increase: float) -> DataFrame:
    """Yearly renewable energy certificate price with compound growth, end year included:
    ``initial_rec * (1 + g) ** (year - start_year)``.  Empty when ``end_year < start_year``."""
    if end_year < start_year:
        return spark.createDataFrame([], "year int, value double")
    years = spark.range(start_year, end_year + 1).select(F.col("id").cast("int").alias("year"))
    growth = F.pow(F.lit(1.0) + F.lit(float(rate_increase)),
                   (F.col("year") - F.lit(start_year)).cast("double"))
    return years.select("year", (F.lit(float(initial_rec)) * growth).alias("value"))
