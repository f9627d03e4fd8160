"""Corrections of monthly invoices that were issued before all readings had come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.operators.ingest import HOUR_KEY, quarantine_reason

DAY_MICROS = 86_400_000_000


def invoiced_readings(readings: DataFrame, invoice_day: int = 5) -> DataFrame:
    """Per site and hour: the valid reading now, and the one that the month's invoice rested on.

    A month is invoiced at 00:00 UTC on ``invoice_day`` of the next month, from what had arrived before.
    Both picks share one aggregate, which combines repeated deliveries before its shuffle."""
    month = F.trunc(F.to_date("ts"), "month")
    invoiced_on = F.date_add(F.add_months(month, 1), invoice_day - 1)
    in_time = F.unix_micros("received_at") < F.unix_date(invoiced_on).cast("bigint") * F.lit(DAY_MICROS)
    order = F.struct("received_at", "reading_id")
    then = F.max_by(F.struct("reading_id", "load", "solar"), F.when(in_time, order))
    picked = readings.groupBy(*HOUR_KEY).agg(F.max_by("reading_id", order).alias("reading_id"), then.alias("then"))
    usable = F.col("then").isNotNull() & quarantine_reason("then.load", "then.solar").isNull()
    return picked.select(*HOUR_KEY, "reading_id",
                         F.when(usable, F.col("then.reading_id")).alias("invoiced_id"),
                         F.when(usable, F.col("then.load")).alias("invoiced_load"))


def invoice_true_up(hours: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Per site and month: the grid energy charge as invoiced, as it stands now, and the correction.

    ``hours`` are settlement hours.  An hour without a usable reading in time was not invoiced."""
    kwh = F.col("invoiced_load") * F.col("load_capacity_mw") * F.lit(1000.0)
    same = F.coalesce(F.col("invoiced_id") == F.col("reading_id"), F.lit(False))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0.0))

    return (hours.join(invoiced, HOUR_KEY)
            .groupBy("site_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
            .agg(F.count("invoiced_id").alias("invoiced_hours"), F.count(F.lit(1)).alias("final_hours"),
                 F.count_if(~same).alias("changed_hours"),
                 total(kwh).alias("invoiced_kwh"), total("load_kwh").alias("final_kwh"),
                 total(kwh * F.col("rate")).alias("invoiced_cost"),
                 total(F.col("load_kwh") * F.col("rate")).alias("final_cost"))
            .withColumn("correction", F.when(F.col("changed_hours") == 0, F.lit(0.0))
                        .otherwise(F.col("final_cost") - F.col("invoiced_cost"))))
