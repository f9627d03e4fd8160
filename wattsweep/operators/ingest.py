"""Raw deliveries -> one valid reading per site and hour, plus feed-quality reports.

A meter hour can be delivered several times: exact copies (same ``reading_id``) and restatements
(new ``reading_id``, later ``received_at``).  The valid version of an hour is the one that arrived
last (ties broken by the larger ``reading_id``).  A valid version with a null, NaN or negative load
or solar is quarantined; an earlier good version never stands in for it.

The latest-version pick is a ``max_by`` aggregate keyed by ``(site_id, ts)``.  Deliveries are shuffled once, by
site, so its result holds whole sites per task in the order of their hours and can be stored as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


HOUR_KEY = ["site_id", "ts"]

# Columns a delivery or a stored version needs for the latest-version pick.
VERSION_INPUT = ["site_id", "ts", "reading_id", "received_at", "account_id", "load", "solar", "emission"]

# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ["load_missing", "load_nan", "load_negative",
                      "solar_missing", "solar_nan", "solar_negative"]


def quarantine_reason(load="load", solar="solar"):
    """First failing check of a reading, or null for a usable one.  Load above 1 is allowed."""
    load, solar = F.col(load), F.col(solar)
    return (F.when(load.isNull(), F.lit("load_missing"))
            .when(F.isnan(load), F.lit("load_nan"))
            .when(load < 0, F.lit("load_negative"))
            .when(solar.isNull(), F.lit("solar_missing"))
            .when(F.isnan(solar), F.lit("solar_nan"))
            .when(solar < 0, F.lit("solar_negative")))


def latest_versions(readings: DataFrame) -> DataFrame:
    """The valid (latest) delivery of every ``(site_id, ts)``, good or bad, with its ``reason``.

    Also accepts a previously stored versions table unioned with new deliveries, which is how
    later deliveries are merged (see :func:`merge_versions`).  Every partition holds whole sites, sorted by hour."""
    order = F.struct("received_at", "reading_id")
    payload = F.struct("reading_id", "received_at", "account_id", "load", "solar", "emission")
    return (readings.select(*VERSION_INPUT).repartition("site_id")
            .groupBy(*HOUR_KEY)
            .agg(F.max_by(payload, order).alias("v"))
            .select(*HOUR_KEY, "v.*")
            .withColumn("reason", quarantine_reason()))


def clean_hours(versions: DataFrame) -> DataFrame:
    """Usable hours: valid versions that pass every check; a null emission factor becomes 0."""
    return (versions.filter(F.col("reason").isNull())
            .select(*HOUR_KEY, "load", "solar",
                    F.coalesce("emission", F.lit(0.0)).alias("emission"),
                    "reading_id", "received_at"))


def quarantined_hours(versions: DataFrame) -> DataFrame:
    """Hours whose valid version is unusable, with the first failing check as ``reason``."""
    return (versions.filter(F.col("reason").isNotNull())
            .select(*HOUR_KEY, "reading_id", "reason", "load", "solar"))


def ingest(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from raw deliveries."""
    versions = latest_versions(readings)
    return clean_hours(versions), quarantined_hours(versions)


def merge_versions(stored_versions: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Merge later deliveries into a stored versions table; latest arrival wins per hour.

    The merge is idempotent and order-free: re-applying a delivery, or applying one older than the
    stored version, changes nothing."""
    return latest_versions(stored_versions.select(*VERSION_INPUT)
                           .unionByName(new_readings.select(*VERSION_INPUT)))


def _distinct_deliveries(readings: DataFrame) -> DataFrame:
    """One row per ``(site_id, ts, reading_id)`` with its copy count.

    Copies are combined map-side before the shuffle, so an hour delivered any number of times
    sends one row per task to the next stage; no task receives a hot group's raw copies."""
    return (readings
            .groupBy("site_id", "ts", "reading_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.first("received_at").alias("received_at"),
                 F.first("load").alias("load"),
                 F.first("solar").alias("solar")))


def restatement_audit(readings: DataFrame) -> DataFrame:
    """Hours delivered in at least two versions: the count and the first vs the valid version."""
    order = F.struct("received_at", "reading_id")
    payload = F.struct("reading_id", "received_at", "load", "solar")
    per_hour = (_distinct_deliveries(readings)
                .groupBy(*HOUR_KEY)
                .agg(F.count(F.lit(1)).alias("versions"),
                     F.min_by(payload, order).alias("f"),
                     F.max_by(payload, order).alias("v")))
    return (per_hour.filter(F.col("versions") >= 2)
            .select(*HOUR_KEY, "versions",
                    F.col("f.reading_id").alias("first_reading_id"),
                    F.col("v.reading_id").alias("valid_reading_id"),
                    F.col("f.received_at").alias("first_received_at"),
                    F.col("v.received_at").alias("valid_received_at"),
                    F.col("f.load").alias("first_load"), F.col("v.load").alias("valid_load"),
                    F.col("f.solar").alias("first_solar"), F.col("v.solar").alias("valid_solar")))


def reading_quality_report(readings: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per site: deliveries, repeated copies, distinct hours, restated hours, quarantined hours,
    first and last hour, and hours never delivered between them."""
    per_hour = (_distinct_deliveries(readings)
                .groupBy(*HOUR_KEY)
                .agg(F.sum("copies").alias("deliveries"),
                     F.count(F.lit(1)).alias("versions")))
    per_site = (per_hour.groupBy("site_id")
                .agg(F.sum("deliveries").alias("deliveries"),
                     F.sum("versions").alias("distinct_rows"),
                     F.count(F.lit(1)).alias("hours"),
                     F.count(F.when(F.col("versions") > 1, True)).alias("restated_hours"),
                     F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts")))
    bad = quarantine.groupBy("site_id").agg(F.count(F.lit(1)).alias("bad_hours"))
    span_hours = F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1
    return (per_site.join(bad, "site_id", "left")
            .select("site_id", "deliveries",
                    (F.col("deliveries") - F.col("distinct_rows")).alias("repeated"),
                    "hours", "restated_hours",
                    F.coalesce("bad_hours", F.lit(0)).cast("bigint").alias("bad_hours"),
                    "first_ts", "last_ts",
                    (span_hours - F.col("hours")).cast("bigint").alias("missing_hours")))


def reading_gap_report(clean: DataFrame) -> DataFrame:
    """Runs of consecutive missing hours between a site's first and last clean hour.

    A window over one site's hours is bounded by the hours of its data window, so no partition
    grows with the size of an account or of the whole fleet."""
    w = Window.partitionBy("site_id").orderBy("ts")
    prev = F.lag("ts").over(w)
    return (clean.select("site_id", "ts")
            .withColumn("prev_ts", prev)
            .withColumn("step", F.timestamp_diff("HOUR", F.col("prev_ts"), F.col("ts")))
            .filter(F.col("step") > 1)
            .select("site_id",
                    (F.col("prev_ts") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col("ts") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (F.col("step") - 1).cast("bigint").alias("hours")))


def late_delivery_report(readings: DataFrame, utc_offset_hours: int = 0) -> DataFrame:
    """How long after the end of its hour each delivery arrives, per site and source.

    ``ts`` is a naive local hour; ``utc_offset_hours`` is the local zone's offset from UTC, used to
    place the hour on the UTC axis of ``received_at``.  Lateness is measured from the end of the
    covered hour, in hours.  Quantiles are approximate (1% relative rank error): this report sets
    stream lateness limits and runs over the whole delivery table."""
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # Seconds of the naive hour on the UTC axis, independent of the session time zone.
    hour_end_utc = (F.timestamp_diff("SECOND", epoch, F.col("ts"))
                    + F.lit(3600 - 3600 * utc_offset_hours))
    late_h = (F.unix_micros("received_at") / F.lit(1e6) - hour_end_utc) / F.lit(3600.0)
    return (readings.select("site_id", "source", late_h.alias("late_h"))
            .groupBy("site_id", "source")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("late_h").alias("min_late_hours"),
                 F.avg("late_h").alias("avg_late_hours"),
                 F.percentile_approx("late_h", [0.5, 0.95, 0.99], 100).alias("q"),
                 F.max("late_h").alias("max_late_hours"),
                 F.count(F.when(F.col("late_h") > 24, True)).alias("later_than_1d"),
                 F.count(F.when(F.col("late_h") > 24 * 7, True)).alias("later_than_7d"))
            .select("site_id", "source", "deliveries", "min_late_hours", "avg_late_hours",
                    F.col("q")[0].alias("p50_late_hours"), F.col("q")[1].alias("p95_late_hours"),
                    F.col("q")[2].alias("p99_late_hours"), "max_late_hours",
                    "later_than_1d", "later_than_7d"))
