"""One settlement run over a data folder: the shared, lazily built intermediate frames.

Two intermediates are written once per run to a fresh folder below the session's work root and
read back: the latest-version table of the deliveries and the settlement-ready hours.  Each is
used by several downstream branches (clean series, quarantine, eligibility, both sweeps, ledger);
writing them cuts the lineage, so a lost executor re-runs only the current stage, and no branch
re-shuffles the raw deliveries.  The small dimension tables (rate lookup, terms, scenario grid)
are persisted in memory; their size is counted before any broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsweep.operators import compare, ingest, prepare, report, settlement, storage, tariff, terms
from wattsweep.session import broadcast_small, new_run_dir
from wattsweep.sources import Tables, read_tables, save


class SettlementRun:
    """Inputs and shared intermediates of one run.

    ``year`` is the calendar year priced by the tariff reports; ``include_end_day`` extends each
    terms row's detail period to the end of its last day.  ``versions`` may name an already
    ingested versions table (the output of the ingest job, one row per site and hour), in which case
    the raw deliveries are not read again.  ``materialize_hours=False`` leaves the settlement hours unwritten, for jobs
    that write them themselves.  ``align="position"`` prices the k-th clean hour of a site with
    the k-th hour of ``year``'s calendar instead of joining on the timestamp."""

    def __init__(self, spark: SparkSession, tables: Tables, year: int = 2024,
                 include_end_day: bool = False, materialize: bool = True,
                 versions: DataFrame | None = None, materialize_hours: bool = True,
                 align: str = "ts"):
        self.spark = spark
        self.t = tables
        self.year = year
        self.include_end_day = include_end_day
        self.materialize = materialize
        self._given_versions = versions
        self.materialize_hours = materialize_hours
        if align not in ("ts", "position"):
            raise ValueError("align must be 'ts' or 'position'")
        self.align = align

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, "settlement-run")

    def _written(self, df: DataFrame, name: str, **layout) -> DataFrame:
        if not self.materialize:
            return df
        return save(df, f"{self.run_dir}/{name}", **layout)

    @staticmethod
    def _small(df: DataFrame) -> DataFrame:
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **kw) -> "SettlementRun":
        return cls(spark, read_tables(spark, data_dir), **kw)

    # ---- readings ------------------------------------------------------------------------
    @cached_property
    def versions(self) -> DataFrame:
        if self._given_versions is not None:
            return (self._given_versions.select(*ingest.VERSION_INPUT)
                    .withColumn("reason", ingest.quarantine_reason()))
        versions = ingest.latest_versions(self.t.meter_readings)
        # Whole sites per task, and so per file: sums per site are then nearly complete before any later shuffle.
        return self._written(versions, "versions", sort_by=ingest.HOUR_KEY)

    @cached_property
    def clean(self) -> DataFrame:
        return ingest.clean_hours(self.versions)

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest.quarantined_hours(self.versions)

    # ---- tariffs -------------------------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return self._small(tariff.rate_lookup(self.t.tou_grid, self.t.season_map, self.t.tariff_rates))

    @cached_property
    def usable_lookup(self) -> DataFrame:
        return self._small(tariff.usable_lookup(self.lookup, self.t.tariff_fees))

    @cached_property
    def unusable_tariffs(self) -> DataFrame:
        return tariff.unusable_tariffs(self.lookup, self.t.tariff_fees, self.t.tariff_rates)

    def priced_calendar(self, year: int | None = None) -> DataFrame:
        return tariff.priced_calendar(self.spark, self.usable_lookup, year or self.year)

    # ---- terms ---------------------------------------------------------------------------
    @cached_property
    def valid_terms(self) -> DataFrame:
        return self._small(terms.valid_terms(self.t.contract_terms))

    @cached_property
    def violations(self) -> DataFrame:
        return terms.validate_contract_terms(self.t.contract_terms, self.t.sites)

    @cached_property
    def grid(self) -> DataFrame:
        return self._small(terms.scenario_grid(self.valid_terms))

    @cached_property
    def storage_terms_ids(self) -> DataFrame:
        return self.valid_terms.filter(F.col("ess_include")).select("terms_id")

    # ---- sites and hours -----------------------------------------------------------------
    @cached_property
    def priced(self) -> DataFrame:
        if self.align == "position":
            year = tariff.year_hours(self.spark, self.year).select(
                "ts", F.month("ts").alias("month"), F.hour("ts").alias("hour"))
            calendar = year.join(broadcast_small(self.lookup), ["month", "hour"])
            return prepare.price_hours_by_position(self.clean, self.t.sites, calendar,
                                                   self.t.tariff_fees)
        return prepare.price_hours(self.clean, self.t.sites, self.lookup, self.t.tariff_fees)

    @cached_property
    def site_status(self) -> DataFrame:
        status = prepare.site_status(self.priced, self.quarantine, self.t.sites, self.versions)
        return self._small(prepare.with_reasons(status, self.t.tariff_fees))

    @cached_property
    def rejections(self) -> DataFrame:
        return prepare.site_rejections(self.site_status)

    @cached_property
    def eligible(self) -> DataFrame:
        return prepare.eligible_sites(self.site_status)

    @cached_property
    def hours(self) -> DataFrame:
        hours = prepare.settlement_hours(self.priced, self.eligible)
        return self._written(hours, "hours") if self.materialize_hours else hours

    @cached_property
    def terms(self) -> DataFrame:
        """Valid terms rows with their coverage levels: the sweep's parameter table."""
        return self._small(settlement.sweep_terms(self.valid_terms))

    @cached_property
    def plan(self) -> DataFrame:
        """Eligible sites x valid battery terms rows: what the battery scan settles."""
        return self._small(storage.storage_plan(self.eligible, self.valid_terms))

    # ---- sweeps --------------------------------------------------------------------------
    @cached_property
    def sums(self) -> DataFrame:
        return settlement.sweep_sums(self.hours, self.terms)

    @cached_property
    def sweep(self) -> DataFrame:
        return settlement.scenario_sweep(self.sums)

    @cached_property
    def storage_sums(self) -> DataFrame:
        return storage.storage_totals(self.hours, self.plan)

    @cached_property
    def sweep_storage(self) -> DataFrame:
        return storage.scenario_sweep_storage(self.storage_sums)

    @cached_property
    def storage_hourly(self) -> DataFrame:
        return storage.storage_hourly(self.hours, self.plan)

    @cached_property
    def storage_balances(self) -> DataFrame:
        return storage.storage_balance(storage.storage_hourly(self.hours, self.plan, storage.BALANCES))

    @cached_property
    def tagged(self) -> DataFrame:
        return compare.tag_results(self.sweep, self.sweep_storage)

    @cached_property
    def optimal(self) -> DataFrame:
        return compare.optimal_scenario(self.tagged)

    @cached_property
    def chosen(self) -> DataFrame:
        return compare.chosen_results(self.optimal, self.tagged)

    # ---- detail period -------------------------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        return settlement.hourly_ledger(self.hours, self.terms, self.include_end_day)

    @cached_property
    def period(self) -> DataFrame:
        return report.period_hours(self.hours, self.terms, self.include_end_day)
