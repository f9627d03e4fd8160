"""Read the raw input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wattsweep.sources.schemas import SCHEMAS


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hourly deliveries, as delivered (copies, restatements, bad values included)."""
    return _read(spark, data_dir, "meter_readings")


@dataclass(frozen=True)
class Tables:
    """The raw inputs of one settlement run.  All are lazy DataFrames."""

    meter_readings: DataFrame
    sites: DataFrame
    tou_grid: DataFrame
    season_map: DataFrame
    tariff_rates: DataFrame
    tariff_fees: DataFrame
    contract_terms: DataFrame

    def with_readings(self, readings: DataFrame) -> "Tables":
        """The same tables with another set of deliveries (for example a stream's state)."""
        return Tables(readings, self.sites, self.tou_grid, self.season_map, self.tariff_rates,
                      self.tariff_fees, self.contract_terms)


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the seven input tables of a data folder with their explicit schemas."""
    return Tables(*(_read(spark, data_dir, name) for name in SCHEMAS))
