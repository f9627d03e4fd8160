"""Readers with explicit schemas and result writers."""

from wattsweep.sources.tables import Tables, read_meter_readings, read_tables
from wattsweep.sources.sinks import save, write_csv, write_table
from wattsweep.sources.site_table import SiteTable

__all__ = ["SiteTable", "Tables", "read_meter_readings", "read_tables", "save", "write_csv",
           "write_table"]
