"""Explicit schemas of the raw input tables.

Reading with a fixed schema means a drifting file cannot silently change a column's type, and
lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

METER_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("load", T.DoubleType()),
        T.StructField("solar", T.DoubleType()),
        T.StructField("emission", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("tariff_id", T.StringType()),
        T.StructField("load_capacity_mw", T.DoubleType()),
        T.StructField("site_name", T.StringType()),
    ]
)

# Month columns of the TOU band matrix, January first.
MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

TOU_GRID = T.StructType(
    [T.StructField("hour", T.IntegerType())]
    + [T.StructField(m, T.StringType()) for m in MONTH_COLUMNS]
)

SEASON_MAP = T.StructType(
    [T.StructField("month", T.StringType()), T.StructField("season", T.StringType())]
)

# Season columns of the rate sheet; their names are the season names used by the season map.
SEASON_COLUMNS = ["summer", "mild", "winter"]

TARIFF_RATES = T.StructType(
    [T.StructField("tariff_id", T.StringType()), T.StructField("band", T.StringType())]
    + [T.StructField(s, T.DoubleType()) for s in SEASON_COLUMNS]
)

TARIFF_FEES = T.StructType(
    [T.StructField("tariff_id", T.StringType()), T.StructField("contract_fee", T.DoubleType())]
)

CONTRACT_TERMS = T.StructType(
    [
        T.StructField("terms_id", T.StringType()),
        T.StructField("ppa_price", T.DoubleType()),
        T.StructField("ppa_mintake", T.DoubleType()),
        T.StructField("ppa_resell", T.BooleanType()),
        T.StructField("ppa_resellrate", T.DoubleType()),
        T.StructField("ppa_emission_factor", T.DoubleType()),
        T.StructField("ppa_range_start", T.IntegerType()),
        T.StructField("ppa_range_end", T.IntegerType()),
        T.StructField("ppa_range_step", T.IntegerType()),
        T.StructField("carbon_price", T.DoubleType()),
        T.StructField("ess_include", T.BooleanType()),
        T.StructField("ess_capacity", T.DoubleType()),
        T.StructField("ess_price", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("max_analysis_days", T.IntegerType()),
    ]
)

SCHEMAS = {
    "meter_readings": METER_READINGS,
    "sites": SITES,
    "tou_grid": TOU_GRID,
    "season_map": SEASON_MAP,
    "tariff_rates": TARIFF_RATES,
    "tariff_fees": TARIFF_FEES,
    "contract_terms": CONTRACT_TERMS,
}
