"""Settle solar power purchase agreements (PPA) against time-of-use grid tariffs on Spark.

The library turns raw hourly meter deliveries, tariff sheets and candidate contract terms into
per-site settlement results: every eligible site is settled under every valid contract row at every
coverage level, with and without a battery, and the results feed optimum, comparison, ledger and
profiling reports. Every operator is a ``DataFrame -> DataFrame`` function; parameters travel as
columns, so a sweep over many sites and contracts is one Spark job rather than a driver loop.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
