"""Contract terms: validation and expansion into coverage scenarios.

Every rule is a column expression, so one pass over the terms lists every violation of every row;
a null in a checked field counts as breaking that field's rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.functions import strict_date

def numeric_rules():
    """Rules on numeric fields of a terms row, in report order: (rule, condition that breaks it)."""
    return [
        ("range_start_negative", F.col("ppa_range_start") < 0),
        ("range_end_before_start", F.col("ppa_range_end") < F.col("ppa_range_start")),
        ("step_not_positive", F.col("ppa_range_step") <= 0),
        ("price_not_positive", ~(F.col("ppa_price") > 0) | F.isnan("ppa_price")),
        ("mintake_out_of_range", ~F.col("ppa_mintake").between(0, 1) | F.isnan("ppa_mintake")),
        ("resellrate_out_of_range", ~F.col("ppa_resellrate").between(0, 1) | F.isnan("ppa_resellrate")),
        ("ess_capacity_negative", (F.col("ess_capacity") < 0) | F.isnan("ess_capacity")),
        ("ess_price_negative", (F.col("ess_price") < 0) | F.isnan("ess_price")),
    ]


def _broken(cond):
    return F.coalesce(cond, F.lit(True))


def _date_rule():
    """The chained period rules: at most one of them fires."""
    start, end = strict_date("start_date"), strict_date("end_date")
    days = F.datediff(end, start) + 1
    return (F.when(start.isNull() | end.isNull(), F.lit("date_invalid"))
            .when(end < start, F.lit("end_before_start"))
            .when(_broken(days > F.col("max_analysis_days")), F.lit("period_too_long")))


def with_violations(terms: DataFrame) -> DataFrame:
    """Terms with an array column ``violations`` listing every broken rule, in rule order."""
    checks = [F.when(_broken(cond), F.lit(rule)) for rule, cond in numeric_rules()] + [_date_rule()]
    return terms.withColumn("violations", F.array_compact(F.array(*checks)))


def valid_terms(terms: DataFrame) -> DataFrame:
    """Terms rows without any violation, with parsed period bounds as naive timestamps."""
    return (with_violations(terms).filter(F.size("violations") == 0).drop("violations")
            .withColumn("period_start", strict_date("start_date").cast("timestamp_ntz"))
            .withColumn("period_end", strict_date("end_date").cast("timestamp_ntz")))


def site_violations(sites: DataFrame) -> DataFrame:
    cap = F.col("load_capacity_mw")
    bad = cap.isNull() | F.isnan(cap) | (cap <= 0)
    return sites.filter(bad).select(
        F.lit("site").alias("entity"), F.col("site_id").cast("string").alias("entity_id"),
        F.lit("capacity_not_positive").alias("rule"))


def validate_contract_terms(terms: DataFrame, sites: DataFrame) -> DataFrame:
    """Every broken rule, one row each: ``(entity, entity_id, rule)``."""
    t = (with_violations(terms)
         .select(F.lit("terms").alias("entity"), F.col("terms_id").alias("entity_id"),
                 F.explode("violations").alias("rule")))
    return t.unionByName(site_violations(sites))


def scenario_grid(valid: DataFrame) -> DataFrame:
    """One row per valid terms row and coverage percent: start, start + step, ... while not beyond
    the end.  Carries the terms' parameters so the grid can drive a settlement directly."""
    percents = F.sequence("ppa_range_start", "ppa_range_end", "ppa_range_step")
    return (valid.withColumn("scenario_count", F.size(percents))
            .withColumn("ppa_percent", F.explode(percents))
            .withColumn("ppa_factor", F.col("ppa_percent") / F.lit(100.0))
            .withColumn("ppa_scenario", F.concat(F.lit("PPA"), F.col("ppa_percent").cast("string"))))


def scenario_grid_report(valid: DataFrame) -> DataFrame:
    return scenario_grid(valid).select("terms_id", "ppa_percent", "ppa_factor", "ppa_scenario",
                                       F.col("scenario_count").cast("int"))
