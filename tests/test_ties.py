"""Costs that are equal but for their last digits: the stated order of ties decides."""

from pyspark.sql import functions as F

from wattsweep.operators import compare


def test_ties_ignore_the_last_digits(spark):
    # Made-up costs: 0.1 + 0.2 and 0.3 differ in their last digit.
    rows = [(1, "B", False, 0, 0.3), (1, "A", True, 10, 0.1 + 0.2), (1, "A", False, 20, 0.1 + 0.2),
            (1, "A", False, 30, 0.3), (1, "A", False, 40, 0.4), (2, "A", False, 0, None)]
    measures = ["total_cost", "total_cost_with_carbon", "total_cost_per_kwh", "total_cost_with_carbon_per_kwh",
                "emissions_per_kwh", "total_emissions"]
    tagged = spark.createDataFrame(
        rows, "site_id long, terms_id string, with_storage boolean, ppa_percent int, cost double").select(
        "*", F.lit(0.0).alias("carbon_cost"), *[F.col("cost").alias(m) for m in measures])
    for n in (1, 5):
        parts = tagged.repartition(n)
        assert [tuple(r)[:4] for r in compare.best_offer_per_site(parts).collect()] == [(1, "A", False, 20)]
        best = {tuple(r)[:3]: r.ppa_percent for r in compare.optimal_scenario(parts).collect()}
        assert best == {(1, "B", False): 0, (1, "A", True): 10, (1, "A", False): 20, (2, "A", False): None}
        least = {tuple(r)[:3]: (r.min_cost_percent, r.min_emission_percent) for r in compare.curve_minima(parts).collect()}
        assert least[1, "A", False] == (20, 20)
