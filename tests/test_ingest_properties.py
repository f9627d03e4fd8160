"""Ingest laws on random made-up deliveries: order, repeats and re-runs change nothing."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import make_tables, reading
from wattsweep.operators import ingest

delivery = st.tuples(
    st.integers(min_value=1, max_value=3),                           # site
    st.integers(min_value=0, max_value=5),                           # hour
    st.sampled_from([0.0, 0.4, 1.3, -0.2, float("nan"), None]),      # load, odd values included
    st.sampled_from([0.0, 0.5, -0.1, None]),                          # solar
    st.integers(min_value=0, max_value=3),                           # arrival offset (ties happen)
)


def _expected(rows):
    """Latest version per hour by (received_at, reading_id), straight from the definition."""
    best = {}
    for r in rows:
        key = (r[1], r[3])
        if key not in best or (r[7], r[0]) > (best[key][7], best[key][0]):
            best[key] = r
    clean = {}
    for key, r in best.items():
        load, solar = r[4], r[5]
        bad = (load is None or math.isnan(load) or load < 0 or solar is None or math.isnan(solar) or solar < 0)
        if not bad:
            clean[key] = (r[0], load, solar)
    return clean


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(delivery, min_size=1, max_size=25), st.integers(min_value=0, max_value=10_000))
def test_latest_version_laws(spark, items, seed):
    rows = [reading(i + 1, site, hour, load, solar, received_offset_h=off)
            for i, (site, hour, load, solar, off) in enumerate(items)]
    df = make_tables(spark, rows, []).meter_readings
    clean = ingest.ingest(df)[0]
    got = {(r.site_id, r.ts): (r.reading_id, r.load, r.solar) for r in clean.collect()}
    assert got == _expected(rows)
    shuffled = df.unionByName(df.limit(3)).orderBy(F.rand(seed)).repartition(3)
    assert sorted(ingest.ingest(shuffled)[0].collect()) == sorted(clean.collect())
    again = ingest.merge_versions(ingest.latest_versions(df), df)
    assert sorted(ingest.clean_hours(again).collect()) == sorted(clean.collect())
