"""Settlement queries against a plain-Python, hour-by-hour settlement of random made-up sites."""

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import make_tables, reading, terms_row
from wattsweep.operators import compare, settlement
from wattsweep.plans.run import SettlementRun

BANDS = {h: ("PEAK" if 10 <= h <= 17 else "OFF") for h in range(24)}
RATES = {"OFF": 90.0, "PEAK": 170.0}          # PEAK equals one contract price: strict comparison
FEE = 5000.0


def brute_force(hours, cap, t, with_battery):
    """One site, one terms row: per coverage, the bill and flows, stepping hours in time order."""
    peak_solar_mw = max(h["solar"] for h in hours) * cap
    capacity = peak_solar_mw * t["ess_capacity"] * 1000.0 if with_battery else 0.0
    out = {}
    for pct in range(t["start"], t["end"] + 1, t["step"]):
        soc = 0.0
        acc = dict(ppa=0.0, resale=0.0, grid_energy=0.0, emissions=0.0, load=0.0, ess=0.0, peak=-1.0,
                   peak_ts=None, peak_hours=0, gen=0.0, used=0.0, purchase=0.0, excess=0.0, resold=0.0)
        for h in sorted(hours, key=lambda h: h["ts"]):
            L = h["load"] * cap * 1000.0
            g = h["solar"] * cap * 1000.0 * pct / 100.0
            r, p = h["rate"], t["price"]
            m = g * t["mintake"]
            o = min(g - m, max(L - m, 0.0)) if p < r else 0.0
            u = m + o
            x, d = max(u - L, 0.0), max(L - u, 0.0)
            charge = min(x, max(capacity - soc, 0.0))
            discharge = min(d, soc)
            soc = soc + charge - discharge
            spill, grid = x - charge, d - discharge
            resold = spill if t["resell"] else 0.0
            acc["ppa"] += u * p
            acc["resale"] += resold * p * t["resellrate"]
            acc["grid_energy"] += grid * r
            acc["emissions"] += min(u, L) * t["ef"] + grid * h["emission"]
            acc["load"] += L
            acc["ess"] += discharge * p * t["ess_price"]
            acc["gen"] += g
            acc["used"] += min(u, L)
            acc["purchase"] += u
            acc["excess"] += x
            acc["resold"] += resold
            if grid > acc["peak"]:
                acc["peak"], acc["peak_ts"], acc["peak_hours"] = grid, h["ts"], 1
            elif grid == acc["peak"]:
                acc["peak_hours"] += 1
        demand = max(0.0, acc["peak"]) * FEE
        total = acc["ppa"] - acc["resale"] + acc["grid_energy"] + demand + acc["ess"]
        carbon = acc["emissions"] / 1000.0 * t["carbon"]
        out[pct] = dict(acc, demand=demand, total=total, carbon=carbon, twc=total + carbon)
    return out


site_strategy = st.lists(
    st.tuples(st.sampled_from([0.0, 0.25, 0.5, 0.75, 1.25]),      # load share, zero included
              st.sampled_from([0.0, 0.0, 0.125, 0.5, 1.0]),         # solar share
              st.sampled_from([0.0, 0.25, 0.5])),                   # grid emission factor
    min_size=2, max_size=30)

terms_strategy = st.fixed_dictionaries(dict(
    price=st.sampled_from([60.0, 130.0, 170.0]), mintake=st.sampled_from([0.0, 0.5, 1.0]),
    resell=st.booleans(), resellrate=st.sampled_from([0.5, 0.9]), ef=st.sampled_from([0.0, 0.125]),
    carbon=st.sampled_from([0.0, 40000.0]), ess_capacity=st.sampled_from([0.0, 0.25, 2.0]),
    ess_price=st.sampled_from([0.0, 0.5]), start=st.sampled_from([0, 10]), step=st.sampled_from([25, 50]),
))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(site_a=site_strategy, site_b=site_strategy, t=terms_strategy,
       skip=st.integers(min_value=1, max_value=5))
def test_queries_match_brute_force(spark, site_a, site_b, t, skip):
    t = dict(t, end=t["start"] + 2 * t["step"])
    caps = {1: 2.0, 2: 0.5}
    start = datetime(2024, 1, 1)
    rows, hours = [], {1: [], 2: []}
    rid = 1
    for site, series in ((1, site_a), (2, site_b)):
        for i, (load, solar, emission) in enumerate(series):
            k = i * skip                                    # gaps between delivered hours
            ts = start + timedelta(hours=k)
            rows.append(reading(rid, site, k, load, solar, emission=emission))
            rid += 1
            hours[site].append(dict(ts=ts, load=load, solar=solar, emission=emission,
                                    rate=RATES[BANDS[ts.hour]]))
    rows.reverse()                                          # arrival order is not time order
    tables = make_tables(
        spark, rows, [(1, 7, "T", caps[1], "a"), (2, 7, "T", caps[2], "b")], band_by_hour=BANDS,
        rates=[("T", "OFF", RATES["OFF"]), ("T", "PEAK", RATES["PEAK"])], fees=[("T", FEE)],
        terms=[terms_row("x", price=t["price"], mintake=t["mintake"], resell=t["resell"],
                         resellrate=t["resellrate"], ef=t["ef"], start=t["start"], end=t["end"],
                         step=t["step"], carbon=t["carbon"], ess=True, ess_capacity=t["ess_capacity"],
                         ess_price=t["ess_price"])])
    run = SettlementRun(spark, tables, materialize=False)
    expect = {(s, b): brute_force(hours[s], caps[s], t, b) for s in (1, 2) for b in (False, True)}

    def close(a, b):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)

    for with_battery, df in ((False, run.sweep), (True, run.sweep_storage)):
        rows_out = df.collect()
        assert len(rows_out) == 2 * 3
        for r in rows_out:
            e = expect[(r.site_id, with_battery)][r.ppa_percent]
            assert close(r.total_cost, e["total"]), (with_battery, r.ppa_percent)
            assert close(r.grid_demand_cost, e["demand"])
            assert close(r.ess_cost, e["ess"])
            assert close(r.total_emissions, e["emissions"])
            assert close(r.total_cost_with_carbon, e["twc"])
            if e["load"] == 0:
                assert r.total_cost_per_kwh is None
            else:
                assert close(r.total_cost_per_kwh, e["total"] / e["load"])

    for r in settlement.demand_peak(run.hours, run.terms).collect():
        e = expect[(r.site_id, False)][r.ppa_percent]
        assert close(r.peak_grid_kw, max(0.0, e["peak"]))
        assert r.peak_hours == (e["peak_hours"] if e["peak"] > 0 else 0)
        assert r.peak_ts == (e["peak_ts"] if e["peak"] > 0 else None)

    sums = settlement.sweep_sums(run.hours, run.terms)
    for with_battery, src in ((False, sums), (True, run.storage_sums)):
        for r in compare.scenario_diagnostics(src, with_battery).collect():
            e = expect[(r.site_id, with_battery)][r.ppa_percent]
            assert r.ppa_percent > 0
            assert close(r.ppa_gen_kwh, e["gen"]) and close(r.purchased_kwh, e["purchase"])
            assert close(r.resold_kwh, e["resold"]) and close(r.excess_kwh, e["excess"])
            assert close(r.load_met_share, e["used"] / e["load"] if e["load"] else 0.0)

    flows = run.storage_hourly.collect()
    for r in flows:
        assert -1e-9 <= r.opening_soc_kwh and -1e-9 <= r.closing_soc_kwh
        used = min(r.purchase_kwh, r.load_kwh)
        assert close(r.load_kwh, used + r.discharge_kwh + r.grid_kwh)
        assert close(r.purchase_kwh, used + r.charge_kwh + r.spill_kwh)

    for r in run.optimal.collect():
        costs = expect[(r.site_id, r.with_storage)]
        first = costs[min(costs)]
        measure = "twc" if first["carbon"] > 0 else "total"
        best = min(costs, key=lambda pct: (costs[pct][measure], pct))
        assert r.carbon_included == (first["carbon"] > 0)
        assert r.ppa_percent == best or close(costs[r.ppa_percent][measure], costs[best][measure])

    for r in compare.best_offer_per_site(run.tagged).collect():
        cands = [(v["total"], b, pct) for b in (False, True)
                 for pct, v in expect[(r.site_id, b)].items()]
        assert close(r.total_cost, min(cands)[0])
