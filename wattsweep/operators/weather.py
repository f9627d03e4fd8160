"""How much bills depend on the weather: many settlements with each site's sunny and cloudy days rearranged.

A rearranged month is a choice of a donor day for every day.  Costs add up over days and the demand charge needs only
each day's largest purchase, so every pair of a day and a donor in the same month is settled once, and each draw
sums table entries instead of settling hours again.  A group is one site's series with a few contracts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.session import broadcast_small

# Executors need numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS_PER_GROUP = 8

RISK_SCHEMA = ("site_id long, terms_id string, ppa_percent int, total_cost double, mean_cost double, p10_cost double, "
               "p50_cost double, p90_cost double, best_share double")


def _by_day(hours: pd.DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Month of every day in time order, and (days x 24) tables of the hourly values, NaN where an hour is missing."""
    ts = hours["ts"].to_numpy().astype("datetime64[h]")
    days, row = np.unique(ts.astype("datetime64[D]"), return_inverse=True)
    at = row, (ts - days[row]).astype(int)
    tables = {}
    for c in ("load_kwh", "solar_kwh", "rate"):
        tables[c] = np.full((len(days), 24), np.nan)
        tables[c][at] = hours[c].to_numpy(float)
    return days.astype("datetime64[M]"), tables


def _settle_day(load: np.ndarray, rate: np.ndarray, solar: np.ndarray, c: dict) -> tuple[np.ndarray, np.ndarray]:
    """Cost and largest grid purchase of one day: (donors x scenarios), from (donors x hours) of solar.

    What is bought under the contract is the load less the grid's part, plus what the minimum take exceeds the load by."""
    lit = solar.any(axis=0)
    dark_load, dark_cost = load[~lit], load[~lit] @ rate[~lit]
    load, rate, solar = load[lit], rate[lit], solar[:, lit]

    def missing(share: np.ndarray) -> np.ndarray:
        """The load that these shares of solar leave open: (hours x donors x scenarios)."""
        left = solar.T[:, :, None] * -share
        left += load[:, None, None]
        return np.maximum(left, np.zeros(left.shape[2]), left)

    # Where the contract is cheaper than the grid, all solar may be used, else only the minimum take.
    grid = missing(np.where(c["price"] < rate[:, None], c["share"], c["take"])[:, None])
    peak, energy = grid.max(axis=0, initial=dark_load.max(initial=0.0)), grid.sum(axis=0)
    # Summed in the order of hours, unlike a matrix product, so donors that change nothing give exactly equal costs.
    grid *= rate[:, None, None]
    cost = grid.sum(axis=0)
    excess = solar.sum(axis=1)[:, None] * c["take"] - load.sum() + energy
    # With a lower minimum take, solar bought by choice fills the gap between take and load.
    part = c["partial"]
    if len(part):
        excess[:, part] = np.maximum(solar.T[:, :, None] * c["take"][part] - load[:, None, None], 0.0).sum(axis=0)
    cost += c["price"] * (load.sum() - energy + excess) - c["resale"] * excess + dark_cost
    return cost, peak


def _site_risk(hours: pd.DataFrame, plan: pd.DataFrame, draws: int, seed: int) -> pd.DataFrame:
    if hours.empty or plan.empty:
        return pd.DataFrame({c.split()[0]: [] for c in RISK_SCHEMA.split(", ")})
    site_id, fee = int(hours["site_id"].iloc[0]), float(hours["contract_fee"].iloc[0])
    months, tables = _by_day(hours)
    first = np.searchsorted(months, months)
    n_days = np.searchsorted(months, months, side="right") - first
    # The same draws for all contracts of a site, whatever the order of its rows.
    donor = np.random.default_rng([seed, site_id % 2**64]).integers(0, n_days, (draws, len(months)))
    # The coverage levels of all contracts stand side by side.
    plan = plan.sort_values("terms_id")
    percents = np.concatenate(plan["percents"].to_list())
    levels = plan["percents"].str.len().to_numpy()
    price, mintake, resell, resell_rate = (np.repeat(plan[c].to_numpy(float), levels) for c in (
        "ppa_price", "ppa_mintake", "ppa_resell", "ppa_resellrate"))
    share = percents / 100.0
    contracts = dict(price=price, share=share, take=share * mintake, partial=np.flatnonzero(mintake != 1.0),
                     resale=price * resell_rate * resell)
    # Row 0 leaves every day as it was.
    cost, peak, found = np.zeros((3, draws + 1, len(percents)))
    for day in range(len(months)):
        known = ~np.isnan(tables["load_kwh"][day])
        donors = tables["solar_kwh"][first[day]:first[day] + n_days[day], known]
        solar = np.where(np.isnan(donors), tables["solar_kwh"][day, known], donors)
        day_cost, day_peak = _settle_day(tables["load_kwh"][day, known], tables["rate"][day, known], solar, contracts)
        chosen = np.append(day - first[day], donor[:, day])
        cost += np.take(day_cost, chosen, axis=0, out=found, mode="clip")
        np.maximum(peak, np.take(day_peak, chosen, axis=0, out=found, mode="clip"), out=peak)
    total, drawn = np.split(cost + peak * fee, [1])
    low, middle, high = np.quantile(drawn, [0.1, 0.5, 0.9], axis=0)
    best_share = []
    for bills in np.split(drawn, np.cumsum(levels)[:-1], axis=1):
        least = bills.min(axis=1, keepdims=True)
        best = (bills <= least + 1e-9 * np.abs(least)).argmax(axis=1)
        best_share.append(np.bincount(best, minlength=bills.shape[1]) / draws)
    return pd.DataFrame({
        "site_id": site_id, "terms_id": np.repeat(plan["terms_id"].to_numpy(object), levels),
        "ppa_percent": percents.astype(np.int32), "total_cost": total[0],
        "mean_cost": total[0] + (drawn - total).mean(axis=0), "p10_cost": low, "p50_cost": middle, "p90_cost": high,
        "best_share": np.concatenate(best_share)})


def weather_risk(hours: DataFrame, eligible: DataFrame, terms: DataFrame, draws: int, seed: int) -> DataFrame:
    """Mean, quantiles and best coverage of bills over ``draws`` rearrangements of each site's days within months.

    Every day keeps its load and rates and takes the solar output of a random day of the same month, hour by hour;
    where that day lacks an hour, the day keeps its own.  ``best_share`` is the share of draws in which a coverage is
    the cheapest of its contract."""
    group = F.floor((F.col("terms_idx") - 1) / TERMS_PER_GROUP).alias("terms_group")
    plan = eligible.select("site_id").crossJoin(broadcast_small(terms.select(
        group, "terms_id", "ppa_price", "ppa_mintake", "ppa_resell", "ppa_resellrate", "percents")))
    # Fresh attributes for the keys, as both sides may descend from one sites table.
    key = [F.col(c).alias(c) for c in ("site_id", "terms_group")]
    rows = (hours.select("site_id", "ts", "load_kwh", "solar_kwh", "rate", "contract_fee")
            .join(broadcast_small(terms.select(group).distinct()), how="cross"))
    plan = plan.select(*key, *plan.columns[2:])
    return (rows.groupBy("site_id", "terms_group").cogroup(plan.groupBy("site_id", "terms_group"))
            .applyInPandas(lambda h, p: _site_risk(h, p, draws, seed), schema=RISK_SCHEMA))
