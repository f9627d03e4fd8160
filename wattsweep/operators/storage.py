"""Battery (ESS) settlement: a path-dependent stored-energy balance per site, terms and coverage.

The balance is clamped to ``[0, C]`` at every hour, so it is not a clamped running sum and cannot
be a window ``sum``.  The hours of a site and calendar year are co-grouped with a block of
the site's battery scenarios and scanned in time order inside ``applyInArrow``; NumPy steps the
scenarios of a block together, and only the scan runs in Python.  Pricing of the no-battery
quantities uses the same formulas as :mod:`wattsweep.operators.settlement`.

A site's later years need the balance that the earlier ones leave.  Clamped additions compose: whatever
the balance ``s`` before a year, it is ``min(high, max(low, s + added))`` after it.  These three numbers
are found for every year at the same time and folded in order, which gives each year its opening balance
(a parallel prefix scan).  So a long series spreads over tasks, and a task holds one year at most.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattsweep.operators.settlement import results_from_sums
from wattsweep.session import broadcast_small

# The scan functions run in Python workers.  Shipping this module by value means executors need
# numpy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TERMS_PARAMS = ["terms_id", "ppa_price", "ppa_mintake", "ppa_resell", "ppa_resellrate",
                "ppa_emission_factor", "ppa_range_start", "ppa_range_end", "ppa_range_step",
                "carbon_price", "ess_capacity", "ess_price", "ess_size_kwh"]

# Scenarios of one block.  A block holds fewer than twice as many, so hourly rows of a site's year stay small,
# however many terms, coverage levels and battery sizes there are.  Sums keep no hourly rows and take larger blocks,
# as every block reads the site's hours once more.
BLOCK_SCENARIOS = 64
TOTALS_BLOCK_SCENARIOS = 1024

# Hours times scenarios that are settled at once: few enough for the processor's cache, enough for few steps.
SPAN_CELLS = 65_536

# From this number of scenarios on, one hour of a block is enough work for a step of its own.
WIDE_BLOCK = 256

HOUR_INPUT = ["site_id", "ts", "load_kwh", "solar_kwh", "rate", "emission", "contract_fee",
              "load_capacity_mw", "solar"]

TOTALS_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("terms_id", T.StringType()),
    T.StructField("ppa_percent", T.IntegerType()),
    T.StructField("contract_fee", T.DoubleType()), T.StructField("carbon_price", T.DoubleType()),
    T.StructField("load_capacity_mw", T.DoubleType()),
    T.StructField("peak_solar_mw", T.DoubleType()), T.StructField("ess_capacity_kwh", T.DoubleType()),
    T.StructField("ppa_gross", T.DoubleType()), T.StructField("resale_sum", T.DoubleType()),
    T.StructField("peak_grid", T.DoubleType()), T.StructField("peak_ts", T.TimestampNTZType()),
    T.StructField("peak_hours", T.LongType()), T.StructField("grid_energy", T.DoubleType()),
    T.StructField("emissions", T.DoubleType()), T.StructField("load_sum", T.DoubleType()),
    T.StructField("ess_sum", T.DoubleType()), T.StructField("gen_sum", T.DoubleType()),
    T.StructField("used_sum", T.DoubleType()), T.StructField("purchase_sum", T.DoubleType()),
    T.StructField("excess_sum", T.DoubleType()), T.StructField("resold_sum", T.DoubleType()),
    T.StructField("ppa_emissions", T.DoubleType()), T.StructField("grid_emissions", T.DoubleType()),
    T.StructField("charge_sum", T.DoubleType()), T.StructField("discharge_sum", T.DoubleType()),
    T.StructField("hours", T.LongType()), T.StructField("full_hours", T.LongType()),
    T.StructField("empty_hours", T.LongType()),
])

MONTH_PEAKS_SCHEMA = ("site_id long, terms_id string, ppa_percent int, year int, month int, "
                      "peak_grid double, contract_fee double")

HOURLY_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("terms_id", T.StringType()),
    T.StructField("ppa_percent", T.IntegerType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("load_kwh", T.DoubleType()), T.StructField("purchase_kwh", T.DoubleType()),
    T.StructField("excess_kwh", T.DoubleType()), T.StructField("deficit_kwh", T.DoubleType()),
    T.StructField("charge_kwh", T.DoubleType()), T.StructField("discharge_kwh", T.DoubleType()),
    T.StructField("spill_kwh", T.DoubleType()), T.StructField("resold_kwh", T.DoubleType()),
    T.StructField("grid_kwh", T.DoubleType()), T.StructField("ess_cost", T.DoubleType()),
    T.StructField("opening_soc_kwh", T.DoubleType()), T.StructField("closing_soc_kwh", T.DoubleType()),
])


CARRY_SCHEMA = ("site_id long, next_part int, slot int, part int, low array<double>, high array<double>, "
                "added array<double>, start array<double>")

HOUR_KEY = ["site_id", "terms_id", "ppa_percent", "ts"]
BALANCES = ["opening_soc_kwh", "closing_soc_kwh"]
BALANCE_SCHEMA = T.StructType([HOURLY_SCHEMA[c] for c in HOUR_KEY + BALANCES])


# Terms that hourly flows depend on, and hourly rows that hold the balances as arrays over coverage levels.
FLOW_TERMS = ["ppa_price", "ppa_mintake", "ppa_resell", "ess_price"]
BY_LEVEL_SCHEMA = ("site_id long, terms_id string, ts timestamp_ntz, load_kwh double, solar_kwh double, rate double, "
                   "first_percent int, step int, ppa_price double, ppa_mintake double, ppa_resell boolean, "
                   "ess_price double, capacity double, opening_soc_kwh array<double>, closing_soc_kwh array<double>")


def _empty(schema: T.StructType | str) -> pa.Table:
    types = {"bigint": pa.int64(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "timestamp_ntz": pa.timestamp("us"), "array<double>": pa.list_(pa.float64()), "boolean": pa.bool_()}
    fields = (dict(c.split() for c in schema.split(", ")) if isinstance(schema, str)
              else {f.name: f.dataType.simpleString() for f in schema})
    return pa.table({name: pa.array([], types[kind]) for name, kind in fields.items()})


def storage_plan(eligible: DataFrame, valid: DataFrame, sizes_kwh: Sequence[float] = ()) -> DataFrame:
    """Each eligible site paired with each valid terms row that includes a battery: what the battery
    scan settles.  Sites x battery terms rows; the terms side is counted before broadcast.

    ``sizes_kwh`` sets the battery's capacity, one row for each size; without it the capacity follows
    from the terms' share of the site's peak solar."""
    size = F.explode(F.array(*[F.lit(float(s)) for s in sizes_kwh])) if sizes_kwh else F.lit(None).cast("double")
    terms = (valid.filter(F.col("ess_include")).withColumn("ess_size_kwh", size).select(*TERMS_PARAMS)
             .withColumn("ppa_emission_factor", F.coalesce("ppa_emission_factor", F.lit(0.0))))
    return eligible.select("site_id").crossJoin(broadcast_small(terms))


def size_storage(hours: DataFrame, plan: DataFrame) -> DataFrame:
    """Battery size per eligible site and battery terms row: ``peak_solar_mw`` is the site's
    maximum solar share times its capacity; ``ess_capacity_kwh`` is that times the terms' ratio
    times 1000.  It does not depend on coverage."""
    peak = (hours.groupBy("site_id", "load_capacity_mw")
            .agg(F.max("solar").alias("max_solar"))
            .select("site_id", (F.col("max_solar") * F.col("load_capacity_mw")).alias("peak_solar_mw")))
    terms = plan.select("site_id", "terms_id", "ess_capacity")
    return (peak.join(terms, "site_id")
            .select("site_id", "terms_id", "peak_solar_mw",
                    (F.col("peak_solar_mw") * F.col("ess_capacity") * F.lit(1000.0)).alias("ess_capacity_kwh")))


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _lay_out(hours: pa.Table, plan: pa.Table) -> dict:
    """One site and year next to a block of its battery scenarios.

    The scenarios of every terms row are laid side by side as columns, with each scenario's parameters as a
    vector, so one pass over the hours steps them all."""
    order = np.argsort(_column(hours, "ts"), kind="stable")
    rows = sorted(plan.to_pylist(), key=lambda row: row["slot"])
    levels = [np.arange(row["ppa_range_start"], row["ppa_range_end"] + 1, row["ppa_range_step"]) for row in rows]
    pct = np.concatenate(levels)

    def per_scenario(field, dtype=float):
        return np.repeat(np.array([row[field] for row in rows], dtype), [len(x) for x in levels])

    cap_mw = hours.column("load_capacity_mw")[0].as_py()
    peak_solar_mw = rows[0]["peak_solar"] * cap_mw
    size = per_scenario("ess_size_kwh")
    return dict(site_id=hours.column("site_id")[0].as_py(), rows=rows, first=np.cumsum([0] + [len(x) for x in levels]),
                pct=pct, share=pct / 100.0, p=per_scenario("ppa_price"), mintake=per_scenario("ppa_mintake"),
                ef=per_scenario("ppa_emission_factor"), ess_price=per_scenario("ess_price"),
                resell=per_scenario("ppa_resell", bool), resell_rate=per_scenario("ppa_resellrate"),
                terms_id=per_scenario("terms_id", object), carbon_price=per_scenario("carbon_price"),
                fee=hours.column("contract_fee")[0].as_py(), cap_mw=cap_mw, peak_solar_mw=peak_solar_mw,
                capacity=np.where(np.isnan(size), peak_solar_mw * per_scenario("ess_capacity") * 1000.0, size),
                ts=_column(hours, "ts")[order], L=_column(hours, "load_kwh")[order], r=_column(hours, "rate")[order],
                e=_column(hours, "emission")[order], solar=_column(hours, "solar_kwh")[order])


def _bought(z: dict, span: slice, out: np.ndarray | None = None) -> np.ndarray:
    """Energy bought under the contract: (hours x scenarios)."""
    L, solar, take = z["L"][span, None], z["solar"][span, None], z["share"] * z["mintake"]
    bought = np.multiply(solar, take, out)
    # Only below a full minimum take is there anything left to buy by choice.
    free = np.flatnonzero(z["mintake"] != 1.0)
    if len(free):
        offered = solar * np.where(z["p"][free] < z["r"][span, None], z["share"][free], take[free])
        bought[:, free] = np.maximum(bought[:, free], np.minimum(offered, L))
    return bought


def _spans(z: dict):
    """A few hours at a time: the energy that each scenario buys in them, and what it buys in each hour less the load as
    (hours x scenarios), before the battery.  The array is used again for the next hours."""
    n = len(z["pct"])
    step = max(1, SPAN_CELLS // n)
    room = np.empty((min(step, len(z["L"])), n))
    for first in range(0, len(z["L"]), step):
        span = slice(first, first + step)
        L = z["L"][span, None]
        change = _bought(z, span, room[:len(L)])
        yield span, change.sum(axis=0), np.subtract(change, L, change)


def _reached(change: np.ndarray, start: np.ndarray, capacity: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Fill ``out`` with the energy that each hour would leave if the battery had no limits in that hour, and return the
    stored energy after the last one.

    Many scenarios are stepped hour by hour.  With few, the hours are cut into short runs that are stepped side by side,
    as clamped additions compose: first from an empty and a full battery, which gives every run its opening balance, then
    from that balance."""
    n, k = change.shape
    # NumPy compares two arrays much faster than an array and a number.
    if k >= WIDE_BLOCK:
        balance, none = start.copy(), np.zeros(k)
        for added, after in zip(change, out):
            np.add(balance, added, after)
            np.minimum(after, capacity, balance)
            np.maximum(balance, none, balance)
        return balance
    length = max(1, math.isqrt(n))
    runs = -(-n // length)
    steps = np.zeros((runs * length, k))
    steps[:n] = change
    steps = np.ascontiguousarray(steps.reshape(runs, length, k).swapaxes(0, 1))
    bounds, balance = np.zeros((2, runs, k)), np.empty((runs, k))
    bounds[1] = capacity
    limit, none = np.tile(capacity, (runs, 1)), np.zeros((runs, k))
    for added in steps:
        for bound in bounds:
            np.add(bound, added, bound)
            np.minimum(bound, limit, bound)
            np.maximum(bound, none, bound)
    for run, (low, high, total) in enumerate(zip(*bounds, steps.sum(axis=0))):
        balance[run] = start
        start = np.minimum(high, np.maximum(low, start + total))
    for after in steps:
        np.add(balance, after, after)
        np.minimum(after, limit, balance)
        np.maximum(balance, none, balance)
    out[:] = steps.swapaxes(0, 1).reshape(-1, k)[:n]
    return start


def _balances(change: np.ndarray, start: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Stored energy before each hour and after the last one: (hours + 1) x scenarios."""
    out = np.empty((len(change) + 1, len(start)))
    _reached(change, start, capacity, out[1:])
    out[0] = start
    np.maximum(np.minimum(out[1:], capacity), np.zeros(len(start)), out[1:])
    return out


def _scan_site(z: dict):
    """Settle one site and year under a block of its battery scenarios, some hours at a time: the hours, what
    :func:`_spans` and :func:`_reached` find for them, and the balances before the first of them."""
    balance = np.concatenate([np.zeros(n) if row["opening"] is None else np.asarray(row["opening"], float)
                              for row, n in zip(z["rows"], np.diff(z["first"]))])
    room = None
    for span, bought, change in _spans(z):
        room = np.empty_like(change) if room is None else room
        reached = room[:len(change)]
        before, balance = balance, _reached(change, balance, z["capacity"], reached)
        yield span, bought, change, reached, before


def _carry(hours: pa.Table, plan: pa.Table) -> pa.Table:
    """What a year does to any balance before it: bounds and sum of the year's clamped additions."""
    if not hours.num_rows or not plan.num_rows:
        return _empty(CARRY_SCHEMA)
    z = _lay_out(hours, plan)
    low, high, added = np.zeros(len(z["pct"])), z["capacity"], np.zeros(len(z["pct"]))
    for *_, change in _spans(z):
        low, high = (_balances(change, bound, z["capacity"])[-1] for bound in (low, high))
        added += change.sum(axis=0)
    cut = lambda values: pa.array(np.split(values, z["first"][1:-1]), pa.list_(pa.float64()))
    per_row = lambda name, kind: pa.array([row[name] for row in z["rows"]], kind)
    return pa.table({"site_id": pa.array([z["site_id"]] * len(z["rows"]), pa.int64()),
                     **{c: per_row(c, pa.int32()) for c in ("next_part", "slot", "part")},
                     "low": cut(low), "high": cut(high), "added": cut(added), "start": per_row("start", pa.list_(pa.float64()))})


def _fold(years: pd.DataFrame) -> pd.DataFrame:
    """Opening balances of a site's second and later years, for one row of its plan."""
    years = years.sort_values("part")
    start = years["start"].iloc[0]
    balance, rows = 0.0 if start is None else np.asarray(start, float), []
    for year in years.itertuples(index=False):
        balance = np.minimum(year.high, np.maximum(year.low, balance + np.asarray(year.added, float)))
        rows.append((year.site_id, year.next_part, year.slot, balance))
    return pd.DataFrame(rows, columns=["site_id", "part", "slot", "opening"])


def _count(hits: np.ndarray) -> np.ndarray:
    """True values of each column, added up as bytes over as many rows as a byte can count."""
    return np.add.reduceat(hits.view(np.uint8), np.arange(0, len(hits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)


def _totals(hours: pa.Table, plan: pa.Table) -> pa.Table:
    if not hours.num_rows or not plan.num_rows:
        return _empty(TOTALS_SCHEMA)
    z = _lay_out(hours, plan)
    p, n, capacity = z["p"], len(z["pct"]), z["capacity"]
    # A battery of no capacity is always full and empty.
    almost_full = np.where(capacity > 0, capacity - capacity * 1e-9, -np.inf)
    almost_empty = np.where(capacity > 0, capacity * 1e-9, np.inf)
    none, u, x, d, spill, grid, grid_energy, grid_emissions, peak = np.zeros((9, n))
    full_hours, empty_hours, peak_hours = np.zeros((3, n), np.int64)
    peak_ts = np.full(n, np.datetime64("NaT"), z["ts"].dtype)
    weights, part = np.stack([z["r"], z["e"]]), None
    for span, bought, change, reached, _ in _scan_site(z):
        part = np.empty_like(change) if part is None else part
        rest = part[:len(change)]
        full_hours += _count(reached >= almost_full)
        empty_hours += _count(reached <= almost_empty)
        u += bought
        x += np.maximum(change, none, rest).sum(axis=0)
        d -= np.minimum(change, none, rest).sum(axis=0)
        # What no battery could take is spilled, and what it could not give comes from the grid (below zero here).
        lacking = np.minimum(reached, none, rest)
        grid -= lacking.sum(axis=0)
        energy, emissions = weights[:, span] @ lacking
        grid_energy -= energy
        grid_emissions -= emissions
        highest = -lacking.min(axis=0)
        higher = np.flatnonzero((highest >= peak) & (highest > 0))
        if len(higher):
            at_peak, above = lacking[:, higher] == -highest[higher], highest[higher] > peak[higher]
            peak_ts[higher] = np.where(above, z["ts"][span][at_peak.argmax(axis=0)], peak_ts[higher])
            peak_hours[higher] = np.where(above, 0, peak_hours[higher]) + at_peak.sum(axis=0)
            peak[higher] = highest[higher]
        np.subtract(reached, capacity, rest)
        spill += np.maximum(rest, none, rest).sum(axis=0)
    used = u - x
    sums = dict(u=u, x=x, spill=spill, charge=x - spill, discharge=d - grid, grid_energy=grid_energy,
                grid_emissions=grid_emissions)
    resold = np.where(z["resell"], sums["spill"], 0.0)
    return pa.table({
        "site_id": np.full(n, z["site_id"]), "terms_id": pa.array(z["terms_id"], pa.string()),
        "ppa_percent": z["pct"].astype(np.int32), "contract_fee": np.full(n, z["fee"]), "carbon_price": z["carbon_price"],
        "load_capacity_mw": np.full(n, z["cap_mw"]), "peak_solar_mw": np.full(n, z["peak_solar_mw"]),
        "ess_capacity_kwh": z["capacity"], "ppa_gross": sums["u"] * p, "resale_sum": resold * p * z["resell_rate"],
        "peak_grid": peak, "peak_ts": pa.array(peak_ts, pa.timestamp("us")), "peak_hours": peak_hours,
        "grid_energy": sums["grid_energy"], "emissions": used * z["ef"] + sums["grid_emissions"],
        "load_sum": np.full(n, z["L"].sum()), "ess_sum": sums["discharge"] * p * z["ess_price"],
        "gen_sum": z["solar"].sum() * z["share"], "used_sum": used, "purchase_sum": sums["u"], "excess_sum": sums["x"],
        "resold_sum": resold, "ppa_emissions": used * z["ef"], "grid_emissions": sums["grid_emissions"],
        "charge_sum": sums["charge"], "discharge_sum": sums["discharge"], "hours": np.full(n, len(z["L"])),
        "full_hours": full_hours, "empty_hours": empty_hours,
    })


def _month_peaks(hours: pa.Table, plan: pa.Table) -> pa.Table:
    if not hours.num_rows or not plan.num_rows:
        return _empty(MONTH_PEAKS_SCHEMA)
    z = _lay_out(hours, plan)
    months, month_of = np.unique(z["ts"].astype("datetime64[M]").astype(np.int64), return_inverse=True)
    n, n_scen = len(months), len(z["pct"])
    peaks = np.zeros((n, n_scen))
    for span, _, _, reached, _ in _scan_site(z):
        first = np.flatnonzero(np.diff(month_of[span], prepend=-1))
        here = month_of[span][first]
        peaks[here] = np.maximum(peaks[here], -np.minimum.reduceat(reached, first, axis=0))
    return pa.table({
        "site_id": np.full(n * n_scen, z["site_id"]), "terms_id": pa.array(np.tile(z["terms_id"], n), pa.string()),
        "ppa_percent": np.tile(z["pct"].astype(np.int32), n),
        "year": np.repeat(1970 + months // 12, n_scen).astype(np.int32),
        "month": np.repeat(1 + months % 12, n_scen).astype(np.int32),
        "peak_grid": peaks.reshape(-1), "contract_fee": np.full(n * n_scen, z["fee"]),
    })


def _hourly(hours: pa.Table, plan: pa.Table) -> pa.Table:
    """A row per hour and row of the plan, with the balances as arrays over that row's coverage levels."""
    if not hours.num_rows or not plan.num_rows:
        return _empty(BY_LEVEL_SCHEMA)
    z = _lay_out(hours, plan)
    n, none = len(z["L"]), np.zeros(len(z["pct"]))
    opening, closing = np.empty((2, n, len(none)))
    for span, _, _, reached, before in _scan_site(z):
        np.minimum(np.maximum(reached, none), z["capacity"], closing[span])
        opening[span][0], opening[span][1:] = before, closing[span][:-1]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), values.reshape(-1))

    def rows_of(row: dict, a: int, b: int) -> pa.Table:
        constant = {"terms_id": row["terms_id"], "first_percent": row["ppa_range_start"], "step": row["ppa_range_step"],
                    **{c: row[c] for c in FLOW_TERMS}, "capacity": z["capacity"][a]}
        found = {"site_id": np.full(n, z["site_id"]), "ts": pa.array(z["ts"], pa.timestamp("us")), "load_kwh": z["L"],
                 "solar_kwh": z["solar"], "rate": z["r"], "opening_soc_kwh": lists(np.ascontiguousarray(opening[:, a:b])),
                 "closing_soc_kwh": lists(np.ascontiguousarray(closing[:, a:b])),
                 **{c: pa.repeat(pa.scalar(value, kinds.field(c).type), n) for c, value in constant.items()}}
        return pa.table({c: found[c] for c in kinds.names})

    kinds = _empty(BY_LEVEL_SCHEMA).schema
    return pa.concat_tables(rows_of(row, a, b) for row, a, b in zip(z["rows"], z["first"], z["first"][1:]))


def _with_flows(rows: DataFrame) -> DataFrame:
    """Add the hourly measures that follow from an hour, its terms and the balance before it."""
    L, solar, opening, zero = F.col("load_kwh"), F.col("solar_kwh"), F.col("opening_soc_kwh"), F.lit(0.0)
    share, taken = F.col("ppa_percent") / F.lit(100.0), F.col("taken")
    offered = F.when(F.col("ppa_price") < F.col("rate"), solar * share).otherwise(taken)
    # Only below a full minimum take is there anything left to buy by choice.
    bought = F.when(F.col("ppa_mintake") == 1, taken).otherwise(F.greatest(taken, F.least(offered, L)))
    change, room = F.col("change"), F.col("room")
    steps = {"taken": solar * (share * F.col("ppa_mintake")), "purchase_kwh": bought,
             "change": F.col("purchase_kwh") - L, "room": F.col("capacity") - opening,
             "excess_kwh": F.greatest(zero, change), "deficit_kwh": F.greatest(zero, -change),
             "charge_kwh": F.least("excess_kwh", room), "discharge_kwh": F.least("deficit_kwh", opening),
             "spill_kwh": F.greatest(zero, change - room),
             "resold_kwh": F.when(F.col("ppa_resell"), F.col("spill_kwh")).otherwise(zero),
             "grid_kwh": F.greatest(zero, -(opening + change)),
             "ess_cost": F.col("discharge_kwh") * F.col("ppa_price") * F.col("ess_price")}
    for name, value in steps.items():
        rows = rows.withColumn(name, value)
    return rows


def _blocks(plan: DataFrame, size: int | None = None) -> DataFrame:
    """The plan's rows dealt into numbered blocks per site; a long coverage range is cut into several rows.
    ``slot`` numbers the rows of a site."""
    size = size or BLOCK_SCENARIOS
    stride = F.col("ppa_range_step") * size
    cut = (plan.select("site_id", *TERMS_PARAMS)
           .withColumn("first", F.explode(F.sequence("ppa_range_start", "ppa_range_end", stride)))
           .withColumn("ppa_range_end", F.least("ppa_range_end", F.col("first") + stride - 1))
           .withColumn("ppa_range_start", F.col("first")).drop("first"))
    levels = F.floor((F.col("ppa_range_end") - F.col("ppa_range_start")) / F.col("ppa_range_step")) + 1
    order = Window.partitionBy("site_id").orderBy("terms_id", "ess_size_kwh", "ppa_range_start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    block = F.floor(F.coalesce(F.sum(levels).over(before), F.lit(0)) / size)
    return cut.withColumn("block", block.cast("int")).withColumn("slot", F.row_number().over(order))


def _site_parts(hours: DataFrame) -> DataFrame:
    """Calendar years with hours per site, the year that follows each, and the site's peak solar over all of them."""
    site = Window.partitionBy("site_id")
    return (hours.groupBy("site_id", F.year("ts").alias("part")).agg(F.max("solar").alias("solar"))
            .select("site_id", "part", F.lead("part").over(site.orderBy("part")).alias("next_part"),
                    F.max("solar").over(site).alias("peak_solar")))


def _grouped(hours: DataFrame, plan: DataFrame, blocks: int):
    """The hours of a site and year next to each of up to ``blocks`` blocks of the site's battery scenarios.

    The hours are not joined with the plan before, so they are shuffled once."""
    key = ["site_id", "part", "block"]
    # Fresh attributes for the keys: both sides descend from the plan, and maybe from one sites table.
    plan = plan.select(*[F.col(c).alias(c) for c in key], *[c for c in plan.columns if c not in key])
    hours = hours.select(*HOUR_INPUT, F.year("ts").alias("part"),
                         F.explode(F.array(*[F.lit(b) for b in range(blocks)])).alias("block") if blocks > 1
                         else F.lit(0).alias("block"))
    return hours.groupBy(*key).cogroup(plan.groupBy(*key))


def _with_start(blocks: DataFrame, start: DataFrame | None) -> DataFrame:
    """Add the balances before a site's first hour to each row of the plan, in the order of its coverage levels."""
    if start is None:
        return blocks.withColumn("start", F.lit(None).cast("array<double>"))
    levels = blocks.select("site_id", "slot", "terms_id", F.explode(
        F.sequence("ppa_range_start", "ppa_range_end", "ppa_range_step")).alias("ppa_percent"))
    held = F.struct("ppa_percent", F.coalesce("start_kwh", F.lit(0.0)).alias("kwh"))
    known = (levels.join(start.select(*HOUR_KEY[:3], "start_kwh"), HOUR_KEY[:3], "left")
             .groupBy("site_id", "slot").agg(F.sort_array(F.collect_list(held))["kwh"].alias("start")))
    return blocks.join(known, ["site_id", "slot"])


def _cogrouped(hours: DataFrame, plan: DataFrame, start: DataFrame | None = None, block: int | None = None):
    """Groups of :func:`_grouped` whose plan rows hold the opening balances of the year."""
    dealt = _blocks(plan, block)
    n = (dealt.agg(F.max("block")).first()[0] or 0) + 1
    # A row per site and year: small enough to keep, and needed to tell which hours have a later year.
    years = _site_parts(hours).persist(StorageLevel.MEMORY_AND_DISK)
    rows = _with_start(dealt, start).join(years, "site_id")
    followed = years.filter("next_part is not null").select("site_id", "part")
    if followed.isEmpty():
        return _grouped(hours, rows.withColumn("opening", F.col("start")), n)
    earlier = (hours.withColumn("part", F.year("ts")).join(broadcast_small(followed), ["site_id", "part"], "left_semi"))
    carried = _grouped(earlier, rows.filter("next_part is not null"), n).applyInArrow(_carry, schema=CARRY_SCHEMA)
    openings = carried.groupBy("site_id", "slot").applyInPandas(
        _fold, schema="site_id long, part int, slot int, opening array<double>")
    return _grouped(hours, rows.join(openings, ["site_id", "part", "slot"], "left")
                    .withColumn("opening", F.coalesce("opening", "start")), n)


def storage_totals(hours: DataFrame, plan: DataFrame) -> DataFrame:
    """Per site, battery terms row and coverage: the sums a battery settlement needs."""
    by_year = _cogrouped(hours, plan, block=TOTALS_BLOCK_SCENARIOS).applyInArrow(_totals, schema=TOTALS_SCHEMA)
    key = ["site_id", "terms_id", "ppa_percent", "ess_capacity_kwh"]
    constant = ["contract_fee", "carbon_price", "load_capacity_mw", "peak_solar_mw"]
    peak = ["peak_grid", "peak_ts", "peak_hours"]
    sums = [c for c in TOTALS_SCHEMA.names if c not in key + constant + peak]
    totals = by_year.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in constant], *[F.sum(c).alias(c) for c in sums],
        F.max("peak_grid").alias("peak_grid"), F.collect_list(F.struct(*peak)).alias("years"))
    highest = F.filter("years", lambda year: year["peak_grid"] == F.col("peak_grid"))
    return (totals.withColumn("peak_ts", F.array_min(highest["peak_ts"]))
            .withColumn("peak_hours", F.aggregate(highest["peak_hours"], F.lit(0).cast("long"), lambda a, b: a + b))
            .select(*TOTALS_SCHEMA.names))


def storage_month_peaks(hours: DataFrame, plan: DataFrame) -> DataFrame:
    """Per site, battery terms row, coverage and calendar month: the largest grid hour and the demand fee."""
    return _cogrouped(hours, plan, block=TOTALS_BLOCK_SCENARIOS).applyInArrow(_month_peaks, schema=MONTH_PEAKS_SCHEMA)


def storage_cycles(totals: DataFrame) -> DataFrame:
    """How hard each battery works: energy through it, full cycles, and hours that end full or empty.

    A battery of no capacity has no cycles (null) and is both full and empty in every hour."""
    return totals.select(
        "site_id", "terms_id", "ppa_percent", "ess_capacity_kwh", F.col("charge_sum").alias("charged_kwh"),
        F.col("discharge_sum").alias("discharged_kwh"),
        F.try_divide("discharge_sum", "ess_capacity_kwh").alias("cycles"), "hours", "full_hours", "empty_hours")


def scenario_sweep_storage(totals: DataFrame) -> DataFrame:
    """The 18 result measures with a battery, plus its size."""
    return results_from_sums(totals, extra=["ess_capacity_kwh", "peak_solar_mw"])


def storage_hourly(hours: DataFrame, plan: DataFrame, measures: Sequence[str] = (),
                   start: DataFrame | None = None) -> DataFrame:
    """Per site, battery terms row, coverage and hour: the battery ledger and balances, or only the
    ``measures`` named.  Only the balances come from the scan; every flow of an hour follows from them.

    ``start`` may give the stored energy before a site's first hour (``site_id, terms_id, ppa_percent,
    start_kwh``); batteries not in it start empty."""
    names = [f.name for f in HOURLY_SCHEMA.fields if f.name not in HOUR_KEY and (not measures or f.name in measures)]
    by_level = _cogrouped(hours, plan, start).applyInArrow(_hourly, schema=BY_LEVEL_SCHEMA)
    # One array is unfolded; the other is read at the same position.
    rows = (by_level.withColumnRenamed("opening_soc_kwh", "opening")
            .select("*", F.posexplode("opening").alias("level", "opening_soc_kwh"))
            .withColumn("ppa_percent", F.col("first_percent") + F.col("level") * F.col("step"))
            .withColumn("closing_soc_kwh", F.get("closing_soc_kwh", F.col("level"))))
    return _with_flows(rows).select(*HOUR_KEY, *names)


def storage_balance(hourly: DataFrame) -> DataFrame:
    return hourly.select(*HOUR_KEY, *BALANCES)


def storage_flows(hourly: DataFrame) -> DataFrame:
    return hourly.select("site_id", "terms_id", "ppa_percent", "ts", "load_kwh", "purchase_kwh",
                         "excess_kwh", "deficit_kwh", "charge_kwh", "discharge_kwh", "spill_kwh",
                         "resold_kwh", "grid_kwh", "ess_cost", "closing_soc_kwh")
