"""Reference SQL (DuckDB dialect) for the settlement chain, used to test the Spark queries.

Each constant is a complete query over the raw tables registered as views under their names
(``meter_readings``, ``sites``, ``tou_grid``, ``season_map``, ``tariff_rates``, ``tariff_fees``,
``contract_terms``).  They are written straight from the definitions of the outputs, row by row
with window functions, independently of the Spark plans.
"""

# Shared CTEs: latest version per hour, clean hours, rate lookup, eligible sites, settlement
# hours, valid terms and the scenario grid.
_BASE = r"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
  FROM meter_readings
),
latest AS (
  SELECT site_id, ts, reading_id, received_at, load, solar, emission,
    CASE WHEN load IS NULL THEN 'load_missing' WHEN isnan(load) THEN 'load_nan'
         WHEN load < 0 THEN 'load_negative' WHEN solar IS NULL THEN 'solar_missing'
         WHEN isnan(solar) THEN 'solar_nan' WHEN solar < 0 THEN 'solar_negative' END AS reason
  FROM ranked WHERE rn = 1
),
clean AS (
  SELECT site_id, ts, load, solar, coalesce(emission, 0.0) AS emission, reading_id, received_at
  FROM latest WHERE reason IS NULL
),
bands AS (
  SELECT hour, 1 AS month, jan AS band FROM tou_grid UNION ALL SELECT hour, 2, feb FROM tou_grid
  UNION ALL SELECT hour, 3, mar FROM tou_grid UNION ALL SELECT hour, 4, apr FROM tou_grid
  UNION ALL SELECT hour, 5, may FROM tou_grid UNION ALL SELECT hour, 6, jun FROM tou_grid
  UNION ALL SELECT hour, 7, jul FROM tou_grid UNION ALL SELECT hour, 8, aug FROM tou_grid
  UNION ALL SELECT hour, 9, sep FROM tou_grid UNION ALL SELECT hour, 10, oct FROM tou_grid
  UNION ALL SELECT hour, 11, nov FROM tou_grid UNION ALL SELECT hour, 12, dec FROM tou_grid
),
seasons AS (
  SELECT list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                       lower(trim(month))) AS month, season FROM season_map
),
rates AS (
  SELECT DISTINCT tariff_id, band, 'summer' AS season, summer AS rate FROM tariff_rates
  UNION ALL SELECT DISTINCT tariff_id, band, 'mild', mild FROM tariff_rates
  UNION ALL SELECT DISTINCT tariff_id, band, 'winter', winter FROM tariff_rates
),
lookup AS (
  SELECT r.tariff_id, b.month, b.hour, s.season, b.band, r.rate
  FROM bands b JOIN seasons s ON s.month = b.month
  JOIN rates r ON r.band = b.band AND r.season = s.season
),
fees AS (SELECT DISTINCT tariff_id, contract_fee FROM tariff_fees),
priced AS (
  SELECT c.*, st.tariff_id, st.load_capacity_mw, lk.season, lk.band, lk.rate, f.contract_fee
  FROM clean c
  LEFT JOIN sites st ON st.site_id = c.site_id
  LEFT JOIN lookup lk ON lk.tariff_id = st.tariff_id AND lk.month = month(c.ts) AND lk.hour = hour(c.ts)
  LEFT JOIN fees f ON f.tariff_id = st.tariff_id
),
eligible AS (
  SELECT st.site_id, st.account_id FROM sites st
  WHERE st.load_capacity_mw > 0 AND NOT isnan(st.load_capacity_mw)
    AND st.tariff_id IN (SELECT tariff_id FROM fees)
    AND st.site_id NOT IN (SELECT site_id FROM latest WHERE reason IS NOT NULL)
    AND st.site_id IN (SELECT site_id FROM clean)
    AND st.site_id NOT IN (SELECT site_id FROM priced WHERE rate IS NULL)
),
hours AS (
  SELECT site_id, ts, tariff_id, load_capacity_mw, load, solar,
         load * load_capacity_mw * 1000.0 AS load_kwh, solar * load_capacity_mw * 1000.0 AS solar_kwh,
         emission, band, season, rate, contract_fee
  FROM priced WHERE site_id IN (SELECT site_id FROM eligible)
),
valid AS (
  SELECT * FROM contract_terms
  WHERE ppa_range_start >= 0 AND ppa_range_end >= ppa_range_start AND ppa_range_step > 0
    AND ppa_price > 0 AND NOT isnan(ppa_price)
    AND ppa_mintake BETWEEN 0 AND 1 AND ppa_resellrate BETWEEN 0 AND 1
    AND ess_capacity >= 0 AND NOT isnan(ess_capacity) AND ess_price >= 0 AND NOT isnan(ess_price)
    AND regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL
    AND try_strptime(end_date, '%Y-%m-%d') >= try_strptime(start_date, '%Y-%m-%d')
    AND date_diff('day', try_strptime(start_date, '%Y-%m-%d'), try_strptime(end_date, '%Y-%m-%d')) + 1
        <= max_analysis_days
),
grid AS (
  SELECT v.*, CAST(p.ppa_percent AS INTEGER) AS ppa_percent,
         CAST(strptime(start_date, '%Y-%m-%d') AS TIMESTAMP) AS period_start,
         CAST(strptime(end_date, '%Y-%m-%d') AS TIMESTAMP) AS period_end
  FROM valid v, LATERAL (SELECT unnest(generate_series(ppa_range_start, ppa_range_end, ppa_range_step)) AS ppa_percent) p
),
settled AS (
  SELECT h.site_id, h.ts, h.load_kwh AS L, h.solar_kwh, h.rate AS r, h.emission AS e, h.contract_fee,
         h.load_capacity_mw, g.terms_id, g.ppa_percent, g.ppa_price AS p, g.ppa_resell, g.ppa_resellrate,
         coalesce(g.ppa_emission_factor, 0.0) AS ef, g.carbon_price, g.ess_include, g.ess_capacity,
         g.ess_price, g.period_start, g.period_end,
         h.solar_kwh * g.ppa_percent / 100.0 AS g,
         h.solar_kwh * g.ppa_percent / 100.0 * g.ppa_mintake AS m
  FROM hours h CROSS JOIN grid g
),
settled2 AS (
  SELECT *, CASE WHEN p < r THEN least(g - m, greatest(L - m, 0.0)) ELSE 0.0 END AS o FROM settled
),
settled3 AS (SELECT *, m + o AS u FROM settled2),
flows AS (
  SELECT *, greatest(u - L, 0.0) AS x, greatest(L - u, 0.0) AS d, least(u, L) AS used,
         CASE WHEN ppa_resell THEN greatest(u - L, 0.0) * p * ppa_resellrate ELSE 0.0 END AS resale
  FROM settled3
)
"""

_SWEEP_SUMS = r"""
sums AS (
  SELECT site_id, terms_id, ppa_percent, any_value(contract_fee) AS fee, any_value(carbon_price) AS carbon_price,
         sum(u * p) - sum(resale) AS ppa_cost,
         greatest(0.0, max(d)) * any_value(contract_fee) AS grid_demand_cost,
         sum(d * r) AS grid_energy, sum(used * ef + d * e) AS total_emissions, sum(L) AS total_kwh
  FROM flows GROUP BY ALL
),
results AS (
  SELECT site_id, terms_id, ppa_percent,
         ppa_cost + (grid_energy + grid_demand_cost) + 0.0 AS total_cost, ppa_cost,
         grid_energy + grid_demand_cost AS grid_cost, grid_demand_cost, 0.0 AS ess_cost,
         total_emissions / 1000.0 * carbon_price AS carbon_cost, total_kwh, total_emissions
  FROM sums
)
"""

SCENARIO_SWEEP_SQL = "WITH " + _BASE + "," + _SWEEP_SUMS + r"""
SELECT site_id, terms_id, ppa_percent, total_cost, ppa_cost, grid_cost, grid_demand_cost, ess_cost,
       carbon_cost, total_cost + carbon_cost AS total_cost_with_carbon,
       total_kwh AS total_electricity_kwh,
       CASE WHEN total_kwh <> 0 THEN total_cost / total_kwh END AS total_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN ppa_cost / total_kwh END AS ppa_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN (grid_cost - grid_demand_cost) / total_kwh END AS grid_energy_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN grid_demand_cost / total_kwh END AS grid_demand_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN ess_cost / total_kwh END AS ess_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN carbon_cost / total_kwh END AS carbon_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN (total_cost + carbon_cost) / total_kwh END AS total_cost_with_carbon_per_kwh,
       total_emissions,
       CASE WHEN total_kwh <> 0 THEN total_emissions / total_kwh END AS emissions_per_kwh
FROM results
"""

CLEAN_HOURS_SQL = "WITH " + _BASE + """
SELECT site_id, ts, load, solar, emission, reading_id, received_at FROM clean
"""

QUARANTINED_HOURS_SQL = "WITH " + _BASE + """
SELECT site_id, ts, reading_id, reason, load, solar FROM latest WHERE reason IS NOT NULL
"""

SETTLEMENT_HOURS_SQL = "WITH " + _BASE + """
SELECT site_id, ts, tariff_id, load_capacity_mw, load, solar, load_kwh, solar_kwh, emission, band,
       season, rate, contract_fee
FROM hours
"""

SCENARIO_GRID_SQL = "WITH " + _BASE + """
SELECT terms_id, ppa_percent, ppa_percent / 100.0 AS ppa_factor, 'PPA' || ppa_percent AS ppa_scenario,
       CAST(count(*) OVER (PARTITION BY terms_id) AS INTEGER) AS scenario_count
FROM grid
"""

GRID_ONLY_BILL_SQL = "WITH " + _BASE + """
SELECT site_id, sum(load_kwh) AS load_kwh, sum(load_kwh * rate) AS energy_cost, max(load_kwh) AS peak_kw,
       max(load_kwh) * any_value(contract_fee) AS demand_cost,
       sum(load_kwh * rate) + max(load_kwh) * any_value(contract_fee) AS total_cost,
       sum(load_kwh * emission) AS emissions
FROM hours GROUP BY site_id
"""

OPTIMAL_NO_STORAGE_SQL = "WITH " + _BASE + "," + _SWEEP_SUMS + r""",
firsts AS (
  SELECT site_id, terms_id, arg_min(carbon_cost, ppa_percent) > 0 AS carbon_included
  FROM results GROUP BY ALL
),
measured AS (
  SELECT r.*, f.carbon_included,
         CASE WHEN f.carbon_included THEN r.total_cost + r.carbon_cost ELSE r.total_cost END AS measure
  FROM results r JOIN firsts f USING (site_id, terms_id)
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, terms_id ORDER BY measure, ppa_percent) AS k
  FROM measured
)
SELECT site_id, terms_id, false AS with_storage, ppa_percent, measure AS optimal_cost, carbon_included
FROM best WHERE k = 1
"""

HOURLY_LEDGER_SQL = "WITH " + _BASE + r"""
SELECT site_id, terms_id, ts, year(ts) AS year, month(ts) AS month, day(ts) AS day, hour(ts) AS hour,
       dayofyear(ts) AS day_of_year, 'PPA' || ppa_percent AS ppa_scenario, ppa_percent,
       ppa_percent / 100.0 AS ppa_factor, L AS load_kwh, solar_kwh AS solar_base_kwh, g AS ppa_gen_kwh,
       m AS mandatory_kwh, o AS optional_kwh, u AS purchase_kwh, x AS excess_kwh, d AS grid_kwh,
       r AS rate, u * p - resale AS ppa_cost, d * r AS grid_energy_cost, resale AS resell_revenue,
       (u * p - resale) + d * r AS energy_cost,
       CASE WHEN L = 0 THEN (CASE WHEN u = 0 THEN 0.0 END) ELSE u / L * 100.0 END AS purchase_to_load_pct,
       CASE WHEN g = 0 THEN (CASE WHEN x = 0 THEN 0.0 END) ELSE x / g * 100.0 END AS excess_to_gen_pct,
       L * r - ((u * p - resale) + d * r) AS savings_vs_grid,
       CASE WHEN L = 0 THEN (CASE WHEN (u * p - resale) + d * r = 0 THEN 0.0 END)
            ELSE ((u * p - resale) + d * r) / L END AS cost_per_kwh
FROM flows
WHERE ts >= period_start AND ts <= period_end
"""

# Battery balance by a recursive walk over each site's hours in time order.
STORAGE_BALANCE_SQL = "WITH RECURSIVE " + _BASE + r""",
ess AS (
  SELECT f.*, row_number() OVER (PARTITION BY site_id, terms_id, ppa_percent ORDER BY ts) AS k
  FROM flows f WHERE ess_include
),
cap AS (
  SELECT h.site_id, max(h.solar) * any_value(h.load_capacity_mw) AS peak_solar_mw FROM hours h GROUP BY h.site_id
),
steps AS (
  SELECT e.site_id, e.terms_id, e.ppa_percent, e.k, e.ts, e.x, e.d,
         c.peak_solar_mw * e.ess_capacity * 1000.0 AS C
  FROM ess e JOIN cap c USING (site_id)
),
walk(site_id, terms_id, ppa_percent, k, ts, opening, closing) AS (
  SELECT site_id, terms_id, ppa_percent, k, ts, CAST(0 AS DOUBLE),
         CAST(0 AS DOUBLE) + least(x, greatest(C - CAST(0 AS DOUBLE), 0.0)) - least(d, CAST(0 AS DOUBLE))
  FROM steps WHERE k = 1
  UNION ALL
  SELECT s.site_id, s.terms_id, s.ppa_percent, s.k, s.ts, w.closing,
         w.closing + least(s.x, greatest(s.C - w.closing, 0.0)) - least(s.d, w.closing)
  FROM walk w JOIN steps s
    ON s.site_id = w.site_id AND s.terms_id = w.terms_id AND s.ppa_percent = w.ppa_percent AND s.k = w.k + 1
)
SELECT site_id, terms_id, ppa_percent, ts, opening AS opening_soc_kwh, closing AS closing_soc_kwh FROM walk
"""

VALIDATE_CONTRACT_TERMS_SQL = r"""
WITH t AS (
  SELECT *, try_strptime(start_date, '%Y-%m-%d') AS sd, try_strptime(end_date, '%Y-%m-%d') AS ed,
         regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS fmt
  FROM contract_terms
),
rules AS (
  SELECT terms_id, 'range_start_negative' AS rule FROM t WHERE coalesce(ppa_range_start < 0, true)
  UNION ALL SELECT terms_id, 'range_end_before_start' FROM t WHERE coalesce(ppa_range_end < ppa_range_start, true)
  UNION ALL SELECT terms_id, 'step_not_positive' FROM t WHERE coalesce(ppa_range_step <= 0, true)
  UNION ALL SELECT terms_id, 'price_not_positive' FROM t WHERE coalesce(NOT (ppa_price > 0) OR isnan(ppa_price), true)
  UNION ALL SELECT terms_id, 'mintake_out_of_range' FROM t WHERE coalesce(NOT (ppa_mintake BETWEEN 0 AND 1) OR isnan(ppa_mintake), true)
  UNION ALL SELECT terms_id, 'resellrate_out_of_range' FROM t WHERE coalesce(NOT (ppa_resellrate BETWEEN 0 AND 1) OR isnan(ppa_resellrate), true)
  UNION ALL SELECT terms_id, 'ess_capacity_negative' FROM t WHERE coalesce(ess_capacity < 0 OR isnan(ess_capacity), true)
  UNION ALL SELECT terms_id, 'ess_price_negative' FROM t WHERE coalesce(ess_price < 0 OR isnan(ess_price), true)
  UNION ALL SELECT terms_id,
    CASE WHEN NOT coalesce(fmt, false) OR sd IS NULL OR ed IS NULL THEN 'date_invalid'
         WHEN ed < sd THEN 'end_before_start'
         WHEN coalesce(date_diff('day', sd, ed) + 1 > max_analysis_days, true) THEN 'period_too_long' END
  FROM t
)
SELECT 'terms' AS entity, terms_id AS entity_id, rule FROM rules WHERE rule IS NOT NULL
UNION ALL
SELECT 'site', CAST(site_id AS VARCHAR), 'capacity_not_positive' FROM sites
WHERE load_capacity_mw IS NULL OR isnan(load_capacity_mw) OR load_capacity_mw <= 0
"""

SITE_REJECTIONS_SQL = "WITH " + _BASE + r""",
candidates AS (SELECT site_id FROM meter_readings UNION SELECT site_id FROM sites),
facts AS (
  SELECT c.site_id, st.site_id IS NOT NULL AS in_sites, st.load_capacity_mw AS cap,
         st.tariff_id IN (SELECT tariff_id FROM fees) AS tariff_known,
         (SELECT count(*) FROM clean k WHERE k.site_id = c.site_id) AS clean_hours,
         (SELECT count(*) FROM priced p WHERE p.site_id = c.site_id AND p.rate IS NULL) AS unpriced,
         (SELECT count(*) FROM latest l WHERE l.site_id = c.site_id AND l.reason IS NOT NULL) AS bad_hours
  FROM candidates c LEFT JOIN sites st ON st.site_id = c.site_id
),
reasons AS (
  SELECT site_id, bad_hours, list_sort(list_filter([
    CASE WHEN NOT in_sites THEN 'unknown_site' END,
    CASE WHEN in_sites AND (cap IS NULL OR isnan(cap) OR cap <= 0) THEN 'bad_capacity' END,
    CASE WHEN in_sites AND NOT coalesce(tariff_known, false) THEN 'unknown_tariff' END,
    CASE WHEN in_sites AND coalesce(tariff_known, false) AND unpriced > 0 THEN 'missing_rate' END,
    CASE WHEN bad_hours > 0 THEN 'bad_reading' END,
    CASE WHEN in_sites AND clean_hours = 0 THEN 'no_readings' END], lambda x: x IS NOT NULL)) AS reasons
  FROM facts
)
SELECT site_id, reasons, bad_hours FROM reasons WHERE len(reasons) > 0
"""

READING_QUALITY_REPORT_SQL = "WITH " + _BASE + r""",
per_hour AS (
  SELECT site_id, ts, count(*) AS deliveries, count(DISTINCT reading_id) AS versions
  FROM meter_readings GROUP BY site_id, ts
),
bad AS (SELECT site_id, count(*) AS bad_hours FROM latest WHERE reason IS NOT NULL GROUP BY site_id)
SELECT p.site_id, sum(deliveries) AS deliveries, sum(deliveries) - sum(versions) AS repeated,
       count(*) AS hours, count(*) FILTER (WHERE versions > 1) AS restated_hours,
       coalesce(any_value(b.bad_hours), 0) AS bad_hours, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS missing_hours
FROM per_hour p LEFT JOIN bad b ON b.site_id = p.site_id
GROUP BY p.site_id
"""

RESTATEMENT_AUDIT_SQL = r"""
WITH versions AS (SELECT DISTINCT * FROM meter_readings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at, reading_id) AS first_rank,
         row_number() OVER (PARTITION BY site_id, ts ORDER BY received_at DESC, reading_id DESC) AS valid_rank,
         count(*) OVER (PARTITION BY site_id, ts) AS versions
  FROM versions
)
SELECT f.site_id, f.ts, f.versions, f.reading_id AS first_reading_id, v.reading_id AS valid_reading_id,
       f.received_at AS first_received_at, v.received_at AS valid_received_at,
       f.load AS first_load, v.load AS valid_load, f.solar AS first_solar, v.solar AS valid_solar
FROM ranked f JOIN ranked v ON f.site_id = v.site_id AND f.ts = v.ts
WHERE f.first_rank = 1 AND v.valid_rank = 1 AND f.versions >= 2
"""

READING_GAP_REPORT_SQL = "WITH " + _BASE + r""",
steps AS (SELECT site_id, ts, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS prev FROM clean)
SELECT site_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', prev, ts) - 1 AS hours
FROM steps WHERE date_diff('hour', prev, ts) > 1
"""

DAILY_SHAPE_SQL = "WITH " + _BASE + r"""
SELECT site_id, hour(ts) AS hour, count(*) AS hours, avg(load) AS avg_load, avg(solar) AS avg_solar,
       avg(emission) AS avg_emission
FROM clean GROUP BY site_id, hour(ts)
"""

INPUT_REVIEW_REPORT_SQL = "WITH " + _BASE + r""",
agg AS (
  SELECT site_id, count(*) AS hours, max(load) AS peak_load, max(solar) AS peak_solar,
         covar_samp(load, solar) AS cov, stddev_samp(load) AS sl, stddev_samp(solar) AS ss
  FROM clean GROUP BY site_id
),
c AS (SELECT *, CASE WHEN sl > 0 AND ss > 0 THEN cov / (sl * ss) END AS correlation FROM agg)
SELECT site_id, hours, hours / 24.0 AS days, peak_load, peak_solar, correlation,
       CASE WHEN correlation < 0 THEN 'negative' WHEN correlation > 0.5 THEN 'strong' ELSE 'weak' END
         AS correlation_class
FROM c
"""

_CALENDAR = r""",
usable AS (
  SELECT tariff_id FROM lookup GROUP BY tariff_id HAVING count(rate) = 288
  INTERSECT SELECT tariff_id FROM fees
),
year_hours AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-12-31 23:00:00',
                                INTERVAL 1 HOUR)) AS ts
),
calendar AS (
  SELECT lk.tariff_id, y.ts, month(y.ts) AS month, hour(y.ts) AS hour, lk.season, lk.band, lk.rate,
         f.contract_fee
  FROM year_hours y
  JOIN lookup lk ON lk.month = month(y.ts) AND lk.hour = hour(y.ts)
  JOIN usable u ON u.tariff_id = lk.tariff_id
  JOIN fees f ON f.tariff_id = lk.tariff_id
)
"""

BUILD_PRICED_CALENDAR_SQL = "WITH " + _BASE + _CALENDAR + r"""
SELECT tariff_id, ts, month, hour, season, band, rate, contract_fee FROM calendar
"""

RATE_OVERVIEW_SQL = "WITH " + _BASE + _CALENDAR + r"""
SELECT tariff_id, count(*) AS hours, count(*) / 24.0 AS days, min(rate) AS min_rate,
       max(rate) AS max_rate, avg(rate) AS avg_rate, any_value(contract_fee) AS contract_fee
FROM calendar GROUP BY tariff_id
"""

RATE_BY_HOUR_SQL = "WITH " + _BASE + _CALENDAR + r"""
SELECT tariff_id, hour, avg(rate) AS avg_rate FROM calendar GROUP BY tariff_id, hour
"""

_LEDGER = r""",
ledger AS (
  SELECT site_id, terms_id, ppa_percent, ts, L AS load_kwh, g AS ppa_gen_kwh, m AS mandatory_kwh,
         o AS optional_kwh, u AS purchase_kwh, u * p - resale AS ppa_cost, d AS grid_kwh,
         d * r AS grid_energy_cost, x AS excess_kwh, resale AS resell_revenue,
         (u * p - resale) + d * r AS energy_cost
  FROM flows
)
"""

ANNUAL_SUMMARY_SQL = "WITH " + _BASE + r""",
period AS (SELECT * FROM flows WHERE ts >= period_start AND ts <= period_end)
""" + _LEDGER.replace("FROM flows", "FROM period") + r"""
SELECT site_id, terms_id, ppa_percent, sum(ppa_gen_kwh) AS ppa_gen_kwh, sum(mandatory_kwh) AS mandatory_kwh,
       sum(optional_kwh) AS optional_kwh, sum(purchase_kwh) AS purchase_kwh, sum(ppa_cost) AS ppa_cost,
       sum(grid_kwh) AS grid_kwh, sum(grid_energy_cost) AS grid_energy_cost, sum(excess_kwh) AS excess_kwh,
       sum(resell_revenue) AS resell_revenue, sum(energy_cost) AS energy_cost,
       CASE WHEN sum(load_kwh) <> 0 THEN sum(purchase_kwh) / sum(load_kwh) * 100.0 END AS purchase_to_load_pct,
       CASE WHEN sum(load_kwh) <> 0 THEN sum(ppa_cost) / sum(load_kwh) END AS ppa_cost_per_kwh,
       CASE WHEN sum(load_kwh) <> 0 THEN sum(grid_energy_cost) / sum(load_kwh) END AS grid_energy_cost_per_kwh,
       CASE WHEN sum(load_kwh) <> 0 THEN sum(energy_cost) / sum(load_kwh) END AS energy_cost_per_kwh
FROM ledger GROUP BY site_id, terms_id, ppa_percent
"""

MONTHLY_SCENARIO_SUMMARY_SQL = "WITH " + _BASE + _LEDGER + r"""
SELECT site_id, terms_id, ppa_percent, month(ts) AS month, count(*) AS hours, sum(load_kwh) AS load_kwh,
       sum(ppa_gen_kwh) AS ppa_gen_kwh, sum(purchase_kwh) AS purchase_kwh, sum(excess_kwh) AS excess_kwh,
       sum(grid_kwh) AS grid_kwh, sum(ppa_cost) AS ppa_cost, sum(grid_energy_cost) AS grid_energy_cost,
       sum(resell_revenue) AS resell_revenue, sum(energy_cost) AS energy_cost
FROM ledger GROUP BY site_id, terms_id, ppa_percent, month(ts)
"""

PERIOD_SUMMARY_SQL = "WITH " + _BASE + r""",
period AS (
  SELECT h.site_id, v.terms_id, v.ppa_price, h.load_kwh, h.rate
  FROM hours h CROSS JOIN (SELECT DISTINCT terms_id, ppa_price, period_start, period_end FROM grid) v
  WHERE h.ts >= v.period_start AND h.ts <= v.period_end
)
SELECT site_id, terms_id, count(*) AS hours, count(*) / 24.0 AS days, sum(load_kwh) AS total_load_kwh,
       avg(rate) AS avg_rate, min(rate) AS min_rate, max(rate) AS max_rate,
       avg(rate) - any_value(ppa_price) AS avg_rate_minus_ppa
FROM period GROUP BY site_id, terms_id
"""

COST_COMPARISON_SQL = "WITH " + _BASE + "," + _SWEEP_SUMS + r"""
SELECT site_id, terms_id, ppa_percent, total_cost, ppa_cost, grid_cost - grid_demand_cost AS grid_energy_cost,
       grid_demand_cost, ess_cost,
       CASE WHEN total_kwh <> 0 THEN total_cost / total_kwh END AS total_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN ppa_cost / total_kwh END AS ppa_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN (grid_cost - grid_demand_cost) / total_kwh END AS grid_energy_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN grid_demand_cost / total_kwh END AS grid_demand_cost_per_kwh,
       CASE WHEN total_kwh <> 0 THEN ess_cost / total_kwh END AS ess_cost_per_kwh
FROM results
"""

SELECT_SCENARIOS_SQL = "WITH " + _BASE + "," + _SWEEP_SUMS + r"""
SELECT site_id, terms_id, ppa_percent, total_cost FROM results WHERE ppa_percent IN (0, 50, 100, 150, 200)
"""

SAVINGS_VS_BASELINE_SQL = "WITH " + _BASE + "," + _SWEEP_SUMS + r""",
base AS (
  SELECT site_id, terms_id, min(ppa_percent) AS baseline_percent, arg_min(total_cost, ppa_percent) AS baseline_cost
  FROM results GROUP BY site_id, terms_id
)
SELECT r.site_id, r.terms_id, r.ppa_percent, b.baseline_percent,
       (b.baseline_cost - r.total_cost) / 1000000.0 AS savings_mkrw
FROM results r JOIN base b USING (site_id, terms_id)
"""

LEADING_INTERVALS_SQL = "WITH " + _BASE + r""",
numbered AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts) AS seq FROM hours)
SELECT site_id, CAST(seq AS INTEGER) AS seq, ts, load, solar, emission, rate FROM numbered WHERE seq <= 24
"""

DESCRIBE_INPUTS_SQL = "WITH " + _BASE + r""",
long AS (
  SELECT site_id, 'load' AS measure, load AS value FROM hours
  UNION ALL SELECT site_id, 'solar', solar FROM hours
  UNION ALL SELECT site_id, 'emission', emission FROM hours
  UNION ALL SELECT site_id, 'rate', rate FROM hours
)
SELECT site_id, measure, count(value) AS n, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max_value
FROM long GROUP BY site_id, measure
"""

TARIFF_SWITCH_COMPARISON_SQL = "WITH " + _BASE + r""",
usable AS (
  SELECT tariff_id FROM lookup GROUP BY tariff_id HAVING count(rate) = 288
  INTERSECT SELECT tariff_id FROM fees
),
ok_sites AS (
  SELECT site_id, tariff_id AS own, load_capacity_mw AS cap FROM sites
  WHERE load_capacity_mw > 0 AND NOT isnan(load_capacity_mw)
    AND site_id NOT IN (SELECT site_id FROM latest WHERE reason IS NOT NULL)
),
bills AS (
  SELECT s.site_id, lk.tariff_id, any_value(s.own) AS own,
         sum(c.load * s.cap * 1000.0 * lk.rate) AS energy_cost,
         max(c.load * s.cap * 1000.0) * any_value(f.contract_fee) AS demand_cost
  FROM clean c JOIN ok_sites s ON s.site_id = c.site_id
  JOIN lookup lk ON lk.month = month(c.ts) AND lk.hour = hour(c.ts)
  JOIN usable u ON u.tariff_id = lk.tariff_id
  JOIN fees f ON f.tariff_id = lk.tariff_id
  GROUP BY s.site_id, lk.tariff_id
)
SELECT site_id, tariff_id, energy_cost, demand_cost, energy_cost + demand_cost AS total_cost,
       tariff_id = own AS is_current,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY energy_cost + demand_cost, tariff_id) AS INTEGER) AS rank
FROM bills
"""

LOAD_TARIFF_TABLES_SQL = r"""
SELECT DISTINCT tariff_id, band, 'summer' AS season, summer AS rate FROM tariff_rates
UNION ALL SELECT DISTINCT tariff_id, band, 'mild', mild FROM tariff_rates
UNION ALL SELECT DISTINCT tariff_id, band, 'winter', winter FROM tariff_rates
"""

# Projection parameters of the registered queries: start 2025, 3 years, 3% a year.
PROJECT_CONTRACT_FEES_SQL = r"""
SELECT tariff_id, CAST(y AS INTEGER) AS year, contract_fee * pow(1.0 + 0.03, y - 2025) AS contract_fee
FROM tariff_fees, (SELECT unnest(generate_series(2025, 2027)) AS y)
"""

FILL_LEAP_DAY_SQL = "WITH " + _BASE + _CALENDAR + r"""
SELECT tariff_id, month, day(ts) AS day, hour, season, band, rate FROM calendar
"""

RATE_HISTOGRAM_SQL = "WITH " + _BASE + _CALENDAR + r""",
rng AS (SELECT tariff_id, min(rate) AS lo, max(rate) AS hi FROM calendar GROUP BY tariff_id),
binned AS (
  SELECT c.tariff_id,
         CASE WHEN lo < hi THEN least(50, 1 + CAST(floor(50 * (rate - lo) / (hi - lo)) AS INTEGER)) ELSE 1 END AS bin,
         count(*) AS hours
  FROM calendar c JOIN rng USING (tariff_id) GROUP BY ALL
),
frame AS (
  SELECT tariff_id, lo, hi, unnest(generate_series(1, CASE WHEN lo < hi THEN 50 ELSE 1 END)) AS bin FROM rng
)
SELECT f.tariff_id, CAST(f.bin AS INTEGER) AS bin, lo + (f.bin - 1) * (hi - lo) / 50 AS bin_lower,
       lo + f.bin * (hi - lo) / 50 AS bin_upper, coalesce(b.hours, 0) AS hours
FROM frame f LEFT JOIN binned b ON b.tariff_id = f.tariff_id AND b.bin = f.bin
"""

SIZE_STORAGE_SQL = "WITH " + _BASE + r""",
peak AS (SELECT site_id, max(solar) * any_value(load_capacity_mw) AS peak_solar_mw FROM hours GROUP BY site_id)
SELECT p.site_id, v.terms_id, p.peak_solar_mw, p.peak_solar_mw * v.ess_capacity * 1000.0 AS ess_capacity_kwh
FROM peak p CROSS JOIN valid v WHERE v.ess_include
"""

MULTIYEAR_RATE_PROJECTION_SQL = "WITH " + _BASE + _CALENDAR + r""",
template AS (SELECT tariff_id, month, day(ts) AS day, hour, season, band, rate FROM calendar),
future AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-12-31 23:00:00',
                                INTERVAL 1 HOUR)) AS ts
)
SELECT t.tariff_id, f.ts, CAST(year(f.ts) AS INTEGER) AS year, t.season, t.band,
       t.rate * pow(1.0 + 0.03, year(f.ts) - 2025) AS rate
FROM future f JOIN template t ON t.month = month(f.ts) AND t.day = day(f.ts) AND t.hour = hour(f.ts)
"""

AMORTIZE_CONTRACT_FEE_SQL = "WITH " + _BASE + _CALENDAR + r""",
template AS (SELECT DISTINCT tariff_id, month, day(ts) AS day, hour FROM calendar),
future AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2027-12-31 23:00:00',
                                INTERVAL 1 HOUR)) AS ts
)
SELECT t.tariff_id, f.ts, CAST(year(f.ts) AS INTEGER) AS year,
       fe.contract_fee * pow(1.0 + 0.03, year(f.ts) - 2025)
         / (CASE WHEN (year(f.ts) % 4 = 0 AND year(f.ts) % 100 <> 0) OR year(f.ts) % 400 = 0 THEN 8784 ELSE 8760 END)
         AS contract_fee_hourly
FROM future f JOIN template t ON t.month = month(f.ts) AND t.day = day(f.ts) AND t.hour = hour(f.ts)
JOIN tariff_fees fe ON fe.tariff_id = t.tariff_id
"""

# DuckDB divides decimals into doubles, so the exact mean is rounded to 9 places before ranking:
# equal means must tie, and distinct means of rates with two decimals over at most 366 days differ
# by far more than 1e-9.
PEAK_OFFPEAK_HOURS_SQL = "WITH " + _BASE + r""",
period AS (
  SELECT h.site_id, v.terms_id, v.ppa_price, h.ts, h.rate
  FROM hours h CROSS JOIN (SELECT DISTINCT terms_id, ppa_price, period_start, period_end FROM grid) v
  WHERE h.ts >= v.period_start AND h.ts <= v.period_end
),
by_hour AS (
  SELECT site_id, terms_id, any_value(ppa_price) AS p, hour(ts) AS hr, sum(rate) AS s, count(*) AS n,
         sum(CAST(rate AS DECIMAL(28, 10))) AS exact_s
  FROM period GROUP BY site_id, terms_id, hour(ts)
),
hour_rank AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, terms_id ORDER BY round(exact_s / n, 9) DESC, hr) AS pos,
         count(*) OVER (PARTITION BY site_id, terms_id) AS cnt
  FROM by_hour
),
lists AS (
  SELECT site_id, terms_id, any_value(p) AS p,
         list_sort(list(hr) FILTER (WHERE pos <= 12)) AS peak_hours,
         list_sort(list(hr) FILTER (WHERE pos > cnt - 12)) AS offpeak_hours,
         sum(s) FILTER (WHERE pos <= 12) / sum(n) FILTER (WHERE pos <= 12) AS peak_avg_rate,
         sum(s) FILTER (WHERE pos > cnt - 12) / sum(n) FILTER (WHERE pos > cnt - 12) AS offpeak_avg_rate
  FROM hour_rank GROUP BY site_id, terms_id
)
SELECT site_id, terms_id, peak_hours, offpeak_hours, peak_avg_rate, offpeak_avg_rate,
       peak_avg_rate - p AS peak_savings_per_kwh
FROM lists
"""
