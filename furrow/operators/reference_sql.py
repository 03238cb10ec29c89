"""Reference SQL (DuckDB dialect) stating what the dashboard queries return.

Each constant is a self-contained query over the stored tables registered as views under
their names (`harvest_batches`, `farms`, `crops`, ...). The test suite runs them in DuckDB and
compares the Spark results. `CURRENT_BATCHES` is the shared prefix: NaN and infinities as
null, then per batch_id the latest version.
"""

from __future__ import annotations

from furrow.schema import DOUBLE_COLUMNS, MEASURES

_CLEAN = ", ".join(
    f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END AS {c}" for c in DOUBLE_COLUMNS
)

CURRENT_BATCHES = f"""
WITH cleaned AS (SELECT * REPLACE ({_CLEAN}) FROM harvest_batches),
current AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
)"""

def _X(column: str) -> str:
    """Mean on exact decimals, rounded once to a double."""
    return f"avg({column}::DECIMAL(38, 12))::DOUBLE"


_DELAY = "coalesce(sum(delivery_delay_flag), 0)::DOUBLE / count(*) * 100"
_INVENTORY = "coalesce(sum(retail_inventory_units), 0)::DOUBLE"

FARM_METRICS_CTE = CURRENT_BATCHES + f""",
fm AS (
  SELECT farm_id, count(*) AS batch_count, {_INVENTORY} AS total_inventory, {_DELAY} AS delay_pct,
  {", ".join(f"avg({m}::DECIMAL(38, 12))::DOUBLE AS avg_{m}" for m in MEASURES)}
  FROM current GROUP BY farm_id
)"""

FARM_METRICS_SQL = FARM_METRICS_CTE + "\nSELECT * FROM fm"

FARM_KPIS_SQL = CURRENT_BATCHES + f"""
SELECT farm_id, avg(yield_tonnes_per_ha) AS total_production, avg(spoilage_rate_pct) AS avg_spoilage,
  avg(defect_rate_pct) AS avg_defects, {_DELAY} AS delay_pct, {_INVENTORY} AS total_inventory,
  avg(waste_pct) AS avg_waste, avg(satisfaction_score) AS avg_satisfaction,
  avg(segregation_accuracy_pct) AS avg_segregation, count(*) AS batch_count, avg(pest_risk_score) AS avg_pest,
  avg(machinery_uptime_pct) AS avg_machinery, avg(harvest_robot_uptime_pct) AS avg_harvest_uptime
FROM current GROUP BY farm_id"""

STORAGE_SUMMARY_SQL = CURRENT_BATCHES + """
SELECT farm_id, avg(storage_temperature_c) AS avg_temp, avg(humidity_pct) AS avg_humidity,
  avg(spoilage_rate_pct) AS avg_spoilage, avg(predicted_shelf_life_days) AS avg_shelf_life
FROM current GROUP BY farm_id"""

TRANSPORTATION_SUMMARY_SQL = CURRENT_BATCHES + f"""
SELECT farm_id, avg(transport_distance_km) AS avg_distance, avg(fuel_usage_l_per_100km) AS avg_fuel,
  avg(delivery_time_hr) AS avg_delivery_time, {_DELAY} AS delay_pct
FROM current GROUP BY farm_id"""

RETAIL_SUMMARY_SQL = CURRENT_BATCHES + f"""
SELECT farm_id, {_INVENTORY} AS total_inventory, avg(sales_velocity_units_per_day) AS avg_velocity,
  avg(dynamic_pricing_index) AS avg_pricing, avg(waste_pct) AS avg_waste
FROM current GROUP BY farm_id"""

CONSUMPTION_SUMMARY_SQL = CURRENT_BATCHES + """
SELECT farm_id, avg(household_waste_kg) AS avg_household_waste, avg(recipe_accuracy_pct) AS avg_recipe,
  avg(satisfaction_score) AS avg_satisfaction
FROM current GROUP BY farm_id"""

PROCESSING_SUMMARY_SQL = CURRENT_BATCHES + """
SELECT farm_id, NULL::VARCHAR AS process_type, avg(defect_rate_pct) AS avg_defects,
  avg(machinery_uptime_pct) AS avg_machinery, avg(packaging_speed_units_per_min) AS avg_packaging_speed
FROM current GROUP BY farm_id
UNION ALL
SELECT farm_id, process_type, avg(defect_rate_pct), NULL::DOUBLE, NULL::DOUBLE
FROM current WHERE process_type IS NOT NULL GROUP BY farm_id, process_type"""

WASTE_SUMMARY_SQL = CURRENT_BATCHES + """
SELECT farm_id, NULL::VARCHAR AS waste_type, avg(segregation_accuracy_pct) AS avg_segregation,
  avg(upcycling_rate_pct) AS avg_upcycling, avg(biogas_output_m3) AS avg_biogas, count(*) AS batch_count
FROM current GROUP BY farm_id
UNION ALL
SELECT farm_id, waste_type, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(*)
FROM current WHERE waste_type IS NOT NULL GROUP BY farm_id, waste_type"""

PRODUCTION_SUMMARY_SQL = CURRENT_BATCHES + """
SELECT farm_id, crop_type, avg(yield_tonnes_per_ha) AS avg_yield,
  CAST(row_number() OVER (PARTITION BY farm_id ORDER BY min(source_file || chr(0) || lpad(line_no::VARCHAR, 20, '0'))) AS INTEGER) AS first_rank
FROM current WHERE crop_type IS NOT NULL GROUP BY farm_id, crop_type"""

CROP_BREAKDOWN_SQL = CURRENT_BATCHES + """
SELECT farm_id, crop_type, avg(yield_tonnes_per_ha) AS avg_yield, avg(spoilage_rate_pct) AS avg_spoilage,
  avg(waste_pct) AS avg_waste, avg(defect_rate_pct) AS avg_defects, count(*) AS batch_count
FROM current WHERE crop_type IS NOT NULL GROUP BY farm_id, crop_type"""

CROP_HISTORY_SQL = CURRENT_BATCHES + f"""
SELECT b.farm_id, c.crop, {_X('yield_tonnes_per_ha')} AS avg_yield, {_X('spoilage_rate_pct')} AS avg_spoilage,
  {_X('defect_rate_pct')} AS avg_defects, {_X('predicted_shelf_life_days')} AS avg_shelf_life,
  {_X('pest_risk_score')} AS avg_pest, count(*) AS batch_count, max(harvest_date) AS last_harvest
FROM current b JOIN crops c ON lower(b.crop_type) = c.crop GROUP BY b.farm_id, c.crop"""

YIELD_VARIABILITY_SQL = CURRENT_BATCHES + """
SELECT farm_id, avg(yield_tonnes_per_ha) AS avg_yield, stddev_samp(yield_tonnes_per_ha) AS yield_std,
  coalesce(stddev_samp(yield_tonnes_per_ha) > 0.3 * avg(yield_tonnes_per_ha), false) AS high_variability
FROM current GROUP BY farm_id"""

DAYS_OF_INVENTORY_SQL = CURRENT_BATCHES + f"""
SELECT farm_id, {_INVENTORY} AS total_inventory, avg(sales_velocity_units_per_day) AS avg_velocity,
  count(*) AS batch_count,
  CASE WHEN avg(sales_velocity_units_per_day) > 0
       THEN {_INVENTORY} / (avg(sales_velocity_units_per_day) * count(*)) END AS days_of_inventory
FROM current GROUP BY farm_id"""

LATE_ARRIVALS_SQL = CURRENT_BATCHES + """,
lagged AS (SELECT farm_id, (epoch_us(ingested_at) - epoch_us(harvest_date)) / 86400000000.0 AS lag FROM current)
SELECT farm_id, count(*) AS batch_count, count(*) FILTER (WHERE lag > 30) AS late_count, max(lag) AS max_lag_days
FROM lagged GROUP BY farm_id"""

UPSERT_BATCHES_SQL = CURRENT_BATCHES + """
SELECT batch_id, farm_id, source_file, line_no, ingested_at, yield_tonnes_per_ha, spoilage_rate_pct,
  defect_rate_pct, waste_pct, modal_price, crop_type, harvest_date FROM current"""

INGEST_BATCHES_SQL = f"""
WITH cleaned AS (SELECT DISTINCT ON (source_file, line_no) * REPLACE ({_CLEAN}) FROM harvest_batches)
SELECT row_number() OVER (ORDER BY source_file, line_no) AS row_seq, * FROM cleaned"""

STAGE_RECORDS_SQL = CURRENT_BATCHES + """
SELECT farm_id, batch_id, crop_type, farm_location, soil_moisture_pct, temperature_c, rainfall_mm,
  fertilizer_kg_per_ha, yield_tonnes_per_ha, pest_risk_score, harvest_robot_uptime_pct FROM current"""

FILTER_FARM_CROP_SQL = CURRENT_BATCHES + """
SELECT batch_id, farm_id, crop_type, harvest_date, yield_tonnes_per_ha, modal_price FROM current
WHERE farm_id = (SELECT min(farm_id) FROM farms) AND lower(crop_type) = 'wheat'"""

STAGE_PAGE_SQL = CURRENT_BATCHES + """,
f AS (SELECT * FROM current WHERE farm_id = (SELECT min(farm_id) FROM farms)),
numbered AS (SELECT row_number() OVER (ORDER BY source_file, line_no) AS pos, count(*) OVER () AS record_count, * FROM f)
SELECT pos, record_count, CAST(ceil(record_count / 50) AS BIGINT) AS page_count, batch_id,
  household_waste_kg, recipe_accuracy_pct, satisfaction_score
FROM numbered WHERE pos > 0 AND pos <= 50"""

WORST_PROCESS_SQL = CURRENT_BATCHES + f""",
t AS (SELECT farm_id, process_type, {_X('defect_rate_pct')} AS avg_defects FROM current
      WHERE process_type IS NOT NULL GROUP BY 1, 2 HAVING {_X('defect_rate_pct')} IS NOT NULL)
SELECT farm_id, process_type, avg_defects FROM t
QUALIFY row_number() OVER (PARTITION BY farm_id ORDER BY avg_defects DESC, process_type) = 1 AND avg_defects > 5"""

_Y, _S, _D, _L, _W, _T, _P, _M = (
    "avg_yield_tonnes_per_ha", "avg_spoilage_rate_pct", "avg_defect_rate_pct", "delay_pct", "avg_waste_pct",
    "avg_satisfaction_score", "avg_pest_risk_score", "avg_machinery_uptime_pct",
)

PERFORMANCE_SCORE_EXPR = f"""least(100, greatest(0,
  least(20, coalesce({_Y} / 10 * 20, 20)) + greatest(0, coalesce(15 - {_S} / 2, 0))
  + greatest(0, coalesce(15 - {_D} / 0.5, 0)) + greatest(0, coalesce(10 - {_L} / 2, 0))
  + greatest(0, coalesce(10 - {_W} / 2, 0)) + {_T} / 10 * 15 + greatest(0, coalesce(10 - {_P} / 10, 0))
  + {_M} / 100 * 5))"""

_BAND = """CASE WHEN score >= 80 THEN 'Excellent' WHEN score >= 65 THEN 'Good' WHEN score >= 50 THEN 'Average'
  ELSE 'Needs Attention' END"""

PERFORMANCE_SCORE_SQL = FARM_METRICS_CTE + f""",
s AS (SELECT farm_id, coalesce({PERFORMANCE_SCORE_EXPR}, 0) AS score FROM fm)
SELECT farm_id, score, {_BAND} AS band FROM s"""

FARM_OVERVIEW_SQL = FARM_METRICS_CTE + f""",
mx AS (SELECT max({_Y}) AS max_y FROM fm),
s AS (
  SELECT fm.*, (CASE WHEN max_y > 0 THEN {_Y} / max_y * 20 ELSE 0 END)
    + (CASE WHEN {_S} < 30 THEN 15 * (1 - {_S} / 30) ELSE 0 END)
    + (CASE WHEN {_D} < 15 THEN 15 * (1 - {_D} / 15) ELSE 0 END)
    + (CASE WHEN {_L} < 30 THEN 10 * (1 - {_L} / 30) ELSE 0 END)
    + (CASE WHEN {_W} < 25 THEN 10 * (1 - {_W} / 25) ELSE 0 END)
    + {_T} / 10 * 15 + (CASE WHEN {_P} < 100 THEN 10 * (1 - {_P} / 100) ELSE 0 END) + {_M} / 100 * 5 AS score_raw
  FROM fm, mx
)
SELECT farm_id, {_Y} AS avg_yield, {_S} AS avg_spoilage, {_D} AS avg_defects, {_L} AS delay_pct,
  {_W} AS avg_waste, {_T} AS avg_satisfaction, {_P} AS avg_pest, {_M} AS avg_machinery, batch_count,
  score_raw, CAST(printf('%.1f', score_raw) AS DOUBLE) AS score
FROM s"""

OVERVIEW_LABEL_SQL = FARM_METRICS_CTE + f""",
s AS (SELECT farm_id, {_Y} / 10 * 20 + (1 - {_S} / 30) * 15 + {_T} / 10 * 15 AS overview_score FROM fm)
SELECT farm_id, overview_score, CASE WHEN overview_score > 70 THEN 'excellent' WHEN overview_score > 55 THEN 'good'
  ELSE 'needs_improvement' END AS label FROM s"""


def _rank_sql(column: str, higher_is_better: bool) -> str:
    direction = "DESC" if higher_is_better else "ASC"
    return FARM_METRICS_CTE + f""",
r AS (SELECT farm_id, {column} AS value,
        CAST(row_number() OVER (ORDER BY round({column}, 9) {direction} NULLS LAST, farm_id) AS INTEGER) AS rank,
        count(*) OVER () AS n FROM fm)
SELECT farm_id, value, rank, rank = 1 AS is_best, rank = n AS is_worst FROM r"""


RANK_YIELD_SQL = _rank_sql(_Y, True)
RANK_SPOILAGE_SQL = _rank_sql(_S, False)
RANK_WASTE_SQL = _rank_sql(_W, False)
RANK_SATISFACTION_SQL = _rank_sql(_T, True)
RANK_PEST_SQL = _rank_sql(_P, False)
RANK_MACHINERY_SQL = _rank_sql(_M, True)
RANK_DEFECTS_SQL = _rank_sql(_D, False)
RANK_DELAYS_SQL = _rank_sql(_L, False)

LEADERBOARD_ALL_METRICS_SQL = FARM_METRICS_CTE + f""",
long AS (
  SELECT 'yield' AS metric, farm_id, {_Y} AS value, {_Y} AS k FROM fm
  UNION ALL SELECT 'spoilage', farm_id, {_S}, -{_S} FROM fm
  UNION ALL SELECT 'waste', farm_id, {_W}, -{_W} FROM fm
  UNION ALL SELECT 'satisfaction', farm_id, {_T}, {_T} FROM fm
  UNION ALL SELECT 'pest', farm_id, {_P}, -{_P} FROM fm
  UNION ALL SELECT 'machinery', farm_id, {_M}, {_M} FROM fm
  UNION ALL SELECT 'defects', farm_id, {_D}, -{_D} FROM fm
  UNION ALL SELECT 'delays', farm_id, {_L}, -{_L} FROM fm
)
SELECT metric, farm_id, value,
  CAST(row_number() OVER (PARTITION BY metric ORDER BY round(k, 9) DESC NULLS LAST, farm_id) AS INTEGER) AS rank FROM long"""

RANK_PERFORMANCE_SQL = FARM_METRICS_CTE + f""",
s AS (SELECT farm_id, coalesce({PERFORMANCE_SCORE_EXPR}, 0) AS score FROM fm)
SELECT farm_id, score, CAST(row_number() OVER (ORDER BY score DESC, farm_id) AS INTEGER) AS rank, {_BAND} AS band FROM s"""


def _pick_sql(best: bool) -> str:
    direction = "DESC" if best else "ASC"
    return FARM_METRICS_CTE + f""",
s AS (SELECT *, coalesce({PERFORMANCE_SCORE_EXPR}, 0) AS score FROM fm)
SELECT farm_id, score, {_Y} AS avg_yield, {_S} AS avg_spoilage, {_W} AS avg_waste, {_T} AS avg_satisfaction
FROM s ORDER BY score {direction}, farm_id LIMIT 1"""


BEST_FARM_SQL = _pick_sql(True)
WORST_FARM_SQL = _pick_sql(False)

FARM_SCORECARD_SQL = FARM_METRICS_CTE + f""",
s AS (SELECT *, coalesce({PERFORMANCE_SCORE_EXPR}, 0) AS score FROM fm)
SELECT farm_id, score, {_BAND} AS band, {_Y} AS avg_yield, {_S} AS avg_spoilage, {_D} AS avg_defects,
  {_W} AS avg_waste, {_T} AS avg_satisfaction, {_P} AS avg_pest, {_M} AS avg_machinery, batch_count FROM s"""

STORAGE_CONDITIONS_SQL = FARM_METRICS_CTE + """
SELECT farm_id, avg_storage_temperature_c AS avg_temp, avg_humidity_pct AS avg_humidity,
  avg_spoilage_rate_pct AS avg_spoilage FROM fm"""

METRIC_EXTREMES_SQL = FARM_METRICS_CTE + """,
long AS (UNPIVOT fm ON COLUMNS('^avg_|^delay_pct$') INTO NAME col VALUE value),
named AS (SELECT CASE WHEN col = 'delay_pct' THEN col ELSE substr(col, 5) END AS metric, farm_id, value FROM long),
metrics AS (SELECT DISTINCT metric FROM named),
lo AS (SELECT metric, farm_id AS min_farm, value AS min_value FROM named
       QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value, farm_id) = 1),
hi AS (SELECT metric, farm_id AS max_farm, value AS max_value FROM named
       QUALIFY row_number() OVER (PARTITION BY metric ORDER BY value DESC, farm_id) = 1)
SELECT m.metric, min_farm, min_value, max_farm, max_value, max_value - min_value AS gap
FROM metrics m LEFT JOIN lo USING (metric) LEFT JOIN hi USING (metric)"""

SETPOINT_DEVIATION_SQL = FARM_METRICS_CTE + """,
t AS (SELECT farm_id, avg_storage_temperature_c AS value, abs(avg_storage_temperature_c - 3.5) AS deviation
      FROM fm WHERE avg_storage_temperature_c IS NOT NULL),
h AS (SELECT farm_id, avg_humidity_pct AS value, abs(avg_humidity_pct - 80) AS deviation
      FROM fm WHERE avg_humidity_pct IS NOT NULL),
p AS (
  SELECT 'temp_nearest' AS setpoint, (SELECT t FROM t ORDER BY deviation, farm_id LIMIT 1) AS r
  UNION ALL SELECT 'temp_furthest', (SELECT t FROM t ORDER BY deviation DESC, farm_id LIMIT 1)
  UNION ALL SELECT 'humidity_nearest', (SELECT h FROM h ORDER BY deviation, farm_id LIMIT 1)
)
SELECT setpoint, r.farm_id AS farm_id, r.value AS value, r.deviation AS deviation FROM p"""

TOP_CATEGORIES_SQL = CURRENT_BATCHES + """,
long AS (
  SELECT farm_id, 'process_type' AS attribute, process_type AS value FROM current
  UNION ALL SELECT farm_id, 'packaging_type', packaging_type FROM current
  UNION ALL SELECT farm_id, 'transport_mode', transport_mode FROM current
  UNION ALL SELECT farm_id, 'waste_type', waste_type FROM current
  UNION ALL SELECT farm_id, 'grading_score', grading_score FROM current
),
counted AS (SELECT farm_id, attribute, value, count(*) AS count FROM long WHERE value IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY farm_id, attribute ORDER BY count DESC, value) AS INTEGER) AS pos
           FROM counted),
farms_ AS (SELECT DISTINCT farm_id FROM current)
SELECT farm_id, attribute, pos, value, count FROM ranked
WHERE (attribute = 'grading_score' AND pos = 1) OR (attribute <> 'grading_score' AND pos <= 3)
UNION ALL
SELECT farm_id, 'grading_score', 1, 'N/A', 0 FROM farms_
WHERE farm_id NOT IN (SELECT farm_id FROM counted WHERE attribute = 'grading_score')"""

_PROFILE_NUMERIC = [
    "soil_moisture_pct", "temperature_c", "rainfall_mm", "fertilizer_kg_per_ha", "yield_tonnes_per_ha",
    "pest_risk_score", "harvest_robot_uptime_pct",
]

STAGE_PROFILE_SQL = CURRENT_BATCHES + f""",
agg AS (SELECT farm_id, {", ".join(f"avg({c}::DECIMAL(38, 12))::DOUBLE AS {c}" for c in _PROFILE_NUMERIC)}
        FROM current GROUP BY farm_id),
num AS ({" UNION ALL ".join(f"SELECT farm_id, '{c}' AS column_name, {c} AS v FROM agg" for c in _PROFILE_NUMERIC)}),
txt AS (
  SELECT farm_id, 'batch_id' AS column_name, batch_id AS v FROM current
  UNION ALL SELECT farm_id, 'crop_type', crop_type FROM current
  UNION ALL SELECT farm_id, 'farm_location', farm_location FROM current
),
farm_cols AS (SELECT DISTINCT farm_id, column_name FROM txt),
modes AS (SELECT farm_id, column_name, v FROM (SELECT farm_id, column_name, v, count(*) AS n FROM txt WHERE v IS NOT NULL GROUP BY ALL)
          QUALIFY row_number() OVER (PARTITION BY farm_id, column_name ORDER BY n DESC, v) = 1)
SELECT farm_id, column_name, CASE WHEN v IS NULL THEN NULL ELSE printf('%.2f', v) END AS value FROM num
UNION ALL
SELECT fc.farm_id, fc.column_name, m.v FROM farm_cols fc LEFT JOIN modes m USING (farm_id, column_name)"""

CLEAN_PRICES_CTE = CURRENT_BATCHES + """,
s AS (
  SELECT b.farm_id, c.crop, b.batch_id, b.harvest_date, b.source_file, b.line_no, b.modal_price AS p
  FROM current b JOIN crops c ON lower(b.crop_type) = c.crop WHERE b.harvest_date IS NOT NULL
),
clean AS (
  SELECT farm_id, crop, batch_id, harvest_date,
    coalesce(p,
      last_value(p IGNORE NULLS) OVER (PARTITION BY farm_id, crop ORDER BY harvest_date, source_file, line_no
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(p IGNORE NULLS) OVER (PARTITION BY farm_id, crop ORDER BY harvest_date, source_file, line_no
                                        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS price
  FROM s
)"""

CLEAN_PRICES_SQL = CLEAN_PRICES_CTE + "\nSELECT * FROM clean"

MONTHLY_PRICES_CTE = CLEAN_PRICES_CTE + """,
m AS (
  SELECT farm_id, crop, CAST(date_trunc('month', harvest_date) AS DATE) AS month,
    avg(price::DECIMAL(38, 12))::DOUBLE AS price
  FROM clean GROUP BY ALL HAVING avg(price) IS NOT NULL
),
bounds AS (SELECT farm_id, crop, min(month) AS lo, max(month) AS hi FROM m GROUP BY ALL),
cal AS (
  SELECT farm_id, crop, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds
),
monthly AS (
  SELECT cal.farm_id, cal.crop, cal.month,
    last_value(m.price IGNORE NULLS) OVER (PARTITION BY cal.farm_id, cal.crop ORDER BY cal.month
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price,
    m.price IS NOT NULL AS observed
  FROM cal LEFT JOIN m USING (farm_id, crop, month)
)"""

MONTHLY_PRICES_SQL = MONTHLY_PRICES_CTE + "\nSELECT * FROM monthly"

SERIES_ELIGIBILITY_SQL = MONTHLY_PRICES_CTE + """
SELECT farm_id, crop, CAST(count(*) AS INTEGER) AS months, count(*) >= 12 AS eligible, min(price) = max(price) AS constant
FROM monthly GROUP BY ALL"""

DRIFT_FORECAST_SQL = MONTHLY_PRICES_CTE + """,
elig AS (SELECT farm_id, crop FROM monthly GROUP BY ALL HAVING count(*) >= 12),
d AS (
  SELECT m.*, price - lag(price) OVER (PARTITION BY farm_id, crop ORDER BY month) AS diff
  FROM monthly m SEMI JOIN elig USING (farm_id, crop)
),
st AS (
  SELECT farm_id, crop, arg_max(price, month) AS last, max(month) AS last_month, avg(diff) AS drift,
    var_pop(diff) AS sigma2
  FROM d GROUP BY ALL
),
h AS (SELECT unnest(range(1, 7)) AS h)
SELECT farm_id, crop, CAST(last_month + to_months(h) AS DATE) AS month, last + h * drift AS predicted,
  last + h * drift - 1.959964 * sqrt(h * sigma2) AS lower, last + h * drift + 1.959964 * sqrt(h * sigma2) AS upper
FROM st, h"""

EFFECTIVE_PRICE_SQL = """
SELECT crop, coalesce(default_price, 1500) AS report_price, coalesce(default_price, 1500) AS scoring_price FROM crops"""

FARM_CROP_GRID_CTE = CURRENT_BATCHES + f""",
hist AS (
  SELECT b.farm_id, c.crop, {_X('yield_tonnes_per_ha')} AS avg_yield, {_X('spoilage_rate_pct')} AS avg_spoilage,
    {_X('defect_rate_pct')} AS avg_defects, {_X('predicted_shelf_life_days')} AS avg_shelf_life,
    {_X('pest_risk_score')} AS avg_pest
  FROM current b JOIN crops c ON lower(b.crop_type) = c.crop GROUP BY ALL
),
grid AS (
  SELECT f.farm_id, c.crop, c.crop_ord, h.farm_id IS NOT NULL AS has_history,
    CASE WHEN h.farm_id IS NULL THEN 6 ELSE h.avg_yield END AS avg_yield,
    CASE WHEN h.farm_id IS NULL THEN 10 ELSE h.avg_spoilage END AS avg_spoilage,
    CASE WHEN h.farm_id IS NULL THEN 5 ELSE h.avg_defects END AS avg_defects,
    CASE WHEN h.farm_id IS NULL THEN 14 ELSE h.avg_shelf_life END AS avg_shelf_life,
    CASE WHEN h.farm_id IS NULL THEN 30 ELSE h.avg_pest END AS avg_pest,
    coalesce(c.default_price, 1500) AS price
  FROM (SELECT DISTINCT farm_id FROM farms) f CROSS JOIN crops c LEFT JOIN hist h ON h.farm_id = f.farm_id AND h.crop = c.crop
),
scores AS (
  SELECT *, coalesce(greatest(0, price / 1000 * 30 + avg_yield * 2 + (20 - avg_spoilage) * 1.5
    + (10 - avg_defects) * 2 + avg_shelf_life * 0.8 + (50 - avg_pest) * 0.5), 0) AS score
  FROM grid
)"""

FARM_CROP_GRID_SQL = FARM_CROP_GRID_CTE + """
SELECT farm_id, crop, has_history, avg_yield, avg_spoilage, avg_defects, avg_shelf_life, avg_pest FROM grid"""

CROP_PROFITABILITY_SQL = FARM_CROP_GRID_CTE + "\nSELECT farm_id, crop, crop_ord, score FROM scores"

CROP_ALTERNATIVES_SQL = FARM_CROP_GRID_CTE + """
SELECT farm_id, crop, CAST(printf('%.2f', price) AS DOUBLE) AS price, CAST(printf('%.2f', score) AS DOUBLE) AS score
FROM scores"""

CHAIN_LOSSES_SQL = CURRENT_BATCHES + """,
used AS (
  SELECT b.farm_id, c.crop, yield_tonnes_per_ha AS y, spoilage_rate_pct / 100 AS s, spoilage_in_transit_pct / 100 AS t,
    waste_pct / 100 AS w
  FROM current b JOIN crops c ON lower(b.crop_type) = c.crop
  WHERE y IS NOT NULL AND s IS NOT NULL AND t IS NOT NULL AND w IS NOT NULL
),
lost AS (
  SELECT farm_id, crop, count(*) AS batch_count, nullif(sum(y), 0) AS y, sum(y * s) AS storage,
    sum(y * (1 - s) * t) AS transit, sum(y * (1 - s) * (1 - t) * w) AS retail
  FROM used GROUP BY farm_id, crop
)
SELECT farm_id, crop, batch_count, 100 * storage / y AS storage_loss_pct, 100 * transit / y AS transit_loss_pct,
  100 * retail / y AS retail_loss_pct, 100 * (y - storage - transit - retail) / y AS delivered_pct,
  CASE WHEN y IS NULL THEN NULL WHEN storage >= greatest(transit, retail) THEN 'storage'
    WHEN transit >= retail THEN 'transit' ELSE 'retail' END AS worst_stage
FROM lost"""


def _result_rows(intent: str, results: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{intent}', farm_id, '{c.removeprefix('avg_')}', {c}::DOUBLE, NULL FROM ({results})" for c in columns
    )


INTENT_RESULTS_SQL = " UNION ALL ".join([
    f"SELECT 'rank_' || metric AS intent, farm_id, metric, value, rank FROM ({LEADERBOARD_ALL_METRICS_SQL})",
    f"SELECT 'rank_performance', farm_id, 'score', score, rank FROM ({RANK_PERFORMANCE_SQL})",
    _result_rows("best_farm", BEST_FARM_SQL, ("score", "avg_yield", "avg_spoilage", "avg_waste", "avg_satisfaction")),
    _result_rows("worst_farm", WORST_FARM_SQL, ("score", "avg_yield", "avg_spoilage", "avg_waste", "avg_satisfaction")),
    _result_rows("farm_scorecard", FARM_SCORECARD_SQL, (
        "score", "avg_yield", "avg_spoilage", "avg_defects", "avg_waste", "avg_satisfaction", "avg_pest",
        "avg_machinery", "batch_count")),
    _result_rows("storage_conditions", STORAGE_CONDITIONS_SQL, ("avg_temp", "avg_humidity", "avg_spoilage")),
])

_KPIS = f"""avg(yield_tonnes_per_ha) AS total_production, avg(spoilage_rate_pct) AS avg_spoilage,
  avg(defect_rate_pct) AS avg_defects, {_DELAY} AS delay_pct, {_INVENTORY} AS total_inventory, avg(waste_pct) AS avg_waste,
  avg(satisfaction_score) AS avg_satisfaction, avg(segregation_accuracy_pct) AS avg_segregation,
  count(*)::DOUBLE AS batch_count, avg(pest_risk_score) AS avg_pest, avg(machinery_uptime_pct) AS avg_machinery,
  avg(harvest_robot_uptime_pct) AS avg_harvest_uptime"""

FARM_TRENDS_SQL = CURRENT_BATCHES + f""",
wide AS (
  SELECT farm_id, date_trunc('month', harvest_date)::DATE AS month, {_KPIS}
  FROM current WHERE harvest_date IS NOT NULL GROUP BY ALL
),
long AS (FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (farm_id, month)))))
SELECT l.farm_id, l.month, l.metric, l.value, e.value AS year_ago
FROM long l LEFT JOIN long e ON e.farm_id = l.farm_id AND e.metric = l.metric AND e.month + INTERVAL 1 YEAR = l.month"""

KPI_RESTATEMENTS_SQL = f"""
WITH cleaned AS (
  SELECT * REPLACE ({_CLEAN}), date_trunc('month', harvest_date)::DATE AS own_month FROM harvest_batches
),
months AS (SELECT DISTINCT own_month AS month FROM cleaned WHERE own_month IS NOT NULL),
seen AS (
  SELECT 'reported' AS side, m.month, c.* FROM months m JOIN cleaned c
  ON c.ingested_at < m.month + INTERVAL 1 MONTH + INTERVAL 30 DAY
  UNION ALL SELECT 'restated', m.month, c.* FROM months m CROSS JOIN cleaned c
),
chosen AS (
  SELECT * FROM seen
  QUALIFY row_number() OVER (PARTITION BY side, month, batch_id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
),
wide AS (SELECT side, farm_id, month, {_KPIS} FROM chosen WHERE own_month = month GROUP BY side, farm_id, month),
long AS (FROM wide UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (side, farm_id, month)))))
SELECT farm_id, month, metric, max(value) FILTER (side = 'reported') AS reported, max(value) FILTER (side = 'restated') AS restated
FROM long GROUP BY farm_id, month, metric"""

STORAGE_OCCUPANCY_SQL = CURRENT_BATCHES + """,
days AS (
  SELECT unnest(generate_series(min(harvest_date)::DATE, max(harvest_date)::DATE, INTERVAL 1 DAY))::DATE AS day FROM current
)
SELECT farm_id, day, count(*) AS batches_in_store
FROM days JOIN current ON storage_days > 0 AND day >= harvest_date::DATE AND day < harvest_date::DATE + ceil(storage_days)::INT
GROUP BY farm_id, day"""

PRICE_AT_ARRIVAL_SQL = CURRENT_BATCHES + f""",
monthly AS (SELECT * FROM ({MONTHLY_PRICES_SQL}) WHERE observed),
typed AS (SELECT c.batch_id, c.farm_id, k.crop, c.ingested_at FROM current c LEFT JOIN crops k ON lower(c.crop_type) = k.crop)
SELECT t.batch_id, t.farm_id, t.crop, max(m.month)::DATE AS price_month, arg_max(m.price, m.month) AS known_price
FROM typed t LEFT JOIN monthly m
ON m.farm_id = t.farm_id AND m.crop = t.crop AND m.month + INTERVAL 1 MONTH <= t.ingested_at
GROUP BY t.batch_id, t.farm_id, t.crop"""
