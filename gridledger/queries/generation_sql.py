"""DuckDB SQL equivalents of the queries in ``generation``."""

from gridledger.queries import terms_sql as t

PLANT_HISTORY_RELOAD = f"""
    WITH {t.EXTRACTS},
    incoming AS (
        SELECT file_id, col_idx, folder_id, report_date, power_plant_name, {t.PLANT_MEASURES}
        FROM plant_records JOIN report_files USING (file_id) WHERE report_date IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY folder_id, report_date ORDER BY modified_at DESC, file_id DESC) = 1),
    seeded AS (
        SELECT DISTINCT file_id, col_idx, folder_id, report_date, power_plant_name, {t.PLANT_MEASURES}
        FROM plant_history JOIN report_files USING (file_id) WHERE report_date IS NOT NULL)
    SELECT * FROM incoming UNION ALL SELECT * FROM seeded ANTI JOIN incoming USING (folder_id, report_date)"""

PLANT_HISTORY_VALIDATION = f"""
    WITH checked AS (
        SELECT *, CASE
            WHEN row_number() OVER (PARTITION BY file_id, col_idx) > 1 THEN 'replayed'
            WHEN report_date IS NULL THEN 'no_date'
            WHEN power_plant_name IS NULL THEN 'no_name'
            WHEN {t.contains_phrase("power_plant_name", "total")} THEN 'total'
            WHEN rank() OVER (PARTITION BY grid_id, power_plant_name, report_date
                ORDER BY loaded_at DESC, file_id DESC, col_idx DESC) > 1 THEN 'superseded'
            WHEN list_count([{t.PLANT_MEASURES}]) = 0 THEN 'no_measures'
            WHEN list_min([{t.PLANT_MEASURES}]) < 0 THEN 'negative'
            ELSE 'clean' END AS outcome
        FROM plant_history)
    SELECT grid_id, outcome, count(*) AS records, count(DISTINCT file_id) AS files FROM checked GROUP BY ALL"""

AREA_SELF_SUFFICIENCY = f"""
    WITH {t.CURRENT_AREAS}, {t.REGISTERED_PLANTS}
    SELECT grid_id, area, report_date, demand, count(*) AS plants, sum(evening_peak) AS local_output,
        sum(evening_peak) / demand AS self_sufficiency
    FROM current_areas JOIN registered_plants USING (grid_id, area, report_date)
    WHERE demand > 0 AND evening_peak >= 0 GROUP BY 1, 2, 3, 4"""

DAILY_FUEL_NEED = f"""
    WITH {t.CURRENT_AREAS}, {t.REGISTERED_PLANTS},
    energy AS (
        SELECT grid_id, report_date, fuel, sum(energy_kwh) AS energy_kwh FROM registered_plants
        WHERE energy_kwh >= 0 GROUP BY ALL),
    balance AS (
        SELECT grid_id, report_date, sum(demand) / sum(supply) AS scale FROM current_areas
        WHERE demand > 0 AND supply > 0 GROUP BY ALL)
    SELECT energy.*, unit, energy_kwh * units_per_kwh AS fuel_used, fuel_used * scale AS fuel_needed
    FROM energy LEFT JOIN fuel_rates ON fuel_type = fuel LEFT JOIN balance USING (grid_id, report_date)"""

FUEL_MIX_MONTHLY = f"""
    WITH {t.REGISTERED_PLANTS}, fuels AS (
        SELECT grid_id, {t.month("report_date")} AS month, fuel, count(DISTINCT power_plant_name) AS plants,
            sum(energy_kwh) AS energy_kwh, sum(fuel_cost) FILTER (fuel_cost >= 0) AS fuel_cost
        FROM registered_plants WHERE energy_kwh > 0 GROUP BY ALL)
    SELECT *, energy_kwh / sum(energy_kwh) OVER (PARTITION BY grid_id, month) AS energy_share FROM fuels"""

PLANT_CAPACITY_FACTOR = f"""
    WITH {t.REGISTERED_PLANTS}, months AS (
        SELECT grid_id, power_plant_name, {t.month("report_date")} AS month, count(*) AS days,
            sum(energy_kwh) AS energy_kwh,
            entry_id IS NOT NULL AS registered, installed_capacity
        FROM registered_plants WHERE energy_kwh >= 0 GROUP BY ALL)
    SELECT *, CASE WHEN installed_capacity > 0 THEN energy_kwh / (installed_capacity * 24000 * days) END
        AS capacity_factor
    FROM months"""

MERIT_ORDER = f"""
    WITH {t.CURRENT_PLANTS}, months AS (
        SELECT grid_id, {t.month("report_date")} AS month, power_plant_name, sum(energy_kwh) AS energy_kwh,
            sum(fuel_cost) / sum(energy_kwh) AS unit_cost
        FROM current_plants WHERE energy_kwh > 0 AND fuel_cost >= 0 GROUP BY ALL)
    SELECT *, row_number() OVER curve AS position,
        sum(energy_kwh) OVER curve / sum(energy_kwh) OVER (PARTITION BY grid_id, month) AS cumulative_share
    FROM months WINDOW curve AS (PARTITION BY grid_id, month ORDER BY unit_cost, power_plant_name)"""

PEAK_FORECAST_ACCURACY = f"""
    WITH {t.CURRENT_PLANTS}, pairs AS (
        SELECT grid_id, power_plant_name, unnest(['day', 'evening']) AS peak,
            unnest([a.forecast_day_peak, a.forecast_evening_peak]) AS forecast,
            unnest([b.day_peak, b.evening_peak]) AS actual
        FROM current_plants a JOIN current_plants b USING (grid_id, power_plant_name)
        WHERE b.report_date = a.report_date + 1)
    SELECT grid_id, power_plant_name, peak, count(*) AS pairs, avg(forecast) AS mean_forecast,
        avg(actual) AS mean_actual,
        avg(abs(forecast - actual)) AS mae, sqrt(avg((forecast - actual) ** 2)) AS rmse
    FROM pairs WHERE forecast >= 0 AND actual >= 0 GROUP BY ALL"""

PLANT_OUTAGE_PERIODS = f"""
    WITH {t.CURRENT_PLANTS}, readings AS (
        SELECT *, lag(report_date) OVER plant AS before, lead(report_date) OVER plant AS after,
            count(*) FILTER (energy_kwh > 0) OVER plant AS runs
        FROM current_plants WHERE energy_kwh >= 0
        WINDOW plant AS (PARTITION BY grid_id, power_plant_name ORDER BY report_date))
    SELECT grid_id, power_plant_name, min(report_date) AS start_date, max(report_date) AS end_date,
        count(*) AS idle_readings,
        first(before ORDER BY report_date) AS last_run, last(after ORDER BY report_date) AS back_on
    FROM readings WHERE energy_kwh = 0 GROUP BY grid_id, power_plant_name, runs"""
