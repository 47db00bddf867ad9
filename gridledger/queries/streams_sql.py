"""DuckDB SQL that computes the final results of the queries in ``streams``."""

from gridledger.queries import terms_sql as t

STREAM_COVERAGE = f"""
    WITH {t.DATED_FILES}, days AS (
        SELECT folder_id, file_date, lead(file_date)
            OVER (PARTITION BY folder_id ORDER BY file_date) - file_date - 1 AS gap
        FROM dated_files GROUP BY 1, 2)
    SELECT folder_id, min(file_date) AS start_date, max(file_date) AS end_date, count(*) AS held_days,
        end_date - start_date + 1 - held_days AS missing_days, coalesce(max(gap), 0)::INT AS longest_gap
    FROM days GROUP BY folder_id"""

STREAM_DOWNLOAD_QUEUE = f"""
    WITH {t.LINKS}
    SELECT folder_id, file_name, link AS url, page_id
    FROM linked_pages JOIN downloads USING (page_id) ANTI JOIN report_files USING (folder_id, file_name)
    WHERE feed = 'daily' QUALIFY row_number()
        OVER (PARTITION BY folder_id, file_name ORDER BY page_no, pos, page_id) = 1"""

STREAM_WEEKLY_FUEL_COST = f"""
    WITH {t.REGISTERED_PLANTS}
    SELECT grid_id, fuel, date_trunc('week', report_date)::DATE AS week_start, count(*) AS plant_days,
        coalesce(sum(energy_kwh) FILTER (energy_kwh > 0), 0) AS energy_kwh,
        coalesce(sum(fuel_cost) FILTER (fuel_cost > 0), 0) AS fuel_cost
    FROM registered_plants GROUP BY ALL"""

STREAM_SHORTAGE_ALERTS = f"""
    WITH days AS (
        SELECT grid_id, area, report_date, max(demand - supply) AS shortfall,
            report_date - lag(report_date) OVER (PARTITION BY grid_id, area ORDER BY report_date) AS step
        FROM area_history WHERE {t.has_valid_key("area")} AND supply >= 0 AND 10 * supply < 9 * demand GROUP BY 1, 2, 3)
    SELECT grid_id, area, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS alert_days,
        max(shortfall) AS worst_shortfall
    FROM (SELECT *, count(*) FILTER (step > 2) OVER (PARTITION BY grid_id, area ORDER BY report_date) AS episode
        FROM days)
    GROUP BY grid_id, area, episode"""

STREAM_SUPPLY_VS_OUTPUT = f"""
    WITH a AS (
        SELECT grid_id, file_id, report_date, count(*) AS n, sum(supply) FILTER (supply >= 0) AS supply
        FROM (SELECT DISTINCT * FROM area_history) WHERE {t.has_valid_key("area")} GROUP BY ALL),
    p AS (
        SELECT grid_id, file_id, report_date, count(*) AS n,
            sum(evening_peak) FILTER (evening_peak >= 0) AS evening_output
        FROM (SELECT DISTINCT * FROM plant_history) WHERE {t.has_valid_key("power_plant_name")} GROUP BY ALL)
    SELECT grid_id, file_id, report_date, coalesce(a.n, 0) AS areas, coalesce(p.n, 0) AS plants, supply, evening_output,
        CASE WHEN p.n IS NULL THEN 'area_only' WHEN a.n IS NULL THEN 'plant_only' ELSE 'both' END AS sides
    FROM a FULL JOIN p USING (grid_id, file_id, report_date)"""
