"""DuckDB SQL equivalents of the queries in ``reports``."""

from gridledger.queries import terms_sql as t

RAW_PLANT_RECORDS = f"""
    WITH {t.EXTRACTS}
    SELECT file_id, col_idx, date_text, power_plant_name, {t.PLANT_MEASURES},
        (list_count([{t.PLANT_MEASURES}]) - readable)::INT AS unreadable_measures
    FROM plant_texts
    JOIN (SELECT file_id, col_idx, list_count([{t.PLANT_MEASURES}]) AS readable
        FROM plant_records) USING (file_id, col_idx)"""

REPORT_DATE_CHECK = f"""
    WITH {t.OUTLINES}, {t.NAME_CATALOG}, dates AS (
        SELECT *, {t.name_date("tidy_name")} AS file_date, coalesce(plant_date, area_date) + 1 AS expected
        FROM outlines JOIN name_catalog USING (file_id) WHERE status <> 'copy')
    SELECT file_id, file_date, area_date, plant_date,
        CASE WHEN expected IS NULL THEN 'undated' WHEN area_date <> plant_date THEN 'sheets_differ'
            WHEN file_date = expected THEN 'ok' ELSE 'misnamed' END AS finding,
        CASE WHEN finding = 'misnamed' THEN expected::VARCHAR || {t.extension("file_name")} END AS suggested_name
    FROM dates"""

LAYOUT_DRIFT = f"""
    WITH {t.OUTLINES}
    SELECT file_id, folder_id, lag(file_id) OVER arrival AS previous_file_id,
        forecast_width, anchor_row, date_row, generation_height
    FROM (SELECT *, [forecast_width, anchor_row, date_row, generation_height] AS shape FROM outlines)
    JOIN report_files USING (file_id)
    WINDOW arrival AS (PARTITION BY folder_id ORDER BY modified_at, file_id)
    QUALIFY shape IS DISTINCT FROM lag(shape) OVER arrival"""

REPORT_REVISION_DIFF = f"""
    WITH {t.OUTLINES},
    pairs AS (
        SELECT file_id, plant_date AS report_date,
            lag(file_id) OVER (PARTITION BY folder_id, plant_date ORDER BY modified_at, file_id) AS previous_file_id
        FROM outlines JOIN report_files USING (file_id) WHERE plant_date IS NOT NULL
        QUALIFY previous_file_id IS NOT NULL),
    earlier AS (
        SELECT p.file_id, sheet, row_idx, col_idx, value AS old_value
        FROM pairs p JOIN sheet_cells c ON c.file_id = p.previous_file_id),
    later AS (SELECT file_id, sheet, row_idx, col_idx, value AS new_value FROM pairs JOIN sheet_cells USING (file_id))
    SELECT file_id, sheet, row_idx, col_idx, previous_file_id, report_date, old_value, new_value
    FROM earlier FULL JOIN later USING (file_id, sheet, row_idx, col_idx) JOIN pairs USING (file_id)
    WHERE old_value IS DISTINCT FROM new_value"""

SUBTOTAL_RECONCILIATION = f"""
    WITH {t.EXTRACTS}, sections AS (
        SELECT t.file_id, t.row_idx, t.label AS area, count(s.row_idx) AS stations,
            t.installed_capacity AS stated_installed, t.present_capacity AS stated_present,
            coalesce(sum(s.installed_capacity), 0) AS summed_installed,
            coalesce(sum(s.present_capacity), 0) AS summed_present
        FROM subtotals t LEFT JOIN station_rows s ON s.file_id = t.file_id AND s.subtotal_row = t.row_idx GROUP BY ALL)
    SELECT *, coalesce(
        abs(stated_installed - summed_installed) < 0.01 AND abs(stated_present - summed_present) < 0.01,
        false) AS agrees
    FROM sections"""

LOAD_SHED_CHECK = f"""
    WITH {t.EXTRACTS}
    SELECT file_id, row_idx, report_date, area, demand, supply, load_shed,
        CASE WHEN demand IS NULL OR supply IS NULL THEN 'incomplete'
            WHEN demand < 0 OR supply < 0 OR load_shed < 0 THEN 'negative' WHEN supply > demand THEN 'oversupplied'
            WHEN abs(load_shed - (demand - supply)) >= 0.01 THEN 'unbalanced' END AS finding
    FROM area_rows WHERE finding IS NOT NULL"""

RESERVE_MARGIN = f"""
    WITH {t.EXTRACTS},
    usable AS (
        SELECT file_id, grid_id, report_date, sum(demand) AS demand FROM area_rows
        WHERE {t.has_valid_key("area")} AND demand > 0 GROUP BY ALL),
    chosen AS (
        SELECT u.* FROM usable u JOIN report_files USING (file_id)
        QUALIFY row_number() OVER (PARTITION BY folder_id, report_date ORDER BY modified_at DESC, file_id DESC) = 1),
    available AS (SELECT file_id, sum(present_capacity) AS capacity FROM station_rows WHERE present_capacity > 0
        GROUP BY ALL)
    SELECT grid_id, report_date, count(*) AS reports, sum(demand) AS demand,
        coalesce(sum(capacity), 0) AS present_capacity, coalesce(sum(capacity), 0) / sum(demand) AS cover
    FROM chosen LEFT JOIN available USING (file_id) GROUP BY 1, 2"""

PEAK_OVER_DECLARED_CAPACITY = f"""
    WITH {t.EXTRACTS}, {t.DATED_FILES}, declarations AS (
        SELECT s.*, file_date, modified_at FROM station_rows s JOIN dated_files USING (file_id)
        WHERE present_capacity IS NOT NULL)
    SELECT r.file_id, col_idx, r.grid_id, power_plant_name, report_date, greatest(day_peak, evening_peak) AS peak,
        present_capacity, file_date AS declared_on
    FROM plant_records r SEMI JOIN report_files USING (file_id)
    JOIN declarations d ON d.grid_id = r.grid_id AND power_station = power_plant_name AND file_date <= report_date
    QUALIFY peak > present_capacity AND row_number() OVER (
        PARTITION BY r.file_id, col_idx ORDER BY file_date DESC, modified_at DESC, d.file_id DESC, row_idx) = 1"""

CELL_PROFILE = f"""
    SELECT grid_id, sheet, kind, count(*) AS cells, count(DISTINCT file_id) AS files,
        count(*) - count(value) AS null_values, count(DISTINCT value) AS distinct_values,
        count(number) AS numeric_values,
        min(number) AS min_number, max(number) AS max_number, max(length(value))::INT AS max_length
    FROM (SELECT *, {t.number("value")} AS number FROM sheet_cells) GROUP BY ALL"""

FREQUENT_CELL_TEXTS = """
    SELECT value, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total
    FROM sheet_cells WHERE kind = 'text' AND value IS NOT NULL GROUP BY value QUALIFY occurrences * 500 >= total"""
