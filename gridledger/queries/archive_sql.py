"""DuckDB reference SQL for the queries in ``archive``."""

from gridledger.queries import terms_sql as t

CANONICAL_CATALOG = f"WITH {t.NAME_CATALOG} SELECT file_id, folder_id, file_name, target, status FROM name_catalog"

NAME_DATE_READINGS = f"""
    SELECT file_id, {t.normalize_name("file_name")} AS normalized_name, {t.prefix_date("file_name")} AS prefix_date,
        {t.name_date("file_name")} AS name_date, {t.day_first_date("file_name")} AS day_first_date,
        {t.day_first_date("file_name", strict=True)} AS strict_date,
        day_first_date IS NOT NULL AND day_first_date IS DISTINCT FROM strict_date AS suspect
    FROM report_files"""

OVERRIDE_AUDIT = f"""
    SELECT override_id, folder_id, file_name, target, parsed_date, CASE
        WHEN override_id < max(override_id) OVER (PARTITION BY folder_id, file_name) THEN 'overruled'
        WHEN (folder_id, file_name) NOT IN (SELECT (folder_id, file_name) FROM report_files) THEN 'unused'
        WHEN {t.is_canonical("file_name")} THEN 'ignored'
        WHEN NOT {t.is_canonical("target")} OR target_date IS NULL THEN 'bad_target'
        WHEN (folder_id, target) IN (SELECT (folder_id, file_name) FROM report_files) THEN 'target_held'
        WHEN parsed_date <> target_date THEN 'replaces_date'
        WHEN parsed_date = target_date THEN 'same_date'
        ELSE 'needed' END AS finding
    FROM (SELECT *, {t.day_first_date("file_name")} AS parsed_date, {t.name_date("target")} AS target_date
          FROM name_overrides)"""

COPY_AUDIT = rf"""
    WITH copies AS (
        SELECT *, regexp_replace({t.stem("file_name")}, ' *\(\d+\)$', '') || {t.extension("file_name")} AS original_name
        FROM report_files WHERE {t.is_copy("file_name")})
    SELECT c.file_id, c.folder_id, c.file_name, original_name, o.file_id AS original_file_id,
        CASE WHEN o.file_id IS NULL THEN 'no_original' WHEN o.size_bytes = c.size_bytes THEN 'same_size'
            ELSE 'other_size' END AS finding
    FROM copies c LEFT JOIN report_files o ON o.folder_id = c.folder_id AND o.file_name = c.original_name"""

DUPLICATE_WORKBOOKS = f"""
    SELECT file_id, grid_id, file_name, arg_min(file_id, (modified_at, file_id)) OVER same AS keeper_file_id,
        count(*) OVER same AS group_size, count(DISTINCT {t.name_date("file_name")}) OVER same AS named_days
    FROM workbooks WHERE octet_length(content) > 0
    WINDOW same AS (PARTITION BY grid_id, content) QUALIFY group_size > 1"""

COVERAGE_REPORT = (
    f"WITH {t.FOLDER_DAYS} SELECT * FROM bounds LEFT JOIN missing USING (folder_id)"
)

MISSING_DATE_RANGES = f"""
    WITH {t.NAME_CATALOG}, held AS (
        SELECT DISTINCT folder_id, {t.name_date("tidy_name")} AS day FROM name_catalog
        WHERE size_bytes > 0 AND {t.is_workbook("tidy_name")} AND day IS NOT NULL)
    SELECT folder_id, day + 1 AS gap_start, following - 1 AS gap_end, (following - day - 1)::INT AS days
    FROM (SELECT *, lead(day) OVER (PARTITION BY folder_id ORDER BY day) AS following FROM held) WHERE days > 0"""

MONTHLY_COVERAGE = f"""
    WITH {t.DATED_FILES},
    held AS (SELECT grid_id, folder_id, file_date, min(modified_at)::DATE - file_date AS delay FROM dated_files
        GROUP BY 1, 2, 3),
    expected AS (
        SELECT grid_id, folder_id, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE
            AS file_date
        FROM held GROUP BY 1, 2)
    SELECT grid_id, {t.month("file_date")} AS month, count(*) AS expected_days, count(delay) AS held_days,
        count(delay) / count(*) AS coverage, count(*) FILTER (delay > 0) AS late_days, max(delay)::INT AS max_delay
    FROM expected LEFT JOIN held USING (grid_id, folder_id, file_date) GROUP BY 1, 2"""

SORTED_REPORT_DATES = f"""
    WITH {t.DATED_FILES}
    SELECT file_id, folder_id, file_name, file_date,
        row_number() OVER (ORDER BY file_date, file_name, file_id) AS position,
        row_number() OVER (PARTITION BY folder_id ORDER BY file_date, file_name, file_id) AS folder_position
    FROM dated_files"""

LOAD_RECONCILIATION = f"""
    WITH areas AS (SELECT file_id, count(*) AS n, count(DISTINCT row_idx) AS different FROM area_history GROUP BY ALL),
    plants AS (SELECT file_id, count(*) AS n, count(DISTINCT col_idx) AS different FROM plant_history GROUP BY ALL),
    loaded AS (
        SELECT file_id, true AS is_loaded FROM (SELECT file_id FROM workbooks UNION SELECT file_id FROM sheet_cells
            UNION SELECT file_id FROM areas UNION SELECT file_id FROM plants))
    SELECT file_id, folder_id, file_name,
        CASE WHEN file_name IS NULL THEN 'unlisted' WHEN is_loaded IS NULL
            AND {t.is_workbook("file_name")} THEN 'never_loaded'
            WHEN a.n > a.different OR p.n > p.different THEN 'loaded_twice' END AS finding,
        coalesce(a.n, 0) AS area_rows, coalesce(p.n, 0) AS plant_rows
    FROM report_files FULL JOIN loaded USING (file_id)
    LEFT JOIN areas a USING (file_id) LEFT JOIN plants p USING (file_id)
    WHERE finding IS NOT NULL"""
