"""DuckDB SQL equivalents of the queries in ``steps``."""

from gridledger.queries import terms_sql as t
from gridledger.queries.listings_sql import (
    DAILY_DOWNLOAD_MANIFEST,
    MONTHLY_DOWNLOAD_MANIFEST,
)

EXTRACT_DOWNLOAD_LINKS = (
    f"WITH {t.LINKS} SELECT page_id, pos, link AS url FROM downloads"
)
EXTRACT_NEXT_LINKS = f"WITH {t.LINKS} SELECT page_id, next_url FROM linked_pages"
URL_FILE_NAME = f"WITH {t.LINKS} SELECT DISTINCT link AS url, file_name FROM downloads"
LIMIT_LISTING_PAGES = f"WITH {t.LINKS} SELECT folder_id, page_no, page_id FROM visited_pages WHERE feed = 'daily'"
PENDING_DOWNLOADS = f"""
    WITH {t.LINKS}
    SELECT folder_id, file_name, page_id, link AS url
    FROM linked_pages JOIN downloads USING (page_id) ANTI JOIN report_files USING (folder_id, file_name)
    QUALIFY row_number() OVER (PARTITION BY folder_id, file_name ORDER BY page_no, pos, page_id) = 1"""
DOWNLOAD_MANIFEST = f"""
    SELECT *, 'daily' AS feed FROM ({DAILY_DOWNLOAD_MANIFEST})
    UNION ALL BY NAME SELECT *, 'monthly' AS feed FROM ({MONTHLY_DOWNLOAD_MANIFEST})"""

IS_CANONICAL_NAME = f"SELECT file_id, file_name, {t.is_canonical('file_name')} AS is_canonical FROM report_files"
IS_COPY_NAME = (
    f"SELECT file_id, file_name, {t.is_copy('file_name')} AS is_copy FROM report_files"
)
NORMALIZE_REPORT_NAME = f"SELECT file_id, file_name, {t.normalize_name('file_name')} AS normalized_name FROM report_files"
DATE_FROM_PREFIX = f"SELECT file_id, file_name, {t.prefix_date('file_name')} AS prefix_date FROM report_files"
DATE_FROM_NAME = f"SELECT file_id, file_name, {t.name_date('file_name')} AS name_date FROM report_files"
DATE_FROM_MESSY_NAME = f"SELECT file_id, file_name, {t.day_first_date('file_name')} AS day_first_date FROM report_files"
CANONICAL_FILE_NAME = (
    f"WITH {t.NAME_CATALOG} SELECT file_id, file_name, by_date AS target FROM parsed"
)
APPLY_NAME_OVERRIDES = (
    f"WITH {t.NAME_CATALOG} SELECT file_id, file_name, override FROM overridden"
)
RESOLVE_NAME_COLLISIONS = f"""
    WITH {t.NAME_CATALOG} SELECT file_id, file_name, target FROM name_catalog WHERE status = 'collision'"""

DATE_BOUNDS = f"WITH {t.FOLDER_DAYS} SELECT * FROM bounds"
DATE_SPINE = f"WITH {t.FOLDER_DAYS} SELECT * FROM spine"
MISSING_DATES = f"WITH {t.FOLDER_DAYS} SELECT * FROM missing"
SORT_REPORT_DATES = f"WITH {t.DATED_FILES} SELECT file_date, file_name, file_id FROM dated_files ORDER BY ALL"
FILTER_EXTENSION = (
    f"SELECT file_id, file_name FROM report_files WHERE {t.is_workbook('file_name')}"
)
FILTER_START_DATE = (
    f"{FILTER_EXTENSION} AND {t.prefix_date('file_name')} >= DATE '2019-01-01'"
)

COERCE_CELL_DATE = f"""
    SELECT *, {t.cell_date("value")} AS day FROM (SELECT value, count(*) AS cells FROM sheet_cells GROUP BY ALL)
    WHERE day IS NOT NULL"""
FIND_ANCHOR = f"""
    WITH {t.OUTLINES}
    SELECT file_id, anchor_row, date_row FROM outlines WHERE coalesce(anchor_row, date_row) IS NOT NULL"""
ATTACH_REPORT_DATE = f"""
    WITH {t.OUTLINES} SELECT file_id, date_row, area_date AS report_date FROM outlines WHERE date_row IS NOT NULL"""
SLICE_BLOCK = f"WITH {t.EXTRACTS} SELECT * FROM area_blocks WHERE coalesce(area, demand, supply, load_shed) IS NOT NULL"
DROP_BLANK_ROWS = f"WITH {t.EXTRACTS} SELECT file_id, row_idx, area, demand, supply, report_date FROM area_texts"
UNION_REPORTS = f"WITH {t.EXTRACTS} SELECT * FROM area_history UNION ALL BY NAME SELECT * FROM area_rows"
SINK_CSV = """
    SELECT nullif(area, '') AS "Area", demand AS "Demand", supply AS "Supply", report_date AS "Date"
    FROM area_history"""

SCAN_SHEET_TABLE = f"""
    WITH {t.EXTRACTS}
    SELECT * FROM forecast_rows WHERE row_idx >= 6 AND coalesce(power_station, {t.STATION_ATTRIBUTES}) IS NOT NULL"""
SELECT_BY_POSITION = f"""
    SELECT 'station' AS dataset, * FROM ({SCAN_SHEET_TABLE})
    UNION ALL BY NAME SELECT 'area' AS dataset, * EXCLUDE (load_shed) FROM ({SLICE_BLOCK})"""
DROP_NULL_KEY = (
    f"WITH {t.EXTRACTS} SELECT file_id, row_idx, power_station FROM station_list"
)
DROP_TOTAL_ROWS = (
    f"WITH {t.EXTRACTS} SELECT file_id, row_idx, power_station FROM station_rows"
)
CLEAN_AREA_LABEL = (
    f"WITH {t.EXTRACTS} SELECT file_id, row_idx, power_station, label FROM subtotals"
)
CARRY_AREA = f"WITH {t.EXTRACTS} SELECT file_id, row_idx, power_station, area_above AS area FROM station_rows"
DISTINCT_KEYS = (
    f"WITH {t.EXTRACTS} SELECT DISTINCT grid_id, power_station FROM station_rows"
)
NEW_STATIONS = (
    f"{DISTINCT_KEYS} ANTI JOIN known_stations USING (grid_id, power_station)"
)
FIRST_SEEN_STATIONS = f"""
    WITH {t.EXTRACTS}
    SELECT s.grid_id, file_id, row_idx, power_station, file_name FROM station_rows s JOIN report_files USING (file_id)
    QUALIFY rank() OVER (PARTITION BY s.grid_id, power_station ORDER BY file_name, file_id) = 1"""

TRANSPOSE_RECORDS = f"""
    WITH {t.EXTRACTS} SELECT file_id, col_idx, power_plant_name, {t.PLANT_MEASURES} FROM plant_records"""
BROADCAST_CELL = (
    f"WITH {t.EXTRACTS} SELECT file_id, col_idx, report_date FROM plant_records"
)
