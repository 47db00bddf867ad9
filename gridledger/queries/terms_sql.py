"""Shared DuckDB SQL fragments: scalar expressions and common table expressions (CTEs)."""

SPACE = r"[\t-\r\x{85}\p{Z}]"
_MEASURES = (
    "energy_kwh",
    "fuel_cost",
    "day_peak",
    "evening_peak",
    "forecast_day_peak",
    "forecast_evening_peak",
)
PLANT_MEASURES = ", ".join(_MEASURES)
STATION_ATTRIBUTES = "fuel_type, producer, installed_capacity, present_capacity"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def contains_phrase(text: str, phrase: str) -> str:
    return f"contains({lower(text)}, '{phrase}')"


def number(value: str) -> str:
    numeric_text = rf"regexp_extract({strip_whitespace(value)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return (
        f"list_filter([try_cast({numeric_text} AS DOUBLE)], lambda x: isfinite(x))[1]"
    )


def month(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def is_workbook(name: str) -> str:
    return f"({name} LIKE '%.xls' OR {name} LIKE '%.xlsm')"


def is_canonical(name: str) -> str:
    return rf"regexp_full_match({name}, '\d{{4}}-\d\d-\d\d\.\w+')"


def extension(name: str) -> str:
    return rf"regexp_extract(ltrim({name}, '.'), '\.[^.]*$')"


def stem(name: str) -> str:
    return f"left({name}, length({name}) - length({extension(name)}))"


def is_copy(name: str) -> str:
    return rf"regexp_matches({stem(name)}, '\(\d+\)$')"


def normalize_name(name: str) -> str:
    return f"regexp_replace({name}, 'daily{SPACE}*_*{SPACE}*report{SPACE}*[-_]*{SPACE}*', 'Daily_Report_', 'gi')"


def _parse_date(
    text: str, pattern: str, group_order: str, short_year: bool = False
) -> str:
    """Build SQL that parses a date from regex capture groups in ``group_order``, such as ``dmy``."""
    year, month_no, day = (
        f"nullif(regexp_extract({text}, '{pattern}', {group_order.index(part) + 1}), '')"
        for part in "ymd"
    )
    year = (
        f"CASE WHEN {year} >= '69' THEN '19' ELSE '20' END || {year}"
        if short_year
        else f"nullif({year}, '0000')"
    )
    return f"try_cast({year} || '-' || {month_no} || '-' || {day} AS DATE)"


def name_date(name: str) -> str:
    return _parse_date(name, r"(\d{4})[-._](\d\d)[-._](\d\d)", "ymd")


def prefix_date(name: str) -> str:
    return _parse_date(name, r"^(\d{4})-(\d\d)-(\d\d)", "ymd")


def day_first_date(name: str, strict: bool = False) -> str:
    patterns = [
        r"(\d{2})[-._](\d{1,2})[-._](\d{2})",
        r"(\d{2})[-._](\d{1,2})[-._](\d{4})",
        r"(\d{2})(\d{1,2})[-._](\d{4})",
        r"(\d{2})[-._](\d{1,2})(\d{4})",
    ]
    patterns = [
        rf"(?:^|\D){pattern}(?:\D|$)" if strict else pattern for pattern in patterns
    ]
    candidates = [
        _parse_date(name, pattern, "dmy", short_year=index == 0)
        for index, pattern in enumerate(patterns)
    ]
    return f"coalesce({', '.join(reversed(candidates))})"


def cell_date(value: str) -> str:
    text = strip_whitespace(value)
    candidates = [
        _parse_date(
            text, r"^(\d{4})-(\d\d)-(\d\d)( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$", "ymd"
        ),
        *[
            _parse_date(text, rf"^(\d\d?)[{sep}](\d\d?)[{sep}](\d{{4}})$", order)
            for order in ("mdy", "dmy")
            for sep in "/.-"
        ],
        rf"try_strptime(regexp_extract({text}, '^\d\d?-[A-Za-z]{{3}}-\d{{4}}$'), '%d-%b-%Y')::DATE",
    ]
    return f"coalesce({', '.join(candidates)})"


def has_valid_key(name_column: str) -> str:
    return f"(report_date IS NOT NULL AND NOT {contains_phrase(name_column, 'total')})"


def value_at(index_column: str, index: int) -> str:
    return f"max(value) FILTER ({index_column} = {index})"


CURRENT_AREAS = f"""current_areas AS (
    SELECT * FROM area_history WHERE {has_valid_key("area")}
    QUALIFY row_number() OVER (
        PARTITION BY grid_id, area, report_date ORDER BY loaded_at DESC, file_id DESC, row_idx DESC) = 1)"""

CURRENT_PLANTS = f"""current_plants AS (
    SELECT * FROM plant_history WHERE {has_valid_key("power_plant_name")}
    QUALIFY row_number() OVER (
        PARTITION BY grid_id, power_plant_name, report_date ORDER BY loaded_at DESC, file_id DESC, col_idx DESC) = 1)"""

REGISTRY_ENTRIES = f"""entries AS (
    SELECT *, coalesce(nullif(nullif({lower(strip_whitespace("fuel_type"))}, ''), '0'), 'unknown') AS fuel
    FROM known_stations QUALIFY entry_id = min(entry_id) OVER (PARTITION BY grid_id, power_station))"""

REGISTERED_PLANTS = f"""{CURRENT_PLANTS}, {REGISTRY_ENTRIES}, registered_plants AS (
    SELECT p.*, e.entry_id, e.area, e.installed_capacity, coalesce(e.fuel, 'unknown') AS fuel
    FROM current_plants p LEFT JOIN entries e ON e.grid_id = p.grid_id AND e.power_station = p.power_plant_name)"""

DATED_FILES = f"""dated_files AS (
    SELECT *, {name_date("file_name")} AS file_date FROM report_files WHERE file_date IS NOT NULL)"""

FOLDER_DAYS = f"""{DATED_FILES},
    bounds AS (SELECT folder_id, min(file_date) AS start_date, max(file_date) AS end_date FROM dated_files
        GROUP BY ALL),
    spine AS (SELECT folder_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day FROM bounds),
    missing AS (SELECT folder_id, day AS missing_date FROM spine EXCEPT SELECT folder_id, file_date FROM dated_files)"""

NAME_CATALOG = f"""overridden AS (
        SELECT * FROM report_files LEFT JOIN (
            SELECT folder_id, file_name, arg_max(target, override_id) AS override FROM name_overrides GROUP BY ALL
        ) USING (folder_id, file_name)),
    parsed AS (SELECT *, {day_first_date("file_name")}::VARCHAR || {extension("file_name")} AS by_date FROM overridden),
    proposals AS (
        SELECT *,
            CASE WHEN {is_canonical("file_name")} THEN 'canonical' WHEN override IS NOT NULL THEN 'override'
                WHEN {is_copy("file_name")} THEN 'copy' WHEN by_date IS NOT NULL THEN 'renamed'
                    ELSE 'unparsed' END AS rule,
            CASE rule WHEN 'canonical' THEN file_name WHEN 'override' THEN override
                WHEN 'renamed' THEN by_date END AS target
        FROM parsed),
    checked AS (
        SELECT *, CASE WHEN rule IN ('override', 'renamed') AND (
                EXISTS (FROM proposals o WHERE o.folder_id = p.folder_id AND o.file_name = p.target)
                OR file_name > min(file_name) OVER (PARTITION BY folder_id, target)
            ) THEN 'collision' ELSE rule END AS status
        FROM proposals p),
    name_catalog AS (
        SELECT *, CASE WHEN status IN ('override', 'renamed') THEN target
            WHEN status <> 'copy' THEN file_name END AS tidy_name
        FROM checked)"""

OUTLINES = f"""shapes AS (
        SELECT file_id, grid_id,
            max(col_idx + 1) FILTER (sheet = 'Forecast') AS forecast_width,
            min(row_idx) FILTER (sheet = 'Forecast' AND {contains_phrase("value", "area wise demand")}) AS anchor_row,
            min(row_idx) FILTER (sheet = 'Forecast' AND {contains_phrase("value", "(yesterday)")}) AS date_row,
            max(row_idx + 1) FILTER (sheet = 'YesterdayGen') AS generation_height,
            max(col_idx + 1) FILTER (sheet = 'YesterdayGen') AS generation_width,
            max(value) FILTER (sheet = 'YesterdayGen' AND row_idx = 1 AND col_idx = 0) AS date_text
        FROM sheet_cells GROUP BY ALL),
    outlines AS (
        SELECT s.*, {cell_date("c.value")} AS area_date, {cell_date("date_text")} AS plant_date
        FROM shapes s LEFT JOIN sheet_cells c
            ON c.file_id = s.file_id AND c.sheet = 'Forecast' AND c.row_idx = s.date_row AND c.col_idx = 3)"""

EXTRACTS = f"""{OUTLINES},
    area_blocks AS (
        SELECT file_id, row_idx, {value_at("col_idx", 9)} AS area, {value_at("col_idx", 10)} AS demand,
            {value_at("col_idx", 11)} AS supply, {value_at("col_idx", 12)} AS load_shed
        FROM sheet_cells JOIN outlines USING (file_id)
        WHERE sheet = 'Forecast' AND row_idx BETWEEN anchor_row + 3 AND anchor_row + 11 GROUP BY ALL),
    area_texts AS (
        SELECT b.*, grid_id, area_date AS report_date FROM area_blocks b JOIN outlines USING (file_id)
        WHERE forecast_width >= 12 AND (date_row IS NULL OR area_date IS NOT NULL)
            AND coalesce(area, demand, supply) IS NOT NULL),
    area_rows AS (
        SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in ("demand", "supply", "load_shed"))})
        FROM area_texts),
    forecast_rows AS (
        SELECT file_id, row_idx, {value_at("col_idx", 0)} AS power_station, {value_at("col_idx", 1)} AS fuel_type,
            {value_at("col_idx", 2)} AS producer, {value_at("col_idx", 3)} AS installed_capacity,
            {value_at("col_idx", 4)} AS present_capacity
        FROM sheet_cells WHERE sheet = 'Forecast' GROUP BY ALL),
    station_texts AS (
        SELECT r.*, grid_id FROM forecast_rows r JOIN outlines USING (file_id)
        WHERE forecast_width >= 5 AND row_idx >= 6),
    station_list AS (
        SELECT * REPLACE (
            {number("installed_capacity")} AS installed_capacity, {number("present_capacity")} AS present_capacity)
        FROM station_texts WHERE power_station IS NOT NULL),
    subtotals AS (
        SELECT *, {strip_whitespace("regexp_replace(power_station, 'area total', '', 'gi')")} AS label
        FROM station_list WHERE {contains_phrase("power_station", "area total")}),
    station_rows AS (
        SELECT s.*, above.label AS area_above, below.label AS area_below, below.row_idx AS subtotal_row
        FROM station_list s
        ASOF LEFT JOIN subtotals above ON s.file_id = above.file_id AND s.row_idx > above.row_idx
        ASOF LEFT JOIN subtotals below ON s.file_id = below.file_id AND s.row_idx < below.row_idx
        WHERE NOT {contains_phrase("s.power_station", "total")}),
    plant_texts AS (
        SELECT * FROM (
            SELECT file_id, unnest(range(1, generation_width))::INT AS col_idx, grid_id, date_text,
                plant_date AS report_date
            FROM outlines WHERE generation_height >= 36
        ) LEFT JOIN (
            SELECT file_id, col_idx, {value_at("row_idx", 2)} AS power_plant_name,
                {", ".join(f"{value_at('row_idx', row)} AS {name}" for row, name in enumerate(_MEASURES, 30))}
            FROM sheet_cells WHERE sheet = 'YesterdayGen' GROUP BY ALL
        ) USING (file_id, col_idx)),
    plant_records AS (
        SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in _MEASURES)})
        FROM plant_texts)"""


def _extract_html_attribute(name: str) -> str:
    return rf"""trim(regexp_extract_all(tag, '(?i)\s{name}\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1)[1], '"''')"""


LINKS = rf"""page_tags AS (
        SELECT page_id, url, regexp_extract_all(
            regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
            '(?i)<a\s(?:[^>"'']|"[^"]*"|''[^'']*'')*>') AS tags
        FROM listing_pages),
    hrefs AS (
        SELECT page_id, url AS base, place, {strip_whitespace(f"replace({_extract_html_attribute('href')}, '&amp;', '&')")} AS href,
            {_extract_html_attribute("class")} = 'page-link' AND {_extract_html_attribute("rel")} = 'next' AS is_next
        FROM (SELECT page_id, url, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM page_tags)),
    links AS (
        SELECT page_id, place, is_next, regexp_replace(CASE
                WHEN regexp_matches(href, '^[a-zA-Z][a-zA-Z0-9+.-]*:') THEN ''
                WHEN href LIKE '//%' THEN regexp_extract(base, '^[^/]*')
                WHEN href LIKE '/%' THEN regexp_extract(base, '^[^/]*//[^/?#]*')
                WHEN href LIKE '?%' THEN regexp_extract(base, '^[^?#]*')
                WHEN href = '' OR href LIKE '#%' THEN regexp_extract(base, '^[^#]*')
                ELSE regexp_extract(base, '^[^?#]*/') END || href, '/[^/]+/\.\./', '/') AS url
        FROM hrefs WHERE href IS NOT NULL),
    linked_pages AS (
        SELECT p.* EXCLUDE (html), coalesce(download_urls, []) AS download_urls, next_url
        FROM listing_pages p LEFT JOIN (
            SELECT page_id, list(url ORDER BY place) FILTER (url LIKE '%download%') AS download_urls,
                arg_min(url, place) FILTER (is_next) AS next_url
            FROM links GROUP BY ALL) USING (page_id)),
    current_pages AS (
        SELECT * FROM linked_pages
        QUALIFY row_number() OVER (PARTITION BY folder_id, feed, page_no ORDER BY fetched_at DESC, page_id DESC) = 1),
    visited_pages AS (
        SELECT * FROM current_pages p
        WHERE page_no BETWEEN 1 AND CASE feed WHEN 'daily' THEN 131 ELSE 132 END AND NOT EXISTS (
            FROM current_pages e WHERE e.folder_id = p.folder_id AND e.feed = p.feed
                AND e.page_no BETWEEN 1 AND p.page_no - 1 AND e.next_url IS NULL)),
    downloads AS (
        SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS pos, url AS link,
            regexp_extract(url, '^[^/]*//[^/?#]*(?:/[^?#]*)?/([^/;?#]*)', 1) AS file_name
        FROM links WHERE url LIKE '%download%')"""
