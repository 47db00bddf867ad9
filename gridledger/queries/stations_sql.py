"""DuckDB SQL equivalents of the queries in ``stations``."""

from gridledger.queries import terms_sql as t

STATION_SECTIONS = f"""
    WITH {t.EXTRACTS}
    SELECT file_id, row_idx, power_station, {t.STATION_ATTRIBUTES}, area_above, area_below FROM station_rows"""

STATION_SIGHTINGS = f"""
    WITH {t.EXTRACTS}, seen AS (
        SELECT s.grid_id, power_station, count(*) AS sightings, count(DISTINCT file_id) AS files,
            min({t.name_date("file_name")}) AS first_seen, max({t.name_date("file_name")}) AS last_seen
        FROM station_rows s JOIN report_files USING (file_id) GROUP BY ALL)
    SELECT *, (grid_id, power_station) IN (SELECT (grid_id, power_station) FROM known_stations) AS known FROM seen"""

REGISTRY_EXTEND = f"""
    WITH {t.EXTRACTS}
    SELECT NULL::BIGINT AS entry_id, file_id, row_idx, s.grid_id, power_station, {t.STATION_ATTRIBUTES},
        area_above AS area
    FROM station_rows s ANTI JOIN known_stations USING (grid_id, power_station) JOIN report_files USING (file_id)
    WHERE {t.is_workbook("file_name")}
    QUALIFY rank() OVER (PARTITION BY s.grid_id, power_station ORDER BY file_name, file_id) = 1
    UNION ALL BY NAME SELECT * FROM known_stations"""

STATION_VERSIONS = f"""
    WITH {t.EXTRACTS}, {t.DATED_FILES},
    daily AS (
        SELECT s.*, file_date, ({t.STATION_ATTRIBUTES}) AS attributes
        FROM station_rows s JOIN dated_files USING (file_id)
        QUALIFY row_number() OVER (
            PARTITION BY s.grid_id, power_station, file_date ORDER BY modified_at DESC, file_id DESC, row_idx) = 1),
    changes AS (
        SELECT * FROM daily
        QUALIFY attributes IS DISTINCT FROM lag(attributes)
            OVER (PARTITION BY grid_id, power_station ORDER BY file_date))
    SELECT grid_id, power_station, (row_number() OVER station)::INT AS version, file_date AS valid_from,
        lead(file_date) OVER station AS valid_to, {t.STATION_ATTRIBUTES}
    FROM changes WINDOW station AS (PARTITION BY grid_id, power_station ORDER BY file_date)"""

STATION_CSV_ROUND_TRIP = """
    SELECT entry_id, grid_id, nullif(power_station, '') AS power_station, nullif(area, '') AS area,
        nullif(fuel_type, '') AS fuel_type, installed_capacity, present_capacity, nullif(producer, '') AS producer
    FROM known_stations"""

CAPACITY_CUBE = f"""
    WITH {t.REGISTRY_ENTRIES}
    SELECT grid_id, grouping(area, fuel, producer)::INT AS rolled_up, area, fuel, producer, count(*) AS stations,
        sum(installed_capacity) AS installed_capacity, sum(present_capacity) AS present_capacity
    FROM entries GROUP BY grid_id, CUBE (area, fuel, producer)"""

STATION_NAME_GROUPS = rf"""
    WITH RECURSIVE names AS (
        SELECT *, {t.lower(f"regexp_replace(name, '{t.SPACE}', '', 'g')")} AS form,
            regexp_replace(name, '\D', '', 'g') AS digits
        FROM (SELECT grid_id, power_station AS name FROM known_stations UNION SELECT grid_id, power_plant_name
            FROM plant_history)
        WHERE NOT {t.contains_phrase("name", "total")}),
    linked AS MATERIALIZED (
        SELECT grid_id, a.name, b.name AS other FROM names a JOIN names b USING (grid_id, digits)
        WHERE a.form = b.form OR least(length(a.form), length(b.form)) >= 8 AND list_bool_or([
            a.form[:i] = b.form[:i] AND (a.form[i + 2:] IN (b.form[i + 1:], b.form[i + 2:])
                OR a.form[i + 1:] = b.form[i + 2:])
            FOR i IN range(length(a.form) + 1)])),
    reached AS (
        SELECT * FROM linked
        UNION SELECT r.grid_id, r.name, l.other
        FROM reached r JOIN linked l ON l.grid_id = r.grid_id AND l.name = r.other)
    SELECT *, count(*) OVER (PARTITION BY grid_id, group_name) AS group_size
    FROM (SELECT grid_id, name, min(other) AS group_name FROM reached GROUP BY ALL)"""
