"""DuckDB SQL equivalents of the queries in ``demand``."""

from gridledger.queries import terms_sql as t

AREA_HISTORY_UPSERT = f"""
    WITH {t.CURRENT_AREAS}, {t.EXTRACTS}, incoming AS (
        SELECT r.* FROM area_rows r JOIN report_files USING (file_id) WHERE {t.has_valid_key("area")}
        QUALIFY row_number() OVER (
            PARTITION BY r.grid_id, area, report_date ORDER BY modified_at DESC, file_id DESC, row_idx DESC) = 1)
    SELECT grid_id, area, report_date, i.demand, i.supply, i.file_id,
        CASE WHEN c.file_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
    FROM incoming i LEFT JOIN current_areas c USING (grid_id, area, report_date)
    UNION ALL
    SELECT grid_id, area, report_date, demand, supply, file_id, 'kept'
    FROM current_areas ANTI JOIN incoming USING (grid_id, area, report_date)"""

APPEND_AREA_BATCHES = f"""
    WITH {t.EXTRACTS}
    SELECT CASE WHEN report_date IS NULL THEN 'undated' ELSE 'dated' END AS batch,
        file_id, row_idx, grid_id, area, demand, supply, load_shed, report_date
    FROM area_rows UNION ALL BY NAME SELECT 'history' AS batch, * FROM area_history"""

GRID_DAILY_BALANCE = f"""
    WITH {t.CURRENT_AREAS}
    SELECT grid_id, report_date, count(*) AS areas, sum(demand) AS demand, sum(supply) AS supply,
        sum(greatest(short, 0)) AS shortfall, count(*) FILTER (short > 0) AS short_areas,
        first(area ORDER BY short DESC, area) FILTER (short > 0) AS worst_area
    FROM (SELECT *, demand - supply AS short FROM current_areas) WHERE short IS NOT NULL GROUP BY ALL"""

AREA_DEMAND_ROLLUP = f"""
    WITH {t.CURRENT_AREAS}
    SELECT CASE grouping(grid_id, area, month) WHEN 0 THEN 'month' WHEN 1 THEN 'area' WHEN 3 THEN 'grid'
        ELSE 'all' END AS level,
        grid_id, area, month, count(*) AS readings, avg(demand) AS mean_demand, max(demand) AS max_demand,
        sum(least(demand, supply)) / sum(demand) AS served_share
    FROM (SELECT *, {t.month("report_date")} AS month FROM current_areas WHERE demand > 0 AND supply >= 0)
    GROUP BY ROLLUP (grid_id, area, month) HAVING count(*) > 0"""

DEMAND_GAP_FILL = f"""
    WITH {t.CURRENT_AREAS}, readings AS (SELECT * FROM current_areas WHERE demand IS NOT NULL),
    days AS (
        SELECT grid_id, area, unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS day
        FROM readings GROUP BY 1, 2)
    SELECT d.grid_id, d.area, day AS report_date,
        CASE WHEN day = a.report_date THEN a.demand
            ELSE a.demand + (b.demand - a.demand) * (day - a.report_date) / (b.report_date - a.report_date) END
                AS demand,
        day <> a.report_date AS filled
    FROM days d
    ASOF JOIN readings a ON a.grid_id = d.grid_id AND a.area = d.area AND d.day >= a.report_date
    ASOF JOIN readings b ON b.grid_id = d.grid_id AND b.area = d.area AND d.day <= b.report_date"""

DEMAND_LAG_FEATURES = f"""
    WITH {t.CURRENT_AREAS}, readings AS (SELECT * FROM current_areas WHERE demand IS NOT NULL),
    pairs AS (
        SELECT r.*, e.demand AS earlier, r.report_date - e.report_date AS age
        FROM readings r JOIN readings e USING (grid_id, area) WHERE age BETWEEN 0 AND 28 OR age = 364)
    SELECT grid_id, area, report_date, demand, isodow(report_date)::INT AS weekday,
        max(earlier) FILTER (age = 1) AS lag_1, max(earlier) FILTER (age = 7) AS lag_7,
        max(earlier) FILTER (age = 364) AS lag_364, avg(earlier) FILTER (age BETWEEN 1 AND 7) AS mean_7,
        count(*) FILTER (age BETWEEN 1 AND 28) AS readings_28, avg(earlier) FILTER (age BETWEEN 1 AND 28) AS mean_28,
        max(earlier) FILTER (age BETWEEN 1 AND 28) AS max_28
    FROM pairs GROUP BY ALL"""

SHORTAGE_PERIODS = f"""
    WITH {t.CURRENT_AREAS}, short AS (
        SELECT *, report_date - (row_number() OVER (PARTITION BY grid_id, area ORDER BY report_date))::INT AS spell
        FROM current_areas WHERE demand > supply)
    SELECT grid_id, area, min(report_date) AS start_date, max(report_date) AS end_date, count(*)::INT AS days,
        avg(demand - supply) AS mean_shortfall, max(demand - supply) AS max_shortfall
    FROM short GROUP BY grid_id, area, spell"""

PEAK_DEMAND_DAYS = f"""
    WITH {t.CURRENT_AREAS}
    SELECT grid_id, area, year(report_date)::INT AS year,
        (row_number() OVER (PARTITION BY grid_id, area, year(report_date) ORDER BY demand DESC, report_date))::INT
            AS position,
        report_date, demand, supply, demand / sum(demand) OVER (PARTITION BY grid_id, report_date) AS grid_share
    FROM current_areas WHERE demand > 0 QUALIFY position <= 3"""

DEMAND_YEAR_OVER_YEAR = f"""
    WITH {t.CURRENT_AREAS}, months AS (
        SELECT grid_id, area, {t.month("report_date")} AS month, count(*) AS readings, median(demand) AS median_demand
        FROM current_areas WHERE demand > 0 GROUP BY ALL)
    SELECT m.*, e.median_demand AS last_year_median, m.median_demand / e.median_demand AS growth_factor
    FROM months m LEFT JOIN months e ON e.grid_id = m.grid_id AND e.area = m.area
        AND e.month + INTERVAL 1 YEAR = m.month"""

DEMAND_DECOMPOSITION = f"""
    WITH {t.CURRENT_AREAS}, trends AS (
        SELECT grid_id, area, report_date, demand,
            CASE WHEN count(*) OVER week = 7 THEN avg(demand) OVER week END AS trend
        FROM current_areas WHERE demand > 0
        WINDOW week AS (PARTITION BY grid_id, area ORDER BY report_date RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING))
    SELECT *, median(demand / trend) OVER (PARTITION BY grid_id, area, isodow(report_date)) AS weekday_factor,
        demand / (trend * weekday_factor) AS remainder
    FROM trends"""

DEMAND_OUTLIERS = f"""
    WITH {t.CURRENT_AREAS}, checked AS (
        SELECT grid_id, area, report_date, demand, median(demand) OVER around AS local_median,
            count(*) OVER around AS neighbours
        FROM current_areas WHERE demand IS NOT NULL
        WINDOW around AS (
            PARTITION BY grid_id, area ORDER BY report_date RANGE BETWEEN 14 PRECEDING
                AND 14 FOLLOWING EXCLUDE CURRENT ROW))
    SELECT *, CASE WHEN demand > 2 * local_median THEN 'high' WHEN 2 * demand < local_median THEN 'low' END AS direction
    FROM checked WHERE neighbours >= 7 AND local_median > 0 AND direction IS NOT NULL"""
