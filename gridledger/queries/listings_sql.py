"""DuckDB SQL equivalents of the queries in ``listings``."""

from gridledger.queries import terms_sql as t

DAILY_DOWNLOAD_MANIFEST = f"""
    WITH {t.LINKS}
    SELECT folder_id, file_name, page_no, pos, link AS url
    FROM visited_pages JOIN downloads USING (page_id) ANTI JOIN report_files USING (folder_id, file_name)
    WHERE feed = 'daily' QUALIFY row_number() OVER (PARTITION BY folder_id, file_name ORDER BY page_no, pos) = 1"""

MONTHLY_DOWNLOAD_MANIFEST = f"""
    WITH {t.LINKS}
    SELECT folder_id, page_no, pos, link AS url, file_name
    FROM visited_pages JOIN downloads USING (page_id) WHERE feed = 'monthly'"""

LISTING_PAGE_LINKS = f"""
    WITH {t.LINKS}, fetches AS (
        SELECT *, lag(download_urls) OVER (PARTITION BY folder_id, feed, page_no ORDER BY fetched_at,
            page_id) AS earlier
        FROM linked_pages)
    SELECT page_id, download_urls, next_url,
        (list_unique(download_urls || earlier) - list_unique(earlier))::INT AS added,
        (list_unique(download_urls || earlier) - list_unique(download_urls))::INT AS removed
    FROM fetches"""

GAP_RECOVERY_LINKS = f"""
    WITH {t.LINKS},
    named AS (
        SELECT folder_id, page_no, pos, link, replace(file_name, '%20', ' ') AS name
        FROM current_pages JOIN downloads USING (page_id) WHERE feed = 'daily'),
    offered AS (SELECT *, coalesce({t.name_date("name")}, {t.day_first_date("name")}) AS day FROM named),
    held AS (
        SELECT folder_id, coalesce({t.name_date("file_name")}, {t.day_first_date("file_name")}) AS day
        FROM report_files)
    SELECT folder_id, day AS missing_date, arg_min(link, (page_no, pos)) AS url, min(page_no) AS page_no,
        count(*) AS links
    FROM offered ANTI JOIN held USING (folder_id, day) WHERE day IS NOT NULL GROUP BY 1, 2"""

LISTING_CRAWL = f"""
    WITH RECURSIVE {t.LINKS},
    pages AS MATERIALIZED (
        SELECT * FROM current_pages QUALIFY page_no = min(page_no) OVER (PARTITION BY folder_id, feed, url)),
    walk AS (
        SELECT folder_id, feed, page_id, page_no, next_url, [url] AS seen
        FROM pages JOIN report_folders USING (folder_id)
        WHERE url = CASE feed WHEN 'daily' THEN daily_url WHEN 'monthly' THEN monthly_url END
        UNION ALL
        SELECT p.folder_id, p.feed, p.page_id, p.page_no, p.next_url, list_append(seen, p.url)
        FROM walk w JOIN pages p ON p.folder_id = w.folder_id AND p.feed = w.feed AND p.url = w.next_url
        WHERE NOT list_contains(seen, p.url))
    SELECT folder_id, feed, len(seen)::INT AS step, page_id, page_no,
        CASE WHEN len(seen) < count(*) OVER (PARTITION BY folder_id, feed) THEN NULL
            WHEN next_url IS NULL THEN 'last_page'
            WHEN list_contains(seen, next_url) THEN 'loop' ELSE 'not_fetched' END AS ending
    FROM walk"""
