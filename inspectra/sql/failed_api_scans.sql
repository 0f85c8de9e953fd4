WITH meta AS (
    SELECT scan_id, page_no, request_offset, request_limit, record_limit, http_status, body,
           CASE WHEN http_status = 200 THEN json_array_length(body) END AS n
    FROM api_pages
), runs AS (
    SELECT *, SUM(COALESCE(n, 0)) OVER (PARTITION BY scan_id ORDER BY page_no
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
    FROM meta
), stops AS (
    SELECT *, (http_status <> 200 OR n < request_limit
               OR (record_limit IS NOT NULL AND total >= record_limit)) AS stop
    FROM runs
), last_page AS (
    SELECT scan_id, MIN(CASE WHEN stop THEN page_no END) AS last_page FROM stops GROUP BY scan_id
), taken AS (
    SELECT s.*, l.last_page FROM stops s JOIN last_page l USING (scan_id)
    WHERE l.last_page IS NULL OR s.page_no <= l.last_page
), scan_status AS (
    SELECT scan_id, NOT COALESCE(BOOL_OR(page_no = last_page AND http_status <> 200), false) AS scan_ok
    FROM taken GROUP BY scan_id
)
SELECT scan_id, page_no AS failed_page_no, http_status
FROM taken
WHERE page_no = last_page AND http_status <> 200
