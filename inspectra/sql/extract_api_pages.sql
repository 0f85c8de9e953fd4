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
), pages_ok AS (
    SELECT t.scan_id, t.request_offset, json_extract(t.body, '$[*]') AS arr
    FROM taken t WHERE t.http_status = 200
), recs AS (
    SELECT scan_id, request_offset, generate_subscripts(arr, 1) - 1 AS i, unnest(arr) AS rec FROM pages_ok
)
SELECT r.scan_id, CAST(r.request_offset + r.i AS BIGINT) AS record_position,
       json_extract_string(rec, '$.inspection_id') AS inspection_id,
       json_extract_string(rec, '$.dba_name') AS dba_name,
       json_extract_string(rec, '$.aka_name') AS aka_name,
       json_extract_string(rec, '$.license_') AS license_,
       json_extract_string(rec, '$.facility_type') AS facility_type,
       json_extract_string(rec, '$.risk') AS risk,
       json_extract_string(rec, '$.address') AS address,
       json_extract_string(rec, '$.city') AS city,
       json_extract_string(rec, '$.state') AS state,
       json_extract_string(rec, '$.zip') AS zip,
       json_extract_string(rec, '$.inspection_date') AS inspection_date,
       json_extract_string(rec, '$.inspection_type') AS inspection_type,
       json_extract_string(rec, '$.results') AS results,
       json_extract_string(rec, '$.violations') AS violations,
       json_extract_string(rec, '$.latitude') AS latitude,
       json_extract_string(rec, '$.longitude') AS longitude,
       s.scan_ok
FROM recs r JOIN scan_status s USING (scan_id)
