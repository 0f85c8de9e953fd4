-- Newest 10,000 valid records by date then id; per id the latest batch's row.
WITH valid AS (
    SELECT *, CAST(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) AS id
    FROM inspection_records
    WHERE inspection_id IS NOT NULL AND regexp_full_match(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AND try_cast(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL AND (inspection_date IS NULL OR inspection_date = '' OR (regexp_full_match(left(inspection_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(left(inspection_date, 10), '%Y-%m-%d') IS NOT NULL AND left(inspection_date, 4) <> '0000'))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, fetched_at DESC, inspection_id ASC NULLS FIRST, dba_name ASC NULLS FIRST, aka_name ASC NULLS FIRST, license_ ASC NULLS FIRST, facility_type ASC NULLS FIRST, risk ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST, inspection_date ASC NULLS FIRST, inspection_type ASC NULLS FIRST, results ASC NULLS FIRST, violations ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn
    FROM valid
)
SELECT id AS inspection_id, CASE WHEN inspection_date IS NULL OR inspection_date = '' THEN DATE '2000-01-01' ELSE CAST(left(inspection_date, 10) AS DATE) END AS inspection_date, dba_name, aka_name, license_, facility_type, risk, address, city, state, zip, inspection_type, results, violations, latitude, longitude
FROM ranked WHERE rn = 1
ORDER BY inspection_date DESC, inspection_id DESC
LIMIT 10000
