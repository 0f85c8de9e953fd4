-- Lossless split of each valid record's violation text (the whole feed as one batch).
WITH valid AS (
    SELECT *, CAST(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) AS id
    FROM inspection_records
    WHERE inspection_id IS NOT NULL AND regexp_full_match(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') AND try_cast(regexp_replace(inspection_id, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) IS NOT NULL AND (inspection_date IS NULL OR inspection_date = '' OR (regexp_full_match(left(inspection_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(left(inspection_date, 10), '%Y-%m-%d') IS NOT NULL AND left(inspection_date, 4) <> '0000'))
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id ASC, fetched_at ASC, inspection_id ASC NULLS FIRST, dba_name ASC NULLS FIRST, aka_name ASC NULLS FIRST, license_ ASC NULLS FIRST, facility_type ASC NULLS FIRST, risk ASC NULLS FIRST, address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip ASC NULLS FIRST, inspection_date ASC NULLS FIRST, inspection_type ASC NULLS FIRST, results ASC NULLS FIRST, violations ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST) AS rn FROM valid
    ) WHERE rn = 1 AND violations IS NOT NULL AND violations <> ''
), pieces AS (
    SELECT id, batch_id, generate_subscripts(parts, 1) AS k, unnest(parts) AS raw_piece
    FROM (SELECT id, batch_id, string_split(violations, ' | ') AS parts FROM chosen)
), kept AS (
    SELECT id, batch_id, regexp_replace(raw_piece, '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p, k FROM pieces
), numbered AS (
    SELECT id, batch_id, p, row_number() OVER (PARTITION BY id ORDER BY k) AS entry_position
    FROM kept WHERE p <> ''
), parsed AS (
    SELECT id, batch_id, entry_position, CASE WHEN regexp_full_match(split_part(p, '.', 1), '[0-9]+') AND strpos(p, '.') > 0 THEN try_cast(split_part(p, '.', 1) AS INTEGER) ELSE 0 END AS code, CASE WHEN regexp_full_match(split_part(p, '.', 1), '[0-9]+') AND strpos(p, '.') > 0 THEN substr(p, strpos(p, '.') + 1) ELSE p END AS rest FROM numbered
)
SELECT id AS inspection_id, CAST(entry_position AS INTEGER) AS entry_position, code AS violation_code,
       left(regexp_replace((CASE WHEN strpos(rest, ' - Comments:') > 0 THEN left(rest, strpos(rest, ' - Comments:') - 1) ELSE rest END), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 255) AS violation_description, CASE WHEN code BETWEEN 1 AND 14 THEN 'Priority (Critical)' WHEN code BETWEEN 15 AND 29 THEN 'Priority Foundation (Serious)' ELSE 'Core (Minor)' END AS severity_tier,
       CASE WHEN code BETWEEN 1 AND 14 THEN 3 WHEN code BETWEEN 15 AND 29 THEN 2 ELSE 1 END AS severity_weight,
       regexp_replace((CASE WHEN strpos(rest, ' - Comments:') > 0 THEN substr(rest, strpos(rest, ' - Comments:') + 12) ELSE '' END), '^[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS inspector_comment
FROM parsed
