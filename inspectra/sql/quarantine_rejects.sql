SELECT inspection_id, dba_name, aka_name, license_, facility_type, risk, address, city, state, zip,
       inspection_date, inspection_type, results, violations, latitude, longitude, batch_id, fetched_at,
       CASE WHEN inspection_id IS NULL
                 OR NOT regexp_full_match(trim(inspection_id), '[+-]?[0-9]+')
                 OR try_cast(trim(inspection_id) AS BIGINT) IS NULL THEN 'bad_id'
            ELSE 'bad_date' END AS reason
FROM inspection_records
WHERE inspection_id IS NULL
   OR NOT regexp_full_match(trim(inspection_id), '[+-]?[0-9]+')
   OR try_cast(trim(inspection_id) AS BIGINT) IS NULL
   OR (inspection_date IS NOT NULL AND inspection_date <> ''
       AND (NOT regexp_full_match(left(inspection_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            OR try_strptime(left(inspection_date, 10), '%Y-%m-%d') IS NULL
            OR left(inspection_date, 4) = '0000'))
