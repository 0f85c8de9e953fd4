SELECT inspection_id, dba_name, facility_type, risk_level, address, inspection_date, results
FROM staged_inspections
ORDER BY inspection_date DESC NULLS LAST, inspection_id DESC
LIMIT 10
