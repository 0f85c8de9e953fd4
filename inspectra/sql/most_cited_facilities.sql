SELECT i.dba_name, i.facility_type, COUNT(*) AS total_violations_cited
FROM staged_violations v
JOIN staged_inspections i ON i.inspection_id = v.inspection_id
GROUP BY i.dba_name, i.facility_type
ORDER BY total_violations_cited DESC, i.dba_name ASC NULLS FIRST, i.facility_type ASC NULLS FIRST
LIMIT 10
