SELECT violation_id, inspection_id, violation_code, violation_description, severity_tier, inspector_comment
FROM staged_violations
ORDER BY violation_id
LIMIT 10
