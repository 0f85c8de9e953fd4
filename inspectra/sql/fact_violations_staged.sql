SELECT v.violation_id AS staging_violation_id,
       v.inspection_id,
       COALESCE(v.violation_code, 0) AS violation_code,
       COALESCE(LEFT(v.violation_description, 255), '') AS violation_description,
       COALESCE(v.severity_tier, 'Core (Minor)') AS severity_tier,
       CASE WHEN COALESCE(v.severity_tier, 'Core (Minor)') LIKE '%Critical%' THEN 3
            WHEN COALESCE(v.severity_tier, 'Core (Minor)') LIKE '%Serious%' THEN 2
            ELSE 1 END AS severity_weight,
       COALESCE(v.inspector_comment, '') AS inspector_comment
FROM staged_violations v
WHERE v.inspection_id IN (SELECT inspection_id FROM staged_inspections)
