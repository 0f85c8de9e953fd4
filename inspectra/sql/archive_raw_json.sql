-- The archive read back equals the landed feed's batch id and sixteen fields.
SELECT batch_id, inspection_id, dba_name, aka_name, license_, facility_type, risk, address, city, state, zip, inspection_date, inspection_type, results, violations, latitude, longitude FROM inspection_records
