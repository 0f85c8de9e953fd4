SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       strftime(d, '%A') AS day_name,
       CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT inspection_date AS d FROM staged_inspections WHERE inspection_date IS NOT NULL)
