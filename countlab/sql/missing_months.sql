SELECT CAST(m AS DATE) AS month, 'data-' || strftime(m, '%Y-%m') || '.csv' AS file_name
FROM (SELECT UNNEST(generate_series(DATE '2019-08-01', DATE '2026-04-01', INTERVAL 1 MONTH)) AS m) months
WHERE 'data-' || strftime(m, '%Y-%m') || '.csv' NOT IN (SELECT DISTINCT source_file FROM counter_readings WHERE source_file IS NOT NULL)
