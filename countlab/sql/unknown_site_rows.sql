-- uses: hourly_rollup
SELECT CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT site_id) AS BIGINT) AS n_sites
FROM hourly_rollup h
WHERE NOT EXISTS (SELECT 1 FROM counter_sites s WHERE s.site_id = h.site_id)
