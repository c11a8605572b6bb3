-- uses: daily_rollup
SELECT gemeente, AVG(lat) AS lat, AVG(lon) AS lon, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM daily_rollup
WHERE lat IS NOT NULL AND lon IS NOT NULL AND gemeente IS NOT NULL
GROUP BY gemeente
