-- uses: hourly_features
SELECT year, month, AVG(count) AS avg_count, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM hourly_features
WHERE "timestamp" BETWEEN TIMESTAMP '2019-04-01 00:00:00' AND TIMESTAMP '2022-04-01 00:00:00'
GROUP BY year, month
