-- uses: hourly_features
SELECT CAST("timestamp" AS DATE) AS date, CAST(month("timestamp") AS INTEGER) AS month,
       CAST(SUM(count) AS DOUBLE) AS total
FROM hourly_features
GROUP BY 1, 2
