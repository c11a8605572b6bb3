-- uses: hourly_features
SELECT day_of_week, AVG(count) AS avg_count, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM hourly_features
GROUP BY day_of_week
