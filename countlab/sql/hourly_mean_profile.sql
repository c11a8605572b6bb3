-- uses: hourly_features
SELECT hour, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       AVG(count) AS avg_count, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM hourly_features
GROUP BY hour, is_weekend
