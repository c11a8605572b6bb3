-- uses: hourly_features
SELECT hour, CASE WHEN is_weekend THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       AVG(total) AS avg_total, CAST(COUNT(*) AS BIGINT) AS n_dates
FROM (
  SELECT CAST("timestamp" AS DATE) AS date, hour, is_weekend, SUM(count) AS total
  FROM hourly_features
  WHERE year IN (SELECT y FROM (SELECT DISTINCT year AS y FROM hourly_features) ys ORDER BY y DESC LIMIT 3)
  GROUP BY CAST("timestamp" AS DATE), hour, is_weekend
) t
GROUP BY hour, is_weekend
