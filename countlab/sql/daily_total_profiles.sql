-- uses: hourly_features
SELECT 'day_of_week' AS grouping, CAST(isodow(date) - 1 AS INTEGER) AS value, AVG(total) AS avg_daily_total,
       CAST(COUNT(*) AS BIGINT) AS n_dates
FROM (
  SELECT CAST("timestamp" AS DATE) AS date, SUM(count) AS total FROM hourly_features
  WHERE year IN (SELECT y FROM (SELECT DISTINCT year AS y FROM hourly_features) ys ORDER BY y DESC LIMIT 3)
  GROUP BY 1
) t GROUP BY 2
UNION ALL
SELECT 'month' AS grouping, CAST(month(date) AS INTEGER) AS value, AVG(total) AS avg_daily_total,
       CAST(COUNT(*) AS BIGINT) AS n_dates
FROM (
  SELECT CAST("timestamp" AS DATE) AS date, SUM(count) AS total FROM hourly_features
  WHERE year IN (SELECT y FROM (SELECT DISTINCT year AS y FROM hourly_features) ys ORDER BY y DESC LIMIT 3)
  GROUP BY 1
) t GROUP BY 2
