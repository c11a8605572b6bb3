-- uses: hourly_features
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_daily DESC, gemeente ASC) AS INTEGER) AS rank, gemeente, avg_daily
FROM (
  SELECT gemeente, AVG(total) AS avg_daily
  FROM (SELECT gemeente, CAST("timestamp" AS DATE) AS date, SUM(count) AS total
        FROM hourly_features WHERE gemeente IS NOT NULL GROUP BY 1, 2) t
  GROUP BY gemeente
) a
ORDER BY avg_daily DESC, gemeente ASC
LIMIT 15
