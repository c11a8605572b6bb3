-- uses: hourly_features, daily_rollup
SELECT d.date, d.site_id, d.gemeente, d.count, CAST(COALESCE(r.rain, 0) AS DOUBLE) AS precipitation
FROM daily_rollup d
LEFT JOIN (
  SELECT date, site_id, gemeente, SUM(p) AS rain
  FROM (
    SELECT DISTINCT CAST("timestamp" AS DATE) AS date, site_id, gemeente, "timestamp", precipitation AS p
    FROM hourly_features
    WHERE gemeente IS NOT NULL
  ) h
  GROUP BY date, site_id, gemeente
) r ON d.date = r.date AND d.site_id = r.site_id AND d.gemeente = r.gemeente
