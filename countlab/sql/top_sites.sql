-- uses: hourly_features
SELECT rank, site_id, gemeente, lat, lon, avg_per_row, avg_per_day,
       3 + 17 * avg_per_row / MAX(avg_per_row) OVER () AS marker_size,
       AVG(lat) OVER () AS centre_lat, AVG(lon) OVER () AS centre_lon
FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_per_row DESC, site_id ASC, gemeente ASC, lat ASC, lon ASC) AS INTEGER) AS rank,
         site_id, gemeente, lat, lon, avg_per_row, avg_per_day
  FROM (
    SELECT site_id, gemeente, lat, lon, SUM(count) / COUNT(*) AS avg_per_row,
           SUM(count) / COUNT(DISTINCT CAST("timestamp" AS DATE)) AS avg_per_day
    FROM hourly_features
    WHERE site_id IS NOT NULL AND gemeente IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    GROUP BY site_id, gemeente, lat, lon
  ) s
  ORDER BY avg_per_row DESC, site_id ASC, gemeente ASC, lat ASC, lon ASC
  LIMIT 50
) r
