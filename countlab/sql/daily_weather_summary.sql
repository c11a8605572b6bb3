-- uses: hourly_features
SELECT * FROM (
  SELECT CAST("timestamp" AS DATE) AS date, CAST(SUM(count) AS BIGINT) AS total_count,
         AVG(temperature_2m) AS avg_temp, CAST(COALESCE(SUM(precipitation), 0) AS DOUBLE) AS total_precip,
         AVG(wind_speed_10m) AS avg_wind
  FROM hourly_features GROUP BY 1
) d
WHERE avg_temp IS NOT NULL AND avg_wind IS NOT NULL
