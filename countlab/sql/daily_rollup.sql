-- uses: hourly_features
SELECT * FROM (
  SELECT CAST("timestamp" AS DATE) AS date, site_id, gemeente,
         CAST(SUM(count) AS BIGINT) AS count,
         AVG(temperature_2m) AS temperature_2m,
         CAST(COALESCE(SUM(precipitation), 0) AS DOUBLE) AS precipitation,
         AVG(wind_speed_10m) AS wind_speed_10m,
         AVG(cloud_cover) AS cloud_cover,
         first(day_of_week ORDER BY richting, "timestamp") AS day_of_week,
         first(month ORDER BY richting, "timestamp") AS month,
         first(year ORDER BY richting, "timestamp") AS year,
         first(is_weekend ORDER BY richting, "timestamp") AS is_weekend,
         first(is_holiday ORDER BY richting, "timestamp") AS is_holiday,
         first(covid_period ORDER BY richting, "timestamp") AS covid_period,
         first(day_of_week_sin ORDER BY richting, "timestamp") AS day_of_week_sin,
         first(day_of_week_cos ORDER BY richting, "timestamp") AS day_of_week_cos,
         first(month_sin ORDER BY richting, "timestamp") AS month_sin,
         first(month_cos ORDER BY richting, "timestamp") AS month_cos,
         first(lat ORDER BY richting, "timestamp") FILTER (WHERE lat IS NOT NULL) AS lat,
         first(lon ORDER BY richting, "timestamp") FILTER (WHERE lon IS NOT NULL) AS lon
  FROM hourly_features
  WHERE gemeente IS NOT NULL
  GROUP BY CAST("timestamp" AS DATE), site_id, gemeente
) d
WHERE temperature_2m IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
