-- uses: join_sites, regional_weather, holiday_calendar
SELECT j.site_id, j.richting, j."timestamp", j.count, j.gemeente, j.lat, j.lon,
       CAST(hour(j."timestamp") AS INTEGER) AS hour,
       CAST(isodow(j."timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(month(j."timestamp") AS INTEGER) AS month,
       CAST(year(j."timestamp") AS INTEGER) AS year,
       isodow(j."timestamp") >= 6 AS is_weekend,
       hour(j."timestamp") BETWEEN 7 AND 9 AS is_morning_rush,
       hour(j."timestamp") BETWEEN 16 AND 18 AS is_evening_rush,
       CAST(j."timestamp" AS DATE) IN (SELECT date FROM holiday_calendar) AS is_holiday,
       CASE
         WHEN j."timestamp" BETWEEN TIMESTAMP '2022-03-07 00:00:00' AND TIMESTAMP '2099-12-31 00:00:00' THEN 'post_covid'
         WHEN j."timestamp" BETWEEN TIMESTAMP '2020-10-19 00:00:00' AND TIMESTAMP '2021-05-08 00:00:00' THEN 'second_lockdown'
         WHEN j."timestamp" BETWEEN TIMESTAMP '2020-05-04 00:00:00' AND TIMESTAMP '2020-10-18 00:00:00' THEN 'summer'
         WHEN j."timestamp" BETWEEN TIMESTAMP '2020-03-14 00:00:00' AND TIMESTAMP '2020-05-03 00:00:00' THEN 'first_lockdown'
         WHEN j."timestamp" BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2020-03-13 00:00:00' THEN 'pre_covid'
         ELSE 'other'
       END AS covid_period,
       sin(2 * pi() * (isodow(j."timestamp") - 1) / 7.0) AS day_of_week_sin,
       cos(2 * pi() * (isodow(j."timestamp") - 1) / 7.0) AS day_of_week_cos,
       sin(2 * pi() * month(j."timestamp") / 12.0) AS month_sin,
       cos(2 * pi() * month(j."timestamp") / 12.0) AS month_cos,
       w.temperature_2m, w.precipitation, w.wind_speed_10m, w.cloud_cover
FROM join_sites j
LEFT JOIN regional_weather w ON j."timestamp" = w."timestamp"
