-- uses: read_weather
SELECT "timestamp", temperature_2m, precipitation, wind_speed_10m, cloud_cover
FROM read_weather
WHERE latitude = 50.88 AND longitude = 4.70
