-- uses: hourly_features
SELECT site_id, richting, "timestamp", count, gemeente, lat, lon,
       temperature_2m, precipitation, wind_speed_10m, cloud_cover
FROM hourly_features
